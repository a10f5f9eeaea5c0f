"""Connected components of a graph too large for one machine.

Edges always run from a smaller node ``a`` to a larger node ``b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint


def _relinked(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link what moves away from each node to the smallest of the node and its neighbours.

    ``neighbours`` has a row for each ``node`` and ``other``, ``moved`` for each
    ``node`` and ``b``. Only a minimum per node is aggregated, and the join that
    spreads it can be split, so a node with very many neighbours does no harm.
    """
    smallest = neighbours.groupBy("node").agg(F.min("other").alias("a")).select("node", F.least("node", "a").alias("a"))
    return reliable_checkpoint(moved.join(smallest, "node").where("a < b").select("a", "b").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node is either the centre of its edges or the end of a single one."""
    ends = edges.select(F.inline(F.expr("array(struct(a as node, 0 as links), struct(b as node, 1 as links))")))
    nodes = ends.groupBy("node").agg(F.min("links").alias("least"), F.sum("links").alias("links"))
    return nodes.where("links > 1 or (links = 1 and least = 0)").isEmpty()


def stars(edges: DataFrame) -> DataFrame:
    """One edge from the smallest node ``a`` of each component to each other node ``b`` of it.

    Large-star steps link the larger neighbours of every node to the smallest
    one, small-star steps the smaller neighbours. They alternate until only stars
    are left, after a number of rounds that grows with the logarithm of the
    longest chain. Each step is stored before the next reads it, which keeps
    plans short.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    edges = reliable_checkpoint(edges)
    while not _all_stars(edges):
        both = edges.select(F.inline(F.expr("array(struct(a as node, b as other), struct(b as node, a as other))")))
        edges = _relinked(both, edges.withColumnRenamed("a", "node"))
        below = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        edges = _relinked(below, edges.select(F.col("b").alias("node"), F.explode(F.array("a", "b")).alias("b")))
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``."""
    found = stars(edges)
    centres = found.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return found.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(centres)
