"""Mixing of sources to target weights, in equal blocks of words.

Targets are shares of the corpus by weight, none above three times what its
source holds. The mix is written in shards of equal numbers of blocks, and in
each shard the blocks go to the sources by Sainte-Laguë apportionment: the next
block goes to the source with the highest quotient of its target and 1, 3, 5 and
so on. Every shard thus has whole blocks in the right proportions.

A source supplies its blocks from its documents in a seeded order. Where more
blocks are asked for than it has, all its documents are taken once or twice and
the order begins anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.running_places import BUCKET_ROWS, spare_names, with_amount_before

#: A document or source is repeated up to this often.
MOST_REPEATS = 3
SHARDS = 8
#: Blocks of a shard for each source, on average; a source is off by half a block a shard at most.
BLOCKS_PER_SOURCE = 500


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources ``weights`` in turn, in the order of their names with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target``, the words each source should give, to ``source_size`` and ``weight``.

    Sources are filled from a common level, in words per unit of weight, and a
    source stops at MOST_REPEATS times its size. In the order of the levels at
    which they stop, the last common level that leaves the next source below
    its limit is the right one; it is also the highest of those that do.
    """
    limit = F.col("source_size") * F.lit(MOST_REPEATS)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / F.sum(
        "weight"
    ).over(rest)
    sources = sources.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * common)).drop("level")


def block_quotas(targets: DataFrame, blocks: Column) -> DataFrame:
    """Add ``quota``: how many of ``blocks`` each source gets by the highest quotients.

    Only the last few blocks are contested. Those that every source is sure of
    are counted outright, and the quotients around the limit are ranked.
    """
    everything = Window.partitionBy()
    share = F.coalesce(F.try_divide("target", F.sum("target").over(everything)), F.lit(0.0))
    count = F.count("*").over(everything)
    sure = F.greatest(F.floor(share * (F.col("blocks") - count / 2) + 0.5), F.lit(0))
    sources = targets.withColumn("blocks", blocks).withColumn("sure", sure)
    sources = sources.withColumn("last", F.floor(share * (F.col("blocks") + count / 2) + 0.5) + 1)
    sources = sources.withColumn("open", F.col("blocks") - F.sum("sure").over(everything))
    seats = sources.select("source", "target", "open", F.explode(F.sequence(F.col("sure") + 1, F.col("last") + 1)).alias("seat"))
    rank = F.row_number().over(
        Window.orderBy((F.col("target") / (2 * F.col("seat") - 1)).desc(), F.col("source").asc_nulls_last(), "seat")
    )
    won = seats.withColumn("rank", rank).where("rank <= open").groupBy("source").agg(F.count("*").alias("won"))
    won = won.withColumnRenamed("source", "winner")
    return sources.join(won, F.col("source").eqNullSafe(F.col("winner")), "left").select(
        *targets.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota")
    )


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0, shards: int = SHARDS) -> DataFrame:
    """Add to each document what the mix takes of it.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in words (see
    ``word_count``); other columns are kept. New columns: ``source_size``,
    ``target`` and ``quota`` (blocks a shard) of the source, ``taken`` in words
    with repeats counted, and ``copies``, the nearest number of whole copies.
    New columns take the place of old ones with their names.

    Null is a source of its own, sorted last. Documents without words are never
    taken. Rows of one id are documents of their own; rows that are equal in
    id, source and size may share what is taken in any way. Only the table of
    sources, one row each, is ordered as a whole. An empty table gives no rows.
    """
    sizes = sizes.drop("source_size", "target", "quota", "taken", "copies")
    bucket, before, name, demand = spare_names(sizes, "bucket", "words_before", "source_name", "demand")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(cycled_weights(sources, weights))
    everything = Window.partitionBy()
    words = F.sum("source_size").over(everything) / shards  # of each shard
    block = F.greatest(F.lit(1), F.floor(words / (F.count("*").over(everything) * BLOCKS_PER_SOURCE)))
    mixed = block_quotas(targets.withColumn("block", block), F.round(words / block).cast("bigint"))
    wanted = F.least(F.col("quota") * F.col("block") * shards, F.col("source_size") * MOST_REPEATS)
    mixed = mixed.select(
        F.col("source").alias(name), "source_size", "source_rows", "target", "quota", wanted.alias(demand)
    )

    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = sizes.join(mixed, F.col("source").eqNullSafe(F.col(name)))
    rows = rows.withColumn(bucket, F.pmod(draw, F.ceil(F.col("source_rows") / BUCKET_ROWS)))
    rows = with_amount_before(rows, ["source"], bucket, [draw, F.col("doc_id"), F.col("size")], F.col("size"), before)
    rounds = F.coalesce(F.floor(F.try_divide(F.col(demand), F.col("source_size"))), F.lit(0))
    rest = F.col(demand) - rounds * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col(before)))
    return rows.select(
        *sizes.columns,
        "source_size",
        "target",
        "quota",
        (rounds * F.col("size") + part).cast("bigint").alias("taken"),
        F.when(F.col("size") > 0, rounds + (2 * part >= F.col("size")).cast("int")).otherwise(0).cast("int").alias("copies"),
    )
