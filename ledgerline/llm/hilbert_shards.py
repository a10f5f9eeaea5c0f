"""Shards of documents along a Hilbert curve through their metadata.

Each metadata column is one dimension, cut into equally filled ranges. The
Hilbert curve visits all cells of the resulting cube and steps only between
neighbours, so a run of the curve stays small in every dimension at once. The
documents are put in the order of the curve and cut into shards of equal
counts. A reader that filters on any of the columns can then skip most shards,
or most row groups inside them, by their minimum and maximum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.running_places import BUCKET_ROWS, spare_names, with_amount_before
from ledgerline.session import reliable_checkpoint

#: Each dimension is cut into two to this power ranges.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of each row of cell numbers.

    From the highest bit to the lowest, the half of the cube that a dimension
    lies in decides how the smaller cubes inside are mirrored or turned. The
    turned bits, read as a Gray code, count the cells along the curve.
    """
    cells = cells.astype(np.int64).copy()
    dimensions = cells.shape[1]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for k in range(dimensions):
            upper = (cells[:, k] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (cells[:, 0] ^ cells[:, k]) & below)
            cells[:, 0] ^= np.where(upper, below, swap)
            cells[:, k] ^= swap
    index, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for k in range(dimensions):
            parity ^= cells[:, k] >> bit & 1
            index = index << 1 | parity
    return index


def _text_edges(docs: DataFrame, name: str, rows: int) -> list[str]:
    """Texts at which a new range of the column begins, so that ranges are filled as evenly as its values allow."""
    count, part, before = "n_rows", "part", "n_before"
    values = docs.select(F.col(name).alias("value")).groupBy("value").agg(F.count("*").alias(count))
    # parts follow each other in the order of the values, so no task sees them all
    values = reliable_checkpoint(values.repartitionByRange("value").withColumn(part, F.spark_partition_id()))
    placed = with_amount_before(values, [], part, [F.col("value")], F.col(count), before)
    ranges = placed.groupBy(F.floor(F.col(before) * (1 << BITS) / rows).alias("range")).agg(F.min("value").alias("edge"))
    return [r.edge for r in ranges.where("range > 0 and edge is not null").collect()]


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int = 8, key: str = "doc_id") -> DataFrame:
    """Add ``curve`` (place on the curve), ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard).

    Sizes of shards differ by one row at most, and slots count from 0 without
    gaps. ``dimensions`` are text or number columns, ``key`` tells rows of a cell
    apart; both may be null, and nulls come first. Rows that agree in all of
    these columns may take each other's places. All columns are kept, except old
    ones with the new names. An empty table gives no rows.
    """
    docs = docs.drop("curve", "shard", "slot")
    cut, before, place, first, total = spare_names(docs, "bucket", "before", "on_curve", "cell_first", "all_rows")
    texts = [name for name, kind in docs.dtypes if name in dimensions and kind == "string"]
    numbers = [name for name in dimensions if name not in texts]
    shares = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    facts = docs.agg(F.count("*"), *(F.percentile_approx(F.col(n).cast("double"), shares, 1000) for n in numbers)).first()
    rows = facts[0]
    edges = dict(zip(numbers, facts[1:], strict=True)) | {name: _text_edges(docs, name, max(rows, 1)) for name in texts}

    @F.pandas_udf("bigint")
    def curve(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(cells), BITS))

    def cell(name: str) -> Column:
        value = F.col(name)
        above = [value >= e if name in texts else value.cast("double") > e for e in sorted(set(edges[name] or ()))]
        return sum((F.coalesce(x.cast("int"), F.lit(0)) for x in above), F.lit(0))

    on_curve = docs.withColumn("curve", curve(*map(cell, dimensions)))
    placed = on_curve.withColumn(cut, F.pmod(F.xxhash64(key), F.lit(rows // BUCKET_ROWS + 1)))
    placed = with_amount_before(placed, ["curve"], cut, [F.col(key), *map(F.col, dimensions)], F.lit(1), before)
    # one row for each cell of the cube that holds documents
    earlier = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    cells = on_curve.groupBy("curve").agg(F.count("*").alias(total))
    cells = cells.select(F.col("curve").alias(place), F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(first))
    rank = F.col(first) + F.col(before)
    # whole-number division, exact at any number of rows
    scaled = rank * shards
    shard = ((scaled - scaled % F.lit(max(rows, 1))) / F.lit(max(rows, 1))).cast("bigint")
    begins = ((shard * rows + (shards - 1) - (shard * rows + (shards - 1)) % shards) / shards).cast("bigint")
    return placed.join(F.broadcast(cells), F.col("curve") == F.col(place)).select(
        *docs.columns, "curve", shard.cast("int").alias("shard"), (rank - begins).cast("bigint").alias("slot")
    )
