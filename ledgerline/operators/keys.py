"""Primary-key checks and dense surrogate ids for tables Spark stores without constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _as_column(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def key_violations(new_rows: DataFrame, stored_rows: DataFrame | None, key: str) -> DataFrame:
    """Keys that would break the primary key if ``new_rows`` were appended.

    One row per key value occurring more than once across new and stored rows
    (exact repeats count), plus a NULL row when any new row has a NULL key,
    with its occurrences on each side. Counting is a map-side-combined
    aggregation, so a heavily repeated key costs no more than any other.
    """
    tagged = new_rows.select(F.col(key), F.lit(1).alias("_new"), F.lit(0).alias("_stored"))
    if stored_rows is not None:
        tagged = tagged.unionByName(stored_rows.select(F.col(key), F.lit(0).alias("_new"), F.lit(1).alias("_stored")))
    counts = tagged.groupBy(key).agg(
        F.sum("_new").cast("bigint").alias("new_rows"), F.sum("_stored").cast("bigint").alias("stored_rows")
    )
    bad = (F.col(key).isNull() & (F.col("new_rows") > 0)) | (
        F.col(key).isNotNull() & (F.col("new_rows") + F.col("stored_rows") > 1)
    )
    return counts.where(bad)


class KeyViolation(ValueError):
    """Raised when a load would break a primary key."""


def require_unique_key(new_rows: DataFrame, stored_rows: DataFrame | None, key: str, table: str) -> None:
    """Raise before writing when any key violation exists (only a sample reaches the driver)."""
    sample = key_violations(new_rows, stored_rows, key).limit(5).collect()
    if sample:
        shown = ", ".join(f"{r[key]!r} (new {r.new_rows}, stored {r.stored_rows})" for r in sample)
        raise KeyViolation(f"{table}: primary key {key} violated, e.g. {shown}")


def with_dense_ids(df: DataFrame, start: int | Column = 1, id_col: str = "id", pin: bool = True) -> DataFrame:
    """Number every row ``start .. start + n - 1`` without a single-partition sort.

    Rows are first pinned with a reliable checkpoint (in the session's
    checkpoint folder), so partitions and row order are identical in both
    passes even if an executor is lost. Pass one counts rows per partition
    (one small row per partition); running offsets over those counts are
    broadcast - their size is the partition count - and pass two adds each
    row's offset to its position inside its partition.

    ``pin=False`` skips the checkpoint for inputs that are already a plain
    scan of stored files, whose partitions are stable by construction.
    ``start`` may be a column, e.g. a scalar subquery for "after the stored
    maximum".
    """
    pinned = reliable_checkpoint(df) if pin else df
    mask = (1 << _POSITION_BITS) - 1
    tagged = pinned.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(mask)).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (_as_column(start).cast("bigint") + F.col("_offset") + F.col("_pos")).alias(id_col), *df.columns
    )
