"""Places of rows in an order, for groups of any size.

A window over a whole group would put a dominant group into one task. Here the
order is first cut into buckets. A window runs inside each bucket only, and the
totals of the buckets, one small row each, give every bucket its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a bucket, on average.
BUCKET_ROWS = 10_000


def spare_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, each with underscores in front until no column of ``df`` has it."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def with_amount_before(
    df: DataFrame, group: list[str], bucket: str, order: list[Column], amount: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all earlier rows of the group.

    Rows are ordered by ``bucket``, then by ``order``, which has to tell apart
    all rows whose amounts differ. ``group`` and ``bucket`` may be null.
    """
    total, offset, value, inside = spare_names(df, "bucket_total", "bucket_offset", "row_amount", "inside_bucket")
    keys = [*group, bucket]
    earlier = (Window.unboundedPreceding, -1)
    rows = df.withColumn(value, amount)
    buckets = rows.groupBy(*keys).agg(F.sum(value).alias(total))
    if group:
        over = Window.partitionBy(*group).orderBy(bucket).rowsBetween(*earlier)
    else:
        over = Window.orderBy(bucket).rowsBetween(*earlier)
    names = [f"{offset}_{k}" for k in range(len(keys))]
    buckets = buckets.select(
        F.coalesce(F.sum(total).over(over), F.lit(0)).alias(offset), *(F.col(k).alias(n) for k, n in zip(keys, names))
    )
    rows = rows.withColumn(
        inside,
        F.coalesce(F.sum(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier)), F.lit(0)),
    )
    matching = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    return rows.join(buckets, matching).select(*df.columns, (F.col(offset) + F.col(inside)).alias(name))
