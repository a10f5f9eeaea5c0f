"""Approximate reports: sketches that stay cheap at full scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both build small
per-task sketches that merge after the shuffle, so no group's raw values are
ever gathered in one place. Heavy hitters need no sketch: a counting
aggregation combines map-side to one row per subscription before the
shuffle, and the threshold is a scalar subquery over the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.functions.labels import canonical_label
from ledgerline.plans.support import hours_between
from ledgerline.plans.usage import distinct_usage

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_feature_reach(usage: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct subscriptions per feature and month of use."""
    rows = usage.select(
        canonical_label("feature_name").alias("feature"),
        month_start("usage_date").alias("month"),
        "subscription_id",
    ).where(F.col("feature").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("feature", "month").agg(
        F.approx_count_distinct("subscription_id", rsd).alias("approx_subscriptions")
    )


def approx_usage_duration_quantiles(usage: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of usage duration per feature."""
    rows = distinct_usage(usage).select(
        canonical_label("feature_name").alias("feature"), "usage_duration_secs"
    ).where(F.col("feature").isNotNull() & F.col("usage_duration_secs").isNotNull())
    q = F.percentile_approx("usage_duration_secs", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("feature").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(
        "feature",
        "rows",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_ticket_resolution_quantiles(tickets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile hours to close, per priority and month."""
    closed = tickets.where(
        F.col("submitted_at").isNotNull()
        & F.col("closed_at").isNotNull()
        & (F.col("closed_at") >= F.col("submitted_at"))
    ).select(
        canonical_label("priority").alias("priority"),
        month_start(F.to_date("submitted_at")).alias("month"),
        hours_between("submitted_at", "closed_at").alias("hours"),
    )
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    out = closed.groupBy("priority", "month").agg(F.count(F.lit(1)).alias("tickets"), q.alias("q"))
    return out.select("priority", "month", "tickets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_hitter_subscriptions(usage: DataFrame, phi: float = 0.01) -> DataFrame:
    """Subscriptions holding at least a ``phi`` share of all usage rows (NULL is one value)."""
    total = usage.select(F.count(F.lit(1))).scalar()
    counts = usage.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(phi) * total)
