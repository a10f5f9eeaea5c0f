"""Streaming daily usage totals, late-row capture, error alerts and de-duplication.

Lateness is judged per row, from the row's own arrival time and usage date,
not from the progress of the stream: a row is late when its usage date is
unknown or it arrived more than ``allowed_lateness`` days after the day of
use. Late rows are diverted unchanged to a late-row table (a file sink, which
commits each micro-batch exactly once); the rest feed a running aggregation
by day and feature whose state holds one row per (day, feature), a size set
by the calendar and the feature catalogue rather than by the data volume.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.labels import canonical_label
from ledgerline.schemas import FEATURE_USAGE, with_load_stamp

USAGE_COLUMNS = [f.name for f in FEATURE_USAGE.fields] + ["ingested_at"]


def usage_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Feature usage files arriving in ``path`` (Parquet), oldest first."""
    reader = spark.readStream.schema(with_load_stamp(FEATURE_USAGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def is_late(allowed_lateness: int) -> Column:
    """True when the usage date is unknown or the row arrived too long after it."""
    return F.col("usage_date").isNull() | (
        F.datediff(F.to_date("ingested_at"), F.col("usage_date")) > F.lit(allowed_lateness)
    )


def daily_totals(rows: DataFrame) -> DataFrame:
    """Rows, uses and errors per usage day and normalised feature (NULL as 0)."""
    return rows.groupBy("usage_date", canonical_label("feature_name").alias("feature")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("usage_count"), F.lit(0))).cast("bigint").alias("usage_count"),
        F.sum(F.coalesce(F.col("error_count"), F.lit(0))).cast("bigint").alias("errors"),
    )


def error_alerts(totals: DataFrame, threshold: float = 0.5, min_uses: int = 100) -> DataFrame:
    """Days and features with enough uses whose error rate exceeds ``threshold``."""
    rate = F.col("errors").cast("double") / F.col("uses").cast("double")
    return (
        totals.select("usage_date", "feature", F.col("usage_count").alias("uses"), "errors")
        .where((F.col("uses") >= min_uses) & (rate > threshold))
        .withColumn("error_rate", rate)
    )


def _overwrite_into(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The complete result of every micro-batch replaces the table, so a
        # replayed batch rewrites the same rows.
        batch.write.mode("overwrite").parquet(path)

    return write


@dataclass
class DailyUsageLayout:
    """Where a daily-usage job keeps its outputs and progress."""

    root: str

    @property
    def totals(self) -> str:
        return os.path.join(self.root, "daily_totals")

    @property
    def late(self) -> str:
        return os.path.join(self.root, "late_rows")

    @property
    def alerts(self) -> str:
        return os.path.join(self.root, "error_alerts")

    def progress(self, name: str) -> str:
        return os.path.join(self.root, "_progress", name)


def start_daily_usage(
    stream: DataFrame,
    layout: DailyUsageLayout,
    allowed_lateness: int = 7,
    trigger: dict | None = None,
    alert_threshold: float | None = None,
    alert_min_uses: int = 100,
) -> list[StreamingQuery]:
    """Start the late-row capture and the daily totals (and optionally alerts)."""
    trigger = trigger or {"availableNow": True}
    late = is_late(allowed_lateness)
    queries = [
        stream.where(late)
        .writeStream.format("parquet")
        .option("path", layout.late)
        .option("checkpointLocation", layout.progress("late_rows"))
        .outputMode("append")
        .trigger(**trigger)
        .start(),
        daily_totals(stream.where(~late))
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite_into(layout.totals))
        .option("checkpointLocation", layout.progress("daily_totals"))
        .trigger(**trigger)
        .start(),
    ]
    if alert_threshold is not None:
        queries.append(
            error_alerts(daily_totals(stream.where(~late)), alert_threshold, alert_min_uses)
            .writeStream.outputMode("complete")
            .foreachBatch(_overwrite_into(layout.alerts))
            .option("checkpointLocation", layout.progress("error_alerts"))
            .trigger(**trigger)
            .start()
        )
    return queries


def start_dedup(
    stream: DataFrame, path: str, progress: str, trigger: dict | None = None, disorder: str | None = None
) -> StreamingQuery:
    """Append each distinct usage row once to a file sink.

    Repeats share their arrival time. If rows come in order of arrival, or at most
    ``disorder`` (such as ``"1 hour"``) behind newer ones, the state forgets all
    older rows, and its size does not depend on the length of the stream. Rows
    further behind would be dropped.

    By default, rows may come in any order and however late, so the state keeps a
    key for every distinct row. It lives in the checkpoint folder, not in memory
    alone, if the session uses the RocksDB state store.
    """
    trigger = trigger or {"availableNow": True}
    key = USAGE_COLUMNS
    if disorder:
        # a watermark needs a point in time, not a local one
        stream = stream.withColumn("_arrived", F.col("ingested_at").cast("timestamp")).withWatermark("_arrived", disorder)
        key = [*key, "_arrived"]
    return (
        stream.dropDuplicates(key)
        .drop("_arrived")
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", progress)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
