"""Applying subscription deliveries as a stream.

Each micro-batch is merged into the stored subscription table, which is replaced
by its next version in one step. A batch that is replayed after a restart changes
nothing: versions are chosen by load time, and exact repeats collapse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.incremental import upsert_into
from ledgerline.schemas import SUBSCRIPTIONS, with_load_stamp
from ledgerline.sources.warehouse import Warehouse


def updates_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(with_load_stamp(SUBSCRIPTIONS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_upserts(stream: DataFrame, warehouse: Warehouse, trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving rows into ``raw.raw_subscriptions`` of ``warehouse``, batch by batch."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # a micro-batch belongs to a session of its own
        stored = warehouse.with_session(batch.sparkSession)
        upsert_into(stored, "raw", "raw_subscriptions", "subscription_id", batch)

    return (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(warehouse.root, "_progress", "raw_subscriptions"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
