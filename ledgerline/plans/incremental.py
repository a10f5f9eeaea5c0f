"""Incremental maintenance: arrival-time increments, upserts and history.

``IncrementalLoad`` loads a table in increments of arrival time. Each run
reads the committed high-water mark, writes the rows that arrived after it
(up to a cutoff) into a slice named after that mark, and only then commits
the new mark. A run stopped before committing is simply run again: it finds
the same mark and overwrites the same slice, so no row is lost or stored
twice; a repeated run after committing finds nothing new.

Marks are versioned like tables, so a stop while one is written leaves the last
good one. Upserts and history replace a stored table with a version computed
from it and the new rows; the former version stays until the new one is whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.versions import latest_versions, upserted, version_history
from ledgerline.plans import mrr as mrr_plans
from ledgerline.sources.warehouse import Warehouse


class IncrementalLoad:
    """Arrival-time increments of ``source`` into ``layer.table``."""

    def __init__(self, warehouse: Warehouse, layer: str, table: str, stamp: str = "ingested_at"):
        self.warehouse = warehouse
        self.layer = layer
        self.table_name = table
        self.stamp = stamp
        self.location = warehouse.location(layer, table)
        self.mark_name = f"{layer}.{table}"

    def loaded_through(self) -> dt.datetime | None:
        """The committed high-water mark (the latest arrival time loaded)."""
        if not self.warehouse.exists("_marks", self.mark_name):
            return None
        return self.warehouse.read("_marks", self.mark_name).first().loaded_through

    def _commit(self, mark: dt.datetime) -> None:
        row = self.warehouse.spark.createDataFrame([(mark,)], "loaded_through timestamp_ntz")
        self.warehouse.publish(row, "_marks", self.mark_name)

    def run(self, source: DataFrame, upto: dt.datetime | None = None) -> int:
        """Load rows arriving after the mark and at most ``upto`` (all, if None)."""
        mark = self.loaded_through()
        rows = source
        if mark is not None:
            rows = rows.where(F.col(self.stamp) > F.lit(mark).cast("timestamp_ntz"))
        if upto is not None:
            rows = rows.where(F.col(self.stamp) <= F.lit(upto).cast("timestamp_ntz"))
        slice_key = 0 if mark is None else int(mark.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        written = self.warehouse.overwrite_slice(rows, self.layer, self.table_name, f"increment={slice_key}")
        if upto is not None:
            new_mark = upto if mark is None or upto > mark else mark
        else:
            newest = self.table().agg(F.max(self.stamp)).first()[0]
            new_mark = newest if newest is not None else mark
        if new_mark is not None:
            self._commit(new_mark)
        return written

    def table(self) -> DataFrame:
        """Every loaded row, columns as delivered."""
        return self.warehouse.spark.read.parquet(self.location).drop("increment")


def upsert_into(warehouse: Warehouse, layer: str, table: str, key: str, new_rows: DataFrame) -> int:
    """Merge ``new_rows`` into a stored table, keeping the latest version per key."""
    if warehouse.exists(layer, table):
        stored = warehouse.read(layer, table)
        rows = upserted(stored, new_rows.select(*stored.columns), key)
    else:
        rows = latest_versions(new_rows, key)
    return warehouse.overwrite(rows, layer, table)


def append_to_history(warehouse: Warehouse, layer: str, table: str, key: str, new_rows: DataFrame) -> int:
    """Add a delivery to a type-2 history table, closing the versions it supersedes."""
    if warehouse.exists(layer, table):
        stored = warehouse.read(layer, table)
        versions = stored.drop("valid_to", "is_current").withColumnRenamed("valid_from", "ingested_at")
        rows = versions.unionByName(new_rows.select(*versions.columns))
    else:
        rows = new_rows
    return warehouse.overwrite(version_history(rows, key), layer, table)


def refresh_mart(warehouse: Warehouse, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Rebuild the stored mart from the stored (merged) subscriptions."""
    subs = warehouse.read("raw", "raw_subscriptions")
    warehouse.overwrite(mrr_plans.mrr_over_time(subs, as_of), "mart", "mart_mrr_over_time")
    return warehouse.table("mart", "mart_mrr_over_time")
