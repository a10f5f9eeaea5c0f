"""Loading the raw layer and rebuilding the models: the full-refresh pipeline.

Load protocol (all five raw tables):

1. Every delivered input is read, conformed to its declared schema and
   written once to a private staging folder of this run. The write parses
   every field, so a bad value fails here, and counts rows as it goes.
2. Keys of the four keyed tables are checked on the staged copies.
3. Only when every input passed, the raw tables are replaced from the staged
   copies (a columnar copy, no second parse), stamped with one load time per
   table; feature usage rows get dense ids 1..n.

A run that fails in steps 1-2 leaves every stored table as it was. A run that
stops during step 3 or later leaves some tables replaced; running the same
job again overwrites every table, so the end state equals one uninterrupted
run. Models are rebuilt from the stored raw tables, and each model reads the
stored output of the one before it, which also cuts the plan lineage. All models
change in one step, or none does.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.keys import require_unique_key, with_dense_ids
from ledgerline.plans import mrr as mrr_plans
from ledgerline.plans import staging
from ledgerline.schemas import RAW_TABLES, with_load_stamp
from ledgerline.sources.csv import NA_TOKENS, read_delivery
from ledgerline.sources.warehouse import Warehouse

RAW_NAMES = {name: f"raw_{name}" for name in RAW_TABLES}

# Any text may hold a quoted line break, so files are parsed whole, one task for
# each; a large delivery is spread over tasks by coming in many files.


def _missing_inputs(inputs: dict[str, str]) -> list[str]:
    return [name for name in RAW_TABLES if name not in inputs]


def raw_schema(name: str) -> T.StructType:
    """The stored schema of a raw table: generated id (feature usage only), delivered columns, load stamp."""
    schema, key = RAW_TABLES[name]
    stamped = with_load_stamp(schema)
    if key is None:
        return T.StructType([T.StructField("id", T.LongType(), False)] + list(stamped.fields))
    return stamped


def init_layers(warehouse: Warehouse) -> list[str]:
    """Ensure the three namespaces and recreate the five raw tables empty, with their declared types."""
    spark = warehouse.spark
    warehouse.create_layers()
    names = []
    for name in RAW_TABLES:
        warehouse.overwrite(spark.createDataFrame([], raw_schema(name)), "raw", RAW_NAMES[name])
        names.append(f"raw.{RAW_NAMES[name]}")
    return names


def stage_inputs(
    warehouse: Warehouse,
    inputs: dict[str, str],
    run: str,
    fmt: str = "csv",
    na_tokens: tuple[str, ...] = NA_TOKENS,
    tables: tuple[str, ...] | None = None,
) -> dict[str, tuple[str, int]]:
    """Validate and stage deliveries under ``run``; returns table -> (staged location, rows).

    Raises before anything outside this run's staging folder is written.
    """
    spark = warehouse.spark
    names = tables or tuple(RAW_TABLES)
    missing = [n for n in names if n not in inputs]
    if missing:
        raise ValueError(f"no input given for {missing}")
    staged = {}
    for name in names:
        schema, _ = RAW_TABLES[name]
        typed = read_delivery(spark, inputs[name], schema, fmt, na_tokens)
        staged[name] = warehouse.stage(typed, run, name)
    for name in names:
        _, key = RAW_TABLES[name]
        if key:
            require_unique_key(spark.read.parquet(staged[name][0]), None, key, name)
    return staged


def new_run() -> str:
    """A fresh id for one load run's private staging folder."""
    return uuid.uuid4().hex


def ingest_timestamp(df: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Stamp every row of one load with the same ``ingested_at``.

    Without an explicit time, ``localtimestamp()`` is used; Spark evaluates it
    once per query, so all rows of the load share it.
    """
    stamp = F.localtimestamp() if load_time is None else F.lit(load_time).cast("timestamp_ntz")
    return df.withColumn("ingested_at", stamp)


_stamped = ingest_timestamp


def load_raw_layer(
    spark: SparkSession,
    inputs: dict[str, str],
    warehouse: Warehouse,
    fmt: str = "csv",
    na_tokens: tuple[str, ...] = NA_TOKENS,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Empty the five raw tables and load the deliveries; rows loaded per table.

    The run's staged copies are deleted once the raw tables are written, or
    when the load is rejected.
    """
    warehouse.create_layers()
    run = new_run()
    try:
        staged = stage_inputs(warehouse, inputs, run, fmt, na_tokens)
        counts = []
        for name, (location, rows) in staged.items():
            df = _stamped(spark.read.parquet(location), load_time)
            if RAW_TABLES[name][1] is None:
                df = with_dense_ids(df, start=1, pin=False)
            warehouse.overwrite(df, "raw", RAW_NAMES[name])
            counts.append((RAW_NAMES[name], rows))
    finally:
        warehouse.discard_stage(run)
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint")


def append_load(
    spark: SparkSession,
    table: str,
    path: str,
    warehouse: Warehouse,
    fmt: str = "csv",
    na_tokens: tuple[str, ...] = NA_TOKENS,
    load_time: dt.datetime | None = None,
) -> int:
    """Append one delivery to a stored raw table; returns rows appended.

    Keyed tables reject the whole batch when a key is NULL, repeated or
    already stored. Feature usage continues its id after the stored maximum.
    """
    schema, key = RAW_TABLES[table]
    run = new_run()
    try:
        staged = stage_inputs(
            warehouse, {table: path}, run, fmt, na_tokens, tables=(table,)
        )
        location, _ = staged[table]
        stored = warehouse.read("raw", RAW_NAMES[table]) if warehouse.exists("raw", RAW_NAMES[table]) else None
        df = _stamped(spark.read.parquet(location), load_time)
        if key:
            require_unique_key(df, stored, key, table)
        elif stored is not None:
            next_id = stored.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
            df = with_dense_ids(df, start=next_id, pin=False)
        else:
            df = with_dense_ids(df, start=1, pin=False)
        return warehouse.append(df, "raw", RAW_NAMES[table])
    finally:
        warehouse.discard_stage(run)


def build_models(spark: SparkSession, warehouse: Warehouse, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Rebuild the four staging tables and the mart from the stored raw tables.

    All five change in one step at the end, so a stopped build changes none.
    """
    written = []

    def store(df: DataFrame, layer: str, table: str) -> DataFrame:
        written.append((table, warehouse.overwrite(df, layer, table)))
        return warehouse.read(layer, table)

    with warehouse.together():
        store(staging.staging_accounts(warehouse.read("raw", RAW_NAMES["accounts"])), "staging", "staging_accounts")
        periods = staging.subscription_periods(warehouse.read("raw", RAW_NAMES["subscriptions"]))
        periods = store(periods, "staging", "staging_subscription_periods")
        store(staging.month_calendar(periods, as_of), "staging", "staging_months")
        months = store(staging.subscription_months(periods, as_of), "staging", "staging_subscription_months")
        store(mrr_plans.mart_from_subscription_months(months), "mart", "mart_mrr_over_time")
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def full_refresh(
    spark: SparkSession,
    inputs: dict[str, str],
    warehouse: Warehouse,
    as_of: dt.date | str | Column | None = None,
    fmt: str = "csv",
    na_tokens: tuple[str, ...] = NA_TOKENS,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Create the layers, reload the raw tables, rebuild the models; return the stored mart."""
    missing = _missing_inputs(inputs)
    if missing:
        raise ValueError(f"no input given for {missing}")
    load_raw_layer(spark, inputs, warehouse, fmt, na_tokens, load_time)
    build_models(spark, warehouse, as_of)
    return warehouse.table("mart", "mart_mrr_over_time")


def stored_mart_ordered(warehouse: Warehouse) -> DataFrame:
    """The whole stored mart in month order, as an ad-hoc SQL user reads it."""
    name = warehouse.register("mart", "mart_mrr_over_time")
    return warehouse.spark.sql(f"SELECT * FROM {name} ORDER BY month")


def stored_mart_first_months(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """The earliest ``n`` months of the stored mart."""
    return mrr_plans.mart_first_months(warehouse.table("mart", "mart_mrr_over_time"), n)
