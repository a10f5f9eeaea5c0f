"""Erasing accounts from the stored tables, as data protection rules demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.pipeline import RAW_NAMES, build_models
from ledgerline.sources.warehouse import Warehouse


def _folded(column: str) -> Column:
    return F.lower(F.trim(column))


def departed_accounts(churn_events: DataFrame, before: dt.date) -> DataFrame:
    """Accounts whose latest churn date lies before ``before``; ids compare trimmed and ignoring case."""
    latest = churn_events.groupBy(_folded("account_id").alias("account_id")).agg(F.max("churn_date").alias("left_on"))
    return latest.where((F.col("left_on") < F.lit(before)) & F.col("account_id").isNotNull()).select("account_id")


def erase_accounts(
    spark: SparkSession, warehouse: Warehouse, requests: DataFrame, as_of: dt.date | str | Column | None = None
) -> DataFrame:
    """Remove the requested accounts from the five raw tables and rebuild the models; rows erased per table.

    ``requests`` has ``account_id``. Usage goes with the subscriptions of an erased
    account. Rows without an id, or with an unknown one, stay. All tables change in
    one step, so a stopped erasure changes none and is run again. Former versions
    that the same ``warehouse`` object has written are deleted afterwards. If
    others are left, from earlier runs, the erasure ends with an error that names
    them, as their deletion is up to the warehouse's owner.
    """
    wanted = requests.select(_folded("account_id").alias("wanted")).where("wanted is not null").distinct()
    stored = {name: warehouse.read("raw", table) for name, table in RAW_NAMES.items()}
    subs = stored["subscriptions"]
    gone = subs.join(wanted, _folded("account_id") == F.col("wanted"), "left_semi")
    gone = gone.select(F.col("subscription_id").alias("gone")).distinct()
    counts = []
    with warehouse.together():
        for name, rows in stored.items():
            if name == "feature_usage":
                left = rows.join(gone, F.col("subscription_id") == F.col("gone"), "left_anti")
            else:
                left = rows.join(wanted, _folded("account_id") == F.col("wanted"), "left_anti")
            before, after = rows.count(), warehouse.overwrite(left, "raw", RAW_NAMES[name])
            counts.append((name, before, before - after, after))
        build_models(spark, warehouse, as_of)
    foreign = [v for layer, table in warehouse.tables() for v in warehouse.remove_old_versions(layer, table, keep=1)]
    if foreign:
        raise RuntimeError(f"erased, but earlier versions are left to delete: {foreign}")
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
