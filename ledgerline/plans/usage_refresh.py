"""Monthly usage per account, kept current as usage arrives in loads.

Each load is stored as its own small table of totals per account, month and
feature. A load restates only the account months it has rows for, from the
totals of all loads; the others are carried over as they are, without a join if the
load has no rows for their month at all. The load's totals
and the restated table become visible together, so a load that is stopped leaves
both as they were, and one that is repeated replaces its own totals.

Loads must not share rows: copies of a row belong to the same load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.usage import account_feature_usage, monthly_totals
from ledgerline.sources.warehouse import Warehouse

TABLE = "account_usage_monthly"
LOAD_TABLE = "account_usage_load_"
KEY = ["account_id", "month"]


def _loads(warehouse: Warehouse) -> DataFrame:
    """The stored totals of all loads, with the number of each."""
    names = [name for layer, name in warehouse.tables() if layer == "staging" and name.startswith(LOAD_TABLE)]
    loads = [
        warehouse.read("staging", name).withColumn("load", F.lit(int(name.removeprefix(LOAD_TABLE)))) for name in names
    ]
    return reduce(DataFrame.unionByName, loads)


def _restated(rows: DataFrame) -> DataFrame:
    """Monthly usage from the totals of several loads, with the first and last load of each account month."""
    rows = rows.withColumn("first", F.min("load").over(Window.partitionBy(*KEY)))
    first_count = F.sum(F.when(F.col("load") == F.col("first"), F.col("usage_count")))
    return monthly_totals(
        rows,
        F.min("load").alias("first_load"),
        F.max("load").alias("last_load"),
        first_count.cast("bigint").alias("first_usage_count"),
    )


def apply_usage_load(warehouse: Warehouse, load: int, usage: DataFrame, subscriptions: DataFrame) -> int:
    """Bring the stored table up to date with load number ``load``; returns the rows of the table.

    Loading the same number again replaces what it brought before.
    """
    name = f"{LOAD_TABLE}{load}"
    totals = account_feature_usage(usage, subscriptions).groupBy(*KEY, "feature").agg(
        *(F.sum(c).alias(c) for c in ("rows", "usage_count", "duration_secs", "errors"))
    )
    touched = warehouse.read("staging", name).select(*KEY) if warehouse.exists("staging", name) else None
    with warehouse.together():
        warehouse.overwrite(totals, "staging", name)
        brought = warehouse.read("staging", name).select(*KEY)
        touched = (touched.unionAll(brought) if touched else brought).distinct()
        # one small value for each calendar month
        in_touched_month = F.col("month").isin([r.month for r in touched.select("month").distinct().collect()])
        table = _restated(_loads(warehouse).where(in_touched_month).join(touched, KEY, "left_semi"))
        if warehouse.exists("mart", TABLE):
            stored = warehouse.read("mart", TABLE)
            others = stored.where(in_touched_month).join(touched, KEY, "left_anti")
            table = stored.where(~in_touched_month).unionByName(others).unionByName(table)
        return warehouse.overwrite(table, "mart", TABLE)
