"""Stored monthly usage against a full rebuild after every load, repeated and stopped loads included."""

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.usage import account_usage_monthly
from ledgerline.plans.usage_refresh import TABLE, apply_usage_load
from ledgerline.sources.tables import read_table
from ledgerline.sources.warehouse import Warehouse

from .helpers import assert_same_rows, spark_rows

TRACES = ("first_load", "last_load", "first_usage_count")


def stored(warehouse):
    return {(r.account_id, r.month): r for r in warehouse.read("mart", TABLE).collect()}


def test_table_follows_the_loads(spark, odd, tmp_path):
    usage, subs = read_table(spark, odd, "feature_usage"), read_table(spark, odd, "subscriptions")
    warehouse = Warehouse(spark, str(tmp_path), "usage_refresh_test")
    usage = usage.withColumn("year", F.year("ingested_at"))
    years = sorted(r.year for r in usage.select("year").distinct().collect())
    assert len(years) > 1
    first, before = {}, {}
    for year in years:
        load = usage.where(F.col("year") == year)
        apply_usage_load(warehouse, year, load, subs)
        expected = account_usage_monthly(usage.where(F.col("year") <= year), subs)
        assert_same_rows(spark_rows(warehouse.read("mart", TABLE).drop(*TRACES)), spark_rows(expected), str(year))
        brought = {(r.account_id, r.month) for r in account_usage_monthly(load, subs).collect()}
        now = stored(warehouse)
        assert all(now[key] == row for key, row in before.items() if key not in brought)
        for key in brought:
            first.setdefault(key, (year, now[key].usage_count))
            assert (now[key].first_load, now[key].first_usage_count, now[key].last_load) == (*first[key], year)
        before = now
    apply_usage_load(warehouse, years[0], usage.where(F.col("year") == years[0]), subs)
    assert stored(warehouse) == before


def test_stopped_load_changes_nothing(spark, odd, tmp_path):
    class Stopping(Warehouse):
        def _write(self, df, location, mode):
            if f"mart/{TABLE}" in location:
                df = df.withColumn("errors", F.raise_error(F.lit("stopped")).cast("bigint"))
            return super()._write(df, location, mode)

    usage, subs = read_table(spark, odd, "feature_usage"), read_table(spark, odd, "subscriptions")
    early, late = usage.where("year(ingested_at) <= 2024"), usage.where("year(ingested_at) > 2024")
    warehouse = Warehouse(spark, str(tmp_path), "usage_refresh_test")
    apply_usage_load(warehouse, 1, early, subs)
    tables = {t: warehouse.current(*t) for t in warehouse.tables()}
    with pytest.raises(Exception, match="stopped"):
        apply_usage_load(Stopping(spark, str(tmp_path), "usage_refresh_test"), 2, late, subs)
    assert {t: warehouse.current(*t) for t in warehouse.tables()} == tables
    apply_usage_load(warehouse, 2, late, subs)
    rows = spark_rows(warehouse.read("mart", TABLE).drop(*TRACES))
    assert_same_rows(rows, spark_rows(account_usage_monthly(usage, subs)))


def test_job_loads_every_year(spark, odd):
    found = jobs.account_usage_refresh(spark, odd).drop(*TRACES)
    assert_same_rows(spark_rows(found), spark_rows(jobs.account_usage_monthly(spark, odd)))
