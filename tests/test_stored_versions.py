"""Stored tables and load marks when a write is stopped part way."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.erasure import departed_accounts, erase_accounts
from ledgerline.plans.incremental import IncrementalLoad, upsert_into
from ledgerline.plans.pipeline import RAW_NAMES, build_models
from ledgerline.plans.sql_models import run_sql_files, statements
from ledgerline.sources.tables import read_table
from ledgerline.sources.warehouse import Warehouse

COLUMNS = "subscription_id string, ingested_at timestamp_ntz"


def stop_during_write(location: str) -> None:
    """Leave what a killed write leaves: a next version with a broken file and no success mark."""
    number = max(int(n.split("-")[1]) for n in os.listdir(location)) + 1
    folder = os.path.join(location, f"version-{number}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000.parquet"), "w") as out:
        out.write("made up for the test: not a Parquet file")


def rows(spark, ids, day):
    return spark.createDataFrame([(k, dt.datetime(2027, 1, day)) for k in ids], COLUMNS)


def test_stopped_upsert_keeps_the_former_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    upsert_into(warehouse, "staging", "merged", "subscription_id", rows(spark, ["a", "b"], 1))
    stop_during_write(warehouse.location("staging", "merged"))
    assert warehouse.read("staging", "merged").count() == 2
    upsert_into(warehouse, "staging", "merged", "subscription_id", rows(spark, ["b", "c"], 2))
    assert sorted(r.subscription_id for r in warehouse.table("staging", "merged").collect()) == ["a", "b", "c"]


def test_stopped_mark_neither_loses_nor_doubles_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load = IncrementalLoad(warehouse, "raw", "usage")
    source = rows(spark, ["a", "b"], 1).unionAll(rows(spark, ["c"], 2))
    load.run(source, dt.datetime(2027, 1, 1))
    stop_during_write(warehouse.location("_marks", "raw.usage"))
    load.run(source)
    load.run(source)
    assert sorted(r.subscription_id for r in load.table().collect()) == ["a", "b", "c"]


def test_warehouses_of_one_catalog_keep_their_names_apart(spark, tmp_path):
    real, trial = Warehouse(spark, str(tmp_path / "real")), Warehouse(spark, str(tmp_path / "trial"), "trial")
    real.overwrite(rows(spark, ["a"], 1), "mart", "kept_apart")
    trial.overwrite(rows(spark, ["b", "c"], 1), "mart", "kept_apart")
    assert spark.table("mart.kept_apart").count() == 1
    assert spark.table("trial_mart.kept_apart").count() == 2


def test_managed_tables_are_not_replaced(spark, tmp_path):
    spark.sql(f"CREATE DATABASE owned_mart LOCATION '{tmp_path}/elsewhere'")
    spark.sql("CREATE TABLE owned_mart.report USING parquet AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="managed"):
        Warehouse(spark, str(tmp_path / "new"), "owned").overwrite(rows(spark, ["a"], 1), "mart", "report")
    assert spark.table("owned_mart.report").count() == 1


def broken(spark):
    """Rows of which the last fails while they are written."""
    stop = F.raise_error(F.lit("stopped"))
    failing = spark.range(1).select(stop.cast("string").alias("subscription_id"), stop.cast("timestamp_ntz").alias("ingested_at"))
    return rows(spark, ["x", "y"], 3).unionByName(failing)


def test_tables_change_together_or_not_at_all(spark, tmp_path):
    warehouse, reader = Warehouse(spark, str(tmp_path)), Warehouse(spark, str(tmp_path))
    for table in ("first", "second"):
        warehouse.overwrite(rows(spark, ["a"], 1), "staging", table)
    with pytest.raises(Exception, match="stopped"), warehouse.together():
        warehouse.overwrite(rows(spark, ["b", "c"], 2), "staging", "first")
        assert warehouse.read("staging", "first").count() == 2
        assert reader.read("staging", "first").count() == 1
        warehouse.overwrite(broken(spark), "staging", "second")
    for store in (warehouse, reader):
        assert [store.read("staging", t).count() for t in ("first", "second")] == [1, 1]
    with warehouse.together():
        for table in ("first", "second"):
            warehouse.overwrite(rows(spark, ["b", "c"], 2), "staging", table)
        assert reader.read("staging", "second").count() == 1
    assert [reader.read("staging", t).count() for t in ("first", "second")] == [2, 2]
    assert spark.table("staging.first").count() == 2


def test_stopped_build_changes_no_model(spark, small, tmp_path):
    class Stopping(Warehouse):
        def _write(self, df, location, mode):
            if "mart_mrr_over_time" in location:
                df = df.withColumn("month", F.when(F.col("month") < "2021-01-01", F.col("month")).otherwise(F.raise_error(F.lit("stopped"))))
            return super()._write(df, location, mode)

    warehouse = Warehouse(spark, str(tmp_path))
    subs = read_table(spark, small, "subscriptions")
    warehouse.overwrite(read_table(spark, small, "accounts"), "raw", "raw_accounts")
    warehouse.overwrite(subs, "raw", "raw_subscriptions")
    build_models(spark, warehouse, "2027-01-01")
    models = [t for t in warehouse.tables() if t[0] != "raw"]
    assert len(models) == 5
    before = {t: warehouse.current(*t) for t in models}
    warehouse.overwrite(subs.limit(10), "raw", "raw_subscriptions")
    with pytest.raises(Exception, match="stopped"):
        build_models(spark, Stopping(spark, str(tmp_path)), "2027-01-01")
    assert {t: warehouse.current(*t) for t in models} == before


def test_old_versions_are_removed_by_their_writer_only(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for day in range(1, 5):
        warehouse.overwrite(rows(spark, ["a"] * day, day), "raw", "kept")
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite(broken(spark), "raw", "kept")
    versions = warehouse.versions("raw", "kept")
    assert Warehouse(spark, str(tmp_path)).remove_old_versions("raw", "kept", 3)[0] == versions[0]
    assert warehouse.versions("raw", "kept") == versions
    for _ in range(2):
        assert warehouse.remove_old_versions("raw", "kept", 3) == []
        assert len(os.listdir(warehouse.location("raw", "kept"))) == 3
    assert [spark.read.parquet(v).count() for v in warehouse.versions("raw", "kept")] == [2, 3, 4]
    with pytest.raises(ValueError):
        warehouse.remove_old_versions("raw", "kept", 0)


def test_statements_end_at_semicolons_outside_quotes_and_comments():
    text = "SELECT ';', \"a;b\", `c;d` -- no; end\n/* nor; here */ FROM t;\n;\n-- only a comment;\nSELECT 'it''s;' "
    assert statements(text)[0].endswith("FROM t") and len(statements(text)) == 2
    assert statements(text)[1].endswith("SELECT 'it''s;'")


def test_sql_files_build_on_each_other(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.overwrite(rows(spark, ["a", "b"], 1), "raw", "things")
    texts = {
        "doubled": "CREATE TEMP VIEW both AS SELECT * FROM things UNION ALL SELECT * FROM things; SELECT * FROM both",
        "counted": "SELECT count(*) AS n, 'x;y' AS text FROM doubled;",
        "failing": "SELECT raise_error('stopped') AS n FROM doubled",
    }
    paths = {}
    for name, text in texts.items():
        paths[name] = str(tmp_path / f"{name}.sql")
        (tmp_path / f"{name}.sql").write_text(text)
    for _ in range(2):
        found = run_sql_files(spark, warehouse, [paths["doubled"], paths["counted"]])
        assert [tuple(r) for r in found.collect()] == [(4, "x;y")]
    with pytest.raises(Exception, match="stopped"):
        run_sql_files(spark, warehouse, [paths["failing"]])
    assert not warehouse.exists("mart", "failing")
    with pytest.raises(FileNotFoundError):
        run_sql_files(spark, warehouse, [paths["doubled"], str(tmp_path / "missing.sql")])


def test_erased_accounts_leave_no_trace(spark, odd, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for name, table in RAW_NAMES.items():
        warehouse.overwrite(read_table(spark, odd, name), "raw", table)
    requests = departed_accounts(read_table(spark, odd, "churn_events"), dt.date(2024, 1, 1))
    gone = {r.account_id for r in requests.collect()}
    subs = {r.subscription_id for r in read_table(spark, odd, "subscriptions").collect() if _folded(r.account_id) in gone}
    assert gone and subs
    for r in erase_accounts(spark, warehouse, requests, "2027-01-01").collect():
        key, wanted = ("subscription_id", subs) if r.table_name == "feature_usage" else ("account_id", gone)
        before = [_folded(x[key]) if wanted is gone else x[key] for x in read_table(spark, odd, r.table_name).collect()]
        erased = sum(k in wanted for k in before)
        assert (r.rows_before, r.rows_erased, r.rows_left) == (len(before), erased, len(before) - erased)
        assert warehouse.read("raw", RAW_NAMES[r.table_name]).count() == r.rows_left
    assert all(r.rows_erased == 0 for r in erase_accounts(spark, warehouse, requests, "2027-01-01").collect())
    assert all(len(os.listdir(warehouse.location(*t))) == 1 for t in warehouse.tables())
    with pytest.raises(RuntimeError, match="earlier versions"):
        erase_accounts(spark, Warehouse(spark, str(tmp_path)), requests, "2027-01-01")


def _folded(text):
    return text and text.strip(" ").lower()
