"""Loading delivered CSV files: binding, NULL tokens, conversions, keys and atomicity."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from ledgerline.operators.keys import KeyViolation
from ledgerline.plans import pipeline
from ledgerline.plans.mrr import mrr_over_time
from ledgerline.schemas import ACCOUNTS, CHURN_EVENTS, SUPPORT_TICKETS
from ledgerline.sources.csv import SchemaMismatch, read_delivery
from ledgerline.sources.warehouse import Warehouse

LOAD_TIME = dt.datetime(2027, 1, 8, 6, 0, 0)


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def tmp(scratch):
    return tempfile.mkdtemp(dir=scratch)


# Made-up account rows for the tests.
ACCOUNTS_CSV = (
    "country,account_id,account_name,industry,signup_date,referral_source,plan_tier,seats,is_trial,churn_flag\n"
    'NA,A-000000001,"Acme, Inc.", FinTech ,2024-01-05,ads,Pro,4.0,True,FALSE\n'
    "DE,A-000000002,N/A,null,,None,Basic,4.5,false,\n"
)


def test_header_binds_by_name_and_tokens_become_null(spark, tmp):
    rows = read_delivery(spark, write(tmp, "a.csv", ACCOUNTS_CSV), ACCOUNTS).orderBy("account_id").collect()
    first, second = rows
    assert first.account_name == "Acme, Inc."
    assert first.industry == " FinTech "
    assert first.country is None  # NA is a NULL token by default
    assert first.seats == 4 and second.seats == 5
    assert first.is_trial is True and first.churn_flag is False
    assert second.account_name is None and second.industry is None and second.referral_source is None
    assert second.signup_date is None and second.churn_flag is None
    kept = read_delivery(spark, os.path.join(tmp, "a.csv"), ACCOUNTS, na_tokens=("",)).orderBy("account_id").first()
    assert kept.country == "NA"


def test_missing_column_is_null_and_unknown_column_fails(spark, tmp):
    path = write(tmp, "m.csv", "account_id,account_name\nA-1,x\n")
    row = read_delivery(spark, path, ACCOUNTS).first()
    assert row.account_id == "A-1" and row.seats is None and row.signup_date is None
    bad = write(tmp, "u.csv", "account_id,shoe_size\nA-1,9\n")
    with pytest.raises(SchemaMismatch):
        read_delivery(spark, bad, ACCOUNTS)


@pytest.mark.parametrize("multi_line", [True, False])
def test_each_file_of_a_folder_binds_by_its_own_header(spark, tmp, multi_line):
    # Made-up files: the second orders its columns differently, the third lacks one.
    folder = tempfile.mkdtemp(dir=tmp, prefix="two parts ")
    write(folder, "1.csv", "account_id,account_name,country\nA-1,One,DE\n")
    write(folder, "2.csv", "account_name,country,account_id\nTwo,FR,A-2\n")
    write(folder, "3.csv", "account_name,account_id\nThree,A-3\n")
    rows = read_delivery(spark, folder, ACCOUNTS, multi_line=multi_line).orderBy("account_id").collect()
    assert [(r.account_id, r.account_name, r.country) for r in rows] == [
        ("A-1", "One", "DE"),
        ("A-2", "Two", "FR"),
        ("A-3", "Three", None),
    ]


def test_quoted_text_with_commas_quotes_and_line_breaks(spark, tmp):
    # Made-up feedback for the test.
    text = 'Too "costly", leaving\nsecond line 😀'
    quoted = '"' + text.replace('"', '""') + '"'
    csv = (
        "churn_event_id,account_id,churn_date,reason_code,refund_amount_usd,preceding_upgrade_flag,"
        "preceding_downgrade_flag,is_reactivation,feedback_text\n"
        f"CE-1,A-1,2024-02-01,pricing,12.50,true,false,false,{quoted}\n"
        "CE-2,A-2,2024-02-02,,,,,,\n"
    )
    rows = read_delivery(spark, write(tmp, "c.csv", csv), CHURN_EVENTS).orderBy("churn_event_id").collect()
    assert len(rows) == 2
    assert rows[0].feedback_text == text
    assert rows[0].refund_amount_usd == Decimal("12.50")
    assert rows[1].feedback_text is None and rows[1].reason_code is None


@pytest.mark.parametrize(
    "csv",
    [
        "churn_event_id,account_id,churn_date\nCE-1,A-1,2024-13-45\n",
        "churn_event_id,account_id,churn_date\nCE-1,A-1\n",
        "churn_event_id,account_id,refund_amount_usd\nCE-1,A-1,lots\n",
    ],
    ids=["bad-date", "short-row", "bad-number"],
)
def test_bad_values_fail(spark, tmp, csv):
    with pytest.raises(Exception):
        read_delivery(spark, write(tmp, "bad.csv", csv), CHURN_EVENTS).collect()


def test_ticket_scores_round_half_up(spark, tmp):
    csv = "ticket_id,satisfaction_score,submitted_at\nT-1,4.0,2024-01-01 10:00:00.123456\nT-2,4.5,\nT-3,,\n"
    rows = read_delivery(spark, write(tmp, "t.csv", csv), SUPPORT_TICKETS).orderBy("ticket_id").collect()
    assert [r.satisfaction_score for r in rows] == [4, 5, None]
    assert rows[0].submitted_at == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)


SUBS_HEADER = "subscription_id,account_id,start_date,end_date,mrr_amount\n"
USAGE_HEADER = "usage_id,subscription_id,usage_date,feature_name,usage_count\n"


def deliveries(folder, subs_rows, usage_rows):
    return {
        "accounts": write(folder, "accounts.csv", "account_id,account_name\nA-1,One\nA-2,Two\n"),
        "subscriptions": write(folder, "subscriptions.csv", SUBS_HEADER + subs_rows),
        "feature_usage": write(folder, "feature_usage.csv", USAGE_HEADER + usage_rows),
        "support_tickets": write(folder, "support_tickets.csv", "ticket_id,account_id\nT-1,A-1\n"),
        "churn_events": write(folder, "churn_events.csv", "churn_event_id,account_id\nCE-1,A-2\n"),
    }


GOOD_SUBS = "S-1,A-1,2024-01-15,2024-03-10,100\nS-2,A-2,2024-02-01,,50\n"
GOOD_USAGE = "U-1,S-1,2024-01-20,chat,3\nU-1,S-1,2024-01-20,chat,3\nU-2,S-2,2024-02-02,docs,1\n"


def raw_rows(warehouse, table):
    return sorted(tuple(r) for r in warehouse.read("raw", table).drop("ingested_at").collect())


def test_load_twice_gives_same_rows_and_ids_restart(spark, tmp):
    inputs = deliveries(tmp, GOOD_SUBS, GOOD_USAGE)
    warehouse = Warehouse(spark, os.path.join(tmp, "wh"))
    counts = dict(pipeline.load_raw_layer(spark, inputs, warehouse, load_time=LOAD_TIME).collect())
    assert counts == {
        "raw_accounts": 2,
        "raw_subscriptions": 2,
        "raw_feature_usage": 3,
        "raw_support_tickets": 1,
        "raw_churn_events": 1,
    }
    first = raw_rows(warehouse, "raw_feature_usage")
    assert sorted(r[0] for r in first) == [1, 2, 3]  # repeated usage_id kept with distinct ids
    pipeline.load_raw_layer(spark, inputs, warehouse, load_time=LOAD_TIME)
    assert raw_rows(warehouse, "raw_feature_usage") == first
    stamps = warehouse.read("raw", "raw_subscriptions").select("ingested_at").distinct().collect()
    assert [r.ingested_at for r in stamps] == [LOAD_TIME]


@pytest.mark.parametrize(
    "subs",
    ["S-1,A-1,2024-01-15,,100\nS-1,A-2,2024-02-01,,50\n", ",A-1,2024-01-15,,100\n", "S-1,A-1,2024-13-45,,1\n"],
    ids=["repeated-key", "null-key", "bad-date"],
)
def test_failed_load_changes_nothing(spark, tmp, subs):
    warehouse = Warehouse(spark, os.path.join(tmp, "wh"))
    pipeline.load_raw_layer(spark, deliveries(tmp, GOOD_SUBS, GOOD_USAGE), warehouse, load_time=LOAD_TIME)
    before = {t: raw_rows(warehouse, t) for t in ("raw_accounts", "raw_subscriptions", "raw_feature_usage")}
    bad_dir = tempfile.mkdtemp(dir=tmp)
    with pytest.raises(Exception):
        pipeline.load_raw_layer(spark, deliveries(bad_dir, subs, GOOD_USAGE), warehouse, load_time=LOAD_TIME)
    after = {t: raw_rows(warehouse, t) for t in before}
    assert after == before


def test_missing_file_names_the_path(spark, tmp):
    inputs = deliveries(tmp, GOOD_SUBS, GOOD_USAGE)
    inputs["churn_events"] = os.path.join(tmp, "nowhere.csv")
    with pytest.raises(AnalysisException, match="nowhere.csv"):
        pipeline.load_raw_layer(spark, inputs, Warehouse(spark, os.path.join(tmp, "wh")))


def test_append_keyed_table_twice_fails_and_usage_continues_ids(spark, tmp):
    inputs = deliveries(tmp, GOOD_SUBS, GOOD_USAGE)
    warehouse = Warehouse(spark, os.path.join(tmp, "wh"))
    pipeline.load_raw_layer(spark, inputs, warehouse, load_time=LOAD_TIME)
    with pytest.raises(KeyViolation):
        pipeline.append_load(spark, "subscriptions", inputs["subscriptions"], warehouse)
    assert len(raw_rows(warehouse, "raw_subscriptions")) == 2
    pipeline.append_load(spark, "feature_usage", inputs["feature_usage"], warehouse)
    ids = sorted(r[0] for r in raw_rows(warehouse, "raw_feature_usage"))
    assert ids == [1, 2, 3, 4, 5, 6]


def test_full_refresh_equals_mart_on_loaded_subscriptions(spark, tmp):
    inputs = deliveries(tmp, GOOD_SUBS, GOOD_USAGE)
    warehouse = Warehouse(spark, os.path.join(tmp, "wh"))
    mart = pipeline.full_refresh(spark, inputs, warehouse, "2024-12-15", load_time=LOAD_TIME).collect()
    expected = mrr_over_time(warehouse.read("raw", "raw_subscriptions"), "2024-12-15").collect()
    assert sorted(mart) == sorted(expected)
    assert len(mart) == 3
    again = pipeline.full_refresh(spark, inputs, warehouse, "2024-12-15", load_time=LOAD_TIME).collect()
    assert sorted(again) == sorted(mart)
    ordered = pipeline.stored_mart_ordered(Warehouse(spark.newSession(), warehouse.root)).collect()
    assert [r.month for r in ordered] == sorted(r.month for r in mart)
    assert spark.sql("SELECT count(*) AS n FROM staging.staging_subscription_months").first().n > 0


def test_init_layers_empties_raw_tables_with_the_loaded_types(spark, tmp):
    warehouse = Warehouse(spark, os.path.join(tmp, "wh"))
    pipeline.load_raw_layer(spark, deliveries(tmp, GOOD_SUBS, GOOD_USAGE), warehouse, load_time=LOAD_TIME)
    loaded = {t: warehouse.read("raw", t).schema for t in pipeline.RAW_NAMES.values()}
    names = pipeline.init_layers(warehouse)
    assert names == [f"raw.{t}" for t in pipeline.RAW_NAMES.values()]
    other = Warehouse(spark.newSession(), warehouse.root)
    for table, schema in loaded.items():
        stored = other.table("raw", table)
        assert stored.count() == 0
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in schema]


def test_materialized_model_is_read_back_through_the_catalog(spark, tmp):
    warehouse = Warehouse(spark, os.path.join(tmp, "wh"))
    warehouse.create_layers()
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    stored = warehouse.materialize(df, "staging", "numbers")
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "a"), (2, "b")]
    assert sorted(tuple(r) for r in spark.sql("SELECT * FROM staging.numbers").collect()) == [(1, "a"), (2, "b")]
    warehouse.materialize(df.where("n = 2"), "staging", "numbers")
    assert [tuple(r) for r in spark.table("staging.numbers").collect()] == [(2, "b")]


def test_loads_leave_no_staged_copies(spark, tmp):
    warehouse = Warehouse(spark, os.path.join(tmp, "wh"))
    inputs = deliveries(tmp, GOOD_SUBS, GOOD_USAGE)
    pipeline.load_raw_layer(spark, inputs, warehouse, load_time=LOAD_TIME)
    pipeline.append_load(spark, "feature_usage", inputs["feature_usage"], warehouse, load_time=LOAD_TIME)
    with pytest.raises(KeyViolation):
        pipeline.append_load(spark, "accounts", inputs["accounts"], warehouse, load_time=LOAD_TIME)
    incoming = os.path.join(warehouse.root, "_incoming")
    assert not os.path.exists(incoming) or os.listdir(incoming) == []


def test_quoted_line_breaks_stay_inside_any_record(spark, tmp):
    # Made-up account whose quoted name holds a line break and a comma.
    inputs = deliveries(tmp, GOOD_SUBS, GOOD_USAGE)
    inputs["accounts"] = write(tmp, "accounts_nl.csv", 'account_id,account_name\nA-1,"One\nLine,two"\nA-2,Two\n')
    warehouse = Warehouse(spark, os.path.join(tmp, "wh"))
    pipeline.load_raw_layer(spark, inputs, warehouse, load_time=LOAD_TIME)
    names = sorted(r.account_name for r in warehouse.read("raw", "raw_accounts").collect())
    assert names == ["One\nLine,two", "Two"]


@pytest.mark.parametrize("column, value", [("signup_date", "2024"), ("signup_date", "2024-02-03 junk"), ("is_trial", "yes"), ("is_trial", "1")])
def test_values_that_do_not_convert_fail(spark, tmp, column, value):
    # Made-up values that a plain cast would take.
    with pytest.raises(Exception):
        read_delivery(spark, write(tmp, "bad.csv", f"account_id,{column}\nA-1,{value}\n"), ACCOUNTS).collect()


def test_line_by_line_files_split_across_tasks(spark, tmp):
    body = "".join(f"U-{i},S-1,2024-01-01,chat,1\n" for i in range(20000))
    path = write(tmp, "usage.csv", USAGE_HEADER + body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        from ledgerline.schemas import FEATURE_USAGE

        split = read_delivery(spark, path, FEATURE_USAGE, multi_line=False)
        whole = read_delivery(spark, path, FEATURE_USAGE, multi_line=True)
        assert split.rdd.getNumPartitions() > 1 and whole.rdd.getNumPartitions() == 1
        assert split.count() == whole.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


@pytest.mark.parametrize("multi_line", [True, False])
def test_short_row_fails_in_both_parsing_modes(spark, tmp, multi_line):
    csv = "account_id,account_name,industry\nA-1,One,tech\nA-2,Two\n"
    with pytest.raises(Exception):
        read_delivery(spark, write(tmp, "short.csv", csv), ACCOUNTS, multi_line=multi_line).collect()
