"""Rows are dealt over tasks before they grow in number or are held in memory."""

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import spread
from ledgerline.plans.mrr import account_month_parts, with_previous_mrr
from ledgerline.plans.recommendations import feature_recommendations
from ledgerline.plans.revenue import account_mrr_movements
from ledgerline.plans.usage import account_feature_usage, distinct_usage, rolling_28d_usage
from ledgerline.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _window_tasks_are_given(df) -> bool:
    """Whether the rows of the plan's windows come from shuffles whose partitions Spark doesn't join."""
    below = [part.partition("Exchange")[2].splitlines()[0] for part in _plan(df).split("- Window ")[1:]]
    return bool(below) and all("REPARTITION_BY_NUM" in exchange for exchange in below)


def _months(spark):
    return spark.range(3).selectExpr(
        "string(id) account_id", "date'2026-01-01' month", "cast(id as decimal(18,2)) mrr_amount",
        "true is_new_mrr_month", "false is_churned_mrr_month",
    )


def test_account_months_are_summed_after_the_shuffle(spark):
    above, exchange, below = _plan(account_month_parts(_months(spark))).rpartition("Exchange")
    assert exchange and "HashAggregate" in above and "HashAggregate" not in below


def test_accounts_stay_spread_for_their_previous_month(spark):
    assert _window_tasks_are_given(with_previous_mrr(account_month_parts(_months(spark))))


def test_accounts_stay_spread_for_their_movements(spark):
    calendar = spark.sql("SELECT date'2026-01-01' AS month_start")
    assert _window_tasks_are_given(account_mrr_movements(_months(spark), calendar))


def test_subscriptions_stay_spread_for_their_trailing_days(spark, small):
    assert _window_tasks_are_given(rolling_28d_usage(read_table(spark, small, "feature_usage")))


def test_months_are_expanded_in_many_tasks(spark, small):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert jobs.subscription_months(spark, small).rdd.getNumPartitions() == tasks > 1


def test_repeats_are_removed_after_the_shuffle(spark, small):
    above, exchange, below = _plan(distinct_usage(read_table(spark, small, "feature_usage"))).rpartition("Exchange")
    assert exchange and "HashAggregate" in above and "HashAggregate" not in below


def test_scores_of_an_account_are_not_shuffled(spark):
    used = spark.createDataFrame([("a", "p"), ("a", "q"), ("b", "p")], "account_id string, feature string")
    model = spark.createDataFrame([("p", "q", 1), ("", "q", 1)], "given string, feature string, share long")
    above, join, _ = _plan(feature_recommendations(used, F.broadcast(model))).partition("BroadcastHashJoin")
    assert join and "Exchange" not in above


def test_a_large_row_group_is_stored_in_parts(spark, tmp_path, monkeypatch):
    spark.range(5000).coalesce(1).write.parquet(str(tmp_path / "table"))
    table = spark.read.parquet(str(tmp_path / "table"))
    assert spread.in_parts(table, str(tmp_path / "unused")) is table
    monkeypatch.setattr(spread, "ROWS_PER_PART", 200)
    parts = spread.in_parts(table, str(tmp_path / "parts"))
    sizes = [r["count"] for r in parts.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) >= 20 and max(sizes) <= 400
    assert sorted(r.id for r in parts.collect()) == list(range(5000))


def test_usage_is_shuffled_once_before_its_accounts_are_joined(spark, small):
    usage, subs = (read_table(spark, small, name) for name in ("feature_usage", "subscriptions"))
    assert _plan(account_feature_usage(usage, F.broadcast(subs))).count("Exchange hashpartitioning") == 1
