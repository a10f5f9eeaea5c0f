"""Account models: churn classifier, usage segments, expansion propensity and MRR forecast."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import models
from ledgerline.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def churn_run(spark, medium, scratch):
    root = os.path.join(scratch, "churn-model")
    scores = jobs.churn_risk_model(spark, medium, root=root)
    return root, scores


def test_churn_scores_cover_every_account(spark, medium, churn_run):
    root, scores = churn_run
    accounts = spark.read.parquet(os.path.join(medium, "accounts.parquet"))
    assert scores.columns == ["account_id", "churn_score", "is_holdout"]
    assert scores.count() == accounts.count() == scores.select("account_id").distinct().count()
    bad = scores.where(~F.col("churn_score").between(0.0, 1.0) | F.col("churn_score").isNull()).count()
    assert bad == 0
    wrong_holdout = scores.where(
        F.col("is_holdout") != F.substring("account_id", -1, 1).isin("0", "1")
    ).count()
    assert wrong_holdout == 0


def test_churn_model_stores_model_and_auc(spark, churn_run):
    root, _ = churn_run
    assert os.path.isdir(os.path.join(root, "models", "churn_risk"))
    metrics = dict(Warehouse(spark, root).read("mart", "churn_model_metrics").collect())
    assert metrics["holdout_auc"] is not None and metrics["holdout_auc"] > 0.55


def test_probability_expression_matches_fitted_model(spark, medium):
    subs = spark.read.parquet(os.path.join(medium, "subscriptions.parquet"))
    features = models.account_features(
        spark.read.parquet(os.path.join(medium, "accounts.parquet")),
        subs,
        spark.read.parquet(os.path.join(medium, "feature_usage.parquet")),
        spark.read.parquet(os.path.join(medium, "support_tickets.parquet")),
        "2027-01-01",
    )
    model = models.train_churn_model(features)
    assembled = models.assemble(model, features)
    rows = assembled.select("features", models.probability(model, assembled).alias("p")).limit(50).collect()
    logistic = model.stages[-1]
    for row in rows:
        assert row.p == pytest.approx(float(logistic.predictProbability(row.features)[1]), abs=1e-9)


def test_holdout_labels_never_reach_training(spark, medium):
    """Flipping every holdout label leaves all scores unchanged."""
    subs = spark.read.parquet(os.path.join(medium, "subscriptions.parquet"))
    accounts = spark.read.parquet(os.path.join(medium, "accounts.parquet"))
    flipped = accounts.withColumn(
        "churn_flag",
        F.when(models.is_holdout(F.col("account_id")), ~F.col("churn_flag")).otherwise(F.col("churn_flag")),
    )
    usage = spark.read.parquet(os.path.join(medium, "feature_usage.parquet"))
    tickets = spark.read.parquet(os.path.join(medium, "support_tickets.parquet"))

    def scores(accts):
        features = models.account_features(accts, subs, usage, tickets, "2027-01-01")
        model = models.train_churn_model(features)
        return {r.account_id: r.churn_score for r in models.churn_scores(model, features).collect()}

    first, second, again = scores(accounts), scores(flipped), scores(accounts)
    assert first.keys() == second.keys()
    assert all(first[k] == pytest.approx(second[k], abs=1e-12) for k in first)
    assert again == first


def test_usage_segments_assign_each_account_once(spark, medium):
    segments = jobs.account_usage_segments(spark, medium, k=4)
    accounts = spark.read.parquet(os.path.join(medium, "accounts.parquet")).count()
    assert segments.count() == accounts == segments.select("account_id").distinct().count()
    found = {r.segment for r in segments.select("segment").distinct().collect()}
    assert found <= set(range(4)) and len(found) > 1


def test_expansion_propensity_scores_paying_accounts(spark, medium):
    scores = jobs.expansion_propensity(spark, medium)
    assert scores.columns == ["account_id", "expansion_score"]
    assert scores.count() == scores.select("account_id").distinct().count() > 0
    assert scores.where(~F.col("expansion_score").between(0.0, 1.0)).count() == 0


def test_forecast_extends_a_straight_line(spark):
    months = [dt.date(2025 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(1, 19)]
    history = spark.createDataFrame(
        [(s, month, 1000.0 + (10.0 if s == "a" else -5.0) * i) for s in ("a", "b") for i, month in enumerate(months)],
        "segment string, month date, ending_mrr double",
    )
    out = {
        (r.segment, r.month): r.forecast_mrr
        for r in models.mrr_forecast(history, horizon=3, keys=["segment"]).collect()
    }
    assert out[("a", dt.date(2026, 7, 1))] == pytest.approx(1000.0 + 10.0 * 18)
    assert out[("b", dt.date(2026, 9, 1))] == pytest.approx(1000.0 - 5.0 * 20)
    assert len(out) == 6


def test_forecast_job_covers_total_and_segments(spark, small):
    out = jobs.mrr_forecast(spark, small, horizon=4, dimensions=("industry", "country"))
    totals = out.where(F.col("segment_type") == "total").count()
    assert totals == 4
    kinds = {r.segment_type for r in out.select("segment_type").distinct().collect()}
    assert kinds == {"total", "industry", "country"}
    per_segment = out.groupBy("segment_type", "segment").count().where(F.col("count") != 4).count()
    assert per_segment == 0
    assert out.where(F.col("forecast_mrr") < 0).count() == 0


def test_feature_table_counts_match_sql(spark, medium):
    from .helpers import duckdb_rows

    features = jobs.account_model_features(spark, medium)
    got = {r.account_id: (r.subscriptions, r.tickets) for r in features.select("account_id", "subscriptions", "tickets").collect()}
    want = {
        r[0]: (float(r[1]), float(r[2]))
        for r in duckdb_rows(
            medium,
            "SELECT a.account_id, "
            "(SELECT count(*) FROM subscriptions s WHERE s.account_id = a.account_id), "
            "(SELECT count(*) FROM support_tickets t WHERE t.account_id = a.account_id) FROM accounts a",
        )
    }
    assert got == want
    numeric = [c for c in models.NUMERIC]
    assert features.where(" OR ".join(f"{c} IS NULL" for c in numeric)).count() == 0


def test_expansion_model_ranks_held_out_accounts(spark, medium):
    """Trained without the id-based holdout, the model ranks held-out accounts well."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from ledgerline.functions.dates import date_literal, month_start
    from ledgerline.plans import mrr as mrr_plans
    from ledgerline.plans import staging

    def table(name):
        return spark.read.parquet(os.path.join(medium, f"{name}.parquet"))

    subs = table("subscriptions")
    day = date_literal("2027-01-01")
    cutoff = F.add_months(day, -3)
    then = models.features_known_at(table("accounts"), subs, table("feature_usage"), table("support_tickets"), cutoff)
    account_months = mrr_plans.account_mrr(staging.subscription_months(staging.subscription_periods(subs), day))
    data = then.join(models.expansion_labels(account_months, month_start(cutoff), 3), "account_id")
    held = models.is_holdout(F.col("account_id"))
    model = models.churn_pipeline().fit(data.where(~held))
    test = models.assemble(model, data.where(held))
    scored = test.select(models.probability(model, test).alias("rawPrediction"), "label")
    assert BinaryClassificationEvaluator().evaluate(scored) >= 0.7


def test_features_known_at_hide_later_facts(spark):
    # Made-up account with one subscription that ends and one that starts after the cutoff.
    accounts = spark.createDataFrame(
        [("A-1", "n", "tech", "DE", dt.date(2024, 1, 1), "ads", "pro", 1, False, False)],
        "account_id string, account_name string, industry string, country string, signup_date date, "
        "referral_source string, plan_tier string, seats int, is_trial boolean, churn_flag boolean",
    )
    subs = spark.createDataFrame(
        [
            ("S-1", "A-1", dt.date(2024, 1, 1), dt.date(2024, 9, 1), 10.0, False, False),
            ("S-2", "A-1", dt.date(2024, 8, 1), None, 20.0, True, False),
        ],
        "subscription_id string, account_id string, start_date date, end_date date, mrr_amount double, "
        "upgrade_flag boolean, downgrade_flag boolean",
    )
    usage = spark.createDataFrame(
        [("S-1", dt.date(2024, 5, 1), "chat", 3, 0), ("S-1", dt.date(2024, 7, 1), "chat", 4, 1)],
        "subscription_id string, usage_date date, feature_name string, usage_count int, error_count int",
    )
    tickets = spark.createDataFrame(
        [("A-1", dt.datetime(2024, 5, 31, 23), None, None, False, 3), ("A-1", dt.datetime(2024, 6, 2), None, None, True, 4)],
        "account_id string, submitted_at timestamp_ntz, closed_at timestamp_ntz, resolution_time_hours double, "
        "escalation_flag boolean, satisfaction_score int",
    )
    (row,) = models.features_known_at(accounts, subs, usage, tickets, F.lit(dt.date(2024, 6, 1))).collect()
    assert (row.subscriptions, row.ended_subscriptions, row.open_subscriptions) == (1.0, 0.0, 1.0)
    assert (row.usage_rows, row.usage_count, row.tickets) == (1.0, 3.0, 1.0)
