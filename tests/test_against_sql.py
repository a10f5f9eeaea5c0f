"""Each job against its plain-SQL statement, run by DuckDB on the same export."""

import os

import pytest

from ledgerline import jobs
from ledgerline.plans.sql_text import load_sql

from .helpers import assert_same_rows, duckdb_rows, spark_rows

AS_OF = "DATE '2027-01-01'"

# job name -> (job, job keyword arguments, SQL statement name, SQL parameters)
CASES = {
    "staging_accounts": (jobs.staging_accounts, {}, "staging_accounts", {}),
    "subscription_periods": (jobs.subscription_periods, {}, "subscription_periods", {}),
    "ticket_sla_breaches": (jobs.ticket_sla_breaches, {}, "ticket_sla_breaches", {}),
    "trial_conversion": (jobs.trial_conversion, {}, "trial_conversion", {}),
    "plan_tier_transitions": (jobs.plan_tier_transitions, {}, "plan_tier_transitions", {}),
    "feature_usage_dedup": (jobs.feature_usage_dedup, {}, "feature_usage_dedup", {}),
    "feature_adoption_monthly": (jobs.feature_adoption_monthly, {}, "feature_adoption_monthly", {}),
    "daily_active_subscriptions": (jobs.daily_active_subscriptions, {}, "daily_active_subscriptions", {}),
    "usage_stickiness": (jobs.usage_stickiness, {}, "usage_stickiness", {}),
    "account_usage_monthly": (jobs.account_usage_monthly, {}, "account_usage_monthly", {}),
    "feature_error_rates": (jobs.feature_error_rates, {}, "feature_error_rates", {}),
    "rolling_28d_usage": (jobs.rolling_28d_usage, {}, "rolling_28d_usage", {}),
    "feature_pairs": (jobs.feature_pairs, {}, "feature_pairs", {}),
    "top_subscriptions_by_usage": (jobs.top_subscriptions_by_usage, {}, "top_subscriptions_by_usage", {"k": "10"}),
    "usage_before_churn": (jobs.usage_before_churn, {}, "usage_before_churn", {}),
    "late_arrival_report": (jobs.late_arrival_report, {}, "late_arrival_report", {}),
    "ticket_monthly_summary": (jobs.ticket_monthly_summary, {}, "ticket_monthly_summary", {}),
    "ticket_backlog_daily": (
        jobs.ticket_backlog_daily,
        {},
        "ticket_backlog_daily",
        {"through": "(SELECT CAST(max(ingested_at) AS DATE) FROM support_tickets)"},
    ),
    "ticket_anomalies": (jobs.ticket_anomalies, {}, "ticket_anomalies", {}),
    "churn_reason_monthly": (jobs.churn_reason_monthly, {}, "churn_reason_monthly", {}),
    "churn_event_checks": (jobs.churn_event_checks, {}, "churn_event_checks", {}),
    "column_profile": (jobs.column_profile, {}, "column_profile", {}),
    "label_variants": (jobs.label_variants, {}, "label_variants", {}),
    "referential_integrity_report": (jobs.referential_integrity_report, {}, "referential_integrity_report", {}),
    "subscription_anomalies": (jobs.subscription_anomalies, {}, "subscription_anomalies", {}),
    "subscription_upsert": (jobs.subscription_upsert, {}, "subscription_upsert", {}),
    "subscription_history": (jobs.subscription_history, {}, "subscription_history", {}),
    "subscription_change_audit": (jobs.subscription_change_audit, {}, "subscription_change_audit", {}),
    "primary_key_check": (jobs.primary_key_check, {}, "primary_key_check", {}),
    "date_bounds": (jobs.date_bounds, {}, "date_bounds", {"as_of": jobs.EXPORT_DATE_SQL}),
    "heavy_hitter_subscriptions": (jobs.heavy_hitter_subscriptions, {}, "heavy_hitter_subscriptions", {"phi": "0.01"}),
    "stored_subscription_upsert": (jobs.stored_subscription_upsert, {}, "subscription_upsert", {}),
    "stored_subscription_history": (jobs.stored_subscription_history, {}, "subscription_history", {}),
}

#: Statements over subscription months, which the mart's hand-worked cases test; they get the job's own rows.
ON_MONTHS = {
    "plan_mix_monthly": (jobs.plan_mix_monthly, {}, "plan_mix_monthly", {"as_of": jobs.EXPORT_DATE_SQL}),
    "signup_cohort_mrr": (jobs.signup_cohort_mrr, {}, "signup_cohort_mrr", {"as_of": jobs.EXPORT_DATE_SQL}),
    "net_revenue_retention": (
        jobs.net_revenue_retention,
        {},
        "net_revenue_retention",
        {"as_of": jobs.EXPORT_DATE_SQL},
    ),
    "logo_counts_monthly": (jobs.logo_counts_monthly, {}, "logo_counts_monthly", {"as_of": jobs.EXPORT_DATE_SQL}),
    "account_mrr_movements": (
        jobs.account_mrr_movements,
        {},
        "account_mrr_movements",
        {"as_of": jobs.EXPORT_DATE_SQL},
    ),
    "top_accounts_by_mrr": (
        jobs.top_accounts_by_mrr,
        {},
        "top_accounts_by_mrr",
        {"as_of": jobs.EXPORT_DATE_SQL, "k": "10"},
    ),
    "top_accounts_by_mrr_3": (
        jobs.top_accounts_by_mrr,
        {"k": 3},
        "top_accounts_by_mrr",
        {"as_of": jobs.EXPORT_DATE_SQL, "k": "3"},
    ),
    "paying_spells": (jobs.paying_spells, {}, "paying_spells", {"as_of": jobs.EXPORT_DATE_SQL}),
    "churn_survival_by_cohort": (
        jobs.churn_survival_by_cohort,
        {},
        "churn_survival_by_cohort",
        {"as_of": jobs.EXPORT_DATE_SQL},
    ),
    "account_support_monthly": (
        jobs.account_support_monthly,
        {},
        "account_support_monthly",
        {"as_of": jobs.EXPORT_DATE_SQL},
    ),
    "churn_revenue_lost": (jobs.churn_revenue_lost, {}, "churn_revenue_lost", {"as_of": jobs.EXPORT_DATE_SQL}),
    "account_360": (jobs.account_360, {}, "account_360", {"as_of": jobs.EXPORT_DATE_SQL}),
}


@pytest.mark.parametrize("export", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, export, name):
    folder = request.getfixturevalue(export)
    job, kwargs, sql_name, params = CASES[name]
    actual = spark_rows(job(spark, folder, **kwargs))
    expected = duckdb_rows(folder, load_sql(sql_name, **params))
    assert_same_rows(actual, expected, f"{name}@{export}")


@pytest.mark.parametrize("export", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(ON_MONTHS))
def test_job_on_months_matches_sql(spark, request, scratch, export, name):
    folder = request.getfixturevalue(export)
    months = os.path.join(scratch, f"months-{export}")
    if not os.path.exists(months):
        jobs.subscription_months(spark, folder).write.parquet(months)
        jobs.month_calendar(spark, folder).write.parquet(f"{months}-calendar")
    job, kwargs, sql_name, params = ON_MONTHS[name]
    months, calendar = (f"(SELECT * FROM read_parquet('{path}/*.parquet'))" for path in (months, f"{months}-calendar"))
    sql = load_sql(sql_name, subscription_months=months, month_calendar=calendar, **params)
    assert_same_rows(spark_rows(job(spark, folder, **kwargs)), duckdb_rows(folder, sql), f"{name}@{export}")
