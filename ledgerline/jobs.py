"""Runnable jobs: read the exported tables from a folder and return a result.

Each function takes ``(spark, folder)`` plus keyword parameters with
defaults, reads only the tables it needs and returns a lazy DataFrame.
``as_of`` (the "today" of the revenue rules) defaults to the export date, the
date of the latest ``ingested_at`` of the subscriptions table, so a rerun on
the same export gives the same rows on any day.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import keys, versions
from ledgerline.operators.spread import in_parts
from ledgerline.plans import (
    account_reports,
    accounting,
    approx,
    churn,
    erasure,
    incremental,
    models,
    pipeline,
    quality,
    recommendations,
    revenue,
    sql_models,
    staging,
    support,
    usage,
    usage_refresh,
)
from ledgerline.plans import mrr as mrr_plans
from ledgerline.functions.dates import date_literal, month_start
from ledgerline.plans.sql_text import sql_path
from ledgerline.sources.tables import TABLE_NAMES, read_table
from ledgerline.session import reliable_checkpoint
from ledgerline.sources.warehouse import Warehouse, default_root

AsOf = dt.date | str | Column | None

# How the default as_of is stated in plain SQL over the same tables.
EXPORT_DATE_SQL = "(SELECT CAST(max(ingested_at) AS DATE) FROM subscriptions)"


def export_date(subscriptions: DataFrame) -> Column:
    """Date of the latest load stamp of a table, as a scalar subquery."""
    return subscriptions.select(F.max("ingested_at").cast("date")).scalar()


def _as_of(subscriptions: DataFrame, as_of: AsOf) -> AsOf:
    return export_date(subscriptions) if as_of is None else as_of


def _subs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscriptions")


def _sm(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    return staging.subscription_months(staging.subscription_periods(subs), _as_of(subs, as_of))


# --- staging models -------------------------------------------------------


def staging_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return staging.staging_accounts(read_table(spark, folder, "accounts"))


def subscription_periods(spark: SparkSession, folder: str) -> DataFrame:
    return staging.subscription_periods(_subs(spark, folder))


def month_calendar(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    return staging.month_calendar(staging.subscription_periods(subs), _as_of(subs, as_of))


def subscription_months(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return _sm(spark, folder, as_of)


# --- the mart -------------------------------------------------------------


def account_mrr_deltas(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return mrr_plans.account_mrr_deltas(_sm(spark, folder, as_of))


def mrr_over_time(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    return mrr_plans.mrr_over_time(subs, _as_of(subs, as_of))


def quick_ratio(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return mrr_plans.quick_ratio(mrr_over_time(spark, folder, as_of))


def mrr_by_segment(spark: SparkSession, folder: str, dimension: str = "industry", as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    accounts = read_table(spark, folder, "accounts")
    return mrr_plans.mrr_by_segment(subs, accounts, dimension, _as_of(subs, as_of))


def mrr_by_plan_tier(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    return mrr_plans.mrr_by_plan_tier(subs, _as_of(subs, as_of))


# --- revenue reports ------------------------------------------------------


def _calendar(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return month_calendar(spark, folder, as_of)


def plan_mix_monthly(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return revenue.plan_mix_monthly(_sm(spark, folder, as_of))


def signup_cohort_mrr(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return revenue.signup_cohort_mrr(_sm(spark, folder, as_of), read_table(spark, folder, "accounts"))


def net_revenue_retention(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return revenue.net_revenue_retention(_sm(spark, folder, as_of), _calendar(spark, folder, as_of))


def logo_counts_monthly(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return revenue.logo_counts_monthly(_sm(spark, folder, as_of), _calendar(spark, folder, as_of))


def account_mrr_movements(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return revenue.account_mrr_movements(_sm(spark, folder, as_of), _calendar(spark, folder, as_of))


def top_accounts_by_mrr(spark: SparkSession, folder: str, k: int = 10, as_of: AsOf = None) -> DataFrame:
    return revenue.top_accounts_by_mrr(_sm(spark, folder, as_of), read_table(spark, folder, "accounts"), k)


def paying_spells(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return revenue.paying_spells(_sm(spark, folder, as_of), _calendar(spark, folder, as_of))


def churn_survival_by_cohort(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return revenue.churn_survival_by_cohort(paying_spells(spark, folder, as_of))


def trial_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.trial_conversion(_subs(spark, folder))


def plan_tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.plan_tier_transitions(_subs(spark, folder))


# --- product usage --------------------------------------------------------


def _usage(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_usage")


def feature_usage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return usage.feature_usage_dedup(_usage(spark, folder))


def feature_adoption_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return usage.feature_adoption_monthly(_usage(spark, folder), _subs(spark, folder))


def daily_active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return usage.daily_active_subscriptions(_usage(spark, folder), _subs(spark, folder))


def usage_stickiness(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_stickiness(_usage(spark, folder))


def account_usage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return usage.account_usage_monthly(_usage(spark, folder), _subs(spark, folder))


def feature_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return usage.feature_error_rates(_usage(spark, folder))


def rolling_28d_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage.rolling_28d_usage(_usage(spark, folder))


def feature_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return usage.feature_pairs(_usage(spark, folder))


def top_subscriptions_by_usage(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return usage.top_subscriptions_by_usage(_usage(spark, folder), k)


def usage_before_churn(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_before_churn(read_table(spark, folder, "churn_events"), _usage(spark, folder), _subs(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return usage.late_arrival_report(_usage(spark, folder))


# --- support --------------------------------------------------------------


def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "support_tickets")


def ticket_sla_breaches(spark: SparkSession, folder: str, targets: dict[str, int] | None = None) -> DataFrame:
    return support.ticket_sla_breaches(_tickets(spark, folder), targets)


def ticket_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return support.ticket_monthly_summary(_tickets(spark, folder))


def ticket_backlog_daily(spark: SparkSession, folder: str, through: AsOf = None) -> DataFrame:
    tickets = _tickets(spark, folder)
    return support.ticket_backlog_daily(tickets, export_date(tickets) if through is None else through)


def account_support_monthly(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return support.account_support_monthly(_tickets(spark, folder), mrr_plans.account_mrr(_sm(spark, folder, as_of)))


def ticket_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return support.ticket_anomalies(_tickets(spark, folder))


# --- churn ----------------------------------------------------------------


def _churn(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "churn_events")


def churn_reason_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_reason_monthly(_churn(spark, folder))


def churn_feedback_terms(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_feedback_terms(_churn(spark, folder))


def churn_revenue_lost(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return churn.churn_revenue_lost(_churn(spark, folder), mrr_plans.account_mrr(_sm(spark, folder, as_of)))


def churn_event_checks(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_event_checks(_churn(spark, folder), read_table(spark, folder, "accounts"), _subs(spark, folder))


def account_360(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    day = _as_of(subs, as_of)
    sm = staging.subscription_months(staging.subscription_periods(subs), day)
    return churn.account_360(
        read_table(spark, folder, "accounts"),
        subs,
        mrr_plans.account_mrr(sm),
        _usage(spark, folder),
        _tickets(spark, folder),
        _churn(spark, folder),
        day,
    )


# --- data quality ---------------------------------------------------------


def _all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in TABLE_NAMES}


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(_all_tables(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_variants(_all_tables(spark, folder))


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_integrity_report(_all_tables(spark, folder))


def duplicate_account_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_account_names(read_table(spark, folder, "accounts"))


def subscription_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.subscription_anomalies(_subs(spark, folder), read_table(spark, folder, "accounts"))


# --- versions and keys ----------------------------------------------------

SUBSCRIPTION_AUDITED_COLUMNS = [
    "account_id",
    "start_date",
    "end_date",
    "plan_tier",
    "seats",
    "mrr_amount",
    "arr_amount",
    "is_trial",
    "upgrade_flag",
    "downgrade_flag",
    "churn_flag",
    "billing_frequency",
    "auto_renew_flag",
]


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscription_updates")


def _subscription_rows(spark: SparkSession, folder: str) -> DataFrame:
    return versions.all_versions(_subs(spark, folder), _updates(spark, folder))


def subscription_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_versions(_subscription_rows(spark, folder), "subscription_id")


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.version_history(_subscription_rows(spark, folder), "subscription_id")


def mart_after_updates(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    merged = versions.latest_versions(_subscription_rows(spark, folder), "subscription_id")
    return mrr_plans.mrr_over_time(merged, _as_of(subs, as_of))


def mrr_as_known_at(
    spark: SparkSession, folder: str, known_at: dt.datetime | str | Column | None = None, as_of: AsOf = None
) -> DataFrame:
    """The mart from the subscription versions loaded by ``known_at``.

    ``known_at`` defaults to the base export's load time, i.e. the mart as it
    was before any later delivery.
    """
    subs = _subs(spark, folder)
    if known_at is None:
        known = subs.select(F.max("ingested_at")).scalar()
    elif isinstance(known_at, Column):
        known = known_at
    else:
        known = F.lit(known_at).cast("timestamp_ntz")
    known_rows = versions.versions_known_at(_subscription_rows(spark, folder), "subscription_id", known)
    return mrr_plans.mrr_over_time(known_rows, _as_of(subs, as_of))


def subscription_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    return versions.change_audit(
        _subs(spark, folder), _updates(spark, folder), "subscription_id", SUBSCRIPTION_AUDITED_COLUMNS
    )


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return keys.key_violations(_updates(spark, folder), _subs(spark, folder), "subscription_id")


def usage_surrogate_ids(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Feature usage numbered ``start..`` in stored order, without a sort or a copy of the table."""
    return keys.with_dense_ids(_usage(spark, folder), start, pin=False)


# --- stored mart ----------------------------------------------------------


def _root_name(job: str, folder: str) -> str:
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return f"{job}-{digest}"


def _warehouse(spark: SparkSession, job: str, folder: str, root: str | None) -> Warehouse:
    """The warehouse at ``root``, or one of the job's own with its own catalog names."""
    if root:
        return Warehouse(spark, root)
    name = _root_name(job, folder)
    return Warehouse(spark, default_root(spark, name), name.replace("-", "_"))


def store_mart(spark: SparkSession, folder: str, warehouse: Warehouse, as_of: AsOf = None) -> int:
    """Compute the mart from the export's subscriptions and store it."""
    return warehouse.overwrite(mrr_over_time(spark, folder, as_of), "mart", "mart_mrr_over_time")


def mart_ordered(spark: SparkSession, folder: str, as_of: AsOf = None, root: str | None = None) -> DataFrame:
    """Store the mart, then read it back with SQL in month order."""
    warehouse = _warehouse(spark, "mart", folder, root)
    store_mart(spark, folder, warehouse, as_of)
    return pipeline.stored_mart_ordered(warehouse.with_session(spark.newSession()))


def mart_first_months(
    spark: SparkSession, folder: str, n: int = 10, as_of: AsOf = None, root: str | None = None
) -> DataFrame:
    """Store the mart, then read its earliest ``n`` months."""
    warehouse = _warehouse(spark, "mart", folder, root)
    store_mart(spark, folder, warehouse, as_of)
    return pipeline.stored_mart_first_months(warehouse, n)


def materialize_table(spark: SparkSession, folder: str, as_of: AsOf = None, root: str | None = None) -> DataFrame:
    """Store the subscription-month staging model and return it as later models see it (through the catalog)."""
    warehouse = _warehouse(spark, "materialize", folder, root)
    warehouse.create_layers()
    return warehouse.materialize(subscription_months(spark, folder, as_of), "staging", "staging_subscription_months")


# --- approximate reports --------------------------------------------------


def approx_feature_reach(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_feature_reach(_usage(spark, folder))


def approx_usage_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_usage_duration_quantiles(_usage(spark, folder))


def approx_ticket_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_ticket_resolution_quantiles(_tickets(spark, folder))


def heavy_hitter_subscriptions(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    return approx.heavy_hitter_subscriptions(_usage(spark, folder), phi)


# --- stored, incrementally maintained tables ------------------------------


def apply_subscription_updates(
    spark: SparkSession, folder: str, root: str | None = None
) -> Warehouse:
    """Store the export's subscriptions, then merge every later delivery into them."""
    warehouse = _warehouse(spark, "subscriptions", folder, root)
    warehouse.create_layers()
    warehouse.overwrite(_subs(spark, folder), "raw", "raw_subscriptions")
    incremental.upsert_into(warehouse, "raw", "raw_subscriptions", "subscription_id", _updates(spark, folder))
    return warehouse


def stored_subscription_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The merged subscription table as stored after applying the deliveries."""
    return apply_subscription_updates(spark, folder, root).table("raw", "raw_subscriptions")


def stored_mart_after_updates(spark: SparkSession, folder: str, as_of: AsOf = None, root: str | None = None) -> DataFrame:
    """Merge the deliveries into the stored subscriptions, then rebuild and store the mart."""
    warehouse = apply_subscription_updates(spark, folder, root)
    return incremental.refresh_mart(warehouse, _as_of(_subs(spark, folder), as_of))


def stored_subscription_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the base export as history, then append the later deliveries."""
    warehouse = _warehouse(spark, "history", folder, root)
    warehouse.create_layers()
    base = versions.version_history(_subs(spark, folder), "subscription_id")
    warehouse.overwrite(base, "staging", "subscription_history")
    incremental.append_to_history(
        warehouse, "staging", "subscription_history", "subscription_id", _updates(spark, folder)
    )
    return warehouse.table("staging", "subscription_history")


def _new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A warehouse for one run."""
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, default_root(spark, name), name)


def stored_version_cleanup(spark: SparkSession, folder: str, keep: int = 3) -> DataFrame:
    """Store the subscriptions after every delivery, remove old versions, and read back what is left."""
    warehouse = _new_warehouse(spark, "cleanup")
    place = ("raw", "raw_subscriptions")
    warehouse.overwrite(_subs(spark, folder), *place)
    updates = _updates(spark, folder)
    # one small value for each delivery
    deliveries = [r[0] for r in updates.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    for delivery in deliveries:
        rows = updates.where(F.col("ingested_at") == F.lit(delivery).cast("timestamp_ntz"))
        incremental.upsert_into(warehouse, *place, "subscription_id", rows)
    stamps = dict(zip(warehouse.versions(*place), enumerate([None, *deliveries]), strict=True))
    warehouse.remove_old_versions(*place, keep)
    left = [
        spark.read.parquet(version).agg(
            F.lit(number).alias("version"),
            F.lit(stamp).cast("timestamp_ntz").alias("delivered_at"),
            F.count("*").alias("rows"),
            F.sum("mrr_amount").cast("decimal(28,2)").alias("mrr"),
        )
        for version, (number, stamp) in stamps.items()
        if version in warehouse.versions(*place)
    ]
    return reduce(DataFrame.unionAll, left)


def erase_accounts(
    spark: SparkSession, folder: str, before: dt.date = dt.date(2024, 1, 1), as_of: AsOf = None
) -> DataFrame:
    """Store the export, then erase all accounts that left before ``before`` for good from every table."""
    warehouse = _new_warehouse(spark, "erasure")
    for name, table in pipeline.RAW_NAMES.items():
        warehouse.overwrite(read_table(spark, folder, name), "raw", table)
    day = _as_of(_subs(spark, folder), as_of)
    pipeline.build_models(spark, warehouse, day)
    requests = erasure.departed_accounts(read_table(spark, folder, "churn_events"), before)
    return erasure.erase_accounts(spark, warehouse, requests, day)


def account_usage_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly usage per account, stored and brought up to date by one load for each year of arrival."""
    warehouse = _new_warehouse(spark, "usage_refresh")
    rows, subs = in_parts(_usage(spark, folder), f"{warehouse.root}/_arrived/feature_usage"), _subs(spark, folder)
    years = [r[0] for r in rows.select(F.year("ingested_at").alias("year")).distinct().orderBy("year").collect()]
    for year in years:
        first, after = (F.lit(dt.datetime(y, 1, 1)).cast("timestamp_ntz") for y in (year, year + 1))
        load = rows.where((F.col("ingested_at") >= first) & (F.col("ingested_at") < after))
        usage_refresh.apply_usage_load(warehouse, year, load, subs)
    return warehouse.table("mart", usage_refresh.TABLE)


def sql_file_models(
    spark: SparkSession, folder: str, as_of: AsOf = None, files: list[str] | None = None
) -> DataFrame:
    """Build the models of the export, then those of SQL files; returns the last one.

    By default, the files sum the mart by calendar year and give its growth.
    """
    warehouse = _new_warehouse(spark, "sql_models")
    for name in ("accounts", "subscriptions"):
        warehouse.overwrite(read_table(spark, folder, name), "raw", pipeline.RAW_NAMES[name])
    pipeline.build_models(spark, warehouse, _as_of(_subs(spark, folder), as_of))
    files = files or [sql_path("mart_mrr_by_year"), sql_path("mart_mrr_growth")]
    return sql_models.run_sql_files(spark, warehouse, files)


# --- accounts and books ---------------------------------------------------


def account_timeline(spark: SparkSession, folder: str) -> DataFrame:
    names = ("accounts", "subscriptions", "support_tickets", "churn_events")
    return account_reports.account_timeline(*(read_table(spark, folder, name) for name in names))


def seat_peaks(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    return account_reports.seat_peaks(subs, _as_of(subs, as_of))


def early_use_retention(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    return account_reports.early_use_retention(_usage(spark, folder), subs, _as_of(subs, as_of))


def deferred_revenue_monthly(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    return accounting.deferred_revenue_monthly(subs, _as_of(subs, as_of))


def mart_reconciliation(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    return accounting.mart_reconciliation(subs, _as_of(subs, as_of))


# --- building blocks of the mart, one measure at a time -------------------


def date_bounds(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    subs = _subs(spark, folder)
    return staging.date_bounds(staging.subscription_periods(subs), _as_of(subs, as_of))


def account_mrr(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return mrr_plans.account_mrr(_sm(spark, folder, as_of))


def monthly_movements(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    moves = mrr_plans.monthly_movements(_sm(spark, folder, as_of))
    return moves.select("month", "ending_mrr", "new_mrr", "churned_mrr", "expansion_mrr", "contraction_mrr")


def _measure(spark: SparkSession, folder: str, column: str, as_of: AsOf) -> DataFrame:
    return monthly_movements(spark, folder, as_of).select("month", column)


def expansion_mrr(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return _measure(spark, folder, "expansion_mrr", as_of)


def contraction_mrr(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return _measure(spark, folder, "contraction_mrr", as_of)


def new_mrr(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return _measure(spark, folder, "new_mrr", as_of)


def churned_mrr(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return _measure(spark, folder, "churned_mrr", as_of)


def ending_mrr(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return _measure(spark, folder, "ending_mrr", as_of)


def starting_mrr(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return mrr_plans.with_starting_mrr(monthly_movements(spark, folder, as_of)).select("month", "starting_mrr")


def net_new_mrr(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return monthly_movements(spark, folder, as_of).select("month", mrr_plans.net_new_mrr_column().alias("net_new_mrr"))


def gross_revenue_churn_rate(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    with_start = mrr_plans.with_starting_mrr(monthly_movements(spark, folder, as_of))
    return with_start.select("month", mrr_plans.churn_rate_column().alias("gross_revenue_churn_rate"))


def new_month_flag(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return _sm(spark, folder, as_of).select("subscription_id", "month", "is_new_mrr_month")


def churned_month_flag(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return _sm(spark, folder, as_of).select("subscription_id", "month", "is_churned_mrr_month")


# --- account models -------------------------------------------------------


def _features(spark: SparkSession, folder: str, as_of: AsOf) -> DataFrame:
    subs = _subs(spark, folder)
    return models.account_features(
        read_table(spark, folder, "accounts"),
        subs,
        _usage(spark, folder),
        _tickets(spark, folder),
        _as_of(subs, as_of),
    )


def account_model_features(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The per-account feature table the account models learn from (no churn events in it)."""
    return _features(spark, folder, as_of)


def churn_risk_model(spark: SparkSession, folder: str, as_of: AsOf = None, root: str | None = None) -> DataFrame:
    """Train the churn classifier, store model, scores and holdout AUC; return the stored scores.

    Training uses labelled accounts whose id does not end in 0 or 1; those
    are held out and only scored. Churn events are not used as features.
    """
    warehouse = _warehouse(spark, "models", folder, root)
    warehouse.create_layers()
    features = reliable_checkpoint(_features(spark, folder, as_of))
    model = models.train_churn_model(features)
    model.write().overwrite().save(os.path.join(warehouse.root, "models", "churn_risk"))
    scores = models.churn_scores(model, features)
    warehouse.overwrite(scores, "mart", "churn_scores")
    stored = warehouse.read("mart", "churn_scores")
    auc = models.holdout_auc(stored)
    warehouse.overwrite(
        spark.createDataFrame([("holdout_auc", auc)], "metric string, value double"), "mart", "churn_model_metrics"
    )
    return warehouse.table("mart", "churn_scores").select("account_id", "churn_score", "is_holdout")


def store_recommendations(
    spark: SparkSession, folder: str, warehouse: Warehouse, cutoff: dt.date | str = "2026-01-01", k: int = 5
) -> None:
    """Store the recommendation model learnt from usage before ``cutoff``, its recommendations and their quality."""
    rows, subs, learnt = _usage(spark, folder), _subs(spark, folder), recommendations.before(cutoff)
    used = reliable_checkpoint(recommendations.used_features(rows, subs, learnt))
    later = recommendations.used_features(rows, subs, ~learnt)
    with warehouse.together():
        warehouse.overwrite(recommendations.recommendation_model(used), "mart", "feature_recommendation_model")
        model = warehouse.read("mart", "feature_recommendation_model")
        warehouse.overwrite(recommendations.feature_recommendations(used, model, k), "mart", "feature_recommendations")
        found = warehouse.read("mart", "feature_recommendations")
        quality_row = recommendations.recommendation_quality(found, used, later)
        warehouse.overwrite(quality_row, "mart", "feature_recommendation_quality")


def feature_recommendations(
    spark: SparkSession, folder: str, cutoff: dt.date | str = "2026-01-01", k: int = 5
) -> DataFrame:
    """The features that each account does not use yet and is likeliest to take up."""
    warehouse = _new_warehouse(spark, "recommendations")
    store_recommendations(spark, folder, warehouse, cutoff, k)
    return warehouse.table("mart", "feature_recommendations")


def account_usage_segments(spark: SparkSession, folder: str, k: int = 5, as_of: AsOf = None) -> DataFrame:
    """Accounts clustered into ``k`` usage segments (k-means on log-scaled usage and support)."""
    return models.account_usage_segments(reliable_checkpoint(_features(spark, folder, as_of)), k)


def expansion_propensity(spark: SparkSession, folder: str, horizon: int = 3, as_of: AsOf = None) -> DataFrame:
    """Likelihood that an account paying now expands its MRR within ``horizon`` months.

    The model learns from the state ``horizon`` months ago (only data known
    then) and what happened afterwards, then scores accounts paying now.
    """
    subs = _subs(spark, folder)
    day = date_literal(_as_of(subs, as_of))
    cutoff_day = F.add_months(day, -horizon)
    cutoff_month = month_start(cutoff_day)
    accounts = read_table(spark, folder, "accounts")
    usage_rows = _usage(spark, folder)
    tickets = _tickets(spark, folder)
    then = models.features_known_at(accounts, subs, usage_rows, tickets, cutoff_day)
    acct_months = mrr_plans.account_mrr(staging.subscription_months(staging.subscription_periods(subs), day))
    labels = models.expansion_labels(acct_months, cutoff_month, horizon)
    active = acct_months.where((F.col("month") == month_start(day)) & (F.col("mrr") > 0)).select("account_id")
    now = models.features_known_at(accounts, subs, usage_rows, tickets, day)
    return models.expansion_propensity(then, labels, now, active)


def mrr_forecast(
    spark: SparkSession,
    folder: str,
    horizon: int = 6,
    as_of: AsOf = None,
    dimensions: tuple[str, ...] = ("industry",),
) -> DataFrame:
    """Linear-trend forecast of total and per-segment ending MRR for the next ``horizon`` months.

    Segments are the account attributes in ``dimensions`` (any of industry,
    country, referral_source); each adds one segmented mart to the plan.
    """
    subs = _subs(spark, folder)
    day = _as_of(subs, as_of)
    upto = month_start(date_literal(day))
    total = mrr_plans.mrr_over_time(subs, day).where(F.col("month") < upto)
    parts = [
        models.mrr_forecast(total, horizon).select(
            F.lit("total").alias("segment_type"), F.lit(None).cast("string").alias("segment"), "*"
        )
    ]
    accounts = read_table(spark, folder, "accounts")
    for dimension in dimensions:
        seg = mrr_plans.mrr_by_segment(subs, accounts, dimension, day).where(F.col("month") < upto)
        parts.append(
            models.mrr_forecast(seg, horizon, keys=["segment"]).select(F.lit(dimension).alias("segment_type"), "*")
        )
    return reduce(DataFrame.unionByName, parts)
