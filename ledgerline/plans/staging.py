"""Staging models: accounts, subscription periods, the month calendar and
the monthly expansion of subscriptions.

The expansion is the heart of the engine. Instead of joining every
subscription to every calendar month on a range condition (a nested-loop
join), each subscription generates exactly the months it touches with
``sequence`` + ``explode``. Work then follows the size of the output rather
than subscriptions x months. Only the short subscription rows are shuffled, to
spread them over tasks. The only global input is the calendar cap, a one-value
scalar subquery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_literal, month_sequence, month_start
from ledgerline.operators.spread import spread

PERIOD_COLUMNS = [
    "subscription_id",
    "account_id",
    "plan_tier",
    "seats",
    "mrr_amount",
    "arr_amount",
    "start_date",
    "end_date",
    "billing_frequency",
    "is_trial",
    "upgrade_flag",
    "downgrade_flag",
    "churn_flag",
]

SUBSCRIPTION_MONTH_COLUMNS = [
    "subscription_id",
    "account_id",
    "plan_tier",
    "mrr_amount",
    "month",
    "billing_frequency",
    "is_trial",
    "upgrade_flag",
    "downgrade_flag",
    "churn_flag",
    "is_new_mrr_month",
    "is_churned_mrr_month",
]


def staging_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with sign-up attributes renamed as initial values.

    Values are copied unchanged; ``churn_flag`` becomes ``ever_churned`` and the
    load stamp is dropped.
    """
    return accounts.select(
        "account_id",
        "account_name",
        "industry",
        "country",
        "signup_date",
        "referral_source",
        F.col("plan_tier").alias("initial_plan_tier"),
        F.col("seats").alias("initial_seats"),
        F.col("is_trial").alias("initial_is_trial"),
        F.col("churn_flag").alias("ever_churned"),
    )


def subscription_periods(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with ``is_active`` (true exactly when ``end_date`` is NULL).

    The auto-renew flag and load stamp are dropped; a future end date is
    inactive and an open future start is active.
    """
    return subscriptions.select(*PERIOD_COLUMNS, F.col("end_date").isNull().alias("is_active"))


def calendar_cap(periods: DataFrame, as_of: dt.date | str | None = None) -> Column:
    """Month of the latest ``end_date``, or of ``as_of`` when nothing has ended.

    Returned as a scalar-subquery column: Spark evaluates it once and uses the
    value as a constant, so no join against the aggregate is planned.
    """
    return periods.select(month_start(F.coalesce(F.max("end_date"), date_literal(as_of)))).scalar()


def date_bounds(periods: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Earliest start date and latest end date (``as_of`` when nothing has ended), one row."""
    return periods.agg(
        F.min("start_date").alias("min_date"),
        F.coalesce(F.max("end_date"), date_literal(as_of)).alias("max_date"),
    )


def month_calendar(periods: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Month starts from the earliest start month to the cap, inclusive.

    Empty without error when there is no start date or the cap precedes the
    first month. Inverted and future periods still move both bounds.
    """
    bounds = periods.agg(
        month_start(F.min("start_date")).alias("lo"),
        month_start(F.coalesce(F.max("end_date"), date_literal(as_of))).alias("hi"),
    )
    return bounds.select(F.explode(month_sequence(F.col("lo"), F.col("hi"))).alias("month_start"))


def subscription_months(
    periods: DataFrame,
    as_of: dt.date | str | None = None,
    cap: Column | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per subscription and calendar month it touches.

    A subscription covers every month from its start month to the month of its
    end date (or of ``as_of`` while open), both counted in full, cut at the
    calendar cap. NULL starts and ranges that end before they begin give no
    rows. ``is_new_mrr_month`` marks the start month and
    ``is_churned_mrr_month`` the end month of an ended subscription.

    ``cap`` overrides the calendar cap (for callers that computed it from the
    unjoined subscriptions); ``keep`` lists extra columns to carry along.
    """
    if cap is None:
        cap = calendar_cap(periods, as_of)
    first = month_start("start_date")
    last = F.least(month_start(F.coalesce(F.col("end_date"), date_literal(as_of))), cap)
    # Each row grows into dozens of months, so rows are dealt over tasks first.
    # Bounds are projected once so the cap subquery is planned once, not per use.
    bounded = spread(periods, "subscription_id").select("*", first.alias("_first"), last.alias("_last"))
    expanded = bounded.select("*", F.explode(month_sequence(F.col("_first"), F.col("_last"))).alias("month"))
    return expanded.select(
        "subscription_id",
        "account_id",
        "plan_tier",
        "mrr_amount",
        "month",
        "billing_frequency",
        "is_trial",
        "upgrade_flag",
        "downgrade_flag",
        "churn_flag",
        (F.col("_first") == F.col("month")).alias("is_new_mrr_month"),
        F.coalesce(month_start("end_date") == F.col("month"), F.lit(False)).alias("is_churned_mrr_month"),
        *(keep or []),
    )
