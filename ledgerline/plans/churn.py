"""Churn event reports and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_literal, month_start
from ledgerline.functions.labels import canonical_label
from ledgerline.functions.text import nfkc_casefold, words
from ledgerline.plans.support import valid_score
from ledgerline.plans.usage import distinct_usage, subscription_accounts
from ledgerline.schemas import MONEY_SUM


def churn_reason_monthly(churn_events: DataFrame) -> DataFrame:
    """Events, distinct accounts, refunds and reactivations per month and reason."""
    e = churn_events.where(F.col("churn_date").isNotNull())
    return e.groupBy(month_start("churn_date").alias("month"), canonical_label("reason_code").alias("reason")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("account_id").alias("accounts"),
        F.coalesce(F.sum("refund_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("refunds"),
        F.count_if(F.col("is_reactivation")).alias("reactivations"),
    )


def churn_feedback_terms(churn_events: DataFrame) -> DataFrame:
    """Term frequencies of churn feedback per reason, across languages.

    Text is NFKC-normalised and case-folded, then split into maximal runs of
    letters and digits; punctuation, quotes and line breaks separate terms.
    """
    e = churn_events.where(F.col("feedback_text").isNotNull()).select(
        "churn_event_id", canonical_label("reason_code").alias("reason"), nfkc_casefold("feedback_text").alias("t")
    )
    terms = e.select("churn_event_id", "reason", F.explode(words(F.col("t"))).alias("term"))
    return terms.groupBy("reason", "term").agg(
        F.count_distinct("churn_event_id").alias("documents"), F.count(F.lit(1)).alias("occurrences")
    )


def churn_revenue_lost(churn_events: DataFrame, account_months: DataFrame) -> DataFrame:
    """The account's MRR in the month before each churn, and the refund paid."""
    e = churn_events.select(
        "churn_event_id",
        "account_id",
        "churn_date",
        F.add_months(month_start("churn_date"), -1).alias("month"),
        F.col("refund_amount_usd").alias("refund"),
    )
    prior = account_months.select("account_id", "month", F.col("mrr").alias("prior_mrr"))
    joined = e.join(prior, ["account_id", "month"], "left")
    return joined.select(
        "churn_event_id",
        "account_id",
        "churn_date",
        "prior_mrr",
        "refund",
        (F.col("prior_mrr") + F.col("refund")).cast(MONEY_SUM).alias("net_loss"),
    )


def churn_event_checks(
    churn_events: DataFrame, accounts: DataFrame, subscriptions: DataFrame, salts: int = 16
) -> DataFrame:
    """One row per churn event and rule it breaks.

    Whether the account was still subscribed is found by joining the events
    to the account's subscriptions on account and date range. One account may
    own a large share of all subscriptions, so the join key is salted: each
    subscription goes to one of ``salts`` buckets by a hash of its id, and
    each event (churn events are few per account) is copied to every bucket.
    A hot account is then split over ``salts`` tasks while the number of
    compared pairs stays the same.
    """
    acct = accounts.select("account_id", "signup_date", F.lit(True).alias("_known"))
    e = churn_events.select("churn_event_id", "account_id", "churn_date")
    subs = subscriptions.where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull()).select(
        F.col("account_id").alias("_acct"),
        F.pmod(F.xxhash64("subscription_id"), F.lit(salts)).cast("int").alias("_salt"),
        "start_date",
        "end_date",
    )
    events = e.where(F.col("account_id").isNotNull() & F.col("churn_date").isNotNull()).select(
        "churn_event_id", "account_id", "churn_date", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")
    )
    open_at = (
        events.join(
            subs,
            (F.col("account_id") == F.col("_acct"))
            & (F.col("salt") == F.col("_salt"))
            & (F.col("start_date") <= F.col("churn_date"))
            & (F.col("end_date").isNull() | (F.col("end_date") > F.col("churn_date"))),
        )
        .select("churn_event_id")
        .distinct()
        .withColumn("_still", F.lit(True))
    )
    joined = e.join(acct, "account_id", "left").join(open_at, "churn_event_id", "left")
    checks = [
        ("unknown_account", F.col("_known").isNull()),
        ("before_signup", F.col("churn_date") < F.col("signup_date")),
        ("still_subscribed", F.col("_still").isNotNull()),
        ("missing_date", F.col("churn_date").isNull()),
    ]
    issues = F.explode(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])))
    return joined.select("churn_event_id", issues.alias("issue"))


def account_360(
    accounts: DataFrame,
    subscriptions: DataFrame,
    account_months: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    churn_events: DataFrame,
    as_of: dt.date | str | Column | None = None,
) -> DataFrame:
    """One wide row per account: attributes, revenue, tenure, usage, support, churn.

    Every part is first aggregated to one row per account, so the final joins
    are one-to-one and carry no skew.
    """
    day = date_literal(as_of)
    # one row for each account and month
    revenue = account_months.groupBy("account_id").agg(
        F.sum(F.when(F.col("month") == month_start(day), F.col("mrr"))).cast(MONEY_SUM).alias("current_mrr"),
        F.count(F.lit(1)).cast("int").alias("months_covered"),
    )
    subs = subscriptions.groupBy("account_id").agg(F.count(F.lit(1)).alias("subscriptions"))
    recent = (
        distinct_usage(usage)
        .where(F.col("usage_date").between(F.date_sub(day, 89), day))
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(subscription_accounts(subscriptions), "subscription_id")
        .groupBy("account_id")
        .agg(F.sum("rows").cast("bigint").alias("usage_rows_90d"))
    )
    tix = tickets.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg(valid_score()).alias("avg_satisfaction")
    )
    churn = churn_events.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("churn_events"), F.max("churn_date").alias("last_churn_date")
    )
    zero = F.lit(0).cast("bigint")
    out = (
        accounts.select("account_id", "industry", "country", "signup_date", "churn_flag")
        .join(revenue, "account_id", "left")
        .join(subs, "account_id", "left")
        .join(recent, "account_id", "left")
        .join(tix, "account_id", "left")
        .join(churn, "account_id", "left")
    )
    return out.select(
        "account_id",
        "industry",
        "country",
        "signup_date",
        F.coalesce("current_mrr", F.lit(0).cast(MONEY_SUM)).alias("current_mrr"),
        F.coalesce("months_covered", F.lit(0)).alias("months_covered"),
        F.coalesce("subscriptions", zero).alias("subscriptions"),
        F.coalesce("usage_rows_90d", zero).alias("usage_rows_90d"),
        F.coalesce("tickets", zero).alias("tickets"),
        "avg_satisfaction",
        F.coalesce("churn_events", zero).alias("churn_events"),
        "last_churn_date",
        "churn_flag",
    )
