"""Reports on single accounts: their history in order, peak seats, and early use against later retention."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_literal, month_start
from ledgerline.schemas import MONEY_SUM


def account_timeline(
    accounts: DataFrame, subscriptions: DataFrame, tickets: DataFrame, churn_events: DataFrame
) -> DataFrame:
    """Every dated event of each account in order, with the MRR subscribed at that point.

    Events are numbered within a month first, and months get their offsets from
    totals, so an account with very many events is spread over tasks.
    """
    subscribed = subscriptions.where("start_date is not null and coalesce(end_date, start_date) >= start_date")
    amount = F.coalesce("mrr_amount", F.lit(0))
    sources = [
        (accounts, "signed_up", "signup_date", "account_id", F.lit(0)),
        (subscribed, "subscribed", "start_date", "subscription_id", amount),
        (tickets, "ticket_opened", "submitted_at", "ticket_id", F.lit(0)),
        (tickets, "ticket_closed", "closed_at", "ticket_id", F.lit(0)),
        (subscribed, "unsubscribed", "end_date", "subscription_id", -amount),
        (churn_events, "churned", "churn_date", "churn_event_id", F.lit(0)),
    ]
    events = reduce(
        DataFrame.unionAll,
        (
            df.select(
                "account_id",
                F.col(day).cast("date").alias("event_date"),
                F.lit(order).alias("kind"),
                F.lit(event).alias("event"),
                F.col(key).alias("record_id"),
                change.cast(MONEY_SUM).alias("change"),
            )
            for order, (df, event, day, key, change) in enumerate(sources)
        ),
    )
    events = events.where("account_id is not null and event_date is not null")
    events = events.withColumn("month", month_start("event_date"))

    earlier = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy("account_id", "month").agg(
        F.count("*").alias("n"), F.sum("change").alias("change"), F.max("event_date").alias("last_date")
    )
    months = months.select(
        "account_id",
        "month",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("mrr_before"),
        F.max("last_date").over(earlier).alias("date_before"),
    )
    inside = Window.partitionBy("account_id", "month").orderBy("event_date", "kind", "record_id")
    numbered = events.select(
        "*",
        F.row_number().over(inside).alias("n"),
        F.lag("event_date").over(inside).alias("previous"),
        F.sum("change").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("mrr"),
    )
    return numbered.join(months, ["account_id", "month"]).select(
        "account_id",
        (F.col("n_before") + F.col("n")).cast("int").alias("event_no"),
        "event_date",
        "event",
        "record_id",
        F.datediff("event_date", F.coalesce("previous", "date_before")).alias("days_since_previous"),
        (F.col("mrr_before") + F.col("mrr")).cast(MONEY_SUM).alias("mrr"),
    )


def seat_peaks(subscriptions: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """The most seats each account had at the same time, since when, and its seats on ``as_of``.

    Changes are summed per account and day before the running total, whose
    window therefore holds no more rows than there are days.
    """
    today = date_literal(as_of)
    last = F.least(F.coalesce(F.col("end_date"), today), today)
    rows = subscriptions.where("account_id is not null and seats is not null").withColumn("last", last)
    rows = rows.where("start_date <= last")
    current = F.when(F.col("last") == today, F.col("seats")).otherwise(0)
    starts = rows.select("account_id", F.col("start_date").alias("day"), "seats", F.lit(1).alias("n"), current.alias("now"))
    ends = rows.select("account_id", F.date_add("last", 1), -F.col("seats"), F.lit(-1), F.lit(0))
    days = starts.unionAll(ends).groupBy("account_id", "day").agg(
        F.sum("seats").alias("seats"), F.sum("n").alias("n"), F.sum("now").alias("now")
    )
    so_far = Window.partitionBy("account_id").orderBy("day")
    totals = days.select(
        "account_id", "day", "now", F.sum("seats").over(so_far).alias("seats"), F.sum("n").over(so_far).alias("n")
    )
    first_most = F.struct("seats", (-F.unix_date("day")).alias("early"), "day", "n")
    peaks = totals.groupBy("account_id").agg(
        F.max(F.when(F.col("n") > 0, first_most)).alias("peak"), F.sum("now").alias("current_seats")
    )
    return peaks.select(
        "account_id",
        F.col("peak.seats").alias("peak_seats"),
        F.col("peak.day").alias("peak_date"),
        F.col("peak.n").alias("peak_subscriptions"),
        "current_seats",
    )


def early_use_retention(usage: DataFrame, subscriptions: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """For each feature, how many accounts that used it in their first 30 days still subscribe a year later.

    Accounts without the feature are the rest of all accounts, so no account is
    paired with a feature that it did not use.
    """
    subs = subscriptions.where("account_id is not null")
    starts = subs.groupBy("account_id").agg(F.min("start_date").alias("start"))
    starts = starts.where(F.col("start") <= F.date_sub(date_literal(as_of), 365))
    later = F.date_add("start", 365)
    covers = (F.col("start_date") <= later) & (F.col("end_date").isNull() | (F.col("end_date") >= later))
    of_account = subs.select("subscription_id", "account_id", "start_date", "end_date").join(starts, "account_id")
    kept = of_account.groupBy("account_id").agg(F.coalesce(F.max(covers), F.lit(False)).alias("kept"))

    used = usage.select("subscription_id", "usage_date", F.lower(F.trim("feature_name")).alias("feature"))
    used = used.where("feature <> '' and usage_date is not null").distinct()
    early = used.join(of_account.select("subscription_id", "account_id", "start"), "subscription_id")
    early = early.where(F.col("usage_date").between(F.col("start"), F.date_add("start", 29)))
    pairs = early.select("account_id", "feature").distinct().join(kept, "account_id")
    found = pairs.groupBy("feature").agg(F.count("*").alias("early_accounts"), F.count_if("kept").alias("early_kept"))
    everyone, all_kept = (kept.select(n).scalar() for n in (F.count("*"), F.count_if("kept")))
    return found.select(
        "*",
        (everyone - F.col("early_accounts")).alias("other_accounts"),
        (all_kept - F.col("early_kept")).alias("other_kept"),
    )
