"""Reports for closing the books: deferred revenue, and why the mart's movements do not add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_literal, month_start
from ledgerline.plans import staging
from ledgerline.plans.mrr import mart_from_subscription_months
from ledgerline.schemas import MONEY_SUM


def deferred_revenue_monthly(subscriptions: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """Billed, earned and deferred revenue per month up to ``as_of``.

    A subscription is billed for a term of one month, or of twelve if it is billed
    annually, on its start date and every whole term later. Terms are counted from
    the start date, so one that starts on the 31st begins on the last day of
    shorter months. A bill is earned in equal parts on each day of its term, and
    what is left on the end date is earned then.
    """
    today = date_literal(as_of)
    length = F.when(F.lower(F.trim("billing_frequency")) == "annual", 12).otherwise(1)
    last = F.least(F.coalesce(F.col("end_date"), today), today)
    rows = subscriptions.where("mrr_amount is not null and coalesce(end_date, start_date) >= start_date").select(
        "start_date", "end_date", "mrr_amount", length.alias("length"), last.alias("last")
    )
    count = F.floor(F.months_between(F.last_day("last"), F.trunc("start_date", "month")) / F.col("length"))
    terms = rows.where("last >= start_date").withColumn("term", F.explode(F.sequence(F.lit(0).cast("bigint"), count)))
    terms = terms.select(
        "end_date",
        "last",
        (F.col("mrr_amount") * F.col("length")).alias("bill"),
        F.expr("add_months(start_date, cast(term * length as int))").alias("begins"),
        F.expr("add_months(start_date, cast((term + 1) * length as int))").alias("next"),
    ).where("begins <= last")

    billed = terms.groupBy(month_start("begins").alias("month")).agg(F.sum("bill").alias("billed"))
    through = F.least(F.date_sub("next", 1), F.col("last"))
    parts = terms.withColumn("through", through).withColumn(
        "month", F.explode(F.expr("sequence(trunc(begins, 'month'), trunc(through, 'month'), interval 1 month)"))
    )
    days = F.datediff(F.least(F.last_day("month"), F.col("through")), F.greatest("month", "begins")) + 1
    # the term that holds the end date earns its remaining days on it
    ends = (F.col("end_date") == F.col("through")) & (month_start("end_date") == F.col("month"))
    days = days + F.when(ends, F.datediff("next", "end_date") - 1).otherwise(0)
    share = F.col("bill").cast("double") * days / F.datediff("next", "begins")
    earned = parts.groupBy("month").agg(F.sum(share).alias("earned"))

    months = billed.agg(F.min("month").alias("first")).select(
        F.explode(F.sequence("first", month_start(today), F.expr("interval 1 month"))).alias("month")
    )
    report = months.join(billed, "month", "left").join(earned, "month", "left").select(
        "month",
        F.coalesce("billed", F.lit(0)).cast(MONEY_SUM).alias("billed"),
        F.coalesce("earned", F.lit(0.0)).alias("earned"),
    )
    so_far = Window.orderBy("month")  # one row a month
    return report.withColumn("deferred", F.sum("billed").over(so_far).cast("double") - F.sum("earned").over(so_far))


def mart_reconciliation(subscriptions: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """The gap between ending MRR and starting plus net new MRR of each mart row, split into its causes.

    ``churn_timing``: a subscription still counts in the month it ends.
    ``account_changes``: starts and ends of subscriptions count again as changes
    of their accounts. ``open_dropped``: open subscriptions stop at ``as_of``, but
    the calendar may go on. The causes add up to the gap.
    """
    months = staging.subscription_months(staging.subscription_periods(subscriptions), as_of, keep=["is_active"])
    still_open = months.groupBy("month").agg(
        F.count_if("is_active").alias("n_open"), F.sum(F.when(F.col("is_active"), F.col("mrr_amount"))).alias("open_mrr")
    )
    rows = mart_from_subscription_months(months.drop("is_active")).join(still_open, "month")
    rows = rows.na.fill(0)
    before = Window.orderBy("month")  # one row a month

    def former(column: str) -> Column:
        return F.lag(column, 1, 0).over(before)

    # all open subscriptions have the same last month
    dropped = F.when(F.col("n_open") == 0, -former("open_mrr")).otherwise(0)
    return rows.select(
        "month",
        (F.col("ending_mrr") - F.col("starting_mrr") - F.col("net_new_mrr")).cast(MONEY_SUM).alias("gap"),
        (F.col("churned_mrr") - former("churned_mrr")).cast(MONEY_SUM).alias("churn_timing"),
        (F.col("contraction_mrr") - F.col("expansion_mrr")).cast(MONEY_SUM).alias("account_changes"),
        dropped.cast(MONEY_SUM).alias("open_dropped"),
    )
