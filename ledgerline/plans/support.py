"""Support ticket reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_literal, month_start
from ledgerline.functions.labels import canonical_label


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Exact hours from ``start`` to ``end`` (zoneless timestamps)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(3_600_000_000.0)


def valid_score(col: str = "satisfaction_score") -> Column:
    """Satisfaction scores inside 1..5; anything else is ignored."""
    return F.when(F.col(col).between(1, 5), F.col(col))


def ticket_monthly_summary(tickets: DataFrame) -> DataFrame:
    """Workload and quality per month of submission and priority."""
    t = tickets.where(F.col("submitted_at").isNotNull())
    closed_after = F.col("closed_at") >= F.col("submitted_at")
    return t.groupBy(
        month_start(F.to_date("submitted_at")).alias("month"), canonical_label("priority").alias("priority")
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("closed_at").alias("closed"),
        F.count_if(F.col("escalation_flag")).alias("escalated"),
        F.avg(valid_score()).alias("avg_satisfaction"),
        F.avg("first_response_time_minutes").alias("avg_first_response_min"),
        F.avg(F.when(closed_after, hours_between("submitted_at", "closed_at"))).alias("avg_resolution_hours"),
    )


def ticket_backlog_daily(tickets: DataFrame, through: dt.date | str | Column | None = None) -> DataFrame:
    """Tickets opened, closed and still open at the end of each day.

    Each ticket adds +1 on its submission day and -1 on its closing day (never
    before its submission day, so a ticket closed before it was submitted is
    open nowhere). A running sum over one row per day gives the backlog; the
    day table is bounded by the calendar, not by the number of tickets.
    """
    t = tickets.where(F.col("submitted_at").isNotNull()).select(
        F.to_date("submitted_at").alias("opened_day"), F.to_date("closed_at").alias("closed_day")
    )
    first_day = t.select(F.min("opened_day")).scalar()
    last_day = date_literal(through)
    days = t.sparkSession.range(1).select(
        F.explode(
            F.when(first_day <= last_day, F.sequence(first_day, last_day, F.expr("INTERVAL 1 DAY")))
        ).alias("day")
    )
    opened = t.groupBy(F.col("opened_day").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    closed = t.where(F.col("closed_day").isNotNull()).groupBy(F.col("closed_day").alias("day")).agg(
        F.count(F.lit(1)).alias("closed")
    )
    leaving = t.where(F.col("closed_day").isNotNull()).groupBy(
        F.greatest("closed_day", "opened_day").alias("day")
    ).agg(F.count(F.lit(1)).alias("leaving"))
    zero = F.lit(0).cast("bigint")
    daily = (
        days.join(opened, "day", "left")
        .join(closed, "day", "left")
        .join(leaving, "day", "left")
        .select(
            "day",
            F.coalesce("opened", zero).alias("opened"),
            F.coalesce("closed", zero).alias("closed"),
            F.coalesce("leaving", zero).alias("leaving"),
        )
    )
    # One row per day: a single ordered window over the day table.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        "opened",
        "closed",
        F.sum(F.col("opened") - F.col("leaving")).over(running).cast("bigint").alias("open_at_end"),
    )


# Default first-response targets in minutes per canonical priority.
FIRST_RESPONSE_TARGETS = {"urgent": 60, "high": 240, "medium": 480, "low": 1440}


def ticket_sla_breaches(tickets: DataFrame, targets: dict[str, int] | None = None) -> DataFrame:
    """First-response target breaches per month of submission and priority.

    The priority is trimmed and lower-cased; a priority without a target
    (unknown, NULL) keeps its rows with a NULL target and no breaches. A
    ticket breaches when its first response took longer than the target;
    tickets without a response time are counted but cannot breach. The
    targets are a literal map in the plan, so no join is needed.
    """
    targets = targets or FIRST_RESPONSE_TARGETS
    table = F.create_map(*[x for k, v in sorted(targets.items()) for x in (F.lit(k), F.lit(v))])
    t = tickets.where(F.col("submitted_at").isNotNull()).select(
        month_start(F.to_date("submitted_at")).alias("month"),
        canonical_label("priority").alias("priority"),
        F.col("first_response_time_minutes").alias("response"),
    )
    t = t.withColumn("target", F.element_at(table, F.col("priority")))
    measured = F.col("response").isNotNull() & F.col("target").isNotNull()
    out = t.groupBy("month", "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(measured).alias("measured"),
        F.count_if(measured & (F.col("response") > F.col("target"))).alias("breaches"),
        F.max("target").alias("target_minutes"),
        F.max("response").alias("worst_response_minutes"),
    )
    rate = F.when(F.col("measured") > 0, F.col("breaches").cast("double") / F.col("measured").cast("double"))
    return out.select(
        "month",
        "priority",
        F.col("target_minutes").cast("int").alias("target_minutes"),
        "tickets",
        "measured",
        "breaches",
        rate.alias("breach_rate"),
        F.col("worst_response_minutes").cast("int").alias("worst_response_minutes"),
    )


def account_support_monthly(tickets: DataFrame, account_months: DataFrame) -> DataFrame:
    """Tickets per account and month next to the account's MRR that month."""
    t = tickets.where(F.col("account_id").isNotNull() & F.col("submitted_at").isNotNull())
    per_month = t.groupBy("account_id", month_start(F.to_date("submitted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("escalation_flag")).alias("escalated"),
        F.avg(valid_score()).alias("avg_satisfaction"),
    )
    mrr = account_months.select("account_id", "month", "mrr")
    return per_month.join(mrr, ["account_id", "month"], "left")


def _issues(checks: list[tuple[str, Column]]) -> Column:
    """Explodable array of the names of the checks that hold (NULL means no)."""
    return F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))


def ticket_anomalies(tickets: DataFrame) -> DataFrame:
    """One row per ticket and rule it breaks."""
    checks = [
        ("missing_submitted", F.col("submitted_at").isNull()),
        ("closed_before_submitted", F.col("closed_at") < F.col("submitted_at")),
        (
            "resolution_mismatch",
            F.abs(hours_between("submitted_at", "closed_at") - F.col("resolution_time_hours").cast("double")) > 1,
        ),
        ("score_out_of_range", ~F.col("satisfaction_score").between(1, 5)),
        ("open_with_resolution", F.col("closed_at").isNull() & F.col("resolution_time_hours").isNotNull()),
    ]
    return tickets.select("ticket_id", _issues(checks).alias("issue"))
