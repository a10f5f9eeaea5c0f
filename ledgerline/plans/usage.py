"""Product usage reports on feature usage records.

Feature usage is the largest table and is skewed: one subscription can hold a
large share of all rows, and exact repeats of delivered rows occur. Every
report therefore first shrinks the rows with a map-side-combined aggregation
keyed by something finer than the skewed key (for example subscription, day
and feature), and only then joins to subscriptions or shuffles by coarser
keys. Joins to the subscription table happen on pre-aggregated rows, so the
hot subscription contributes a handful of rows instead of millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.functions.labels import canonical_label
from ledgerline.operators.spread import spread

USAGE_COLUMNS = [
    "usage_id",
    "subscription_id",
    "usage_date",
    "feature_name",
    "usage_count",
    "usage_duration_secs",
    "error_count",
    "is_beta_feature",
    "ingested_at",
]


def distinct_usage(usage: DataFrame) -> DataFrame:
    """Feature usage with exact repeats collapsed (NULL equals NULL).

    Few rows are repeats, so combining them before the shuffle saves nothing, but
    would hold all rows of an input split in memory. They are dealt first, by whole
    rows, so a busy subscription is spread too.
    """
    return spread(usage.select(*USAGE_COLUMNS), *USAGE_COLUMNS).distinct()


def feature_usage_dedup(usage: DataFrame) -> DataFrame:
    """One row per distinct usage row with the number of its copies."""
    return usage.groupBy(*USAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def subscription_accounts(subscriptions: DataFrame) -> DataFrame:
    """subscription_id -> account_id (subscription ids are unique)."""
    return subscriptions.select("subscription_id", "account_id")


def _feature() -> Column:
    return canonical_label("feature_name")


def feature_adoption_monthly(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per feature and month: rows, distinct subscriptions and accounts, totals."""
    rows = distinct_usage(usage).where(F.col("usage_date").isNotNull()).select(
        _feature().alias("feature"),
        month_start("usage_date").alias("month"),
        "subscription_id",
        "usage_count",
        "usage_duration_secs",
    ).where(F.col("feature").isNotNull())
    per_sub = rows.groupBy("feature", "month", "subscription_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("usage_count").alias("usage_count"),
        F.sum("usage_duration_secs").alias("duration_secs"),
    )
    with_account = per_sub.join(subscription_accounts(subscriptions), "subscription_id", "left")
    return with_account.groupBy("feature", "month").agg(
        F.sum("rows").alias("usage_rows"),
        F.count("subscription_id").alias("subscriptions"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("usage_count").cast("bigint").alias("usage_count"),
        F.sum("duration_secs").cast("bigint").alias("duration_secs"),
    )


def daily_active_subscriptions(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct subscriptions and accounts with any usage, per day."""
    days = usage.where(F.col("usage_date").isNotNull()).select("usage_date", "subscription_id").distinct()
    with_account = days.join(subscription_accounts(subscriptions), "subscription_id", "left")
    return with_account.groupBy("usage_date").agg(
        F.count("subscription_id").alias("active_subscriptions"),
        F.count_distinct("account_id").alias("active_accounts"),
    )


def usage_stickiness(usage: DataFrame) -> DataFrame:
    """Average daily active over monthly active subscriptions."""
    active = (
        usage.where(F.col("usage_date").isNotNull() & F.col("subscription_id").isNotNull())
        .select("subscription_id", "usage_date")
        .distinct()
        .withColumn("month", month_start("usage_date"))
    )
    days = active.groupBy("month", "subscription_id").agg(F.count(F.lit(1)).alias("active_days"))
    monthly = days.groupBy("month").agg(
        F.count(F.lit(1)).alias("mau"), F.sum("active_days").alias("active_days_total")
    )
    avg_dau = F.col("active_days_total").cast("double") / F.dayofmonth(F.last_day("month")).cast("double")
    return monthly.select(
        "month", "mau", avg_dau.alias("avg_dau"), (avg_dau / F.col("mau").cast("double")).alias("stickiness")
    )


def account_feature_usage(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Usage totals per subscription, month and feature, with the subscription's account.

    Repeats of a row share these three, so one shuffle by them serves to remove the
    repeats and to sum the rest. Months and features spread a busy subscription.
    """
    key = ["subscription_id", "month", "feature"]
    rows = usage.where(F.col("usage_date").isNotNull()).select(
        *USAGE_COLUMNS, month_start("usage_date").alias("month"), _feature().alias("feature")
    )
    per_sub = spread(rows, *key).distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("usage_count").alias("usage_count"),
        F.sum("usage_duration_secs").alias("duration_secs"),
        F.sum("error_count").alias("errors"),
    )
    return per_sub.join(subscription_accounts(subscriptions), "subscription_id").where(F.col("account_id").isNotNull())


def monthly_totals(rows: DataFrame, *more: Column) -> DataFrame:
    """Per account and month: usage totals, distinct features and errors, and ``more`` aggregates."""
    return rows.groupBy("account_id", "month").agg(
        F.sum("rows").alias("usage_rows"),
        F.count_distinct("feature").alias("features"),
        F.sum("usage_count").cast("bigint").alias("usage_count"),
        F.sum("duration_secs").cast("bigint").alias("duration_secs"),
        F.sum("errors").cast("bigint").alias("errors"),
        *more,
    )


def account_usage_monthly(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per account and month: usage totals, distinct features and errors."""
    return monthly_totals(account_feature_usage(usage, subscriptions))


def feature_error_rates(usage: DataFrame) -> DataFrame:
    """Errors per use by feature, beta status and month."""
    rows = (
        distinct_usage(usage)
        .select(
            _feature().alias("feature"),
            "is_beta_feature",
            "usage_date",
            "usage_count",
            "error_count",
        )
        .where(F.col("feature").isNotNull() & F.col("usage_date").isNotNull() & F.col("is_beta_feature").isNotNull())
    )
    out = rows.groupBy("feature", "is_beta_feature", month_start("usage_date").alias("month")).agg(
        F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("uses"),
        F.coalesce(F.sum("error_count"), F.lit(0)).cast("bigint").alias("errors"),
    )
    rate = F.when(F.col("uses") > 0, F.col("errors").cast("double") / F.col("uses").cast("double"))
    return out.withColumn("error_rate", rate)


def daily_subscription_usage(usage: DataFrame) -> DataFrame:
    """Distinct usage rows summed per subscription and day (NULL counts as 0)."""
    return (
        distinct_usage(usage)
        .where(F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull())
        .groupBy("subscription_id", "usage_date")
        .agg(F.sum(F.coalesce(F.col("usage_count"), F.lit(0))).cast("bigint").alias("usage"))
    )


def rolling_28d_usage(usage: DataFrame) -> DataFrame:
    """Usage and active days over the trailing 28 days per subscription and active day.

    The window runs over one row per subscription and day, so even the
    busiest subscription has at most one row per calendar day in it.
    """
    daily = spread(daily_subscription_usage(usage), "subscription_id").withColumn("_day", F.unix_date("usage_date"))
    w = Window.partitionBy("subscription_id").orderBy("_day").rangeBetween(-27, 0)
    return daily.select(
        "subscription_id",
        "usage_date",
        F.sum("usage").over(w).cast("bigint").alias("usage_28d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days_28d"),
    )


def feature_pairs(usage: DataFrame) -> DataFrame:
    """Pairs of features used by the same subscription on the same day.

    A basket holds the distinct features of one subscription and day, so its
    size is bounded by the feature catalogue; pairs are generated inside each
    basket with array functions and counted with map-side combining.
    """
    rows = usage.select("subscription_id", "usage_date", _feature().alias("feature")).where(
        F.col("subscription_id").isNotNull() & F.col("usage_date").isNotNull() & F.col("feature").isNotNull()
    )
    baskets = rows.groupBy("subscription_id", "usage_date").agg(F.array_sort(F.collect_set("feature")).alias("f"))
    pairs = baskets.select(
        "subscription_id",
        F.explode(
            F.flatten(
                F.transform(
                    "f",
                    lambda x, i: F.transform(
                        F.slice("f", i + 2, F.greatest(F.size("f") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("feature_a"), y.alias("feature_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.feature_a").alias("feature_a"), F.col("p.feature_b").alias("feature_b")).agg(
        F.count(F.lit(1)).alias("baskets"), F.count_distinct("subscription_id").alias("subscriptions")
    )


def top_subscriptions_by_usage(usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used subscriptions per month (top-k kept per task before the shuffle)."""
    monthly = (
        daily_subscription_usage(usage)
        .groupBy(month_start("usage_date").alias("month"), "subscription_id")
        .agg(F.sum("usage").cast("bigint").alias("usage"))
    )
    w = Window.partitionBy("month").orderBy(F.col("usage").desc(), F.col("subscription_id").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "subscription_id", "usage")


def account_daily_usage(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct usage summed per account and day through the subscription table."""
    daily = daily_subscription_usage(usage)
    return (
        daily.join(subscription_accounts(subscriptions), "subscription_id")
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id", "usage_date")
        .agg(F.sum("usage").cast("bigint").alias("usage"))
    )


def usage_before_churn(churn_events: DataFrame, usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Usage in the 90 days before each churn compared with the 90 days before that.

    Each event expands to its 180 preceding days (a fixed bound) and joins
    the account's daily usage on (account, day), an equality join with no
    range condition and no skew. Usage of accounts that never left is dropped
    before anything else is done with it.
    """
    events = churn_events.where(F.col("account_id").isNotNull() & F.col("churn_date").isNotNull()).select(
        "churn_event_id", "account_id", "churn_date"
    )
    subscriptions = subscriptions.join(events.select("account_id").distinct(), "account_id", "left_semi")
    usage = usage.join(subscriptions, "subscription_id", "left_semi")
    days = events.select(
        "churn_event_id",
        "account_id",
        "churn_date",
        F.explode(F.sequence(F.lit(1), F.lit(180))).alias("days_before"),
    ).withColumn("usage_date", F.date_sub("churn_date", F.col("days_before")))
    joined = days.join(account_daily_usage(usage, subscriptions), ["account_id", "usage_date"], "left")
    zero = F.lit(0).cast("bigint")
    out = joined.groupBy("churn_event_id", "account_id", "churn_date").agg(
        F.coalesce(F.sum(F.when(F.col("days_before") <= 90, F.col("usage"))), zero).alias("recent_usage"),
        F.coalesce(F.sum(F.when(F.col("days_before") > 90, F.col("usage"))), zero).alias("prior_usage"),
    )
    ratio = F.when(F.col("prior_usage") != 0, F.col("recent_usage").cast("double") / F.col("prior_usage"))
    return out.withColumn("change_ratio", ratio)


LATENESS_BANDS = ("on_time", "days_2_7", "days_8_30", "days_31_plus", "negative", "unknown")


def late_arrival_report(usage: DataFrame) -> DataFrame:
    """Rows per arrival day and lateness band (days from use to arrival)."""
    arrival = F.to_date("ingested_at")
    late = F.datediff(arrival, F.col("usage_date"))
    band = (
        F.when(F.col("usage_date").isNull(), "unknown")
        .when(late < 0, "negative")
        .when(late <= 1, "on_time")
        .when(late <= 7, "days_2_7")
        .when(late <= 30, "days_8_30")
        .otherwise("days_31_plus")
    )
    return (
        usage.select(arrival.alias("arrival_date"), band.alias("band"), late.alias("late"))
        .groupBy("arrival_date", "band")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("late").cast("int").alias("max_days"))
    )
