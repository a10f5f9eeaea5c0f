"""Revenue reports built on the monthly subscription expansion.

All of them start from ``subscription_months`` and first reduce it to at most
one row per account and month. Window
functions then run per account over those rows, so a window partition never
holds more rows than there are calendar months, however large the account.
Month-keyed lookup tables (cohort sizes, the calendar) have one row per month
and are broadcast; their size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_index, month_start, months_between_starts
from ledgerline.functions.labels import canonical_label
from ledgerline.operators.spread import spread
from ledgerline.schemas import MONEY_SUM


def _money(col: Column) -> Column:
    return col.cast(MONEY_SUM)


def known_account_months(sm: DataFrame) -> DataFrame:
    """MRR per non-NULL account and month (NULL when every amount is NULL)."""
    return (
        spread(sm.where(F.col("account_id").isNotNull()), "account_id", "month")
        .groupBy("account_id", "month")
        .agg(_money(F.sum("mrr_amount")).alias("mrr"))
    )


def last_calendar_month(calendar: DataFrame) -> Column:
    """The calendar's final month as a scalar subquery."""
    return calendar.select(F.max("month_start")).scalar()


def plan_mix_monthly(sm: DataFrame) -> DataFrame:
    """Active, starting and ending subscriptions and MRR by plan, billing and month."""
    return sm.groupBy(
        canonical_label("plan_tier").alias("plan_tier"),
        canonical_label("billing_frequency").alias("billing_frequency"),
        "month",
    ).agg(
        F.count(F.lit(1)).alias("active_subscriptions"),
        F.count_if(F.col("is_new_mrr_month")).alias("new_subscriptions"),
        F.count_if(F.col("is_churned_mrr_month")).alias("ended_subscriptions"),
        _money(F.sum("mrr_amount")).alias("mrr"),
    )


def signup_cohort_mrr(sm: DataFrame, accounts: DataFrame) -> DataFrame:
    """Active accounts and their MRR per signup cohort and month of age."""
    cohorts = accounts.where(F.col("signup_date").isNotNull()).select(
        "account_id", month_start("signup_date").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    active = known_account_months(sm).join(cohorts, "account_id")
    by_age = active.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_accounts"), _money(F.sum("mrr")).alias("mrr")
    )
    return by_age.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month",
        "month",
        months_between_starts(F.col("cohort_month"), F.col("month")).alias("age_months"),
        "cohort_accounts",
        "active_accounts",
        "mrr",
    )


def net_revenue_retention(sm: DataFrame, calendar: DataFrame) -> DataFrame:
    """Twelve-month net and gross revenue retention of the accounts paying a year earlier."""
    acct = known_account_months(sm).select(
        "account_id", "month", F.coalesce(F.col("mrr"), F.lit(0).cast(MONEY_SUM)).alias("mrr")
    )
    base = acct.where(F.col("mrr") > 0).select(
        "account_id", F.add_months("month", 12).alias("month"), F.col("mrr").alias("base")
    )
    current = acct.select("account_id", "month", F.col("mrr").alias("current"))
    paired = base.join(current, ["account_id", "month"], "left").join(
        F.broadcast(calendar.select(F.col("month_start").alias("month"))), "month", "left_semi"
    )
    cur = F.coalesce(F.col("current"), F.lit(0).cast(MONEY_SUM))
    out = paired.groupBy("month").agg(
        F.count(F.lit(1)).alias("base_accounts"),
        _money(F.sum("base")).alias("base_mrr"),
        _money(F.sum(cur)).alias("current_mrr"),
        _money(F.sum(F.greatest(F.least(F.col("base"), cur), F.lit(0).cast(MONEY_SUM)))).alias("retained_mrr"),
    )
    return out.select(
        "*",
        (F.col("current_mrr").cast("double") / F.col("base_mrr").cast("double")).alias("nrr"),
        (F.col("retained_mrr").cast("double") / F.col("base_mrr").cast("double")).alias("grr"),
    )


def _active_account_months(sm: DataFrame) -> DataFrame:
    return sm.where(F.col("account_id").isNotNull()).select("account_id", "month").distinct()


def logo_counts_monthly(sm: DataFrame, calendar: DataFrame) -> DataFrame:
    """Active, new, returning and lost accounts for every calendar month."""
    w = Window.partitionBy("account_id").orderBy("month")
    act = _active_account_months(sm).select(
        "account_id",
        "month",
        F.lag("month").over(w).alias("prev_month"),
        F.lead("month").over(w).alias("next_month"),
    )
    gained = act.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.count_if(F.col("prev_month").isNull()).alias("new_accounts"),
        F.count_if(F.col("prev_month") < F.add_months("month", -1)).alias("returning_accounts"),
    )
    following = F.add_months("month", 1)
    lost = (
        act.where(F.col("next_month").isNull() | (F.col("next_month") > following))
        .groupBy(following.alias("month"))
        .agg(F.count(F.lit(1)).alias("lost_accounts"))
    )
    months = calendar.select(F.col("month_start").alias("month"))
    zero = F.lit(0).cast("bigint")
    return (
        months.join(gained, "month", "left")
        .join(lost, "month", "left")
        .select(
            "month",
            F.coalesce("active_accounts", zero).alias("active_accounts"),
            F.coalesce("new_accounts", zero).alias("new_accounts"),
            F.coalesce("returning_accounts", zero).alias("returning_accounts"),
            F.coalesce("lost_accounts", zero).alias("lost_accounts"),
        )
    )


def account_mrr_movements(sm: DataFrame, calendar: DataFrame) -> DataFrame:
    """Account revenue waterfall on calendar months.

    Covered months come from the account's own rows; the month after its last
    covered month of a run becomes a churn row when it lies in the calendar.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    w = Window.partitionBy("account_id").orderBy("month")
    acct = known_account_months(sm).select(
        "account_id",
        "month",
        F.coalesce("mrr", zero).alias("mrr"),
    )
    acct = spread(acct, "account_id").select(
        "*",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("mrr").over(w).alias("prev_row_mrr"),
        F.lead("month").over(w).alias("next_month"),
    )
    contiguous = F.col("prev_month") == F.add_months("month", -1)
    prev_mrr = F.when(contiguous, F.col("prev_row_mrr")).otherwise(zero)
    covered = acct.select(
        "account_id",
        "month",
        "mrr",
        prev_mrr.alias("prev_mrr"),
        F.when(F.col("prev_month").isNull(), "new")
        .when(~contiguous, "reactivation")
        .when(F.col("mrr") > prev_mrr, "expansion")
        .when(F.col("mrr") < prev_mrr, "contraction")
        .otherwise("flat")
        .alias("movement"),
    )
    following = F.add_months("month", 1)
    churned = acct.where(
        (F.col("next_month").isNull() | (F.col("next_month") > following))
        & (following <= last_calendar_month(calendar))
    ).select(
        "account_id",
        following.alias("month"),
        zero.alias("mrr"),
        F.col("mrr").alias("prev_mrr"),
        F.lit("churn").alias("movement"),
    )
    both = covered.unionByName(churned)
    return both.select(
        "account_id", "month", "mrr", "prev_mrr", _money(F.col("mrr") - F.col("prev_mrr")).alias("change"), "movement"
    )


def top_accounts_by_mrr(sm: DataFrame, accounts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest accounts by MRR per month, ties by account id.

    The rank filter lets Spark keep only the top ``k`` rows per month in each
    task before the shuffle, so no task ever holds a whole month. Names are
    looked up only for the ranked accounts (at most ``k`` per month).
    """
    acct = known_account_months(sm).where(F.col("mrr").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("mrr").desc(), F.col("account_id").asc())
    ranked = acct.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = accounts.select("account_id", "account_name").join(
        F.broadcast(ranked.select("account_id").distinct()), "account_id", "left_semi"
    )
    return ranked.join(names, "account_id", "left").select(
        "month", F.col("rank").cast("int").alias("rank"), "account_id", "account_name", "mrr"
    )


def paying_spells(sm: DataFrame, calendar: DataFrame) -> DataFrame:
    """Maximal runs of consecutive covered months per account (gaps and islands)."""
    w = Window.partitionBy("account_id").orderBy("month")
    act = _active_account_months(sm).withColumn("island", month_index("month") - F.row_number().over(w))
    spells = act.groupBy("account_id", "island").agg(
        F.min("month").alias("spell_start"),
        F.max("month").alias("spell_end"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )
    ws = Window.partitionBy("account_id").orderBy("spell_start")
    return spells.select(
        "account_id",
        F.row_number().over(ws).cast("int").alias("spell_no"),
        "spell_start",
        "spell_end",
        "months",
        (F.col("spell_end") == last_calendar_month(calendar)).alias("open"),
    )


def churn_survival_by_cohort(spells: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by months of tenure, per cohort of first paid month.

    An account's tenure is the length of its first spell; it churned when that
    spell is closed and is censored when open.
    """
    first = spells.where(F.col("spell_no") == 1).select(
        F.col("spell_start").alias("cohort_month"),
        F.col("months").alias("tenure"),
        (~F.col("open")).alias("churned"),
    )
    ends = first.groupBy("cohort_month", F.col("tenure").alias("age_months")).agg(
        F.count(F.lit(1)).alias("ending"), F.count_if("churned").alias("churned")
    )
    ages = first.groupBy("cohort_month").agg(F.max("tenure").alias("longest")).select(
        "cohort_month", F.explode(F.sequence(F.lit(1), F.col("longest"))).alias("age_months")
    )
    table = ages.join(ends, ["cohort_month", "age_months"], "left").fillna(0, ["ending", "churned"])
    later = Window.partitionBy("cohort_month").orderBy(F.col("age_months").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    upto = Window.partitionBy("cohort_month").orderBy("age_months").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_risk = table.withColumn("at_risk", F.sum("ending").over(later))
    factor = F.lit(1.0) - F.col("churned").cast("double") / F.col("at_risk").cast("double")
    survival = F.aggregate(F.collect_list(factor).over(upto), F.lit(1.0), lambda acc, x: acc * x)
    return with_risk.select(
        "cohort_month",
        F.col("age_months").cast("int").alias("age_months"),
        F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("churned").cast("bigint").alias("churned"),
        survival.alias("survival"),
    )


def trial_conversion(subscriptions: DataFrame) -> DataFrame:
    """Share of trial-first accounts that later took a paid subscription, by trial month.

    One aggregation per account finds both the first subscription (earliest
    start, ties by id) and the latest paid start; an account converted when a
    paid subscription starts on or after its first one. No join is needed.
    """
    s = subscriptions.where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
    paid = (F.col("is_trial") == F.lit(False)) & (F.col("mrr_amount") > 0)
    per_account = s.groupBy("account_id").agg(
        F.min(F.struct("start_date", "subscription_id", "is_trial")).alias("first"),
        F.max(F.when(paid, F.col("start_date"))).alias("last_paid_start"),
    )
    trials = per_account.where(F.col("first.is_trial") == F.lit(True)).select(
        month_start("first.start_date").alias("trial_month"),
        F.coalesce(F.col("last_paid_start") >= F.col("first.start_date"), F.lit(False)).alias("converted"),
    )
    out = trials.groupBy("trial_month").agg(
        F.count(F.lit(1)).alias("trial_accounts"), F.count_if("converted").alias("converted_accounts")
    )
    return out.withColumn(
        "conversion_rate", F.col("converted_accounts").cast("double") / F.col("trial_accounts").cast("double")
    )


def plan_tier_transitions(subscriptions: DataFrame) -> DataFrame:
    """Flows between plan tiers from one subscription of an account to the next.

    Subscriptions are ordered per account by start date, ties by id. To keep a
    very large account from landing in one task, consecutive pairs are found
    in two steps: within each (account, start date) group by a window, and
    across groups by linking each group's first subscription to the previous
    group's last one, where each group contributes a single row.
    """
    s = subscriptions.where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull()).select(
        "account_id", "start_date", "subscription_id", canonical_label("plan_tier").alias("tier")
    )
    wd = Window.partitionBy("account_id", "start_date").orderBy("subscription_id")
    within = (
        s.select("account_id", F.lag("tier").over(wd).alias("from_tier"), F.col("tier").alias("to_tier"),
                 F.row_number().over(wd).alias("pos"))
        .where(F.col("pos") > 1)
        .drop("pos")
    )
    days = s.groupBy("account_id", "start_date").agg(
        F.min(F.struct("subscription_id", "tier")).alias("first"),
        F.max(F.struct("subscription_id", "tier")).alias("last"),
    )
    wa = Window.partitionBy("account_id").orderBy("start_date")
    across = (
        days.select("account_id", F.lag("last").over(wa).alias("prev_last"), "first")
        .where(F.col("prev_last").isNotNull())
        .select("account_id", F.col("prev_last.tier").alias("from_tier"), F.col("first.tier").alias("to_tier"))
    )
    pairs = within.unionByName(across)
    return pairs.groupBy("from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("account_id").alias("accounts")
    )
