"""The monthly MRR movement mart and the account-level measures behind it.

Plan (all built-in operators, no UDF):

1. ``subscription_months`` expands subscriptions into (subscription, month)
   rows without a shuffle.
2. One aggregation by account and month yields the account's MRR together
   with its new and churned parts (rows are dealt by both, so the months of a
   very large account are spread over tasks).
3. ``lag`` over each account's months gives the previous MRR. An account has
   at most one row per month here, so window partitions stay small even for
   the largest account.
4. One aggregation by month yields ending, new, churned, expansion and
   contraction together; the separate aggregates and joins of a textbook
   formulation collapse into this single pass because they all group the same
   rows by month.
5. A final ``lag`` over the month rows (one per month, a few hundred at most)
   gives starting MRR, then net new and the churn rate.

The metric rules are deliberately kept as defined: new and churned are
measured per subscription, expansion and contraction per account, start and
end months count in full, "previous" is the previous row rather than the
previous calendar month, so ``starting + net_new`` need not equal ``ending``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.labels import canonical_label
from ledgerline.operators.spread import spread
from ledgerline.plans.staging import calendar_cap, subscription_months, subscription_periods
from ledgerline.schemas import MONEY, MONEY_SUM

MART_COLUMNS = [
    "month",
    "starting_mrr",
    "new_mrr",
    "expansion_mrr",
    "contraction_mrr",
    "churned_mrr",
    "net_new_mrr",
    "ending_mrr",
    "gross_revenue_churn_rate",
]



def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def _zero_sum() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def _money(col) -> F.Column:
    return col.cast(MONEY_SUM)


def account_month_parts(sm: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (keys, account, month): MRR plus the new and churned parts.

    Sums skip NULL amounts and are NULL only when every amount is NULL. The
    new and churned parts sum ``CASE WHEN flag THEN amount ELSE 0``, so they
    are NULL only when every row is flagged and has a NULL amount; summing
    these partial sums again by month keeps exactly that rule.

    An account has few subscriptions, so combining rows before the shuffle saves
    little, but would hold all accounts of an input split in memory.
    """
    group = [*(keys or []), "account_id", "month"]
    return spread(sm, *group).groupBy(*group).agg(
        F.sum("mrr_amount").alias("mrr"),
        F.sum(F.when(F.col("is_new_mrr_month"), F.col("mrr_amount")).otherwise(_zero())).alias("new_part"),
        F.sum(F.when(F.col("is_churned_mrr_month"), F.col("mrr_amount")).otherwise(_zero())).alias("churned_part"),
    )


def with_previous_mrr(account_months: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``prev_mrr`` (the account's previous row) and ``delta``."""
    account = [*(keys or []), "account_id"]
    w = Window.partitionBy(*account).orderBy("month")
    prev = F.lag("mrr").over(w)
    return spread(account_months, *account).withColumn("prev_mrr", prev).withColumn(
        "delta", _money(F.col("mrr") - F.col("prev_mrr"))
    )


def account_mrr_deltas(sm: DataFrame) -> DataFrame:
    """Per account and month: MRR, the previous row's MRR and the change.

    NULL account ids form one account; a month without subscriptions is not a
    row, so "previous" may lie several months back.
    """
    parts = with_previous_mrr(account_month_parts(sm))
    return parts.select("account_id", "month", "mrr", "prev_mrr", "delta")


def account_mrr(sm: DataFrame) -> DataFrame:
    """MRR per account and month (NULL when every amount is NULL)."""
    return spread(sm, "account_id", "month").groupBy("account_id", "month").agg(F.sum("mrr_amount").alias("mrr"))


def monthly_movements(sm: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per month (and group): ending MRR and the four movements, in one aggregation.

    Expansion and contraction compare each account with its previous row and
    count only when both amounts are above 0; contraction is positive.
    """
    keys = keys or []
    return movements_of_accounts(with_previous_mrr(account_month_parts(sm, keys), keys), keys)


def movements_of_accounts(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """``monthly_movements`` from the accounts' months with their previous MRR."""
    both_positive = (F.col("prev_mrr") > 0) & (F.col("mrr") > 0)
    return deltas.groupBy(*keys, "month").agg(
        _money(F.sum("mrr")).alias("ending_mrr"),
        _money(F.sum("new_part")).alias("new_mrr"),
        _money(F.sum("churned_part")).alias("churned_mrr"),
        _money(F.sum(F.when(both_positive & (F.col("delta") > 0), F.col("delta")).otherwise(_zero_sum()))).alias(
            "expansion_mrr"
        ),
        _money(F.sum(F.when(both_positive & (F.col("delta") < 0), -F.col("delta")).otherwise(_zero_sum()))).alias(
            "contraction_mrr"
        ),
    )


def with_starting_mrr(monthly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``starting_mrr``: the previous month row's ending MRR, or 0."""
    keys = keys or []
    # One row per month (and group): this window is small by construction.
    w = Window.partitionBy(*keys).orderBy("month")
    return monthly.withColumn("starting_mrr", F.coalesce(F.lag("ending_mrr").over(w), _zero_sum()))


def net_new_mrr_column() -> F.Column:
    """new + expansion - contraction - churned (NULL when a term is NULL)."""
    return _money(F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr"))


def churn_rate_column() -> F.Column:
    """Churned over starting MRR; 0 when starting is 0; neither rounded nor clamped."""
    return F.when(F.col("starting_mrr") == 0, F.lit(0.0)).otherwise(
        F.col("churned_mrr").cast("double") / F.col("starting_mrr").cast("double")
    )


def mart_from_subscription_months(sm: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The nine-column mart, optionally computed separately per ``keys`` group."""
    return mart_from_movements(monthly_movements(sm, keys), keys or [])


def mart_from_movements(movements: DataFrame, keys: list[str]) -> DataFrame:
    with_start = with_starting_mrr(movements, keys)
    return with_start.select(
        *keys,
        "month",
        "starting_mrr",
        "new_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "churned_mrr",
        net_new_mrr_column().alias("net_new_mrr"),
        "ending_mrr",
        churn_rate_column().alias("gross_revenue_churn_rate"),
    )


def mrr_over_time(subscriptions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Flagship mart: monthly MRR movements and gross revenue churn rate."""
    sm = subscription_months(subscription_periods(subscriptions), as_of)
    return mart_from_subscription_months(sm)


def mart_first_months(mart: DataFrame, n: int = 10) -> DataFrame:
    """The earliest ``n`` months of a mart, in month order (a top-n, not a sort)."""
    return mart.orderBy("month").limit(n)


def quick_ratio(mart: DataFrame) -> DataFrame:
    """Revenue gained (new + expansion) over revenue lost (churned + contraction)."""
    gained = _money(F.col("new_mrr") + F.col("expansion_mrr"))
    lost = _money(F.col("churned_mrr") + F.col("contraction_mrr"))
    out = mart.select("month", gained.alias("gained_mrr"), lost.alias("lost_mrr"))
    ratio = F.when(
        (F.col("lost_mrr") != 0) & F.col("gained_mrr").isNotNull(),
        F.col("gained_mrr").cast("double") / F.col("lost_mrr").cast("double"),
    )
    return out.withColumn("quick_ratio", ratio)


def mrr_by_plan_tier(subscriptions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The MRR mart computed separately within each subscription plan tier.

    The tier is the subscription's own ``plan_tier`` (trimmed, lower-cased;
    NULL when missing or blank), so an account holding subscriptions on two
    tiers is one account in each tier's expansion and contraction. The
    calendar and its cap are those of all subscriptions.
    """
    sm = subscription_months(subscription_periods(subscriptions), as_of)
    tiered = sm.withColumn("plan_tier", canonical_label("plan_tier"))
    return mart_from_subscription_months(tiered, ["plan_tier"])


SEGMENT_DIMENSIONS = ("industry", "country", "referral_source")


def mrr_by_segment(
    subscriptions: DataFrame,
    accounts: DataFrame,
    dimension: str = "industry",
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """The MRR mart computed separately within each account segment.

    The segment is the account attribute ``dimension`` (trimmed, lower-cased;
    NULL for unknown accounts and NULL or blank values). Subscriptions are
    summed up to accounts and months first, so the join with accounts has one
    row per account and month at most, however many subscriptions one account
    holds. The calendar cap stays global, computed from all subscriptions.
    """
    if dimension not in SEGMENT_DIMENSIONS:
        raise ValueError(f"dimension must be one of {SEGMENT_DIMENSIONS}, got {dimension!r}")
    periods = subscription_periods(subscriptions)
    cap = calendar_cap(periods, as_of)
    segments = accounts.select("account_id", canonical_label(dimension).alias("segment"))
    months = with_previous_mrr(account_month_parts(subscription_months(periods, as_of, cap=cap)))
    return mart_from_movements(movements_of_accounts(months.join(segments, "account_id", "left"), ["segment"]), ["segment"])
