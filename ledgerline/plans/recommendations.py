"""Features that accounts are likely to take up next.

For each feature, the model holds the share of its users that also use each
other feature, and for every feature the share of all accounts. An account's
score for a feature is the mean of these shares over what it uses already and
over all accounts. Shares are whole numbers, so sums do not depend on the order
in which tasks add them, and a rerun ranks ties alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_literal
from ledgerline.functions.labels import canonical_label
from ledgerline.plans.usage import subscription_accounts

#: A share of 1.
WHOLE = 1_000_000_000
#: Stands for "any account" where a feature is expected; no feature has a blank name.
ANY = ""
#: Accounts scored by one task, which holds a score for each of them and each feature.
ACCOUNTS_PER_TASK = 5_000


def used_features(usage: DataFrame, subscriptions: DataFrame, period: Column) -> DataFrame:
    """Each ``account_id`` and ``feature`` with a usage date in ``period``."""
    rows = usage.where(period).select("subscription_id", canonical_label("feature_name").alias("feature"))
    rows = rows.where("feature is not null").distinct().join(subscription_accounts(subscriptions), "subscription_id")
    return rows.where("account_id is not null").select("account_id", "feature").distinct()


def before(cutoff: dt.date | str) -> Column:
    return F.col("usage_date") < date_literal(cutoff)


def _accounts(used: DataFrame) -> DataFrame:
    """One row an account with all its ``features``, which the number of features bounds."""
    return used.groupBy("account_id").agg(F.collect_set("feature").alias("features"))


def _given() -> Column:
    """A row for each feature of an account, and one for what holds of all accounts."""
    return F.explode(F.concat("features", F.array(F.lit(ANY)))).alias("given")


def recommendation_model(used: DataFrame) -> DataFrame:
    """``given``, ``feature`` and ``share``: how many of WHOLE users of the one use the other.

    An account brings a row for each pair of its features, which is counted where
    the account is, before anything is shuffled.
    """
    given = _accounts(used).select("features", _given())
    users = given.groupBy("given").agg(F.count("*").alias("users"))
    pairs = given.select("given", F.explode("features").alias("feature")).where("given <> feature")
    pairs = pairs.groupBy("given", "feature").agg(F.count("*").alias("both"))
    return pairs.join(users, "given").select("given", "feature", F.expr(f"both * {WHOLE} div users").alias("share"))


def feature_recommendations(used: DataFrame, model: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` features each account is likeliest to take up, best first; fewer if it lacks fewer.

    Rows are dealt by account once. All scores of an account are then summed and
    ranked in one place, so only its features are shuffled, not their pairs.
    """
    accounts = used.agg(F.approx_count_distinct("account_id")).first()[0]
    tasks = max(used.sparkSession.sparkContext.defaultParallelism, -(-accounts // ACCOUNTS_PER_TASK))
    dealt = _accounts(used.repartition(tasks, "account_id"))
    given = dealt.select("account_id", "features", (F.size("features") + 1).alias("known"), _given())
    lacking = given.join(model, "given").where(~F.array_contains("features", F.col("feature")))
    totals = lacking.groupBy("account_id", "feature").agg(F.sum("share").alias("total"), F.max("known").alias("known"))
    best = Window.partitionBy("account_id").orderBy(F.desc("total"), "feature")
    ranked = totals.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select(
        "account_id", "position", "feature", (F.col("total") / F.col("known") / WHOLE).cast("double").alias("score")
    )


def recommendation_quality(recommended: DataFrame, used: DataFrame, used_later: DataFrame) -> DataFrame:
    """One row: how many pairs were recommended and possible, and the share of each that was used later."""
    taken_up = used_later.join(used.select("account_id").distinct(), "account_id", "left_semi")
    taken_up = taken_up.join(used.select("feature").distinct(), "feature", "left_semi")
    taken_up = taken_up.join(used, ["account_id", "feature"], "left_anti")
    hits = recommended.join(taken_up, ["account_id", "feature"], "left_semi").agg(F.count("*")).scalar()
    later = taken_up.agg(F.count("*")).scalar()
    n_recommended = recommended.agg(F.count("*")).scalar()
    sizes = used.agg(
        (F.count_distinct("account_id") * F.count_distinct("feature") - F.count("*")).alias("possible"),
    )
    return sizes.select(
        n_recommended.alias("recommended"),
        "possible",
        F.try_divide(hits.cast("double"), n_recommended).alias("recommended_share"),
        F.try_divide(later.cast("double"), F.col("possible")).alias("possible_share"),
    )
