"""Account models: churn risk, usage segments, expansion propensity and MRR forecasts.

Features are built with the same aggregations as the reports - one row per
account from each source, joined one-to-one - and the models are Spark ML
estimators, so training and scoring are distributed like any other stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_literal, month_start
from ledgerline.functions.labels import canonical_label
from ledgerline.plans.support import hours_between, valid_score
from ledgerline.plans.usage import subscription_accounts
from ledgerline.session import reliable_checkpoint

CATEGORICAL = ["industry", "plan_tier", "referral_source"]
NUMERIC = [
    "seats",
    "is_trial",
    "tenure_days",
    "subscriptions",
    "ended_subscriptions",
    "open_subscriptions",
    "total_mrr",
    "open_mrr",
    "upgrades",
    "downgrades",
    "days_since_last_end",
    "usage_rows",
    "usage_count",
    "usage_errors",
    "usage_features",
    "days_since_last_use",
    "usage_days",
    "tickets",
    "escalations",
    "avg_satisfaction",
    "avg_resolution_hours",
]


def account_features(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    as_of: dt.date | str | Column | None = None,
) -> DataFrame:
    """One row per account with numeric and categorical features (no churn events)."""
    day = date_literal(as_of)
    subs = subscriptions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count("end_date").alias("ended_subscriptions"),
        F.count_if(F.col("end_date").isNull()).alias("open_subscriptions"),
        F.sum("mrr_amount").cast("double").alias("total_mrr"),
        F.sum(F.when(F.col("end_date").isNull(), F.col("mrr_amount"))).cast("double").alias("open_mrr"),
        F.count_if(F.col("upgrade_flag")).alias("upgrades"),
        F.count_if(F.col("downgrade_flag")).alias("downgrades"),
        F.datediff(day, F.max("end_date")).alias("days_since_last_end"),
    )
    per_sub = usage.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.sum("usage_count").alias("usage_count"),
        F.sum("error_count").alias("usage_errors"),
        F.max("usage_date").alias("last_use"),
        F.count_distinct("usage_date").alias("usage_days"),
        F.count_distinct(canonical_label("feature_name")).alias("usage_features"),
    )
    use = (
        per_sub.join(subscription_accounts(subscriptions), "subscription_id")
        .groupBy("account_id")
        .agg(
            F.sum("usage_rows").alias("usage_rows"),
            F.sum("usage_count").cast("double").alias("usage_count"),
            F.sum("usage_errors").cast("double").alias("usage_errors"),
            F.max("usage_features").alias("usage_features"),
            F.datediff(day, F.max("last_use")).alias("days_since_last_use"),
            F.sum("usage_days").alias("usage_days"),
        )
    )
    closed_after = F.col("closed_at") >= F.col("submitted_at")
    tix = tickets.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("escalation_flag")).alias("escalations"),
        F.avg(valid_score()).alias("avg_satisfaction"),
        F.avg(F.when(closed_after, hours_between("submitted_at", "closed_at"))).alias("avg_resolution_hours"),
    )
    base = accounts.select(
        "account_id",
        "churn_flag",
        *[canonical_label(c).alias(c) for c in CATEGORICAL],
        F.col("seats").cast("double").alias("seats"),
        F.col("is_trial").cast("double").alias("is_trial"),
        F.datediff(day, F.col("signup_date")).cast("double").alias("tenure_days"),
    )
    joined = base.join(subs, "account_id", "left").join(use, "account_id", "left").join(tix, "account_id", "left")
    # Missing values become 0 plus, for recency and averages, an explicit "unknown" flag.
    out = joined
    for c in ["avg_satisfaction", "days_since_last_use", "days_since_last_end", "tenure_days", "seats"]:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
    for c in NUMERIC:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    return out


MISSING_FLAGS = [f"{c}_missing" for c in ["avg_satisfaction", "days_since_last_use", "days_since_last_end",
                                           "tenure_days", "seats"]]


def is_holdout(account_id: Column) -> Column:
    """Holdout accounts: ids ending in 0 or 1 (about a fifth, fixed by the id)."""
    return F.substring(account_id, -1, 1).isin("0", "1")


# Heavy-tailed counts and amounts enter the classifiers as log1p of the value.
LOG_SCALED = [
    "usage_rows",
    "usage_count",
    "usage_errors",
    "usage_days",
    "tickets",
    "escalations",
    "total_mrr",
    "open_mrr",
    "seats",
    "tenure_days",
    "days_since_last_use",
    "days_since_last_end",
    "avg_resolution_hours",
]
# Intensity ratios: support load and activity per month of tenure, errors per
# use, share of subscriptions still open.
RATIOS = {
    "tickets_per_month": "log1p(tickets / greatest(tenure_days / 30.0, 1.0))",
    "use_days_per_month": "log1p(usage_days / greatest(tenure_days / 30.0, 1.0))",
    "errors_per_use": "usage_errors / greatest(usage_count, 1.0)",
    "open_share": "open_subscriptions / greatest(subscriptions, 1.0)",
}


def derived_inputs() -> SQLTransformer:
    """Log-scaled counts and the ratios, as a stage stored with the model."""
    logged = [f"log1p(greatest({c}, 0.0)) AS log_{c}" for c in LOG_SCALED]
    ratios = [f"{expr} AS {name}" for name, expr in RATIOS.items()]
    return SQLTransformer(statement=f"SELECT *, {', '.join(logged + ratios)} FROM __THIS__")


def classifier_inputs() -> list[str]:
    plain = [c for c in NUMERIC if c not in LOG_SCALED]
    return plain + [f"log_{c}" for c in LOG_SCALED] + list(RATIOS) + MISSING_FLAGS


def churn_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexed = [c + "_idx" for c in CATEGORICAL]
    encoded = [c + "_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            derived_inputs(),
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=classifier_inputs() + encoded, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
        ]
    )


def train_churn_model(features: DataFrame) -> PipelineModel:
    """Fit on labelled accounts outside the holdout."""
    train = features.where(F.col("churn_flag").isNotNull() & ~is_holdout(F.col("account_id"))).withColumn(
        "label", F.col("churn_flag").cast("double")
    )
    return churn_pipeline().fit(train)


def probability(model: PipelineModel, features: DataFrame) -> Column:
    """The fitted logistic model's positive-class probability as a built-in expression.

    The feature stages (indexers, encoders, assembler) run as fitted; the
    logistic part is applied from its coefficients, sigmoid(b + w . x), so
    scoring is plain JVM arithmetic inside whole-stage codegen and needs no
    model closure on the executors.
    """
    logistic = model.stages[-1]
    weights = F.array(*[F.lit(float(w)) for w in logistic.coefficients.toArray()])
    dot = F.aggregate(
        F.zip_with(vector_to_array(F.col("features")), weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b
    )
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(float(logistic.intercept)) + dot)))


def assemble(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Apply the fitted feature stages (everything but the classifier)."""
    return PipelineModel(model.stages[:-1]).transform(features)


def churn_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Churn probability for every account, with its holdout mark."""
    return assemble(model, features).select(
        "account_id",
        probability(model, features).alias("churn_score"),
        is_holdout(F.col("account_id")).alias("is_holdout"),
        "churn_flag",
    )


def holdout_auc(scores: DataFrame) -> float | None:
    """Area under the ROC curve on labelled holdout accounts."""
    held = scores.where(F.col("is_holdout") & F.col("churn_flag").isNotNull()).select(
        F.col("churn_score").alias("rawPrediction"), F.col("churn_flag").cast("double").alias("label")
    )
    if held.select(F.count_distinct("label")).first()[0] < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)


# --- usage segments -------------------------------------------------------

SEGMENT_FEATURES = ["usage_rows", "usage_count", "usage_features", "usage_days", "usage_errors", "tickets",
                    "escalations"]


def account_usage_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments of accounts by usage profile (log-scaled, standardised)."""
    logged = features.select(
        "account_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in SEGMENT_FEATURES]
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", k=k, seed=seed, predictionCol="segment"),
        ]
    )
    model = pipeline.fit(logged)
    assigned = model.transform(logged)
    return assigned.select("account_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES)


# --- expansion propensity -------------------------------------------------


def features_known_at(
    accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, tickets: DataFrame, cutoff_day: Column
) -> DataFrame:
    """Account features as they could be computed on ``cutoff_day``.

    Subscriptions starting later, usage after the day and tickets opened after
    it are left out, and end dates after the day count as not yet set.
    """
    known_subs = subscriptions.where(F.col("start_date") <= cutoff_day).withColumn(
        "end_date", F.when(F.col("end_date") <= cutoff_day, F.col("end_date"))
    )
    return account_features(
        accounts,
        known_subs,
        usage.where(F.col("usage_date") <= cutoff_day),
        tickets.where(F.col("submitted_at") < F.date_add(cutoff_day, 1)),
        cutoff_day,
    )


def expansion_labels(account_months: DataFrame, cutoff: Column, horizon: int = 3) -> DataFrame:
    """Accounts paying at the cutoff month, labelled 1 when MRR rises within ``horizon`` months."""
    acct = account_months.where(F.col("account_id").isNotNull()).select(
        "account_id", "month", F.coalesce("mrr", F.lit(0)).cast("double").alias("mrr")
    )
    now = acct.where(F.col("month") == cutoff).where(F.col("mrr") > 0).select("account_id", F.col("mrr").alias("base"))
    later = acct.where((F.col("month") > cutoff) & (F.col("month") <= F.add_months(cutoff, horizon))).groupBy(
        "account_id"
    ).agg(F.max("mrr").alias("peak"))
    return now.join(later, "account_id", "left").select(
        "account_id", (F.coalesce(F.col("peak"), F.lit(0.0)) > F.col("base")).cast("double").alias("label")
    )


def expansion_propensity(
    features_then: DataFrame, labels: DataFrame, features_now: DataFrame, active_now: DataFrame
) -> DataFrame:
    """Train on a past cutoff (features then, expansion after), score accounts active now."""
    # each stage of the pipeline reads its input again, which would repeat the work behind the labels
    train = reliable_checkpoint(features_then.join(labels, "account_id"))
    model = churn_pipeline().fit(train)
    scored = assemble(model, features_now.join(active_now, "account_id", "left_semi"))
    return scored.select("account_id", probability(model, scored).alias("expansion_score"))


# --- MRR forecast ---------------------------------------------------------


def mrr_forecast(history: DataFrame, horizon: int = 6, keys: list[str] | None = None) -> DataFrame:
    """Linear-trend forecast of ending MRR per group for the next ``horizon`` months.

    The trend is a least-squares line over each group's whole history
    (``regr_slope``/``regr_intercept`` aggregates), so every group is one
    small aggregation; the forecast months come from ``sequence``.
    """
    keys = keys or []
    idx = (F.year("month") * 12 + F.month("month")).cast("double")
    points = history.select(*keys, "month", F.col("ending_mrr").cast("double").alias("y"), idx.alias("x"))
    fit = points.groupBy(*keys).agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max("month").alias("last_month"),
        F.max_by("y", "month").alias("last_value"),
        F.count(F.lit(1)).alias("months_used"),
    )
    ahead = fit.select(
        *keys, "slope", "intercept", "last_month", "last_value", "months_used",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    )
    month = F.add_months("last_month", F.col("step"))
    x = (F.year(month) * 12 + F.month(month)).cast("double")
    trend = F.col("intercept") + F.col("slope") * x
    forecast = F.when(F.col("slope").isNull() | F.col("intercept").isNull(), F.col("last_value")).otherwise(trend)
    return ahead.select(
        *keys,
        month.alias("month"),
        F.col("step").alias("months_ahead"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_mrr"),
        "months_used",
    )
