"""Data-quality reports: profiles, label spellings, broken references and rule checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.labels import canonical_label, strip_blanks
from ledgerline.functions.text import nfkc_casefold_squeezed


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    One aggregation per table computes all of its columns together.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs.append(F.count(F.col(c)).alias(f"n_{c}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
        wide = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col("_rows") - F.col(f"n_{c}")).alias("null_count"),
                    F.col(f"d_{c}").alias("distinct_count"),
                )
                for c in df.columns
            ]
        )
        parts.append(
            wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.explode(rows).alias("c")).select(
                "table_name", "c.column_name", "rows", "c.null_count", "c.distinct_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


LABEL_COLUMNS = (
    ("accounts", "industry"),
    ("accounts", "referral_source"),
    ("accounts", "plan_tier"),
    ("subscriptions", "plan_tier"),
    ("subscriptions", "billing_frequency"),
    ("feature_usage", "feature_name"),
    ("support_tickets", "priority"),
    ("churn_events", "reason_code"),
)


def label_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw spelling of each categorical label, its canonical form and count."""
    parts = []
    for table, column in LABEL_COLUMNS:
        counts = tables[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                canonical_label("raw_value").alias("canonical"),
                "rows",
                (~F.col("raw_value").eqNullSafe(canonical_label("raw_value"))).alias("is_variant"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _reference_counts(name: str, child: DataFrame, ref: str, keys: DataFrame, key: str) -> DataFrame:
    """Counts for one reference, computed on distinct referring values."""
    values = child.groupBy(F.col(ref).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    exact = keys.select(F.col(key).alias("value")).distinct().withColumn("_exact", F.lit(True))
    norm = (
        keys.select(F.upper(strip_blanks(F.col(key))).alias("_norm"))
        .groupBy("_norm")
        .agg(F.count(F.lit(1)).alias("_matches"))
    )
    tagged = values.join(exact, "value", "left").join(
        norm, F.upper(strip_blanks(F.col("value"))) == F.col("_norm"), "left"
    )
    orphan = F.col("value").isNotNull() & F.col("_exact").isNull()
    return tagged.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_refs"),
        F.coalesce(F.sum(F.when(orphan & (F.col("_matches") == 1), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("fixable_refs"),
        F.count_if(orphan).cast("bigint").alias("orphan_keys"),
    )


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """References that point nowhere, and how many trimming and case would fix."""
    accounts, subs = tables["accounts"], tables["subscriptions"]
    parts = [
        _reference_counts("subscriptions.account_id", subs, "account_id", accounts, "account_id"),
        _reference_counts(
            "subscription_updates.account_id", tables["subscription_updates"], "account_id", accounts, "account_id"
        ),
        _reference_counts("support_tickets.account_id", tables["support_tickets"], "account_id", accounts, "account_id"),
        _reference_counts("churn_events.account_id", tables["churn_events"], "account_id", accounts, "account_id"),
        _reference_counts(
            "feature_usage.subscription_id", tables["feature_usage"], "subscription_id", subs, "subscription_id"
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_account_names(accounts: DataFrame) -> DataFrame:
    """Normalised company names shared by two or more accounts, with their ids."""
    named = accounts.select("account_id", nfkc_casefold_squeezed("account_name").alias("normalized_name")).where(
        F.col("normalized_name").isNotNull() & (F.col("normalized_name") != "")
    )
    groups = named.groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("account_id")).alias("account_ids")
    )
    return groups.where(F.col("accounts") >= 2)


def _issue_rows(df: DataFrame, key: str, checks: list[tuple[str, Column]]) -> DataFrame:
    issues = F.explode(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])))
    return df.select(key, issues.alias("issue"))


def subscription_anomalies(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per subscription and rule it breaks."""
    known = accounts.select("account_id", F.lit(True).alias("_known")).distinct()
    s = subscriptions.join(known, "account_id", "left")
    checks = [
        ("missing_start", F.col("start_date").isNull()),
        ("inverted_period", F.col("end_date") < F.col("start_date")),
        ("negative_mrr", F.col("mrr_amount") < 0),
        ("arr_mismatch", F.col("arr_amount") != F.col("mrr_amount") * 12),
        ("churn_flag_open", (F.col("churn_flag") == F.lit(True)) & F.col("end_date").isNull()),
        ("ended_without_flag", F.col("end_date").isNotNull() & (F.col("churn_flag") == F.lit(False))),
        ("orphan_account", F.col("account_id").isNotNull() & F.col("_known").isNull()),
    ]
    return _issue_rows(s, "subscription_id", checks)
