"""Versioned tables: latest version per key, type-2 history and change audits.

A base export and later deliveries of the same keyed table are combined by
their load stamp. Rows sharing (key, load stamp) are exact copies, so each
such pair is one version. The latest version per key is found with a single
aggregation (``max`` of a struct led by the load stamp), which combines
map-side and therefore copes with a key that is repeated very often.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_versions(*frames: DataFrame, stamp: str = "ingested_at") -> DataFrame:
    """Union of the frames (by column name)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def latest_versions(rows: DataFrame, key: str, stamp: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``stamp``; copies collapse."""
    others = [c for c in rows.columns if c not in (key, stamp)]
    latest = rows.groupBy(key).agg(F.max(F.struct(stamp, *others)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in rows.columns if c != key]).select(*rows.columns)


def upserted(stored: DataFrame, new_rows: DataFrame, key: str, stamp: str = "ingested_at") -> DataFrame:
    """``stored``, one row per key, with the latest version of each key of ``new_rows``.

    Only delivered keys are compared; all other stored rows pass through as they are.
    """
    delivered = new_rows.select(key).distinct()
    compared = stored.join(delivered, key, "left_semi").unionByName(new_rows)
    return stored.join(delivered, key, "left_anti").unionByName(latest_versions(compared, key, stamp))


def versions_known_at(rows: DataFrame, key: str, known_at: Column, stamp: str = "ingested_at") -> DataFrame:
    """Latest version per key among versions loaded at or before ``known_at``."""
    return latest_versions(rows.where(F.col(stamp) <= known_at), key, stamp)


def version_history(rows: DataFrame, key: str, stamp: str = "ingested_at") -> DataFrame:
    """Slowly changing dimension, type 2: every version with its validity interval.

    ``valid_from`` is the version's load stamp, ``valid_to`` the next version's
    (NULL for the current one). A key has at most one version per delivery,
    so the window partition per key is bounded by the number of deliveries.
    """
    versions = rows.dropDuplicates([key, stamp])
    w = Window.partitionBy(key).orderBy(stamp)
    others = [c for c in rows.columns if c not in (key, stamp)]
    return versions.select(
        key,
        *others,
        F.col(stamp).alias("valid_from"),
        F.lead(stamp).over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def change_audit(
    base: DataFrame, deliveries: DataFrame, key: str, compared: list[str], stamp: str = "ingested_at"
) -> DataFrame:
    """Per delivery and column: versions that changed it, and versions that are new.

    A delivery's version is compared with the same key's latest earlier
    version (from the base or an earlier delivery); NULL equals NULL. Base rows
    of other keys are left out before anything is shuffled by version.
    """
    base = base.join(deliveries.select(key).distinct(), key, "left_semi")
    tagged = base.withColumn("_delivery", F.lit(False)).unionByName(deliveries.withColumn("_delivery", F.lit(True)))
    versions = tagged.dropDuplicates([key, stamp])
    w = Window.partitionBy(key).orderBy(stamp)
    prev = versions.select(
        key,
        stamp,
        "_delivery",
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
        *[F.col(c) for c in compared],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in compared],
    ).where(F.col("_delivery"))
    aggs = [F.count_if(~F.col("_has_prev")).alias("new_rows")]
    for c in compared:
        aggs.append(F.count_if(F.col("_has_prev") & ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))).alias(f"c_{c}"))
    per_delivery = prev.groupBy(F.col(stamp).alias("delivery")).agg(*aggs)
    cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c_{c}").alias("changed_rows")) for c in compared])
    return per_delivery.select("delivery", F.explode(cols).alias("x"), "new_rows").select(
        "delivery", "x.column_name", "x.changed_rows", "new_rows"
    )
