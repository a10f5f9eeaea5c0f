"""Reading the exported Parquet tables.

Exports are one Parquet file or folder per table inside a folder. Reads are
lazy scans, so Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "accounts",
    "subscriptions",
    "subscription_updates",
    "feature_usage",
    "support_tickets",
    "churn_events",
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside an export folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one exported table."""
    return spark.read.parquet(table_path(folder, name))
