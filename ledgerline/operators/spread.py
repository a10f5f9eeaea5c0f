"""Dealing rows evenly over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 1_000_000


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over as many tasks as the session's shuffles have.

    A grouping or window by these keys follows without another shuffle. The number
    of tasks is given because Spark would otherwise join small partitions by their
    compressed size, which may be a tenth of what a task then holds in memory.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys)


def in_runs(rows: DataFrame, parts: int, run: int) -> DataFrame:
    """``rows`` dealt over ``parts`` tasks in runs of ``run`` neighbouring rows.

    Neighbours are often alike, so shuffles and files that keep them together are
    much smaller than with rows dealt one by one.
    """
    number = F.floor(F.monotonically_increasing_id() / run)
    return rows.repartitionById(parts, F.pmod(number, F.lit(parts)).cast("int"))


def in_parts(rows: DataFrame, path: str) -> DataFrame:
    """A stored table as it is, or a copy in parts at ``path`` if few tasks would read most of it.

    One task reads a whole row group of a Parquet file, however large, and does so in
    every scan. Jobs that scan such a table more than once do better with a copy.
    """
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    # one small row for each task
    read = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    if max(read, default=0) <= max(ROWS_PER_PART, 2 * sum(read) / tasks):
        return rows
    parts = max(tasks, -(-sum(read) // ROWS_PER_PART))
    in_runs(rows, parts, max(1, ROWS_PER_PART // 20)).write.parquet(path)
    return rows.sparkSession.read.parquet(path)
