"""Size shuffle partitions by row count.

Adaptive query execution (AQE) sizes partitions by compressed bytes. Narrow rows compress so well that a partition can
hold millions of them, and they expand twentyfold when sorted or aggregated. AQE preserves an explicit partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.plans.sizes import is_small

ROWS_PER_TASK = 500_000
MAX_TASKS = 100_000


def estimate_partitions(*tables: DataFrame) -> int:
    """Return a partition count sized for the largest of ``tables``, with enough partitions to use every core.

    This counts each table, so pass plain scans.
    """
    spark = tables[0].sparkSession
    max_row_count = max(run_concurrently(spark, *(table.count for table in tables)))
    return min(
        max(-(-max_row_count // ROWS_PER_TASK), spark.sparkContext.defaultParallelism),
        MAX_TASKS,
    )


def estimate_partitions_if_large(*tables: DataFrame) -> int | None:
    """Like ``estimate_partitions``, but return None if one partition per core suffices. Small tables aren't counted."""
    large_tables = [table for table in tables if not is_small(table)]
    tasks = estimate_partitions(*large_tables) if large_tables else 0
    return (
        tasks
        if tasks > tables[0].sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_by_keys(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``tasks`` partitions. If ``tasks`` is unset, leave shuffling to Spark."""
    return df.repartition(tasks, *keys) if tasks else df


def repartition_with_task_id(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Like ``repartition_by_keys``, but add the partition id as a ``task`` column.

    Grouping by ``task`` and other columns needs no further shuffle. If ``tasks`` is unset, ``task`` is 0 for every row
    and all shuffling is left to Spark.
    """
    if not tasks:
        return df.withColumn("task", F.lit(0))
    return df.withColumn("task", F.pmod(F.hash(*keys), F.lit(tasks))).repartitionById(
        tasks, "task"
    )
