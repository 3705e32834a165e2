"""Size estimates that do not trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TINY_BYTES = 1 << 20


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the inputs to ``df``. Inputs of unknown size are treated as very large."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether the input to ``df`` is small enough to broadcast regardless of Spark's estimates or settings."""
    return input_bytes(df) <= TINY_BYTES


def is_small(df: DataFrame) -> bool:
    """Whether all that ``rows`` reads is tiny, or within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return input_bytes(df) <= max(threshold, TINY_BYTES)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return the shuffle partition count for ``df``, capped at the default parallelism for small inputs."""
    tasks = shuffle_partitions(df.sparkSession)
    return (
        min(tasks, df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else tasks
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` across all tasks before compute-heavy work that AQE would underestimate from byte size."""
    return df.repartition(task_count(df), *keys)
