"""Utilities for compute-heavy tasks: partitioning, shipping code to executors, and slicing Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import folders
from tallyhouse.plans.sizes import input_bytes
from tallyhouse.plans.staging import new_staging_path

Batches = Iterator[pa.RecordBatch]

SMALL_FILE_BYTES = 8 << 20
MAX_TASKS = 100_000

_SHIP_LOCK = threading.Lock()
_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, so Python workers can cache vocabularies across tasks."""
    package_dir = Path(__file__).resolve().parents[1]
    with _SHIP_LOCK:
        # If the package is not a directory, it was imported from an archive that Spark has already distributed.
        if spark.sparkContext.applicationId in _SHIPPED_TO or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = folders.qualify_path(spark, f"{new_staging_path(spark, 'code')}.zip")
        fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(buffer.getvalue())
        fs.deleteOnExit(hadoop_path)
        spark.sparkContext.addPyFile(path)
        _SHIPPED_TO.add(spark.sparkContext.applicationId)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores, ahead of work far more expensive than the scan."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    underutilizes_cores = (
        input_bytes(df) < cores * SMALL_FILE_BYTES and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if underutilizes_cores else df


def range_partition(df: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Range-partition by ``sort_cols``, breaking ties by source partition so identical rows can span ranges."""
    return (
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
        .drop("origin")
    )


def partition_by_group_number(
    df: DataFrame, group_col: str, n_groups: int
) -> DataFrame:
    """Assign one partition to each equally sized, numbered group. Beyond ``MAX_TASKS``, groups share partitions."""
    return df.repartitionById(min(n_groups, MAX_TASKS), group_col)


def map_batches(
    df: DataFrame, function: Callable[..., Batches], schema: str, **kwargs: object
) -> DataFrame:
    """Apply ``function(batches, **kwargs)`` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: function(batches, **kwargs), schema)


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into consecutive index ranges, each summing to at most ``target_size`` plus its last element."""
    range_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Slice batches into chunks with about ``target_bytes`` of ``column`` each, to bound memory usage."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a ``large_binary`` array and the offsets that delimit its values."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive ``bounds``."""
    offsets = pa.array(bounds * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(data)]
    )
