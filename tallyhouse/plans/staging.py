"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import folders

_SETUP = threading.Lock()
_STAGED_IN_SCOPE: ContextVar[list | None] = ContextVar("staged_in_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It is required except in local mode, which defaults to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tallyhouse-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` as Parquet and read them back, using ``spark`` if given.

    More expensive than ``checkpoint``, but downstream plans get column pruning and accurate size statistics. The files
    are deleted when the enclosing ``short_lived_stages`` block exits or, outside such a block, on application exit.
    """
    spark = spark or rows.sparkSession
    staging_path = new_staging_path(spark, "stage")
    rows.write.parquet(staging_path)
    fs, hadoop_path = folders.resolve_hadoop_path(spark, staging_path)
    if (staged_paths := _STAGED_IN_SCOPE.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        staged_paths.append((fs, hadoop_path))
    return spark.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """On exit, delete the directories that ``stage`` created in this block, so streaming jobs don't accumulate them."""
    staged_paths = []
    token = _STAGED_IN_SCOPE.set(staged_paths)
    try:
        yield
    finally:
        _STAGED_IN_SCOPE.reset(token)
        for fs, hadoop_path in staged_paths:
            fs.delete(hadoop_path, True)
