"""Binary file I/O for Spark tasks, on a mounted folder, HDFS, S3, GCS or Azure storage.

Folders are given as Spark paths, but tasks access them through PyArrow, which reads credentials and endpoints from the
executor environment rather than the Hadoop configuration.

A task writes to a unique hidden temporary file and renames it when complete. The final name depends only on the
partition, so retries are idempotent: a retried task overwrites its own file and never creates a duplicate.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallyhouse import folders

# Maps Hadoop URI schemes to their PyArrow equivalents.
SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}


def to_arrow_uri(uri: str) -> str:
    """Convert a fully qualified Hadoop URI to a PyArrow URI. Raises ``ValueError`` for an unsupported scheme."""
    scheme, _, rest = uri.partition(":")
    if scheme.lower() not in SCHEMES:
        raise ValueError(
            f"Tasks cannot open {uri}; use a folder on one of: {', '.join(SCHEMES)}."
        )
    return f"{SCHEMES[scheme.lower()]}:{quote(rest, safe=':/@')}"


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, validated with ``to_arrow_uri`` to fail fast."""
    if urlsplit(folder).scheme:
        to_arrow_uri(folder)
    to_arrow_uri(uri := folders.qualify_path(spark, folder))
    return uri


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its fully qualified URI. Raises ``FileExistsError`` if it is not empty."""
    uri = resolve_folder_uri(spark, folder)
    hadoop_fs, hadoop_path = folders.resolve_hadoop_path(spark, uri)
    if (
        hadoop_fs.exists(hadoop_path)
        and hadoop_fs.listStatusIterator(hadoop_path).hasNext()
    ):
        raise FileExistsError(f"{folder} is not empty.")
    hadoop_fs.mkdirs(hadoop_path)
    return uri


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream whose file is committed to ``folder`` only if the block exits without an error."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(to_arrow_uri(uri))
