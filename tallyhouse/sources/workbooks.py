"""Scan XLSX workbooks in parallel by file. Every row carries its lineage as ``(file_id, row_no)``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse import folders
from tallyhouse.functions.cells import HAS_NON_EMPTY_CELL, format_cells, cast_cell
from tallyhouse.operators.keys import assign_keys
from tallyhouse.plans.staging import checkpoint
from tallyhouse.sources import xlsx
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import WORKBOOKS, Table, column_types
from tallyhouse.sources.xlsx import Sheet, decode_files

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

QUARANTINE = Table(
    "quarantined_workbooks",
    "file_id bigint, file_name string, status string, detail string",
)
FILE_IDS = Table("workbook_files", "file_id bigint, path string, modified_at timestamp")


class ScanResult(NamedTuple):
    """The rows from valid workbooks, and one row with the ``QUARANTINE`` schema per invalid workbook."""

    rows: DataFrame
    unusable: DataFrame


def decode(workbooks: DataFrame, layouts: Mapping[str, Sequence[Sheet]]) -> DataFrame:
    """Open each workbook once and read the sheets that ``layouts`` specifies for its kind.

    Sheet rows have ``sheet``, ``row_no``, ``cells`` (formatted by ``format_cells``), the cell types in ``kinds``, and
    ``missing_columns``. Each file adds one status row with ``file_name``, ``status``, ``detail`` and ``data_rows``.
    Only files with status 'ok' produce sheet rows; the other statuses are 'unknown_kind', 'unreadable',
    'missing_sheet', 'missing_column' and 'extra_column'.
    """
    files = workbooks.selectExpr(*WORKBOOKS.columns)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        # Spark sized the partitions for a file scan, but decoding costs far more per byte.
        files = files.repartition(parallelism, "file_id")
    raw_df = files.mapInArrow(
        lambda batches: decode_files(batches, layouts), from_arrow_schema(xlsx.DECODED)
    )
    return raw_df.withColumn("cells", F.expr(format_cells("cells", "kinds")))


def split_decoded(decoded_df: DataFrame) -> ScanResult:
    """Split ``decode`` output into sheet rows and invalid files. Materialize it first, or each use decodes again."""
    return ScanResult(
        decoded_df.where("sheet IS NOT NULL").drop(*xlsx.VERDICT),
        decoded_df.where("status != 'ok'").selectExpr(*QUARANTINE.columns),
    )


def scan_positional(
    workbooks: DataFrame, sheet: str, schema: str, drop_blank_keys: bool = False
) -> ScanResult:
    """Read one sheet starting at row 2, mapping its leading columns to the DDL ``schema`` by position.

    Cells that cannot be cast to their column's type become null. Rows that are empty in all of these columns are
    dropped. With ``drop_blank_keys``, rows with an empty first column are dropped too.
    """
    types = column_types(schema)
    rows, unusable = _scan(workbooks, Sheet(sheet, width=len(types)))
    casts = [
        f"{cast_cell(index, types[name])} AS {name}" for index, name in enumerate(types)
    ]
    predicate = "cells[0] IS NOT NULL" if drop_blank_keys else HAS_NON_EMPTY_CELL
    return ScanResult(
        rows.where(predicate).selectExpr("file_id", "row_no", *casts), unusable
    )


def scan_by_header(
    workbooks: DataFrame, sheet: str, headers: Mapping[str, str]
) -> ScanResult:
    """Read selected columns of one sheet as strings; ``headers`` maps each header to its output column name.

    ``missing_columns`` lists the headers absent from the row's file, to distinguish missing columns from empty cells.
    """
    if any(header.strip().lower() == "password" for header in headers):
        raise ValueError("Passwords are never read from workbooks.")
    rows, unusable = _scan(
        workbooks, Sheet(sheet, headers=tuple(headers), optional=tuple(headers))
    )
    column_exprs = [
        f"cells[{index}] AS `{name}`" for index, name in enumerate(headers.values())
    ]
    return ScanResult(
        rows.selectExpr("file_id", "row_no", *column_exprs, "missing_columns"), unusable
    )


def _scan(workbooks: DataFrame, sheet: Sheet) -> ScanResult:
    return split_decoded(
        checkpoint(decode(workbooks.withColumn("kind", F.lit("any")), {"any": [sheet]}))
    )


def assign_new_file_ids(
    spark: SparkSession, directory: str, known_files: DataFrame
) -> DataFrame:
    """Return ``FILE_IDS`` rows for XLSX files that are new or modified relative to ``known_files``, oldest first."""
    new_files = (
        _xlsx_files(spark, directory)
        .drop("content")
        .join(known_files, ["path", "modified_at"], "left_anti")
    )
    return assign_keys(new_files, "file_id", ["modified_at", "path"], after=known_files)


def read_folder(
    spark: SparkSession, directory: str, kind: str, file_ids: DataFrame | None = None
) -> DataFrame:
    """Read XLSX files as ``WORKBOOKS`` rows, taking ids from ``file_ids`` or numbering from 1, oldest first."""
    if file_ids is None:
        file_ids = assign_new_file_ids(spark, directory, FILE_IDS.empty(spark))
    return (
        _xlsx_files(spark, directory)
        .join(file_ids, ["path", "modified_at"])
        .withColumn("kind", F.lit(kind))
        .selectExpr(
            "file_id",
            "substring_index(path, '/', -1) AS file_name",
            "kind",
            "content AS file_bytes",
        )
    )


def _xlsx_files(spark: SparkSession, directory: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{xlsx,XLSX}")
        .load(directory)
    )
    return files.selectExpr("path", "modificationTime AS modified_at", "content")


def read_uploads(store: Store, kind: str) -> DataFrame:
    """Read the uploaded workbooks of one kind.

    Uses the input's ``workbooks`` table if it exists, falling back to XLSX files in the ``<kind>`` subdirectory and
    then the input directory itself. Ids assigned to these files are committed so that they stay stable across runs.
    """
    spark, directory = store.spark, store.input_dir
    if folders.exists(spark, f"{directory}/{WORKBOOKS.name}.parquet"):
        return store.read(WORKBOOKS).where(F.col("kind") == kind)
    if folders.exists(spark, f"{directory}/{kind}"):
        directory = f"{directory}/{kind}"
    new_files = assign_new_file_ids(
        spark, directory, store.read(FILE_IDS, missing_ok=True)
    )
    if not new_files.isEmpty():
        store.commit(append={FILE_IDS: new_files})
    return read_folder(spark, directory, kind, store.read(FILE_IDS, missing_ok=True))
