"""Jobs that read a published table, or one sheet from all uploads of a kind or from a directory of XLSX files.

Invalid files do not fail a scan. They are reported, with the reason, in the ``unusable_workbooks`` table in ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.store import Store
from tallyhouse.sources.workbooks import (
    ScanResult,
    scan_by_header,
    scan_positional,
    read_uploads,
)


def published_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table that a job has published to a directory, such as a report, a journal or rejected records."""
    return Store(spark, data_dir).read(table)


def sheet_scan_positional(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kind: str = "retail",
    sheet: str = "receipts",
    schema: str = "id_check bigint, created_at string, id_cashier bigint",
) -> DataFrame:
    """Read a sheet's leading columns into a DDL schema, keeping each row's file id and row number."""
    store = Store(spark, data_dir, out_dir)
    return _report_unusable(
        store, scan_positional(read_uploads(store, kind), sheet, schema)
    )


def sheet_scan_keyed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kind: str = "retail",
    sheet: str = "sale_items",
    schema: str = "id_sale bigint, id_check bigint, id_product bigint, quantity decimal(15,3)",
) -> DataFrame:
    """Read a sheet by column position, dropping rows whose key (the first cell) is empty."""
    store = Store(spark, data_dir, out_dir)
    return _report_unusable(
        store,
        scan_positional(read_uploads(store, kind), sheet, schema, drop_blank_keys=True),
    )


def sheet_scan_by_header(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kind: str = "survey",
    sheet: str = "Employees",
    headers: str = "full_name,position=job_position,department",
) -> DataFrame:
    """Read selected columns of a sheet by header name, regardless of their position in each file.

    ``headers`` is a comma-separated list; use ``header=name`` to alias an output column.
    """
    store = Store(spark, data_dir, out_dir)
    aliases = {
        header: name or header
        for header, _, name in (entry.partition("=") for entry in headers.split(","))
    }
    return _report_unusable(
        store, scan_by_header(read_uploads(store, kind), sheet, aliases)
    )


def _report_unusable(store: Store, scan: ScanResult) -> DataFrame:
    store.publish(unusable_workbooks=scan.unusable)
    return scan.rows
