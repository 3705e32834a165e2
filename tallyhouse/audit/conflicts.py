"""Detect ignored updates: uploaded rows that a load skips as duplicate keys even though their values differ."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.academic.tables import ACADEMIC_WORKBOOK
from tallyhouse.operators.joins import lookup_join, near_keys
from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.retail.tables import RETAIL_WORKBOOK
from tallyhouse.sources.loading import Layout, validate_sheets
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table
from tallyhouse.sources.workbooks import read_uploads

_ORIGIN = ["file_id", "table_name", "row_no", "id", "kept_file"]


def upload_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List academic and retail sheet rows that differ from the stored or earlier uploaded row with the same key.

    ``kept_file`` is the upload that supplied the retained row, or null for a stored row. Both values of each differing
    column are written to ``conflicting_values``, and unusable workbooks to ``unchecked_workbooks``. Nothing is loaded.
    """
    store = Store(spark, data_dir, out_dir)
    layouts = (ACADEMIC_WORKBOOK, RETAIL_WORKBOOK)
    tasks = [
        partial(
            validate_sheets, read_uploads(store, layout.kind), layout, layout.tables
        )
        for layout in layouts
    ]
    academic, retail = validation_results = run_concurrently(spark, *tasks)
    conflicts = [
        find_value_conflicts(store, layout, result.rows)
        for layout, result in zip(layouts, validation_results)
    ]
    store.publish(
        conflicting_values=reduce(DataFrame.union, conflicts),
        unchecked_workbooks=academic.unusable.union(retail.unusable),
    )
    sorted_columns_sql = (
        "sort_array(collect_list(struct(column_no, column_name))).column_name"
    )
    conflicts_by_row = store.read("conflicting_values").groupBy(_ORIGIN)
    return conflicts_by_row.agg(
        F.expr(f"array_join({sorted_columns_sql}, ',') AS changed_columns")
    )


def find_value_conflicts(
    store: Store, layout: Layout, sheet_rows: DataFrame
) -> DataFrame:
    """Return one row for each column in which a valid sheet row differs from the row a load retains for its key.

    Values are cast to their storage types and then to strings, so a single plan can compare rows from all tables.
    """
    join_keys = ["sheet", "row_key"]
    uploaded = sheet_rows.filter("fault IS NULL AND row_key IS NOT NULL").selectExpr(
        *join_keys, "file_id", "row_no", "slice(cells, 2, size(cells)) AS texts"
    )
    first_per_key = uploaded.groupBy(join_keys).agg(
        F.expr("min(struct(file_id, row_no, texts)) AS first")
    )
    stored = reduce(
        DataFrame.union,
        [_read_stored_candidates(store, table, uploaded) for table in layout.tables],
    )
    # Spark can broadcast the keys of a small upload, so the stored rows are scanned but not shuffled.
    stored = stored.join(first_per_key.select(join_keys), join_keys, "left_semi")
    retained = first_per_key.join(stored, join_keys, "left").selectExpr(
        *join_keys,
        "if(stored IS NULL, first.file_id, NULL) AS kept_file",
        "coalesce(stored, first.texts) AS kept",
    )
    is_double = (
        f"{_column_metadata_sql(layout, lambda table: table.types.values())} = 'double'"
    )
    both_zero = f"{is_double} AND uploaded_value IN ('0.0', '-0.0') AND kept[at] IN ('0.0', '-0.0')"
    return (
        lookup_join(
            uploaded,
            retained,
            join_keys,
            keys_from=sheet_rows,
            row_id="file_id, row_no",
        )
        .selectExpr(
            "*",
            "sheet AS table_name",
            "row_key AS id",
            "posexplode(texts) AS (at, uploaded_value)",
        )
        .filter(f"NOT uploaded_value <=> kept[at] AND ({both_zero}) IS NOT TRUE")
        .selectExpr(
            *_ORIGIN,
            "at + 2 AS column_no",
            f"{_column_metadata_sql(layout, lambda table: table.columns)} AS column_name",
            "kept[at] AS kept_value",
            "uploaded_value",
        )
    )


def _read_stored_candidates(
    store: Store, table: Table, uploaded: DataFrame
) -> DataFrame:
    key, *value_cols = table.columns
    uploaded_keys = uploaded.filter(f"sheet = '{table.name}'").selectExpr(
        f"row_key AS {key}"
    )
    string_casts = ", ".join(f"string({name})" for name in value_cols)
    return near_keys(store.read(table, missing_ok=True), uploaded_keys, key).selectExpr(
        f"'{table.name}' AS sheet",
        f"{key} AS row_key",
        f"array({string_casts}) AS stored",
    )


def _column_metadata_sql(
    layout: Layout, get_metadata: Callable[[Table], Iterable[str]]
) -> str:
    """Build SQL that looks up a column's ``get_metadata`` entry by ``sheet`` and non-key column index ``at``."""
    map_entries = ", ".join(
        f"'{table.name}', array({', '.join(map(repr, get_metadata(table)))})"
        for table in layout.tables
    )
    return f"map({map_entries})[sheet][at + 1]"
