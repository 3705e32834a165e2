"""Load workbooks that contain one sheet per table, recording an outcome for every sheet row.

Rows from all sheets are validated, matched against existing keys and assigned new keys in a single query plan,
regardless of the number of target tables.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import HAS_NON_EMPTY_CELL, cast_cell
from tallyhouse.functions.parsing import to_whole_number
from tallyhouse.operators.merge import insert_ignore
from tallyhouse.plans.staging import stage
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table
from tallyhouse.sources.workbooks import (
    QUARANTINE,
    ScanResult,
    decode,
    split_decoded,
    read_uploads,
)
from tallyhouse.sources.xlsx import Sheet

LOADED_SHEETS = Table("loaded_sheets", "file_id bigint, sheet string", key_size=2)
LOADED_ROWS = Table(
    "loaded_rows",
    "sheet string, row_key bigint, file_id bigint, row_no int, outcome string",
    key_size=2,
)
SKIPPED_ROWS = Table(
    "skipped_rows",
    "file_id bigint, sheet string, row_no int, row_key bigint, reason string, cells array<string>",
    key_size=3,
)


@dataclass(frozen=True)
class TableSheet:
    """A sheet named after its target table, with columns mapped by position and the key first.

    Attributes:
        optional: Non-key columns that may be empty.
        generate_keys: If true, generate a key for rows that lack one; otherwise skip them.
    """

    table: Table
    optional: tuple[str, ...] = ()
    generate_keys: bool = True

    def parsed(self) -> str:
        """Build SQL that normalizes ``cells`` to canonical strings for their types; unparsable cells become null."""
        non_key_types = list(enumerate(self.table.types.values()))[1:]
        exprs = [
            "row_key",
            *(cast_cell(index, data_type) for index, data_type in non_key_types),
        ]
        return f"array({', '.join(f'string({expr})' for expr in exprs)})"

    def fault(self) -> str:
        """Build SQL that returns a row's first validation error from ``cells`` and ``parsed``, or null if valid."""
        columns = list(enumerate(self.table.columns))
        missing = [
            f"cells[{index}] IS NULL"
            for index, name in columns[1:]
            if name not in self.optional
        ]
        malformed = [
            f"cells[{index}] IS NOT NULL AND parsed[{index}] IS NULL"
            for index, _ in columns
        ]
        return f"""CASE
            WHEN cells[0] IS NULL AND NOT {self.generate_keys} THEN 'blank_key'
            WHEN {" OR ".join(missing) or "false"} THEN 'missing_value'
            WHEN {" OR ".join(malformed)} THEN 'not_a_number' END"""

    def typed(self, valid_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select this sheet's rows from ``valid_df``, cast them to the table schema and append ``extra_exprs``."""
        (key, _), *non_key_types = self.table.types.items()
        casts = [
            f"cast(cells[{index}] AS {dtype}) AS {name}"
            for index, (name, dtype) in enumerate(non_key_types, 1)
        ]
        return valid_df.filter(f"sheet = '{self.table.name}'").selectExpr(
            f"row_key AS {key}", *casts, *extra_exprs
        )


@dataclass(frozen=True)
class Layout:
    """The required sheets for one kind of workbook. If ``strict``, values in extra columns are not allowed."""

    kind: str
    sheets: tuple[TableSheet, ...]
    strict: bool = False

    @property
    def tables(self) -> list[Table]:
        return [sheet.table for sheet in self.sheets]

    def sheet_of(self, table: Table) -> TableSheet:
        return self.sheets[self.tables.index(table)]


def validate_sheets(
    workbooks: DataFrame, layout: Layout, tables: Collection[Table]
) -> ScanResult:
    """Validate the sheet rows for ``tables``, adding ``row_key`` and, for invalid rows, an error code in ``fault``.

    Cells are parsed only here: those of valid rows are normalized so that a plain cast can read them downstream.
    The layout's other sheets are checked but not returned, since a workbook is accepted or rejected as a whole.
    """
    sheet_specs = [
        Sheet(table.name, len(table.columns), layout.strict, keep_rows=table in tables)
        for table in layout.tables
    ]
    parse_cases = " ".join(
        f"WHEN '{table.name}' THEN {layout.sheet_of(table).parsed()}"
        for table in tables
    )
    error_cases = " ".join(
        f"WHEN '{table.name}' THEN {layout.sheet_of(table).fault()}" for table in tables
    )
    validated_df = (
        decode(workbooks, {layout.kind: sheet_specs})
        .filter(f"sheet IS NULL OR {HAS_NON_EMPTY_CELL}")
        .selectExpr(
            "* EXCEPT (missing_columns)", f"{to_whole_number('cells[0]')} AS row_key"
        )
        .selectExpr("*", f"CASE sheet {parse_cases} END AS parsed")
        .selectExpr("*", f"CASE sheet {error_cases} END AS fault")
        .selectExpr(
            "* EXCEPT (cells, kinds, parsed)",
            "if(fault IS NULL, parsed, cells) AS cells",
        )
    )
    return split_decoded(stage(validated_df))


def classify_rows(df: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add an ``outcome`` to validated sheet rows: the validation error, if any, or the ``insert_ignore`` result."""
    valid_df = df.filter("fault IS NULL").drop("fault")
    merged_df = insert_ignore(
        stored_keys, valid_df, table="sheet", key="row_key", order=["file_id", "row_no"]
    )
    return merged_df.unionByName(
        df.filter("fault IS NOT NULL").withColumnRenamed("fault", "outcome")
    )


def skipped_rows(classified_df: DataFrame) -> DataFrame:
    """Return the rows from ``classify_rows`` that are not inserted, with their outcome as ``reason``."""
    return classified_df.filter(
        "outcome NOT IN ('loaded', 'generated')"
    ).withColumnRenamed("outcome", "reason")


def read_stored_keys(store: Store, tables: Sequence[Table]) -> DataFrame:
    """Read the existing keys of ``tables`` as ``(sheet, row_key)``."""
    key_dfs = [
        store.read(table, missing_ok=True).selectExpr(
            f"'{table.name}' AS sheet", f"{table.key[0]} AS row_key"
        )
        for table in tables
    ]
    return reduce(DataFrame.union, key_dfs)


def load_workbooks(
    store: Store, layout: Layout, tables: Sequence[Table] | None = None
) -> None:
    """Incrementally load unprocessed uploads into ``tables``, which defaults to all tables in the layout.

    The new rows of every table, their lineage, skipped rows, quarantined workbooks and the journal of loaded sheets are
    committed atomically. Reruns are therefore idempotent, even for rows with generated keys.
    """
    tables = tables or layout.tables
    workbooks = read_uploads(store, layout.kind)
    sheet_names = ", ".join(f"'{table.name}'" for table in tables)
    pending_sheets = workbooks.selectExpr(
        "file_id", f"explode(array({sheet_names})) AS sheet"
    )
    if store.has_written(LOADED_SHEETS):
        pending_sheets = stage(
            store.unseen(pending_sheets, LOADED_SHEETS, LOADED_SHEETS.key)
        )
        if pending_sheets.isEmpty() and all(map(store.has_written, tables)):
            return
        workbooks = workbooks.join(pending_sheets, "file_id", "left_semi")

    rows, unusable = validate_sheets(workbooks, layout, tables)
    rows = store.unseen(rows, LOADED_SHEETS, LOADED_SHEETS.key)
    classified_df = stage(
        classify_rows(rows, read_stored_keys(store, tables)).hint("rebalance")
    )
    loaded_df = classified_df.filter("outcome IN ('loaded', 'generated')")
    store.commit(
        append={
            **{table: layout.sheet_of(table).typed(loaded_df) for table in tables},
            LOADED_ROWS: loaded_df,
            SKIPPED_ROWS: skipped_rows(classified_df),
            QUARANTINE: store.unseen(unusable, QUARANTINE, "file_id"),
            LOADED_SHEETS: pending_sheets,
        }
    )


def with_origin(store: Store, table: Table) -> DataFrame:
    """Read a loaded table with lineage columns ``source_file`` and ``origin`` ('stored', 'loaded' or 'generated')."""
    key = table.key[0]
    lineage_df = (
        store.read(LOADED_ROWS)
        .filter(f"sheet = '{table.name}'")
        .selectExpr(f"row_key AS {key}", "file_id", "outcome")
    )
    return (
        store.read(table)
        .join(lineage_df, key, "left")
        .selectExpr(
            *table.columns,
            "file_id AS source_file",
            "coalesce(outcome, 'stored') AS origin",
        )
    )


def load_summary(store: Store, layout: Layout) -> DataFrame:
    """Summarize each table of a loaded layout: pre-existing, inserted and skipped row counts, and the maximum key."""
    sheet_names = ", ".join(f"'{table.name}'" for table in layout.tables)
    status_dfs = [
        store.spark.sql(
            f"SELECT explode(array({sheet_names})) AS sheet, bigint(NULL) AS row_key, 'declared' AS fact"
        ),
        read_stored_keys(store, layout.tables).selectExpr(
            "sheet", "row_key", "'present'"
        ),
        store.read(LOADED_ROWS).selectExpr("sheet", "row_key", "outcome"),
        store.read(SKIPPED_ROWS).selectExpr("sheet", "row_key", "'skipped'"),
    ]
    inserted_count_sql = "count_if(fact IN ('loaded', 'generated'))"
    return (
        reduce(DataFrame.union, status_dfs)
        .filter(f"sheet IN ({sheet_names})")
        .groupBy(F.expr("sheet AS table_name"))
        .agg(
            F.expr(f"count_if(fact = 'present') - {inserted_count_sql} AS stored_rows"),
            F.expr(f"{inserted_count_sql} AS inserted_rows"),
            F.expr("count_if(fact = 'generated') AS generated_keys"),
            F.expr("count_if(fact = 'skipped') AS skipped_rows"),
            F.expr("max(if(fact = 'present', row_key, NULL)) AS max_id"),
        )
    )
