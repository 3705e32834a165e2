"""Tests for workbook jobs against a row-by-row Python reference on sample, dirty and empty tables."""

import os
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.academic import sql as academic_sql
from tallyhouse.academic.jobs import academic_report_run, academic_workbook_load
from tallyhouse.academic.tables import ACADEMIC_WORKBOOK
from tallyhouse.audit.conflicts import upload_conflicts
from tallyhouse.audit.uploads import workbook_audit
from tallyhouse.retail import sql as retail_sql
from tallyhouse.retail.jobs import (
    insert_ignore,
    load_rejects,
    retail_workbook_load,
    sale_to_daily_report,
)
from tallyhouse.retail.tables import RETAIL_WORKBOOK
from tallyhouse.sources.jobs import (
    sheet_scan_by_header,
    sheet_scan_keyed,
    sheet_scan_positional,
)
from tallyhouse.sources.store import Store
from tallyhouse.streaming.retail import workbook_ingest_stream
from tallyhouse.survey.jobs import survey_bootstrap
from tests import plain
from tests.compare import assert_matches_sql, assert_same_rows, connect, to_tuples
from tests.sheets import read_workbook, workbook
from tests.tables import read_rows, write_tables


def test_positional_scan(spark, any_dir):
    expected = [
        (
            file_id,
            row_no,
            plain.whole(cells.get(0)),
            cells.get(1),
            plain.whole(cells.get(2)),
        )
        for file_id, sheets in plain.iter_workbooks(any_dir, "retail")
        for row_no, cells in plain.data_rows(sheets.get("receipts", {}))
        if min(cells) < 3
    ]
    assert_same_rows(sheet_scan_positional(spark, any_dir), expected)


def test_keyed_scan_drops_only_rows_with_an_empty_first_cell(spark, rough_dir):
    expected = [
        (
            file_id,
            row_no,
            *(plain.whole(cells.get(col_idx)) for col_idx in range(3)),
            plain.quantity(cells.get(3)),
        )
        for file_id, sheets in plain.iter_workbooks(rough_dir, "retail")
        for row_no, cells in plain.data_rows(sheets["sale_items"])
        if 0 in cells
    ]
    assert_same_rows(sheet_scan_keyed(spark, rough_dir), expected)


def test_header_scan(spark, any_dir):
    requested_headers = ("full_name", "position", "department")
    expected = []
    for file_id, sheets in plain.iter_workbooks(any_dir, "survey"):
        headers, rows = plain.parse_sheet_by_header(sheets.get("Employees", {}))
        missing = ",".join(
            header for header in requested_headers if header not in headers
        )
        expected += [
            (file_id, row_no, *map(row.get, requested_headers), missing)
            for row_no, row in rows
        ]
    assert_same_rows(sheet_scan_by_header(spark, any_dir), expected)


def test_header_scan_rejects_password_column(spark, rough_dir):
    with pytest.raises(ValueError, match="Passwords"):
        sheet_scan_by_header(spark, rough_dir, headers="full_name,password=code")


def test_directory_scan_reports_unreadable_files(spark, tmp_path, out_dir):
    valid_bytes = workbook({"prices": [["id", "price"], [7, "1.005"]]})
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    # The second file is intentionally truncated.
    for mtime_offset, (name, content) in enumerate(
        [("b.xlsx", valid_bytes), ("a.xlsx", valid_bytes[:99]), ("notes.txt", b"")]
    ):
        (upload_dir / name).write_bytes(content)
        os.utime(upload_dir / name, (1000 + mtime_offset, 1000 + mtime_offset))
    result_df = sheet_scan_positional(
        spark,
        str(upload_dir),
        out_dir,
        sheet="prices",
        schema="id bigint, price decimal(5,2)",
    )
    assert to_tuples(result_df) == [(1, 2, 7, plain.price("1.01"))]
    assert to_tuples(
        Store(spark, out_dir).read("unusable_workbooks").drop("detail")
    ) == [(2, "a.xlsx", "unreadable")]


def test_audit(spark, any_dir):
    expected, first_id_by_content = [], {}
    for file_id, _, kind, content in sorted(read_rows(any_dir, "workbooks")):
        sheets, row_count = read_workbook(content), None
        if kind not in plain.COLUMN_PARSERS:
            status = "unknown_kind"
        elif sheets is None:
            status = "unreadable"
        else:
            status = (
                "ok"
                if set(plain.COLUMN_PARSERS[kind]) <= set(sheets)
                else "missing_sheet"
            )
            row_count = sum(
                len(plain.data_rows(sheets.get(name, {})))
                for name in plain.COLUMN_PARSERS[kind]
            )
        expected.append((file_id, status, row_count, first_id_by_content.get(content)))
        first_id_by_content.setdefault(content, file_id)
    assert_same_rows(workbook_audit(spark, any_dir), expected)


def test_directory_audit_includes_file_names(spark, tmp_path):
    for kind in ("academic", "survey"):
        (tmp_path / kind).mkdir()
        (tmp_path / kind / "staff.xlsx").write_bytes(
            workbook({"Employees": [["a"], [1]], "Questions": []})
        )
    expected = [
        (1, "missing_sheet", 0, None, "academic", "staff.xlsx"),
        (2, "ok", 1, 1, "survey", "staff.xlsx"),
    ]
    assert_same_rows(workbook_audit(spark, str(tmp_path)), expected)


def assert_published(store: Store, tables: dict[str, plain.LoadedTable]) -> None:
    for name, table in tables.items():
        assert_same_rows(store.read(name), table.rows.values())
    skipped_df = store.read("skipped_rows").select(
        "sheet", "file_id", "row_no", "row_key", "reason"
    )
    assert_same_rows(
        skipped_df,
        [(name, *row) for name, table in tables.items() for row in table.skipped],
    )


def test_academic_load(spark, any_dir, out_dir):
    tables = plain.load(any_dir, "academic")
    student = tables["student"]
    expected = [
        (*row, student.origins.get(key, [None])[0]) for key, row in student.rows.items()
    ]
    assert_same_rows(academic_workbook_load(spark, any_dir, out_dir), expected)
    assert_published(Store(spark, out_dir), tables)


def test_retail_load(spark, any_dir, out_dir):
    tables = plain.load(any_dir, "retail")
    expected = []
    for name, table in tables.items():
        inserted = [origin for _, origin in table.origins.values()]
        counts = (
            len(table.rows) - len(inserted),
            len(inserted),
            inserted.count("generated"),
            len(table.skipped),
        )
        expected.append((name, *counts, max(table.rows, default=None)))
    assert_same_rows(retail_workbook_load(spark, any_dir, out_dir), expected)
    assert_published(Store(spark, out_dir), tables)


def test_product_merge(spark, any_dir):
    products = plain.load(any_dir, "retail")["products"]
    expected = [
        (*row, products.origins.get(key, (None, "stored"))[1])
        for key, row in products.rows.items()
    ]
    assert_same_rows(insert_ignore(spark, any_dir), expected)


def test_rejected_sale_lines(spark, any_dir):
    assert_same_rows(
        load_rejects(spark, any_dir),
        plain.load(any_dir, "retail")["sale_items"].skipped,
    )


def test_ingest_stream(spark, any_dir):
    sale_items = plain.load(any_dir, "retail")["sale_items"]
    expected = [
        (*sale_items.rows[key], file_id)
        for key, (file_id, _) in sale_items.origins.items()
    ]
    assert_same_rows(workbook_ingest_stream(spark, any_dir), expected)


def test_large_table_load_quarantines_invalid_files(
    spark, rough_dir, out_dir, as_if_large
):
    retail_workbook_load(spark, rough_dir, out_dir)
    store = Store(spark, out_dir)
    assert_published(store, plain.load(rough_dir, "retail"))
    statuses = sorted(
        row.status for row in store.read("quarantined_workbooks").collect()
    )
    assert statuses == ["extra_column", "missing_sheet", "unreadable", "unreadable"]


def test_bootstrap(spark, any_dir, out_dir):
    assert_same_rows(
        survey_bootstrap(spark, any_dir, out_dir), plain.bootstrap(any_dir)
    )
    store = Store(spark, out_dir)
    assert store.read("test_logs").isEmpty() and store.read("mental_scores").isEmpty()
    score_bands = [
        (1, 0, 15, "all_fine"),
        (2, 16, 30, "rest_advised"),
        (3, 31, 100, "high_stress"),
    ]
    assert_same_rows(store.read("recommendations"), score_bands)
    for file in Path(out_dir).rglob("*.parquet"):
        assert "made-up-secret" not in str(pq.read_table(file).to_pylist())


def test_report_run(spark, any_dir, tmp_path, out_dir):
    tables = plain.load(any_dir, "academic")
    student_rows = tables.pop("student").rows.values()
    lookups = [
        (name, *row) for name, table in tables.items() for row in table.rows.values()
    ]
    merged_dir = write_tables(
        tmp_path / "merged", student=student_rows, lookups=lookups
    )
    summary = to_tuples(academic_report_run(spark, any_dir, out_dir))
    assert [report_no for report_no, _, _ in summary] == list(range(1, 15))
    store = Store(spark, out_dir)
    for _, report, row_count in summary:
        query = getattr(academic_sql, report.upper())
        assert_matches_sql(store.read(report), query, merged_dir)
        assert row_count == len(connect(merged_dir).sql(query).fetchall())


def test_retail_pipeline_end_to_end(spark, any_dir, tmp_path, out_dir):
    tables = {
        name: table.rows.values()
        for name, table in plain.load(any_dir, "retail").items()
    }
    loaded_dir = write_tables(
        tmp_path / "loaded",
        lookups=[("employees", *row) for row in tables["employees"]],
        **{name: tables[name] for name in ("products", "receipts", "sale_items")},
        **{name: read_rows(any_dir, name) for name in ("form_entries", "cart_events")},
    )
    conn = connect(loaded_dir)

    def replace_view(name: str, query: str) -> None:
        arrow_table = conn.sql(query).to_arrow_table()
        conn.execute(f"DROP VIEW IF EXISTS {name}")
        conn.register(name, arrow_table)

    replace_view("products", retail_sql.WAREHOUSE_UPDATE)
    replace_view("booked", retail_sql.BOOKED_LINES)
    replace_view(
        "sale_items",
        "FROM sale_items UNION ALL SELECT id_sale, id_check, id_product, quantity FROM booked",
    )
    replace_view(
        "receipts",
        "FROM receipts UNION SELECT id_check, created_at::VARCHAR, id_cashier FROM booked",
    )
    replace_view(
        "products",
        """SELECT DISTINCT id_product, name_product, price, coalesce(stock_after, stock) AS stock
           FROM products LEFT JOIN booked USING (id_product)""",
    )
    totals_df = sale_to_daily_report(spark, any_dir, out_dir)
    assert_same_rows(totals_df, conn.sql(retail_sql.TRADING_DAY_TOTALS).fetchall())
    assert_same_rows(
        Store(spark, out_dir).read("low_stock"),
        conn.sql(retail_sql.LOW_STOCK).fetchall(),
    )


def test_conflicts_report_duplicate_keys_with_different_values(spark, any_dir, out_dir):
    expected = []
    for layout in (ACADEMIC_WORKBOOK, RETAIL_WORKBOOK):
        sheets_by_file = dict(plain.iter_workbooks(any_dir, layout.kind))
        loaded_tables = plain.load(any_dir, layout.kind)
        for table in layout.tables:
            target, parsers = (
                loaded_tables[table.name],
                plain.COLUMN_PARSERS[layout.kind][table.name],
            )
            for file_id, row_no, key, reason in target.skipped:
                if reason in ("key_stored", "key_repeated"):
                    cells = sheets_by_file[file_id][table.name][row_no]
                    row = [
                        parse(cells[col_idx]) if col_idx in cells else None
                        for col_idx, parse in enumerate(parsers)
                    ]
                    if changed_cols := [
                        name
                        for name, new, old in zip(table.columns, row, target.rows[key])
                        if new != old
                    ]:
                        retained_file_id, _ = target.origins.get(key, (None, None))
                        expected.append(
                            (
                                file_id,
                                table.name,
                                row_no,
                                key,
                                retained_file_id,
                                ",".join(changed_cols),
                            )
                        )
    assert_same_rows(upload_conflicts(spark, any_dir, out_dir), expected)
    conflicting_values_df = Store(spark, out_dir).read("conflicting_values")
    assert conflicting_values_df.count() == sum(
        len(row[-1].split(",")) for row in expected
    )


@pytest.mark.parametrize("job", [retail_workbook_load, workbook_ingest_stream])
def test_corrupt_archive_with_unsupported_compression_is_quarantined(
    spark, job, tmp_path, out_dir
):
    content = workbook(
        {sheet: [["id"]] for sheet in plain.COLUMN_PARSERS["retail"]},
        packing=zipfile.ZIP_LZMA,
    )
    # Zero out 40 bytes to simulate corruption.
    uploads = [(1, "a.xlsx", "retail", content[:70] + bytes(40) + content[110:])]
    job(spark, write_tables(tmp_path / "in", workbooks=uploads), out_dir)
    assert to_tuples(
        Store(spark, out_dir).read("quarantined_workbooks").drop("detail")
    ) == [(1, "a.xlsx", "unreadable")]
