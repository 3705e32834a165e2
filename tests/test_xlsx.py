"""Tests for XLSX decoding and cell conversion. All file corruption in these tests is intentional."""

import zipfile
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.cells import NUMBER
from tallyhouse.sources import xlsx
from tallyhouse.sources.tables import WORKBOOKS
from tallyhouse.sources.workbooks import scan_positional
from tallyhouse.sources.xlsx import Sheet, Workbook, decode_files
from tests.compare import to_tuples
from tests.sheets import RawCell, workbook, build_worksheet_xml
from tests.tables import create_dataframe


def decode(content: bytes, *sheets: Sheet) -> tuple[list[tuple], dict]:
    batch = pa.RecordBatch.from_pylist(
        [{"file_id": 1, "file_name": "a.xlsx", "kind": "any", "file_bytes": content}]
    )
    *rows, status_row = pa.Table.from_batches(
        decode_files([batch], {"any": sheets})
    ).to_pylist()
    return [(row["row_no"], *row["cells"]) for row in rows], status_row


CELL_CASES = [
    (" spaced <&> ", " spaced <&> "),
    (1.50, "1.5"),
    (RawCell("><v>2.6749999999999998</v></c>"), "2.6749999999999998"),
    (RawCell("><v>45723.099999999999</v></c>"), "45723.099999999999"),
    (RawCell("><v>0.000010000000000000001</v></c>"), "0.000010000000000000001"),
    (RawCell(' t="d"><v>2025-03-30T02:30:00+05:00</v></c>'), "2025-03-30 02:30:00"),
    (RawCell(' t="d"><v>9999-12-31T23:59:59.9</v></c>'), "9999-12-31T23:59:59.9"),
    (RawCell(' t="d"><v>soon</v></c>'), "soon"),
    (RawCell(' s="2"><v>2958465.99999</v></c>'), "9999-12-31 23:59:59"),
    (RawCell(' s="2"><v>2958466</v></c>'), "2958466"),
    (RawCell(' s="2"><v>-1.25</v></c>'), "1899-12-28 18:00:00"),
    (RawCell(' s="2"><v>NaN</v></c>'), "NaN"),
    (RawCell("><v>0.30000000000000004</v></c>"), "0.30000000000000004"),
    ("2.6749999999999998", "2.6749999999999998"),
    (RawCell(' t="d"><v>2025-03-07T23:59:59.600</v></c>'), "2025-03-08 00:00:00"),
    (datetime(2025, 3, 7, 23, 59, 59, 600_000), "2025-03-08 00:00:00"),
    (RawCell(' s="2"><v>45723</v></c>'), "2025-03-07 00:00:00"),
    (RawCell(' s="2"><v>59</v></c>'), "1900-02-28 00:00:00"),
    (RawCell(' s="2"><v>61</v></c>'), "1900-03-01 00:00:00"),
    (RawCell(' s="1"><v>1E+30</v></c>'), "1E+30"),
    (RawCell(' s="3"><v>45723</v></c>'), "45723"),
    (RawCell(' s="4"><v>45723</v></c>'), "45723"),
    (RawCell(' s="1" t="str"><f>T("x")</f><v>x</v></c>'), "x"),
    (RawCell("><f>6*7</f><v>42</v></c>"), "42"),
    (RawCell(' t="e"><v>#DIV/0!</v></c>'), "#DIV/0!"),
    (RawCell(' t="b"><v>0</v></c>'), "FALSE"),
    (RawCell(' t="d"><v>2025-03-07T10:00:00.000Z</v></c>'), "2025-03-07 10:00:00"),
    (
        RawCell(
            ' t="inlineStr"><is><r><rPr/><t>a</t></r><r><t>b</t></r><rPh><t>sound</t></rPh></is></c>'
        ),
        "ab",
    ),
    ("a_x000D_b_x005F_x000D_", "a\rb_x000D_"),
    (RawCell("><f>6*7</f></c>"), None),
    (RawCell(' s="1"/>'), None),
    ("", None),
]


def scan_workbook(spark, content: bytes, schema: str) -> list[tuple]:
    files_df = create_dataframe(
        spark, WORKBOOKS.schema, [(1, "a.xlsx", "any", content)]
    )
    return [
        row[2:]
        for row in sorted(to_tuples(scan_positional(files_df, "s", schema).rows))
    ]


def test_cell_text(spark):
    content = workbook(
        {"s": [["key"], *(["key", None, cell] for cell, _ in CELL_CASES)]}
    )
    assert scan_workbook(spark, content, "key string, gap string, cell string") == [
        ("key", None, text) for _, text in CELL_CASES
    ]


def test_rounding_corrects_float_error_in_numeric_cells_but_not_text_cells(spark):
    raw_values = [
        "2.6749999999999998",
        "2.6749999999999989",
        "1.0000000000000001E-300",
        "1.0000000000000001E+300",
    ]
    content = workbook(
        {
            "s": [
                ["price"],
                *([RawCell(f"><v>{number}</v></c>")] for number in raw_values),
                [raw_values[0]],
            ]
        }
    )
    expected_prices = [Decimal("2.68"), Decimal("2.67"), 0, None, Decimal("2.67")]
    assert scan_workbook(spark, content, "price decimal(12,2)") == list(
        zip(expected_prices)
    )


def test_1904_date_system(spark):
    content = workbook(
        {"s": [["day"], [RawCell(' s="1"><v>1.5</v></c>')]]},
        options='<workbookPr date1904="1"/>',
    )
    assert scan_workbook(spark, content, "day string") == [("1904-01-02 12:00:00",)]


def test_missing_row_and_cell_references_default_to_next_position():
    rows_xml = '<row r="4"><c r="AB4"><v>1</v></c><c><v>2</v></c></row><row><c/><c><v>3</v></c></row>'
    assert list(
        Workbook(workbook({"s": []}, sheet1=build_worksheet_xml(rows_xml))).rows("s")
    ) == [
        (4, {27: (NUMBER, "1"), 28: (NUMBER, "2")}),
        (5, {1: (NUMBER, "3")}),
    ]


def test_decodes_all_rows_across_batches(monkeypatch):
    monkeypatch.setattr(xlsx, "ROWS_PER_BATCH", 7)
    monkeypatch.setattr(xlsx, "BYTES_PER_READ", 11)
    rows, status_row = decode(
        workbook({"s": [[n if n % 2 else str(n)] for n in range(1, 31)]}),
        Sheet("s", width=1),
    )
    assert rows == [(n, str(n)) for n in range(2, 31)] and status_row["data_rows"] == 29


def test_headers_resolve_to_leftmost_exact_match():
    content = workbook({"s": [["b ", "a", "b", "a"], [1, 2, 3, 4], [], [5]]})
    assert decode(content, Sheet("s", headers=("b", "a", "c"), optional=("c",)))[0] == [
        (2, "3", "2", None),
        (4, None, None, None),
    ]


@pytest.mark.parametrize(
    ("second", "status"),
    [
        (Sheet("absent"), "missing_sheet"),
        (Sheet("wide", width=1, strict=True), "extra_column"),
        (Sheet("wide", headers=("absent",)), "missing_column"),
        (Sheet("broken"), "unreadable"),
    ],
)
def test_invalid_sheet_rejects_entire_workbook(second, status):
    content = workbook(
        {"fine": [["id"], [1]], "wide": [["id"], [1, 2]], "broken": []},
        sheet3="<worksheet><sheetD",
    )
    rows, status_row = decode(content, Sheet("fine", width=1), second)
    assert (rows, status_row["status"]) == ([], status)
    assert decode(content, Sheet("fine", width=1))[0] == [(2, "1")]


@settings(max_examples=300, deadline=None, database=None)
@given(st.data())
def test_single_byte_corruption_does_not_raise(data):
    content = bytearray(
        workbook(
            {"s": [["id", "name"], [1, "a"], [2, RawCell(' s="1"><v>45658</v></c>')]]}
        )
    )
    content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
        st.integers(0, 255)
    )
    rows, status_row = decode(bytes(content), Sheet("s", width=2))
    assert rows == (
        [(2, "1", "a"), (3, "2", "45658")] if status_row["status"] == "ok" else []
    )


def test_unsupported_compression_is_reported_as_unreadable():
    content = workbook({"s": [["id"], [1]]}, packing=zipfile.ZIP_LZMA)
    for file_bytes in (content, content[:70] + bytes(40) + content[110:]):
        assert decode(file_bytes, Sheet("s", width=1))[1]["status"] == "unreadable"


def test_highly_compressed_workbook_decodes_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(xlsx, "MAX_HELD_BYTES", 1 << 20)
    monkeypatch.setattr(xlsx, "CHARS_PER_BATCH", 1 << 18)
    text = "x" * 20_000
    content = workbook({"s": [["name"], *[[text]] * 1000]})
    batch = pa.RecordBatch.from_pylist(
        [{"file_id": 1, "file_name": "a.xlsx", "kind": "any", "file_bytes": content}]
    )
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = max(
        pa.total_allocated_bytes()
        for _ in decode_files([batch], {"any": [Sheet("s", width=1)]})
    )
    assert peak_bytes - baseline_bytes < 2 << 20

    rows, status_row = decode(content, Sheet("s", width=1))
    assert (
        rows == [(row_no, text) for row_no in range(2, 1002)]
        and status_row["data_rows"] == 1000
    )
    assert decode(content, Sheet("s", width=1), Sheet("absent"))[0] == []
