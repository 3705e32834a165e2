"""Executor-side XLSX parser that extracts each cell's raw text and type. All type conversion is left to Spark."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa

from tallyhouse.functions.cells import (
    BOOLEAN,
    DAYS_1900,
    DAYS_1904,
    EMPTY,
    ISO_TIME,
    NUMBER,
    TEXT,
)

# XLSX format limits, which bound the work and memory needed for a single file.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
# Number format ids that the OOXML standard defines as dates or times.
BUILT_IN_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
PACKINGS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
ROWS_PER_BATCH = 10_000
CHARS_PER_BATCH = 4 << 20
MAX_HELD_BYTES = 64 << 20
BYTES_PER_READ = 1 << 16

SHEET_ROW = {
    "sheet": pa.string(),
    "row_no": pa.int32(),
    "cells": pa.list_(pa.string()),
    "kinds": pa.string(),
}
VERDICT = {
    "file_name": pa.string(),
    "status": pa.string(),
    "detail": pa.string(),
    "data_rows": pa.int64(),
}
DECODED = pa.schema(
    {"file_id": pa.int64(), **SHEET_ROW, "missing_columns": pa.string(), **VERDICT}
)

# Exceptions raised by the ZIP and XML readers on truncated, encrypted or otherwise corrupt content.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_KINDS = {"n": NUMBER, "b": BOOLEAN, "d": ISO_TIME}
_LETTER_A = ord("A")
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Sheet(NamedTuple):
    """Specification for reading and validating one sheet.

    Attributes:
        width: Number of columns to read by position.
        strict: If true, a value beyond ``width`` invalidates the workbook.
        headers: Select columns by these header names in row 1 instead. Other columns never leave the task.
        optional: The ``headers`` that a valid workbook may omit.
        keep_rows: If false, only validate the sheet and count its rows.
    """

    name: str
    width: int = 0
    strict: bool = False
    headers: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    keep_rows: bool = True


class Workbook:
    """Reader for raw cell values by sheet. Formula cells return their cached value, and error cells their text."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        if any(
            member.compress_type not in PACKINGS for member in self._archive.infolist()
        ):
            raise ValueError(
                "the archive is packed by a method that workbooks may not use"
            )
        workbook_path = dict(self._links("").values())["officeDocument"]
        rels = self._links(workbook_path)
        root = self._xml(workbook_path)
        self.sheets = {
            sheet.get("name"): rels[rel_id][1]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            options.get("date1904") in ("1", "true")
            for options in root.iterfind("{*}workbookPr")
        )
        self._date_kind = DAYS_1904 if uses_1904_epoch else DAYS_1900
        members = dict(rels.values())
        self._tag = {
            name: root.tag.replace("}workbook", "}" + name)
            for name in ("c", "v", "is", "r", "t")
        }
        shared_strings = (
            self._children(members["sharedStrings"], "{*}sst")
            if "sharedStrings" in members
            else ()
        )
        self._strings = [self._rich_text(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._xml(members["styles"])) if "styles" in members else set()
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
        """Yield each non-empty row's number and a mapping of column index to cell type and text."""
        row_no = 0
        for row in self._children(self.sheets[sheet], "{*}worksheet/{*}sheetData"):
            prev_row_no = row_no
            row_no = int(row.get("r", row_no + 1))
            column, cells = -1, {}
            for cell in row.findall(self._tag["c"]):
                address = cell.get("r")
                column = (
                    _column_index(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if (raw_cell := self._stored(cell))[1]:
                    cells[column] = raw_cell
            if not prev_row_no < row_no <= MAX_ROWS or column >= MAX_COLUMNS:
                raise ValueError(
                    f"row {row_no} of sheet {sheet} is out of order or out of range"
                )
            if cells:
                yield row_no, cells

    def _stored(self, cell: ElementTree.Element) -> tuple[str, str]:
        cell_type = cell.get("t", "n")
        value = cell.findtext(self._tag["v"])
        if not value:
            return TEXT, "".join(map(self._rich_text, cell.findall(self._tag["is"])))
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._date_kind, value
        return _KINDS.get(cell_type, TEXT), (
            self._strings[int(value)] if cell_type == "s" else value
        )

    def _rich_text(self, item: ElementTree.Element) -> str:
        text = item.findtext(self._tag["t"], "")
        for run in item.findall(self._tag["r"]):
            text += run.findtext(self._tag["t"], "")
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _xml(self, member: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(member))

    def _children(self, member: str, path: str) -> Iterator[ElementTree.Element]:
        """Stream the children of the element at ``path`` without loading the whole archive member into memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(member) as stream:
            while chunk := stream.read(BYTES_PER_READ):
                parser.feed(chunk)
                for parent in document.findall(path):
                    # The last child may still be incomplete.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{path}/*")

    def _links(self, member: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``member``, keyed by relationship id."""
        directory, name = posixpath.split(member)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._xml(posixpath.join(directory, "_rels", f"{name}.rels"))
        }


def _column_index(letters: str) -> int:
    index = -1
    for letter in letters.encode():
        index = (index + 1) * 26 + letter - _LETTER_A
    return index


def _date_styles(styles: ElementTree.Element) -> set[str]:
    is_date_format = dict.fromkeys(BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            letter in placeholders for letter in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


class _SheetReader:
    """Maps a sheet's rows to the expected columns and records schema violations while reading."""

    def __init__(self, workbook: Workbook, sheet: Sheet) -> None:
        self.workbook, self.sheet = workbook, sheet
        self.missing = list(sheet.headers)
        self.data_rows = 0
        self.too_wide = False

    def rows(self, file_id: int) -> Iterator[dict]:
        sheet = self.sheet
        columns = [None] * len(sheet.headers) or range(sheet.width)
        for row_no, cells in self.workbook.rows(sheet.name):
            self.too_wide |= sheet.strict and max(cells) >= sheet.width
            if row_no > 1:
                self.data_rows += 1
                if sheet.keep_rows:
                    selected_cells = [
                        cells.get(column, (EMPTY, None)) for column in columns
                    ]
                    yield {
                        "file_id": file_id,
                        "sheet": sheet.name,
                        "row_no": row_no,
                        "cells": [text for _, text in selected_cells],
                        "kinds": "".join(
                            [cell_type for cell_type, _ in selected_cells]
                        ),
                        "missing_columns": ",".join(self.missing),
                    }
            elif sheet.headers:
                first_column_by_header = {
                    text: column
                    for column, (_, text) in sorted(cells.items(), reverse=True)
                }
                columns = [
                    first_column_by_header.get(header) for header in sheet.headers
                ]
                self.missing = [
                    header
                    for header in sheet.headers
                    if header not in first_column_by_header
                ]

    def fault(self) -> str | None:
        if set(self.missing) - set(self.sheet.optional):
            return "missing_column"
        return "extra_column" if self.too_wide else None


def _iter_batches(
    readers: Sequence[_SheetReader], file_id: int
) -> Iterator[pa.RecordBatch]:
    batch_rows, char_count = [], 0
    for row in chain.from_iterable(reader.rows(file_id) for reader in readers):
        batch_rows.append(row)
        char_count += sum(map(len, filter(None, row["cells"])))
        if len(batch_rows) == ROWS_PER_BATCH or char_count >= CHARS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch_rows, DECODED)
            batch_rows, char_count = [], 0
    if batch_rows:
        yield pa.RecordBatch.from_pylist(batch_rows, DECODED)


def _decode_file(
    file_id: int, content: bytes, sheets: Sequence[Sheet]
) -> tuple[Iterable[pa.RecordBatch], dict]:
    """Return a file's rows and status. Rows are buffered until the file is validated, or reread on buffer overflow."""
    workbook = Workbook(content)
    errors = [
        ("missing_sheet", sheet.name)
        for sheet in sheets
        if sheet.name not in workbook.sheets
    ]
    readers = [
        _SheetReader(workbook, sheet)
        for sheet in sheets
        if sheet.name in workbook.sheets
    ]
    buffer, total_bytes = [], 0
    for batch in _iter_batches(readers, file_id):
        total_bytes += batch.nbytes
        if total_bytes <= MAX_HELD_BYTES:
            buffer.append(batch)
    batches = (
        buffer if total_bytes <= MAX_HELD_BYTES else _iter_batches(readers, file_id)
    )
    errors += [
        (reader.fault(), reader.sheet.name) for reader in readers if reader.fault()
    ]
    status, detail = errors[0] if errors else ("ok", None)
    file_status = {
        "status": status,
        "detail": detail,
        "data_rows": sum(reader.data_rows for reader in readers),
    }
    return [] if errors else batches, file_status


def decode_files(
    batches: Iterator[pa.RecordBatch], layouts: Mapping[str, Sequence[Sheet]]
) -> Iterator[pa.RecordBatch]:
    """For each uploaded file, yield the rows of the sheets required for its kind, plus one ``status`` row."""
    for batch in batches:
        status_rows = []
        for index in range(batch.num_rows):
            (upload,) = batch.slice(index, 1).to_pylist()
            rows = []
            file_status = {"status": "unknown_kind", "detail": upload["kind"]}
            if upload["kind"] in layouts:
                try:
                    rows, file_status = _decode_file(
                        upload["file_id"], upload["file_bytes"], layouts[upload["kind"]]
                    )
                except _DAMAGE as error:
                    file_status = {"status": "unreadable", "detail": repr(error)}
            yield from rows
            status_rows.append(
                {
                    "file_id": upload["file_id"],
                    "file_name": upload["file_name"],
                    **file_status,
                }
            )
        yield pa.RecordBatch.from_pylist(status_rows, DECODED)
