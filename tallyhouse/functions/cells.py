"""Format and cast spreadsheet cells. ``sources.xlsx`` provides each cell's raw text and a one-letter type code."""

from __future__ import annotations

from tallyhouse.functions.parsing import parse_cell_text
from tallyhouse.functions.times import from_micros

# Cell type codes. Dates are serial numbers in the 1900 or 1904 date system, or ISO 8601 strings.
EMPTY = "e"
TEXT = "t"
NUMBER = "n"
BOOLEAN = "b"
DAYS_1900 = "d"
DAYS_1904 = "m"
ISO_TIME = "i"
HAS_NON_EMPTY_CELL = f"kinds RLIKE '[^{EMPTY}]'"

# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15
# Serial number of 1970-01-01 in each date system, and the bounds of years 1 to 9999 in Unix seconds.
_EPOCH_1900, _EPOCH_1904 = 25_569, 24_107
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def format_cells(cells: str, kinds: str) -> str:
    """Format a row's date cells as 'yyyy-MM-dd HH:mm:ss', to the nearest second, and booleans as 'TRUE' or 'FALSE'.

    Text, numbers and out-of-range dates keep their raw values.
    """
    kind = f"substr({kinds}, place + 1, 1)"
    formatted = f"""coalesce(CASE {kind}
        WHEN '{DAYS_1900}' THEN {_format_serial_date("stored", from_1904=False)}
        WHEN '{DAYS_1904}' THEN {_format_serial_date("stored", from_1904=True)}
        WHEN '{ISO_TIME}' THEN {_format_iso_date("stored")}
        WHEN '{BOOLEAN}' THEN if(stored = '1', 'TRUE', 'FALSE') END, stored)"""
    kinds_to_format = DAYS_1900 + DAYS_1904 + ISO_TIME + BOOLEAN
    return f"if({kinds} RLIKE '[{kinds_to_format}]', transform({cells}, (stored, place) -> {formatted}), {cells})"


def cast_cell(index: int, data_type: str) -> str:
    """Cast the cell at ``index`` of a row's ``cells`` and ``kinds`` to ``data_type``; null if the cast fails.

    Numeric cells are doubles, so a spreadsheet may store 2.675 as 2.6749999999999998. A cast to decimal rounds it as
    the 2.675 that was entered. Numbers in text cells are rounded exactly as written.
    """
    text = f"cells[{index}]"
    if not data_type.startswith("decimal("):
        return parse_cell_text(text, data_type)
    rounded = f"format_string('%.{_DOUBLE_DIGITS}g', try_cast({text} AS double))"
    may_have_float_error = f"length({text}) > {_DOUBLE_DIGITS} AND substr(kinds, {index + 1}, 1) = '{NUMBER}'"
    return f"""if({may_have_float_error} AND try_cast({rounded} AS double) = try_cast({text} AS double),
        try_cast({rounded} AS {data_type}), {parse_cell_text(text, data_type)})"""


def _format_serial_date(text: str, from_1904: bool) -> str:
    days = f"try_cast({text} AS double)"
    # The 1900 date system wrongly treats 1900 as a leap year: serial 60 is the nonexistent 29 February.
    epoch = (
        _EPOCH_1904
        if from_1904
        else f"({_EPOCH_1900} - int({days} > 0 AND {days} < 60))"
    )
    seconds = f"(floor({days} * 86400 + 0.5) - {epoch} * 86400L)"
    return f"""CASE WHEN abs({days}) < 1e7 AND {seconds} >= {_FIRST_SECOND} AND {seconds} <= {_LAST_SECOND}
        THEN string({from_micros(f"{seconds} * 1000000")}) END"""


def _format_iso_date(text: str) -> str:
    """Format an ISO 8601 string as wall-clock time, ignoring any time zone suffix."""
    rounded = f"string(try_cast({text} AS timestamp_ntz) + INTERVAL '0.5' SECOND)"
    return f"""CASE WHEN {text} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
        THEN nullif(regexp_extract({rounded}, '^[0-9].{{18}}', 0), '') END"""
