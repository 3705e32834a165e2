"""Strict parsing of user-entered text. Invalid input returns null instead of raising an error.

Spark's built-in casts are too permissive ('nan', '1d', '2025-3-7'), so each cast is guarded by a regex.
"""

from __future__ import annotations

_INTEGER = r"^ *[+-]?[0-9]++ *\z"
_NUMBER = r"^ *[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_DATETIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?\z"
_LENIENT_DATE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def to_integer(text: str) -> str:
    """Parse a 64-bit integer from ASCII digits with an optional sign and surrounding spaces. '17.0' returns null."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS bigint) END"


def to_decimal(text: str, decimal_type: str) -> str:
    """Parse a number as ``decimal_type``, rounding half up; null on overflow.

    A sign, decimal point, exponent and surrounding spaces are optional. The magnitude is checked as a double first,
    because rescaling '1e-999999999' would stall or fail the task.
    """
    return f"""CASE WHEN {text} RLIKE r'{_NUMBER}' THEN CASE
        WHEN abs(double({text})) < 1e-30 THEN cast(0 AS {decimal_type})
        WHEN abs(double({text})) < 1e38 THEN try_cast({text} AS {decimal_type}) END END"""


def to_double(text: str) -> str:
    """Parse a finite double, accepting the same formats as ``to_decimal``."""
    return f"""CASE WHEN {text} RLIKE r'{_NUMBER}' THEN CASE
        WHEN abs(double({text})) < double('infinity') THEN double({text}) END END"""


def to_whole_number(text: str) -> str:
    """Parse any number whose value is a 64-bit integer, including spreadsheet formats such as '17.0' and '1e3'."""
    rounded = to_decimal(text, "decimal(19,0)")
    return f"""CASE
        WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS bigint)
        WHEN {_significant_digits(text)} = {_significant_digits(f"string({rounded})")}
            THEN try_cast({rounded} AS bigint) END"""


def _significant_digits(text: str) -> str:
    return f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"


def parse_cell_text(text: str, data_type: str) -> str:
    """Parse a spreadsheet cell's text as ``data_type``: string, bigint, double or a decimal."""
    if data_type == "string":
        return text
    if data_type == "bigint":
        return to_whole_number(text)
    if data_type == "double":
        return to_double(text)
    if data_type.startswith("decimal("):
        return to_decimal(text, data_type)
    raise ValueError(
        f"Sheet cells cannot be read as {data_type}; use string, bigint, double or decimal(p,s)."
    )


def to_strict_date(text: str) -> str:
    """Parse a date from 'yyyy-MM-dd', optionally followed by a space or 'T' and a valid 'HH:mm[:ss]'."""
    return f"CASE WHEN {text} RLIKE r'{_DATETIME}' THEN try_cast(left({text}, 10) AS date) END"


def to_lenient_date(text: str) -> str:
    """Parse a leading date in y-m-d, y/m/d or d.m.y format. The year must have four digits."""
    date_text = f"regexp_extract(trim({text}), '^[^ T]*', 0)"
    date_text = (
        rf"regexp_replace({date_text}, r'^([0-9]+)/([0-9]+)/([0-9]+)\z', '$1-$2-$3')"
    )
    date_text = (
        rf"regexp_replace({date_text}, r'^([0-9]+)\.([0-9]+)\.([0-9]+)\z', '$3-$2-$1')"
    )
    return f"try_cast(regexp_extract({date_text}, r'{_LENIENT_DATE}', 0) AS date)"
