"""Arithmetic on ``timestamp_ntz`` values, and parsing of date parameters for jobs.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from __future__ import annotations

from datetime import date


def truncate_to_seconds(timestamp: str) -> str:
    """Drop the fractional seconds from ``timestamp``."""
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) % 1))"


def to_micros(timestamp: str) -> str:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    time_of_day = f"({timestamp} - cast(date({timestamp}) AS timestamp_ntz))"
    return f"(unix_date(date({timestamp})) * 86400000000L + bigint({time_of_day} * 1000000))"


def from_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``; the inverse of ``to_micros``."""
    return f"(timestamp_ntz '1970-01-01' + INTERVAL '0.000001' SECOND * ({micros}))"


def parse_date(day: str | date | None) -> date:
    """Parse 'yyyy-MM-dd' into a Python ``date`` (not SQL), ignoring surrounding spaces. None defaults to today."""
    if day is None:
        return date.today()
    return day if isinstance(day, date) else date.fromisoformat(day.strip())
