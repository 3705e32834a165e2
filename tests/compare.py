"""Helpers for comparing Spark results with DuckDB query results and Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def to_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the result of ``query`` on the tables in ``data_dir``."""
    expected = connect(data_dir).sql(query)
    types = [str(data_type).lower() for data_type in expected.types]
    columns = [
        (name, _SPARK_TYPES.get(data_type, data_type))
        for name, data_type in zip(expected.columns, types)
    ]
    assert actual.dtypes == columns, f"got {actual.dtypes}, wanted {columns}"
    assert_same_rows(actual, expected.fetchall())


def _sort_key(row: tuple) -> list:
    exact_values_first = sorted(
        row, key=lambda value: value is None or isinstance(value, float)
    )
    return [
        (type(value).__name__, value if value is not None else 0)
        for value in exact_values_first
    ] + [("", value is None) for value in row]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
