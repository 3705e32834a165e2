"""Reads and writes Parquet input tables without Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.academic.tables import STUDENT
from tallyhouse.retail.tables import CART_EVENTS, PRODUCTS, RECEIPTS, SALE_ITEMS
from tallyhouse.sources.tables import FORM_ENTRIES, LOOKUPS, WORKBOOKS, column_types
from tallyhouse.survey.tables import ANSWERS, ATTEMPTS, EMPLOYEES, QUESTIONS

ALL_TABLES = {
    table.name: table
    for table in (
        *(WORKBOOKS, LOOKUPS, FORM_ENTRIES, STUDENT),
        *(PRODUCTS, RECEIPTS, SALE_ITEMS, CART_EVENTS),
        *(EMPLOYEES, QUESTIONS, ATTEMPTS, ANSWERS),
    )
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null; decimals may be strings or integers."""
    types = column_types(schema)
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    columns = {}
    for name, data_type in types.items():
        values = [record.get(name) for record in records]
        if data_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
            columns[name] = pa.array(
                values, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path | str, **tables: Iterable[tuple | dict]) -> str:
    """Append the given rows to each named table in ``folder`` as one new Parquet file."""
    for name, rows in tables.items():
        table_folder = Path(folder) / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(ALL_TABLES[name].schema, rows),
            table_folder / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def read_rows(folder: Path | str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()
    ]
