"""Table definitions and the raw input tables shared across domains."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def column_types(schema: str) -> dict[str, str]:
    """The names and types in a flat DDL schema such as 'id bigint, price decimal(12,2)'."""
    columns = (
        column.split(None, 1)
        for column in re.split(r",(?![^(]*\))", schema)
        if column.strip()
    )
    return {name: data_type.strip().lower() for name, data_type in columns}


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    Attributes:
        schema: DDL schema string. The first ``key_size`` columns form the primary key.
        in_lookups: Whether the input data is stored as a list in the shared ``lookups`` table, not as its own dataset.
        partition_by: The partition column. Each partition can be read or overwritten independently.
    """

    name: str
    schema: str
    key_size: int = 1
    in_lookups: bool = False
    partition_by: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition with the schema of ``df``."""
        return cls(
            name, ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        )

    @property
    def types(self) -> dict[str, str]:
        return column_types(self.schema)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so that the optimizer can prune joins and unions involving it."""
        null_exprs = ", ".join(
            f"cast(NULL AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return spark.sql(f"SELECT {null_exprs} WHERE false")


def lookup_table(name: str) -> Table:
    """Define a lookup table that maps ids to titles."""
    return Table(name, "id bigint, title string", in_lookups=True)


LOOKUPS = Table(
    "lookups",
    "list_name string, id bigint, title string, surname string, id_job_title bigint",
    key_size=2,
)
WORKBOOKS = Table(
    "workbooks", "file_id bigint, file_name string, kind string, file_bytes binary"
)
FORM_ENTRIES = Table(
    "form_entries",
    """entry_id bigint, entered_at timestamp_ntz, kind string, typed_product string, typed_quantity string,
    name_product string, typed_price string, typed_category string, full_name string, department string,
    job_position string, test_name string, quest_text string""",
)


def get_submitted_forms(form_entries: DataFrame, kind: str, *fields: str) -> DataFrame:
    """Select ``entry_id`` and ``fields`` for forms of the given kind, deduplicating redelivered forms."""
    return (
        form_entries.filter(form_entries["kind"] == kind)
        .select("entry_id", *fields)
        .distinct()
    )
