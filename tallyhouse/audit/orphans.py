"""Referential integrity audit. Foreign keys are not enforced, so joins silently drop rows with null or orphan keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.academic.tables import DIRECTIONS, FORMS, LEVELS, STUDENT
from tallyhouse.retail.tables import CATEGORIES, PRODUCTS, RECEIPTS, SALE_ITEMS, STAFF
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table
from tallyhouse.survey.tables import (
    ANSWERS,
    ATTEMPTS,
    DEPARTMENTS,
    EMPLOYEES,
    QUESTIONS,
    TESTS,
)


class ForeignKey(NamedTuple):
    """A column that references the primary key of the ``target`` table."""

    table: Table
    column: str
    target: Table

    @property
    def name(self) -> str:
        return f"{self.table.name}.{self.column}"


LINKS = (
    ForeignKey(STUDENT, "id_level", LEVELS),
    ForeignKey(STUDENT, "id_direction", DIRECTIONS),
    ForeignKey(STUDENT, "id_type", FORMS),
    ForeignKey(PRODUCTS, "id_category", CATEGORIES),
    ForeignKey(RECEIPTS, "id_cashier", STAFF),
    ForeignKey(SALE_ITEMS, "id_check", RECEIPTS),
    ForeignKey(SALE_ITEMS, "id_product", PRODUCTS),
    ForeignKey(EMPLOYEES, "dept_id", DEPARTMENTS),
    ForeignKey(QUESTIONS, "test_id", TESTS),
    ForeignKey(ATTEMPTS, "test_id", TESTS),
    ForeignKey(ATTEMPTS, "emp_id", EMPLOYEES),
    ForeignKey(ANSWERS, "log_id", ATTEMPTS),
)


def audit_foreign_keys(
    tables: Mapping[Table, DataFrame], foreign_keys: Sequence[ForeignKey] = LINKS
) -> DataFrame:
    """Count total rows, null rows, orphan rows and distinct orphan values for each foreign key.

    Referencing and referenced values for all foreign keys are unioned and aggregated together. This avoids joins, and
    hot keys are partially aggregated before the shuffle.
    """
    spark = next(iter(tables.values())).sparkSession
    # Add a zero-count placeholder row per foreign key so it appears in the result even if its tables are empty.
    key_dfs = [
        spark.range(len(foreign_keys), numPartitions=1).selectExpr(
            "int(id)", "bigint(NULL)", "0", "false"
        )
    ]
    for index, fk in enumerate(foreign_keys):
        key_dfs.append(tables[fk.table].selectExpr(str(index), fk.column, "1", "false"))
        key_dfs.append(
            tables[fk.target].selectExpr(str(index), fk.target.key[0], "0", "true")
        )
    value_counts = (
        reduce(DataFrame.union, key_dfs)
        .toDF("number", "value", "uses", "is_target")
        .groupBy("number", "value")
        .agg(
            F.expr("sum(uses) AS uses"),
            F.expr("value IS NOT NULL AND NOT bool_or(is_target) AS dangles"),
        )
    )
    names_sql = ", ".join(f"'{fk.name}'" for fk in foreign_keys)
    return value_counts.groupBy(F.expr(f"array({names_sql})[number] AS link")).agg(
        F.expr("sum(uses) AS total_rows"),
        F.expr("sum(if(value IS NULL, uses, 0)) AS null_rows"),
        F.expr("sum(if(dangles, uses, 0)) AS orphan_rows"),
        F.expr("count_if(dangles) AS orphan_keys"),
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphan foreign keys across all tables."""
    store = Store(spark, data_dir)
    tables = {table for fk in LINKS for table in (fk.table, fk.target)}
    return audit_foreign_keys({table: store.read(table) for table in tables})
