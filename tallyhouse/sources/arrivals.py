"""Incremental input detection: files added since a job's last run, and late-arriving forms."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.staging import checkpoint
from tallyhouse.sources.store import Changes, Store
from tallyhouse.sources.tables import Table

FILE_COLUMNS = "path string, length bigint, modified_at timestamp"
LATE_FORMS = Table("late_forms", "entry_id bigint, applied_after bigint")


def read_new_files(
    store: Store, table: Table, journal: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``table`` from files not yet recorded in ``journal``, and journal entries for those files.

    Rewritten or compacted files count as new, so their rows may already have been processed.
    """
    spark, df = store.spark, store.read(table)
    files = _list_input_files(spark, df)
    if not store.has_written(journal):
        return df, files
    files = checkpoint(store.unseen(files, journal, journal.columns))
    # Safe to collect: this list is no larger than the file index Spark keeps for any scan.
    if not (
        paths := [_escape_glob(file.path) for file in files.select("path").collect()]
    ):
        return table.empty(spark), files
    return spark.read.schema(table.schema).parquet(*paths), files


def input_fingerprint(store: Store, *tables: Table) -> int:
    """Return a hash that changes when an input file of ``tables`` is added, removed or rewritten."""
    files = _list_input_files(
        store.spark,
        *(store.as_given().read(table, missing_ok=True) for table in tables),
    )
    return files.selectExpr("coalesce(bit_xor(xxhash64(*)), 0)").first()[0]


def _list_input_files(spark: SparkSession, *dfs: DataFrame) -> DataFrame:
    """Return metadata for the input files of ``dfs`` without reading their contents."""
    if not (
        paths := sorted(
            {_escape_glob(unquote(uri)) for df in dfs for uri in df.inputFiles()}
        )
    ):
        return Table("files", FILE_COLUMNS).empty(spark)
    return (
        spark.read.format("binaryFile")
        .load(paths)
        .selectExpr("path", "length", "modificationTime AS modified_at")
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def late_forms(store: Store, pending: DataFrame, *journals: Table) -> Changes:
    """Return a ``late_forms`` entry for each pending form submitted before one already recorded in ``journals``.

    Within a run, forms are applied in submission order. Assigned ids and rejections are final, so a late form is
    applied after those of earlier runs and may get a different id or outcome than if it had arrived on time.
    """
    applied_ids = [
        store.read(journal).select("entry_id")
        for journal in journals
        if store.has_written(journal)
    ]
    if not applied_ids:
        return {}
    max_applied_id = (
        reduce(DataFrame.union, applied_ids).selectExpr("max(entry_id)").scalar()
    )
    candidates = (
        pending.select("entry_id")
        .distinct()
        .withColumn("applied_after", max_applied_id)
    )
    return {LATE_FORMS: candidates.filter("entry_id < applied_after")}
