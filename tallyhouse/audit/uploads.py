"""Pre-load validation of uploaded workbooks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import folders
from tallyhouse.academic.tables import ACADEMIC_WORKBOOK
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import stage
from tallyhouse.retail.tables import RETAIL_WORKBOOK
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import WORKBOOKS
from tallyhouse.sources.workbooks import decode, read_uploads
from tallyhouse.sources.xlsx import Sheet
from tallyhouse.survey.tables import QUESTION_SHEET, ROSTER_SHEET, WORKBOOK_KIND

DEMANDED_SHEETS = {
    ACADEMIC_WORKBOOK.kind: [table.name for table in ACADEMIC_WORKBOOK.tables],
    RETAIL_WORKBOOK.kind: [table.name for table in RETAIL_WORKBOOK.tables],
    WORKBOOK_KIND: [ROSTER_SHEET.name, QUESTION_SHEET.name],
}


def audit_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return each upload's ``status``, the ``data_rows`` in its required sheets, and any earlier file it duplicates.

    The status is 'unknown_kind', 'unreadable', 'missing_sheet' or 'ok'. Duplicates are detected by content hash, so
    file contents are not shuffled for the comparison.
    """
    layouts = {
        kind: [Sheet(name, keep_rows=False) for name in names]
        for kind, names in DEMANDED_SHEETS.items()
    }
    digests = stage(
        workbooks.selectExpr("file_id", "unhex(sha2(file_bytes, 256)) AS digest")
    )
    originals = digests.groupBy("digest").agg(F.expr("min(file_id) AS copy_of"))
    duplicates = lookup_join(digests, originals, "digest").filter("copy_of < file_id")
    statuses = decode(workbooks, layouts)
    return statuses.join(duplicates, "file_id", "left").select(
        "file_id", "status", "data_rows", "copy_of"
    )


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploads are corrupt, incomplete or duplicates, with the row count of each upload."""
    store = Store(spark, data_dir)
    kinds = [
        kind
        for kind in DEMANDED_SHEETS
        if folders.exists(spark, f"{store.input_dir}/{kind}")
    ]
    if store.has(WORKBOOKS) or not kinds:
        return audit_workbooks(store.read(WORKBOOKS))
    # Ids generated for files read from a directory are not meaningful to users, so include the file names too.
    files = reduce(DataFrame.union, [read_uploads(store, kind) for kind in kinds])
    return audit_workbooks(files).join(
        files.select("file_id", "kind", "file_name"), "file_id"
    )
