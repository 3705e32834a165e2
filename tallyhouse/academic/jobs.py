"""Academic batch jobs. Each job is idempotent and publishes to ``out_dir``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.academic import namesakes, reports, scholarships
from tallyhouse.academic.tables import (
    ACADEMIC_WORKBOOK,
    DIRECTIONS,
    FORMS,
    LEVELS,
    STUDENT,
)
from tallyhouse.sources.loading import load_workbooks, with_origin
from tallyhouse.sources.store import Store

# Reports in run order, each with the lookup tables it needs in addition to the student table.
REPORTS = (
    (reports.student_count, ()),
    (reports.count_by_direction, (DIRECTIONS,)),
    (reports.count_by_form, (FORMS,)),
    (reports.score_stats_by_direction, (DIRECTIONS,)),
    (reports.avg_by_direction_level_form, (DIRECTIONS, LEVELS, FORMS)),
    (scholarships.scholarship_shortlist, (DIRECTIONS, FORMS)),
    (namesakes.shared_surname_count, ()),
    (namesakes.full_namesakes, ()),
    (reports.grade_distribution, ()),
    (scholarships.scholarship_tier, ()),
    (reports.best_per_direction, (DIRECTIONS,)),
    (reports.best_per_form, (FORMS,)),
    (reports.count_by_level, (LEVELS,)),
    (reports.avg_by_level, (LEVELS,)),
)
SHORT_RUN_LENGTH = 8


def academic_workbook_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge uploaded academic workbooks into the student table and its three lookup tables.

    The merge is insert-only. Skipped rows and unusable workbooks are recorded with their reasons. Returns the student
    table after the load, with each row's ``source_file``, or null for pre-existing rows.
    """
    store = Store(spark, data_dir, out_dir)
    load_workbooks(store, ACADEMIC_WORKBOOK)
    return with_origin(store, STUDENT).drop("origin")


def academic_report_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, short: bool = False
) -> DataFrame:
    """Load new academic workbooks, then publish the fourteen standard reports, or the first eight if ``short``.

    The load is committed first, so all reports read the same snapshot and a restart does not repeat it. Each report is
    written to a directory named after it. Returns the number of rows written per report.
    """
    store = Store(spark, data_dir, out_dir)
    load_workbooks(store, ACADEMIC_WORKBOOK)
    tables = {table: store.read(table) for table in ACADEMIC_WORKBOOK.tables}
    results = {
        report.__name__: report(tables[STUDENT], *map(tables.get, lookups))
        for report, lookups in (REPORTS[:SHORT_RUN_LENGTH] if short else REPORTS)
    }
    store.publish(**results)

    values_sql = ", ".join(
        f"({report_no}, '{name}')" for report_no, name in enumerate(results, 1)
    )
    published_rows = reduce(
        DataFrame.union,
        (store.read(name).selectExpr(f"'{name}' AS report") for name in results),
    )
    return (
        spark.sql(f"SELECT * FROM VALUES {values_sql} AS reports(report_no, report)")
        .join(F.broadcast(published_rows.groupBy("report").count()), "report", "left")
        .selectExpr("report_no", "report", "coalesce(count, 0) AS row_count")
        .orderBy("report_no")
    )
