"""Tests for exactly-once processing when jobs are interrupted before a commit, rerun, or given additional input."""

import pytest

from tallyhouse.academic.jobs import academic_report_run
from tallyhouse.retail import jobs as retail_jobs
from tallyhouse.retail import sql as retail_sql
from tallyhouse.sources.store import Store
from tallyhouse.survey import jobs as survey_jobs
from tallyhouse.survey import sql as survey_sql
from tests import plain, rough
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.sheets import workbook
from tests.stops import Stopped, stop_before_commit
from tests.tables import write_tables

INCREMENTAL_JOBS = [
    (retail_jobs.product_add, retail_sql.PRODUCT_ADD, "form_entries"),
    (retail_jobs.stock_refill, retail_sql.STOCK_REFILL, "form_entries"),
    (retail_jobs.stock_deduct, retail_sql.STOCK_DEDUCT, "sale_items"),
    (retail_jobs.receipt_archive, retail_sql.ARCHIVED_RECEIPTS, "receipts"),
    (retail_jobs.warehouse_update, retail_sql.WAREHOUSE_UPDATE, "form_entries"),
    (survey_jobs.roster_import, survey_sql.ROSTER_IMPORT, "form_entries"),
    (survey_jobs.dimension_get_or_create, survey_sql.TEST_ENTRIES, "form_entries"),
    (survey_jobs.question_import, survey_sql.QUESTION_IMPORT, "form_entries"),
    (survey_jobs.attempt_open, survey_sql.ATTEMPT_OPEN, "form_entries"),
]
TEA_PRODUCT = (1, "tea", "10", 1, "5")


@pytest.mark.parametrize(
    ("job", "statement", "growing"),
    INCREMENTAL_JOBS,
    ids=[job.__name__ for job, _, _ in INCREMENTAL_JOBS],
)
def test_incremental_runs_match_full_run(
    spark, job, statement, growing, tmp_path, out_dir
):
    tables = rough.tables(seed=2)
    rows = sorted(
        tables.pop(growing),
        key=lambda row: row["entry_id"] if isinstance(row, dict) else row[0],
    )
    midpoint = len(rows) // 2
    data_dir = write_tables(tmp_path / "in", **tables, **{growing: rows[:midpoint]})
    job(spark, data_dir, out_dir)
    write_tables(data_dir, **{growing: rows[midpoint:]})
    with stop_before_commit(1), pytest.raises(Stopped):
        job(spark, data_dir, out_dir)
    assert_matches_sql(job(spark, data_dir, out_dir), statement, data_dir)


def test_retail_pipeline_resumes_without_repeating_stages(
    spark, rough_dir, tmp_path, out_dir
):
    baseline_dir = str(tmp_path / "undisturbed")
    retail_jobs.sale_to_daily_report(spark, rough_dir, baseline_dir)
    for commit_number in (2, 3):
        with stop_before_commit(commit_number), pytest.raises(Stopped):
            retail_jobs.sale_to_daily_report(spark, rough_dir, out_dir)
    retail_jobs.sale_to_daily_report(spark, rough_dir, out_dir)
    resumed = Store(spark, rough_dir, out_dir)
    expected = Store(spark, rough_dir, baseline_dir)
    assert resumed.version == expected.version == 4
    for table in (
        "products",
        "receipts",
        "sale_items",
        "refused_adds",
        "daily_totals",
        "low_stock",
    ):
        assert_same_rows(resumed.read(table), expected.read(table))


def test_academic_report_resumes_after_load_stage(spark, rough_dir, out_dir):
    with stop_before_commit(2), pytest.raises(Stopped):
        academic_report_run(spark, rough_dir, out_dir, short=True)
    assert academic_report_run(spark, rough_dir, out_dir, short=True).count() == 8
    store = Store(spark, rough_dir, out_dir)
    assert store.version == 2
    assert_same_rows(
        store.read("direction"),
        plain.load(rough_dir, "academic")["direction"].rows.values(),
    )


def test_new_files_are_ingested_exactly_once(spark, tmp_path, out_dir):
    def write_workbook(name: str) -> None:
        empty_sheets = {sheet: [["id"]] for sheet in plain.COLUMN_PARSERS["retail"]}
        populated_sheets = {
            "products": [["id"], [None, name, 1, 1, 1]],
            "categories": [["id"], [None, name]],
        }
        (tmp_path / "retail" / f"{name}.xlsx").write_bytes(
            workbook(empty_sheets | populated_sheets)
        )

    (tmp_path / "retail").mkdir()
    write_workbook("tea")
    retail_jobs.insert_ignore(spark, str(tmp_path), out_dir)
    write_workbook("bread")
    retail_jobs.retail_workbook_load(spark, str(tmp_path), out_dir)
    for table in ("products", "categories"):
        assert sorted(
            row[:2] for row in Store(spark, out_dir).read(table).collect()
        ) == [(1, "tea"), (2, "bread")]


def test_checkout_defers_open_carts_and_applies_sales_exactly_once(
    spark, tmp_path, out_dir
):
    now = rough.START_TIME
    events = [
        (1, 1, "add", 1, 1, "2", now),
        (2, 2, "add", 1, 1, "1", now),
        (3, 1, "checkout", None, None, None, now),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        products=[TEA_PRODUCT],
        cart_events=[*events, (4, 2, "add", 2, 1, "9", now)],
    )
    assert to_tuples(retail_jobs.checkout(spark, data_dir, out_dir)) == [
        (1, 1, 1, now, 1, 1, 2, 3)
    ]
    write_tables(
        data_dir, cart_events=[*events, (5, 2, "checkout", None, None, None, now)]
    )
    for _ in range(2):
        committed_sales = retail_jobs.checkout(spark, data_dir, out_dir)
    assert_same_rows(
        committed_sales, [(1, 1, 1, now, 1, 1, 2, 3), (2, 2, 2, now, 1, 1, 1, 2)]
    )
    assert to_tuples(retail_jobs.stock_deduct(spark, data_dir, out_dir)) == [(1, 0, 2)]
    store = Store(spark, out_dir)
    assert_same_rows(
        store.read("receipts"),
        [(1, "2025-03-30 02:00:00", 1), (2, "2025-03-30 02:00:00", 1)],
    )
    assert_same_rows(store.read("sale_items"), [(1, 1, 1, 2), (2, 2, 1, 1)])
    assert to_tuples(store.read("refused_adds")) == [(4, 2, 1, "9", "over_stock")]


def test_attempt_is_scored_once_on_completion(spark, tmp_path, out_dir):
    now = rough.START_TIME
    data_dir = write_tables(
        tmp_path / "in",
        questions=[(1, 1), (2, 1)],
        test_logs=[(1, 1, 1, now), (2, 1, 1, now)],
        answers=[(1, 1, 5, now), (2, 1, 1, now), (2, 2, 2, now)],
    )
    assert to_tuples(survey_jobs.survey_scoring_run(spark, data_dir, out_dir)) == [
        (2, 1, 3, "Done", "all_fine", now)
    ]
    write_tables(data_dir, answers=[(1, 2, 5, now)])
    bands = spark.sql(
        "SELECT 1L AS id_rec, 0L AS min_score, 99L AS max_score, 'changed' AS advice_text"
    )
    Store(spark, data_dir, out_dir).publish(recommendations=bands)
    expected = [(2, 1, 3, "Done", "all_fine", now), (1, 2, 10, "Done", "changed", now)]
    assert_same_rows(survey_jobs.survey_scoring_run(spark, data_dir, out_dir), expected)


def test_bootstrap_reruns_after_interruption_and_is_skipped_once_complete(
    spark, rough_dir, tiny_dir, out_dir
):
    with stop_before_commit(1), pytest.raises(Stopped):
        survey_jobs.survey_bootstrap(spark, tiny_dir, out_dir)
    survey_jobs.survey_bootstrap(spark, rough_dir, out_dir)
    assert_same_rows(
        survey_jobs.survey_bootstrap(spark, tiny_dir, out_dir),
        plain.bootstrap(rough_dir),
    )
    store = Store(spark, rough_dir, out_dir)
    assert store.version == 1
    assert {row.reason for row in store.read("rejected_roster_rows").collect()} == {
        "no_department"
    }
    assert {row.status for row in store.read("quarantined_workbooks").collect()} == {
        "missing_column",
        "unreadable",
    }
