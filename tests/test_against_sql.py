"""Compares every result expressible in SQL against DuckDB on sample, edge-case and empty tables."""

from functools import partial

import pytest

from tallyhouse import presets
from tallyhouse.academic import queries as academic
from tallyhouse.academic import sql as academic_sql
from tallyhouse.audit import orphans
from tallyhouse.audit import sql as audit_sql
from tallyhouse.plans import skew
from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.retail import jobs as retail_jobs
from tallyhouse.retail import queries as retail
from tallyhouse.retail import sql as retail_sql
from tallyhouse.streaming import retail as retail_streams
from tallyhouse.streaming import survey as survey_streams
from tallyhouse.survey import jobs as survey_jobs
from tallyhouse.survey import queries as survey
from tallyhouse.survey import sql as survey_sql
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    academic.student_count: academic_sql.STUDENT_COUNT,
    academic.count_by_direction: academic_sql.COUNT_BY_DIRECTION,
    academic.count_by_form: academic_sql.COUNT_BY_FORM,
    academic.count_by_level: academic_sql.COUNT_BY_LEVEL,
    academic.score_stats_by_direction: academic_sql.SCORE_STATS_BY_DIRECTION,
    academic.avg_by_direction_level_form: academic_sql.AVG_BY_DIRECTION_LEVEL_FORM,
    academic.avg_by_level: academic_sql.AVG_BY_LEVEL,
    academic.grade_distribution: academic_sql.GRADE_DISTRIBUTION,
    academic.enrolment_cube: academic_sql.ENROLMENT_CUBE,
    academic.scholarship_tier: academic_sql.SCHOLARSHIP_TIER,
    academic.scholarship_shortlist: academic_sql.SCHOLARSHIP_SHORTLIST,
    academic.scholarship_ranking: academic_sql.SCHOLARSHIP_RANKING,
    academic.best_per_direction: academic_sql.BEST_PER_DIRECTION,
    academic.best_per_form: academic_sql.BEST_PER_FORM,
    academic.shared_surname_count: academic_sql.SHARED_SURNAME_COUNT,
    academic.full_namesakes: academic_sql.FULL_NAMESAKES,
    academic.namesake_clusters: academic_sql.NAMESAKE_CLUSTERS,
    orphans.orphan_audit: audit_sql.ORPHAN_AUDIT,
    retail_jobs.product_add: retail_sql.PRODUCT_ADD,
    retail_jobs.stock_refill: retail_sql.STOCK_REFILL,
    retail_jobs.stock_deduct: retail_sql.STOCK_DEDUCT,
    retail_jobs.warehouse_update: retail_sql.WAREHOUSE_UPDATE,
    retail_jobs.daily_product_revenue: retail_sql.DAILY_PRODUCT_REVENUE,
    retail_jobs.checkout: retail_sql.BOOKED_LINES,
    retail_jobs.checkout_refusals: retail_sql.REFUSED_ADDS,
    retail_jobs.promised_stock: retail_sql.PROMISED_STOCK,
    retail_jobs.charged_receipts: retail_sql.CHARGED_RECEIPTS,
    retail_jobs.receipt_date_repair: retail_sql.MALFORMED_RECEIPTS,
    presets.midyear_stock_ageing: retail_sql.MIDYEAR_STOCK_AGEING,
    retail_jobs.receipt_archive: retail_sql.ARCHIVED_RECEIPTS,
    retail.receipt_register: retail_sql.RECEIPT_REGISTER,
    presets.holiday_eve_report: retail_sql.HOLIDAY_EVE_REPORT,
    presets.midyear_reorder_list: retail_sql.MIDYEAR_REORDER_LIST,
    retail.product_catalog: retail_sql.PRODUCT_CATALOG,
    retail.low_stock: retail_sql.LOW_STOCK,
    retail.stock_valuation: retail_sql.STOCK_VALUATION,
    retail.default_cashier: retail_sql.DEFAULT_CASHIER,
    retail.sale_line_validate: retail_sql.SALE_LINE_VALIDATE,
    retail.unmet_demand: retail_sql.UNMET_DEMAND,
    retail.oversold_lines: retail_sql.OVERSOLD_LINES,
    retail.cart_contents: retail_sql.CART_CONTENTS,
    retail.cart_outcomes: retail_sql.CART_OUTCOMES,
    retail.receipt_totals: retail_sql.RECEIPT_TOTALS,
    retail.receipt_text: retail_sql.RECEIPT_TEXT,
    retail.receipt_pages: retail_sql.RECEIPT_PAGES,
    retail.daily_total_revenue: retail_sql.DAILY_TOTAL_REVENUE,
    retail.cashier_monthly_sales: retail_sql.CASHIER_MONTHLY_SALES,
    retail.category_revenue_rollup: retail_sql.CATEGORY_REVENUE_ROLLUP,
    retail.product_abc_classes: retail_sql.PRODUCT_ABC_CLASSES,
    retail.stock_ledger: retail_sql.STOCK_LEDGER,
    retail.stockout_spells: retail_sql.STOCKOUT_SPELLS,
    retail.basket_pairs: retail_sql.BASKET_PAIRS,
    survey_jobs.dimension_get_or_create: survey_sql.TEST_ENTRIES,
    survey_jobs.roster_import: survey_sql.ROSTER_IMPORT,
    survey_jobs.question_import: survey_sql.QUESTION_IMPORT,
    survey_jobs.attempt_open: survey_sql.ATTEMPT_OPEN,
    survey_jobs.survey_scoring_run: survey_sql.STORED_SCORES,
    survey_jobs.survey_replay: survey_sql.REPLAYED_ATTEMPTS,
    survey_jobs.survey_role_views: survey_sql.PSYCHOLOGIST_VIEW,
    survey_jobs.survey_report_export: survey_sql.REPORT_LINES,
    survey_jobs.attempt_to_analysis: survey_sql.DEPARTMENT_TEST_SUMMARY,
    survey.attempt_questions: survey_sql.ATTEMPT_QUESTIONS,
    survey.role_view: survey_sql.PSYCHOLOGIST_VIEW,
    survey.name_list: survey_sql.NAME_LIST,
    survey.attempt_progress: survey_sql.ATTEMPT_PROGRESS,
    survey.attempt_scores: survey_sql.ATTEMPT_SCORES,
    survey.advice_lookup: survey_sql.ADVICE_LOOKUP,
    survey.risk_status: survey_sql.RISK_STATUS,
    survey.employee_scores: survey_sql.EMPLOYEE_SCORES,
    survey.survey_results: survey_sql.SURVEY_RESULTS,
    survey.manager_view: survey_sql.MANAGER_VIEW,
    survey.follow_up_list: survey_sql.FOLLOW_UP_LIST,
    survey.department_stress: survey_sql.DEPARTMENT_STRESS,
    survey.department_participation: survey_sql.DEPARTMENT_PARTICIPATION,
    survey.score_histogram: survey_sql.SCORE_HISTOGRAM,
    survey.retake_changes: survey_sql.RETAKE_CHANGES,
    survey.careless_attempts: survey_sql.CARELESS_ATTEMPTS,
    survey.question_dropoff: survey_sql.QUESTION_DROPOFF,
    survey.question_reliability: survey_sql.QUESTION_RELIABILITY,
    retail_streams.checkout_stream: retail_sql.SOLD_CARTS,
    retail_streams.stock_balance_stream: retail_sql.STOCK_BALANCES,
    retail_streams.daily_revenue_stream: retail_sql.LIVE_DAILY_REVENUE,
    survey_streams.attempt_scores_stream: survey_sql.LIVE_SCORES,
    survey_streams.department_stress_stream: survey_sql.WEEKLY_STRESS,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_matches_sql(spark, job, sample_dir, rough_dir, empty_dir):
    def check(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), SQL_BY_QUERY[job], data_dir)

    run_concurrently(
        spark,
        *(partial(check, data_dir) for data_dir in (sample_dir, rough_dir, empty_dir))
    )


@pytest.mark.parametrize("module", sorted({job.__module__ for job in SQL_BY_QUERY}))
def test_large_table_code_paths_match_sql(spark, module, rough_dir, as_if_large):
    def check(job) -> None:
        assert_matches_sql(job(spark, rough_dir), SQL_BY_QUERY[job], rough_dir)

    run_concurrently(
        spark,
        *(partial(check, job) for job in SQL_BY_QUERY if job.__module__ == module)
    )


@pytest.mark.parametrize("job", [retail.cart_contents, retail.cart_outcomes])
def test_large_table_without_hot_keys_matches_sql(
    spark, job, rough_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10**9)
    assert_matches_sql(job(spark, rough_dir), SQL_BY_QUERY[job], rough_dir)
