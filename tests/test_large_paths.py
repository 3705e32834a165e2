"""Check that commands with no reference SQL query return the same rows under small- and large-table plans."""

from functools import partial

import pytest

from tallyhouse import presets
from tallyhouse.academic import jobs as academic_jobs
from tallyhouse.academic import queries as academic
from tallyhouse.audit.conflicts import upload_conflicts
from tallyhouse.audit.uploads import workbook_audit
from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.retail import jobs as retail_jobs
from tallyhouse.retail import queries as retail
from tallyhouse.sources import jobs as source_jobs
from tallyhouse.streaming.retail import workbook_ingest_stream
from tallyhouse.survey import jobs as survey_jobs
from tallyhouse.survey import queries as survey
from tests.compare import assert_same_rows, to_tuples

COMMANDS = {
    "scans": [
        source_jobs.sheet_scan_positional,
        source_jobs.sheet_scan_keyed,
        source_jobs.sheet_scan_by_header,
        workbook_audit,
        upload_conflicts,
        workbook_ingest_stream,
    ],
    "loads": [
        academic_jobs.academic_workbook_load,
        academic_jobs.academic_report_run,
        retail_jobs.retail_workbook_load,
        retail_jobs.insert_ignore,
        retail_jobs.load_rejects,
        retail_jobs.sale_to_daily_report,
        survey_jobs.survey_bootstrap,
    ],
    "analyses": [
        academic.common_surnames_approx,
        retail_jobs.checkout_replay,
        retail.frequent_baskets,
        retail.receipt_quantiles_approx,
        retail.category_reach_approx,
        retail.product_name_matching,
        retail.matched_product_revenue,
        presets.june_demand_forecast,
        presets.june_early_warning,
        survey.unfinished_attempt_risk,
    ],
}


@pytest.mark.parametrize("kind", COMMANDS)
def test_small_and_large_table_plans_return_same_rows(spark, rough_dir, request, kind):
    def collect_rows(command) -> list[tuple]:
        return to_tuples(command(spark, rough_dir))

    tasks = [partial(collect_rows, command) for command in COMMANDS[kind]]
    small_plan_results = run_concurrently(spark, *tasks)
    request.getfixturevalue("as_if_large")
    for large_plan_rows, small_plan_rows in zip(
        run_concurrently(spark, *tasks), small_plan_results
    ):
        assert_same_rows(large_plan_rows, small_plan_rows)
