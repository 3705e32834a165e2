"""Example-based tests for the survey pipeline and the early-warning model."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.presets import june_early_warning
from tallyhouse.sources.store import Store, read_tables
from tallyhouse.survey import early_warning, jobs, queries, results, scoring, sql
from tallyhouse.survey.tables import (
    ADVICE_BANDS,
    ANSWERS,
    ATTEMPTS,
    DEPARTMENTS,
    EMPLOYEES,
    QUESTIONS,
    WARNING_MODEL,
)
from tests import rough
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.stops import Stopped, stop_before_commit
from tests.tables import create_dataframe, read_rows, write_tables


def create_scores_df(spark, *points):
    return create_dataframe(
        spark, "log_id bigint, total_points bigint", enumerate(points)
    )


def test_risk_and_advice_at_band_boundaries(spark):
    questions = create_dataframe(
        spark, QUESTIONS.schema, [(key, 1) for key in range(21)]
    )
    advice = scoring.with_advice(
        create_scores_df(spark, 15, 16, 30, 31, 100, 101),
        scoring.default_bands(spark),
        questions,
    )
    assert to_tuples(
        scoring.with_risk(advice).orderBy("log_id").select("advice_text", "risk")
    ) == [
        ("all_fine", "normal"),
        *[("rest_advised", "at_risk")] * 2,
        *[("high_stress", "needs_talk")] * 2,
        (None, "needs_talk"),
    ]


def test_overlapping_bands_resolve_to_lowest_id_regardless_of_width(spark):
    bands = [
        (4, -(2**62), 2**62, "wide"),
        (3, 2, 3, "narrow"),
        (2, 4, 1, "reversed"),
        (1, 1, None, "open"),
    ]
    questions = create_dataframe(spark, QUESTIONS.schema, [(1, 1)])
    advice = scoring.with_advice(
        create_scores_df(spark, 1, 3, 5),
        create_dataframe(spark, ADVICE_BANDS.schema, bands),
        questions,
    )
    assert_same_rows(advice, [(0, 1, "wide"), (1, 3, "narrow"), (2, 5, "wide")])


def test_departments_are_banded_by_unrounded_mean_and_sorted_descending(spark):
    attempts = create_dataframe(spark, ATTEMPTS.schema, enumerate([1, 1, 2, 2, 3, 4]))
    employees = create_dataframe(
        spark, EMPLOYEES.schema, [(key, None, None, key) for key in (1, 2, 3, 4)]
    )
    departments = create_dataframe(
        spark, DEPARTMENTS.schema, enumerate(["North", "South", "East", "West"], 1)
    )
    stress = results.department_stress(
        create_scores_df(spark, 15, 16, 30, 31, 15, 30),
        attempts,
        employees,
        departments,
    )
    assert to_tuples(stress) == [
        ("South", 2, 30.5, "red"),
        ("West", 1, 30.0, "orange"),
        ("North", 2, 15.5, "orange"),
        ("East", 1, 15.0, "green"),
    ]


@pytest.mark.parametrize(
    ("points", "bins"),
    [((10, 15, 29, 30, 31, 105), 5), ((7, 7), 5), ((7,), 4), (range(11), 5)],
)
def test_histogram_matches_numpy(spark, points, bins):
    counts, edges = (values.tolist() for values in np.histogram(points, bins))
    assert_same_rows(
        results.score_histogram(create_scores_df(spark, *points), bins),
        zip(range(bins), edges, edges[1:], counts),
    )


def test_manager_view_files_exclude_result_columns(spark, rough_dir, out_dir):
    assert_matches_sql(
        jobs.survey_role_views(spark, rough_dir, out_dir, role="manager"),
        sql.MANAGER_VIEW,
        rough_dir,
    )
    columns = {
        name
        for file in Path(out_dir, "manager_view").rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert columns == {"full_name", "test_name", "date_passed"}


def test_unknown_role_raises_before_writing_output(spark, rough_dir, out_dir):
    with pytest.raises(ValueError, match="intern"):
        jobs.survey_role_views(spark, rough_dir, out_dir, role="intern")
    assert not Path(out_dir).exists()


def test_export_overwrites_previous_output_unless_empty(
    spark, tiny_dir, rough_dir, empty_dir, out_dir
):
    jobs.survey_report_export(spark, empty_dir, out_dir)
    assert not Path(out_dir).exists()
    for data_dir in (tiny_dir, rough_dir, empty_dir):
        jobs.survey_report_export(spark, data_dir, out_dir)
    for table in ("report_lines", "score_histogram", "department_stress"):
        assert_matches_sql(
            Store(spark, out_dir).read(table), getattr(sql, table.upper()), rough_dir
        )


def test_predictions_cover_attempts_after_cutoff(spark, any_dir):
    predictions = june_early_warning(spark, any_dir)
    assert_matches_sql(predictions.drop("probability"), sql.JUNE_TALK_BASELINE, any_dir)
    assert all(0 <= row.probability <= 1 for row in predictions.collect())


def test_no_predictions_without_training_data(spark, tiny_dir):
    assert jobs.stress_early_warning(spark, tiny_dir, cutoff="2000-01-01").isEmpty()


def test_saved_model_beats_baseline_using_first_three_answers(
    spark, sample_dir, out_dir
):
    predictions = june_early_warning(spark, sample_dir, out_dir)
    store = Store(spark, out_dir)
    errors = store.read("early_warning_errors").first()
    assert errors.model_error == pytest.approx(
        np.mean(
            [(row.probability - row.needs_talk) ** 2 for row in predictions.collect()]
        )
    )
    assert errors.attempts >= 200 and errors.model_error < 0.8 * errors.baseline_error

    answers, attempts, questions = read_tables(
        spark, sample_dir, ANSWERS, ATTEMPTS, QUESTIONS
    )
    features = early_warning.early_answers(
        answers.filter("seq <= 3"), attempts, questions
    )
    rescored = early_warning.predict(features, store.read(WARNING_MODEL)).join(
        predictions, "log_id", "left_semi"
    )
    assert_same_rows(rescored.drop("needs_talk"), predictions.drop("needs_talk"))


def test_unfinished_attempt_risk_predicts_held_out_outcomes(
    spark, sample_dir, tmp_path, out_dir
):
    holdout = {
        row.log_id: row
        for row in june_early_warning(spark, sample_dir, out_dir).collect()
    }
    partial_dir = write_tables(
        tmp_path / "cut",
        answers=[
            row
            for row in read_rows(sample_dir, "answers")
            if row[0] not in holdout or row[1] != 4
        ],
        **{name: read_rows(sample_dir, name) for name in ("test_logs", "questions")},
    )
    predictions = {
        row.log_id: row
        for row in queries.unfinished_attempt_risk(spark, partial_dir).collect()
    }
    model_error = sum(
        (predictions[key].probability - row.needs_talk) ** 2
        for key, row in holdout.items()
    )
    assert model_error < 0.8 * sum(
        (predictions[key].baseline - row.needs_talk) ** 2
        for key, row in holdout.items()
    )

    Store(spark, partial_dir, partial_dir).commit(
        replace={WARNING_MODEL: Store(spark, out_dir).read(WARNING_MODEL)}
    )
    rescored = {
        row.log_id: row.probability
        for row in queries.unfinished_attempt_risk(spark, partial_dir).collect()
    }
    assert all(rescored[key] == row.probability for key, row in holdout.items())


def test_manager_view_row_order_is_independent_of_scores(spark, tmp_path, as_if_large):
    def build_manager_view(multiplier: int) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / str(multiplier),
            lookups=[("departments", 1, "sales"), ("test_list", 1, "stress")],
            survey_employees=[(1, "shared account", None, 1)],
            questions=[(1, 1)],
            test_logs=[
                (key, 1, 1, rough.START_TIME + timedelta(key)) for key in range(200)
            ],
            answers=[
                (key, 1, (key * multiplier) % 5 + 1, rough.START_TIME)
                for key in range(200)
            ],
        )
        return to_tuples(queries.manager_view(spark, data_dir))

    assert build_manager_view(1) == build_manager_view(2)


def test_survey_pipeline_resumes_and_reports_from_stored_scores(
    spark, rough_dir, out_dir, monkeypatch
):
    with stop_before_commit(4), pytest.raises(Stopped):
        jobs.attempt_to_analysis(spark, rough_dir, out_dir)
    assert_matches_sql(
        jobs.attempt_to_analysis(spark, rough_dir, out_dir),
        sql.DEPARTMENT_TEST_SUMMARY,
        rough_dir,
    )
    assert Store(spark, rough_dir, out_dir).version == 5

    monkeypatch.delattr(scoring, "counted_answers")
    summary = jobs.survey_analysis(
        spark, rough_dir, out_dir, risk_points=0, talk_points=0, labels="a, b, c"
    ).collect()
    assert all(row.needing_talk == row.scored and row.at_risk == 0 for row in summary)
    store = Store(spark, out_dir)
    assert (
        store.read("follow_up_list").filter("risk = 'a'").count()
        == store.read("manager_view").count()
        > 0
    )
    assert_matches_sql(
        queries.risk_status(spark, out_dir, stored=True), sql.RISK_STATUS, rough_dir
    )


def test_participation_accepts_custom_follow_up_threshold(spark, rough_dir):
    departments = queries.department_participation(
        spark, rough_dir, talk_points=0
    ).collect()
    assert all(row.needing_talk == row.finished for row in departments) and any(
        row.finished for row in departments
    )
