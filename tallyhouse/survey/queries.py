"""Read-only survey reports over the tables in a directory.

Scores are recomputed from the answers or, with ``stored``, read from the output of ``survey_scoring_run``. ``labels``
is a comma-separated list of three risk band names, highest risk first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.staging import checkpoint, stage
from tallyhouse.sources.store import Store, read_tables
from tallyhouse.sources.tables import Table
from tallyhouse.survey import (
    early_warning,
    questionnaires,
    replay,
    results,
    scoring,
    screening,
)
from tallyhouse.survey.scoring import RISK_POINTS, TALK_POINTS, risk_scale
from tallyhouse.survey.tables import (
    ADVICE_BANDS,
    ANSWERS,
    ATTEMPTS,
    DEPARTMENTS,
    EMPLOYEES,
    KEPT_QUESTIONS,
    QUESTIONS,
    SCORES,
    TESTS,
    WARNING_MODEL,
)

_ANSWERED = (ANSWERS, ATTEMPTS, QUESTIONS)


def read_scores_and_tables(
    store: Store, *tables: Table, stored: bool = False
) -> list[DataFrame]:
    """Return the scores followed by ``tables``. Scores are computed from the answers unless ``stored`` is set."""
    scores = (
        store.read(SCORES)
        if stored
        else scoring.scored_attempts(*map(store.read, _ANSWERED))
    )
    return [scores, *map(store.read, tables)]


def read_survey_results(store: Store, stored: bool = False) -> DataFrame:
    """Build ``survey_results`` from the store's tables."""
    return results.survey_results(
        *read_scores_and_tables(
            store, ATTEMPTS, EMPLOYEES, DEPARTMENTS, TESTS, stored=stored
        )
    )


def read_advice_bands(store: Store) -> DataFrame:
    """Read the advice bands from the store, falling back to the defaults if the table is missing."""
    return (
        store.read(ADVICE_BANDS)
        if store.has(ADVICE_BANDS)
        else scoring.default_bands(store.spark)
    )


def name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the employees and tests available for starting an attempt, including duplicate names."""
    employees, tests = read_tables(spark, data_dir, EMPLOYEES, TESTS)
    return employees.selectExpr(
        "'employee' AS source", "id_emp AS id", "full_name AS display_name"
    ).union(tests.selectExpr("'test'", "id", "title"))


def attempt_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions of each attempt's test, numbered in the order they are asked."""
    return questionnaires.attempt_questions(
        *read_tables(spark, data_dir, ATTEMPTS, QUESTIONS)
    )


def kept_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions each attempt is scored against, from the output directory of a replay or scoring run."""
    return replay.expand_question_snapshots(
        *read_tables(spark, data_dir, KEPT_QUESTIONS, QUESTIONS)
    )


def attempt_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's running score and progress after every answer."""
    return scoring.attempt_progress(*read_tables(spark, data_dir, *_ANSWERED))


def attempt_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the finished attempts without storing the results."""
    return scoring.attempt_scores(*read_tables(spark, data_dir, *_ANSWERED))


def advice_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the advice for each scored attempt using the current advice bands."""
    store = Store(spark, data_dir)
    scores, questions = read_scores_and_tables(store, QUESTIONS)
    return scoring.with_advice(
        scores.select("log_id", "total_points"), read_advice_bands(store), questions
    )


def risk_status(
    spark: SparkSession,
    data_dir: str,
    stored: bool = False,
    risk_points: int = RISK_POINTS,
    talk_points: int = TALK_POINTS,
    labels: str | None = None,
) -> DataFrame:
    """Label each scored attempt as normal, at risk or needing follow-up."""
    (scores,) = read_scores_and_tables(Store(spark, data_dir), stored=stored)
    return scoring.with_risk(
        scores.select("log_id", "total_points"),
        risk_scale(risk_points, talk_points, labels),
    )


def employee_scores(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """List the employee name and total points for each scored attempt."""
    scores = results.employee_scores(
        *read_scores_and_tables(
            Store(spark, data_dir), ATTEMPTS, EMPLOYEES, stored=stored
        )
    )
    return scores.select("log_id", "full_name", "total_points")


def survey_results(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """List the scored attempts with employee, department, position and test."""
    return read_survey_results(Store(spark, data_dir), stored)


def role_view(
    spark: SparkSession,
    data_dir: str,
    role: str = "psychologist",
    stored: bool = False,
    risk_points: int = RISK_POINTS,
    talk_points: int = TALK_POINTS,
    labels: str | None = None,
) -> DataFrame:
    """Return the results restricted to the columns visible to ``role`` (psychologist or manager)."""
    scale = risk_scale(risk_points, talk_points, labels)
    return results.role_view(survey_results(spark, data_dir, stored), role, scale)


def manager_view(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """List who finished which test and when, without exposing scores or risk labels."""
    return role_view(spark, data_dir, "manager", stored)


def follow_up_list(
    spark: SparkSession,
    data_dir: str,
    stored: bool = False,
    talk_points: int = TALK_POINTS,
    labels: str | None = None,
) -> DataFrame:
    """List the results that meet the threshold for a follow-up conversation with the employee."""
    return results.follow_up_list(
        survey_results(spark, data_dir, stored),
        risk_scale(talk_points, talk_points, labels),
    )


def department_stress(
    spark: SparkSession, data_dir: str, stored: bool = False, labels: str | None = None
) -> DataFrame:
    """Rank the departments by mean score and label each as red, orange or green."""
    tables = read_scores_and_tables(
        Store(spark, data_dir), ATTEMPTS, EMPLOYEES, DEPARTMENTS, stored=stored
    )
    return results.department_stress(*tables, results.STRESS_BANDS.with_labels(labels))


def department_participation(
    spark: SparkSession,
    data_dir: str,
    stored: bool = False,
    talk_points: int = TALK_POINTS,
) -> DataFrame:
    """Count the employees per department who started a test, finished one, and currently need follow-up."""
    tables = read_scores_and_tables(
        Store(spark, data_dir), ATTEMPTS, EMPLOYEES, DEPARTMENTS, stored=stored
    )
    return results.department_participation(*tables, talk_points)


def score_histogram(
    spark: SparkSession, data_dir: str, bins: int = 5, stored: bool = False
) -> DataFrame:
    """Return a histogram of total points across all scored attempts."""
    return results.score_histogram(
        *read_scores_and_tables(Store(spark, data_dir), stored=stored), bins
    )


def retake_changes(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> DataFrame:
    """Compare each retake's score and risk label with those of the previous scored attempt."""
    return results.retake_changes(
        *read_scores_and_tables(Store(spark, data_dir), ATTEMPTS, stored=stored)
    )


def careless_attempts(
    spark: SparkSession,
    data_dir: str,
    min_questions: int = screening.MIN_QUESTIONS,
    pace_limit: float = screening.PACE_LIMIT,
) -> DataFrame:
    """Flag scored attempts for straight-lining (the same answer throughout) or speeding (far faster than usual)."""
    return screening.careless_attempts(
        *read_tables(spark, data_dir, *_ANSWERED), min_questions, pace_limit
    )


def question_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts that reach each question and those that drop off there."""
    return questionnaires.question_dropoff(*read_tables(spark, data_dir, *_ANSWERED))


def question_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each test's internal consistency and each question's item-rest correlation."""
    return questionnaires.question_reliability(
        *read_tables(spark, data_dir, *_ANSWERED)
    )


def unfinished_attempt_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each in-progress or abandoned attempt would need follow-up.

    These attempts have no score, so no other report includes them. Uses the early-warning model saved in ``data_dir``
    if there is one, and otherwise fits a model on all finished attempts.
    """
    store = Store(spark, data_dir)
    features = early_warning.early_answers(*map(store.read, _ANSWERED))
    if store.has(WARNING_MODEL):
        model = store.read(WARNING_MODEL)
    else:
        features = checkpoint(features)
        model = stage(
            early_warning.fit(
                features.filter("needs_talk IS NOT NULL"), store.read(QUESTIONS)
            )
        )
    return early_warning.predict(features.filter("needs_talk IS NULL"), model).drop(
        "needs_talk"
    )
