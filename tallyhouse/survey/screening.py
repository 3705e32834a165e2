"""Detect careless responding in questionnaires: straightlining (runs of identical answers) and speeding."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_micros
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.medians import compute_median_bounds
from tallyhouse.plans.staging import stage
from tallyhouse.survey.scoring import counted_answers

MIN_QUESTIONS = 5
PACE_LIMIT = 0.5


def careless_attempts(
    answers: DataFrame,
    attempts: DataFrame,
    questions: DataFrame,
    min_questions: int = MIN_QUESTIONS,
    pace_limit: float | str = PACE_LIMIT,
) -> DataFrame:
    """Flag careless responding in the scored attempts of tests with at least ``min_questions`` questions.

    An attempt is ``one_button`` if its ``longest_run`` of identical answers spans the test. It is ``rushed`` if its
    duration is strictly less than ``pace_limit`` times the median for its test. The limit is parsed as an exact
    fraction and durations are compared in integer microseconds to avoid rounding errors.
    """
    pace_ratio = Fraction(str(pace_limit))
    if pace_ratio < 0 or max(pace_ratio.numerator, pace_ratio.denominator) >= 10**18:
        raise ValueError(
            "The pace limit must not be negative, and can have at most 17 digits."
        )
    valid_answers = counted_answers(
        answers, attempts.select("id_log", "test_id"), questions
    )
    patterns = stage(
        answer_patterns(valid_answers.filter(F.col("question_count") >= min_questions))
    )
    median_bounds = compute_median_bounds(
        patterns, ["test_id"], "micros", bounded_by=questions
    )
    return lookup_join(
        patterns, median_bounds, "test_id", bounded_by=questions, row_id="log_id"
    ).selectExpr(
        *("log_id", "test_id", "total_points", "longest_run"),
        "longest_run = question_count AS one_button",
        "micros / 1e6 AS duration_seconds",
        "(low + high) / 2e6 AS median_seconds",
        f"{2 * pace_ratio.denominator}BD * micros < {pace_ratio.numerator}BD * (low + high) AS rushed",
    )


def answer_patterns(valid_answers: DataFrame) -> DataFrame:
    """Return each finished attempt's score, ``longest_run`` and duration from first to last answer (``micros``)."""
    window_spec = "PARTITION BY log_id ORDER BY seq"
    return (
        valid_answers.selectExpr(
            "*", f"answer_value <=> lag(answer_value) OVER ({window_spec}) AS repeats"
        )
        .selectExpr(
            "*",
            f"seq + 1 - max(if(repeats, NULL, seq)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run",
        )
        .groupBy("log_id", "test_id", "question_count")
        .agg(
            F.expr("count(*) AS answered"),
            F.expr("sum(answer_value) AS total_points"),
            F.expr("bigint(max(run)) AS longest_run"),
            F.expr(f"{to_micros('max(ts)')} - {to_micros('min(ts)')} AS micros"),
        )
        .filter("answered = question_count")
        .drop("answered")
    )
