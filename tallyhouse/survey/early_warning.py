"""Predicts from an attempt's first answers whether its final score will reach the threshold for a follow-up talk.

For each test, a least-squares regression predicts the mean of the remaining answers from the sum of the first ones, and
the residual variance converts that prediction into a probability. Per-test statistics are shrunk towards the global
statistics, so tests with few or no previous attempts still get an estimate.

The fitted model is a small lookup table with one probability per test and sum of first answers, so inference is a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.survey.scoring import (
    HIGHEST_ANSWER,
    LOWEST_ANSWER,
    TALK_POINTS,
    counted_answers,
    question_counts,
)

EARLY_ANSWERS = 3
# Weight of the global prior in each test's statistics, as an equivalent number of attempts.
PRIOR_ATTEMPTS = 5
# A logistic curve with this slope approximates the standard normal CDF to within 0.01.
NORMAL_SLOPE = 1.702
MIN_VARIANCE = 1e-4

_MOMENTS = {
    "x": "x",
    "y": "y",
    "xx": "x * x",
    "xy": "x * y",
    "yy": "y * y",
    "talks": "int(needs_talk)",
}


def early_answers(
    answers: DataFrame, attempts: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute ``early_points`` for attempts that have answered the first ``EARLY_ANSWERS`` questions of a longer test.

    ``total_points`` and ``needs_talk`` are null for incomplete attempts.
    """
    return (
        counted_answers(answers, attempts, questions)
        .filter(f"question_count > {EARLY_ANSWERS}")
        .groupBy("log_id", "test_id", "date_passed", "question_count")
        .agg(
            F.expr(f"count_if(seq <= {EARLY_ANSWERS}) AS early_count"),
            F.expr(f"sum(if(seq <= {EARLY_ANSWERS}, answer_value, 0)) AS early_points"),
            F.expr(
                "if(count(*) = question_count, sum(answer_value), NULL) AS total_points"
            ),
        )
        .filter(f"early_count = {EARLY_ANSWERS}")
        .selectExpr(
            "* EXCEPT (early_count)", f"total_points >= {TALK_POINTS} AS needs_talk"
        )
    )


def fit(completed_attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Estimate ``probability`` per test and ``early_points`` from the completed attempts in ``early_answers``.

    ``baseline`` is the fraction of the test's attempts that needed a follow-up talk, or the global rate if the test has
    no attempts. The result is empty if there is no training data.
    """
    remaining = f"(question_count - {EARLY_ANSWERS})"
    examples = completed_attempts.selectExpr(
        "test_id",
        "needs_talk",
        "early_points AS x",
        f"(total_points - early_points) / {remaining} AS y",
    )
    prior = examples.selectExpr(
        f"struct({', '.join(f'avg({expr}) AS {name}' for name, expr in _MOMENTS.items())})"
    )
    test_stats = examples.groupBy("test_id").agg(
        F.expr("count(*) AS seen"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in _MOMENTS.items()),
    )
    smoothed_means = [
        f"(coalesce({name}, 0) + {PRIOR_ATTEMPTS} * overall.{name}) / (coalesce(seen, 0) + {PRIOR_ATTEMPTS}) AS {name}"
        for name in ("x", "y", "xx", "xy", "yy")
    ]
    regressions = (
        question_counts(questions)
        .filter(f"question_count > {EARLY_ANSWERS}")
        .join(test_stats, "test_id", "left")
        .withColumn("overall", prior.scalar())
        .selectExpr(
            "test_id",
            "question_count",
            "coalesce(talks / seen, overall.talks) AS baseline",
            *smoothed_means,
        )
        .filter("baseline IS NOT NULL")
        .selectExpr(
            "*", f"(xy - x * y) / greatest(xx - x * x, {MIN_VARIANCE}) AS slope"
        )
    )
    expected_total = f"early_points + {remaining} * (y + slope * (early_points - x))"
    stddev = f"{remaining} * sqrt(greatest(yy - y * y - slope * (xy - x * y), {MIN_VARIANCE}))"
    z_score = f"({TALK_POINTS - 0.5} - ({expected_total})) / ({stddev})"
    early_points_range = (
        f"sequence({EARLY_ANSWERS * LOWEST_ANSWER}L, {EARLY_ANSWERS * HIGHEST_ANSWER}L)"
    )
    return regressions.selectExpr(
        "*", f"explode({early_points_range}) AS early_points"
    ).selectExpr(
        "test_id",
        "early_points",
        f"""CASE WHEN early_points + {remaining} * {LOWEST_ANSWER} >= {TALK_POINTS} THEN 1
                 WHEN early_points + {remaining} * {HIGHEST_ANSWER} < {TALK_POINTS} THEN 0
                 ELSE 1 / (1 + exp({NORMAL_SLOPE} * {z_score})) END AS probability""",
        "baseline",
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Apply a fitted or saved model to the output of ``early_answers``, including incomplete attempts."""
    return lookup_join(features, model, ["test_id", "early_points"]).select(
        "log_id", "probability", "baseline", "needs_talk"
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared errors of the model and the baseline on completed attempts."""
    return predictions.selectExpr(
        "count(needs_talk) AS attempts",
        "avg(pow(probability - int(needs_talk), 2)) AS model_error",
        "avg(pow(baseline - int(needs_talk), 2)) AS baseline_error",
    )
