"""Question-level analysis of tests: question lists, drop-off and reliability.

Every window and array covers one test's questions or one attempt's counted answers, so it is bounded by the test length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.survey.scoring import counted_answers, numbered_questions


def attempt_questions(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Return one row per attempt and question, with the question's position in the test as ``seq``."""
    question_lists = questions.groupBy("test_id").agg(
        F.expr("sort_array(collect_list(struct(id_quest, quest_text))) AS paper")
    )
    return (
        lookup_join(attempts, question_lists, "test_id")
        .selectExpr("id_log", "test_id", "posexplode(paper)")
        .selectExpr("id_log AS log_id", "test_id", "pos + 1 AS seq", "col.*")
    )


def question_dropoff(
    answers: DataFrame, attempts: DataFrame, questions: DataFrame
) -> DataFrame:
    """Count the attempts that ``reached`` each question (answered all preceding ones) and that ``stopped`` there."""
    consecutive_counts = (
        counted_answers(answers, attempts, questions)
        .groupBy(F.expr("log_id AS id_log"))
        .agg(
            F.expr(
                "size(filter(sort_array(collect_list(seq)), (place, index) -> place = index + 1)) AS answered"
            )
        )
    )
    # A finished attempt stops one position past its test's last question.
    stop_counts = (
        attempts.filter("test_id IS NOT NULL")
        .join(consecutive_counts, "id_log", "left")
        .groupBy("test_id", F.expr("coalesce(answered, 0) + 1 AS seq"))
        .count()
    )
    reverse_window = "PARTITION BY test_id ORDER BY seq DESC ROWS UNBOUNDED PRECEDING"
    return (
        numbered_questions(questions)
        .join(stop_counts, ["test_id", "seq"], "full")
        .selectExpr(
            "id_quest",
            "test_id",
            "seq",
            f"coalesce(sum(count) OVER ({reverse_window}), 0) AS reached",
            "coalesce(count, 0) AS stopped",
        )
        .filter("id_quest IS NOT NULL")
    )


def question_reliability(
    answers: DataFrame, attempts: DataFrame, questions: DataFrame
) -> DataFrame:
    """Compute each question's mean and item-rest correlation, and its test's Cronbach's alpha, over scored attempts.

    Alpha is near 1 when a test's questions measure the same construct; a low ``rest_correlation`` indicates a poorly
    fitting question. Variances use exact integer sums, so zero variance is detected reliably and yields null.
    """
    scored_answers = (
        counted_answers(answers, attempts, questions)
        .selectExpr(
            "*",
            "sum(answer_value) OVER (PARTITION BY log_id) - answer_value AS rest",
            "count(*) OVER (PARTITION BY log_id) AS answered",
        )
        .filter("answered = question_count")
    )

    def scaled_covariance_sql(left: str, right: str) -> str:
        """Build a SQL expression for the population covariance multiplied by the squared attempt count."""
        count = "cast(count(*) AS decimal(19,0))"
        left_sum = f"cast(sum({left}) AS decimal(19,0))"
        return f"{count} * sum({left} * {right}) - {left_sum} * sum({right})"

    moments = scored_answers.groupBy("test_id", "seq", "question_count").agg(
        F.expr("count(*) AS attempts"),
        F.expr("sum(answer_value) / count(*) AS mean_value"),
        F.expr(f"{scaled_covariance_sql('answer_value', 'answer_value')} AS own"),
        F.expr(f"{scaled_covariance_sql('answer_value', 'rest')} AS shared"),
        F.expr(f"{scaled_covariance_sql('rest', 'rest')} AS others"),
    )
    variance_ratio = "try_divide(double(sum(own) OVER (PARTITION BY test_id)), double(own + 2 * shared + others))"
    return moments.selectExpr(
        "test_id",
        "seq",
        "attempts",
        "mean_value",
        "try_divide(double(shared), sqrt(double(own) * double(others))) AS rest_correlation",
        f"try_divide(question_count, question_count - 1) * (1 - {variance_ratio}) AS test_alpha",
    )
