"""Compute questionnaire scores from raw answer events.

An answer is valid if its attempt is logged, its value is in range, and its ``seq`` matches a question position in the
test. Valid answers are deduplicated per question by earliest timestamp, with ties broken by lowest value. An attempt
is scored once every question is answered, and its score is the sum of the answer values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import LabelScale
from tallyhouse.functions.times import from_micros, to_micros
from tallyhouse.operators.joins import lookup_join

LOWEST_ANSWER = 1
HIGHEST_ANSWER = 5
RISK_POINTS = 16
TALK_POINTS = 31
RISK = LabelScale(
    (f">= {TALK_POINTS}", f">= {RISK_POINTS}"), ("needs_talk", "at_risk", "normal")
)
# Default advice bands for a new questionnaire: (id_rec, min_score, max_score, advice_text).
DEFAULT_BANDS = (
    (1, 0, 15, "all_fine"),
    (2, 16, 30, "rest_advised"),
    (3, 31, 100, "high_stress"),
)

_BLOCK_SIZE = 16
_VALUE_BITS = HIGHEST_ANSWER.bit_length()


def question_counts(questions: DataFrame) -> DataFrame:
    """Return ``question_count`` per test id, counting every row regardless of its text."""
    return (
        questions.groupBy("test_id")
        .agg(F.expr("count(*) AS question_count"))
        .filter("test_id IS NOT NULL")
    )


def question_ranges(questions: DataFrame) -> DataFrame:
    """Return each test's ``question_count`` and ``last_question`` id, the snapshot a new attempt would store."""
    aggregates = F.expr("count(*) AS question_count"), F.expr(
        "max(id_quest) AS last_question"
    )
    return questions.filter("test_id IS NOT NULL").groupBy("test_id").agg(*aggregates)


def numbered_questions(questions: DataFrame) -> DataFrame:
    """Add each question's position within its test as ``seq``, dropping questions with a null test id."""
    return questions.filter("test_id IS NOT NULL").selectExpr(
        "*", "row_number() OVER (PARTITION BY test_id ORDER BY id_quest) AS seq"
    )


def earliest_answers(answers: DataFrame) -> DataFrame:
    """Return the earliest in-range answer for each attempt id and question position."""
    return _unpack_answers(_pack_answers(answers))


def counted_answers(
    answers: DataFrame, attempts: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return the earliest valid answer per attempt and question, with the attempt's columns and ``question_count``."""
    test_lengths = question_counts(questions)
    # Cap seq at the longest test to bound the join input per attempt, however many answer events it has.
    answers = answers.filter(
        F.col("seq") <= test_lengths.selectExpr("max(question_count)").scalar()
    )
    attempt_blocks = _pack_answers(answers).join(
        attempts.withColumnRenamed("id_log", "log_id"), "log_id"
    )
    enriched_blocks = lookup_join(
        attempt_blocks, test_lengths, "test_id", keys_from=attempts, row_id="log_id"
    )
    return _unpack_answers(enriched_blocks).filter("seq <= question_count")


def _pack_answers(answers: DataFrame) -> DataFrame:
    """Pack answers into one row per attempt id and block of positions, keeping the earliest answer in each slot.

    Each answer is encoded as an integer with the timestamp in the high bits and the value in the low bits, so ``min``
    deduplicates them. An attempt's answers are clustered in the input, so partial aggregation reduces them to a row or
    two before the shuffle.
    """
    slot_exprs = ", ".join(
        f"min(if(slot = {slot}, answer, NULL))" for slot in range(_BLOCK_SIZE)
    )
    return (
        answers.filter(
            f"answer_value BETWEEN {LOWEST_ANSWER} AND {HIGHEST_ANSWER} AND seq >= 1"
        )
        .selectExpr(
            "log_id",
            f"seq % {_BLOCK_SIZE} AS slot",
            f"seq - seq % {_BLOCK_SIZE} AS first_seq",
            f"shiftleft({to_micros('ts')}, {_VALUE_BITS}) + answer_value AS answer",
        )
        .groupBy("log_id", "first_seq")
        .agg(F.expr(f"array({slot_exprs}) AS slots"))
    )


def _unpack_answers(blocks: DataFrame) -> DataFrame:
    return (
        blocks.selectExpr("*", "posexplode(slots) AS (slot, answer)")
        .filter("answer IS NOT NULL")
        .selectExpr(
            "* EXCEPT (first_seq, slots, slot, answer)",
            "first_seq + slot AS seq",
            f"int(pmod(answer, {1 << _VALUE_BITS})) AS answer_value",
            f"{from_micros(f'shiftright(answer, {_VALUE_BITS})')} AS ts",
        )
    )


def attempt_scores(
    answers: DataFrame, attempts: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return ``total_points``, ``status`` and the last counted answer's timestamp for each finished attempt."""
    return scored_attempts(answers, attempts, questions).select(
        "log_id", "total_points", "status", "finished_at"
    )


def scored_attempts(
    answers: DataFrame, attempts: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return ``attempt_scores`` with the attempt columns included, so reports can avoid a second join."""
    attempt_cols = [name for name in attempts.columns if name != "id_log"]
    return _score_finished_attempts(
        _tally_answers(counted_answers(answers, attempts, questions), *attempt_cols),
        *attempt_cols,
    )


def tally_snapshot_answers(answers: DataFrame, kept: DataFrame) -> DataFrame:
    """Aggregate the answers of each started attempt, using the ``question_count`` from its snapshot in ``kept``."""
    answers = answers.filter(
        F.col("seq") <= kept.selectExpr("max(question_count)").scalar()
    )
    blocks = _pack_answers(answers).join(
        kept.select("log_id", "question_count"), "log_id"
    )
    return _tally_answers(_unpack_answers(blocks).filter("seq <= question_count"))


def kept_scores(answers: DataFrame, kept: DataFrame) -> DataFrame:
    """Compute ``attempt_scores`` against the question snapshots in ``kept``, ignoring later changes to the tests."""
    return _score_finished_attempts(tally_snapshot_answers(answers, kept))


def _tally_answers(valid_answers: DataFrame, *attempt_cols: str) -> DataFrame:
    return valid_answers.groupBy("log_id", "question_count").agg(
        F.expr("count(*) AS answered"),
        F.expr("sum(answer_value) AS total_points"),
        F.expr("max(ts) AS finished_at"),
        *(F.first(name).alias(name) for name in attempt_cols),
    )


def _score_finished_attempts(
    attempt_totals: DataFrame, *attempt_cols: str
) -> DataFrame:
    scores = attempt_totals.filter("answered = question_count")
    return scores.selectExpr(
        "log_id", "total_points", "'Done' AS status", "finished_at", *attempt_cols
    )


def attempt_progress(
    answers: DataFrame, attempts: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return each counted answer with the running score after it and the progress bar percentage before it.

    The progress bar truncates a double, so question 30 of 50 shows 57 rather than 58.
    """
    return counted_answers(answers, attempts, questions).selectExpr(
        "log_id",
        "seq",
        "answer_value",
        "sum(answer_value) OVER (PARTITION BY log_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_score",
        "int((seq - 1) / question_count * 100) AS progress_pct",
    )


def default_bands(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_BANDS`` as a DataFrame."""
    values_sql = ", ".join(map(repr, DEFAULT_BANDS))
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS bands(id_rec, min_score, max_score, advice_text)"
    )


def with_advice(
    scores: DataFrame, bands: DataFrame, questions: DataFrame | None = None
) -> DataFrame:
    """Add ``advice_text`` from the first band whose inclusive range contains the score, or null if none matches.

    Bands are exploded to one row per possible score, which turns a range join into an equi-join. The maximum score is
    derived from ``questions`` if given, and otherwise from a scan of ``scores``.
    """
    if questions is None:
        max_points = scores.selectExpr("coalesce(max(total_points), 0)")
    else:
        max_points = question_counts(questions).selectExpr(
            f"coalesce(max(question_count), 0) * {HIGHEST_ANSWER}"
        )
    advice_lookup = (
        bands.withColumn("highest", F.least("max_score", max_points.scalar()))
        .filter("min_score <= max_score AND greatest(min_score, 0) <= highest")
        .selectExpr(
            "id_rec",
            "advice_text",
            "explode(sequence(greatest(min_score, 0L), highest)) AS total_points",
        )
        .groupBy("total_points")
        .agg(F.expr("min_by(advice_text, id_rec) AS advice_text"))
    )
    return lookup_join(scores, advice_lookup, "total_points", "left").selectExpr(
        *scores.columns, "advice_text"
    )


def risk_scale(
    risk_points: int = RISK_POINTS,
    talk_points: int = TALK_POINTS,
    labels: str | None = None,
) -> LabelScale:
    """Build a ``RISK`` scale with custom thresholds and three optional comma-separated ``labels``, highest first."""
    if risk_points > talk_points:
        raise ValueError(
            "The points that put someone at risk cannot exceed those that call for a talk."
        )
    return LabelScale(
        (f">= {int(talk_points)}", f">= {int(risk_points)}"), RISK.labels
    ).with_labels(labels)


def with_risk(scores: DataFrame, scale: LabelScale = RISK) -> DataFrame:
    """Add a ``risk`` label based on ``total_points``, independent of the advice bands."""
    return scores.withColumn("risk", scale.label("total_points"))
