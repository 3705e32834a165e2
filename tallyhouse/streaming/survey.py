"""Survey streaming jobs. Each returns a snapshot of its output table when the stream terminates."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import near_keys, with_title
from tallyhouse.plans.staging import stage
from tallyhouse.sources.store import Changes, Store
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    StreamRunner,
    add_to_totals,
    read_existing_rows,
)
from tallyhouse.survey.results import STRESS_BANDS, employee_scores
from tallyhouse.survey.scoring import TALK_POINTS, attempt_scores, earliest_answers
from tallyhouse.survey.tables import (
    ANSWERS,
    ATTEMPTS,
    DEPARTMENTS,
    EMPLOYEES,
    QUESTIONS,
)

LIVE_ANSWERS = replace(ANSWERS, name="live_answers")
LIVE_SCORES = Table("live_scores", "log_id bigint, total_points bigint, status string")
WEEKLY_ANSWERS = replace(ANSWERS, name="weekly_stress_answers")
WEEKLY_ATTEMPTS = Table(
    "weekly_stress_attempts",
    "log_id bigint, dept_id bigint, week_start date, total_points bigint, talk_points int",
)
WEEKLY_STRESS = Table(
    "weekly_stress",
    """dept_id bigint, week_start date, attempts bigint, needing_talk bigint, points bigint, avg_score double,
    band string""",
    key_size=2,
)


def attempt_scores_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each attempt in the micro-batch that completes it, and rescore it if an earlier answer arrives late."""
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner(store, every, files_per_batch)
    runner.run("attempt_scores", runner.read(ANSWERS), partial(_update_scores, store))
    return store.read(LIVE_SCORES, missing_ok=True)


def _update_scores(store: Store, batch: DataFrame) -> dict[str, Changes]:
    new_answers, _, scores = _score_affected_attempts(store, batch, LIVE_ANSWERS)
    return {"upsert": {LIVE_SCORES: scores}, "append": {LIVE_ANSWERS: new_answers}}


def department_stress_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    talk_points: int = TALK_POINTS,
) -> DataFrame:
    """Maintain the attempt count, follow-up talk count and mean score per department and week as answers arrive.

    Each attempt is evaluated against the ``talk_points`` threshold of the run that last scored it.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner(store, every, files_per_batch)
    runner.run(
        "department_stress",
        runner.read(ANSWERS),
        partial(_update_weeks, store, int(talk_points)),
    )
    return store.read(WEEKLY_STRESS, missing_ok=True).drop("points")


def _update_weeks(
    store: Store, talk_points: int, batch: DataFrame
) -> dict[str, Changes]:
    """Update weekly totals, retracting each rescored attempt's previous contribution to avoid a full recompute."""
    new_answers, attempts, scores = _score_affected_attempts(
        store, batch, WEEKLY_ANSWERS
    )
    enriched_scores = employee_scores(scores, attempts, store.read(EMPLOYEES))
    scored = stage(
        with_title(
            enriched_scores, store.read(DEPARTMENTS), "dept_id", "department"
        ).selectExpr(
            "log_id",
            "dept_id",
            "trunc(date(date_passed), 'week') AS week_start",
            "total_points",
            f"{talk_points} AS talk_points",
        )
    )
    signed_attempts = scored.selectExpr("*", "1 AS attempts").union(
        read_existing_rows(store, WEEKLY_ATTEMPTS, scored, "log_id").selectExpr(
            "*", "-1"
        )
    )
    deltas = signed_attempts.selectExpr(
        *WEEKLY_STRESS.key,
        "attempts",
        f"if(total_points >= coalesce(talk_points, {TALK_POINTS}), attempts, 0) AS needing_talk",
        "attempts * total_points AS points",
    )
    weekly_totals = (
        add_to_totals(store, WEEKLY_STRESS, deltas)
        .selectExpr(
            "*",
            "try_divide(points, attempts) AS avg_score",
            "attempts = 0 AS withdrawn",
        )
        .withColumn("band", STRESS_BANDS.label("avg_score"))
    )
    return {
        "upsert": {WEEKLY_ATTEMPTS: scored, WEEKLY_STRESS: weekly_totals},
        "append": {WEEKLY_ANSWERS: new_answers},
    }


def _score_affected_attempts(
    store: Store, batch: DataFrame, history: Table
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the batch's deduplicated answers, the attempts in their key ranges, and the affected attempts' scores."""
    new_answers = stage(earliest_answers(batch), store.spark)
    answers = new_answers.unionByName(
        read_existing_rows(store, history, new_answers, "log_id")
    )
    attempts = near_keys(
        store.read(ATTEMPTS), new_answers.selectExpr("log_id AS id_log"), "id_log"
    )
    return (
        new_answers,
        attempts,
        attempt_scores(answers, attempts, store.read(QUESTIONS)),
    )
