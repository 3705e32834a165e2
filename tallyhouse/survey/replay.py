"""Point-in-time replay of forms, and snapshots of the questions each attempt started with.

Forms are append-only and new keys increase with the form's ``entry_id``, so there is no need to loop over the forms. Each
employee, test and question is tagged with the form that added it, and a start request sees only rows added before it.
A test's question count at each request is a running sum, which is split into chunks for heavily skewed tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import number_rows_within_groups, with_running_sums
from tallyhouse.survey.intake import validate_requests
from tallyhouse.survey.scoring import (
    tally_snapshot_answers,
    question_counts,
    question_ranges,
)


def build_timeline(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union existing and new rows, setting ``added_by`` to the ``entry_id`` for new rows and null for existing ones."""
    return existing_rows.selectExpr("*", "bigint(NULL) AS added_by").union(
        new_rows.select(*existing_rows.columns, "entry_id")
    )


def open_attempts_as_of(
    forms: DataFrame,
    employees: DataFrame,
    tests: DataFrame,
    questions: DataFrame,
    attempts: DataFrame,
) -> DataFrame:
    """Resolve each start request as of its ``entry_id`` against the three tables produced by ``build_timeline``.

    A duplicate name resolves to its lowest id. Returns the output of ``validate_requests``.
    """
    resolved = _lookup_as_of(
        forms, employees.selectExpr("*", "id_emp AS emp_id"), "full_name", "emp_id"
    )
    resolved = _lookup_as_of(
        resolved, tests.toDF("test_id", "test_name", "added_by"), "test_name", "test_id"
    )
    # A test's existing questions collapse into one event, whose null entry_id sorts before all forms.
    question_events = (
        questions.filter("test_id IS NOT NULL")
        .groupBy("test_id", F.col("added_by").alias("entry_id"))
        .agg(F.expr("count(*) AS gained"), F.expr("max(id_quest) AS last_question"))
    )
    events = resolved.drop("full_name", "test_name").unionByName(
        question_events, allowMissingColumns=True
    )
    running_counts = with_running_sums(
        events, ["test_id"], ["entry_id"], question_count="gained"
    )
    start_events = running_counts.filter("gained IS NULL").drop("last_question")
    test_versions = running_counts.filter("gained IS NOT NULL").select(
        "test_id", "question_count", "last_question"
    )
    requests = lookup_join(
        start_events,
        test_versions,
        ["test_id", "question_count"],
        "left",
        row_id="entry_id",
    )
    return validate_requests(
        requests.withColumn("question_count", F.expr("nullif(question_count, 0)")),
        attempts,
    )


def _lookup_as_of(
    forms: DataFrame, timeline: DataFrame, name_col: str, key: str
) -> DataFrame:
    """Look up each name's lowest key as of each form. The lowest key is added first, so earlier forms have no match."""
    first_keys = timeline.groupBy(name_col).agg(
        F.expr(f"min({key}) AS {key}"), F.expr(f"min_by(added_by, {key}) AS added_by")
    )
    joined = lookup_join(forms, first_keys, name_col, "left", row_id="entry_id")
    return joined.withColumn(key, F.expr(f"if(added_by > entry_id, NULL, {key})")).drop(
        "added_by"
    )


def snapshots_from_requests(requests: DataFrame) -> DataFrame:
    """Return the question snapshot of each attempt opened by ``requests``."""
    opened = requests.filter("outcome = 'opened'")
    return opened.selectExpr(
        "id_log AS log_id", "test_id", "question_count", "last_question"
    )


def snapshot_questions(
    attempts: DataFrame, requests: DataFrame, questions: DataFrame
) -> DataFrame:
    """Build a question snapshot per ``log_id`` from its start request, falling back to its test's ``questions``.

    Attempts whose test has no questions are omitted, so that no snapshot is taken before the questions arrive.
    """
    request_snapshots = snapshots_from_requests(requests)
    fallback_snapshots = lookup_join(
        attempts.join(request_snapshots, "log_id", "left_anti"),
        question_ranges(questions),
        "test_id",
    )
    return request_snapshots.join(attempts, "log_id", "left_semi").unionByName(
        fallback_snapshots
    )


def expand_question_snapshots(snapshots: DataFrame, questions: DataFrame) -> DataFrame:
    """Expand ``snapshots`` to one row per attempt and question, with the question's position as ``seq``."""
    numbered_questions = number_rows_within_groups(
        questions, "seq", ["test_id"], ["id_quest"], keys_from=questions
    )
    expanded = snapshots.join(numbered_questions, "test_id").filter(
        "id_quest <= last_question"
    )
    return expanded.select("log_id", "test_id", "seq", "id_quest", "quest_text")


def get_attempt_statuses(
    attempts: DataFrame,
    requests: DataFrame,
    snapshots: DataFrame,
    questions: DataFrame,
    scores: DataFrame,
    answers: DataFrame,
) -> DataFrame:
    """Return each attempt's status. Stored scores are final; progress of unscored attempts comes from ``answers``."""
    unscored_progress = tally_snapshot_answers(
        answers, snapshots.join(scores, "log_id", "left_anti")
    )
    statuses = attempts.selectExpr("id_log AS log_id", "emp_id", "test_id")
    for details in (
        requests.filter("outcome = 'opened'").selectExpr(
            "id_log AS log_id", "entry_id"
        ),
        snapshots.select("log_id", "question_count"),
        scores.select("log_id", "total_points"),
        unscored_progress.select("log_id", "answered"),
    ):
        statuses = statuses.join(details, "log_id", "left")
    current_counts = question_counts(questions).withColumnRenamed(
        "question_count", "by_now"
    )
    return lookup_join(
        statuses, current_counts, "test_id", "left", keys_from=attempts, row_id="log_id"
    ).selectExpr(
        *("log_id", "emp_id", "test_id", "entry_id"),
        "coalesce(question_count, 0) AS question_count",
        "greatest(coalesce(by_now, 0) - coalesce(question_count, 0), 0) AS added_later",
        "coalesce(if(total_points IS NULL, answered, question_count), 0) AS answered",
        "total_points",
    )
