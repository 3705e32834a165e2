"""Ingests new employees, tests, questions and attempts.

Names are matched exactly, and new surrogate keys continue from the highest existing key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import truncate_to_seconds
from tallyhouse.operators.joins import lookup_min_key, lookup_join
from tallyhouse.operators.keys import assign_keys, get_or_create
from tallyhouse.operators.ordering import number_rows_within_groups
from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.survey.scoring import question_counts, question_ranges


class ImportResult(NamedTuple):
    """The accepted rows with their keys, and the rejected rows with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def import_roster(
    roster: DataFrame,
    departments: DataFrame,
    employees: DataFrame,
    order_by: Sequence[str],
) -> tuple[ImportResult, DataFrame]:
    """Assign an ``id_emp`` and a ``dept_id`` to each row of a flat roster, ordered by ``order_by``.

    Return the import result and the new departments. Only rows with a null ``department`` are rejected. Employees are
    not deduplicated, since different people can share a name.
    """
    valid_rows = roster.filter("department IS NOT NULL")
    dept_keys, new_employees = run_concurrently(
        roster.sparkSession,
        lambda: get_or_create(
            departments, valid_rows, "department", f"struct({', '.join(order_by)})"
        ),
        lambda: assign_keys(valid_rows, "id_emp", order_by, after=employees),
    )
    dept_lookup = dept_keys.selectExpr(
        "title AS department", "id AS dept_id", "created AS new_department"
    )
    rejected = roster.filter("department IS NULL").selectExpr(
        "*", "'no_department' AS reason"
    )
    return ImportResult(
        lookup_join(new_employees, dept_lookup, "department"), rejected
    ), dept_keys.filter("created")


def create_tests(forms: DataFrame, tests: DataFrame) -> DataFrame:
    """Resolve each form's ``test_name`` to an ``id_test``.

    The ``outcome`` is 'created' for the first form with a new name, 'refused' for a null or empty name, and
    otherwise 'existing'.
    """
    keys = get_or_create(
        tests, forms.filter("test_name != ''"), "test_name", "entry_id"
    )
    resolved = lookup_join(
        forms,
        keys.withColumnRenamed("title", "test_name"),
        "test_name",
        "left",
        bounded_by=forms,
    )
    return resolved.selectExpr(
        "entry_id",
        "test_name",
        "id AS id_test",
        """CASE WHEN id IS NULL THEN 'refused'
                WHEN created AND first_request = entry_id THEN 'created'
                ELSE 'existing' END AS outcome""",
    )


def import_questions(
    forms: DataFrame, tests: DataFrame, test_entries: DataFrame, questions: DataFrame
) -> ImportResult:
    """Append each form's ``quest_text`` to the referenced test, assigning an ``id_quest`` and a position ``seq``.

    The test must exist in ``tests``, or have been created by an earlier form in ``test_entries`` from ``create_tests``.
    """
    existing_tests = tests.groupBy("title").agg(F.expr("min(id) AS test_id"))
    test_lookup = existing_tests.selectExpr(
        "title AS test_name", "test_id", "bigint(NULL) AS created_by"
    ).union(
        test_entries.filter("outcome = 'created'").select(
            "test_name", "id_test", "entry_id"
        )
    )
    validated = lookup_join(forms, test_lookup, "test_name", "left").selectExpr(
        "*",
        """CASE WHEN test_id IS NULL OR created_by > entry_id THEN 'unknown_test'
                WHEN coalesce(quest_text, '') = '' THEN 'empty_text' END AS reason""",
    )
    keyed = assign_keys(
        validated, "id_quest", ["entry_id"], after=questions, where="reason IS NULL"
    )
    ranked = number_rows_within_groups(
        keyed.filter("reason IS NULL"),
        "place",
        ["test_id"],
        ["id_quest"],
        keys_from=keyed,
    )
    accepted = lookup_join(
        ranked, question_counts(questions), "test_id", "left"
    ).selectExpr(
        "id_quest",
        "entry_id",
        "test_id",
        "coalesce(question_count, 0) + place AS seq",
        "quest_text",
    )
    return ImportResult(accepted, keyed.filter("reason IS NOT NULL"))


def open_attempts(
    forms: DataFrame,
    employees: DataFrame,
    tests: DataFrame,
    questions: DataFrame,
    attempts: DataFrame,
) -> DataFrame:
    """Resolve requests to start a test by ``full_name`` and ``test_name``; duplicate names resolve to the lowest id.

    Retakes are allowed. See ``validate_requests`` for the output.
    """
    resolved = lookup_min_key(
        forms,
        employees,
        on="full_name",
        column="full_name",
        key="id_emp",
        into="emp_id",
    )
    resolved = lookup_min_key(
        resolved, tests, on="test_name", column="title", key="id", into="test_id"
    )
    return validate_requests(
        lookup_join(resolved, question_ranges(questions), "test_id", "left"), attempts
    )


def validate_requests(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Assign an ``outcome`` to requests whose employee, test and questions have been looked up.

    Requests marked 'opened' get a start time and a new ``id_log``, continuing from the highest id in ``attempts``.
    """
    validated = requests.selectExpr(
        *(
            "entry_id",
            "emp_id",
            "test_id",
            "entered_at",
            "question_count",
            "last_question",
        ),
        """CASE WHEN emp_id IS NULL THEN 'unknown_employee'
                WHEN test_id IS NULL THEN 'unknown_test'
                WHEN question_count IS NULL THEN 'no_questions'
                ELSE 'opened' END AS outcome""",
    )
    keyed = assign_keys(
        validated, "id_log", ["entry_id"], after=attempts, where="outcome = 'opened'"
    )
    return keyed.selectExpr(
        "* EXCEPT (entered_at)",
        f"if(outcome = 'opened', {truncate_to_seconds('entered_at')}, NULL) AS date_passed",
    )
