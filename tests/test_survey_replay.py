"""Tests that attempts retain their start-time question snapshot, within a run and across runs."""

import statistics
from collections import defaultdict
from datetime import timedelta

import pytest

from tallyhouse.operators.medians import compute_median_bounds
from tallyhouse.sources.store import Store
from tallyhouse.survey import jobs, queries, scoring, sql
from tests import rough
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.stops import Stopped, stop_before_commit
from tests.tables import create_dataframe, write_tables

NOW = rough.START_TIME
SURVEY_TABLES = {
    "lookups": [("departments", 1, "sales"), ("test_list", 1, "stress")],
    "survey_employees": [(1, "Ann", None, 1)],
    "test_logs": [(1, 1, 1, NOW)],
}


def make_form_entry(entry_id, kind, **fields):
    defaults = {
        "full_name": "Ann",
        "department": "sales",
        "test_name": "stress",
        "quest_text": "Why?",
    }
    return {"entry_id": entry_id, "entered_at": NOW, "kind": kind, **defaults, **fields}


def replay_forms_sequentially(tables):
    """Process form entries one at a time and return the expected start outcomes and question snapshots."""
    employees = {row[0]: row[1] for row in tables["survey_employees"]}
    tests = {row[1]: row[2] for row in tables["lookups"] if row[0] == "test_list"}
    questions_by_test = defaultdict(list)
    last_question_id = 0
    for last_question_id, test_id, *_ in sorted(tables["questions"]):
        questions_by_test[test_id] += [last_question_id] * (test_id is not None)
    snapshots = {row[0]: list(questions_by_test[row[2]]) for row in tables["test_logs"]}
    outcomes = {}

    def find_id(names_by_id, name):
        return min(
            (
                key
                for key, value in names_by_id.items()
                if value == name and name is not None
            ),
            default=None,
        )

    for entry_id, entry in sorted(
        {entry["entry_id"]: entry for entry in tables["form_entries"]}.items()
    ):
        kind = entry["kind"]
        test_id = find_id(tests, entry.get("test_name"))
        if kind == "new_employee" and entry.get("department") is not None:
            employees[max(employees) + 1] = entry.get("full_name")
        elif kind == "new_test" and entry.get("test_name") and test_id is None:
            tests[max(tests) + 1] = entry["test_name"]
        elif kind == "new_question" and entry.get("quest_text") and test_id is not None:
            questions_by_test[test_id].append(last_question_id := last_question_id + 1)
        elif (
            kind == "start_test" and find_id(employees, entry.get("full_name")) is None
        ):
            outcomes[entry_id] = "unknown_employee"
        elif kind == "start_test" and not questions_by_test[test_id]:
            outcomes[entry_id] = "unknown_test" if test_id is None else "no_questions"
        elif kind == "start_test":
            outcomes[entry_id], snapshots[max(snapshots) + 1] = "opened", list(
                questions_by_test[test_id]
            )
    return outcomes, [
        (log_id, *item)
        for log_id, snapshot in snapshots.items()
        for item in enumerate(snapshot, 1)
    ]


def test_incremental_runs_match_sequential_replay(spark, tmp_path, out_dir):
    tables = rough.tables(seed=3)
    outcomes, snapshot_rows = replay_forms_sequentially(tables)
    forms = sorted(tables.pop("form_entries"), key=lambda entry: entry["entry_id"])
    answers = [
        (log_id, seq, 1 + (log_id + seq) % 5, NOW)
        for log_id, seq, _ in snapshot_rows
        if log_id % 7 or seq > 1
    ]
    del tables["answers"]
    data_dir = write_tables(
        tmp_path / "in", **tables, form_entries=forms[:300], answers=answers[::2]
    )
    jobs.survey_replay(spark, data_dir, out_dir)
    write_tables(data_dir, form_entries=forms[250:], answers=answers[1::2])
    with stop_before_commit(1), pytest.raises(Stopped):
        jobs.survey_replay(spark, data_dir, out_dir)
    for _ in range(2):
        attempts_df = jobs.survey_replay(spark, data_dir, out_dir)
    assert_matches_sql(attempts_df, sql.REPLAYED_ATTEMPTS, data_dir)

    store = Store(spark, data_dir, out_dir)
    assert (
        store.version == 2
        and store.read("late_forms").isEmpty()
        and len(set(outcomes.values())) == 4
    )
    assert_same_rows(
        store.read("start_requests").select("entry_id", "outcome"), outcomes.items()
    )
    assert_same_rows(
        queries.kept_questions(spark, out_dir).select("log_id", "seq", "id_quest"),
        snapshot_rows,
    )
    assert_same_rows(
        store.read("mental_scores").select("log_id"),
        {(row[0],) for row in snapshot_rows if row[0] % 7},
    )


def test_start_request_uses_only_earlier_form_entries(spark, tmp_path, out_dir):
    fields = {"full_name": "Bo", "test_name": "sleep"}
    kinds = ["new_employee", "new_test", "new_question", "new_question"]
    forms = [
        make_form_entry(20 * step + 10, kind, **fields)
        for step, kind in enumerate(kinds)
    ]
    forms += [make_form_entry(20 * step, "start_test", **fields) for step in range(5)]
    data_dir = write_tables(tmp_path / "in", form_entries=forms)
    first, second = (1, 1, 1, 60, 1), (2, 1, 1, 80, 2)
    assert_same_rows(
        jobs.survey_replay(spark, data_dir, out_dir),
        [(*first, 1, 0, None), (*second, 0, 0, None)],
    )

    answers = [(log_id, seq, seq + 1, NOW) for log_id in (1, 2) for seq in (1, 2, 3)]
    write_tables(
        data_dir,
        form_entries=[make_form_entry(75, "new_question", **fields)],
        answers=answers,
    )
    assert_same_rows(
        jobs.survey_replay(spark, data_dir, out_dir),
        [(*first, 2, 1, 2), (*second, 1, 2, 5)],
    )
    store = Store(spark, out_dir)
    rejected_df = (
        store.read("start_requests")
        .filter("id_log IS NULL")
        .select("entry_id", "outcome")
    )
    assert_same_rows(
        rejected_df,
        [(0, "unknown_employee"), (20, "unknown_test"), (40, "no_questions")],
    )
    assert to_tuples(store.read("late_forms")) == [(75, 80)]


def test_adding_a_question_does_not_block_scoring(spark, tmp_path, out_dir):
    initial_tables = {
        "questions": [(1, 1), (2, 1)],
        "answers": [(1, 1, 3, NOW)],
        "form_entries": [make_form_entry(1, "new_question")],
    }
    data_dir = write_tables(tmp_path / "in", **SURVEY_TABLES, **initial_tables)
    assert jobs.attempt_to_analysis(spark, data_dir, out_dir).first().scored == 0
    write_tables(
        data_dir,
        answers=[(1, 2, 4, NOW), (2, 1, 2, NOW), (2, 2, 5, NOW)],
        test_logs=[(2, 1, 1, NOW)],
    )
    summary_df = jobs.attempt_to_analysis(spark, data_dir, out_dir)
    assert_matches_sql(summary_df, sql.DEPARTMENT_TEST_SUMMARY, data_dir)
    assert to_tuples(summary_df.select("question_count", "scored", "avg_score")) == [
        (3, 2, 7.0)
    ]


def test_same_size_question_file_correction_triggers_scoring(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in",
        **SURVEY_TABLES,
        questions=[(1, 9)],
        answers=[(1, 1, 3, NOW)],
        form_entries=[],
    )
    assert jobs.attempt_to_analysis(spark, data_dir, out_dir).first().scored == 0
    write_tables(tmp_path / "corrected", questions=[(1, 1)])
    original_file, corrected_file = (
        next(tmp_path.glob(f"{folder}/questions.parquet/*"))
        for folder in ("in", "corrected")
    )
    assert original_file.stat().st_size == original_file.write_bytes(
        corrected_file.read_bytes()
    )
    assert jobs.attempt_to_analysis(spark, data_dir, out_dir).first().scored == 1


def test_rerun_scores_only_updated_and_new_attempts(
    spark, tmp_path, out_dir, as_if_large, monkeypatch
):
    tables = SURVEY_TABLES | {
        "test_logs": [(key, 1, 1, NOW) for key in range(500)],
        "questions": [(1, 1), (2, 1)],
    }
    answers = [(key, 1, 1, NOW) for key in range(501)] + [(500, 2, 1, NOW)]
    data_dir = write_tables(
        tmp_path / "in",
        **tables,
        answers=answers,
        form_entries=[make_form_entry(1, "start_test")],
    )
    assert jobs.survey_scoring_run(spark, data_dir, out_dir).isEmpty()
    jobs.attempt_open(spark, data_dir, out_dir)
    write_tables(data_dir, answers=[(499, 2, 5, NOW)], questions=[(3, 1)])
    input_counts, score_fn = [], scoring.kept_scores
    monkeypatch.setattr(
        scoring,
        "kept_scores",
        lambda answers_df, snapshots_df: input_counts.append(answers_df.count())
        or score_fn(answers_df, snapshots_df),
    )
    scores_df = jobs.survey_scoring_run(spark, data_dir, out_dir)
    assert_same_rows(scores_df.select("log_id", "total_points"), [(499, 6), (500, 2)])
    assert input_counts == [4]


def test_streaks_follow_question_order_and_pace_limit_is_exact(spark, tmp_path):
    attempts = {
        1: ("33333", 0.3),
        2: ("12221", 0.299999),
        3: ("11211", 2),
        4: ("12345", 4),
        5: ("55555", 9),
    }
    attempts |= {6: ("12121", 9), 7: ("4444", 0)}
    answers = [
        (log_id, seq, int(value), NOW + timedelta(seconds=seconds if seq == 2 else 0))
        for log_id, (values, seconds) in attempts.items()
        for seq, value in enumerate(values, 1)
    ]
    logs = [(log_id, None, 1, NOW) for log_id in attempts]
    data_dir = write_tables(
        tmp_path,
        answers=answers,
        test_logs=logs,
        questions=[(key, 1) for key in range(5)],
    )
    results = (
        queries.careless_attempts(spark, data_dir, pace_limit=0.1)
        .orderBy("log_id")
        .collect()
    )
    assert [row.longest_run for row in results] == [5, 3, 2, 1, 5, 1]
    assert [row.log_id for row in results if row.one_button] == [1, 5]
    assert [(row.log_id, row.median_seconds) for row in results if row.rushed] == [
        (2, 3.0)
    ]
    assert queries.careless_attempts(spark, data_dir, min_questions=6).isEmpty()


def test_median_bounds_for_groups_spanning_partitions(spark, as_if_large):
    groups = {
        1: [n * n % 1009 for n in range(900)],
        2: [7] * 300 + [9] * 300,
        3: [4],
        4: [5, -1, 5],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(None, 1)]
    expected = [
        (key, statistics.median_low(values), statistics.median_high(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_median_bounds(
            create_dataframe(spark, "key bigint, value bigint", rows), ["key"], "value"
        ),
        expected,
    )
