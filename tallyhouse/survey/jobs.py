"""Survey jobs. Each job writes to ``out_dir`` and is idempotent.

A job that modifies tables commits its changes together with a journal of the input it has processed. A rerun, after an
interruption or with additional input, applies only what is missing from the journal. Assigned ids never change:
late-arriving forms are applied after those already processed and are recorded in ``late_forms``.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import LabelScale
from tallyhouse.functions.times import parse_date
from tallyhouse.operators.joins import lookup_join, near_keys
from tallyhouse.operators.keys import assign_keys
from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.plans.staging import checkpoint, stage
from tallyhouse.sources.arrivals import (
    LATE_FORMS,
    read_new_files,
    input_fingerprint,
    late_forms,
)
from tallyhouse.sources.store import Changes, Store
from tallyhouse.sources.tables import FORM_ENTRIES, Table, get_submitted_forms
from tallyhouse.sources.workbooks import QUARANTINE, decode, split_decoded, read_uploads
from tallyhouse.survey import early_warning, intake, replay, results, scoring
from tallyhouse.survey.queries import (
    read_advice_bands,
    read_survey_results,
    read_scores_and_tables,
)
from tallyhouse.survey.tables import (
    ADVICE_BANDS,
    ANSWERS,
    ATTEMPTS,
    DEPARTMENTS,
    EMPLOYEES,
    IMPORTED_EMPLOYEES,
    IMPORTED_QUESTIONS,
    KEPT_QUESTIONS,
    QUESTION_SHEET,
    QUESTIONS,
    READ_ANSWER_FILES,
    REJECTED_EMPLOYEES,
    REJECTED_QUESTIONS,
    REJECTED_ROSTER_ROWS,
    ROSTER_SHEET,
    SCORES,
    START_REQUESTS,
    TEST_ENTRIES,
    TESTS,
    WARNING_MODEL,
    WORKBOOK_KIND,
)

log = logging.getLogger(__name__)

# Title of the initial test created during bootstrap ("general psychological test").
FIRST_TEST_TITLE = "Общий психологический тест"

_INPUTS = (FORM_ENTRIES, DEPARTMENTS, EMPLOYEES, TESTS, QUESTIONS, ATTEMPTS, ANSWERS)
_START_FIELDS = ("entered_at", "full_name", "test_name")
_FORM_JOURNALS = (
    *(IMPORTED_EMPLOYEES, REJECTED_EMPLOYEES),
    *(TEST_ENTRIES, IMPORTED_QUESTIONS, REJECTED_QUESTIONS),
    START_REQUESTS,
)


def survey_bootstrap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the seven survey tables from roster workbooks, unless the store is already bootstrapped.

    The setup is one atomic commit, so an interrupted run leaves no partial state and can be retried. Passwords are
    never read. Returns the departments, employees, tests and questions in a single DataFrame.
    """
    store = Store(spark, data_dir, out_dir)
    # Only this job writes the rejected roster rows, so that table serves as the completion marker.
    if not store.has_written(REJECTED_ROSTER_ROWS):
        _set_up(store)
    table_listings = [
        store.read(EMPLOYEES).selectExpr(
            "'employees'", "id_emp", "full_name", "job_position", "dept_id"
        ),
        store.read(DEPARTMENTS).selectExpr(
            "'departments'", "id", "title", "NULL", "NULL"
        ),
        store.read(TESTS).selectExpr("'test_list'", "id", "title", "NULL", "NULL"),
        store.read(QUESTIONS).selectExpr(
            "'questions'", "id_quest", "quest_text", "NULL", "test_id"
        ),
    ]
    return reduce(DataFrame.union, table_listings).toDF(
        "table_name", "id", "title", "job_position", "parent_id"
    )


def _set_up(store: Store) -> None:
    spark = store.spark
    target_tables = (DEPARTMENTS, EMPLOYEES, TESTS, QUESTIONS, ATTEMPTS, SCORES)
    if existing_tables := [
        table.name for table in target_tables if store.has_written(table)
    ]:
        raise RuntimeError(
            f"A setup starts from empty tables, but other jobs have written {', '.join(existing_tables)}."
        )

    decoded = decode(
        read_uploads(store, WORKBOOK_KIND),
        {WORKBOOK_KIND: [ROSTER_SHEET, QUESTION_SHEET]},
    )
    rows, quarantined = split_decoded(stage(decoded))
    roster = rows.filter(f"sheet = '{ROSTER_SHEET.name}'").selectExpr(
        "file_id",
        "row_no",
        # Fall back to the job position only if the file has no name column, not if the name cell is empty.
        "if(missing_columns = 'full_name', get(cells, 1), get(cells, 0)) AS full_name",
        "get(cells, 1) AS job_position",
        "get(cells, 2) AS department",
    )
    questions = rows.filter(
        f"sheet = '{QUESTION_SHEET.name}' AND get(cells, 0) IS NOT NULL"
    ).selectExpr("file_id", "row_no", "1 AS test_id", "get(cells, 0) AS quest_text")
    order_by = ["file_id", "row_no"]
    employees, departments = intake.import_roster(
        roster, DEPARTMENTS.empty(spark), EMPLOYEES.empty(spark), order_by
    )
    store.commit(
        replace={
            DEPARTMENTS: departments,
            EMPLOYEES: employees.accepted,
            TESTS: spark.sql(
                "SELECT 1 AS id, :title AS title", {"title": FIRST_TEST_TITLE}
            ),
            QUESTIONS: assign_keys(questions, "id_quest", order_by),
            ATTEMPTS: ATTEMPTS.empty(spark),
            ADVICE_BANDS: scoring.default_bands(spark),
            SCORES: SCORES.empty(spark),
            REJECTED_ROSTER_ROWS: employees.rejected,
        },
        append={QUARANTINE: quarantined},
    )


def roster_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the employees from 'new_employee' forms to the roster, creating any new departments.

    Forms without a department are stored separately with a rejection reason. Returns all employees imported so far.
    """
    store = Store(spark, data_dir, out_dir)
    store.commit(append=_roster_changes(store))
    return store.read(IMPORTED_EMPLOYEES)


def dimension_get_or_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a test for each new name in the 'new_test' forms. Returns every such form with its test id."""
    store = Store(spark, data_dir, out_dir)
    changes = _test_changes(store)
    store.commit(
        append={**changes, **late_forms(store, changes[TEST_ENTRIES], TEST_ENTRIES)}
    )
    return store.read(TEST_ENTRIES)


def question_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply 'new_test' and 'new_question' forms in submission order.

    Rejected questions are stored with a rejection reason. Returns all questions imported so far.
    """
    store = Store(spark, data_dir, out_dir)
    store.commit(append=_question_changes(store))
    return store.read(IMPORTED_QUESTIONS)


def attempt_open(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an attempt for each valid 'start_test' form. Returns every 'start_test' form with its outcome."""
    store = Store(spark, data_dir, out_dir)
    store.commit(append=_attempt_changes(store))
    return store.read(START_REQUESTS).drop("question_count", "last_question")


def survey_scoring_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a score and advice for each finished attempt that is not yet scored. Returns all stored scores.

    Advice comes from the ``recommendations`` table if it exists. Unfinished attempts are deferred to a later run and
    retain their question snapshot. Later runs are incremental: they process only attempts that are new or have new answers.
    """
    store = Store(spark, data_dir, out_dir)
    store.commit(append=_score_changes(store, store.read(QUESTIONS)))
    return store.read(SCORES)


def survey_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all survey forms as if applied sequentially, and score each attempt against its question snapshot.

    Start requests are resolved against the employees, tests and questions as of their submission. Attempts supplied in
    the input use the input's questions. New table rows, rejected forms, ``kept_questions`` and scores are written in
    one commit. A rerun applies only new forms and scores new answers against the stored snapshots.

    Returns every attempt with the form that started it, the number of questions in its snapshot, the number added to
    its test since then, the number answered, and its score if it is finished.
    """
    store = Store(spark, data_dir, out_dir)
    fingerprint = input_fingerprint(store, *_INPUTS)
    if store.progress.get("replay") != fingerprint:
        store.commit(append=_replay_changes(store), progress={"replay": fingerprint})
    return replay.get_attempt_statuses(
        *_stored(
            store, ATTEMPTS, START_REQUESTS, KEPT_QUESTIONS, QUESTIONS, SCORES, ANSWERS
        )
    )


def survey_role_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    role: str = "psychologist",
) -> DataFrame:
    """Publish one view of the results per role, and return the view for ``role``.

    Each view is written to its own ``<role>_view`` directory, so file permissions can restrict access by role.
    """
    results.role_columns(role)
    store = Store(spark, data_dir, out_dir)
    survey_results = checkpoint(read_survey_results(store))
    views = {
        f"{view_role}_view": results.role_view(survey_results, view_role)
        for view_role in results.ROLE_COLUMNS
    }
    store.publish(**views)
    return store.read(f"{role}_view")


def survey_report_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the analytical report: one line per scored attempt, the score histogram and the department means.

    All three are computed from the same scores and replace the previous export together. Nothing is written if there
    are no report lines. Returns the report lines.
    """
    store = Store(spark, data_dir, out_dir)
    scores, attempts, employees, departments = read_scores_and_tables(
        store, ATTEMPTS, EMPLOYEES, DEPARTMENTS
    )
    scores = checkpoint(scores.select("log_id", "total_points"))
    lines = results.report_lines(scores, attempts, employees)
    if lines.isEmpty():
        return lines
    store.publish(
        report_lines=lines,
        score_histogram=results.score_histogram(scores),
        department_stress=results.department_stress(
            scores, attempts, employees, departments
        ),
    )
    return store.read("report_lines")


def attempt_to_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    risk_points: int = scoring.RISK_POINTS,
    talk_points: int = scoring.TALK_POINTS,
    labels: str | None = None,
) -> DataFrame:
    """Run the full survey pipeline: store the scores, apply the forms, then publish the ``survey_analysis`` outputs.

    Each stage is one commit that records a fingerprint of the input file names and timestamps. A stage reruns only when
    the fingerprint changes, so an interrupted run resumes where it stopped. Attempts are scored against their question
    snapshots, so adding questions never affects a score, even one stored by a later run.
    """
    risk_scale = scoring.risk_scale(risk_points, talk_points, labels)
    store = Store(spark, data_dir, out_dir)
    fingerprint = input_fingerprint(store, *_INPUTS)
    stages = {
        "analysis_scores": partial(
            _score_changes, questions=store.as_given().read(QUESTIONS, missing_ok=True)
        ),
        "analysis_roster": _roster_changes,
        "analysis_questions": _question_changes,
        "analysis_attempts": _attempt_changes,
    }
    for stage_name, build_changes in stages.items():
        if store.progress.get(stage_name) != fingerprint:
            store.commit(
                append=build_changes(store), progress={stage_name: fingerprint}
            )
    return _analyse(store, risk_scale)


def survey_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    risk_points: int = scoring.RISK_POINTS,
    talk_points: int = scoring.TALK_POINTS,
    labels: str | None = None,
) -> DataFrame:
    """Publish both role views, the follow-up list and the analytical report from stored scores, without reading answers.

    ``labels`` is a comma-separated list of three risk band names, highest risk first. Returns the attempt count, mean
    score and at-risk counts per department and test.
    """
    return _analyse(
        Store(spark, data_dir, out_dir),
        scoring.risk_scale(risk_points, talk_points, labels),
    )


def _analyse(store: Store, risk_scale: LabelScale) -> DataFrame:
    tables = read_scores_and_tables(
        store, ATTEMPTS, EMPLOYEES, DEPARTMENTS, TESTS, QUESTIONS, stored=True
    )
    scores, attempts, employees, departments, *_ = tables
    survey_results = checkpoint(read_survey_results(store, stored=True))
    store.publish(
        **{
            f"{role}_view": results.role_view(survey_results, role, risk_scale)
            for role in results.ROLE_COLUMNS
        },
        follow_up_list=results.follow_up_list(survey_results, risk_scale),
        report_lines=results.report_lines(scores, attempts, employees),
        score_histogram=results.score_histogram(scores),
        department_stress=results.department_stress(
            scores, attempts, employees, departments
        ),
        department_test_summary=results.department_test_summary(*tables, risk_scale),
    )
    return store.read("department_test_summary")


def stress_early_warning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str | None = None,
) -> DataFrame:
    """Train the early-warning model on attempts started before the ``cutoff`` date (default: today), and save it.

    Returns predictions for the remaining finished attempts. Error metrics are published to ``early_warning_errors``.
    """
    store = Store(spark, data_dir, out_dir)
    answers, attempts, questions = map(store.read, (ANSWERS, ATTEMPTS, QUESTIONS))
    finished = checkpoint(
        early_warning.early_answers(answers, attempts, questions).filter(
            "needs_talk IS NOT NULL"
        )
    )
    is_before_cutoff = f"date_passed < timestamp_ntz '{parse_date(cutoff)}'"
    model = stage(early_warning.fit(finished.filter(is_before_cutoff), questions))
    predictions = early_warning.predict(
        finished.filter(f"NOT {is_before_cutoff}"), model
    )
    errors = early_warning.prediction_errors(predictions)
    store.publish(
        **{WARNING_MODEL.name: model},
        early_warnings=predictions,
        early_warning_errors=errors,
    )
    log.info("Early warning: %s", store.read("early_warning_errors").first())
    return store.read("early_warnings")


def _stored(store: Store, *tables: Table) -> list[DataFrame]:
    return [store.read(table, missing_ok=True) for table in tables]


def _pending_forms(
    store: Store, kind: str, fields: tuple[str, ...], *journals: Table
) -> DataFrame:
    """Return the forms of the given ``kind`` that are not yet recorded in any of ``journals``."""
    forms = get_submitted_forms(store.read(FORM_ENTRIES), kind, *fields)
    for journal in journals:
        forms = store.unseen(forms, journal, "entry_id")
    return forms


def _roster_changes(store: Store) -> Changes:
    journals = (IMPORTED_EMPLOYEES, REJECTED_EMPLOYEES)
    forms = _pending_forms(
        store, "new_employee", ("full_name", "job_position", "department"), *journals
    )
    employees, departments = intake.import_roster(
        forms, *_stored(store, DEPARTMENTS, EMPLOYEES), ["entry_id"]
    )
    imported = employees.accepted
    if store.has_written(IMPORTED_EMPLOYEES):
        # Carry new_department flags over from earlier runs, so the journal does not depend on how forms are batched.
        prior_flags = (
            store.read(IMPORTED_EMPLOYEES)
            .groupBy("dept_id")
            .agg(F.expr("bool_or(new_department) AS introduced"))
        )
        is_new_department = F.expr("new_department OR introduced IS TRUE")
        imported = lookup_join(imported, prior_flags, "dept_id", "left").withColumn(
            "new_department", is_new_department
        )
    return {
        DEPARTMENTS: departments,
        EMPLOYEES: employees.accepted,
        IMPORTED_EMPLOYEES: imported,
        REJECTED_EMPLOYEES: employees.rejected,
        **late_forms(store, forms, *journals),
    }


def _test_changes(store: Store) -> Changes:
    entries = intake.create_tests(
        _pending_forms(store, "new_test", ("test_name",), TEST_ENTRIES),
        *_stored(store, TESTS),
    )
    new_tests = entries.filter("outcome = 'created'").selectExpr(
        "id_test AS id", "test_name AS title", "entry_id"
    )
    return {TESTS: new_tests, TEST_ENTRIES: entries}


def _question_changes(store: Store) -> Changes:
    journals = (IMPORTED_QUESTIONS, REJECTED_QUESTIONS)
    tests, questions = _stored(store, TESTS, QUESTIONS)
    changes = _test_changes(store)
    forms = _pending_forms(
        store, "new_question", ("test_name", "quest_text"), *journals
    )
    accepted, rejected = intake.import_questions(
        forms, tests, changes[TEST_ENTRIES], questions
    )
    processed_ids = forms.select("entry_id").union(
        changes[TEST_ENTRIES].select("entry_id")
    )
    late_changes = late_forms(store, processed_ids, TEST_ENTRIES, *journals)
    return {
        **changes,
        QUESTIONS: accepted,
        IMPORTED_QUESTIONS: accepted,
        REJECTED_QUESTIONS: rejected,
        **late_changes,
    }


def _attempt_changes(store: Store) -> Changes:
    forms = _pending_forms(store, "start_test", _START_FIELDS, START_REQUESTS)
    requests = intake.open_attempts(
        forms,
        *map(store.read, (EMPLOYEES, TESTS, QUESTIONS)),
        *_stored(store, ATTEMPTS),
    )
    late_changes = late_forms(store, forms, START_REQUESTS)
    return {
        ATTEMPTS: requests.filter("outcome = 'opened'"),
        START_REQUESTS: requests,
        **late_changes,
    }


def _replay_changes(store: Store) -> Changes:
    roster_changes, question_changes = run_concurrently(
        store.spark, partial(_roster_changes, store), partial(_question_changes, store)
    )
    new_rows = {**roster_changes, **question_changes}
    timelines = [
        replay.build_timeline(*_stored(store, table), new_rows[table])
        for table in (EMPLOYEES, TESTS, QUESTIONS)
    ]
    forms = _pending_forms(store, "start_test", _START_FIELDS, START_REQUESTS)
    requests = replay.open_attempts_as_of(forms, *timelines, *_stored(store, ATTEMPTS))
    opened = requests.filter("outcome = 'opened'")
    score_changes = _score_changes(
        store, store.as_given().read(QUESTIONS, missing_ok=True), opened
    )
    changes = {
        **new_rows,
        ATTEMPTS: opened,
        START_REQUESTS: requests,
        **score_changes,
        LATE_FORMS: None,
    }
    # During replay, a form is late if a later form of any kind has already been applied.
    processed_ids = reduce(
        DataFrame.union,
        (changes[journal].select("entry_id") for journal in _FORM_JOURNALS),
    )
    return {**changes, **late_forms(store, processed_ids, *_FORM_JOURNALS)}


def _score_changes(
    store: Store, questions: DataFrame, opened: DataFrame | None = None
) -> Changes:
    """Snapshot the questions of attempts that have no snapshot yet, and score attempts that may now be finished.

    ``questions`` applies to attempts not started by a form. ``opened`` holds the requests opened in the same commit.
    """
    attempts = store.read(ATTEMPTS, missing_ok=opened is not None).selectExpr(
        "id_log AS log_id", "test_id"
    )
    new_attempts = store.unseen(attempts, KEPT_QUESTIONS, "log_id")
    new_snapshots = replay.snapshot_questions(
        new_attempts, *_stored(store, START_REQUESTS), questions
    )
    if opened is not None:
        new_snapshots = new_snapshots.unionByName(
            replay.snapshots_from_requests(opened)
        )
        if not store.has(ANSWERS):
            return {KEPT_QUESTIONS: new_snapshots, SCORES: None}

    new_answers, new_files = read_new_files(store, ANSWERS, READ_ANSWER_FILES)
    candidates = new_snapshots
    answers = store.read(ANSWERS)
    if store.has_written(SCORES):
        updated_ids = stage(new_answers.select("log_id").distinct())
        resumed = near_keys(
            *_stored(store, KEPT_QUESTIONS), updated_ids, "log_id"
        ).join(updated_ids, "log_id", "left_semi")
        candidates = stage(
            store.unseen(new_snapshots.unionByName(resumed), SCORES, "log_id")
        )
        answers = near_keys(answers, candidates, "log_id")
    scores = scoring.kept_scores(answers, candidates)
    keyed_scores = assign_keys(
        scores,
        "id_score",
        ["finished_at", "log_id"],
        after=store.read(SCORES, missing_ok=True),
    )
    return {
        SCORES: scoring.with_advice(keyed_scores, read_advice_bands(store)),
        KEPT_QUESTIONS: new_snapshots,
        READ_ANSWER_FILES: new_files,
    }
