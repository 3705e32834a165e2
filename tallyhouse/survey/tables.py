"""Schemas for the questionnaire's tables, setup workbook and job audit tables."""

from tallyhouse.sources.arrivals import FILE_COLUMNS
from tallyhouse.sources.tables import Table, lookup_table
from tallyhouse.sources.xlsx import Sheet

DEPARTMENTS = lookup_table("departments")
TESTS = lookup_table("test_list")
EMPLOYEES = Table(
    "survey_employees",
    "id_emp bigint, full_name string, job_position string, dept_id bigint",
)
QUESTIONS = Table("questions", "id_quest bigint, test_id bigint, quest_text string")
ATTEMPTS = Table(
    "test_logs",
    "id_log bigint, emp_id bigint, test_id bigint, date_passed timestamp_ntz",
)
ANSWERS = Table(
    "answers", "log_id bigint, seq int, answer_value int, ts timestamp_ntz", key_size=2
)
ADVICE_BANDS = Table(
    "recommendations",
    "id_rec bigint, min_score bigint, max_score bigint, advice_text string",
)
SCORES = Table(
    "mental_scores",
    "log_id bigint, id_score bigint, total_points bigint, status string, advice_text string, finished_at timestamp_ntz",
)
# Questions are append-only, so an attempt's snapshot is its test's questions with ids up to ``last_question``.
KEPT_QUESTIONS = Table(
    "kept_questions",
    "log_id bigint, test_id bigint, question_count bigint, last_question bigint",
)
WARNING_MODEL = Table(
    "early_warning_model",
    "test_id bigint, early_points bigint, probability double, baseline double",
    key_size=2,
)

WORKBOOK_KIND = "survey"
ROSTER_SHEET = Sheet(
    "Employees",
    headers=("full_name", "position", "department"),
    optional=("full_name",),
)
QUESTION_SHEET = Sheet("Questions", headers=("quest_text",))

# Audit tables record the outcome of each input row. They also make reruns idempotent.
REJECTED_ROSTER_ROWS = Table(
    "rejected_roster_rows",
    "file_id bigint, row_no int, full_name string, job_position string, reason string",
    key_size=2,
)
IMPORTED_EMPLOYEES = Table(
    "imported_employees",
    """id_emp bigint, entry_id bigint, full_name string, job_position string, department string, dept_id bigint,
    new_department boolean""",
)
REJECTED_EMPLOYEES = Table(
    "rejected_employees",
    "entry_id bigint, full_name string, job_position string, reason string",
)
TEST_ENTRIES = Table(
    "test_entries", "entry_id bigint, test_name string, id_test bigint, outcome string"
)
IMPORTED_QUESTIONS = Table(
    "imported_questions",
    "id_quest bigint, entry_id bigint, test_id bigint, seq bigint, quest_text string",
)
REJECTED_QUESTIONS = Table(
    "rejected_questions",
    "entry_id bigint, test_name string, quest_text string, reason string",
)
START_REQUESTS = Table(
    "start_requests",
    """entry_id bigint, emp_id bigint, test_id bigint, outcome string, id_log bigint, date_passed timestamp_ntz,
    question_count bigint, last_question bigint""",
)
READ_ANSWER_FILES = Table("read_answer_files", FILE_COLUMNS)
