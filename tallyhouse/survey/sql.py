"""Reference DuckDB queries for the questionnaire results, used by the tests to validate the Spark implementations."""

_SCORED = """
lengths AS (
    SELECT test_id, count(*) AS n FROM questions GROUP BY ALL
), counted AS (
    FROM answers JOIN test_logs ON log_id = id_log JOIN lengths USING (test_id)
    WHERE answer_value BETWEEN 1 AND 5 AND seq BETWEEN 1 AND n
    QUALIFY row_number() OVER (PARTITION BY log_id, seq ORDER BY ts, answer_value) = 1
), scored AS (
    SELECT log_id, emp_id, test_id, date_passed, n, sum(answer_value)::BIGINT AS total_points, 'Done' AS status,
           max(ts) AS finished_at,
           CASE WHEN total_points < 16 THEN 'normal' WHEN total_points < 31 THEN 'at_risk'
                ELSE 'needs_talk' END AS risk,
           CASE WHEN total_points <= 15 THEN 'all_fine' WHEN total_points <= 30 THEN 'rest_advised'
                WHEN total_points <= 100 THEN 'high_stress' END AS advice_text
    FROM counted GROUP BY log_id, emp_id, test_id, date_passed, n HAVING count(*) = n
), departments AS (
    SELECT id AS dept_id, title AS department FROM lookups WHERE list_name = 'departments'
), personal AS (
    FROM scored JOIN survey_employees ON emp_id = id_emp
), named AS (
    FROM personal JOIN departments USING (dept_id)
    JOIN (SELECT id AS test_id, title AS test_name FROM lookups WHERE list_name = 'test_list') USING (test_id)
)"""
_BAND = "CASE WHEN avg_score <= 15 THEN 'green' WHEN avg_score <= 30 THEN 'orange' ELSE 'red' END"


def _forms_sql(kind: str) -> str:
    return f"(SELECT DISTINCT * FROM form_entries WHERE kind = '{kind}')"


def _extended_lookup_sql(list_name: str, name: str, condition: str) -> str:
    """Build a subquery of a lookup's titles with their lowest ids, plus new names from forms matching ``condition``."""
    lookup_sql = f"(FROM lookups WHERE list_name = '{list_name}')"
    return f"""(
        SELECT title AS {name}, min(id) AS id, NULL::BIGINT AS created_by FROM {lookup_sql} GROUP BY title
        UNION ALL
        SELECT {name}, (SELECT coalesce(max(id), 0) FROM {lookup_sql}) + row_number() OVER (ORDER BY min(entry_id)),
               min(entry_id)
        FROM form_entries ANTI JOIN {lookup_sql} ON title = {name} WHERE {condition} GROUP BY {name})"""


_TESTS = _extended_lookup_sql(
    "test_list", "test_name", "kind = 'new_test' AND test_name <> ''"
)
_DEPARTMENTS = _extended_lookup_sql(
    "departments", "department", "kind = 'new_employee' AND department IS NOT NULL"
)

NAME_LIST = """
SELECT 'employee' AS source, id_emp AS id, full_name AS display_name FROM survey_employees
UNION ALL SELECT 'test', id, title FROM lookups WHERE list_name = 'test_list'"""

TEST_ENTRIES = f"""
SELECT entry_id, test_name, id AS id_test,
       CASE WHEN id IS NULL THEN 'refused' WHEN created_by = entry_id THEN 'created' ELSE 'existing' END AS outcome
FROM {_forms_sql("new_test")} LEFT JOIN (FROM {_TESTS} WHERE test_name <> '') USING (test_name)"""

ROSTER_IMPORT = f"""
SELECT (SELECT coalesce(max(id_emp), 0) FROM survey_employees) + row_number() OVER (ORDER BY entry_id) AS id_emp,
       entry_id, full_name, job_position, department, id AS dept_id, created_by IS NOT NULL AS new_department
FROM {_forms_sql("new_employee")} JOIN {_DEPARTMENTS} USING (department)"""

QUESTION_IMPORT = f"""
SELECT (SELECT coalesce(max(id_quest), 0) FROM questions) + row_number() OVER (ORDER BY entry_id) AS id_quest,
       entry_id, id AS test_id,
       (SELECT count(*) FROM questions WHERE questions.test_id = id)
           + row_number() OVER (PARTITION BY id ORDER BY entry_id) AS seq,
       quest_text
FROM {_forms_sql("new_question")} JOIN {_TESTS} USING (test_name)
WHERE quest_text <> '' AND (created_by IS NULL OR created_by < entry_id)"""

ATTEMPT_OPEN = f"""
WITH resolved AS (
    SELECT entry_id, entered_at,
           (SELECT min(id_emp) FROM survey_employees WHERE survey_employees.full_name = form.full_name) AS emp_id,
           (SELECT min(id) FROM lookups WHERE list_name = 'test_list' AND title = test_name) AS test_id
    FROM {_forms_sql("start_test")} form
), judged AS (
    SELECT *, CASE WHEN emp_id IS NULL THEN 'unknown_employee' WHEN test_id IS NULL THEN 'unknown_test'
                   WHEN test_id IN (SELECT test_id FROM questions) THEN 'opened' ELSE 'no_questions' END AS outcome
    FROM resolved
)
SELECT entry_id, emp_id, test_id, outcome,
       CASE WHEN outcome = 'opened' THEN (SELECT coalesce(max(id_log), 0) FROM test_logs)
            + row_number() OVER (PARTITION BY outcome ORDER BY entry_id) END AS id_log,
       CASE WHEN outcome = 'opened' THEN date_trunc('second', entered_at) END AS date_passed
FROM judged"""

REPLAYED_ATTEMPTS = f"""
WITH people AS (
    SELECT id_emp, full_name, NULL AS added_by FROM survey_employees
    UNION ALL SELECT id_emp, full_name, entry_id FROM ({ROSTER_IMPORT})
), asked AS (
    SELECT test_id, NULL AS added_by FROM questions UNION ALL SELECT test_id, entry_id FROM ({QUESTION_IMPORT})
), starts AS (
    SELECT entry_id, id AS test_id, min(id_emp) AS emp_id
    FROM {_forms_sql("start_test")} JOIN people USING (full_name) JOIN {_TESTS} USING (test_name)
    WHERE (added_by > entry_id) IS NOT TRUE AND (created_by > entry_id) IS NOT TRUE GROUP BY ALL
), kept AS (
    SELECT id_log AS log_id, emp_id, test_id, NULL::BIGINT AS entry_id, count(id_quest) AS question_count
    FROM test_logs LEFT JOIN questions USING (test_id) GROUP BY ALL
    UNION ALL
    SELECT (SELECT coalesce(max(id_log), 0) FROM test_logs) + row_number() OVER (ORDER BY entry_id),
           emp_id, test_id, entry_id, count(*)
    FROM starts JOIN asked USING (test_id) WHERE (added_by > entry_id) IS NOT TRUE GROUP BY emp_id, test_id, entry_id
), counted AS (
    SELECT log_id, answer_value FROM answers JOIN kept USING (log_id)
    WHERE answer_value BETWEEN 1 AND 5 AND seq BETWEEN 1 AND question_count
    QUALIFY row_number() OVER (PARTITION BY log_id, seq ORDER BY ts, answer_value) = 1
)
SELECT log_id, emp_id, test_id, entry_id, question_count, coalesce(by_now, 0) - question_count AS added_later,
       count(answer_value) AS answered, if(answered = question_count, sum(answer_value), NULL)::BIGINT AS total_points
FROM kept LEFT JOIN counted USING (log_id)
LEFT JOIN (SELECT test_id, count(*) AS by_now FROM asked GROUP BY ALL) USING (test_id)
GROUP BY log_id, emp_id, test_id, entry_id, question_count, by_now"""

CARELESS_ATTEMPTS = f"""
WITH {_SCORED}, placed AS (
    SELECT *, seq - row_number() OVER (PARTITION BY log_id, answer_value ORDER BY seq) AS run FROM counted
), runs AS (
    SELECT log_id, count(*) AS length, min(epoch_us(ts)) AS first, max(epoch_us(ts)) AS last
    FROM placed GROUP BY log_id, answer_value, run
), timed AS (
    SELECT log_id, test_id, total_points, n, max(length) AS longest_run, max(last) - min(first) AS micros,
           median(micros) OVER (PARTITION BY test_id) AS usual
    FROM scored JOIN runs USING (log_id) WHERE n >= 5 GROUP BY log_id, test_id, total_points, n
)
SELECT log_id, test_id, total_points, longest_run, longest_run = n AS one_button, micros / 1e6 AS duration_seconds,
       usual / 1e6 AS median_seconds, 2 * micros < usual AS rushed
FROM timed"""

ATTEMPT_QUESTIONS = """
SELECT id_log AS log_id, test_id, (row_number() OVER (PARTITION BY id_log ORDER BY id_quest))::INT AS seq,
       id_quest, quest_text
FROM test_logs JOIN questions USING (test_id)"""

ATTEMPT_PROGRESS = f"""
WITH {_SCORED}
SELECT log_id, seq, answer_value, (sum(answer_value) OVER (PARTITION BY log_id ORDER BY seq))::BIGINT AS running_score,
       floor((seq - 1)::DOUBLE / n * 100)::INT AS progress_pct
FROM counted"""

ATTEMPT_SCORES = (
    f"WITH {_SCORED} SELECT log_id, total_points, status, finished_at FROM scored"
)

LIVE_SCORES = f"WITH {_SCORED} SELECT log_id, total_points, status FROM scored"

STORED_SCORES = f"""
WITH {_SCORED}
SELECT log_id, row_number() OVER (ORDER BY finished_at, log_id) AS id_score,
       total_points, status, advice_text, finished_at
FROM scored"""

ADVICE_LOOKUP = f"WITH {_SCORED} SELECT log_id, total_points, advice_text FROM scored"

RISK_STATUS = f"WITH {_SCORED} SELECT log_id, total_points, risk FROM scored"

EMPLOYEE_SCORES = f"WITH {_SCORED} SELECT log_id, full_name, total_points FROM personal"

REPORT_LINES = f"""
SELECT *, 'Сотрудник: ' || coalesce(full_name, 'None') || ' | Баллы: ' || total_points AS report_line
FROM ({EMPLOYEE_SCORES})"""

SURVEY_RESULTS = f"""
WITH {_SCORED}
SELECT log_id, emp_id, full_name, department, job_position, test_name, total_points, date_passed FROM named"""

PSYCHOLOGIST_VIEW = f"""
WITH {_SCORED}
SELECT log_id, full_name, department, job_position, test_name, total_points, date_passed, risk FROM named"""

MANAGER_VIEW = f"WITH {_SCORED} SELECT full_name, test_name, date_passed FROM named"

FOLLOW_UP_LIST = f"""
WITH {_SCORED} SELECT log_id, emp_id, full_name, total_points, date_passed, risk FROM named WHERE risk = 'needs_talk'"""

DEPARTMENT_STRESS = f"""
WITH {_SCORED}
SELECT department, count(*) AS attempts, avg(total_points) AS avg_score, {_BAND} AS band
FROM personal JOIN departments USING (dept_id) GROUP BY department"""

WEEKLY_STRESS = f"""
WITH {_SCORED}
SELECT dept_id, date_trunc('week', date_passed)::DATE AS week_start, count(*) AS attempts,
       count(*) FILTER (risk = 'needs_talk') AS needing_talk, avg(total_points) AS avg_score, {_BAND} AS band
FROM personal JOIN departments USING (dept_id) GROUP BY dept_id, week_start"""

DEPARTMENT_TEST_SUMMARY = f"""
WITH {_SCORED}, people AS (
    SELECT id_emp, full_name, dept_id FROM survey_employees
    UNION ALL SELECT id_emp, full_name, dept_id FROM ({ROSTER_IMPORT})
), all_departments AS (
    FROM departments UNION ALL SELECT id, department FROM {_DEPARTMENTS} WHERE created_by IS NOT NULL
), all_tests AS (
    SELECT id AS test_id, title AS test_name FROM lookups WHERE list_name = 'test_list'
    UNION ALL SELECT id, test_name FROM {_TESTS} WHERE created_by IS NOT NULL
), all_lengths AS (
    SELECT test_id, count(*) AS n
    FROM (SELECT test_id FROM questions UNION ALL SELECT test_id FROM ({QUESTION_IMPORT})) GROUP BY ALL
), sittings AS (
    SELECT test_logs.emp_id, test_logs.test_id, total_points FROM test_logs LEFT JOIN scored ON log_id = id_log
    UNION ALL
    SELECT emp_id, test_id, NULL FROM {_forms_sql("start_test")}
    JOIN (SELECT full_name, min(id_emp) AS emp_id FROM people GROUP BY ALL) USING (full_name)
    JOIN (SELECT test_name, min(test_id) AS test_id FROM all_tests GROUP BY ALL) USING (test_name)
    JOIN all_lengths USING (test_id)
)
SELECT dept_id, test_id, department, test_name, coalesce(n, 0) AS question_count, count(*) AS attempts,
       count(total_points) AS scored, avg(total_points) AS avg_score,
       count(*) FILTER (total_points BETWEEN 16 AND 30) AS at_risk, count(*) FILTER (total_points >= 31) AS needing_talk
FROM sittings JOIN people ON id_emp = emp_id JOIN all_departments USING (dept_id) JOIN all_tests USING (test_id)
LEFT JOIN all_lengths USING (test_id) GROUP BY ALL"""

DEPARTMENT_PARTICIPATION = f"""
WITH {_SCORED}, latest AS (
    FROM scored QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY date_passed DESC, log_id DESC) = 1
)
SELECT dept_id, department, count(id_emp) AS employees,
       count(*) FILTER (id_emp IN (SELECT emp_id FROM test_logs)) AS started,
       count(risk) AS finished, count(*) FILTER (risk = 'needs_talk') AS needing_talk
FROM departments LEFT JOIN survey_employees USING (dept_id) LEFT JOIN latest ON latest.emp_id = id_emp GROUP BY ALL"""

SCORE_HISTOGRAM = f"""
WITH {_SCORED}, span AS (
    SELECT if(min(total_points) = max(total_points), 0.5, 0) AS margin, min(total_points) - margin AS low,
           (max(total_points) + margin - low) * 0.2 AS width
    FROM scored HAVING count(*) > 0
), bins AS (
    SELECT bin, low + bin * width AS lo, lo + width AS hi FROM (SELECT *, unnest(range(5))::INT AS bin FROM span)
)
SELECT bin, lo::DOUBLE AS lo, hi::DOUBLE AS hi,
       (SELECT count(*) FROM scored WHERE total_points >= bins.lo AND (total_points < bins.hi OR bin = 4)) AS attempts
FROM bins"""

RETAKE_CHANGES = f"""
WITH {_SCORED}
SELECT log_id, emp_id, test_id, lag(log_id) OVER sittings AS previous_log_id, total_points,
       total_points - lag(total_points) OVER sittings AS points_change, risk, lag(risk) OVER sittings AS previous_risk
FROM scored WHERE emp_id IS NOT NULL
WINDOW sittings AS (PARTITION BY emp_id, test_id ORDER BY date_passed, log_id) QUALIFY previous_log_id IS NOT NULL"""

QUESTION_DROPOFF = """
WITH placed AS (
    SELECT id_quest, test_id, (row_number() OVER (PARTITION BY test_id ORDER BY id_quest))::INT AS seq
    FROM questions WHERE test_id IS NOT NULL
), asked AS (
    SELECT *, EXISTS (FROM answers WHERE log_id = id_log AND answers.seq = placed.seq AND answer_value BETWEEN 1 AND 5)
              AS answered
    FROM placed LEFT JOIN test_logs USING (test_id)
), followed AS (
    SELECT *, sum(answered::INT) OVER (PARTITION BY id_log ORDER BY seq) - answered::INT = seq - 1 AS arrived FROM asked
)
SELECT id_quest, test_id, seq, count(id_log) FILTER (arrived) AS reached,
       count(id_log) FILTER (arrived AND NOT answered) AS stopped
FROM followed GROUP BY ALL"""

QUESTION_RELIABILITY = f"""
WITH {_SCORED}, per_question AS (
    SELECT test_id, seq, n, count(*) AS attempts, avg(answer_value) AS mean_value,
           CASE WHEN count(DISTINCT answer_value) > 1 AND count(DISTINCT total_points - answer_value) > 1
                THEN corr(answer_value, total_points - answer_value) END AS rest_correlation,
           var_pop(answer_value) AS own_variance,
           CASE WHEN count(DISTINCT total_points) > 1 THEN var_pop(total_points) END AS points_variance
    FROM scored JOIN (SELECT log_id, seq, answer_value FROM counted) USING (log_id) GROUP BY ALL
)
SELECT test_id, seq, attempts, mean_value, rest_correlation,
       n / nullif(n - 1, 0) * (1 - sum(own_variance) OVER (PARTITION BY test_id) / points_variance) AS test_alpha
FROM per_question"""

JUNE_TALK_BASELINE = f"""
WITH {_SCORED}, training AS (
    SELECT test_id, (risk = 'needs_talk')::INT AS talk FROM scored WHERE n > 3 AND date_passed < DATE '2025-06-01'
)
SELECT log_id,
       coalesce((SELECT avg(talk) FROM training WHERE training.test_id = scored.test_id),
                (SELECT avg(talk) FROM training)) AS baseline,
       risk = 'needs_talk' AS needs_talk
FROM scored WHERE n > 3 AND date_passed >= DATE '2025-06-01' AND EXISTS (FROM training)"""
