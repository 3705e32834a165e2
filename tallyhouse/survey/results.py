"""Survey results by employee, role and department. ``scores`` is any DataFrame with ``log_id`` and ``total_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import LabelScale
from tallyhouse.operators.joins import lookup_join, with_title
from tallyhouse.operators.ordering import with_previous_row
from tallyhouse.survey.scoring import RISK, TALK_POINTS, question_counts, with_risk

# The thresholds 15 and 30 are exclusive, so a mean of 30.5 is red even though individual follow-up starts at 31.
STRESS_BANDS = LabelScale(("> 30", "> 15"), ("red", "orange", "green"))
ROLE_COLUMNS = {
    "psychologist": (
        "log_id",
        "full_name",
        "department",
        "job_position",
        "test_name",
        "total_points",
        "date_passed",
        "risk",
    ),
    "manager": ("full_name", "test_name", "date_passed"),
}
# Line template for the exported report, and the placeholder for a null name.
REPORT_LINE_FORMAT = "Сотрудник: %s | Баллы: %s"
MISSING_NAME = "None"


def employee_scores(
    scores: DataFrame, attempts: DataFrame, employees: DataFrame
) -> DataFrame:
    """Inner join scored attempts to their employees. A matching department or test is not required."""
    employee_lookup = employees.withColumnRenamed("id_emp", "emp_id")
    return lookup_join(
        _with_attempt(scores, attempts),
        employee_lookup,
        "emp_id",
        keys_from=attempts,
        row_id="log_id",
    )


def survey_results(
    scores: DataFrame,
    attempts: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    tests: DataFrame,
) -> DataFrame:
    """Enrich scored attempts with employee, department and test names, dropping rows that fail any lookup.

    Rows are distributed by attempt id only, so row order does not leak scores.
    """
    scored_attempts = employee_scores(scores, attempts, employees)
    enriched = with_title(
        scored_attempts, departments, "dept_id", "department", row_id="log_id"
    )
    return with_title(
        enriched, tests, "test_id", "test_name", row_id="log_id"
    ).selectExpr(
        "log_id",
        "emp_id",
        "full_name",
        "department",
        "job_position",
        "test_name",
        "total_points",
        "date_passed",
    )


def role_columns(role: str) -> tuple[str, ...]:
    """Return the columns visible to ``role``. Raises ``ValueError`` for an unknown role."""
    if role not in ROLE_COLUMNS:
        raise ValueError(
            f"Unknown role {role!r}; expected one of {', '.join(ROLE_COLUMNS)}."
        )
    return ROLE_COLUMNS[role]


def role_view(
    results: DataFrame, role: str, risk_scale: LabelScale = RISK
) -> DataFrame:
    """Select the ``survey_results`` columns visible to ``role``. Managers see participation but not scores or risk."""
    return with_risk(results, risk_scale).selectExpr(*role_columns(role))


def follow_up_list(results: DataFrame, risk_scale: LabelScale = RISK) -> DataFrame:
    """Filter ``survey_results`` to attempts that need follow-up, even if a later retake scored lower."""
    return with_risk(
        results.filter(f"total_points {risk_scale.comparisons[0]}"), risk_scale
    ).selectExpr("log_id", "emp_id", "full_name", "total_points", "date_passed", "risk")


def report_lines(
    scores: DataFrame, attempts: DataFrame, employees: DataFrame
) -> DataFrame:
    """Format a report line for each row of ``employee_scores``."""
    line = F.format_string(
        REPORT_LINE_FORMAT, F.coalesce("full_name", F.lit(MISSING_NAME)), "total_points"
    )
    return employee_scores(scores, attempts, employees).select(
        "log_id", "full_name", "total_points", line.alias("report_line")
    )


def department_stress(
    scores: DataFrame,
    attempts: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    bands: LabelScale = STRESS_BANDS,
) -> DataFrame:
    """Return the mean score and band per department title, highest first. The mean is over attempts, not employees."""
    department_totals = (
        employee_scores(scores, attempts, employees)
        .groupBy("dept_id")
        .agg(F.expr("count(*) AS scored"), F.expr("sum(total_points) AS points"))
    )
    return (
        with_title(department_totals, departments, "dept_id", "department")
        .groupBy("department")
        .agg(
            F.expr("sum(scored) AS attempts"),
            F.expr("sum(points) / sum(scored) AS avg_score"),
        )
        .withColumn("band", bands.label("avg_score"))
        .orderBy(F.desc("avg_score"), "department")
    )


def department_participation(
    scores: DataFrame,
    attempts: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    talk_points: int = TALK_POINTS,
) -> DataFrame:
    """Count employees per department id: total, started a test, finished one, and needing follow-up by latest score."""
    latest_points_sql = "max_by(total_points, if(total_points IS NULL, NULL, struct(date_passed, id_log)))"
    employee_stats = (
        attempts.join(
            scores.selectExpr("log_id AS id_log", "total_points"), "id_log", "left"
        )
        .groupBy(F.expr("emp_id AS id_emp"))
        .agg(
            F.expr("count(*) AS sittings"),
            F.expr(f"{latest_points_sql} AS latest_points"),
        )
    )
    aggregations = {
        "employees": "count(*)",
        "started": "count(sittings)",
        "finished": "count(latest_points)",
        "needing_talk": f"count_if(latest_points >= {int(talk_points)})",
    }
    department_counts = (
        employees.join(employee_stats, "id_emp", "left")
        .groupBy("dept_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()))
    )
    return (
        departments.selectExpr("id AS dept_id", "title AS department")
        .join(department_counts, "dept_id", "left")
        .fillna(0, subset=list(aggregations))
    )


def department_test_summary(
    scores: DataFrame,
    attempts: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    tests: DataFrame,
    questions: DataFrame,
    risk_scale: LabelScale = RISK,
) -> DataFrame:
    """Return the total and scored attempt counts, mean score and risk band counts per department and test id."""
    needs_follow_up, at_risk = (
        f"total_points {comparison}" for comparison in risk_scale.comparisons
    )
    attempts_with_scores = attempts.join(
        scores.selectExpr("log_id AS id_log", "total_points"), "id_log", "left"
    )
    employee_lookup = employees.selectExpr("id_emp AS emp_id", "dept_id")
    aggregations = {
        "attempts": "count(*)",
        "scored": "count(total_points)",
        "avg_score": "try_divide(sum(total_points), count(total_points))",
        "at_risk": f"count_if({at_risk} AND NOT {needs_follow_up})",
        "needing_talk": f"count_if({needs_follow_up})",
    }
    summary = (
        lookup_join(
            attempts_with_scores,
            employee_lookup,
            "emp_id",
            keys_from=attempts,
            row_id="id_log",
        )
        .groupBy("dept_id", "test_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()))
    )
    enriched = with_title(
        with_title(summary, departments, "dept_id", "department"),
        tests,
        "test_id",
        "test_name",
    )
    return lookup_join(
        enriched, question_counts(questions), "test_id", "left"
    ).selectExpr(
        "dept_id",
        "test_id",
        "department",
        "test_name",
        "coalesce(question_count, 0) AS question_count",
        *aggregations,
    )


def score_histogram(scores: DataFrame, bins: int = 5) -> DataFrame:
    """Count attempts in equal-width bins from the minimum to the maximum score. Returns no rows for empty input.

    Each bin includes its lower edge; the last also includes its upper edge. If all scores are equal, the bins cover a
    one-point range around that value. Scores are pre-aggregated, so the collected array has one entry per distinct score.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    distribution = (
        scores.groupBy("total_points")
        .count()
        .selectExpr(
            "min(total_points) AS low",
            "max(total_points) AS high",
            "collect_list(struct(total_points, count)) AS counts",
        )
        .filter("low IS NOT NULL")
    )
    edge_template = (
        f"if(low = high, low - 0.5D, low) + greatest(high - low, 1) * {{}} / {bins}"
    )
    bin_index = f"if(low = high, {bins // 2}, least((score.total_points - low) * {bins} DIV (high - low), {bins - 1}))"
    return distribution.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        "bin",
        f"{edge_template.format('bin')} AS lo",
        f"{edge_template.format('(bin + 1)')} AS hi",
        f"aggregate(counts, 0L, (so_far, score) -> so_far + if({bin_index} = bin, score.count, 0)) AS attempts",
    )


def retake_changes(
    scores: DataFrame, attempts: DataFrame, risk_scale: LabelScale = RISK
) -> DataFrame:
    """Compare each scored retake with the employee's previous scored attempt at the same test."""
    scored_attempts = (
        _with_attempt(scores, attempts)
        .filter("emp_id IS NOT NULL AND test_id IS NOT NULL")
        .selectExpr("log_id", "emp_id", "test_id", "date_passed", "total_points")
    )
    partition_by = ["emp_id", "test_id"]
    order_by = ["date_passed", "log_id"]
    lagged = with_previous_row(
        scored_attempts,
        "previous",
        ["log_id", "total_points"],
        partition_by,
        order_by,
        keys_from=attempts,
    )
    return lagged.filter("previous IS NOT NULL").select(
        "log_id",
        "emp_id",
        "test_id",
        F.expr("previous.log_id AS previous_log_id"),
        "total_points",
        F.expr("total_points - previous.total_points AS points_change"),
        risk_scale.label("total_points").alias("risk"),
        risk_scale.label("previous.total_points").alias("previous_risk"),
    )


def _with_attempt(scores: DataFrame, attempts: DataFrame) -> DataFrame:
    if "emp_id" in scores.columns:
        return scores
    return scores.join(attempts.withColumnRenamed("id_log", "log_id"), "log_id")
