"""Enrolment counts and score reports.

``directions`` (fields of study), ``levels`` and ``forms`` are ``(id, title)`` lookup tables. Students with a null or
unmatched lookup id are excluded from reports that show its title. Reports by title combine ids that share a title;
reports by id keep them separate. Students are aggregated by id before titles are joined, to avoid join key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import LabelScale
from tallyhouse.functions.means import partial_mean_aggregates, rounded_mean
from tallyhouse.operators.joins import lookup_join, with_title

# The top grade requires exactly 5, so a score above 5 falls into the second grade.
GRADES = LabelScale(
    ("= 5", ">= 4", ">= 3"), ("excellent", "good", "satisfactory", "failing")
)
SCHOLARSHIP_SCORE = 4
_TITLE_COLUMNS = ["direction", "name_level", "name_type"]


def student_count(student: DataFrame) -> DataFrame:
    """Return one row with the total number of students."""
    return student.selectExpr("count(*) AS count_students")


def count_by_direction(student: DataFrame, directions: DataFrame) -> DataFrame:
    """Count students per direction title."""
    counts = with_title(
        _count_students(student, "id_direction"),
        directions,
        "id_direction",
        "direction",
    )
    return counts.groupBy("direction").agg(
        F.expr("sum(count_students) AS count_students")
    )


def count_by_form(student: DataFrame, forms: DataFrame) -> DataFrame:
    """Count students per form id."""
    counts = with_title(
        _count_students(student, "id_type"), forms, "id_type", "name_type"
    )
    return counts.select("id_type", "name_type", "count_students")


def count_by_level(student: DataFrame, levels: DataFrame) -> DataFrame:
    """Count students per level id, ordered by count descending."""
    counts = with_title(
        _count_students(student, "id_level"), levels, "id_level", "name_level"
    )
    return counts.select("id_level", "name_level", "count_students").orderBy(
        F.desc("count_students"), "id_level"
    )


def score_stats_by_direction(student: DataFrame, directions: DataFrame) -> DataFrame:
    """Compute the maximum, minimum and rounded mean score per direction title."""
    partial_aggs = student.groupBy("id_direction").agg(
        F.expr("max(average_score) AS highest"),
        F.expr("min(average_score) AS lowest"),
        *partial_mean_aggregates("average_score"),
    )
    return (
        with_title(partial_aggs, directions, "id_direction", "direction")
        .groupBy("direction")
        .agg(
            F.expr("max(highest) AS max_score"),
            F.expr("min(lowest) AS min_score"),
            rounded_mean().alias("avg_score"),
        )
    )


def avg_by_level(student: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute the rounded mean score per level id, highest first."""
    partial_aggs = student.groupBy("id_level").agg(
        *partial_mean_aggregates("average_score")
    )
    return (
        with_title(partial_aggs, levels, "id_level", "name_level")
        .groupBy("id_level", "name_level")
        .agg(rounded_mean().alias("avg_score"))
        .orderBy(F.desc("avg_score"), "id_level")
    )


def avg_by_direction_level_form(
    student: DataFrame, directions: DataFrame, levels: DataFrame, forms: DataFrame
) -> DataFrame:
    """Compute the rounded mean score for each combination of direction, level and form titles in the data."""
    return (
        _aggregate_with_titles(student, directions, levels, forms)
        .groupBy(_TITLE_COLUMNS)
        .agg(rounded_mean().alias("avg_score"))
    )


def build_enrolment_cube(
    student: DataFrame, directions: DataFrame, levels: DataFrame, forms: DataFrame
) -> DataFrame:
    """Build a cube of student count, scholarship holder count and mean score over direction, level and form titles.

    ``rolled_up`` distinguishes subtotals from null titles. It is a grouping bitmask: direction 4, level 2, form 1.
    """
    return (
        _aggregate_with_titles(student, directions, levels, forms)
        .cube(*_TITLE_COLUMNS)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(value_count) AS count_students"),
            F.expr("sum(with_scholarship) AS scholarship_students"),
            rounded_mean().alias("avg_score"),
        )
        .select(
            "rolled_up",
            *_TITLE_COLUMNS,
            "count_students",
            "scholarship_students",
            "avg_score",
        )
    )


def grade_distribution(student: DataFrame, grades: LabelScale = GRADES) -> DataFrame:
    """Count students per grade category, ordered by each category's minimum score descending."""
    return (
        student.groupBy(grades.label("average_score").alias("category"))
        .agg(
            F.expr("count(*) AS count_students"), F.expr("min(average_score) AS lowest")
        )
        .orderBy(F.desc("lowest"))
        .drop("lowest")
    )


def best_per_direction(student: DataFrame, directions: DataFrame) -> DataFrame:
    """Return the top-scoring student per direction title, ordered by title. Ties are broken by lowest student id."""
    top_students = student.groupBy("id_direction").agg(
        F.expr(
            "min(struct(-average_score AS merit, id_student, surname, first_name, average_score)) AS best"
        )
    )
    return (
        with_title(top_students, directions, "id_direction", "name_direction")
        .groupBy("name_direction")
        .agg(F.expr("min(best) AS best"))
        .select("name_direction", "best.*")
        .drop("merit")
        .orderBy("name_direction")
    )


def best_per_form(student: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the top-scoring students per form id, including ties, ordered by form title."""
    top_scores = student.groupBy("id_type").agg(
        F.expr("max(average_score) AS average_score")
    )
    scores_with_titles = with_title(top_scores, forms, "id_type", "name_type")
    return (
        lookup_join(
            student, scores_with_titles, ["id_type", "average_score"], bounded_by=forms
        )
        .select(
            "id_student",
            "id_type",
            "name_type",
            "surname",
            "first_name",
            "average_score",
        )
        .orderBy("name_type", "id_student")
    )


def _count_students(student: DataFrame, key: str) -> DataFrame:
    return student.groupBy(key).agg(F.expr("count(*) AS count_students"))


def _aggregate_with_titles(
    student: DataFrame, directions: DataFrame, levels: DataFrame, forms: DataFrame
) -> DataFrame:
    """Compute partial aggregates by direction, level and form id, then join their titles."""
    partial_aggs = student.groupBy("id_direction", "id_level", "id_type").agg(
        F.expr(f"count_if(average_score >= {SCHOLARSHIP_SCORE}) AS with_scholarship"),
        *partial_mean_aggregates("average_score"),
    )
    partial_aggs = with_title(partial_aggs, directions, "id_direction", "direction")
    partial_aggs = with_title(partial_aggs, levels, "id_level", "name_level")
    return with_title(partial_aggs, forms, "id_type", "name_type")
