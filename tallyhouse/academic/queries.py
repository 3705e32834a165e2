"""Read-only entry points that run the academic reports on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.academic import namesakes, reports, scholarships
from tallyhouse.academic.scholarships import (
    DEFAULT_DIRECTION,
    DEFAULT_FORM,
    SHORTLIST_SIZE,
)
from tallyhouse.academic.tables import DIRECTIONS, FORMS, LEVELS, STUDENT
from tallyhouse.sources.store import read_tables


def student_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all students."""
    return reports.student_count(*read_tables(spark, data_dir, STUDENT))


def count_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by field of study."""
    return reports.count_by_direction(
        *read_tables(spark, data_dir, STUDENT, DIRECTIONS)
    )


def count_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by form of study."""
    return reports.count_by_form(*read_tables(spark, data_dir, STUDENT, FORMS))


def count_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by level of education."""
    return reports.count_by_level(*read_tables(spark, data_dir, STUDENT, LEVELS))


def score_stats_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum, minimum and mean score by field of study."""
    return reports.score_stats_by_direction(
        *read_tables(spark, data_dir, STUDENT, DIRECTIONS)
    )


def avg_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score by level of education."""
    return reports.avg_by_level(*read_tables(spark, data_dir, STUDENT, LEVELS))


def avg_by_direction_level_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score by field, level and form of study."""
    return reports.avg_by_direction_level_form(
        *read_tables(spark, data_dir, STUDENT, DIRECTIONS, LEVELS, FORMS)
    )


def enrolment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enrolment, scholarships and scores by field, level and form, with all subtotals."""
    return reports.build_enrolment_cube(
        *read_tables(spark, data_dir, STUDENT, DIRECTIONS, LEVELS, FORMS)
    )


def grade_distribution(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Count excellent, good, satisfactory and failing students; four comma-separated ``labels`` rename the grades."""
    return reports.grade_distribution(
        *read_tables(spark, data_dir, STUDENT), reports.GRADES.with_labels(labels)
    )


def best_per_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one top-scoring student per field of study."""
    return reports.best_per_direction(
        *read_tables(spark, data_dir, STUDENT, DIRECTIONS)
    )


def best_per_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring students per form of study, including ties."""
    return reports.best_per_form(*read_tables(spark, data_dir, STUDENT, FORMS))


def scholarship_tier(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Assign each student a scholarship tier by score; ``labels`` overrides the four tier names, highest first."""
    return scholarships.scholarship_tier(
        *read_tables(spark, data_dir, STUDENT), scholarships.TIERS.with_labels(labels)
    )


def scholarship_shortlist(
    spark: SparkSession,
    data_dir: str,
    direction: str = DEFAULT_DIRECTION,
    form: str = DEFAULT_FORM,
    k: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Shortlist the top ``k`` students in one field and form of study for the increased scholarship."""
    tables = read_tables(spark, data_dir, STUDENT, DIRECTIONS, FORMS)
    return scholarships.scholarship_shortlist(*tables, direction, form, k)


def scholarship_ranking(
    spark: SparkSession, data_dir: str, k: int = SHORTLIST_SIZE
) -> DataFrame:
    """Rank all students within their field and form of study, flagging the top ``k`` per group as shortlisted."""
    return scholarships.rank_scholarship_candidates(
        *read_tables(spark, data_dir, STUDENT, DIRECTIONS, FORMS), k
    )


def shared_surname_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students who share a surname with another student."""
    return namesakes.shared_surname_count(*read_tables(spark, data_dir, STUDENT))


def full_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List full names shared by multiple students."""
    return namesakes.full_namesakes(*read_tables(spark, data_dir, STUDENT))


def common_surnames_approx(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find frequent surnames with a fixed-size sketch."""
    return namesakes.find_common_surnames(
        *read_tables(spark, data_dir, STUDENT), one_in
    )


def namesake_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate student records, allowing for typos in surnames."""
    return namesakes.cluster_duplicate_students(*read_tables(spark, data_dir, STUDENT))
