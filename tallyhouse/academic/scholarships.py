"""Scholarship tier assignment and candidate ranking for the increased scholarship."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.academic.reports import GRADES
from tallyhouse.functions.labels import LabelScale
from tallyhouse.operators.joins import lookup_join, with_title
from tallyhouse.operators.ordering import rank_within, top_k
from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.plans.staging import stage

TIERS = GRADES.relabelled("increased", "standard", "social_only", "none")
# Default field (applied mathematics) and form of study (full-time) for the shortlist.
DEFAULT_DIRECTION = "прикладная математика"
DEFAULT_FORM = "очное"
SHORTLIST_SIZE = 5


def scholarship_tier(student: DataFrame, tiers: LabelScale = TIERS) -> DataFrame:
    """Assign each student a scholarship tier based on their unrounded score."""
    return student.select(
        "id_student",
        "first_name",
        "surname",
        "average_score",
        tiers.label("average_score").alias("tier"),
    )


def scholarship_shortlist(
    student: DataFrame,
    directions: DataFrame,
    forms: DataFrame,
    direction: str = DEFAULT_DIRECTION,
    form: str = DEFAULT_FORM,
    k: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return the top ``k`` students for the given direction and form titles, breaking ties by lowest student id."""
    directions = directions.filter(F.col("title") == direction)
    forms = forms.filter(F.col("title") == form)
    candidates = _with_titles(student, directions, forms).select(
        "id_student",
        "surname",
        "first_name",
        "patronymic",
        "average_score",
        "name_direction",
        "name_type",
    )
    return top_k(candidates, "place", k, "-average_score", "id_student")


def rank_scholarship_candidates(
    student: DataFrame, directions: DataFrame, forms: DataFrame, k: int = SHORTLIST_SIZE
) -> DataFrame:
    """Rank students within their direction and form titles, flagging the top ``k`` as shortlisted.

    ``share_below`` is the fraction of the group with a strictly lower score.
    """
    title_cols = ["name_direction", "name_type"]
    # Wrap the titles in a struct to make the join key null-safe.
    group_key = F.expr("struct(name_direction, name_type) AS study_group")
    group_sizes = (
        _with_titles(
            student.groupBy("id_direction", "id_type").count(), directions, forms
        )
        .groupBy(group_key)
        .agg(F.expr("sum(count) AS group_size"))
    )
    candidates = _with_titles(student, directions, forms).select(
        "id_student", *title_cols, "average_score"
    )
    ranked_asc, group_sizes = run_concurrently(
        student.sparkSession,
        partial(
            rank_within, candidates, title_cols, "average_score", F.desc("id_student")
        ),
        partial(stage, group_sizes),
    )
    return lookup_join(
        ranked_asc.select("*", group_key), group_sizes, "study_group"
    ).selectExpr(
        *candidates.columns,
        "group_size - number + 1 AS place",
        f"group_size - number < {int(k)} AS shortlisted",
        "(rank - 1) / group_size AS share_below",
    )


def _with_titles(df: DataFrame, directions: DataFrame, forms: DataFrame) -> DataFrame:
    return with_title(
        with_title(df, directions, "id_direction", "name_direction"),
        forms,
        "id_type",
        "name_type",
    )
