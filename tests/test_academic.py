"""Tests academic reports, including the row order of sorted ones, on a dataset small enough to verify by hand."""

import pytest

from tallyhouse.academic import queries, sql
from tallyhouse.academic.namesakes import find_common_surnames
from tests.compare import assert_same_rows, connect, to_tuples
from tests.tables import write_tables


@pytest.fixture(scope="module")
def college(tmp_path_factory):
    lookup_titles = {
        "level_of_education": ["BA", "MA"],
        "direction": ["math", "art", "art", "law"],
        "types_of_training": ["day", "night", None],
    }
    return write_tables(
        tmp_path_factory.mktemp("college"),
        lookups=[
            (name, key, title)
            for name, titles in lookup_titles.items()
            for key, title in enumerate(titles, 1)
        ],
        student=[
            (2, 2, 1, 1, "A", "X", "P", 5.0),
            (1, 2, 1, 1, "A", "X", "P", 5.0),
            (3, 2, 1, 2, "A", "Y", "P", 4.0),
            (4, 2, 2, 1, "B", "X", None, 3.99),
            (5, 1, 2, 2, "B", "X", None, 3.0),
            (6, 1, 3, 3, "C", "Z", "Q", 2.5),
            (7, None, 99, 2, "B", "X", None, 5.5),
        ],
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (queries.count_by_level, [(2, "MA", 4), (1, "BA", 2)]),
        (queries.avg_by_level, [(2, "MA", 4.5), (1, "BA", 2.75)]),
        (
            queries.grade_distribution,
            [("excellent", 2), ("good", 2), ("satisfactory", 2), ("failing", 1)],
        ),
        (queries.full_namesakes, [("B", "X", None, 3), ("A", "X", "P", 2)]),
        (
            queries.best_per_direction,
            [("art", 4, "B", "X", 3.99), ("math", 1, "A", "X", 5.0)],
        ),
        (queries.shared_surname_count, [(6,)]),
    ],
)
def test_ordered_reports(spark, college, report, expected):
    assert to_tuples(report(spark, college)) == expected


def test_ids_with_same_title_are_grouped_together(spark, college):
    assert_same_rows(
        queries.score_stats_by_direction(spark, college),
        [("math", 5.0, 4.0, 4.67), ("art", 3.99, 2.5, 3.16)],
    )


def test_best_per_form_keeps_ties_and_sorts_null_title_first(spark, college):
    assert [
        row.id_student for row in queries.best_per_form(spark, college).collect()
    ] == [6, 1, 2, 7]


def test_shortlist_accepts_title_filters_and_limit(spark, college):
    assert to_tuples(
        queries.scholarship_shortlist(spark, college, "math", "day", k=1)
    ) == [(1, 1, "A", "X", "P", 5.0, "math", "day")]


def assert_within_sketch_error(
    estimates: dict, exact_counts: dict, one_in: int
) -> None:
    threshold = sum(exact_counts.values()) / one_in
    assert {
        surname for surname, count in exact_counts.items() if count >= threshold
    } <= set(estimates)
    for surname, estimate in estimates.items():
        assert (
            threshold / 2
            <= exact_counts[surname]
            <= estimate
            <= exact_counts[surname] + threshold / 2
        )


def test_common_surnames(spark, any_dir):
    exact_counts = dict(connect(any_dir).sql(sql.SURNAME_COUNTS).fetchall())
    assert_within_sketch_error(
        dict(queries.common_surnames_approx(spark, any_dir).collect()),
        exact_counts,
        1000,
    )


def test_sketch_finds_common_surnames_in_high_cardinality_data(spark):
    surname_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'hundredth' ELSE string(id) END"
    students = spark.range(30_000, numPartitions=7).selectExpr(
        f"{surname_expr} AS surname"
    )
    estimates = dict(find_common_surnames(students, one_in=100).collect())
    assert set(estimates) == {"third", "hundredth"}
    assert_within_sketch_error(
        estimates, dict(students.groupBy("surname").count().collect()), 100
    )
