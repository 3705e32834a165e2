"""Test that the join prefilter loses no rows or matches, and that its false positives do not affect results."""

import pytest

from tallyhouse.llm import line_dedup, quality, sieve, simhash, substring_dedup
from tests.llm.corpus import bag


@pytest.fixture(scope="module")
def rows(spark):
    edge_case_ids_df = spark.createDataFrame(
        [(None,), (None,), (10,), (-(2**63),), (2**63 - 1,)], "id bigint"
    )
    return spark.range(20_000).union(edge_case_ids_df)


def test_no_false_negatives_and_few_false_positives(rows):
    keys_df = rows.filter("id IS NULL OR id % 10 = 0")
    candidates, unmatched = map(bag, sieve.sift(rows, keys_df))
    assert candidates + unmatched == bag(rows) and not candidates & unmatched
    assert bag(keys_df) <= candidates
    assert candidates.total() - keys_df.count() < 0.02 * unmatched.total()


def test_empty_key_set_yields_no_candidates(rows):
    candidates_df, unmatched_df = sieve.sift(rows, rows.filter("id = -1"))
    assert candidates_df.isEmpty() and bag(unmatched_df) == bag(rows)


def test_skips_prefilter_when_key_set_is_too_large(rows, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 2)
    candidates_df, unmatched_df = sieve.sift(rows, rows.filter("id < 100"))
    assert candidates_df is rows and unmatched_df.isEmpty()


@pytest.mark.parametrize(
    ("module", "operator"),
    [
        (quality, quality.keep_good_documents),
        (
            line_dedup,
            lambda docs_df: line_dedup.remove_boilerplate(docs_df, min_sites=3),
        ),
        (simhash, simhash.drop_near_duplicates),
        (substring_dedup, substring_dedup.remove_repeated_passages),
    ],
)
def test_false_positives_do_not_affect_results(odd_docs, monkeypatch, module, operator):
    def run_operator():
        return sorted(map(repr, operator(odd_docs).collect()))

    prefiltered_result = run_operator()
    monkeypatch.setattr(module, "sift", lambda df, keys_df: (df, df.filter("false")))
    assert run_operator() == prefiltered_result
