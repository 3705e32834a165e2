import math
import random

import numpy as np
import pytest

from tallyhouse.llm.substring_dedup import (
    HASH_BASE,
    remove_repeated_passages,
    rolling_hashes,
)
from tests.llm.corpus import (
    DOCUMENTS,
    bag,
    keeps_clashing_columns,
    split_words,
    with_clashing_columns,
)


def reference_substring_dedup(rows, size):
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text, _ in rows
    ]
    min_ranks = {}
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - size + 1):
            min_ranks.setdefault(tuple(words[start : start + size]), rank)
    for doc_id, rank, words in docs:
        starts = [
            start
            for start in range(len(words) - size + 1)
            if min_ranks[tuple(words[start : start + size])] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        yield doc_id, len(removed_positions), " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def collect_results(cleaned_df):
    return bag(
        (row.doc_id, row.n_removed, " ".join(split_words(row.text)))
        for row in cleaned_df.collect()
    )


def test_edge_case_documents_match_reference(odd_docs, odd_rows, in_small_batches):
    cleaned_df = remove_repeated_passages(with_clashing_columns(odd_docs))
    assert collect_results(cleaned_df) == bag(reference_substring_dedup(odd_rows, 50))
    assert keeps_clashing_columns(cleaned_df)


@pytest.mark.parametrize(("size", "fan_out"), [(1, 4096), (6, 4096), (6, 3), (5, 2)])
def test_overlapping_repeats_match_reference_across_fan_outs(spark, size, fan_out):
    rng = random.Random(size)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("abcd", k=rng.randrange(40))), None)
        for _ in range(120)
    ]
    cleaned_df = remove_repeated_passages(
        spark.createDataFrame(rows, DOCUMENTS), size, fan_out
    )
    assert collect_results(cleaned_df) == bag(reference_substring_dedup(rows, size))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c x d e f", None),
        (2, "Keep\tthis\na b c d e f  and\nthis a b c\n", None),
        (3, None, None),
    ]
    cleaned_df = remove_repeated_passages(spark.createDataFrame(rows, DOCUMENTS), 3)
    first, second, third = cleaned_df.orderBy("doc_id").collect()
    assert (first.text, third.text) == ("a b c x d e f", None)
    assert second.text == "Keep\tthis\nand\nthis"
    assert [tuple(span) for span in second.removed_spans] == [(2, 8), (10, 13)]


def test_rolling_hashes_match_polynomial_definition():
    values = np.random.default_rng(0).integers(0, 2**64, 60, np.uint64)
    expected = [
        sum(int(values[start + i]) * HASH_BASE**i for i in range(50)) % 2**64
        for start in range(11)
    ]
    assert rolling_hashes(values, 50, HASH_BASE).tolist() == expected


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
