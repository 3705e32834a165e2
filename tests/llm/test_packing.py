import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import packing, queries
from tests.llm.corpus import bag, keeps_clashing_columns, with_clashing_columns


def sequential_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


def reference_chunks(rows, library_ids):
    for doc_id, text, _ in rows:
        ids = np.array([*library_ids(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            yield doc_id, chunk_index, start, ids[start : start + 2048]


LENGTH_DISTRIBUTIONS = {
    "uniform": lambda rng: rng.randint(1, 512),
    "short": lambda rng: min(512, int(rng.lognormvariate(4, 0.8)) + 1),
    "a third of one token": lambda rng: rng.choice(
        [1, rng.randint(1, 512), rng.randint(1, 512)]
    ),
    "all alike": lambda rng: 171,
}


@pytest.mark.parametrize("kind", LENGTH_DISTRIBUTIONS)
def test_sequence_count_is_close_to_sequential_best_fit(spark, kind):
    rng = random.Random(0)
    lengths = [LENGTH_DISTRIBUTIONS[kind](rng) for _ in range(3000)]
    rows = packing.best_fit(
        spark.createDataFrame(list(enumerate(lengths)), "number int, length int"), 512
    ).collect()
    assert bag((row.number, row.length) for row in rows) == bag(enumerate(lengths))
    assert count_valid_sequences(rows, 512) <= 1.01 * sequential_best_fit(lengths, 512)


def test_assigns_each_chunk_to_smallest_fitting_gap(spark):
    chunks_df = spark.createDataFrame(
        [(length,) for length in (9, 8, 7, 6, 4, 3, 2, 1)], "length int"
    )
    packed_df = packing.best_fit(with_clashing_columns(chunks_df), 10)
    assert count_valid_sequences(
        packed_df.collect(), 10
    ) == 4 and keeps_clashing_columns(packed_df)


def test_slots_per_gap_allocates_only_required_slots():
    gap_histogram = np.bincount([1000] * 50, minlength=2049)
    assert [
        packing.slots_per_gap(num_chunks, gap_histogram, 0, 1)
        for num_chunks in (3, 51, 10**6)
    ] == [1, 2, 2048]


def test_packing_is_independent_of_partitioning(spark, configure):
    chunks_df = spark.range(300).selectExpr(
        "id % 200 AS number", "pmod(hash(id % 200), 20) + 1 AS length"
    )
    single_partition_result = bag(packing.best_fit(chunks_df, 20))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        bag(packing.best_fit(chunks_df.repartition(5), 20)) == single_partition_result
    )


def test_sample_chunks_match_reference(spark, tiny_dir, tiny_rows, library_ids):
    rows = queries.packed_pieces(spark, tiny_dir).collect()
    expected = [
        (*chunk_key, len(ids), zlib.crc32(ids))
        for *chunk_key, ids in reference_chunks(tiny_rows, library_ids)
    ]
    assert bag(row[:5] for row in rows) == bag(expected)
    assert (
        count_valid_sequences(rows, 2048)
        <= sequential_best_fit([row.length for row in rows], 2048) + 1
    )


def test_packing_preserves_all_token_ids_of_edge_case_documents(
    odd_docs, odd_rows, tokenizer_path, library_ids
):
    actual = []
    for row in packing.pack_documents(
        with_clashing_columns(odd_docs), tokenizer_path, 0
    ).collect():
        assert len(row.ids) == 4 * sum(row.lengths) <= 4 * 2048
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        actual += [(doc_id, *ids) for doc_id, ids in zip(row.doc_ids, chunks)]
    assert bag(actual) == bag(
        (doc_id, *ids) for doc_id, _, _, ids in reference_chunks(odd_rows, library_ids)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="not from 1 to 10"):
        packing.best_fit(spark.createDataFrame([(length,)], "length int"), 10)


def test_empty_input(no_docs):
    assert queries.compute_piece_placements(no_docs).collect() == []
