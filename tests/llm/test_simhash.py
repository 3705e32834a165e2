import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries, simhash
from tests.llm.corpus import bag, keeps_clashing_columns, with_clashing_columns


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def classes(values, has_edge):
    components = []
    for value in set(values):
        adjacent = [
            group
            for group in components
            if any(has_edge(value, other) for other in group)
        ]
        components = [group for group in components if group not in adjacent] + [
            frozenset({value}.union(*adjacent))
        ]
    return set(components)


def are_close(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 3


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    for group in classes([value for _, value in fingerprints], are_close):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield [(doc_id, value, min_id) for doc_id, value in members]


def test_sample_groups_match_reference(spark, tiny_dir, tiny_rows):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for group in reference_duplicate_groups(tiny_rows)
        for doc_id, value, min_id in group
    ]
    assert bag(queries.simhash_groups(spark, tiny_dir)) == bag(expected)


def test_edge_case_groups_match_reference(odd_docs, odd_rows, as_if_large):
    actual = [
        (doc_id, value % 2**64, min_id)
        for doc_id, value, min_id in simhash.find_near_duplicates(odd_docs).collect()
    ]
    assert bag(actual) == bag(
        row for group in reference_duplicate_groups(odd_rows) for row in group
    )


@pytest.mark.parametrize("max_bucket", [16, 512])
def test_skewed_buckets_preserve_connected_components(spark, configure, max_bucket):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(3)
    centre, variable_bits = rng.getrandbits(64), [63, *rng.sample(range(63), 21)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 9)))
        for _ in range(400)
    }
    for _ in range(100):
        fingerprints.add(
            centre := centre
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3, 3, 4])))
        )
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = set(
        map(
            tuple, simhash.find_spanning_edges(fingerprints_df, 3, max_bucket).collect()
        )
    )
    assert classes(
        fingerprints, lambda *pair: (max(pair), min(pair)) in edges
    ) == classes(fingerprints, are_close)


def test_keeps_exactly_one_row_per_group(odd_docs, odd_rows):
    deduped_df = simhash.drop_near_duplicates(with_clashing_columns(odd_docs))
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        group[0][2] for group in reference_duplicate_groups(odd_rows)
    )
    assert keeps_clashing_columns(deduped_df)


def test_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).collect() == []
