from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from tallyhouse.llm import exact_dedup
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import bag, with_clashing_columns


def reference_duplicate_groups(rows, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), sha256(
                text
            ).hexdigest()


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_finds_duplicates_across_partitions_and_batches(
    odd_docs, odd_rows, in_small_batches, keep, choose
):
    assert bag(find_exact_duplicates(with_clashing_columns(odd_docs), keep)) == bag(
        reference_duplicate_groups(odd_rows, choose)
    )


def test_finds_duplicates_within_single_batch(odd_docs, odd_rows):
    assert bag(find_exact_duplicates(odd_docs)) == bag(
        reference_duplicate_groups(odd_rows, min)
    )


def test_hash_collisions_do_not_merge_distinct_texts():
    batch = pa.record_batch(
        {
            "doc_id": [1, 2, 3, 4],
            "text": [b"a", b"a", b"b", b"c"],
            "spread": [7, 7, 7, 7],
        }
    )
    (groups,) = exact_dedup._group_equal_texts(iter([batch]))
    assert groups["ids"].to_pylist() == [[1, 2], [3], [4]]
    assert groups["open_text"].to_pylist() == [b"a", b"b", b"c"]


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
