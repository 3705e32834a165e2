"""Build shingle sets ordered by ascending frequency, and choose each set's prefix length for a similarity join.

The ordering uses corpus-wide document frequencies. Each shard of texts sends a four-byte key per distinct shingle to
the hash buckets, and receives one byte per key: the log-scaled document frequency. Even a very common shingle is
therefore requested only once per shard. Frequencies can only be overestimated and are consistent across texts, so they
affect the cost of the join but never its result.

Most texts have too many unique shingles to reach the similarity threshold. Sets are kept only for the remaining texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    Batches,
    build_binary_array,
    partition_by_group_number,
    map_batches,
)
from tallyhouse.llm.word_arrays import (
    extend_hashes,
    hash_values,
    concat_text_bytes,
    split_words,
)

TEXT_BYTES_PER_SHARD = 8 << 20
LEVELS_PER_DOUBLING = 4
MAX_MATCHES = 8
# Per-shingle cost of verifying a candidate pair, relative to scanning one posting list entry.
VERIFY_COST = 1 / 16
# Fraction of a posting list scanned for a shingle so late in the prefix that only clearly smaller sets can match on it.
SMALLER_SHARE = 1 / 16

_SHINGLE_SET_SCHEMA = """text_key binary, node bigint, size bigint, own bigint, matches bigint, prefix array<bigint>,
    shared array<bigint>"""


def build_ordered_shingle_sets(
    texts: DataFrame, num_shards: int, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return one row per distinct ``text_key``, processing the binary ``text`` column in ``num_shards`` shards.

    ``node`` is the text's numeric id, ``size`` its distinct shingle count, and ``own`` the count unique to it. If the
    text can reach a Jaccard similarity of ``min_percent``, ``shared`` holds the 64-bit hashes of its other shingles,
    rarest first, and ``prefix`` holds the leading ones. Two similar texts share at least as many prefix shingles as the
    smaller of their ``matches`` values.
    """
    sharded = texts.select(
        F.pmod(F.hash("text_key"), F.lit(num_shards)).alias("shard"), "text_key", "text"
    )
    deduped = map_batches(
        sharded, _deduplicate_partition, "shard int, text_key binary, text binary"
    )
    by_shard = (
        partition_by_group_number(deduped, "shard", num_shards)
        .dropDuplicates(["shard", "text_key"])
        .groupBy("shard")
    )
    requests = by_shard.applyInArrow(
        lambda shard: _build_frequency_requests(shard, shingle_words, num_shards),
        "bucket int, shard int, keys binary, counts binary",
    )
    by_bucket = partition_by_group_number(requests, "bucket", num_shards).groupBy(
        "bucket"
    )
    responses = by_bucket.applyInArrow(
        _compute_frequency_levels, "bucket int, shard int, levels binary"
    )
    return by_shard.cogroup(
        partition_by_group_number(responses, "shard", num_shards).groupBy("shard")
    ).applyInArrow(
        lambda shard, levels: _order_shingles_by_frequency(
            shard, levels, shingle_words, min_percent
        ),
        _SHINGLE_SET_SCHEMA,
    )


def _deduplicate_partition(batches: Batches) -> Batches:
    """Deduplicate by ``text_key`` before the shuffle, so a heavily repeated text does not skew its shard."""
    seen = set()
    for batch in batches:
        index_by_key = {
            key: index
            for index, key in enumerate(batch["text_key"].to_pylist())
            if key not in seen
        }
        seen.update(index_by_key)
        yield batch.take(pa.array(index_by_key.values(), pa.int64()))


def build_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes, and the distinct (text, shingle) pairs as two index arrays."""
    data, offsets = concat_text_bytes(texts)
    words = split_words(data.lower(), offsets)
    text_ids = words.owners()
    word_hashes = hash_values(words.vocabulary)[words.codes]
    widths = np.minimum(np.diff(words.firsts), shingle_words)[text_ids]
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + widths <= words.firsts[text_ids + 1]
    )
    hashes = word_hashes[starts]
    widths = widths[starts]
    for step in range(1, shingle_words):
        hashes = np.where(
            step < widths,
            extend_hashes(hashes, word_hashes.take(starts + step, mode="clip")),
            hashes,
        )
    hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    pairs = np.sort(text_ids[starts] << 32 | shingle_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _build_frequency_requests(
    shard: pa.Table, shingle_words: int, num_buckets: int
) -> pa.Table:
    """Group a shard's shingle counts by bucket. A hash's high 32 bits select the bucket; the low 32 are its key."""
    hashes, _, shingle_ids = build_shingle_sets(shard["text"], shingle_words)
    counts = (
        np.bincount(shingle_ids).clip(max=np.iinfo(np.uint16).max).astype(np.uint16)
    )
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(np.int32)
    offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=num_buckets))
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
            "keys": build_binary_array(hashes.astype(np.uint32), offsets),
            "counts": build_binary_array(counts, offsets),
        }
    )


def _compute_frequency_levels(asked: pa.Table) -> pa.Table:
    """Return each key's log-scaled document frequency, in request order. Level 0 means it occurs in a single text."""
    (keys, offsets), (counts, _) = concat_text_bytes(asked["keys"]), concat_text_bytes(
        asked["counts"]
    )
    _, shingle_ids = np.unique(np.frombuffer(keys, np.uint32), return_inverse=True)
    totals = np.bincount(shingle_ids, np.frombuffer(counts, np.uint16))
    levels = np.ceil(np.log2(totals) * LEVELS_PER_DOUBLING).astype(np.uint8)
    return asked.select(["bucket", "shard"]).append_column(
        "levels", build_binary_array(levels[shingle_ids], offsets // 4)
    )


def _order_shingles_by_frequency(
    shard: pa.Table, responses: pa.Table, shingle_words: int, min_percent: int
) -> pa.Table:
    shard = shard.sort_by("text_key")
    hashes, text_ids, shingle_ids = build_shingle_sets(shard["text"], shingle_words)
    levels = np.frombuffer(
        concat_text_bytes(responses.sort_by("bucket")["levels"])[0], np.uint8
    )[shingle_ids]
    sizes, unique_counts = (
        np.bincount(ids, minlength=len(shard))
        for ids in (text_ids, text_ids[levels == 0])
    )
    slack = sizes * (100 - min_percent) // 100 - unique_counts

    shared_indices = np.flatnonzero((levels > 0) & (slack[text_ids] >= 0))
    shared_indices = shared_indices[
        np.lexsort([levels[shared_indices], text_ids[shared_indices]])
    ]
    offsets = np.searchsorted(text_ids[shared_indices], np.arange(len(shard) + 1))
    matches = choose_min_prefix_matches(
        2 ** (levels[shared_indices] / LEVELS_PER_DOUBLING) - 1,
        offsets,
        unique_counts,
        sizes,
        min_percent,
    )
    shared = hashes[shingle_ids[shared_indices]].view(np.int64)
    prefix_indices = np.flatnonzero(
        np.arange(len(shared_indices))
        < (offsets[:-1] + slack + matches)[text_ids[shared_indices]]
    )
    return pa.table(
        {
            "text_key": shard["text_key"],
            "node": shard["shard"].to_numpy().astype(np.int64) << 32
            | np.arange(len(shard)),
            "size": sizes,
            "own": unique_counts,
            "matches": matches,
            "prefix": pa.ListArray.from_arrays(
                np.searchsorted(prefix_indices, offsets).astype(np.int32),
                shared[prefix_indices],
            ),
            "shared": pa.ListArray.from_arrays(offsets.astype(np.int32), shared),
        }
    )


def choose_min_prefix_matches(
    posting_counts: np.ndarray,
    offsets: np.ndarray,
    unique_counts: np.ndarray,
    sizes: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Return the required number of prefix matches that minimizes each text's estimated join cost.

    ``posting_counts`` holds the number of other texts containing each shared shingle, delimited per text by
    ``offsets``. Requiring ``m`` matches needs a prefix ``m`` longer than the number of shingles a similar text may
    lack. The cost is a scan of those shingles' posting lists, plus one verification per text that appears in ``m`` of
    them. The number of such candidates is at most the number of postings divided by ``m``.
    """
    cumulative_postings = np.append(0, np.cumsum(posting_counts))
    matches = np.arange(1, MAX_MATCHES + 1)[:, None]
    starts = offsets[:-1]
    ends = offsets[1:]
    full_prefix_len = sizes * (100 - min_percent) // 100 - unique_counts + matches
    equal_size_prefix_len = (
        sizes * (100 - min_percent) // (100 + min_percent) - unique_counts
    ).clip(0) + matches
    head_postings, total_postings = (
        cumulative_postings[(starts + length).clip(starts, ends)]
        - cumulative_postings[starts]
        for length in (equal_size_prefix_len, full_prefix_len)
    )
    tail_postings = (total_postings - head_postings) * SMALLER_SHARE
    # The long posting lists in the tail mostly contain the same texts, which further matches would not prune.
    candidates = (head_postings + np.minimum(tail_postings, head_postings)) / matches
    costs = np.where(
        starts + full_prefix_len <= ends,
        head_postings + tail_postings + candidates * sizes * VERIFY_COST,
        np.inf,
    )
    return costs.argmin(axis=0) + 1
