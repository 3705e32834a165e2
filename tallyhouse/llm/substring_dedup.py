"""Substring deduplication: remove passages that already appear in an earlier document.

Each fixed-size sliding window of words gets a Rabin-Karp hash. Spark shuffles equal hashes together and finds the first
document for each. Duplicate windows are routed back to the later documents and merged into maximal spans.

There is a window for nearly every word, so windows are shuffled in packed blocks, at about nine bytes each, instead of
as rows. Blocks stay large because a task writes to at most ``FAN_OUT`` buckets. With more buckets, routing takes
several shuffle rounds, each resolving more digits of the bucket number. Every task deduplicates locally and forwards
only the first occurrence of a hash to its bucket, so very common passages do not cause skew.

Windows are considered equal if their 64-bit hashes match within a task. Buckets are assigned by a second hash and hold
a bounded number of windows, so the false positive rate stays near 1e-13 per window at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.documents import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    row_key,
    unpack_doc_struct,
    pack_doc_struct,
)
from tallyhouse.llm.sieve import sift
from tallyhouse.llm.tasks import (
    Batches,
    iter_chunks,
    partition_by_group_number,
    map_batches,
    repartition_small_input,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.sizes import task_count
from tallyhouse.plans.staging import stage

WINDOW_WORDS = 50
CHUNK_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 12 << 20
FAN_OUT = 4096
# Odd multipliers of the two polynomial hashes modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
BUCKET_BASE = 0xD1B54A32D192ED03

# Row indices of a task's window matrix, which has one column per window. Known duplicates have no target bucket.
_HASH, _ID, _TEXT_HASH, _TARGET = range(4)
_REPEAT = -1
_PARCELS = "bucket int, hashes binary, labels binary"
_SPANS = "array<struct<start: bigint, end: bigint>>"
_CUT = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, fan_out: int = FAN_OUT
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans`` (half-open ranges of word positions in the original text) and ``n_removed``. Windows are
    matched against the original input, and whitespace outside removed spans is preserved. Every row is returned. Null,
    empty and short texts are unchanged. Rows that share an id are not deduplicated against each other, and null ids
    sort last. Empty input gives empty output. Even a very long text is processed whole by a single task, using about
    200 bytes per word.
    """
    if window < 1 or fan_out < 2:
        raise ValueError(
            "A window needs at least one word, and the fan-out must be at least two."
        )
    keyed_df = _with_compact_keys(docs)
    text_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(task_count(docs), -(-text_bytes // TEXT_BYTES_PER_BUCKET))
    repeats_df = stage(
        _repeated_windows(_distinct_texts(keyed_df), window, buckets, fan_out)
    )
    candidates_df, unmatched_df = sift(keyed_df, repeats_df)

    @F.arrow_udf(f"text string, spans {_SPANS}")
    def remove_spans(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        rows = zip(texts, hashes)
        return pa.array(
            [
                (
                    _remove_repeated_spans(text.as_py(), repeats, window)
                    if text.is_valid
                    else None
                )
                for text, repeats in rows
            ],
            _CUT,
        )

    matched_text = F.when(F.col("hashes").isNotNull(), F.col("doc.text").cast("binary"))
    # Force a sort-merge join: duplicate hashes compress so well that their file size could trigger a broadcast.
    joined_df = candidates_df.join(repeats_df.hint("merge"), list(ROW_KEY), "left")
    deduplicated_df = joined_df.select(
        "doc", remove_spans(matched_text, "hashes").alias("cut")
    )
    spans = F.coalesce("cut.spans", F.array().cast(_SPANS))
    return unpack_doc_struct(
        deduplicated_df.unionByName(
            unmatched_df.select("doc"), allowMissingColumns=True
        ),
        text=F.coalesce("cut.text", "doc.text"),
        removed_spans=spans,
        n_removed=F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    )


def _with_compact_keys(docs: DataFrame) -> DataFrame:
    """Add row keys. Every window carries its key, so ``text_hash`` is zeroed for unique ids to compress well."""
    keyed_df = docs.select(pack_doc_struct(), *row_key())
    duplicate_ids_df = stage(keyed_df.groupBy("id").count().where("count > 1"))
    return lookup_join(
        keyed_df, duplicate_ids_df, "id", "left", row_id="text_hash"
    ).selectExpr(
        "doc",
        "id",
        "if(count IS NULL, 0, text_hash) AS text_hash",
        "count IS NOT NULL AS shares_id",
    )


def _distinct_texts(keyed_df: DataFrame) -> DataFrame:
    """Return one text per key. Duplicate rows would cause skew, as their windows all route back to one task."""
    columns = [*ROW_KEY, F.col("doc.text").cast("binary").alias("text")]
    texts = keyed_df.where("doc.text IS NOT NULL")
    unique_id_df, shared_id_df = (
        texts.where(condition).select(*columns)
        for condition in ("NOT shares_id", "shares_id")
    )
    return repartition_small_input(unique_id_df).union(shared_id_df.distinct())


def _repeated_windows(
    texts: DataFrame, window: int, buckets: int, fan_out: int
) -> DataFrame:
    """Return the key and duplicate window ``hashes`` of each text that repeats windows from an earlier text."""
    strides = [1]
    while strides[0] * fan_out < buckets:
        strides.insert(0, strides[0] * fan_out)
    buckets += -buckets % strides[0]

    def shuffle_and_map(
        df: DataFrame,
        function: Callable[..., Batches],
        schema: str = _PARCELS,
        **kwargs: int,
    ) -> DataFrame:
        partitioned_df = partition_by_group_number(
            df, "bucket", buckets
        ).sortWithinPartitions("bucket")
        return map_batches(partitioned_df, function, schema, **kwargs)

    # Sort so that task retries are deterministic: local deduplication depends on which texts share a chunk.
    sorted_df = texts.sortWithinPartitions(*ROW_KEY)
    blocks_df = map_batches(
        sorted_df,
        _hash_windows,
        _PARCELS,
        window=window,
        buckets=buckets,
        stride=strides[0],
    )
    for stride in strides[1:]:
        blocks_df = shuffle_and_map(blocks_df, _premark_repeats, stride=stride)
    blocks_df = shuffle_and_map(
        blocks_df, _route_repeats_to_documents, buckets=buckets, stride=strides[0]
    )
    for stride in strides[1:]:
        blocks_df = shuffle_and_map(blocks_df, _forward_windows, stride=stride)
    return shuffle_and_map(
        blocks_df,
        _collect_repeats_by_text,
        "id bigint, text_hash bigint, hashes array<bigint>",
    )


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute ``sum(values[i + j] * base ** j for j in range(window))`` mod 2^64 for each ``i`` using prefix sums."""
    n_windows = max(0, len(values) - window + 1)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base, np.uint64)), out=prefix[1:]
    )
    return (prefix[window:] - prefix[:n_windows]) * np.cumprod(
        np.full(n_windows, pow(base, -1, 2**64), np.uint64)
    )


def _hash_windows(batches: Batches, window: int, buckets: int, stride: int) -> Batches:
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        keys, row_indices = np.unique(
            [chunk[name].to_numpy() for name in ROW_KEY], axis=1, return_index=True
        )
        texts = [
            _word_hashes(text) for text in chunk["text"].take(row_indices).to_pylist()
        ]
        word_hashes = np.concatenate(texts)
        doc_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        hashes = rolling_hashes(word_hashes, window, HASH_BASE).view(np.int64)
        starts = np.flatnonzero(doc_indices[: len(hashes)] == doc_indices[window - 1 :])
        # Deduplicate windows within each text, since each distinct window only needs to be checked once.
        starts = starts[~pd.Index(hashes[starts] + doc_indices[starts]).duplicated()]
        targets = _bucket_for_hash(
            rolling_hashes(word_hashes, window, BUCKET_BASE)[starts], buckets
        )
        windows = np.vstack([hashes[starts], keys[:, doc_indices[starts]], targets])
        yield from _pack_shuffle_blocks(
            _mark_repeats(windows), _bucket_for_row_key(keys, buckets)[0], stride
        )


def _premark_repeats(batches: Batches, stride: int) -> Batches:
    for bucket, windows in _iter_buckets(batches):
        yield from _pack_shuffle_blocks(_mark_repeats(windows), bucket, stride)


def _route_repeats_to_documents(batches: Batches, buckets: int, stride: int) -> Batches:
    for bucket, windows in _iter_buckets(batches):
        repeats = windows[:, _mark_repeats(windows)[_TARGET] == _REPEAT]
        repeats[_TARGET] = _bucket_for_row_key(repeats[[_ID, _TEXT_HASH]], buckets)
        yield from _pack_shuffle_blocks(repeats, bucket, stride)


def _forward_windows(batches: Batches, stride: int) -> Batches:
    for bucket, windows in _iter_buckets(batches):
        yield from _pack_shuffle_blocks(windows, bucket, stride)


def _collect_repeats_by_text(batches: Batches) -> Batches:
    for _, windows in _iter_buckets(batches):
        hashes, ids, text_hashes, _ = windows[:, np.lexsort(windows[[_ID, _TEXT_HASH]])]
        starts = np.flatnonzero(
            np.append(
                True, (ids[1:] != ids[:-1]) | (text_hashes[1:] != text_hashes[:-1])
            )
        )
        hash_lists = pa.ListArray.from_arrays(
            np.append(starts, len(hashes)).astype(np.int32), hashes
        )
        yield pa.record_batch(
            {"id": ids[starts], "text_hash": text_hashes[starts], "hashes": hash_lists}
        )


def _mark_repeats(windows: np.ndarray) -> np.ndarray:
    """Mark, in place, each window whose hash also occurs in ``windows`` with a smaller id."""
    codes, unique_hashes = pd.factorize(windows[_HASH])
    min_ids = np.full(len(unique_hashes), NULL_ID_SENTINEL)
    np.minimum.at(min_ids, codes, windows[_ID])
    windows[_TARGET, windows[_ID] > min_ids[codes]] = _REPEAT
    return windows


def _bucket_for_hash(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> 32).astype(np.int64) * buckets >> 32


def _bucket_for_row_key(keys: np.ndarray, buckets: int) -> np.ndarray:
    return _bucket_for_hash((keys[0] ^ keys[1]).view(np.uint64) * HASH_BASE, buckets)


def _pack_shuffle_blocks(
    windows: np.ndarray, source_bucket: int, stride: int
) -> Batches:
    """Pack windows into one block per destination bucket.

    Each window goes to the range of ``stride`` buckets containing its target. Known duplicates go to ``source_bucket``.
    """
    targets = windows[_TARGET]
    if not len(targets):
        return
    bucket = np.where(
        targets == _REPEAT,
        source_bucket,
        targets // stride * stride + source_bucket % stride,
    )
    order = np.argsort(bucket.astype(np.min_scalar_type(bucket.max())), kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    hashes, labels = [], []
    for indices in np.split(order, starts[1:]):
        block = windows.take(indices, axis=1)
        hashes.append(block[_HASH].tobytes())
        # Delta-encode keys and targets: adjacent windows have similar values, so the deltas compress well.
        labels.append(
            pa.compress(np.diff(block[_ID:], prepend=0).tobytes(), "zstd", asbytes=True)
        )
    yield pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int32),
            "hashes": hashes,
            "labels": labels,
        }
    )


def _iter_buckets(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for bucket, group in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bucket")
    ):
        blocks = list(group)
        ends = np.cumsum([len(block["hashes"]) // 8 for block in blocks])
        windows = np.empty((4, ends[-1]), np.int64)
        for block, view in zip(blocks, np.split(windows, ends, axis=1)):
            view[_HASH] = np.frombuffer(block["hashes"], np.int64)
            deltas = np.frombuffer(
                pa.decompress(block["labels"], view[_ID:].nbytes, "zstd"), np.int64
            )
            view[_ID:] = deltas.reshape(3, -1).cumsum(axis=1)
        yield bucket, windows


def _remove_repeated_spans(
    text: bytes, repeated_hashes: pa.ListScalar, window: int
) -> dict:
    """Merge a text's duplicate windows into maximal spans and remove them along with their trailing whitespace."""
    hashes = rolling_hashes(_word_hashes(text), window, HASH_BASE).view(np.int64)
    sorted_repeats = np.sort(repeated_hashes.values.to_numpy())
    matches = np.flatnonzero(
        sorted_repeats.take(np.searchsorted(sorted_repeats, hashes), mode="clip")
        == hashes
    )
    gaps = np.flatnonzero(np.diff(matches) > window)
    starts = matches[np.append(0, gaps + 1)]
    ends = matches[np.append(gaps, -1)] + window

    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 32) & ((byte_values < 9) | (byte_values > 13))
    word_offsets = np.append(
        np.flatnonzero(in_word & ~np.append(False, in_word[:-1])), len(text)
    )
    cleaned = b"".join(
        text[start:end]
        for start, end in zip(
            [0, *word_offsets[ends]], [*word_offsets[starts], len(text)]
        )
    )
    if word_offsets[ends[-1]] == len(text):
        cleaned = cleaned.rstrip()
    return {
        "text": cleaned.decode(errors="replace"),
        "spans": list(zip(starts.tolist(), ends.tolist())),
    }
