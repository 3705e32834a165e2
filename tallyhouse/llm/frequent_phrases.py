"""Frequent phrase mining with the partition algorithm of Savasere, Omiecinski and Navathe (SON, VLDB 1995).

Documents are hash-partitioned into equal shards. A phrase that occurs ``min_count`` times overall must occur at least
``min_count / shards`` times in some shard. Each shard is therefore mined in full at that local support threshold, the
union of the locally frequent phrases forms the candidate set, and the candidates are counted exactly across all shards.

A local support of 1 prunes nothing, so the number of shards cannot grow with the corpus. Instead, each shard is mined
by many tasks, one per hash bucket of its phrases. Candidates are shuffled to the same buckets for counting and are
never broadcast. Phrases are always compared by their text; the hash is only used for partitioning.

Nearly every word starts several phrases that occur nowhere else, so each task pre-aggregates its chunk of text and
emits each distinct phrase once, in compressed shuffle blocks. This also keeps very common phrases from skewing a
bucket. To keep blocks large, a task writes to at most ``fan_out`` buckets per shard. If there are more buckets, phrases
are routed through several shuffle rounds that merge partial counts along the way.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.tasks import (
    Batches,
    build_binary_array,
    iter_chunks,
    partition_by_group_number,
    flatten_binary_array,
    map_batches,
    repartition_small_input,
)
from tallyhouse.llm.word_arrays import (
    extend_hashes,
    hash_values,
    concat_text_bytes,
    split_words,
)
from tallyhouse.plans.sizes import task_count

MIN_COUNT = 30
MAX_WORDS = 4
SHARDS = 3
UNKNOWN_LANGUAGE = "und"
# Delimiters that end a phrase, and delimiters that only separate words within a phrase.
PHRASE_BREAKS = ".,;:!?\n\x0b\x0c\r"
WORD_BREAKS = " \t"

CHUNK_BYTES = 3 << 20
TEXT_BYTES_PER_BUCKET = 4 << 20
FAN_OUT = 1024

# Within tasks, a phrase is encoded as a line feed, its URL-encoded language, then each word preceded by a space.
_MARK = "\n"
_SHUFFLE_BLOCK_SCHEMA = "bucket int, phrases binary, figures binary, phrase_bytes bigint, figure_bytes bigint"


def frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    shards: int = SHARDS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find all phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase`` and ``occurrences``. Text is lowercased (ASCII only). A phrase is a sequence of
    consecutive words with no punctuation or line break between them, joined by single spaces. Overlapping occurrences
    are counted. The empty phrase holds the total word count for its language.

    A null ``lang`` becomes 'und'. Null and empty texts are ignored, duplicate rows are each counted, and empty input
    produces empty output. A very long text is loaded by a single task, which counts it in segments of bounded size.
    """
    if min(min_count, max_words, shards) < 1 or fan_out < 2:
        raise ValueError(
            "The count, the words and the shards must be at least 1, and the fan-out at least 2."
        )
    lang = F.url_encode(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        text_or_empty().cast("binary").alias("text"),
        F.concat(F.lit(_MARK), lang).cast("binary").alias("lang"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"),
    )
    text_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = math.ceil(
        max(task_count(docs), text_bytes / TEXT_BYTES_PER_BUCKET) / shards
    )
    strides = _shuffle_strides(min_buckets, fan_out)
    # Bucket IDs are global: each shard owns a contiguous range of ``per_shard`` buckets.
    per_shard = min_buckets + -min_buckets % strides[0]

    count_kwargs = {
        "max_words": max_words,
        "per_shard": per_shard,
        "stride": strides[0],
        "chunk_bytes": CHUNK_BYTES,
    }
    blocks = map_batches(
        repartition_small_input(texts),
        _count_chunks,
        _SHUFFLE_BLOCK_SCHEMA,
        **count_kwargs,
    )
    buckets = partition_by_group_number(blocks, "bucket", shards * per_shard).groupBy(
        "bucket"
    )
    for prev_stride, stride in pairwise(strides):
        blocks = buckets.applyInArrow(
            lambda parcels: _merge_partial_counts(parcels, prev_stride, stride),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        buckets = partition_by_group_number(
            blocks, "bucket", shards * per_shard
        ).groupBy("bucket")

    local_support = math.ceil(min_count / shards)
    locally_frequent = buckets.applyInArrow(
        lambda parcels: _mine_candidates(parcels, local_support),
        "bucket int, phrase binary",
    )
    replicate_expr = f"explode(sequence(bucket % {per_shard}, {shards * per_shard - 1}, {per_shard})) AS bucket"
    candidates = partition_by_group_number(
        locally_frequent.selectExpr(replicate_expr, "phrase"),
        "bucket",
        shards * per_shard,
    ).distinct()
    return (
        buckets.cogroup(candidates.groupBy("bucket"))
        .applyInArrow(_count_candidates, "phrase binary, count bigint")
        .groupBy(F.col("phrase").cast("string").alias("entry"))
        .agg(F.sum("count").alias("occurrences"))
        .filter(F.col("occurrences") >= min_count)
        .withColumn("parts", F.split(F.substr("entry", F.lit(2)), " ", 2))
        .selectExpr(
            "url_decode(parts[0]) AS lang",
            "coalesce(get(parts, 1), '') AS phrase",
            "occurrences",
        )
    )


def _shuffle_strides(num_buckets: int, fan_out: int) -> list[int]:
    """Return the stride of each shuffle round: the size of the bucket range a phrase has been narrowed down to."""
    num_rounds = max(1, math.ceil(math.log(num_buckets, fan_out)))
    return [
        math.ceil(num_buckets ** (1 / num_rounds)) ** level
        for level in reversed(range(num_rounds))
    ]


def _count_chunks(
    batches: Batches, max_words: int, per_shard: int, stride: int, chunk_bytes: int
) -> Batches:
    for chunk in iter_chunks(batches, "text", chunk_bytes):
        for segment, overlap_bytes in _split_oversized_text(
            chunk, max_words, chunk_bytes
        ):
            phrase_counts = pa.concat_tables(
                _count_phrases_by_length(segment, overlap_bytes, max_words, per_shard)
            )
            yield from _pack_shuffle_blocks(
                phrase_counts, TaskContext.get().partitionId(), stride
            ).to_batches()


def _split_oversized_text(
    chunk: pa.RecordBatch, max_words: int, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Split a text longer than ``max_bytes`` at word boundaries. Such a text is always the last row of its chunk.

    Yields ``(segment, overlap_bytes)``. Each segment overlaps the next by enough to complete its trailing phrases.
    """
    text = chunk["text"][-1].as_py()
    if len(text) <= max_bytes:
        yield chunk, 0
        return
    if len(chunk) > 1:
        yield chunk[:-1], 0
    word_char = f"[^{PHRASE_BREAKS}{WORD_BREAKS}]"
    boundary_pattern = re.compile(
        f"({word_char}*)(?:[{WORD_BREAKS}]+{word_char}+){{0,{max_words - 1}}}".encode()
    )
    start = 0
    while start < len(text):
        match = boundary_pattern.match(text, start + max_bytes)
        yield chunk[-1:].set_column(
            0, "text", pa.array([text[start : match.end()]])
        ), match.end() - match.end(1)
        start = match.end(1)


def _count_phrases_by_length(
    chunk: pa.RecordBatch, overlap_bytes: int, max_words: int, per_shard: int
) -> Iterator[pa.Table]:
    """Yield one table per phrase length with each shard's distinct phrases, their ``count`` and ``target`` bucket.

    Words in the trailing ``overlap_bytes`` can complete a phrase but cannot start one.
    """
    data, offsets = concat_text_bytes(chunk["text"])
    words = split_words(data.lower(), offsets, PHRASE_BREAKS + WORD_BREAKS)
    is_break = np.frombuffer(
        data.translate(bytes(chr(byte) in PHRASE_BREAKS for byte in range(256))), bool
    )
    is_boundary = np.zeros(len(words.codes) + 1, bool)
    is_boundary[words.firsts] = is_boundary[
        np.searchsorted(words.ends, np.flatnonzero(is_break), "right")
    ] = True

    # ``phrase_ids`` identifies the phrase ending just before each of ``positions``. It is initialized to the empty
    # phrase for the text's shard and language.
    langs = chunk["lang"].dictionary_encode()
    doc_indices = words.owners()
    word_hashes = hash_values(words.vocabulary)
    lang_count = len(langs.dictionary)
    root_keys, doc_root_ids = np.unique(
        chunk["shard"].to_numpy() * lang_count + langs.indices, return_inverse=True
    )
    shard_ids = root_keys // lang_count
    phrases = langs.dictionary.take(root_keys % lang_count)
    positions = np.flatnonzero(words.ends <= len(data) - overlap_bytes)
    hashes = hash_values(phrases)
    phrase_ids = doc_root_ids[doc_indices[positions]]
    for length in range(max_words + 1):
        if length:
            pair_keys, phrase_ids = np.unique(
                phrase_ids << 32 | words.codes[positions], return_inverse=True
            )
            prefix_ids = pair_keys >> 32
            word_ids = pair_keys & 0xFFFFFFFF
            phrases = pc.binary_join_element_wise(
                phrases.take(prefix_ids), words.vocabulary.take(word_ids), b" "
            )
            shard_ids = shard_ids[prefix_ids]
            hashes = extend_hashes(hashes[prefix_ids], word_hashes[word_ids])
        targets = shard_ids * per_shard + (hashes % per_shard).astype(np.int64)
        counts = np.bincount(phrase_ids, minlength=len(phrases))
        yield pa.table(
            {
                "phrase": phrases.cast(pa.large_binary()),
                "count": counts,
                "target": targets,
            }
        )
        if length:
            can_extend = ~is_boundary[positions + 1]
            phrase_ids = phrase_ids[can_extend]
            positions = positions[can_extend] + 1


def _pack_shuffle_blocks(
    phrase_counts: pa.Table, source_id: int, stride: int
) -> pa.Table:
    """Serialize phrase counts into one compressed shuffle block per destination bucket.

    Each phrase is routed to offset ``source_id % stride`` in the range of ``stride`` buckets that contains its target.
    """
    phrases = phrase_counts["phrase"].combine_chunks()
    targets = phrase_counts["target"].to_numpy()
    counts_and_offsets = _downcast(
        np.stack([phrase_counts["count"].to_numpy(), targets % stride])
    )
    buckets = _downcast(targets // stride * stride + source_id % stride)
    order = np.argsort(buckets, kind="stable")
    blocks = []
    for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        text, _ = flatten_binary_array(phrases.take(indices))
        # Split the integers into byte planes, which are nearly constant and compress well.
        byte_planes = (
            counts_and_offsets.take(indices, axis=1)
            .view(np.uint8)
            .reshape(2 * len(indices), -1)
            .T.tobytes()
        )
        blocks.append(
            {
                "bucket": np.int32(buckets[indices[0]]),
                "phrases": pa.compress(text, "zstd", asbytes=True),
                "figures": pa.compress(byte_planes, "zstd", asbytes=True),
                "phrase_bytes": len(text),
                "figure_bytes": len(byte_planes),
            }
        )
    return pa.Table.from_pylist(blocks)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _unpack_shuffle_blocks(parcels: pa.Table) -> pa.Table:
    """Deserialize shuffle blocks into ``phrase``, ``count`` and ``place`` (the target's offset in its bucket range)."""
    tables = []
    for block in parcels.to_pylist():
        text = np.frombuffer(
            pa.decompress(block["phrases"], block["phrase_bytes"], "zstd"), np.uint8
        )
        phrases = build_binary_array(
            text, np.append(np.flatnonzero(text == ord(_MARK)), len(text))
        )
        byte_planes = np.frombuffer(
            pa.decompress(block["figures"], block["figure_bytes"], "zstd"), np.uint8
        )
        byte_planes = byte_planes.reshape(-1, 2 * len(phrases))
        counts_and_offsets = (
            byte_planes.T.copy()
            .view(f"u{len(byte_planes)}")
            .astype(np.int64)
            .reshape(2, -1)
        )
        tables.append(
            pa.table([phrases, *counts_and_offsets], ["phrase", "count", "place"])
        )
    return pa.concat_tables(tables)


def _sum_counts(phrase_counts: pa.Table, *keys: str) -> pa.Table:
    totals = phrase_counts.group_by(keys, use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.rename_columns({"count_sum": "count"})


def _merge_partial_counts(parcels: pa.Table, prev_stride: int, stride: int) -> pa.Table:
    bucket = parcels["bucket"][0].as_py()
    phrase_counts = _sum_counts(_unpack_shuffle_blocks(parcels), "phrase", "place")
    targets = pc.add(phrase_counts["place"], bucket // prev_stride * prev_stride)
    phrases = phrase_counts["phrase"].cast(pa.large_binary())
    return _pack_shuffle_blocks(
        pa.table(
            {"phrase": phrases, "count": phrase_counts["count"], "target": targets}
        ),
        bucket,
        stride,
    )


def _mine_candidates(parcels: pa.Table, min_support: int) -> pa.Table:
    phrase_counts = _sum_counts(_unpack_shuffle_blocks(parcels), "phrase")
    phrases = phrase_counts["phrase"].filter(
        pc.greater_equal(phrase_counts["count"], min_support)
    )
    return pa.table(
        {"bucket": pa.repeat(parcels["bucket"][0], len(phrases)), "phrase": phrases}
    )


def _count_candidates(parcels: pa.Table, candidates: pa.Table) -> pa.Table:
    if not len(parcels) or not len(candidates):
        return pa.schema({"phrase": pa.binary(), "count": pa.int64()}).empty_table()
    phrase_counts = _unpack_shuffle_blocks(parcels)
    return _sum_counts(
        phrase_counts.filter(
            pc.is_in(phrase_counts["phrase"], candidates["phrase"].combine_chunks())
        ),
        "phrase",
    )
