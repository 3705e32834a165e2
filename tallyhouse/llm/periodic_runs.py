"""Detects and collapses periodic runs: spans of text in which the same word sequence repeats consecutively.

A *run* is a maximal span of words with smallest period ``q`` and a length of at least ``2 q`` and at least
``min_words``. Every word in a run occurs in it at least twice, so a word that is unique within a segment cannot belong
to a run there, and the segment can be split at that word. Splitting makes more words unique within the subsegments, so
it is repeated until no segment changes. Ordinary prose is pruned completely.

The remaining segments are scanned at every lag up to half their length. A run of period ``q`` matches at ``q``
consecutive positions, so only every ``q``-th position is probed at that lag. Both steps take roughly ``O(n log n)``
time for ``n`` words. Words are compared exactly, never by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import unpack_doc_struct, pack_doc_struct
from tallyhouse.llm.tasks import (
    build_binary_array,
    iter_chunks,
    repartition_small_input,
    ship_package,
)
from tallyhouse.llm.word_arrays import (
    Words,
    expand_counts,
    concat_text_bytes,
    split_words,
)

MIN_WORDS = 12
CHUNK_BYTES = 2 << 20
# A probe is extended only if this many additional positions also match on its left or on its right.
NUM_PROBE_CHECKS = 4

_RESULT_SCHEMA = (
    "text binary, runs array<struct<start: bigint, length: bigint, period: bigint>>"
)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove the words after the first period of each run from ``text``, and add a ``runs`` column.

    Each run has a ``start`` (word index in the original text), ``length`` and ``period``. Runs are sorted by start,
    then period, and may overlap or nest. A word is removed along with its preceding whitespace; all other whitespace
    is preserved. No shuffle is required, and other columns pass through.

    All rows are returned, including duplicates, and empty input gives empty output. Null and empty texts are unchanged
    and have no runs. Each text, however long, is processed by a single task using about 30 times its size in memory.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words.")
    ship_package(docs.sparkSession)

    @F.arrow_udf(_RESULT_SCHEMA)
    def collapse_runs_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text", CHUNK_BYTES)
        return pa.concat_arrays(
            [_collapse_texts(chunk["text"], min_words) for chunk in chunks]
        )

    packed_docs = repartition_small_input(docs.select(pack_doc_struct()))
    with_runs = packed_docs.select(
        "doc", collapse_runs_udf(F.col("doc.text").cast("binary")).alias("found")
    )
    return unpack_doc_struct(
        with_runs,
        text=F.coalesce(F.col("found.text").cast("string"), "doc.text"),
        runs=F.col("found.runs"),
    )


def _collapse_texts(texts: pa.Array, min_words: int) -> pa.StructArray:
    """Return the collapsed text (null if there are no runs) and the list of runs for each input text."""
    data, bounds = concat_text_bytes(texts)
    words = split_words(data, bounds)
    starts, periods, ends = scan_lags(
        words.codes, find_candidate_segments(words, min_words), min_words
    ).T
    run_offsets = np.searchsorted(starts, words.firsts)
    relative_starts = starts - np.repeat(words.firsts[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, ends - starts, periods], ["start", "length", "period"]
    )

    start_counts, end_counts = (
        np.bincount(edges, minlength=len(words.codes) + 1)
        for edges in (starts + periods, ends)
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    byte_lengths = np.diff(words.ends, prepend=0, append=len(data))
    bytes_removed_before = np.append(0, np.cumsum(byte_lengths * is_removed))[
        words.firsts
    ]
    collapsed = build_binary_array(
        np.frombuffer(data, np.uint8)[np.repeat(~is_removed, byte_lengths)],
        bounds - bytes_removed_before,
    )
    changed_texts = pc.if_else(np.diff(run_offsets) > 0, collapsed, None)
    runs_per_text = pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs)
    return pa.StructArray.from_arrays([changed_texts, runs_per_text], ["text", "runs"])


def find_candidate_segments(words: Words, min_words: int) -> np.ndarray:
    """Return ``(start, end)`` of each text's maximal segments of at least ``min_words`` in which every word repeats."""
    num_words = len(words.codes)
    sorted_keys = np.sort(words.codes.astype(np.int64) << 32 | np.arange(num_words))
    positions = sorted_keys & 0xFFFFFFFF
    repeat_indices = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    prev_occurrence = np.full(num_words, -1)
    next_occurrence = np.full(num_words, num_words)
    (
        prev_occurrence[positions[repeat_indices + 1]],
        next_occurrence[positions[repeat_indices]],
    ) = (positions[repeat_indices], positions[repeat_indices + 1])

    # The first split prunes almost everything, so it is vectorized across all texts.
    text_indices = words.owners()
    unique_positions = np.flatnonzero(
        (prev_occurrence < words.firsts[text_indices])
        & (next_occurrence >= words.firsts[text_indices + 1])
    )
    boundaries = np.sort(
        np.concatenate([words.firsts, unique_positions, unique_positions + 1])
    )
    segments = np.column_stack([boundaries[:-1], boundaries[1:]])[
        np.diff(boundaries) >= min_words
    ]
    candidates = _split_at_unique_words(
        segments.tolist(),
        memoryview(prev_occurrence),
        memoryview(next_occurrence),
        min_words,
    )
    return np.array(sorted(candidates), np.int64).reshape(-1, 2)


def _split_at_unique_words(
    pending: list,
    prev_occurrence: memoryview,
    next_occurrence: memoryview,
    min_words: int,
) -> Iterator[tuple]:
    """Split segments at unique words, searching from both ends so a split costs at most twice its shorter part."""
    while pending:
        start, end = pending.pop()
        if end - start < min_words:
            continue
        for step in range(end - start):
            pos = end - 1 - step // 2 if step % 2 else start + step // 2
            if prev_occurrence[pos] < start and next_occurrence[pos] >= end:
                pending += [(start, pos), (pos + 1, end)]
                break
        else:
            yield start, end


def scan_lags(codes: np.ndarray, segments: np.ndarray, min_words: int) -> np.ndarray:
    """Return sorted ``(start, period, end)`` rows for all runs within the sorted ``segments``.

    Lags are scanned in ascending order, so each run is first detected at its smallest period.
    """
    periods, min_lag = {}, 1
    run_end = np.zeros(len(codes), np.int32)
    run_period = np.ones(len(codes), np.int32)
    while len(segments := segments[segments[:, 1] - segments[:, 0] >= 2 * min_lag]):
        probes = _repeating_probes(codes, segments, min_lag, min_words)
        positions, lags = probes[:, 0], probes[:, 1]
        in_known_run = (lags % run_period[positions] == 0) & (
            positions + lags < run_end[positions]
        )
        last_lag = end = 0
        for pos, lag, segment_start, segment_end in zip(
            *map(memoryview, probes[~in_known_run].T)
        ):
            if lag == last_lag and pos + lag < end:
                continue
            start = pos - _common_prefix_length(
                codes[segment_start:pos][::-1],
                codes[segment_start + lag : pos + lag][::-1],
            )
            last_lag, end = lag, pos + lag + _common_prefix_length(
                codes[pos : segment_end - lag], codes[pos + lag : segment_end]
            )
            if end - start >= max(min_words, 2 * lag) and (start, end) not in periods:
                periods[start, end] = run_period[start:end] = lag
                run_end[start:end] = end
        min_lag *= 2
    return np.array(
        sorted((start, period, end) for (start, end), period in periods.items()),
        np.int64,
    ).reshape(-1, 3)


def _repeating_probes(
    codes: np.ndarray, segments: np.ndarray, min_lag: int, min_words: int
) -> np.ndarray:
    """Return position, lag and segment bounds of probes that may lie in a run, for lags in ``[min_lag, 2 * min_lag)``."""
    lengths = segments[:, 1] - segments[:, 0]
    scan_segments, lag_offsets = expand_counts(
        np.minimum(2 * min_lag - 1, lengths // 2) - min_lag + 1
    )
    scan_indices, steps = expand_counts(
        (lengths[scan_segments] - 1) // (min_lag + lag_offsets)
    )
    segment_indices, lags = (
        scan_segments[scan_indices],
        min_lag + lag_offsets[scan_indices],
    )
    positions = segments[segment_indices, 0] + steps * lags
    hits = np.flatnonzero(codes[positions] == codes[positions + lags])
    segment_indices, lags, positions = (
        segment_indices[hits],
        lags[hits],
        positions[hits],
    )

    def samples_match(max_offset: np.ndarray) -> np.ndarray:
        sample_positions = (
            positions + max_offset * i // NUM_PROBE_CHECKS
            for i in range(1, NUM_PROBE_CHECKS + 1)
        )
        return np.all(
            [
                codes.take(pos, mode="clip") == codes.take(pos + lags, mode="clip")
                for pos in sample_positions
            ],
            axis=0,
        )

    half_span = np.maximum(lags, min_words - lags) // 2
    return np.column_stack([positions, lags, segments[segment_indices]])[
        samples_match(half_span) | samples_match(-half_span)
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays, in time proportional to the result."""
    block_start = 0
    while block_start < len(left):
        block_end = 2 * block_start + 64
        if len(
            mismatches := np.flatnonzero(
                left[block_start:block_end] != right[block_start:block_end]
            )
        ):
            return block_start + int(mismatches[0])
        block_start = block_end
    return len(left)
