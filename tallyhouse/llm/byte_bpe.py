"""Byte-level byte-pair encoding (BPE) and decoding from a rank file, with the same token ids as ``tiktoken``.

Texts are pre-tokenized into pieces with a regex, and pieces missing from the worker's cache are merged in bulk. Pieces
of similar length form the rows of a padded matrix. In each iteration, every row merges its leftmost lowest-ranked pair
and shifts the remaining tokens left. A vectorized hash table lookup gives the ranks of the two newly adjacent pairs.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.splitting import newer_characters, split_texts
from tallyhouse.llm.tasks import (
    Batches,
    build_binary_array,
    iter_chunks,
    flatten_binary_array,
    map_batches,
    repartition_small_input,
)
from tallyhouse.llm.tokenizing import broadcast_file

# Pre-tokenization regex for the rank files: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_BYTES = 2 << 20
MAX_CACHED_PIECES = 400_000
MAX_CACHED_LENGTH = 64
# The matrix merge takes up to one iteration per column, so longer pieces use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 256
NO_MERGE = 2**31 - 1


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    *,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, including duplicates, and return its ``doc_id`` and token ``ids``.

    Null or empty text yields no ids, and no special tokens are emitted. With ``decode``, the same task also decodes the
    ids into the binary column ``decoded``, as ``decode_ids`` would. Empty input gives an empty result. A very long text
    is encoded by a single task, which holds all its pieces in memory.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    schema = "doc_id bigint, ids array<int>" + (", decoded binary" if decode else "")
    ranks = broadcast_file(docs.sparkSession, ranks_path)
    options = {"pattern": pattern, "newer": newer_characters(), "decode": decode}
    return map_batches(
        repartition_small_input(texts), _encode_batches, schema, ranks=ranks, **options
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return its ``doc_id`` and ``decoded`` bytes.

    A null array is treated as empty. An out-of-vocabulary id fails the job.
    """
    ids_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(coalesce(ids, array()) AS array<int>) AS ids"
    )
    ranks = broadcast_file(encoded.sparkSession, ranks_path)
    return map_batches(
        ids_df, _decode_batches, "doc_id bigint, decoded binary", ranks=ranks
    )


def _encode_batches(
    batches: Batches, ranks: Broadcast, pattern: str, newer: str, decode: bool
) -> Batches:
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        codec = _get_codec(ranks.value)
        texts = [
            text.decode(errors="replace")
            for text in chunk["text"].cast(pa.binary()).to_pylist()
        ]
        encoded = pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": codec.encode(texts, pattern, newer)}
        )
        yield (
            encoded.append_column("decoded", codec.decode(encoded["ids"]))
            if decode
            else encoded
        )


def _decode_batches(batches: Batches, ranks: Broadcast) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "decoded": _get_codec(ranks.value).decode(batch["ids"]),
            }
        )


class _PairHashTable:
    """Maps a pair of token ids to the id of their concatenation, using open addressing with linear probing."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1)
        self._merged = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_empty = self._keys[slots] == -1
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._bits
        ).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hash(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != -1)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)


class Codec:
    """BPE encoder and decoder. Each line of the rank file holds a base64 token and its rank, which is also its id."""

    def __init__(self, rank_file: bytes) -> None:
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
        )
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_rank = _PairHashTable(self._ranks)
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: list[str], pattern: str = SPLIT_PATTERN, newer: str | None = None
    ) -> pa.ListArray:
        """Encode each text as token ids. Pass ``newer_characters()`` as ``newer`` to avoid recomputing it per task."""
        pieces_per_text = split_texts(
            texts, pattern, newer_characters() if newer is None else newer
        )
        pieces = pa.array(
            list(chain.from_iterable(pieces_per_text)), pa.large_binary()
        ).dictionary_encode()
        packed = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, offsets = flatten_binary_array(
            pa.array(packed, pa.large_binary()).take(pieces.indices)
        )
        list_offsets = offsets[np.cumsum([0, *map(len, pieces_per_text)])] // 4
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), data.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("Some ids are not in the vocabulary.")
        data, offsets = flatten_binary_array(tokens)
        list_offsets = ids.offsets.to_numpy()
        return build_binary_array(data, offsets[list_offsets - list_offsets[0]])

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of distinct pieces as packed 32-bit integers, encoding any cache misses."""
        packed = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        indices_by_width = defaultdict(list)
        for i in cache_misses:
            piece = pieces[i]
            if piece in self._ranks:
                packed[i] = np.int32(self._ranks[piece]).tobytes()
            elif len(piece) > MAX_MATRIX_WIDTH:
                packed[i] = self._merge_long(piece).tobytes()
            else:
                indices_by_width[1 << (len(piece) - 1).bit_length()].append(i)
        for width, indices in indices_by_width.items():
            for i, ids in zip(
                indices, self._merge_matrix([pieces[i] for i in indices], width)
            ):
                packed[i] = ids
        # Evict the newest entries first, since frequent pieces tend to be cached early.
        for _ in range(
            min(
                len(self._known) + len(cache_misses) - MAX_CACHED_PIECES,
                len(self._known),
            )
        ):
            self._known.popitem()
        self._known.update(
            (pieces[j], packed[j])
            for j in cache_misses
            if len(pieces[j]) <= MAX_CACHED_LENGTH
        )
        return packed

    def _merge_matrix(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Apply BPE merges to all pieces at once, as the rows of a padded matrix.

        ``ranks[r, c]`` is the rank of merging ``ids[r, c]`` with the next id. Padding is never merged.
        """
        lengths = np.array([len(piece) for piece in pieces])
        ids = np.full((len(pieces), width + 1), NO_MERGE, np.int32)
        ids[np.arange(width + 1) < lengths[:, None]] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        ranks = self._pair_rank(ids, np.roll(ids, -1, axis=1))
        ranks[:, -1] = NO_MERGE
        result, pending = ids.copy(), np.arange(len(pieces))
        while len(pending):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            done = merged == NO_MERGE
            result[pending[done], : ids.shape[1]] = ids[done]
            ids, ranks, pending, pos, merged = (
                array[~done] for array in (ids, ranks, pending, pos, merged)
            )

            rows = np.arange(len(pending))
            num_cols = ids.shape[1] - 1
            keep_mask = np.arange(num_cols + 1) != pos[:, None] + 1
            ids, ranks = ids[keep_mask].reshape(len(rows), num_cols), ranks[
                keep_mask
            ].reshape(len(rows), num_cols)
            ids[rows, pos] = merged
            ranks[rows, pos] = self._pair_rank(merged, ids[rows, pos + 1])
            # At position 0, index -1 wraps around to the last column, which is always padding.
            ranks[rows, pos - 1] = self._pair_rank(ids[rows, pos - 1], merged)
            lengths[pending] -= 1
        data = result.tobytes()
        row_bytes = result.strides[0]
        return [
            data[row * row_bytes : row * row_bytes + 4 * length]
            for row, length in enumerate(lengths.tolist())
        ]

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Apply BPE merges to one long piece using a min-heap.

        Tokens are indexed by their start offset. A heap entry is stale once either of its tokens has changed.
        """
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        active = [True] * size
        heap = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (end := next_start[next_start[start]]) <= size
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(size - 1):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if active[start] and next_start[next_start[start]] == end:
                active[next_start[start]] = False
                next_start[start], prev_start[end] = end, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return np.array(
            [
                self._ranks[piece[pos : next_start[pos]]]
                for pos in range(size)
                if active[pos]
            ],
            np.int32,
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)
