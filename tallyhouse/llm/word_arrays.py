"""Array representation of the words in a batch of texts, for vectorized processing within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.documents import WHITE_SPACE
from tallyhouse.llm.tasks import build_binary_array, flatten_binary_array


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        codes: Each word's index in ``vocabulary``. Two words share a code if and only if they are equal.
        ends: Each word's end offset in the concatenated text bytes.
        firsts: The number of words before each text, followed by the total word count.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def concat_text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. Nulls are treated as empty."""
    chunked = pa.chunked_array([texts]) if isinstance(texts, pa.Array) else texts
    data, offsets = flatten_binary_array(
        chunked.cast(pa.large_binary()).fill_null(b"").combine_chunks()
    )
    return data.tobytes(), offsets


def split_words(
    data: bytes, offsets: np.ndarray, separators: str = WHITE_SPACE
) -> Words:
    """Split the output of ``concat_text_bytes`` into words delimited by the ASCII characters in ``separators``."""
    separator_bytes = separators.encode("ascii")
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separator_bytes for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(data.translate(None, separator_bytes), np.uint8)
    encoded = build_binary_array(
        word_bytes, np.append(0, np.cumsum(ends - starts))
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        ends,
        np.searchsorted(starts, offsets),
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def extend_hashes(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word."""
    mixed = sequence_hashes * 0x9E3779B97F4A7C15
    return (mixed ^ mixed >> 32) + word_hashes


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(index, step)`` for every ``step`` in ``range(counts[index])``, as two parallel arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
