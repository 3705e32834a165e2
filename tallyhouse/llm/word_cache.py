"""A per-worker word cache backed by flat arrays.

A dict has over 100 bytes of overhead per entry and doubles in size as it grows. This cache's overhead is 24 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.tasks import build_binary_array, flatten_binary_array
from tallyhouse.llm.word_arrays import hash_values

SLOTS_PER_WORD = 4
_EMPTY_SLOT = -1


class WordCache:
    """A cache that maps at most ``capacity`` binary words to binary values.

    Each word hashes to a single slot and is not cached if that slot is occupied. Lookups compare the full word, so a
    collision causes a cache miss but never returns a wrong value.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._places = np.full(capacity * SLOTS_PER_WORD, _EMPTY_SLOT, np.int32)
        self._words = _BinaryBuffer(capacity)
        self._values = _BinaryBuffer(capacity)

    def __len__(self) -> int:
        return self._words.count

    def get(self, words: pa.Array) -> pa.Array:
        """Return the cached value for each word, or null on a cache miss."""
        indices = self._places[self._slots(words)]
        is_hit = (
            pc.equal(self._words.take(indices), words)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return self._values.take(np.where(is_hit, indices, _EMPTY_SLOT)).cast(
            pa.large_binary()
        )

    def add(self, words: pa.Array, values: pa.Array) -> None:
        """Cache ``values``. The newest entries are evicted first, because common words tend to appear early."""
        slots = self._slots(words)
        first_per_slot = np.sort(np.unique(slots, return_index=True)[1])
        to_insert = first_per_slot[self._places[slots[first_per_slot]] == _EMPTY_SLOT][
            : self._capacity
        ]
        num_retained = min(len(self), self._capacity - len(to_insert))
        if num_retained < len(self):
            self._places[self._places >= num_retained] = _EMPTY_SLOT
        self._places[slots[to_insert]] = num_retained + np.arange(len(to_insert))
        self._words.replace_from(num_retained, words.take(to_insert))
        self._values.replace_from(num_retained, values.take(to_insert))

    def _slots(self, words: pa.Array) -> np.ndarray:
        return (hash_values(words) % len(self._places)).astype(np.int64)


class _BinaryBuffer:
    """A contiguous buffer of up to ``capacity`` binary values that grows at the end."""

    def __init__(self, capacity: int) -> None:
        self.count = 0
        self._data = bytearray()
        self._bounds = np.zeros(capacity + 1, np.int32)

    def replace_from(self, start: int, values: pa.Array) -> None:
        data, offsets = flatten_binary_array(values.cast(pa.large_binary()))
        self.count = start + len(values)
        self._data[self._bounds[start] :] = data.tobytes()
        self._bounds[start : self.count + 1] = self._bounds[start] + offsets

    def take(self, indices: np.ndarray) -> pa.Array:
        values = build_binary_array(
            np.frombuffer(self._data, np.uint8), self._bounds[: self.count + 1]
        )
        return values.take(pa.array(indices, mask=indices == _EMPTY_SLOT))
