"""An adaptive context-mixing range coder for one block of token ids.

The model mixes three predictions of the next id: the running frequency of each id (order 0), and the id that most
often followed the previous id (order 1) or the previous two ids (order 2). Mixing weights are learned during coding,
separately for each combination of order-1 confidence, order-2 confidence and agreement between the two. The decoder
replays the same updates, so no model is stored, and the model is reset for every block.

For NumPy vectorization, a block is split into equal-length lanes that advance in lockstep. Lanes share the model, and
each has its own 64-bit range coder. All arithmetic uses integers, so decoding is deterministic across machines.

Encoded block layout (little-endian): the compressed alphabet size (uint32), a deflated bitmap of the ids present, the
word count of each lane (uint16), and the lanes' 32-bit words.
"""

from __future__ import annotations

import zlib

import numpy as np

MAX_ID = 2**20 - 1
LANE_LENGTH = 512
WEIGHT_BITS = 10
ORDER_2_BITS = 18
STEPS_PER_REFRESH = 64

_STATES = 32
_WORD = np.uint64(1 << 32)


class _ContextModel:
    """Adaptive model that predicts the next symbol of every lane.

    Symbols occupy consecutive intervals of the cumulative frequency range, sized by their order-0 frequency. Orders 1
    and 2 each add their full weight to the interval of the symbol they predict.
    """

    def __init__(self, num_symbols: int, num_lanes: int) -> None:
        # The cumulative frequency range, including the weights, fits in 32-bit integers.
        self._frequency_bits = min(
            max(12, (num_symbols - 1).bit_length() + 2), MAX_ID.bit_length()
        )
        self.total_bits = np.uint64(self._frequency_bits + WEIGHT_BITS)
        self._counts = np.zeros(num_symbols, np.int64)
        # One entry per order-1 context, then per order-2 context: (predicted symbol << 2) | confidence.
        self._guesses = np.zeros(num_symbols + (1 << ORDER_2_BITS), np.int32)
        self._contexts = np.zeros((2, num_lanes), np.int32)
        self._contexts[1] = num_symbols
        # A mixing state packs both confidences and, in the lowest bit, whether the predictions agree. Each state counts
        # how often neither prediction, only order 1, only order 2, or both were correct.
        self._outcomes = np.tile(np.array([8, 1, 1, 0]), (_STATES, 1))
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Normalize the counts into frequencies and weights that sum to powers of two."""
        if self._recent:
            symbols, outcomes = (np.concatenate(part) for part in zip(*self._recent))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes -= self._outcomes >> 1
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._recent.clear()
        smoothed = 2 * self._counts + 1
        total = 1 << self._frequency_bits
        self._frequency = (
            1 + smoothed * (total - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._frequency[smoothed.argmax()] += total - self._frequency.sum()
        self._below = np.cumsum(self._frequency, dtype=np.int32) - self._frequency
        self._order_0 = np.stack([self._below, self._frequency], axis=1)
        self._symbol_at = None
        misses, order_1_hits, order_2_hits, joint_hits = self._outcomes.T
        hits = np.stack([order_1_hits, order_2_hits + joint_hits])
        if self._steps:
            # Weight a prediction only by its hits above the order-0 baseline for the same symbol.
            baseline = np.stack(
                [
                    np.bincount(self._state, self._frequency[pred], _STATES)
                    for pred in self._guess
                ]
            )
            baseline = baseline.astype(np.int64) // np.bincount(
                self._state, minlength=_STATES
            ).clip(1)
            baseline[0, 1::2] = 0
            hits = (
                hits - misses * baseline // (total - baseline.sum(axis=0)).clip(1)
            ).clip(0)
        self._weights = (
            hits * ((1 << WEIGHT_BITS) - 1) // self._outcomes.sum(axis=1)
        ).astype(np.int32)

    def predict(self) -> None:
        """Look up the predictions and mixing weights for the next step."""
        self._entries = self._guesses.take(self._contexts)
        self._guess, self._confidence = self._entries >> 2, self._entries & 3
        self._state = (
            self._confidence[0] * 8
            + self._confidence[1] * 2
            + (self._guess[0] == self._guess[1])
        )
        weights = self._weights.take(self._state, axis=1)
        self._base_weight = (1 << WEIGHT_BITS) - weights[0] - weights[1]
        self._extra = weights << self._frequency_bits

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the cumulative frequency interval for each lane's symbol."""
        extra_start = self._extra * (self._guess < symbols)
        extra_width = self._extra * (self._guess == symbols)
        cumulative, frequency = self._order_0.take(symbols, axis=0).T
        start = self._base_weight * cumulative + extra_start[0] + extra_start[1]
        width = self._base_weight * frequency + extra_width[0] + extra_width[1]
        return start.astype(np.uint64), width.astype(np.uint64)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Invert ``interval``: subtract the predictions' extra widths, then look up symbols in the order-0 table."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequency
            )
        offsets = points - self._base_weight * self._below.take(self._guess)
        swapped = self._guess[1] < self._guess[0]
        offsets[0] -= self._extra[1] * swapped
        offsets[1] -= self._extra[0] * ~swapped
        extra_below = np.minimum(np.maximum(offsets, 0), self._extra)
        return self._symbol_at.take(
            (points - extra_below[0] - extra_below[1]) // self._base_weight
        )

    def update(self, symbols: np.ndarray) -> None:
        """Update the model for one step: a hit raises confidence; a miss lowers it or replaces the prediction."""
        is_hit = self._guess == symbols
        self._recent.append(
            (symbols, self._state * 4 + (is_hit[0] + is_hit[1] * np.int8(2)))
        )
        entries = self._entries + (is_hit & (self._confidence < 3)) - ~is_hit
        entries += (~is_hit & (self._confidence == 0)) * ((symbols << 2) - entries)
        # When lanes share a context, the last write wins.
        self._guesses.put(self._contexts, entries)
        pair_hash = (self._contexts[0] * 0x2545F491 + symbols) * 0x61C88647
        self._contexts[1] = len(self._counts) + (
            pair_hash >> 14 & (1 << ORDER_2_BITS) - 1
        )
        self._contexts[0] = symbols
        self._steps += 1
        if self._steps % STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            self._refresh()


def _lane_shape(count: int) -> tuple[int, int]:
    num_lanes = -(-count // LANE_LENGTH)
    return num_lanes, -(-count // num_lanes)


def encode(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of token ids, each at most ``MAX_ID``."""
    if ids.max() > MAX_ID:
        raise ValueError(f"Token ids above {MAX_ID} cannot be coded.")
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    num_lanes, num_steps = _lane_shape(len(ids))
    ranks = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    symbols_by_step = (
        np.pad(ranks, (0, num_lanes * num_steps - len(ids)), "edge")
        .reshape(num_lanes, num_steps)
        .T.copy()
    )

    model = _ContextModel(int(is_present.sum()), num_lanes)
    low, span, carry = (
        np.zeros(num_lanes, np.uint64),
        np.full(num_lanes, 2**64 - 1, np.uint64),
        np.zeros(num_lanes, bool),
    )
    emitted = []

    def renormalize(lane_ids: np.ndarray) -> None:
        lane_low = low[lane_ids]
        emitted.append((lane_ids, (lane_low >> 32) + carry[lane_ids] * _WORD))
        low[lane_ids] = lane_low << 32
        span[lane_ids] <<= 32
        carry[lane_ids] = False

    for symbols in symbols_by_step:
        model.predict()
        start, width = model.interval(symbols)
        unit = span >> model.total_bits
        start *= unit
        low += start
        carry |= low < start
        np.multiply(unit, width, out=span)
        renormalize(np.flatnonzero(span < _WORD))
        model.update(symbols)
    for _ in range(2):
        renormalize(np.arange(num_lanes))

    word_counts = np.bincount(np.concatenate([lane_ids for lane_ids, _ in emitted]))
    stream = np.empty(word_counts.sum(), np.uint64)
    cursor = np.cumsum(word_counts) - word_counts
    for lane_ids, words in emitted:
        stream[cursor[lane_ids]] = words
        cursor[lane_ids] += 1
    while len(overflow_indices := np.flatnonzero(stream >= _WORD)):
        stream[overflow_indices] -= _WORD
        stream[overflow_indices - 1] += 1
    alphabet = zlib.compress(np.packbits(is_present).tobytes())
    sizes = word_counts.astype("<u2").tobytes()
    return b"".join(
        [
            len(alphabet).to_bytes(4, "little"),
            alphabet,
            sizes,
            stream.astype("<u4").tobytes(),
        ]
    )


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode ``count`` token ids from a block produced by ``encode``."""
    num_lanes, num_steps = _lane_shape(count)
    sizes_offset = 4 + int.from_bytes(encoded[:4], "little")
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(zlib.decompress(encoded[4:sizes_offset]), np.uint8))
    )
    sizes = np.frombuffer(encoded, "<u2", num_lanes, sizes_offset).astype(np.int64)
    stream = np.frombuffer(encoded, "<u4", offset=sizes_offset + 2 * num_lanes).astype(
        np.uint64
    )

    model = _ContextModel(len(alphabet), num_lanes)
    cursor = np.cumsum(sizes) - sizes + 2
    code = stream[cursor - 2] << 32 | stream[cursor - 1]
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    symbols_by_step = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        model.predict()
        unit = span >> model.total_bits
        symbols_by_step[step] = symbols = model.symbols_at(
            (code // unit).astype(np.int32)
        )
        start, width = model.interval(symbols)
        code -= unit * start
        span = unit * width
        lane_ids = np.flatnonzero(span < _WORD)
        code[lane_ids] = code[lane_ids] << 32 | stream[cursor[lane_ids]]
        span[lane_ids] <<= 32
        cursor[lane_ids] += 1
        model.update(symbols)
    return alphabet.astype("<u4").take(symbols_by_step.T.ravel()[:count])
