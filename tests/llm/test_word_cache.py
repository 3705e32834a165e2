import tracemalloc
from itertools import islice, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import tokenizing
from tallyhouse.llm.word_cache import WordCache


def measure_memory_usage(action) -> tuple[int, int]:
    """Run ``action`` and return the retained and peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 8),
    st.lists(st.lists(st.binary(max_size=2), max_size=20), max_size=8),
)
def test_collisions_and_evictions_never_return_wrong_value(capacity, batches):
    cache, seen = WordCache(capacity), []
    for words in batches:
        cache.add(
            pa.array(words, pa.binary()),
            pa.array([word * 3 for word in words], pa.large_binary()),
        )
        seen = sorted({*seen, *words})
        values = cache.get(pa.array(seen, pa.binary())).to_pylist()
        assert all(value in (None, word * 3) for word, value in zip(seen, values))
        assert len(values) - values.count(None) == len(cache) <= capacity


def test_cached_words_have_low_memory_overhead(tokenizer_path):
    encoder = tokenizing.Encoder(Path(tokenizer_path).read_bytes())
    words = pa.array(map("".join, islice(product(ascii_lowercase, repeat=5), 50_000)))
    retained_bytes, _ = measure_memory_usage(lambda: encoder.encode(words, 0))
    assert len(encoder._known) > 0.95 * len(words)
    assert retained_bytes < 40 * len(words)


def test_large_input_is_looked_up_in_small_batches(
    tokenizer_path, library_ids, monkeypatch
):
    encoder = tokenizing.Encoder(Path(tokenizer_path).read_bytes())
    text = "Some more words. " * 60
    batch_sizes = []
    original_look_up = encoder._look_up
    monkeypatch.setattr(
        encoder,
        "_look_up",
        lambda words: batch_sizes.append(words.nbytes) or original_look_up(words),
    )
    encoded = encoder.encode(pa.array([text] * 5000), 7)
    expected = [*library_ids(text), 7]
    assert np.array_equal(encoded.ids, np.tile(expected, 5000))
    assert np.array_equal(encoded.bounds, np.arange(5001) * len(expected))
    assert max(batch_sizes) < 2 << 20
