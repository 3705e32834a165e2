"""Tokenize text inside Spark tasks using a ``tokenizers`` file.

Most words in a corpus occur many times. If a tokenizer lowercases and splits words before applying merges, a word's
token ids do not depend on its context, so each worker encodes a word once and caches the result. All other tokenizers
encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tallyhouse.llm.tasks import (
    build_binary_array,
    split_ranges_by_size,
    flatten_binary_array,
)
from tallyhouse.llm.word_cache import WordCache

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 8 << 20
# Word lookup uses over ten times the memory of the input text, so chunks are processed in slices of this size.
STEP_BYTES = 1 << 20
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_BYTES = 64
WORDS_PER_CALL = 128

# The normalizer and pre-tokenizer config, in tokenizer file format, that allows per-word encoding.
WORD_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# A simple word is Latin or Cyrillic letters with optional trailing punctuation. The steps above only lowercase it,
# apply byte-level encoding and split off the punctuation.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЀ-џ"
SIGNS = '!"#$%&)*,.:;?'


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Pass the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file (about 1-2 MB) so that executors do not need access to its path."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@dataclass(frozen=True)
class EncodedTexts:
    """Concatenated token ids for a batch of texts. The ids of text ``i`` are ``ids[bounds[i] : bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Text encoder whose output matches ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: bytes) -> None:
        # Each task is allocated one core, so it must not start a thread for every core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = WordCache(MAX_CACHED_WORDS)
        self._wordwise = _supports_per_word_encoding(json.loads(definition))
        if self._wordwise:
            self._model = Tokenizer(self._tokenizer.model)
            self._model.pre_tokenizer = WhitespaceSplit()
            vocabulary = self._model.get_vocab()
            suffix = self._model.model.end_of_word_suffix
            self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_piece[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._letters = letters = re.sub(
                f"[^{LETTERS}]", "", "".join(map(chr, range(ord(max(LETTERS)) + 1)))
            )
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._spelling = str.maketrans(
                {letter: pre_tokenize(letter.lower())[0][0] for letter in letters}
                | {" ": " "}
            )

    def encode(self, texts: pa.Array, end_id: int) -> EncodedTexts:
        """Encode ``texts``, which must not contain nulls, appending ``end_id`` to each."""
        # Return heap memory freed by NumPy and earlier batches in this worker to the OS, since Arrow cannot reuse it.
        pa.system_memory_pool().release_unused()
        ranges = split_ranges_by_size(pc.binary_length(texts).to_numpy(), STEP_BYTES)
        parts = [self._encode_step(texts[start:end], end_id) for start, end in ranges]
        ids = np.concatenate([np.empty(0, ID_TYPE), *(part.ids for part in parts)])
        return EncodedTexts(
            ids,
            np.concatenate([[0], *(np.diff(part.bounds) for part in parts)]).cumsum(),
        )

    def _encode_step(self, texts: pa.Array, end_id: int) -> EncodedTexts:
        if self._wordwise:
            word_lists = pc.ascii_split_whitespace(texts)
            data, offsets = flatten_binary_array(
                self._look_up(word_lists.flatten().cast(pa.binary()))
            )
            offsets = offsets[word_lists.offsets.to_numpy()]
        else:
            packed_ids = [
                self._by_all_steps(text) for text in texts.cast(pa.binary()).to_pylist()
            ]
            data, offsets = flatten_binary_array(
                pa.array(packed_ids, pa.large_binary())
            )
        bounds = offsets // ID_TYPE.itemsize
        return EncodedTexts(
            np.insert(data.view(ID_TYPE), bounds[1:], end_id),
            bounds + np.arange(len(bounds)),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed into bytes, encoding any cache misses."""
        dict_array = pc.dictionary_encode(words)
        packed_ids = self._known.get(dict_array.dictionary)
        if packed_ids.null_count:
            is_cache_miss = packed_ids.is_null()
            new_words = dict_array.dictionary.filter(is_cache_miss)
            new_ids = self._encode_words(new_words.view(pa.string()))
            packed_ids = pc.replace_with_mask(packed_ids, is_cache_miss, new_ids)
            is_cacheable = pc.binary_length(new_words).to_numpy() <= MAX_CACHED_BYTES
            self._known.add(
                new_words.filter(is_cacheable), new_ids.filter(is_cacheable)
            )
        return packed_ids.take(dict_array.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting simple ones into a lowercase stem and punctuation that may already be cached."""
        is_simple = pc.match_substring_regex(words, f"^[{LETTERS}]+[{SIGNS}]*$")
        simple_words = words.filter(is_simple)
        stems = pc.utf8_lower(pc.ascii_rtrim(simple_words, SIGNS))
        is_normalized = pc.equal(simple_words, stems)
        needs_normalization = pc.invert(is_normalized)
        punctuation = pc.utf8_ltrim(
            simple_words.filter(needs_normalization), self._letters
        )
        part_ids = [
            self._look_up(part.cast(pa.binary()))
            for part in (stems.filter(needs_normalization), punctuation)
        ]
        combined_ids = pc.binary_join_element_wise(
            *part_ids, pa.scalar(b"", pa.large_binary())
        )
        fallback_ids = map(
            self._by_all_steps,
            words.filter(pc.invert(is_simple)).view(pa.binary()).to_pylist(),
        )
        simple_ids = _interleave(
            is_normalized,
            self._by_model(simple_words.filter(is_normalized)),
            combined_ids,
        )
        return _interleave(
            is_simple, simple_ids, pa.array(list(fallback_ids), pa.large_binary())
        )

    def _by_all_steps(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _by_model(self, normalized_words: pa.Array) -> pa.Array:
        """Batch-encode words directly with the model, at a third of the cost, then split on end-of-word tokens."""
        words = normalized_words.to_numpy(zero_copy_only=False)
        lines = [
            " ".join(words[start : start + WORDS_PER_CALL])
            for start in range(0, len(words), WORDS_PER_CALL)
        ]
        encodings = self._model.encode_batch_fast(
            [line.translate(self._spelling) for line in lines]
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return build_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_piece[ids]) + 1)
        ).cast(pa.large_binary())


def _interleave(
    mask: pa.Array, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask`` back into their original order."""
    np_mask = mask.to_numpy(zero_copy_only=False)
    indices = (
        np.where(np_mask, np.cumsum(np_mask), len(true_values) + np.cumsum(~np_mask))
        - 1
    )
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check for ``WORD_STEPS``, an end-of-word suffix, and no added tokens that could match a word or span words."""
    return (
        all(definition[name] == expected for name, expected in WORD_STEPS.items())
        and definition["model"].get("end_of_word_suffix") == "</w>"
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def encoder(definition: bytes) -> Encoder:
    """Return this worker's cached encoder for the given tokenizer file contents."""
    return Encoder(definition)
