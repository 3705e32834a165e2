import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm import queries, range_coder, tokenizing
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import bag, random_text, with_clashing_columns


def encode_texts(encoder, texts):
    encoded = encoder.encode(pa.array(["ignored", *texts], pa.string())[1:], 7)
    return [ids.tolist() for ids in np.split(encoded.ids, encoded.bounds[1:])[:-1]]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("aΣ~ \t\x0b\xa0\u0301's.1"), min_size=1))
def test_cached_encoding_matches_reference_tokenizer(
    tokenizer_path, library_ids, texts
):
    encoder = tokenizing.encoder(Path(tokenizer_path).read_bytes())
    assert encode_texts(encoder, texts) == [[*library_ids(text), 7] for text in texts]


def test_each_character_encodes_like_reference_tokenizer(tokenizer_path, library_ids):
    texts = [f"{char} a{char}{char}b, {char}." for char in map(chr, range(0x500))]
    encoder = tokenizing.Encoder(Path(tokenizer_path).read_bytes())
    assert encode_texts(encoder, texts) == [[*library_ids(text), 7] for text in texts]


def test_word_cache_is_bounded(tokenizer_path, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_WORDS", 100)
    encoder = tokenizing.Encoder(Path(tokenizer_path).read_bytes())
    for seed in (1, 2, 3, 1):
        assert encode_texts(encoder, [random_text(seed, 80)]) == [
            [*library_ids(random_text(seed, 80)), 7]
        ]
    assert 80 <= len(encoder._known) <= 100


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    path = tokenizing.vocabulary_path("byte_bpe_50k.json")
    text = "Two  words\n\nand more "
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(tokenizing.Encoder(Path(path).read_bytes()), [text]) == [
        [*expected, 7]
    ]


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 40_000])
@pytest.mark.parametrize("largest", [0, 1, 300, range_coder.MAX_ID])
def test_range_coder_round_trip_is_lossless(count, largest):
    ids = np.random.default_rng(count).integers(0, largest + 1, count).astype("<u4")
    assert (range_coder.decode(range_coder.encode(ids), count) == ids).all()


def test_each_context_order_improves_compression():
    def measure_bits_per_id(ids):
        encoded = range_coder.encode(ids := np.array(ids, "<u4"))
        assert (range_coder.decode(encoded, len(ids)) == ids).all()
        return 8 * len(encoded) / len(ids)

    rng = np.random.default_rng(0)
    assert 8 < measure_bits_per_id(rng.integers(0, 256, 100_000)) < 8.3
    assert measure_bits_per_id(rng.geometric(0.5, 100_000)) < 2.3
    assert measure_bits_per_id(np.tile(rng.permutation(251), 400)) < 0.5
    # Each ID has about eight possible successors here, but each pair of IDs (order-2 context) has about one.
    assert measure_bits_per_id(np.tile(rng.integers(0, 256, 2003), 50)) < 1.5


def test_edge_case_documents_round_trip_in_order(
    spark, odd_docs, odd_rows, tokenizer_path, library_ids, tmp_path, in_small_batches
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        with_clashing_columns(odd_docs), output_dir, tokenizer_path, 1, block_ids=1000
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert bag((row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in rows) == bag(
        (doc_id, *library_ids(text), 1) for doc_id, text, _ in odd_rows
    )
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in odd_rows), key=lambda key: (key is None, key)
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )


def test_sample_checksums_match_reference(spark, tiny_dir, tiny_rows, library_ids):
    expected, start = [], 0
    for doc_id, text, _ in sorted(tiny_rows):
        ids = np.array([*library_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert bag(queries.token_file_round_trip(spark, tiny_dir)) == bag(expected)


def test_detects_corrupt_block_and_rejects_existing_output(
    spark, odd_docs, tokenizer_path, out_dir
):
    write_token_files(odd_docs.filter("doc_id = 9"), out_dir, tokenizer_path, 1)
    (shard,) = Path(out_dir).glob("*.ids")
    # Simulate corruption by flipping one bit.
    content = bytearray(shard.read_bytes())
    content[len(content) // 2] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="is damaged at byte 0"):
        read_token_files(spark, out_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, out_dir, tokenizer_path, 1)


def test_empty_input(spark, no_docs, tokenizer_path, out_dir):
    write_token_files(no_docs, out_dir, tokenizer_path, 1)
    assert read_token_files(spark, out_dir).collect() == []
