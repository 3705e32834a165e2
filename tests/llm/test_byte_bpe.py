import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import byte_bpe, queries
from tallyhouse.llm.tokenizing import vocabulary_path
from tests.llm.corpus import bag, with_clashing_columns


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def codec(ranks_path):
    return byte_bpe.Codec(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab '\n\x1c\x85 1s")
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(codec, expected_ids, texts):
    ids = codec.encode(texts)
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_every_code_point_adjacent_to_letter_digit_and_contraction(
    codec, expected_ids
):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 1 << 16):
        text = "".join(
            f"a{character}'s 1{character}'s "
            for character in characters[start : start + (1 << 16)]
        )
        assert np.array_equal(codec.encode([text]).flatten(), expected_ids(text))


@pytest.mark.parametrize("length", [2, 3, 16, 17, 255, 256, 257, 5000])
def test_encodes_pretokens_across_length_bucket_boundaries(codec, expected_ids, length):
    rng = random.Random(length)
    texts = [
        "a" * length,
        " " * length,
        *("".join(rng.choices("theron", k=length)) for _ in range(10)),
    ]
    assert codec.encode(texts).to_pylist() == [expected_ids(text) for text in texts]


def test_edge_case_documents_round_trip(odd_docs, odd_rows, ranks_path, expected_ids):
    encoded = byte_bpe.encode_texts(with_clashing_columns(odd_docs), ranks_path)
    assert bag((row.doc_id, *row.ids) for row in encoded.collect()) == bag(
        (doc_id, *expected_ids(text)) for doc_id, text, _ in odd_rows
    )
    decoded = byte_bpe.decode_ids(encoded, ranks_path)
    assert bag(decoded) == bag(
        (doc_id, (text or "").encode()) for doc_id, text, _ in odd_rows
    )


def test_sample_digests_match_reference(spark, tiny_dir, tiny_rows, expected_ids):
    def compute_digests(doc_id, text, _):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert bag(queries.byte_bpe_round_trip(spark, tiny_dir)) == bag(
        compute_digests(*row) for row in tiny_rows
    )


def test_empty_input_returns_no_rows(no_docs, ranks_path):
    assert byte_bpe.encode_texts(no_docs, ranks_path, decode=True).collect() == []
