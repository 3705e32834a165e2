import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.collocations import score_phrases, top_collocations
from tallyhouse.llm.frequent_phrases import frequent_phrases
from tests.llm.corpus import bag, with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string"


def reference_ngram_counts(rows, min_count, max_words=4):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(rows, top_k, min_count):
    counts = reference_ngram_counts(rows, min_count)
    scored = []
    ranks = Counter()
    for (lang, phrase), count in counts.items():
        words, padded = phrase.split(" "), f" {phrase} "
        superphrase_counts = [
            n
            for (other_lang, other), n in counts.items()
            if other_lang == lang and other != phrase and padded in f" {other} "
        ]
        if len(words) > 1 and 100 * max(superphrase_counts, default=0) < 80 * count:
            split_counts = [
                [counts[lang, " ".join(part)] for part in (words[:i], words[i:])]
                for i in range(1, len(words))
            ]
            weakest_split = min(
                split_counts,
                key=lambda part_counts: 2_000_000 * count // sum(part_counts),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    count,
                    *weakest_split,
                    counts[lang, ""],
                    2_000_000 * count // sum(weakest_split),
                )
            )
    for lang, *fields in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *fields


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    fragments = [
        *"a a b C d É é 😀 ￮ x\xa0y . , ! \n \x0b \t".split(" "),
        "New York",
        "ad hoc",
        "one two three four five",
    ]
    langs = ["en", "en", "en", "fr", None, "und", "", "a b\n"]
    return [
        (
            rng.choice([doc_id, None]),
            " ".join(rng.choices(fragments, k=rng.randint(0, 40))),
            rng.choice(langs),
        )
        for doc_id in range(400)
    ]


@pytest.mark.parametrize(("shards", "fan_out"), [(1, 2), (3, 1024), (12, 1024)])
def test_frequent_phrases_match_reference_regardless_of_sharding(
    spark, rows, shards, fan_out
):
    actual = frequent_phrases(
        spark.createDataFrame(rows, SCHEMA), 7, shards=shards, fan_out=fan_out
    )
    assert bag(actual) == bag(
        (*key, count) for key, count in reference_ngram_counts(rows, 7).items()
    )


@pytest.mark.parametrize(("chunk_bytes", "max_words"), [(3, 4), (40, 4), (40, 1)])
def test_chunking_long_texts_preserves_phrase_counts(
    spark, rows, monkeypatch, chunk_bytes, max_words
):
    monkeypatch.setattr("tallyhouse.llm.frequent_phrases.CHUNK_BYTES", chunk_bytes)
    edge_case_texts = [
        "a  B\té😀 " * 30,
        "x" * 100,
        f"a{' ' * 100}b c {'y' * 100} d",
        " " * 100,
        "." * 100,
        "",
        None,
    ]
    input_rows = [*rows[:12], *((1, text, "en") for text in edge_case_texts)]
    actual = frequent_phrases(spark.createDataFrame(input_rows, SCHEMA), 1, max_words)
    assert bag(actual) == bag(
        (*key, count)
        for key, count in reference_ngram_counts(input_rows, 1, max_words).items()
    )


def test_ranking_matches_reference(spark, rows, in_small_batches):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert bag(top_collocations(docs, top=60, min_count=5)) == bag(
        reference_collocations(rows, 60, 5)
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 3 * 10**18
    counts = {
        "a b c": large_count,
        "a": 3 * large_count,
        "b c": 2 * large_count,
        "a b": 2 * large_count - 1,
        "c": 3 * large_count,
        "b": 3 * large_count,
    }
    counts_df = spark.createDataFrame(
        [("en", *item) for item in counts.items()], ["lang", "phrase", "occurrences"]
    )
    assert bag(score_phrases(counts_df).filter("phrase = 'a b c'")) == bag(
        [("en", "a b c", large_count, 3 * large_count, 2 * large_count, 400_000)]
    )


def test_handles_edge_case_documents_and_empty_input(odd_docs, odd_rows, no_docs):
    docs = with_clashing_columns(odd_docs).selectExpr(
        "*", "source AS lang", "1 AS shard", "2 AS phrase"
    )
    assert bag(top_collocations(docs, min_count=13)) == bag(
        reference_collocations(odd_rows, 2000, 13)
    )
    assert top_collocations(no_docs.withColumnRenamed("source", "lang")).collect() == []
