import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.periodic_runs import (
    collapse_runs,
    scan_lags,
    find_candidate_segments,
)
from tallyhouse.llm.word_arrays import concat_text_bytes
from tallyhouse.llm.word_arrays import split_words as word_arrays
from tests.llm.corpus import (
    bag,
    keeps_clashing_columns,
    random_text,
    split_words,
    with_clashing_columns,
)


def reference_runs(words, min_words=12):
    """Return ``(start, length, period)`` for every run by extending each pair of equal words to a maximal match."""
    positions, periods = {}, {}
    for pos, word in enumerate(words):
        for start in positions.setdefault(word, []):
            if start == 0 or words[start - 1] != words[pos - 1]:
                period, end = pos - start, pos
                while end < len(words) and words[end] == words[end - period]:
                    end += 1
                if end - start >= max(min_words, 2 * period):
                    periods.setdefault((start, end - start), period)
        positions[word].append(pos)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words, runs):
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed_positions]


def reference_segments(words, start, end, min_words):
    if end - start < min_words:
        return []
    for pos in range(start, end):
        if words[start:end].count(words[pos]) == 1:
            return reference_segments(
                words, start, pos, min_words
            ) + reference_segments(words, pos + 1, end, min_words)
    return [[start, end]]


def search(texts, min_words=12):
    words = word_arrays(
        *concat_text_bytes(pa.array([" ".join(text) for text in texts], pa.string()))
    )
    segments = find_candidate_segments(words, min_words)
    runs = scan_lags(words.codes, segments, min_words).tolist()
    return segments.tolist(), [
        (start, end - start, period) for start, period, end in runs
    ]


repeated_strings = st.builds(
    lambda unit, times: unit * times, st.text("abcdefg", max_size=9), st.integers(1, 7)
)
texts = st.builds(
    lambda parts, times: "".join(parts) * times,
    st.lists(repeated_strings, max_size=5),
    st.integers(1, 3),
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(texts | st.text("ab", max_size=80), max_size=3),
    st.sampled_from([2, 5, 12]),
)
def test_segments_and_runs_match_reference(batch, min_words):
    segments, runs, words = [], [], ""
    for text in batch:
        runs += [
            (len(words) + start, *rest)
            for start, *rest in reference_runs(text, min_words)
        ]
        words += text
        segments += reference_segments(
            words, len(words) - len(text), len(words), min_words
        )
    assert search(batch, min_words) == (segments, runs)


def test_finds_nested_runs_in_fibonacci_word():
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert search([fibonacci])[1] == reference_runs(fibonacci)


def test_long_texts_take_near_linear_time():
    cascading_split_words = [str(word) for i in range(100_000) for word in (i + 1, i)]
    unit = random_text(1, 70_000).split()
    assert search([cascading_split_words]) == ([], [])
    assert search([["spam"] * 300_000, unit * 3])[1] == [
        (0, 300_000, 1),
        (300_000, 210_000, 70_000),
    ]


def test_preserves_whitespace_outside_repeats(spark):
    docs_df = spark.createDataFrame(
        [(f" Buy\n{'now  NOW ' * 6}\tplease\n",)], "text string"
    )
    (row,) = collapse_runs(docs_df).collect()
    assert (row.text, bag(row.runs)) == (" Buy\nnow  NOW \tplease\n", bag([(1, 12, 2)]))


def test_edge_case_rows_and_empty_input(odd_docs, odd_rows, no_docs, in_small_batches):
    def build_expected_row(doc_id, text, source):
        runs = reference_runs(split_words(text))
        return (
            doc_id,
            source,
            (
                " ".join(reference_collapse_runs(split_words(text), runs)) + " "
                if runs
                else text
            ),
            *runs,
        )

    collapsed_df = collapse_runs(
        with_clashing_columns(odd_docs).selectExpr("*", "1 AS found", "2 AS runs")
    )
    actual = [
        (row.doc_id, row.source, row.text, *map(tuple, row.runs))
        for row in collapsed_df.collect()
    ]
    assert bag(actual) == bag(
        build_expected_row(*row) for row in odd_rows
    ) and keeps_clashing_columns(collapsed_df)
    assert collapse_runs(no_docs).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(odd_docs, min_words=1)
