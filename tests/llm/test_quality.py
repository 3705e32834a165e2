import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import quality, queries
from tests.llm.corpus import (
    DOCUMENTS,
    bag,
    keeps_clashing_columns,
    random_text,
    split_words,
    with_clashing_columns,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text, _):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_metrics_match_reference(odd_docs, odd_rows):
    result_df = quality.apply_quality_rules(quality.add_quality_metrics(odd_docs))
    assert bag(result_df.select(*COUNT_COLUMNS)) == bag(
        reference_counts(*row) for row in odd_rows
    )


def test_sample_metrics_match_reference(spark, tiny_dir, tiny_rows):
    result_df = queries.quality_verdicts(spark, tiny_dir)
    assert bag(result_df.select(*COUNT_COLUMNS)) == bag(
        reference_counts(*row) for row in tiny_rows
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert result_df.filter(
        "NOT base_failed AND n_symbols = 0 AND n_dup_lines = 0 AND NOT kept"
    ).isEmpty()


def test_base_rule_thresholds(spark):
    repeated_text = f"{random_text(0, 15)} {random_text(0, 15)}"
    texts = [
        random_text(1, 19),
        random_text(1, 20),
        f"{repeated_text} {random_text(2, 70)}",
        f"{repeated_text} {random_text(2, 69)}",
        "a\n\n \n\na\na \na",
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], DOCUMENTS
    )
    results = (
        quality.apply_quality_rules(quality.add_quality_metrics(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [False, True, True, False, False]
    assert results[4].n_dup_lines == 2


def test_drops_low_quality_host_unless_sample_is_small(spark, as_if_large):
    def make_host_docs(source, num_good, num_bad):
        return [(source, random_text(seed, 30)) for seed in range(num_good)] + [
            (source, "junk")
        ] * num_bad

    pairs = (
        make_host_docs("https://www.Farm.example/a", 4, 30)
        + make_host_docs("farm.example", 0, 30)
        + make_host_docs("unlucky.example", 1, 2)
    )
    pairs += make_host_docs(None, 1, 9) + [
        pair for i in range(30) for pair in make_host_docs(f"fine{i}.example", 9, 1)
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, text, source) for doc_id, (source, text) in enumerate(pairs)],
        DOCUMENTS,
    )
    kept_counts = Counter(
        row.source for row in quality.keep_good_documents(docs_df).collect()
    )
    assert kept_counts == {"unlucky.example": 1, None: 1} | {
        f"fine{i}.example": 9 for i in range(30)
    }


def test_beta_prior_recovers_host_failure_distribution(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, 4000))
    hosts_df = spark.createDataFrame(
        list(zip(sizes.tolist(), failures.tolist())), "n bigint, failed bigint"
    )
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


def test_other_columns_pass_through(odd_docs):
    docs_df = with_clashing_columns(odd_docs).selectExpr(
        "*", "'mine' AS kept", "'mine' AS n_words"
    )
    filtered_df = quality.keep_good_documents(docs_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and filtered_df.count() > 40
        and keeps_clashing_columns(filtered_df)
    )


def test_empty_input(no_docs):
    assert quality.keep_good_documents(no_docs).collect() == []


def test_random_corpus_host_rates_and_kept_flags_match_reference(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 60)
    failures = rng.binomial(sizes, rng.beta(1.5, 3, len(sizes)))
    rates = failures / sizes
    sampling_noise = np.mean(1 / sizes)
    prior_weight = (1 - sampling_noise) / (
        rates.var() / (rates.mean() * (1 - rates.mean())) - sampling_noise
    ) - 1
    smoothed_rates = (failures + prior_weight * rates.mean()) / (sizes + prior_weight)

    docs = [
        (host, i >= failures[host])
        for host, size in enumerate(sizes)
        for i in range(size)
    ]
    rows = [
        (doc_id, random_text(doc_id, 30 if is_good else 5), f"host{host}")
        for doc_id, (host, is_good) in enumerate(docs)
    ]
    results = (
        quality.apply_quality_rules(
            quality.add_quality_metrics(spark.createDataFrame(rows, DOCUMENTS))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.host_rate for row in results] == pytest.approx(
        [smoothed_rates[host] for host, _ in docs]
    )
    assert [row.kept for row in results] == [
        is_good and smoothed_rates[host] <= 0.5 for host, is_good in docs
    ]
    assert ((rates > 0.5) != (smoothed_rates > 0.5)).any() and (
        smoothed_rates > 0.5
    ).any()
