"""Quality rules for documents, and verdicts on the hosts that serve them. Only built-in functions are used.

Each document is held against a few rules. A host whose documents mostly fail is likely to serve junk that the rules
miss as well, so all of its documents go. A host with few documents should not be condemned by chance, so its failure
rate is first shrunk towards a beta prior that is fitted to the rates of all hosts (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    ROW_KEY,
    WHITE_SPACE,
    bind_once,
    lines,
    row_key,
    extract_host,
    text_or_empty,
    unpack_doc_struct,
    pack_doc_struct,
    extract_words,
)
from tallyhouse.llm.sieve import sift
from tallyhouse.llm.tasks import repartition_small_input
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import stage

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 8
# The prior weighs as much as this many documents, at least and at most.
MIN_PRIOR_WEIGHT = 2.0
MAX_PRIOR_WEIGHT = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """The limits. Too few words and too much repetition are the base rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.7
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns unchanged. The texts are not staged.

    Null and empty texts go, repeated rows stay or go together, and an empty table gives an empty one. Only the texts
    that ``sift`` cannot clear are shuffled.
    """
    # Rows with the same text and source share their verdict, and the id keeps a group of copies apart in the join.
    key = [*row_key(), F.xxhash64("source").alias("source_hash")]
    names = [*ROW_KEY, "source_hash"]
    verdicts = apply_quality_rules(
        add_quality_metrics(docs.select(*key, "doc_id", "source", "text")).drop("text"),
        rules,
    )
    rejected = stage(verdicts.filter("NOT kept").select(names))
    suspects, clear = sift(docs.select(pack_doc_struct(), *key), rejected)
    return clear.unionByName(suspects.join(rejected, names, "left_anti")).select(
        "doc.*"
    )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules need. All are zero for a null or empty text.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``; ``n_lines`` that hold a word; ``n_dup_lines``, those
    equal to an earlier one; and ``n_repeat_words``, the words in any run of eight that occurs twice or more.

    Every row is returned, repeated ones too, so an empty table gives an empty one. A very long text is measured whole
    by one task, which holds its words and, if any run repeats, about ten times its size in windows.
    """
    text = text_or_empty()
    word_counts = bind_once(
        extract_words(text),
        lambda found: F.array(
            F.size(found),
            F.length(F.array_join(found, "")),
            _count_words_in_repeats(found),
        ),
    )
    line_counts = bind_once(
        F.filter(lines(text), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""),
        lambda found: F.array(
            F.size(found), F.size(found) - F.size(F.array_distinct(found))
        ),
    )
    counts = F.concat(
        word_counts, line_counts, F.array(F.regexp_count(text, F.lit(SYMBOL)))
    ).cast("array<bigint>")
    names = (
        "n_words",
        "word_chars",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
        "n_symbols",
    )
    measured = repartition_small_input(docs).select(
        pack_doc_struct(), counts.alias("counts")
    )
    return unpack_doc_struct(
        measured, **{name: F.col("counts")[index] for index, name in enumerate(names)}
    )


def _count_words_in_repeats(found: Column) -> Column:
    """Hashes show that most texts repeat no window; the windows of the others are sorted and compared as text."""
    starts = F.sequence(F.lit(1), F.size(found) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(found, start, REPEAT_WINDOW))
    )
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(found, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        ),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (before["words"] == window["words"]) | (
                after["words"] == window["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeats: Column) -> Column:
        steps = F.transform(
            repeats,
            lambda start, at: F.least(
                F.get(repeats, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return (
        F.when(F.size(found) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashes)) == F.size(found) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(
            bind_once(bind_once(F.sort_array(windows), repeated_starts), covered)
        )
    )


def apply_quality_rules(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the verdicts to the result of ``measure``, which is staged: drop the text first if it is not needed.

    ``base_failed``; ``rule_failed``, for any rule; ``host_rate``, the shrunk failure rate of the row's ``source``;
    ``host_failed``; and ``kept``, if neither the document nor its host failed. A document without a source has a null
    rate and is judged by its own text alone. Repeated rows each count towards their host. An empty table gives an
    empty one.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    shortest, longest = rules.mean_word_length
    rule_failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col("n_lines"))
        | ~F.col("word_chars").between(shortest * n_words, longest * n_words)
    )
    checked = stage(
        measured.select(
            pack_doc_struct(),
            extract_host(F.col("source")).alias("host"),
            base_failed.alias("base_failed"),
            rule_failed.alias("rule_failed"),
        )
    )
    hosts = stage(
        checked.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(rule_failed) AS failed"))
    )
    alpha, beta = fit_beta_prior(hosts)
    rates = hosts.select(
        "host",
        ((F.col("failed") + alpha) / (F.col("n") + alpha + beta)).alias("host_rate"),
    )
    host_failed = F.coalesce(
        F.col("host_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return unpack_doc_struct(
        lookup_join(
            checked, rates, "host", "left", row_id="doc.doc_id, doc.word_chars"
        ),
        base_failed=F.col("base_failed"),
        rule_failed=F.col("rule_failed"),
        host_rate=F.col("host_rate"),
        host_failed=host_failed,
        kept=~(F.col("rule_failed") | host_failed),
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit ``(alpha, beta)`` to rows of ``(n, failed)`` by the method of moments.

    Every host counts once, so that a giant one does not become the prior. What sampling alone would add to the variance
    of the rates is taken off; the less is left, the more alike the hosts are, and the heavier the prior.
    """
    # Rounding hides the order in which the doubles were summed, so that every run fits the same prior.
    moments = ("avg(failed / n)", "var_pop(failed / n)", "avg(1 / n)")
    mean, variance, noise = hosts.selectExpr(
        *(f"round(coalesce({moment}, 0), 10)" for moment in moments)
    ).first()
    spread = mean * (1 - mean)
    weight = MAX_PRIOR_WEIGHT
    if noise < 1 and variance > spread * noise:
        correlation = (variance / spread - noise) / (1 - noise)
        weight = min(max(1 / correlation - 1, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight
