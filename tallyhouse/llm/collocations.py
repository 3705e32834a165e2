"""Extract collocations: frequent phrases whose parts rarely occur apart, such as names, terms and fixed expressions.

A phrase's score is the minimum Dice coefficient over all its two-way splits. Every subphrase of a frequent phrase is
also frequent, so the output of ``frequent_phrases`` contains all the required counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frequent_phrases import (
    MAX_WORDS,
    MIN_COUNT,
    SHARDS,
    frequent_phrases,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import number_rows_within_groups
from tallyhouse.plans.staging import stage

DEFAULT_TOP_K = 2000
SUBSUMPTION_PERCENT = 80
# The score of a phrase whose parts never occur apart.
MAX_SCORE = 1_000_000


def top_collocations(
    docs: DataFrame,
    top: int = DEFAULT_TOP_K,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    shards: int = SHARDS,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` with a 1-based ``rank``, ordered by score, count, then phrase bytes.

    The result also has the columns of ``score_phrases`` and ``n``, the language's total word count. A null ``lang``
    becomes 'und', null and empty texts are ignored, and duplicate rows are each counted. The result is empty if the
    input is empty or has no frequent phrases. Very long texts are counted in full; see ``frequent_phrases``.
    """
    counts = stage(frequent_phrases(docs, min_count, max_words, shards))
    scored = stage(score_phrases(counts, subsumption_percent))
    ranked = number_rows_within_groups(
        scored, "rank", ["lang"], [F.desc("score"), F.desc("a"), "phrase"]
    )
    totals = stage(counts.filter("phrase = ''").selectExpr("lang", "occurrences AS n"))
    top_phrases = ranked.filter(F.col("rank") <= top)
    return lookup_join(top_phrases, totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(
    counts: DataFrame, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score the phrases of two or more words in the output of ``frequent_phrases``.

    ``a`` is the phrase count, and ``l`` and ``r`` are the subphrase counts at its lowest-scoring split (the leftmost on
    ties). ``score`` is ``2 a / (l + r)`` in millionths, rounded down. A phrase is dropped as subsumed if a single
    longer phrase accounts for at least ``subsumption_percent`` of its count.
    """
    subphrases = stage(
        counts.selectExpr(
            "lang", "phrase AS whole", "occurrences AS a", "split(phrase, ' ') AS words"
        )
        .filter("size(words) > 1")
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .selectExpr(
            "*",
            "posexplode(array(slice(words, 1, cut), slice(words, cut + 1, size(words)))) AS (side, part)",
        )
        .selectExpr(
            "lang", "whole", "a", "cut", "side", "array_join(part, ' ') AS phrase"
        )
    )
    joined = lookup_join(subphrases, counts, ["lang", "phrase"], row_id="whole")
    # The most frequent phrase containing a subphrase is one word longer, so these pairs find every subsumed phrase.
    subsumed = joined.filter(
        f"100BD * a >= {int(subsumption_percent)}BD * occurrences"
    ).select("lang", "phrase")
    return (
        joined.groupBy("lang", F.col("whole").alias("phrase"), "a")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(cut, side, occurrences))).occurrences AS sides"
            )
        )
        .join(subsumed.distinct(), ["lang", "phrase"], "left_anti")
        .selectExpr(
            "*",
            f"array_min(transform(sequence(0, size(sides) - 2, 2), at -> {_split_score_sql('at')})) AS weakest",
        )
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _split_score_sql(index: str) -> str:
    left = f"sides[{index}]"
    right = f"sides[{index} + 1]"
    score = f"{2 * MAX_SCORE}BD * a div (cast({left} AS decimal(20,0)) + {right})"
    return (
        f"named_struct('score', {score}, 'place', {index}, 'l', {left}, 'r', {right})"
    )
