"""Find strings within edit distance 1 without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.sizes import spread
from tallyhouse.plans.staging import stage

# Number of segments that a gap (the substring that may contain the edit) is split into per iteration.
GAP_SPLITS = 32


def min_within_one_edit(
    df: DataFrame, text_col: str, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Link strings that differ by one inserted, deleted or substituted code point.

    ``(*group_cols, text_col)`` must be unique.

    Each string is expanded into all of its single-gap patterns: 'cat' gives '_at', 'c_t', 'ca_', '_cat', 'c_at' and so
    on. Two strings are one edit apart if and only if they share a pattern. The number of strings per pattern is bounded
    by the alphabet size, regardless of group size. Patterns of any length are shuffled as two 64-bit hashes.

    Generating every pattern would be quadratic in the string length. Instead, the gap starts at half the string, which
    prunes most candidates, and is narrowed iteratively only where the prefix and suffix match another string.

    Returns distinct ``(value, lowest)`` edges, pairing a row's value with a smaller one that is the minimum for one of
    its patterns. The edges form the same connected components as all one-edit pairs would, and include each row's
    minimum neighbour.
    """
    seed_exprs = [
        f"xxhash64({', '.join([str(seed), *group_cols])}) AS seed_{seed}"
        for seed in (0, 1)
    ]
    # ``width`` is the gap length in the longer string of a pair; emit each string as both the longer and the shorter.
    gaps = df.selectExpr(
        f"{text_col} AS gap", f"{value_col} AS value", *seed_exprs
    ).selectExpr("*", "explode(array(length(gap), length(gap) + 1)) AS width")
    gaps = _filter_shared_gaps(_split_gaps(gaps.filter("width > 0"), 2))
    narrow_gaps = gaps.filter(f"width <= {GAP_SPLITS}")
    while not (wide_gaps := gaps.filter(f"width > {GAP_SPLITS}")).isEmpty():
        gaps = _filter_shared_gaps(_split_gaps(wide_gaps, GAP_SPLITS))
        narrow_gaps = narrow_gaps.unionByName(gaps.filter(f"width <= {GAP_SPLITS}"))
    patterns = _split_gaps(spread(narrow_gaps, "seed_0", "gap"), GAP_SPLITS)
    edges = patterns.selectExpr(
        "value", "min(value) OVER (PARTITION BY seed_0, seed_1) AS lowest"
    )
    return edges.filter("lowest < value").distinct()


def _split_gaps(gaps: DataFrame, num_splits: int) -> DataFrame:
    """Return one row per gap segment that may contain the edit, adding its prefix and suffix to the hashes."""
    count_sql = f"least(width, {num_splits})"
    segments = gaps.selectExpr(
        "*", f"explode(sequence(0L, {count_sql} - 1)) AS part"
    ).selectExpr(
        "*",
        f"int(width * part DIV {count_sql}) AS before",
        f"int(width - width * (part + 1) DIV {count_sql}) AS after",
    )
    context_sql = "width, before, left(gap, before), right(gap, after)"
    return segments.selectExpr(
        "substring(gap, before + 1, length(gap) - before - after) AS gap",
        "value",
        *(f"xxhash64(seed_{seed}, {context_sql}) AS seed_{seed}" for seed in (0, 1)),
        "width - before - after AS width",
    )


def _filter_shared_gaps(gaps: DataFrame) -> DataFrame:
    """Keep the gaps whose prefix and suffix match those of another string."""
    shared_hashes = stage(
        gaps.groupBy("seed_0").count().filter("count > 1").select("seed_0")
    )
    return stage(lookup_join(gaps, shared_hashes, "seed_0", "left_semi"))
