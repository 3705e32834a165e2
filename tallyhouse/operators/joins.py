"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.portions import MAX_TASKS
from tallyhouse.plans.sizes import is_small, is_tiny, shuffle_partitions
from tallyhouse.plans.skew import hot_key_predicate

MIN_SALTS = 64
# Keys are bucketed into blocks of 2^20 ids, then merged into a few ranges. Too many blocks fall back to one range.
KEY_BLOCK_BITS = 20
MAX_KEY_BLOCKS = 10_000
MAX_KEY_RANGES = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    bounded_by: DataFrame | None = None,
    keys_from: DataFrame | None = None,
    row_id: str = "*",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if it is small enough. Otherwise, rows with hot keys are salted across all partitions
    and their lookup rows are replicated for each salt. Adaptive query execution cannot handle the skew itself when
    either side of the join comes directly from an aggregation, as is usually the case here.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        bounded_by: A table known to be at least as large as ``lookup_df``, used in its place for the size check.
        keys_from: A cheaper table to search for hot keys, such as the scan that ``df`` derives from.
        row_id: SQL column list that distinguishes rows with the same key. It alone determines a row's salt, so it
            must be deterministic under recomputation. Defaults to the whole row.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_tiny(lookup_df) or (bounded_by is not None and is_small(bounded_by)):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    is_hot = (
        None
        if is_small(lookup_df)
        else hot_key_predicate(df if keys_from is None else keys_from, join_keys)
    )
    if is_hot is None:
        return df.join(lookup_df, join_keys, how)
    salted_df, replicated_df = _salt_hot_keys(
        df, lookup_df, is_hot, row_id, shuffle_partitions(df.sparkSession)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def partitioned_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    num_partitions: int,
    *,
    keys_from: DataFrame | None = None,
    row_id: str = "*",
) -> DataFrame:
    """Run an inner ``lookup_join`` on an integer key, balanced across ``num_partitions`` partitions.

    ``df`` is streamed against each partition of ``lookup_df``, so there must be enough partitions for each to fit in
    memory. Adds the partition id as ``task``. Grouping by ``task`` and any other columns needs no further shuffle.
    """
    join_keys = [on]
    if is_hot := hot_key_predicate(
        df if keys_from is None else keys_from, join_keys, num_partitions
    ):
        df, lookup_df = _salt_hot_keys(df, lookup_df, is_hot, row_id, num_partitions)
        join_keys = [on, "_salt"]
    partition_id = F.pmod(
        F.hash(*(F.col(key).cast("bigint") for key in join_keys)), F.lit(num_partitions)
    )
    df, lookup_df = (
        side.withColumn("task", partition_id).repartitionById(num_partitions, "task")
        for side in (df, lookup_df)
    )
    # At the task limit, partitions grow with the data, and only a sort-merge join can spill to disk.
    join_hint = "shuffle_hash" if num_partitions < MAX_TASKS else "merge"
    return df.join(lookup_df.hint(join_hint), [*join_keys, "task"]).drop("_salt")


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, is_hot: str, row_id: str, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, spreading hot keys across partitions and replicating their lookup rows."""
    num_salts = max(MIN_SALTS, num_partitions)
    # Use a hash rather than a random salt so that a retried task sends every row to the same partition.
    salted_df = df.selectExpr(
        "*", f"if({is_hot}, pmod(hash({row_id}), {num_salts}), 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_df, replicated_df


def near_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the ranges of the integer ``key`` found in ``keys_df``, before joining the two.

    Ids are assigned chronologically, so for the ids of a single day or batch, predicate pushdown lets the Parquet
    reader skip nearly all historical data.
    """
    if is_small(df):
        return df
    keys_df = keys_df.filter(f"{key} IS NOT NULL")
    blocks = (
        keys_df.groupBy(F.shiftright(key, KEY_BLOCK_BITS))
        .agg(F.min(key), F.max(key))
        .take(MAX_KEY_BLOCKS + 1)
    )
    if len(blocks) > MAX_KEY_BLOCKS:
        blocks = keys_df.select(F.lit(0), F.min(key), F.max(key)).take(1)
    ranges = _merge_closest_ranges(
        sorted(block[1:] for block in blocks), MAX_KEY_RANGES
    )
    return df.filter(
        " OR ".join(f"({key} >= {low}L AND {key} <= {high}L)" for low, high in ranges)
        or "false"
    )


def _merge_closest_ranges(
    ranges: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ``ranges`` into at most ``max_ranges`` ranges, preserving the widest gaps."""
    if len(ranges) <= max_ranges:
        return ranges
    gaps_by_width = sorted(
        range(1, len(ranges)), key=lambda index: ranges[index - 1][1] - ranges[index][0]
    )
    split_points = [0, *sorted(gaps_by_width[: max_ranges - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]


def lookup_min_key(
    df: DataFrame, lookup_df: DataFrame, *, on: str, column: str, key: str, into: str
) -> DataFrame:
    """Add ``into``: the minimum ``key`` of the ``lookup_df`` rows where ``column`` equals ``on``, or null if none."""
    min_keys = lookup_df.groupBy(F.col(column).alias(on)).agg(
        F.expr(f"min({key}) AS {into}")
    )
    return lookup_join(df, min_keys, on, "left")


def with_title(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    title_col: str,
    how: str = "inner",
    *,
    row_id: str = "*",
) -> DataFrame:
    """Look up ``key`` in an ``(id, title)`` table and add the matching title as ``title_col``."""
    return lookup_join(
        df,
        lookup_df.selectExpr(f"id AS {key}", f"title AS {title_col}"),
        key,
        how,
        row_id=row_id,
    )
