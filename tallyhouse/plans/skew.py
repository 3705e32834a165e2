"""Detect hot keys by sampling. Results only guide the plan, so sampling errors affect performance, not correctness."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.sizes import shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 2_000

_FOUND: WeakKeyDictionary[DataFrame, dict[tuple[tuple[str, ...], int], str | None]] = (
    WeakKeyDictionary()
)


def hot_key_predicate(df: DataFrame, keys: Sequence[str], tasks: int = 0) -> str | None:
    """Return a SQL predicate matching values of ``keys`` that each fill half a partition, or None if there are none.

    Sampling scans the key columns, so the result is cached per DataFrame and shared between operators. Pass ``tasks``
    if the partition count will exceed the configured shuffle partitions.
    """
    cache = _FOUND.setdefault(df, {})
    cache_key = (tuple(keys), max(tasks, shuffle_partitions(df.sparkSession)))
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(df, *cache_key)
    return cache[cache_key]


def _sample_hot_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> str | None:
    dtypes = dict(df.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    )
    max_hot_keys = 2 * tasks
    # At most 2 * tasks keys can each fill half a partition; the extra row is the rollup's grand total.
    counts = dict(
        df.selectExpr(f"{key_hash} AS key_hash")
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    threshold = counts.pop(None, 0) / max_hot_keys
    hot = [
        f"{value}L"
        for value, count in counts.items()
        if count >= max(threshold, MIN_HOT_ROWS * SAMPLE_FRACTION)
    ]
    return f"{key_hash} IN ({', '.join(hot)})" if hot else None
