"""Exact medians of groups too large for one task. Spark's built-in ``median`` holds a whole group in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_running_sums


def compute_median_bounds(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    *,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Return the ``low`` and ``high`` median of ``value_col`` for each group. They are equal for odd-sized groups.

    Rows with a null value or key are ignored. ``bounded_by`` is a table with at least as many rows as there are groups.
    """
    value_counts = (
        df.dropna(subset=[*by, value_col])
        .groupBy(*by, value_col)
        .agg(F.expr("count(*) AS _equal"))
    )
    group_sizes = value_counts.groupBy(*by).agg(F.expr("sum(_equal) AS _size"))
    cumulative_counts = with_running_sums(
        value_counts, by, [value_col], _up_to="_equal"
    )
    return (
        lookup_join(
            cumulative_counts, group_sizes, by, bounded_by=bounded_by, row_id=value_col
        )
        .filter("2 * _up_to >= _size")
        .groupBy(*by)
        .agg(
            F.expr(f"min({value_col}) AS low"),
            F.expr(f"min({value_col}) FILTER (WHERE 2 * _up_to > _size) AS high"),
        )
    )
