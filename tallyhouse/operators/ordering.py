"""Row numbers, ranks, running sums and lags for groups too large for one task.

A window function processes each group in a single task. These operators instead range-partition the rows into evenly
sized *slices* of the sort order, so a large group spans many slices. The window is evaluated per slice. Only a slice's
last group can continue into the next slice, so one row per slice is enough to carry results forward.

Range boundaries are sampled and can differ between evaluations, so the slices are checkpointed. If groups are usually
small, pass their source table as ``keys_from``: a plain window is then used to avoid this overhead, unless a sample of
that table shows a hot key.

``order`` must uniquely identify each row within a group. Null values in ``by`` form their own group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tallyhouse.plans.portions import repartition_by_keys
from tallyhouse.plans.sizes import is_small, task_count
from tallyhouse.plans.skew import hot_key_predicate
from tallyhouse.plans.staging import checkpoint

Order = Sequence[str | Column]


def number_rows(rows: DataFrame, output_col: str, order: Order) -> DataFrame:
    """Add consecutive row numbers in ``order``, starting at 1."""
    slices = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _spot",
        )
    )
    num_partitions = slices.rdd.getNumPartitions()
    sizes = (
        dict(slices.groupBy("_slice").count().collect()) if num_partitions > 1 else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(num_partitions - 1)), initial=1
    )
    # The lower 33 bits of a monotonically increasing id hold the row's index within its partition.
    return slices.withColumn(
        output_col, F.expr(f"{_slice_lookup_sql(offsets)} + _spot % {1 << 33}")
    ).drop("_slice", "_spot")


def number_groups_and_rows(
    rows: DataFrame, by: str, order: Order, group_offset: int = 0, row_offset: int = 0
) -> DataFrame:
    """Assign consecutive numbers to groups and their rows, such as documents and their lines, in a single sort.

    Adds ``group_number``, which numbers the distinct values of ``by`` in sorted order; ``row_number``, which numbers
    all rows by group and then by ``order``; and ``opens_group``, which flags the first row of each group.
    """
    slice_window = Window.partitionBy("_slice").orderBy(by)
    partials = checkpoint(
        _range_partition(rows, [by, *order])
        .withColumn("_row", F.row_number().over(slice_window.orderBy(by, *order)))
        .withColumn(
            "_follows",
            F.lag(by).over(slice_window.orderBy(by, *order)).eqNullSafe(F.col(by)),
        )
        .withColumn("_group", F.dense_rank().over(slice_window))
    )
    agg_exprs = (
        "max(_row)",
        "max(_group)",
        f"min_by({by}, _row)",
        f"max_by({by}, _row)",
    )
    slice_stats = {
        index: stats
        for index, *stats in partials.groupBy("_slice")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    }
    row_offsets = []
    group_offsets = []
    continues_group = []
    previous_group = []
    for index in range(max(slice_stats, default=0) + 1):
        num_rows, num_groups, first_key, last_key = slice_stats.get(
            index, (0, 0, None, None)
        )
        continues_group.append(int(num_rows > 0 and [first_key] == previous_group))
        row_offsets.append(row_offset)
        group_offsets.append(group_offset - continues_group[-1])
        row_offset = row_offset + num_rows
        group_offset = group_offsets[-1] + num_groups
        previous_group = [last_key] if num_rows else previous_group
    return partials.selectExpr(
        *rows.columns,
        f"{_slice_lookup_sql(group_offsets)} + _group AS group_number",
        f"{_slice_lookup_sql(row_offsets)} + _row AS row_number",
        f"if(_row = 1, {_slice_lookup_sql(continues_group)} = 0, NOT _follows) AS opens_group",
    )


def _slice_lookup_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})[_slice]"


def number_rows_within_groups(
    rows: DataFrame,
    output_col: str,
    by: Sequence[str],
    order: Order,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add row numbers within each group in ``order``, starting at 1."""
    if _has_no_hot_keys(keys_from, by):
        return rows.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint"),
        )
    slices, window = _slice(rows, by, order)
    partials = checkpoint(slices.withColumn("_number", F.row_number().over(window)))
    with_carry = _add_carry_over(partials, partials, by, "sum", "_number", "_before")
    return with_carry.selectExpr(
        *rows.columns, f"_number + coalesce(_before, 0) AS {output_col}"
    )


def rank_within(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    tiebreak: str | Column,
    descending: bool = False,
    *,
    bounded_by: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Order each group by ``value``, then ``tiebreak``, and add ``number`` and ``rank``.

    ``number`` is the row number, starting at 1. ``rank`` is the minimum number among the group's rows of equal value.
    ``bounded_by`` is a table at least as large as any group; if it is small, a plain window is used. ``tasks`` sets the
    number of sort partitions, which is otherwise left to adaptive query execution.
    """
    sort_col = F.desc(value) if descending else F.asc(value)
    if bounded_by is not None and is_small(bounded_by):
        group_window = Window.partitionBy(*by)
        row_number = F.row_number().over(group_window.orderBy(sort_col, tiebreak))
        rank = F.rank().over(group_window.orderBy(sort_col))
        return repartition_by_keys(rows, tasks, *by).withColumns(
            {"number": row_number.cast("bigint"), "rank": rank.cast("bigint")}
        )
    slices, window = _slice(rows, by, [sort_col, tiebreak], tasks)
    partials = checkpoint(
        slices.withColumn("_number", F.row_number().over(window)).withColumn(
            "_tied", F.col("_number") - F.rank().over(window.orderBy(sort_col)) + 1
        )
    )
    with_carry = _add_carry_over(partials, partials, by, "sum", "_number", "_before")
    with_carry = _add_carry_over(
        with_carry, partials, [*by, value], "sum", "_tied", "_tied_before"
    )
    row_number = "_number + coalesce(_before, 0)"
    return with_carry.selectExpr(
        *rows.columns,
        f"{row_number} AS number",
        f"{row_number} - _tied - coalesce(_tied_before, 0) + 1 AS rank",
    )


def with_running_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    *,
    keys_from: DataFrame | None = None,
    **exprs: str,
) -> DataFrame:
    """For each ``name=expression``, add the running sum within the group, including the current row."""

    def build_sum_columns(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: F.expr(f"sum(coalesce({expr}, 0))").over(running_window)
            for name, expr in exprs.items()
        }

    if _has_no_hot_keys(keys_from, by):
        return rows.withColumns(
            build_sum_columns(Window.partitionBy(*by).orderBy(*order))
        )
    slices, window = _slice(rows, by, order)
    partials = checkpoint(slices.withColumns(build_sum_columns(window)))
    with_carry = partials
    for name in exprs:
        with_carry = _add_carry_over(
            with_carry, partials, by, "sum", name, f"_{name}_before"
        )
    return with_carry.selectExpr(
        *rows.columns,
        *(f"{name} + coalesce(_{name}_before, 0) AS {name}" for name in exprs),
    )


def with_previous_row(
    rows: DataFrame,
    output_col: str,
    columns: Sequence[str],
    by: Sequence[str],
    order: Order,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add a struct of ``columns`` from the previous row in the group, or null for the group's first row."""
    struct_expr = f"struct({', '.join(columns)})"
    if _has_no_hot_keys(keys_from, by):
        return rows.withColumn(
            output_col,
            F.lag(F.expr(struct_expr)).over(Window.partitionBy(*by).orderBy(*order)),
        )
    slices, window = _slice(rows, by, order)
    partials = checkpoint(
        slices.withColumn("_previous", F.lag(F.expr(struct_expr)).over(window))
    )
    with_carry = _add_carry_over(partials, partials, by, "last", struct_expr, "_before")
    return with_carry.selectExpr(
        *rows.columns, f"coalesce(_previous, _before) AS {output_col}"
    )


def top_k(rows: DataFrame, output_col: str, k: int, *order: str) -> DataFrame:
    """Return the first ``k`` rows by the ascending SQL expressions ``order``, numbered from 1 in ``output_col``."""
    top_rows = rows.orderBy(*map(F.expr, order)).limit(k)
    sorted_entries = top_rows.selectExpr(
        f"sort_array(collect_list(struct({', '.join(order)}, struct(*) AS entry))) AS entries"
    )
    return sorted_entries.selectExpr("posexplode(entries.entry)").selectExpr(
        f"pos + 1 AS {output_col}", "col.*"
    )


def _has_no_hot_keys(keys_from: DataFrame | None, by: Sequence[str]) -> bool:
    return keys_from is not None and hot_key_predicate(keys_from, by) is None


def _slice(
    rows: DataFrame, by: Sequence[str], order: Order, tasks: int | None = None
) -> tuple[DataFrame, WindowSpec]:
    """Return ``rows`` as slices with their first and last rows flagged, and a window partitioned by slice and group."""
    slice_window = Window.partitionBy("_slice").orderBy(*by, *order)
    slices = _range_partition(rows, [*by, *order], tasks).withColumns(
        {
            "_opens": F.lag("_slice").over(slice_window).isNull(),
            "_closes": F.lead("_slice").over(slice_window).isNull(),
        }
    )
    return slices, Window.partitionBy("_slice", *by).orderBy(*order)


def _range_partition(
    rows: DataFrame, order: Order, tasks: int | None = None
) -> DataFrame:
    partitioned = (
        rows.repartitionByRange(tasks, *order)
        if tasks
        else rows.repartitionByRange(*order)
    )
    return partitioned.selectExpr(
        "*", "spark_partition_id() AS _slice"
    ).repartitionById(tasks or task_count(rows), "_slice")


def _add_carry_over(
    rows: DataFrame,
    partials: DataFrame,
    by: Sequence[str],
    agg_func: str,
    value: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: ``agg_func`` over the last ``value`` of each earlier slice that ends with the row's group."""
    group_expr = f"struct({', '.join(by)})" if by else "_slice >= 0"
    boundary_rows = partials.filter("_opens OR _closes").selectExpr(
        "_slice",
        f"{group_expr} AS _group",
        "_opens",
        f"if(_closes, {value}, NULL) AS _closing",
    )
    agg_expr = {"sum": "sum(_closing)", "last": "last(_closing, true)"}[agg_func]
    window_sql = "PARTITION BY _group ORDER BY _slice RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_per_slice = (
        boundary_rows.selectExpr("*", f"{agg_expr} OVER ({window_sql}) AS {output_col}")
        .filter("_opens")
        .select("_slice", "_group", output_col)
    )
    with_group_key = rows.selectExpr("*", f"{group_expr} AS _group")
    return with_group_key.join(
        F.broadcast(carry_per_slice), ["_slice", "_group"], "left"
    ).drop("_group")
