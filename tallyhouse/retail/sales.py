"""Per-product and per-receipt aggregations of sale lines, used by the retail reports.

Sale lines reference both receipts and products, and either join key can be skewed. Each aggregation performs one join
and groups the result before the other, so the second join has no hot keys.

No price is stored with a sale, so revenue is always quantity times the current price. Duplicate lines and negative
quantities are included.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import to_strict_date
from tallyhouse.operators.joins import lookup_join, partitioned_lookup_join, near_keys
from tallyhouse.plans.portions import (
    repartition_by_keys,
    estimate_partitions,
    estimate_partitions_if_large,
)
from tallyhouse.plans.sizes import is_small
from tallyhouse.plans.staging import stage


def dated_receipts(
    receipts: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return receipts with a valid ``created_at``, parsed into ``sale_day``.

    ``first`` and ``last`` are optional inclusive bounds. Valid timestamp strings sort in date order, so the bounds are
    applied to the raw string and pushed down to the Parquet scan.
    """
    if first is not None:
        receipts = receipts.filter(f"created_at >= '{first}'")
    if last is not None:
        receipts = receipts.filter(f"created_at <= '{last}T23:59:59'")
    # explode stops Spark from pushing the filter below the projection, which would parse each timestamp twice.
    return receipts.selectExpr(
        "id_check",
        "id_cashier",
        f"explode(array({to_strict_date('created_at')})) AS sale_day",
    ).filter("sale_day IS NOT NULL")


def sales_between(
    sale_items: DataFrame, receipts: DataFrame, first: date, last: date
) -> tuple[DataFrame, DataFrame]:
    """Return ``sale_items`` pruned by receipt id for a short date range, and the dated receipts in that range.

    The pruned items may still include lines from other days. The cost of joining the two scales with the date range
    rather than the full history.
    """
    receipts_in_range = dated_receipts(receipts, first, last)
    if not is_small(receipts):
        receipts_in_range = stage(receipts_in_range)
    return near_keys(sale_items, receipts_in_range, "id_check"), receipts_in_range


def estimate_sales_partitions(
    sale_items: DataFrame, receipts: DataFrame, *other_dfs: DataFrame
) -> int | None:
    """Estimate the partition count for processing the sale lines, their receipts and ``other_dfs``.

    Return None only if the receipts can be broadcast and the other tables are also small, since a few receipts can
    still have many lines.
    """
    return (
        estimate_partitions_if_large(sale_items, *other_dfs)
        if is_small(receipts)
        else estimate_partitions(sale_items, receipts, *other_dfs)
    )


def estimate_date_range_partitions(
    pruned_items: DataFrame, receipts_in_range: DataFrame, *other_dfs: DataFrame
) -> int | None:
    """Estimate the partition count for the result of ``sales_between``.

    Return None if the receipts can be broadcast, since that join drops lines from other days before any shuffle.
    """
    return (
        None
        if is_small(receipts_in_range)
        else estimate_sales_partitions(pruned_items, receipts_in_range, *other_dfs)
    )


def sale_subtotals(
    sale_items: DataFrame, receipts: DataFrame, period_col: str, tasks: int | None
) -> DataFrame:
    """Return partial aggregates of ``line_count`` and ``quantity`` by product id and the receipts' ``period_col``.

    Lines are pre-aggregated within each of the ``tasks`` join partitions, so a hot product yields one row per
    partition and period. Without ``tasks``, the joined lines are returned unaggregated.
    """
    receipt_periods = receipts.select("id_check", period_col)
    if not tasks:
        lines = lookup_join(sale_items, receipt_periods, "id_check", row_id="id_sale")
        return lines.selectExpr(
            "id_product", period_col, "1L AS line_count", "quantity"
        )
    return (
        partitioned_lookup_join(
            sale_items, receipt_periods, "id_check", tasks, row_id="id_sale"
        )
        .groupBy("task", "id_product", period_col)
        .agg(F.expr("count(*) AS line_count"), F.expr("sum(quantity) AS quantity"))
        .drop("task")
    )


def product_sales(
    sale_items: DataFrame,
    receipts: DataFrame,
    period_col: str = "sale_day",
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate ``line_count`` and ``quantity`` by product id and the receipts' ``period_col``.

    ``tasks`` is the partition count from ``estimate_sales_partitions``. If given, the result is partitioned by
    product id, ready to join with the catalog.
    """
    return (
        repartition_by_keys(
            sale_subtotals(sale_items, receipts, period_col, tasks), tasks, "id_product"
        )
        .groupBy("id_product", period_col)
        .agg(
            F.expr("sum(line_count) AS line_count"), F.expr("sum(quantity) AS quantity")
        )
    )


def receipt_sums(sale_items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``total_sum`` by receipt id, excluding lines with unknown products."""
    return (
        lookup_join(
            sale_items,
            products.select("id_product", "price"),
            "id_product",
            row_id="id_sale",
        )
        .groupBy("id_check")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(quantity * price) AS total_sum"),
        )
    )


def sold_quantities(sale_items: DataFrame) -> DataFrame:
    """Return the total quantity ``sold`` per product id, including lines without a valid receipt."""
    return sale_items.groupBy("id_product").agg(F.expr("sum(quantity) AS sold"))
