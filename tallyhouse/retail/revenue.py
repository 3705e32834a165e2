"""Revenue by day, product, category and cashier. Includes only lines with a known product and a dated receipt."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, partitioned_lookup_join, with_title
from tallyhouse.operators.ordering import rank_within, with_running_sums
from tallyhouse.plans.portions import repartition_by_keys, estimate_partitions
from tallyhouse.plans.sizes import is_small
from tallyhouse.plans.staging import checkpoint
from tallyhouse.retail.sales import (
    dated_receipts,
    product_sales,
    receipt_sums,
    sales_between,
    estimate_sales_partitions,
    sold_quantities,
    estimate_date_range_partitions,
)
from tallyhouse.retail.tables import AMOUNT, QUANTITY_SUM

_MONTH = "trunc(sale_day, 'month') AS sale_month"
# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6%.
SKETCH_BITS = 15


def daily_product_revenue(
    sale_items: DataFrame,
    receipts: DataFrame,
    products: DataFrame,
    day: date | None = None,
) -> DataFrame:
    """Return quantity, revenue and revenue rank per day and product name, optionally filtered to ``day``."""
    product_totals, num_partitions = _aggregate_by_day_and_name(
        sale_items, receipts, products, day
    )
    ranked = rank_within(
        product_totals,
        ["sale_day"],
        "total_sum",
        "name_product",
        descending=True,
        bounded_by=products,
        tasks=num_partitions,
    )
    return ranked.selectExpr(*product_totals.columns, "rank AS revenue_rank")


def day_report(
    sale_items: DataFrame, receipts: DataFrame, products: DataFrame, day: date
) -> DataFrame:
    """Return a 'product' row per product name sold on ``day``, plus a 'total' row even if nothing was sold."""
    product_totals = checkpoint(
        _aggregate_by_day_and_name(sale_items, receipts, products, day)[0]
    )
    return product_totals.selectExpr(
        "sale_day", "'product' AS line_kind", "name_product", "total_qty", "total_sum"
    ).union(
        product_totals.selectExpr(
            f"date '{day}'", "'total'", "NULL", "NULL", "coalesce(sum(total_sum), 0)"
        )
    )


def _aggregate_by_day_and_name(
    sale_items: DataFrame, receipts: DataFrame, products: DataFrame, day: date | None
) -> tuple[DataFrame, int | None]:
    """Return the totals per day and product name, and the estimated partition count.

    Products that share a name are aggregated together, each at its own price.
    """
    sale_items, valid_receipts = (
        sales_between(sale_items, receipts, day, day)
        if day
        else (sale_items, dated_receipts(receipts))
    )
    num_partitions = (
        estimate_date_range_partitions(sale_items, valid_receipts, products)
        if day
        else estimate_sales_partitions(sale_items, receipts, products)
    )
    enriched_sales = product_sales(
        sale_items, valid_receipts, tasks=num_partitions
    ).join(products, "id_product")
    product_totals = (
        repartition_by_keys(enriched_sales, num_partitions, "sale_day", "name_product")
        .groupBy("sale_day", "name_product")
        .agg(
            F.expr(f"cast(sum(quantity) AS {QUANTITY_SUM}) AS total_qty"),
            F.expr("sum(quantity * price) AS total_sum"),
        )
    )
    return product_totals, num_partitions


def trading_day_totals(
    sale_items: DataFrame, receipts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the non-empty receipt count, line count and revenue for each day with sales."""
    return (
        receipt_sums(sale_items, products)
        .join(dated_receipts(receipts), "id_check")
        .groupBy("sale_day")
        .agg(
            F.expr("count(*) AS receipt_count"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("sum(total_sum) AS revenue"),
        )
    )


def daily_total_revenue(
    sale_items: DataFrame, receipts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the receipt count and revenue for every calendar day from the first receipt to the last.

    The count includes receipts without lines.
    """
    valid_receipts = dated_receipts(receipts)
    date_range = valid_receipts.selectExpr(
        "sequence(min(sale_day), max(sale_day)) AS days"
    )
    calendar = date_range.selectExpr("explode(days) AS sale_day")
    return calendar.join(
        _aggregate_receipts(sale_items, valid_receipts, products, "sale_day"),
        "sale_day",
        "left",
    ).selectExpr(
        "sale_day",
        "coalesce(receipt_count, 0) AS receipt_count",
        "coalesce(revenue, 0) AS revenue",
    )


def cashier_monthly_sales(
    sale_items: DataFrame,
    receipts: DataFrame,
    products: DataFrame,
    staff: DataFrame,
    job_titles: DataFrame,
) -> DataFrame:
    """Return the receipt count, active days and revenue per cashier and month.

    Cashiers missing from ``staff`` are kept, with a null surname and job title.
    """
    monthly_totals = (
        _aggregate_receipts(
            sale_items, dated_receipts(receipts), products, "id_cashier", "sale_day"
        )
        .groupBy("id_cashier", F.expr(_MONTH))
        .agg(
            F.expr("sum(receipt_count) AS receipt_count"),
            F.expr("count(*) AS active_days"),
            F.expr("sum(revenue) AS revenue"),
        )
    )
    cashiers = with_title(
        staff, job_titles, "id_job_title", "job_title", "left"
    ).withColumnRenamed("id", "id_cashier")
    return monthly_totals.join(cashiers, "id_cashier", "left").selectExpr(
        "id_cashier",
        "sale_month",
        "surname",
        "job_title",
        "receipt_count",
        "active_days",
        "revenue",
    )


def _aggregate_receipts(
    sale_items: DataFrame,
    valid_receipts: DataFrame,
    products: DataFrame,
    *group_keys: str,
) -> DataFrame:
    return (
        valid_receipts.join(receipt_sums(sale_items, products), "id_check", "left")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS receipt_count"),
            F.expr("coalesce(sum(total_sum), 0) AS revenue"),
        )
    )


def category_revenue_rollup(
    sale_items: DataFrame,
    receipts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Roll up line count and revenue by category and month. ``scope`` is the level: 'month', 'category' or 'total'."""
    num_partitions = estimate_sales_partitions(sale_items, receipts, products)
    rolled_up = (
        product_sales(
            sale_items,
            dated_receipts(receipts).selectExpr("id_check", _MONTH),
            "sale_month",
            num_partitions,
        )
        .join(products, "id_product")
        .rollup("id_category", "sale_month")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'category' ELSE 'total' END AS scope"
            ),
            F.expr("sum(line_count) AS line_count"),
            F.expr("sum(quantity * price) AS revenue"),
        )
    )
    return with_title(
        rolled_up, categories, "id_category", "category", "left"
    ).selectExpr(
        "scope", "id_category", "sale_month", "category", "line_count", "revenue"
    )


def category_reach(
    sale_items: DataFrame, receipts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the line count and approximate distinct receipt and product counts per category and period.

    The period is a 'yyyy-MM' month or 'all'. HyperLogLog sketches are built once, by month, and merged for 'all'.
    A task that builds many sketches falls back to sort-based aggregation, so each non-broadcast join uses a
    partition count estimated from the input size.
    """
    receipt_months = dated_receipts(receipts).selectExpr("id_check", _MONTH)
    lines, num_partitions = sale_items, None
    for lookup_df, join_key in (
        (receipt_months, "id_check"),
        (products.select("id_product", "id_category"), "id_product"),
    ):
        if is_small(lookup_df):
            lines = lookup_join(lines, lookup_df, join_key)
        else:
            num_partitions = num_partitions or estimate_partitions(
                sale_items, receipts, products
            )
            lines = partitioned_lookup_join(
                lines,
                lookup_df,
                join_key,
                num_partitions,
                keys_from=sale_items,
                row_id="id_sale",
            )
    monthly_sketches = lines.groupBy("id_category", "sale_month").agg(
        F.expr("count(*) AS line_count"),
        F.expr(f"hll_sketch_agg(id_check, {SKETCH_BITS}) AS receipts"),
        F.expr(f"hll_sketch_agg(id_product, {SKETCH_BITS}) AS products"),
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(left(string(sale_month), 7), 'all')) AS period"
        )
        .groupBy("id_category", "period")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(receipts)) AS approx_receipts"),
            F.expr("hll_sketch_estimate(hll_union_agg(products)) AS approx_products"),
        )
    )


def product_abc_classes(
    sale_items: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue, including undated sales, and add their cumulative share and ABC class.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of all positive revenue, or
    else in class B if they account for less than ``b_percent``. The rest, and all products without positive revenue,
    are in class C.
    """
    revenues = checkpoint(
        products.join(sold_quantities(sale_items), "id_product", "left").selectExpr(
            "id_product", f"cast(coalesce(sold * price, 0) AS {AMOUNT}) AS revenue"
        )
    )
    ranked = with_running_sums(
        revenues,
        [],
        [F.desc("revenue"), "id_product"],
        place="1L",
        cumulative="revenue",
    )
    return ranked.withColumn(
        "total", revenues.selectExpr("sum(greatest(revenue, 0))").scalar()
    ).selectExpr(
        "id_product",
        "revenue",
        "place",
        "if(revenue > 0, double(cumulative) / double(total), NULL) AS cumulative_share",
        f"""CASE WHEN revenue > 0 AND (cumulative - revenue) * 100 < total * {int(a_percent)} THEN 'A'
                 WHEN revenue > 0 AND (cumulative - revenue) * 100 < total * {int(b_percent)} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )
