"""Stock levels derived from deliveries and sales. Stock goes negative when sales exceed the recorded quantity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import to_decimal, to_integer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_running_sums
from tallyhouse.plans.portions import (
    repartition_with_task_id,
    repartition_by_keys,
    estimate_partitions_if_large,
)
from tallyhouse.plans.staging import checkpoint, stage
from tallyhouse.retail.sales import (
    dated_receipts,
    sale_subtotals,
    sales_between,
    estimate_sales_partitions,
    estimate_date_range_partitions,
)
from tallyhouse.retail.tables import AMOUNT, QUANTITY, QUANTITY_SUM
from tallyhouse.sources.tables import get_submitted_forms


def parse_deliveries(form_entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse ``id_product`` and ``quantity`` from 'delivery' forms (null if malformed), keeping ``extra_cols``."""
    return get_submitted_forms(
        form_entries,
        "delivery",
        "entered_at",
        "typed_product",
        "typed_quantity",
        *extra_cols,
    ).selectExpr(
        "*",
        f"{to_integer('typed_product')} AS id_product",
        f"{to_decimal('typed_quantity', QUANTITY)} AS quantity",
    )


def usable_deliveries(form_entries: DataFrame) -> DataFrame:
    """Return deliveries with a well-formed product id and quantity. The product may still be unknown.

    Forms are deduplicated using a partition count estimated from the input size. ``task`` holds the partition id.
    """
    forms = repartition_with_task_id(
        form_entries, estimate_partitions_if_large(form_entries), "entry_id"
    )
    return parse_deliveries(forms, "task").filter(
        "id_product IS NOT NULL AND quantity IS NOT NULL"
    )


def judge_deliveries(
    deliveries: DataFrame, products: DataFrame, new_products: DataFrame | None = None
) -> DataFrame:
    """Validate parsed deliveries and set ``reason`` on rejected rows. Zero and negative quantities are valid.

    ``new_products`` holds the ``id_product`` and ``entry_id`` of newly added products, which only later deliveries
    can reference.
    """
    catalog = products.selectExpr(
        "id_product", "true AS listed", "bigint(NULL) AS added_by"
    )
    if new_products is not None:
        catalog = catalog.union(
            new_products.selectExpr("id_product", "true", "entry_id")
        )
    return lookup_join(deliveries, catalog, "id_product", "left").selectExpr(
        *deliveries.columns,
        """CASE WHEN id_product IS NULL OR quantity IS NULL THEN 'not_a_number'
                WHEN listed IS NULL OR added_by > entry_id THEN 'unknown_product' END AS reason""",
    )


def change_stock(
    products: DataFrame, movements: DataFrame, delta_expr: str
) -> DataFrame:
    """Sum the SQL expression ``delta_expr`` over each product's ``movements`` and add the result to its stock."""
    deltas = movements.groupBy("id_product").agg(
        F.expr(f"sum({delta_expr}) AS _change")
    )
    return (
        products.join(deltas, "id_product", "left")
        .withColumn(
            "stock", F.expr(f"cast(stock + coalesce(_change, 0) AS {QUANTITY_SUM})")
        )
        .drop("_change")
    )


def stock_ledger(
    products: DataFrame,
    form_entries: DataFrame,
    sale_items: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Return delivered and sold quantities and closing stock for each product and day with stock movements.

    The running sum uses daily totals, so even a hot product's window has one row per day. Large inputs are
    repartitioned by product according to their size, then aggregated and sorted within each partition.
    """
    deliveries = usable_deliveries(form_entries).selectExpr(
        "task",
        "id_product",
        "date(entered_at) AS ledger_day",
        "quantity AS delivered",
        "0 AS sold",
    )
    num_partitions = estimate_sales_partitions(
        sale_items, receipts, form_entries, products
    )
    sales = sale_subtotals(
        sale_items, dated_receipts(receipts), "sale_day", num_partitions
    ).selectExpr("id_product", "sale_day", "0", "quantity")
    if num_partitions:
        deliveries = _daily_totals(deliveries, "task")
    movements = repartition_by_keys(
        deliveries.drop("task").union(sales), num_partitions, "id_product"
    )
    cumulative_change = "sum(delivered - sold) OVER (PARTITION BY id_product ORDER BY ledger_day ROWS UNBOUNDED PRECEDING)"
    return (
        _daily_totals(movements)
        .join(products, "id_product")
        .selectExpr(
            "id_product",
            "ledger_day",
            f"cast(delivered AS {QUANTITY_SUM}) AS delivered",
            f"cast(sold AS {QUANTITY_SUM}) AS sold",
            f"cast(stock + {cumulative_change} AS {QUANTITY_SUM}) AS closing_stock",
        )
    )


def _daily_totals(movements: DataFrame, *extra_keys: str) -> DataFrame:
    return movements.groupBy(*extra_keys, "id_product", "ledger_day").agg(
        F.expr("sum(delivered) AS delivered"), F.expr("sum(sold) AS sold")
    )


def stockout_spells(
    products: DataFrame,
    form_entries: DataFrame,
    sale_items: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Return each interval of consecutive days that a product closed out of stock, within the ledger's date range.

    Intervals are derived from stock status transitions, so products are never expanded to one row per calendar day.
    """
    product_window = "OVER (PARTITION BY id_product ORDER BY ledger_day)"
    # Keep the transitions plus each product's first and last day, which determine the overall date range.
    boundary_days = checkpoint(
        stock_ledger(products, form_entries, sale_items, receipts)
        .selectExpr(
            "id_product",
            "ledger_day",
            "closing_stock <= 0 AS is_out",
            "closing_stock - delivered + sold <= 0 AS was_out",
            f"lag(ledger_day) {product_window} IS NULL OR lead(ledger_day) {product_window} IS NULL AS is_outermost",
        )
        .filter("is_out != was_out OR is_outermost")
    )
    date_range = boundary_days.selectExpr(
        "struct(min(ledger_day) AS first_day, max(ledger_day) AS last_day)"
    ).scalar()
    # Products that start out of stock get an initial transition with a null date, which sorts first.
    transitions = (
        boundary_days.filter("is_out != was_out")
        .select("id_product", "ledger_day", "is_out")
        .union(products.filter("stock <= 0").selectExpr("id_product", "NULL", "true"))
    )
    return (
        repartition_by_keys(
            transitions, estimate_partitions_if_large(transitions), "id_product"
        )
        .selectExpr("*", f"lead(ledger_day) {product_window} AS next_turn")
        .filter("is_out")
        .withColumn("period", date_range)
        .selectExpr(
            "id_product",
            "coalesce(ledger_day, period.first_day) AS first_day",
            "coalesce(date_sub(next_turn, 1), period.last_day) AS last_day",
        )
        .filter("first_day <= last_day")
        .selectExpr("*", "datediff(last_day, first_day) + 1 AS days_out")
    )


def reorder_list(
    products: DataFrame,
    form_entries: DataFrame,
    sale_items: DataFrame,
    receipts: DataFrame,
    day: date,
    lookback_days: int = 28,
    cover_days: int = 7,
) -> DataFrame:
    """Return products projected to run out within ``cover_days`` at their recent sales rate.

    The rate is measured over the ``lookback_days`` up to and including ``day``. Stock is the recorded stock plus all
    deliveries minus all sales, including undated ones.
    """
    pruned_items, receipts_in_range = sales_between(
        sale_items, receipts, day - timedelta(lookback_days - 1), day
    )
    recent_sales = sale_subtotals(
        pruned_items,
        receipts_in_range,
        "sale_day",
        estimate_date_range_partitions(pruned_items, receipts_in_range),
    )
    return (
        sale_items.selectExpr("id_product", "-quantity AS change", "NULL AS recent")
        .union(
            usable_deliveries(form_entries).selectExpr("id_product", "quantity", "NULL")
        )
        .union(recent_sales.selectExpr("id_product", "NULL", "quantity"))
        .groupBy("id_product")
        .agg(
            F.expr("sum(change) AS change"),
            F.expr(f"cast(sum(recent) AS {QUANTITY_SUM}) AS recent_sold"),
        )
        .join(products, "id_product")
        .selectExpr(
            "id_product",
            f"cast(stock + change AS {QUANTITY_SUM}) AS stock",
            "recent_sold",
        )
        .filter(
            f"recent_sold > 0 AND stock * {int(lookback_days)} < recent_sold * {int(cover_days)}"
        )
        .selectExpr(
            "*",
            f"double(greatest(stock, 0) * {int(lookback_days)}) / double(recent_sold) AS days_of_cover",
        )
    )


def stock_ageing(
    products: DataFrame, form_entries: DataFrame, sale_items: DataFrame, day: date
) -> DataFrame:
    """Allocate stock on hand to delivery lots under FIFO, and return each lot's value and age as of ``day``.

    Stock is allocated to the newest deliveries first. Any remainder is an opening lot with a null entry id and age.
    """
    deliveries = stage(
        usable_deliveries(form_entries).select(
            "id_product", "entry_id", "entered_at", "quantity"
        )
    )
    on_hand = stage(
        deliveries.selectExpr(
            "id_product", "quantity AS change", "greatest(quantity, 0) AS in_lots"
        )
        .union(sale_items.selectExpr("id_product", "-quantity", "0"))
        .groupBy("id_product")
        .agg(F.expr("sum(change) AS change"), F.expr("sum(in_lots) AS in_lots"))
        .join(products, "id_product", "right")
        .selectExpr(
            "id_product",
            "price",
            "stock + coalesce(change, 0) AS on_hand",
            "coalesce(in_lots, 0) AS in_lots",
        )
        .filter("on_hand > 0")
    )
    lots = with_running_sums(
        deliveries.filter("quantity > 0"),
        ["id_product"],
        [F.desc("entry_id")],
        keys_from=deliveries,
        since="quantity",
    )
    lot_balances = lookup_join(
        lots, on_hand, "id_product", keys_from=deliveries, row_id="entry_id"
    ).selectExpr(
        "id_product",
        "entry_id",
        "date(entered_at) AS received_day",
        "price",
        "quantity + least(on_hand - since, 0) AS rest",
    )
    return (
        lot_balances.union(
            on_hand.selectExpr(
                "id_product", "NULL", "NULL", "price", "on_hand - in_lots"
            )
        )
        .filter("rest > 0")
        .selectExpr(
            "id_product",
            "entry_id",
            "received_day",
            f"datediff(date '{day}', received_day) AS age_days",
            f"cast(rest AS {QUANTITY_SUM}) AS remaining_qty",
            f"cast(rest * price AS {AMOUNT}) AS stock_value",
        )
    )
