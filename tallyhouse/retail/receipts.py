"""Totals and printable text for stored receipts. Lines that reference unknown products are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.formatting import (
    format_template,
    format_money,
    format_quantity,
)
from tallyhouse.functions.parsing import to_strict_date, to_lenient_date
from tallyhouse.operators.joins import lookup_join, near_keys
from tallyhouse.operators.keys import assign_keys
from tallyhouse.operators.ordering import number_rows_within_groups
from tallyhouse.plans.sizes import spread
from tallyhouse.plans.skew import hot_key_predicate
from tallyhouse.plans.staging import checkpoint
from tallyhouse.retail.sales import dated_receipts, receipt_sums

# Templates for a printed receipt: a single line item, and the header and total around the line items.
ITEM_FORMAT = "{name} — {quantity} шт. × {price} = {amount} руб."
RECEIPT_FORMAT = "Чек №{number}\nДата: {time}\n\n{items}\n\nИТОГО: {total} руб."
LINES_PER_PAGE = 40
# Hot-key receipts are rendered in buckets of 2^14 consecutive sale ids, which caps the number of lines per bucket.
RUN_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def receipt_totals(
    sale_items: DataFrame, receipts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the line count and unrounded total of each non-empty receipt."""
    return receipt_sums(sale_items, products).join(
        receipts.select("id_check"), "id_check"
    )


def receipt_pages(
    sale_items: DataFrame,
    receipts: DataFrame,
    products: DataFrame,
    lines_per_page: int = LINES_PER_PAGE,
) -> DataFrame:
    """Paginate each receipt's line items in sale order. Pages are numbered from 1 and only the last can be partial.

    Use this for printing, or when a receipt is too large for a single string value.
    """
    pages = _paginate(
        _with_prices(sale_items, products), lines_per_page, keys_from=sale_items
    )
    return pages.join(receipts, "id_check", "left_semi")


def receipt_text(
    sale_items: DataFrame, receipts: DataFrame, products: DataFrame
) -> DataFrame:
    """Render each non-empty receipt: number, timestamp, line items in sale order at current prices, and total."""
    bodies = _aggregate_items(
        _with_prices(sale_items, products), ["id_check"], keys_from=sale_items
    )
    return bodies.join(receipts, "id_check").selectExpr("id_check", _receipt_text_sql())


def issued_receipts(booked_lines: DataFrame) -> DataFrame:
    """Return the total and text of each booked receipt, using the names and prices recorded at checkout."""
    header_cols = ["id_check", "cart_id", "created_at", "id_cashier"]
    bodies = _aggregate_items(booked_lines, header_cols, keys_from=booked_lines)
    return bodies.selectExpr(
        *header_cols, "line_count", "total_sum", _receipt_text_sql()
    )


def issued_receipt_pages(
    booked_lines: DataFrame, lines_per_page: int = LINES_PER_PAGE
) -> DataFrame:
    """Paginate each booked receipt as in ``receipt_pages``, using the names and prices recorded at checkout."""
    return _paginate(booked_lines, lines_per_page, keys_from=booked_lines)


def _paginate(lines: DataFrame, lines_per_page: int, keys_from: DataFrame) -> DataFrame:
    if lines_per_page < 1:
        raise ValueError("A page needs at least one line.")
    return (
        number_rows_within_groups(
            lines, "line", ["id_check"], ["id_sale"], keys_from=keys_from
        )
        .groupBy(
            "id_check", F.expr(f"(line - 1) DIV {int(lines_per_page)} + 1 AS page")
        )
        .agg(*_item_aggregates())
        .selectExpr(
            "id_check",
            "page",
            "line_count",
            "items AS page_text",
            "total_sum AS page_sum",
        )
    )


def _with_prices(sale_items: DataFrame, products: DataFrame) -> DataFrame:
    return lookup_join(
        sale_items,
        products.select("id_product", "name_product", "price"),
        "id_product",
        row_id="id_sale",
    )


def _aggregate_items(
    lines: DataFrame, group_cols: Sequence[str], keys_from: DataFrame
) -> DataFrame:
    """Aggregate and render lines per receipt. Non-skewed keys take one shuffle; hot keys are pre-aggregated by bucket."""
    is_hot = hot_key_predicate(keys_from, ["id_check"])
    non_skewed = lines.filter(f"NOT {is_hot}") if is_hot else lines
    aggregated = (
        spread(non_skewed, "id_check").groupBy(*group_cols).agg(*_item_aggregates())
    )
    if not is_hot:
        return aggregated
    bucketed = spread(
        lines.filter(is_hot).selectExpr("*", f"shiftright(id_sale, {RUN_BITS}) AS run"),
        "id_check",
        "run",
    )
    return aggregated.union(
        bucketed.groupBy(*group_cols, "run")
        .agg(*_item_aggregates())
        .groupBy(*group_cols)
        .agg(
            F.expr(_ordered_concat_sql("items", "run")),
            F.sum("line_count"),
            F.sum("total_sum"),
        )
    )


def _item_aggregates() -> list[Column]:
    line_sql = format_template(
        ITEM_FORMAT,
        name="name_product",
        quantity=format_quantity("quantity"),
        price=format_money("price"),
        amount=format_money("quantity * price"),
    )
    items_sql = _ordered_concat_sql(line_sql, "id_sale")
    return list(
        map(
            F.expr,
            [
                f"{items_sql} AS items",
                "count(*) AS line_count",
                "sum(quantity * price) AS total_sum",
            ],
        )
    )


def _ordered_concat_sql(text_sql: str, order_by: str) -> str:
    return rf"array_join(sort_array(collect_list(struct({order_by}, {text_sql} AS text))).text, '\n')"


def _receipt_text_sql() -> str:
    text_sql = format_template(
        RECEIPT_FORMAT,
        number="id_check",
        time="created_at",
        items="items",
        total=format_money("total_sum"),
    )
    return f"{text_sql} AS receipt_text"


def with_repaired_days(receipts: DataFrame) -> DataFrame:
    """Flag ``malformed`` timestamps and add ``repaired_day`` where a date can still be parsed from them."""
    return receipts.selectExpr(
        "*", f"{to_strict_date('created_at')} IS NULL AS malformed"
    ).selectExpr(
        "*", f"if(malformed, {to_lenient_date('created_at')}, NULL) AS repaired_day"
    )


def with_revenue(
    receipts: DataFrame, sale_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``line_count`` and ``revenue``, both zero for empty receipts. Only lines of the given receipts are priced."""
    candidate_lines = near_keys(sale_items, receipts, "id_check")
    lines = lookup_join(
        candidate_lines, receipts, "id_check", "left_semi", row_id="id_sale"
    )
    return receipts.join(receipt_sums(lines, products), "id_check", "left").selectExpr(
        *receipts.columns,
        "coalesce(line_count, 0) AS line_count",
        "coalesce(total_sum, 0) AS revenue",
    )


def receipt_quantiles(
    sale_items: DataFrame,
    receipts: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate monthly percentiles of dated receipts' totals. Each value is an actual receipt total."""
    totals = checkpoint(
        receipt_sums(sale_items, products)
        .join(dated_receipts(receipts), "id_check")
        .selectExpr(
            "trunc(sale_day, 'month') AS sale_month",
            "total_sum",
            "double(total_sum) AS nearest",
        )
    )
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    estimates = (
        totals.groupBy("sale_month")
        .agg(
            F.expr("count(*) AS receipt_count"),
            F.expr(
                f"percentile_approx(nearest, array({fractions}), {QUANTILE_ACCURACY}) AS estimates"
            ),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "pct", "nearest"
            ),
        )
    )
    # The sketch stores doubles, so join back for the exact totals. Broadcast the estimates: only a few rows per month.
    return (
        totals.join(F.broadcast(estimates), ["sale_month", "nearest"])
        .groupBy("sale_month", "pct", "receipt_count")
        .agg(F.expr("min(total_sum) AS total_sum"))
    )


def receipt_register(receipts: DataFrame) -> DataFrame:
    """Assign dated receipts a gapless ``register_no`` in chronological order, starting at 1.

    Receipt ids are not suitable for this: they have gaps and follow booking order rather than event time.
    """
    dated = receipts.filter(f"{to_strict_date('created_at')} IS NOT NULL")
    timestamped = dated.selectExpr(
        "id_check", "try_cast(created_at AS timestamp_ntz) AS sold_at", "id_cashier"
    )
    return assign_keys(timestamped, "register_no", ["sold_at", "id_check"])
