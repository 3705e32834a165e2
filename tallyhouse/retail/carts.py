"""Transform point-of-sale events into cart lines and booked sales.

Events are deduplicated and applied in ``event_id`` order, up to each cart's first checkout. A remove event drops the
cart's earlier lines with the same line number.

Each add event is validated independently against a single stock snapshot, so their combined quantity can oversell it.
``tallyhouse.retail.replay`` instead validates each one against the stock remaining after earlier checkouts.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import to_decimal
from tallyhouse.functions.times import truncate_to_seconds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keys import get_max_key
from tallyhouse.operators.ordering import (
    number_groups_and_rows,
    number_rows_within_groups,
    with_running_sums,
)
from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.plans.sizes import is_small
from tallyhouse.plans.skew import hot_key_predicate
from tallyhouse.plans.staging import checkpoint, stage
from tallyhouse.retail.stock import change_stock
from tallyhouse.retail.tables import AMOUNT, QUANTITY, QUANTITY_SUM

# Cashier id assigned to receipts when the staff table is empty.
FALLBACK_CASHIER = 1
# Predicate matching the rows of ``judged_presses`` that become receipt lines.
IS_SOLD = "outcome <=> 'accepted' AND NOT removed AND checkout_id IS NOT NULL"

_CART_COLUMNS = ("cart_id", "checkout_id", "checked_out_at")
_LINE_COLUMNS = ("event_id", "id_product", "quantity", "name_product", "price")
_UP_TO_CHECKOUT = "checkout_id IS NULL OR event_id <= checkout_id"


class TillState(NamedTuple):
    """High-water marks for ``id_check`` and ``id_sale``, and the cashier id for new receipts."""

    last_receipt: int
    last_sale: int
    cashier: int


class Booking(NamedTuple):
    """New and updated rows from a checkout run. ``lines`` holds the sale rows with their product's ``stock_after``."""

    receipts: DataFrame
    sale_items: DataFrame
    lines: DataFrame
    products: DataFrame


def first_checkouts(cart_events: DataFrame) -> DataFrame:
    """Return ``checkout_id`` and ``checked_out_at`` for the first checkout of each checked-out cart."""
    return (
        cart_events.filter("kind = 'checkout'")
        .groupBy("cart_id")
        .agg(
            F.expr("min(event_id) AS checkout_id"),
            F.expr("min_by(ts, event_id) AS checked_out_at"),
        )
    )


def counted_adds(cart_events: DataFrame) -> DataFrame:
    """Return the add events before each cart's checkout, with the checkout details (if any) and a ``removed`` flag."""
    return _counted_events(cart_events).filter("kind = 'add'")


def _counted_events(cart_events: DataFrame) -> DataFrame:
    if not is_small(cart_events) and (
        is_hot := hot_key_predicate(cart_events, ["cart_id"])
    ):
        regular_events = cart_events.filter(f"NOT {is_hot}")
        hot_events = cart_events.filter(is_hot)
        filtered = _filter_events_with_windows(regular_events).unionByName(
            _filter_events_with_joins(hot_events)
        )
    else:
        filtered = _filter_events_with_windows(cart_events)
    return _with_quantity(filtered).selectExpr(
        "* EXCEPT (removal)", "(removal > event_id) IS TRUE AS removed"
    )


def _filter_events_with_windows(cart_events: DataFrame) -> DataFrame:
    """Return distinct events up to checkout, with the id of each line's last remove event as ``removal``.

    Handles any number of non-skewed carts in a single shuffle.
    """
    checkout_sql = "min(if(kind = 'checkout', struct(event_id AS checkout_id, ts AS checked_out_at), NULL))"
    removal_sql = "max(if(kind = 'remove' AND line_no IS NOT NULL, event_id, NULL))"
    return (
        cart_events.repartition("cart_id")
        .distinct()
        .selectExpr(
            "* EXCEPT (ts)", f"{checkout_sql} OVER (PARTITION BY cart_id) AS checkout"
        )
        .selectExpr("* EXCEPT (checkout)", "checkout.*")
        .filter(_UP_TO_CHECKOUT)
        .selectExpr(
            "*", f"{removal_sql} OVER (PARTITION BY cart_id, line_no) AS removal"
        )
    )


def _filter_events_with_joins(cart_events: DataFrame) -> DataFrame:
    """Like ``_filter_events_with_windows``, but for a bounded number of arbitrarily large carts.

    Checkouts are broadcast, so no cart is shuffled into a single partition.
    """
    checkouts = F.broadcast(first_checkouts(cart_events))
    filtered = (
        cart_events.drop("ts")
        .distinct()
        .join(checkouts, "cart_id", "left")
        .filter(_UP_TO_CHECKOUT)
    )
    line_keys = ["cart_id", "line_no"]
    removals = (
        filtered.filter("kind = 'remove'")
        .groupBy(line_keys)
        .agg(F.expr("max(event_id) AS removal"))
    )
    return lookup_join(
        filtered,
        removals,
        line_keys,
        "left",
        bounded_by=cart_events,
        keys_from=cart_events,
    )


def _with_quantity(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "*", f"{to_decimal('typed_quantity', QUANTITY)} AS quantity"
    )


def validate_adds(
    adds: DataFrame, products: DataFrame, cart_events: DataFrame
) -> DataFrame:
    """Join ``adds``, which derive from ``cart_events``, to ``products`` and add the validation ``outcome``."""
    return lookup_join(
        adds, products, "id_product", "left", keys_from=cart_events, row_id="event_id"
    ).selectExpr(
        "*",
        """CASE WHEN stock IS NULL THEN 'unknown_product'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                WHEN quantity > stock THEN 'over_stock'
                ELSE 'accepted' END AS outcome""",
    )


def sale_line_validate(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Validate every add event regardless of cart status. Accepted ones get a product name, price and line total."""
    exprs = {
        "name_product": "name_product",
        "price": "price",
        "line_total": f"cast(price * quantity AS {AMOUNT})",
    }
    adds = (
        cart_events.filter("kind = 'add'")
        .select("event_id", "cart_id", "id_product", "typed_quantity")
        .distinct()
    )
    return validate_adds(_with_quantity(adds), products, cart_events).selectExpr(
        "event_id",
        "cart_id",
        "id_product",
        "quantity",
        "outcome",
        *(
            f"if(outcome = 'accepted', {expr}, NULL) AS {name}"
            for name, expr in exprs.items()
        ),
    )


def unmet_demand(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's demand left unmet by insufficient stock, and its value at the current price.

    Cashiers retry a rejected add with a smaller quantity, so a cart's demand is its maximum rejected quantity rather
    than the sum. The quantity of the product that ends up in the cart is then subtracted.
    """
    cart_demand = (
        validate_adds(counted_adds(cart_events), products, cart_events)
        .groupBy("id_product", "cart_id")
        .agg(
            F.expr("max(quantity) FILTER (WHERE outcome = 'over_stock') AS asked"),
            F.expr(
                "coalesce(sum(quantity) FILTER (WHERE outcome = 'accepted' AND NOT removed), 0) AS held"
            ),
        )
    )
    return (
        cart_demand.filter("asked > held")
        .groupBy("id_product")
        .agg(
            F.expr("count(*) AS carts"),
            F.expr(f"sum(cast(asked - held AS {QUANTITY})) AS unmet"),
        )
        .join(products, "id_product")
        .selectExpr(
            *("id_product", "name_product", "stock", "carts"),
            f"cast(unmet AS {QUANTITY_SUM}) AS unmet_qty",
            f"cast(price * unmet AS {AMOUNT}) AS unmet_value",
        )
    )


def cart_lines(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the accepted add events that were not removed, with their ``line_total``."""
    return (
        validate_adds(counted_adds(cart_events), products, cart_events)
        .filter("outcome = 'accepted' AND NOT removed")
        .selectExpr("*", f"cast(price * quantity AS {AMOUNT}) AS line_total")
    )


def oversold_lines(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Return checked-out lines that pass the stock check individually but whose running total exceeds the stock.

    Stock is allocated in booking order: by checkout, then by event id. ``stock_left`` is the negative balance after
    the line, ``short_qty`` is the line's shortfall, and ``short_value`` is the value of that shortfall.
    Only lines of oversold products are sorted, and those of hot products are sorted in chunks.
    """
    lines = cart_lines(cart_events, products).filter("checkout_id IS NOT NULL")
    sold = stage(
        lines.select(
            "event_id",
            "cart_id",
            "checkout_id",
            "id_product",
            "quantity",
            "price",
            "stock",
        )
    )
    oversold = (
        sold.groupBy("id_product")
        .agg(F.expr("sum(quantity) > min(stock) AS is_short"))
        .filter("is_short")
    )
    candidate_lines = lookup_join(
        sold,
        oversold,
        "id_product",
        "left_semi",
        bounded_by=products,
        row_id="event_id",
    )
    return (
        with_running_sums(
            candidate_lines,
            ["id_product"],
            ["checkout_id", "event_id"],
            keys_from=sold,
            taken="quantity",
        )
        .filter("taken > stock")
        .selectExpr(
            "*", f"cast(least(quantity, taken - stock) AS {QUANTITY}) AS short_qty"
        )
        .selectExpr(
            *("event_id", "cart_id", "id_product", "quantity"),
            f"cast(stock - taken AS {QUANTITY_SUM}) AS stock_left",
            "short_qty",
            f"cast(price * short_qty AS {AMOUNT}) AS short_value",
        )
    )


def promised_stock(open_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the open cart count, promised quantity and value, and free stock for each product in ``open_lines``."""
    return (
        open_lines.groupBy("id_product")
        .agg(
            F.expr("count(DISTINCT cart_id) AS open_carts"),
            F.expr("sum(quantity) AS promised"),
        )
        .join(products, "id_product")
        .selectExpr(
            *("id_product", "name_product", "stock", "open_carts"),
            f"cast(promised AS {QUANTITY_SUM}) AS promised_qty",
            f"cast(price * promised AS {AMOUNT}) AS promised_value",
            f"cast(stock - promised AS {QUANTITY_SUM}) AS free_stock",
        )
    )


def cart_contents(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines of every cart, open or checked out, with ``place`` numbering them in the order added."""
    detail_cols = ["id_product", "quantity", "line_total"]
    lines = cart_lines(cart_events, products).selectExpr(
        "event_id", "cart_id", *detail_cols, "checkout_id IS NOT NULL AS checked_out"
    )
    return number_rows_within_groups(
        lines, "place", ["cart_id"], ["event_id"], keys_from=cart_events
    ).selectExpr(
        "event_id", "cart_id", "int(place) AS place", *detail_cols, "checked_out"
    )


def cart_totals(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``line_count`` and ``total_sum`` for each non-empty cart. ``checked_out_at`` is null for open carts."""
    return (
        cart_lines(cart_events, products)
        .groupBy("cart_id")
        .agg(
            F.expr("min(checked_out_at) AS checked_out_at"),
            F.expr("count(*) AS line_count"),
            F.expr("sum(line_total) AS total_sum"),
        )
    )


def cart_outcomes(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate cart counts and value by first event date and outcome ('sold', 'abandoned' or 'empty')."""
    outcome = "CASE WHEN line_count IS NULL THEN 'empty' WHEN checked_out_at IS NULL THEN 'abandoned' ELSE 'sold' END"
    return (
        cart_events.groupBy("cart_id")
        .agg(F.expr("date(min_by(ts, event_id)) AS cart_day"))
        .join(cart_totals(cart_events, products), "cart_id", "left")
        .groupBy("cart_day", F.expr(f"{outcome} AS outcome"))
        .agg(
            F.expr("count(*) AS carts"),
            F.expr("coalesce(sum(line_count), 0) AS line_count"),
            F.expr("coalesce(sum(total_sum), 0) AS cart_value"),
        )
    )


def default_cashier(staff: DataFrame) -> DataFrame:
    """Return one row with the ``id_cashier`` for new receipts: the lowest staff id, or else ``FALLBACK_CASHIER``."""
    return staff.selectExpr(f"coalesce(min(id), {FALLBACK_CASHIER}L) AS id_cashier")


def judged_presses(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Validate and materialize every event up to and including its cart's checkout.

    Add events get an ``outcome``, the product name and the price to charge. ``checked_out_at`` is the only timestamp
    retained. Adds with ``is_new`` set to false already passed the stock check and are exempt from it.
    """
    validated = validate_adds(_counted_events(cart_events), products, cart_events).drop(
        "stock", "id_category"
    )
    outcome = "if(outcome = 'over_stock' AND NOT is_new, 'accepted', outcome)"
    return stage(
        validated.withColumn("outcome", F.expr(f"if(kind = 'add', {outcome}, NULL)"))
    )


def till_state(
    receipts: DataFrame,
    sale_items: DataFrame,
    staff: DataFrame,
    earlier: Mapping[str, int],
) -> TillState:
    """Return the highest stored receipt and sale ids, and the default cashier.

    If ``earlier`` holds the fields of a previous state, the tables are scanned only from its high-water marks onwards.
    """
    return TillState(
        last_receipt=get_max_key(receipts, "id_check", earlier.get("last_receipt")),
        last_sale=get_max_key(sale_items, "id_sale", earlier.get("last_sale")),
        cashier=default_cashier(staff).first().id_cashier,
    )


def book_carts(
    validated_events: DataFrame, products: DataFrame, state: TillState
) -> Booking:
    """Create a receipt for each non-empty checked-out cart, with one sale row per line, and deduct the stock.

    ``validated_events`` is the output of ``judged_presses``. Receipts are numbered in checkout order, and sale rows by
    receipt, then by event id. A single sort assigns both ids, which avoids joining lines to their receipts.
    """
    sold = validated_events.filter(IS_SOLD).select(*_CART_COLUMNS, *_LINE_COLUMNS)
    numbered, updated_products = run_concurrently(
        validated_events.sparkSession,
        lambda: number_groups_and_rows(
            sold, "checkout_id", ["event_id"], state.last_receipt, state.last_sale
        ),
        lambda: checkpoint(change_stock(products, sold, "-quantity")),
    )
    lines = numbered.selectExpr(
        "*",
        "group_number AS id_check",
        "row_number AS id_sale",
        f"{truncate_to_seconds('checked_out_at')} AS created_at",
        f"{state.cashier}L AS id_cashier",
    )
    stock_after = updated_products.selectExpr("id_product", "stock AS stock_after")
    return Booking(
        receipts=lines.filter("opens_group").withColumn(
            "created_at", F.expr("string(created_at)")
        ),
        sale_items=lines,
        lines=lookup_join(
            lines, stock_after, "id_product", bounded_by=products, row_id="id_sale"
        ),
        products=updated_products,
    )
