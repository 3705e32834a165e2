"""Retail streaming jobs. Each returns a snapshot of its output table when the stream terminates."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, near_keys
from tallyhouse.plans.staging import stage
from tallyhouse.retail import carts, stock
from tallyhouse.retail.sales import dated_receipts, receipt_sums
from tallyhouse.retail.tables import (
    AMOUNT,
    CART_EVENTS,
    PRODUCTS,
    QUANTITY_SUM,
    RECEIPTS,
    REFUSED_DELIVERIES,
    RETAIL_WORKBOOK,
    SALE_ITEMS,
    STOCK_JOURNALS,
)
from tallyhouse.sources.loading import validate_sheets
from tallyhouse.sources.store import Changes, Store
from tallyhouse.sources.tables import FORM_ENTRIES, WORKBOOKS, Table
from tallyhouse.sources.workbooks import QUARANTINE
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    StreamRunner,
    add_to_totals,
    read_existing_rows,
)

INGESTED_SALE_ITEMS = Table(
    "ingested_sale_items", f"{SALE_ITEMS.schema}, source_file bigint, source_row int"
)
LINE_EVENTS = Table("line_events", f"{CART_EVENTS.schema}, line_key bigint")
CART_STATES = Table(
    "cart_states",
    f"cart_id bigint, checkout_id bigint, checked_out_at timestamp_ntz, line_count bigint, total_sum {AMOUNT}",
)
SOLD_CARTS = Table(
    "sold_carts",
    f"cart_id bigint, checked_out_at timestamp_ntz, line_count bigint, total_sum {AMOUNT}",
)
STOCK_BALANCES = Table(
    "stock_balances", f"id_product bigint, movements bigint, stock {QUANTITY_SUM}"
)
SEEN_DELIVERIES = Table("seen_deliveries", "entry_id bigint")
REFUSED_STREAM_DELIVERIES = replace(
    REFUSED_DELIVERIES, name="refused_stream_deliveries"
)
RECEIPT_STATES = Table(
    "receipt_states",
    f"id_check bigint, sale_day date, line_count bigint, revenue {AMOUNT}",
)
LIVE_DAILY_REVENUE = Table(
    "live_daily_revenue", f"sale_day date, line_count bigint, revenue {AMOUNT}"
)


def workbook_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new sale items from retail workbooks as they arrive, and quarantine invalid workbooks.

    Deduplication keeps the first valid row per key, ordered by file id and row number, so a late-arriving file with a
    lower id can still replace an ingested row.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner(store, every, files_per_batch)
    workbooks = runner.read(WORKBOOKS).filter(F.col("kind") == RETAIL_WORKBOOK.kind)
    runner.run("workbook_ingest", workbooks, partial(_ingest_workbooks, store))
    return store.read(INGESTED_SALE_ITEMS, missing_ok=True).drop("source_row")


def _ingest_workbooks(store: Store, workbooks: DataFrame) -> dict[str, Changes]:
    rows, invalid_workbooks = validate_sheets(workbooks, RETAIL_WORKBOOK, [SALE_ITEMS])
    sale_items = RETAIL_WORKBOOK.sheet_of(SALE_ITEMS).typed(
        rows.filter("fault IS NULL"), "file_id AS source_file", "row_no AS source_row"
    )
    deduplicated = (
        sale_items.union(
            read_existing_rows(store, INGESTED_SALE_ITEMS, sale_items, "id_sale")
        )
        .groupBy("id_sale")
        .agg(
            F.expr(
                "min(struct(source_file, source_row, id_check, id_product, quantity)) AS line"
            )
        )
        .join(
            read_existing_rows(store, SALE_ITEMS, sale_items, "id_sale"),
            "id_sale",
            "left_anti",
        )
        .select("id_sale", "line.*")
    )
    return {
        "upsert": {INGESTED_SALE_ITEMS: deduplicated},
        "append": {QUARANTINE: store.unseen(invalid_workbooks, QUARANTINE, "file_id")},
    }


def checkout_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the total of each non-empty, checked-out cart. A late event can update or retract its cart."""
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner(store, every, files_per_batch)
    runner.run(
        "checkout", runner.read(CART_EVENTS), partial(_update_cart_totals, store)
    )
    return store.read(SOLD_CARTS, missing_ok=True)


def _update_cart_totals(store: Store, batch: DataFrame) -> dict[str, Changes]:
    """Update each cart's total by the difference between the new and previous values of its affected lines."""
    new_events = stage(
        batch.selectExpr("*", "coalesce(line_no, event_id) AS line_key"), store.spark
    )
    events, partial_totals = new_events, []

    def compute_signed_totals(cart_events: DataFrame, sign: str) -> DataFrame:
        totals = carts.cart_totals(
            cart_events, near_keys(store.read(PRODUCTS), cart_events, "id_product")
        )
        return totals.selectExpr(
            "cart_id",
            f"{sign}line_count AS line_count",
            f"{sign}total_sum AS total_sum",
        )

    if store.has_written(CART_STATES):
        states = read_existing_rows(store, CART_STATES, new_events, "cart_id")
        prior_events = stage(_read_prior_cart_events(store, new_events, states))
        events = new_events.unionByName(prior_events)
        partial_totals = [
            states.select("cart_id", "line_count", "total_sum"),
            compute_signed_totals(prior_events, "-"),
        ]
    totals = (
        reduce(DataFrame.union, partial_totals, compute_signed_totals(events, "+"))
        .groupBy("cart_id")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("sum(total_sum) AS total_sum"),
        )
    )
    updated = stage(carts.first_checkouts(events).join(totals, "cart_id", "full"))
    checked_out = updated.filter("checkout_id IS NOT NULL").selectExpr(
        "*", "coalesce(line_count, 0) = 0 AS withdrawn"
    )
    return {
        "upsert": {CART_STATES: updated, SOLD_CARTS: checked_out},
        "append": {LINE_EVENTS: new_events.filter("kind != 'checkout'")},
    }


def _read_prior_cart_events(
    store: Store, new_events: DataFrame, states: DataFrame
) -> DataFrame:
    """Return the stored checkouts of the batch's carts and the stored events of its affected lines.

    A line is affected if the batch references it, or if one of its events comes after a newly received checkout.
    """
    line_cols = ["cart_id", "line_key"]
    history = near_keys(store.read(LINE_EVENTS), new_events, "cart_id")
    affected = new_events.filter("kind != 'checkout'").select(line_cols)
    checkouts = carts.first_checkouts(new_events)
    if (min_id := checkouts.selectExpr("min(checkout_id)").first()[0]) is not None:
        later_events = lookup_join(
            history.filter(f"event_id > {min_id}L"),
            checkouts,
            "cart_id",
            row_id="event_id",
        )
        affected = affected.union(
            later_events.filter("event_id > checkout_id").select(line_cols)
        )
    affected = stage(affected.distinct())
    prior_checkouts = states.filter("checkout_id IS NOT NULL").selectExpr(
        "cart_id",
        "checkout_id AS event_id",
        "'checkout' AS kind",
        "checked_out_at AS ts",
    )
    events = lookup_join(
        near_keys(history, affected, "line_key"),
        affected,
        line_cols,
        "left_semi",
        row_id="event_id",
    )
    return events.unionByName(prior_checkouts, allowMissingColumns=True)


def stock_balance_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each product's stock balance from sale items and delivery forms, and record rejected deliveries.

    All delivery ids are persisted, so duplicates are dropped no matter how late they arrive.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner(store, every, files_per_batch)
    runner.refuse_changes_to(SALE_ITEMS, *STOCK_JOURNALS)
    initial_stock = store.unseen(
        store.read(PRODUCTS), STOCK_BALANCES, "id_product"
    ).selectExpr("*", "0 AS movements")
    store.commit(upsert={STOCK_BALANCES: initial_stock})
    forms = runner.read(FORM_ENTRIES).filter("kind = 'delivery'")
    movements = forms.unionByName(
        runner.read(SALE_ITEMS).select("id_product", "quantity"),
        allowMissingColumns=True,
    )
    runner.run("stock_balances", movements, partial(_update_stock_balances, store))
    return store.read(STOCK_BALANCES)


def _update_stock_balances(store: Store, batch: DataFrame) -> dict[str, Changes]:
    products = store.read(PRODUCTS)
    deliveries = stage(stock.parse_deliveries(batch), store.spark)
    validated = stock.judge_deliveries(
        deliveries, near_keys(products, deliveries, "id_product")
    )
    unseen = validated.join(
        read_existing_rows(store, SEEN_DELIVERIES, deliveries, "entry_id"),
        "entry_id",
        "left_anti",
    )
    delivered = unseen.filter("reason IS NULL").selectExpr(
        "id_product", "1 AS movements", "quantity AS stock"
    )
    sold = batch.filter("entry_id IS NULL").selectExpr("id_product", "1", "-quantity")
    balances = stage(add_to_totals(store, STOCK_BALANCES, delivered.union(sold)))
    balances = balances.join(
        near_keys(products, balances, "id_product"), "id_product", "left_semi"
    )
    return {
        "upsert": {STOCK_BALANCES: balances},
        "append": {
            SEEN_DELIVERIES: unseen,
            REFUSED_STREAM_DELIVERIES: unseen.filter("reason IS NOT NULL"),
        },
    }


def daily_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily line counts and revenue from receipts and sale items that arrive separately, in any order.

    A stream-stream join would have to keep every sale item in state indefinitely. Instead, this keeps one state row per
    receipt: the totals of its pending items until the receipt arrives, and its sale date afterwards.
    """
    store = Store(spark, data_dir, out_dir)
    runner = StreamRunner(store, every, files_per_batch)
    dates = dated_receipts(runner.read(RECEIPTS)).select("id_check", "sale_day")
    events = runner.read(SALE_ITEMS).unionByName(dates, allowMissingColumns=True)
    runner.run("daily_revenue", events, partial(_update_daily_revenue, store))
    return store.read(LIVE_DAILY_REVENUE, missing_ok=True)


def _update_daily_revenue(store: Store, batch: DataFrame) -> dict[str, Changes]:
    dates = batch.filter("sale_day IS NOT NULL").selectExpr(
        "id_check", "sale_day", "0 AS line_count", "0 AS revenue"
    )
    totals = receipt_sums(batch.filter("sale_day IS NULL"), store.read(PRODUCTS))
    updates = dates.union(
        totals.selectExpr("id_check", "NULL", "line_count", "total_sum")
    )
    receipts = stage(_aggregate_by_receipt(updates), store.spark)
    if store.has_written(RECEIPT_STATES):
        receipts = _aggregate_by_receipt(
            receipts.union(
                read_existing_rows(store, RECEIPT_STATES, receipts, "id_check")
            )
        )
    deltas = receipts.filter("sale_day IS NOT NULL AND line_count > 0").drop("id_check")
    pending_cols = {
        name: F.expr(f"if(sale_day IS NULL, {name}, 0)")
        for name in ("line_count", "revenue")
    }
    return {
        "upsert": {
            RECEIPT_STATES: receipts.withColumns(pending_cols),
            LIVE_DAILY_REVENUE: add_to_totals(store, LIVE_DAILY_REVENUE, deltas),
        }
    }


def _aggregate_by_receipt(df: DataFrame) -> DataFrame:
    return df.groupBy("id_check").agg(
        F.expr("max(sale_day) AS sale_day"),
        F.expr("sum(line_count) AS line_count"),
        F.expr("sum(revenue) AS revenue"),
    )
