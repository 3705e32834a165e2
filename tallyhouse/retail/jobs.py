"""The shop's jobs. Each publishes to ``out_dir`` and is safe to run again.

A job that changes tables commits, together with the changes, a journal of the input that it has dealt with. A rerun,
after a stop or on grown input, applies only what the journal lacks. What was issued is final: forms and till events
that arrive too late to take their turn are listed in ``late_forms`` and ``late_cart_events``.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import parse_date
from tallyhouse.operators.joins import near_keys
from tallyhouse.plans.staging import checkpoint, stage
from tallyhouse.retail import carts, catalog, forecast, receipts, revenue, stock
from tallyhouse.retail.booking import book_new_events, open_lines
from tallyhouse.retail.replay import replay_till
from tallyhouse.retail.sales import sold_quantities
from tallyhouse.retail.tables import (
    BOOKED_LINES,
    CART_EVENTS,
    DAILY_PRODUCT_REVENUE,
    DAILY_REPORTS,
    DAILY_TOTALS,
    DEDUCTED_FILES,
    DEDUCTED_SALES,
    DEDUCTIONS,
    DELIVERIES,
    LOW_STOCK,
    MOVED_PRODUCTS,
    PRODUCT_ENTRIES,
    PRODUCTS,
    QUANTITY_SUM,
    RECEIPTS,
    REFUSED_ADDS,
    REFUSED_DELIVERIES,
    REPAIRED_RECEIPTS,
    RETAIL_WORKBOOK,
    SALE_ITEMS,
    UNDATED_RECEIPTS,
)
from tallyhouse.sources import loading
from tallyhouse.sources.arrivals import read_new_files, late_forms
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import FORM_ENTRIES
from tallyhouse.sources.workbooks import read_uploads

log = logging.getLogger(__name__)

QUARANTINED_SALE_LINES = replace(loading.SKIPPED_ROWS, name="quarantined_sale_lines")
ARCHIVED_RECEIPTS = replace(RECEIPTS, name="archived_receipts")

_FORM_JOURNALS = (PRODUCT_ENTRIES, DELIVERIES, REFUSED_DELIVERIES)


def retail_workbook_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge uploaded shop workbooks into the shop's six tables.

    Stored rows are never changed. Skipped rows and unusable workbooks are kept with their reasons. Returns, per table,
    how many rows it had and how many were inserted, given a key or skipped.
    """
    store = Store(spark, data_dir, out_dir)
    loading.load_workbooks(store, RETAIL_WORKBOOK)
    return loading.load_summary(store, RETAIL_WORKBOOK)


def insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge only the product sheets of uploaded shop workbooks into the catalog.

    Returns the catalog afterwards, with each row's ``origin``: 'stored', 'loaded', or 'generated' if it had no key.
    """
    store = Store(spark, data_dir, out_dir)
    loading.load_workbooks(store, RETAIL_WORKBOOK, [PRODUCTS])
    return loading.with_origin(store, PRODUCTS).drop("source_file")


def load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the uploaded sale lines that a load would skip, with their cells and the reason. Loads nothing."""
    store = Store(spark, data_dir, out_dir)
    scan = loading.validate_sheets(
        read_uploads(store, RETAIL_WORKBOOK.kind), RETAIL_WORKBOOK, [SALE_ITEMS]
    )
    decided = loading.classify_rows(
        scan.rows, loading.read_stored_keys(store, [SALE_ITEMS])
    )
    store.commit(replace={QUARANTINED_SALE_LINES: loading.skipped_rows(decided)})
    return store.read(QUARANTINED_SALE_LINES).selectExpr(
        "file_id", "row_no", "row_key AS id_sale", "reason"
    )


def receipt_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the receipts that are not archived yet to ``archived_receipts``, creating it on the first run.

    An archived receipt stays as it was, even if the input later changes or drops it. Returns the archive.
    """
    store = Store(spark, data_dir, out_dir)
    new = store.unseen(store.read(RECEIPTS), ARCHIVED_RECEIPTS, "id_check")
    store.commit(append={ARCHIVED_RECEIPTS: new})
    return store.read(ARCHIVED_RECEIPTS)


def product_add(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the valid 'new_product' forms to the catalog. Returns every such form with its outcome and new id."""
    store = Store(spark, data_dir, out_dir)
    forms = store.unseen(store.read(FORM_ENTRIES), PRODUCT_ENTRIES, "entry_id")
    entries = catalog.new_products(forms, store.read(PRODUCTS, missing_ok=True))
    late = late_forms(store, entries, *_FORM_JOURNALS)
    store.commit(
        append={
            PRODUCTS: entries.filter("outcome = 'added'"),
            PRODUCT_ENTRIES: entries,
            **late,
        }
    )
    return store.read(PRODUCT_ENTRIES)


def stock_refill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the valid 'delivery' forms to the stock, and keep the refused ones with their reasons.

    Returns every product with the deliveries applied to it so far and its stock.
    """
    store = Store(spark, data_dir, out_dir)
    products = store.read(PRODUCTS)
    accepted, refused = _pending_deliveries(store, products)
    store.commit(
        replace={MOVED_PRODUCTS: stock.change_stock(products, accepted, "quantity")},
        append={DELIVERIES: accepted, REFUSED_DELIVERIES: refused},
    )
    applied = (
        store.read(DELIVERIES)
        .groupBy("id_product")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr(f"cast(sum(quantity) AS {QUANTITY_SUM}) AS delivered"),
        )
    )
    return _join_stock_with_totals(store, applied)


def stock_deduct(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Subtract the stored sale lines from the stock, each once; those that a checkout booked are already subtracted.

    Only files that no earlier run has finished are read, and of the journals only the ids near theirs. Returns every
    product with the quantity deducted by this job so far and its stock.
    """
    store = Store(spark, data_dir, out_dir)
    arrived, files = read_new_files(store, SALE_ITEMS, DEDUCTED_FILES)
    lines = arrived
    for journal in filter(store.has_written, (DEDUCTED_SALES, BOOKED_LINES)):
        lines = lines.join(
            near_keys(store.read(journal), arrived, "id_sale"), "id_sale", "left_anti"
        )
    sold = checkpoint(sold_quantities(lines))
    store.commit(
        replace={
            MOVED_PRODUCTS: stock.change_stock(store.read(PRODUCTS), sold, "-sold")
        },
        append={DEDUCTED_FILES: files, DEDUCTED_SALES: lines, DEDUCTIONS: sold},
    )
    return _join_stock_with_totals(
        store,
        store.read(DEDUCTIONS).groupBy("id_product").agg(F.expr("sum(sold) AS sold")),
    )


def warehouse_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply new products and deliveries in order of submission, and refresh the low-stock list.

    A delivery can name a product that an earlier form added, but not one that a later form adds. A product form
    that arrives after later ones were applied gets the next free id, and deliveries go by the ids as they were issued.
    Returns the catalog afterwards, with each product's place on the low-stock list.
    """
    store = Store(spark, data_dir, out_dir)
    _apply_warehouse_forms(store)
    places = store.read(LOW_STOCK).selectExpr("id_product", "place AS low_stock_rank")
    return store.read(PRODUCTS).join(places, "id_product", "left")


def checkout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Book checked-out carts: append their receipts and sale rows and reduce the stock, all in one commit.

    Refused adds are kept with their reasons. Carts that are open or still empty wait for a later run, and keep their
    lines even if the stock falls meanwhile. A receipt is never changed, so an event that arrives after its cart was
    booked, but was pressed before the checkout, goes to ``late_cart_events`` for someone to settle. A rerun opens only
    the event files that are new. Returns the lines booked so far.
    """
    store = Store(spark, data_dir, out_dir)
    book_new_events(store)
    return store.read(BOOKED_LINES).drop(
        "event_id", "checkout_id", "name_product", "price"
    )


def checkout_refusals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Book checked-out carts as ``checkout`` does, and return every add refused so far, in open carts too, and why."""
    store = Store(spark, data_dir, out_dir)
    book_new_events(store)
    return store.read(REFUSED_ADDS)


def promised_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Book checked-out carts as ``checkout`` does, and return per product what the carts that are still open hold.

    Those lines will be sold if their carts are checked out, so a negative ``free_stock`` calls for a delivery now.
    """
    store = Store(spark, data_dir, out_dir)
    book_new_events(store)
    return carts.promised_stock(open_lines(store), store.read(PRODUCTS))


def charged_receipts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Book checked-out carts as ``checkout`` does, and return every receipt issued so far, with its total and text.

    Names and prices are stored with the booking, so a receipt stays as it was issued whatever happens to the catalog.
    """
    store = Store(spark, data_dir, out_dir)
    book_new_events(store)
    return receipts.issued_receipts(store.read(BOOKED_LINES))


def receipt_date_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Date the receipts whose malformed time still spells a day, so that daily reports on ``out_dir`` include them.

    ``repaired_receipts`` keeps their original text, and ``undated_receipts`` lists the others for review. Returns both
    kinds with the lines and revenue that they hold.
    """
    store = Store(spark, data_dir, out_dir)
    current = store.read(RECEIPTS)
    if store.has_written(REPAIRED_RECEIPTS):
        # The repaired table has taken the place of the input files, so it lacks what was added to them since.
        received = Store(spark, store.input_dir).read(RECEIPTS, missing_ok=True)
        current = current.unionByName(store.unseen(received, RECEIPTS, "id_check"))
    judged = receipts.with_repaired_days(current)
    malformed = stage(judged.filter("malformed"))
    store.commit(
        replace={
            RECEIPTS: judged.withColumn(
                "created_at", F.expr("coalesce(string(repaired_day), created_at)")
            ),
            UNDATED_RECEIPTS: malformed.filter("repaired_day IS NULL"),
        },
        append={REPAIRED_RECEIPTS: malformed.filter("repaired_day IS NOT NULL")},
    )
    undated = store.read(UNDATED_RECEIPTS).selectExpr("id_check", "created_at", "NULL")
    return receipts.with_revenue(
        store.read(REPAIRED_RECEIPTS).union(undated),
        *map(store.read, (SALE_ITEMS, PRODUCTS)),
    )


def checkout_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the till event by event, and publish each add's outcome and each product's final stock. Books nothing."""
    store = Store(spark, data_dir, out_dir)
    products = store.read(PRODUCTS)
    adds = checkpoint(replay_till(store.read(CART_EVENTS), products))
    final = stock.change_stock(
        products.select("id_product", "stock"),
        adds.filter("outcome = 'sold'"),
        "-quantity",
    )
    store.publish(replayed_adds=adds, replayed_stock=final)
    return store.read("replayed_adds")


def daily_revenue_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish the sales report of one day, by default today, leaving the reports of other days as they are.

    Returns it: the product names by falling revenue, then the day's total.
    """
    store = Store(spark, data_dir, out_dir)
    report_day = parse_date(day)
    store.commit(
        replace={
            DAILY_REPORTS: revenue.day_report(*_read_sales_tables(store), report_day)
        },
        partition=str(report_day),
    )
    report = store.read_partition(DAILY_REPORTS, str(report_day)).drop("sale_day")
    return report.orderBy(
        F.expr("line_kind = 'total'"), F.desc("total_sum"), "name_product"
    )


def daily_product_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish quantity, revenue and rank per day and product name, one folder per day.

    Without ``day`` the whole history is rebuilt; with it, only that day is replaced. Returns the published table.
    """
    store = Store(spark, data_dir, out_dir)
    only_day = parse_date(day) if day else None
    ranked = revenue.daily_product_revenue(*_read_sales_tables(store), only_day)
    store.commit(
        replace={DAILY_PRODUCT_REVENUE: ranked},
        partition=str(only_day) if only_day else None,
    )
    return store.read(DAILY_PRODUCT_REVENUE)


def sale_to_daily_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the whole shop: load workbooks, apply warehouse forms, book carts, then publish the closing reports.

    Each stage is one commit, and a stage that finds its input already dealt with does nothing. Returns the daily
    totals.
    """
    store = Store(spark, data_dir, out_dir)
    loading.load_workbooks(store, RETAIL_WORKBOOK)
    if store.has(FORM_ENTRIES) and not _pending_forms(store).isEmpty():
        _apply_warehouse_forms(store)
    if store.has(CART_EVENTS):
        book_new_events(store)
    store.commit(
        replace={
            DAILY_TOTALS: revenue.trading_day_totals(*_read_sales_tables(store)),
            LOW_STOCK: catalog.low_stock(store.read(PRODUCTS)),
        }
    )
    return store.read(DAILY_TOTALS)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str | None = None,
    horizon: int = 28,
) -> DataFrame:
    """Publish each product's expected demand from a cutoff day on, by default today.

    With a cutoff in the past, the table ``forecast_errors`` shows how the model fared against a flat rate.
    """
    store = Store(spark, data_dir, out_dir)
    forecasts, errors = forecast.forecast_demand(
        *_read_sales_tables(store), parse_date(cutoff), horizon
    )
    store.publish(forecasts=forecasts, forecast_errors=errors)
    log.info("Demand forecast: %s", store.read("forecast_errors").first())
    return store.read("forecasts")


def _read_sales_tables(store: Store) -> list[DataFrame]:
    return [store.read(table) for table in (SALE_ITEMS, RECEIPTS, PRODUCTS)]


def _join_stock_with_totals(store: Store, totals: DataFrame) -> DataFrame:
    """Every product's id, its ``totals`` or zeros, and its stock."""
    figures = [
        f"coalesce({name}, 0) AS {name}"
        for name in totals.columns
        if name != "id_product"
    ]
    return (
        store.read(PRODUCTS)
        .join(totals, "id_product", "left")
        .selectExpr("id_product", *figures, "stock")
    )


def _pending_forms(store: Store) -> DataFrame:
    """The product and delivery forms that no job has accepted or refused yet."""
    forms = store.read(FORM_ENTRIES).filter("kind IN ('new_product', 'delivery')")
    for journal in _FORM_JOURNALS:
        forms = store.unseen(forms, journal, "entry_id")
    return forms


def _pending_deliveries(
    store: Store, products: DataFrame, added: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The pending deliveries that are accepted, and those that are refused."""
    judged = checkpoint(
        stock.judge_deliveries(
            stock.parse_deliveries(_pending_forms(store)), products, added
        )
    )
    return judged.filter("reason IS NULL"), judged.filter("reason IS NOT NULL")


def _split_products_by_origin(
    store: Store, products: DataFrame, added: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The products that no form added, and those that forms of this run or of earlier ones did."""
    if not store.has_written(PRODUCT_ENTRIES):
        return products, added
    earlier = store.read(PRODUCT_ENTRIES).filter("outcome = 'added'")
    return products.join(earlier, "id_product", "left_anti"), added.unionByName(earlier)


def _apply_warehouse_forms(store: Store) -> None:
    products = store.read(PRODUCTS, missing_ok=True)
    entries = catalog.new_products(_pending_forms(store), products)
    added = entries.filter("outcome = 'added'")
    accepted, refused = _pending_deliveries(
        store, *_split_products_by_origin(store, products, added)
    )
    updated = stock.change_stock(
        products.unionByName(added.selectExpr(*PRODUCTS.columns)), accepted, "quantity"
    )
    late = late_forms(store, _pending_forms(store), *_FORM_JOURNALS)
    store.commit(
        replace={MOVED_PRODUCTS: updated, LOW_STOCK: catalog.low_stock(updated)},
        append={
            PRODUCT_ENTRIES: entries,
            DELIVERIES: accepted,
            REFUSED_DELIVERIES: refused,
            **late,
        },
    )
