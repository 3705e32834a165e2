"""Read-only retail reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import parse_date
from tallyhouse.retail import (
    baskets,
    carts,
    catalog,
    matching,
    receipts,
    revenue,
    stock,
)
from tallyhouse.retail.tables import (
    BOOKED_LINES,
    CART_EVENTS,
    CATEGORIES,
    JOB_TITLES,
    PRODUCTS,
    RECEIPTS,
    REFUSED_DELIVERIES,
    SALE_ITEMS,
    STAFF,
    STOCK_JOURNALS,
)
from tallyhouse.sources.store import Store, read_tables
from tallyhouse.sources.tables import FORM_ENTRIES, Table

_SALES = (SALE_ITEMS, RECEIPTS, PRODUCTS)


def _read_stock_movements(store: Store, *tables: Table) -> list[DataFrame]:
    """Read products with their opening stock, the forms and sale lines that change it, and any extra ``tables``.

    Reverses movements that jobs have already applied and excludes rejected deliveries, so each movement counts once.
    """
    products = store.read(PRODUCTS)
    for journal in filter(store.has_written, STOCK_JOURNALS):
        products = stock.change_stock(
            products, store.read(journal), f"-({STOCK_JOURNALS[journal]})"
        )
    forms = store.unseen(store.read(FORM_ENTRIES), REFUSED_DELIVERIES, "entry_id")
    return [products, forms, *map(store.read, (SALE_ITEMS, *tables))]


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all products with price and stock."""
    return catalog.product_catalog(*read_tables(spark, data_dir, PRODUCTS))


def low_stock(
    spark: SparkSession, data_dir: str, k: int = catalog.LOW_STOCK_SIZE
) -> DataFrame:
    """List the ``k`` products with the lowest stock."""
    return catalog.low_stock(*read_tables(spark, data_dir, PRODUCTS), k)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock value and number of out-of-stock products per category."""
    return catalog.stock_valuation(*read_tables(spark, data_dir, PRODUCTS, CATEGORIES))


def product_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate catalog entries by fuzzy name matching."""
    return matching.match_product_names(*read_tables(spark, data_dir, PRODUCTS))


def matched_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and revenue per cluster of matching product names."""
    return matching.matched_product_revenue(
        *read_tables(spark, data_dir, SALE_ITEMS, PRODUCTS)
    )


def default_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cashier assigned to new receipts: the lowest staff id, or 1 if there are no staff."""
    return carts.default_cashier(Store(spark, data_dir).read(STAFF, missing_ok=True))


def sale_line_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate add-to-cart events and price the accepted ones."""
    return carts.sale_line_validate(
        *read_tables(spark, data_dir, CART_EVENTS, PRODUCTS)
    )


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products rejected at the POS for insufficient stock, with the unfulfilled quantity of each."""
    return carts.unmet_demand(*read_tables(spark, data_dir, CART_EVENTS, PRODUCTS))


def oversold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that would be oversold if the carts were booked, with the shortfall of each."""
    return carts.oversold_lines(*read_tables(spark, data_dir, CART_EVENTS, PRODUCTS))


def cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines remaining in each cart."""
    return carts.cart_contents(*read_tables(spark, data_dir, CART_EVENTS, PRODUCTS))


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and value of sold, abandoned and empty carts."""
    return carts.cart_outcomes(*read_tables(spark, data_dir, CART_EVENTS, PRODUCTS))


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total of each stored receipt."""
    return receipts.receipt_totals(*read_tables(spark, data_dir, *_SALES))


def receipt_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each stored receipt as printable text."""
    return receipts.receipt_text(*read_tables(spark, data_dir, *_SALES))


def receipt_pages(
    spark: SparkSession, data_dir: str, lines_per_page: int = receipts.LINES_PER_PAGE
) -> DataFrame:
    """Render each receipt's line items as numbered pages."""
    return receipts.receipt_pages(
        *read_tables(spark, data_dir, *_SALES), lines_per_page
    )


def reprint_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the receipts in a checkout job's output directory exactly as they were issued."""
    return receipts.issued_receipts(*read_tables(spark, data_dir, BOOKED_LINES))


def reprint_receipt_pages(
    spark: SparkSession, data_dir: str, lines_per_page: int = receipts.LINES_PER_PAGE
) -> DataFrame:
    """Render the receipt line items in a checkout job's output directory as numbered pages, at the prices charged."""
    return receipts.issued_receipt_pages(
        *read_tables(spark, data_dir, BOOKED_LINES), lines_per_page
    )


def receipt_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the receipts sequentially in chronological order."""
    return receipts.receipt_register(*read_tables(spark, data_dir, RECEIPTS))


def receipt_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's 50th, 90th and 99th percentile of receipt totals."""
    return receipts.receipt_quantiles(*read_tables(spark, data_dir, *_SALES))


def daily_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily receipt counts and revenue, including days with no sales."""
    return revenue.daily_total_revenue(*read_tables(spark, data_dir, *_SALES))


def cashier_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cashier's receipt count, days worked and revenue by month."""
    return revenue.cashier_monthly_sales(
        *read_tables(spark, data_dir, *_SALES, STAFF, JOB_TITLES)
    )


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by category and month, with category subtotals and a grand total."""
    return revenue.category_revenue_rollup(
        *read_tables(spark, data_dir, *_SALES, CATEGORIES)
    )


def category_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receipt and product counts per category, by month and overall."""
    return revenue.category_reach(*read_tables(spark, data_dir, *_SALES))


def product_abc_classes(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products as A, B or C by revenue share."""
    return revenue.product_abc_classes(
        *read_tables(spark, data_dir, SALE_ITEMS, PRODUCTS), a_percent, b_percent
    )


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's deliveries, sales and closing stock by day."""
    return stock.stock_ledger(*_read_stock_movements(Store(spark, data_dir), RECEIPTS))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges during which each product was out of stock."""
    return stock.stockout_spells(
        *_read_stock_movements(Store(spark, data_dir), RECEIPTS)
    )


def reorder_list(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    recent_days: int = 28,
    cover_days: int = 7,
) -> DataFrame:
    """List the products at risk of a stockout, based on recent sales up to ``day`` (default: today)."""
    return stock.reorder_list(
        *_read_stock_movements(Store(spark, data_dir), RECEIPTS),
        parse_date(day),
        recent_days,
        cover_days,
    )


def stock_ageing(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Break down stock on hand by source delivery, with its value and its age as of ``day`` (default: today)."""
    return stock.stock_ageing(
        *_read_stock_movements(Store(spark, data_dir)), parse_date(day)
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur on receipts, with their lift."""
    return baskets.basket_pairs(*read_tables(spark, data_dir, SALE_ITEMS), min_baskets)


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10, one_in: int = 1000
) -> DataFrame:
    """Find all frequent itemsets of products bought on the same receipt."""
    return baskets.frequent_baskets(
        *read_tables(spark, data_dir, SALE_ITEMS), min_baskets, one_in
    )
