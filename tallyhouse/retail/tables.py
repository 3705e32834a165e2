"""Definitions of the retail source tables, input workbook layout and job output tables."""

from tallyhouse.sources.arrivals import FILE_COLUMNS
from tallyhouse.sources.loading import Layout, TableSheet
from tallyhouse.sources.tables import Table, lookup_table

PRICE = "decimal(12,2)"
QUANTITY = "decimal(15,3)"
QUANTITY_SUM = "decimal(38,3)"
AMOUNT = "decimal(38,5)"

CATEGORIES = lookup_table("categories")
JOB_TITLES = lookup_table("jobs_titles")
STAFF = Table(
    "employees",
    "id bigint, title string, surname string, id_job_title bigint",
    in_lookups=True,
)
PRODUCTS = Table(
    "products",
    f"id_product bigint, name_product string, price {PRICE}, id_category bigint, stock {QUANTITY}",
)
# The products table as written after stock updates. ``stock`` is widened because sums can overflow QUANTITY.
MOVED_PRODUCTS = Table(PRODUCTS.name, PRODUCTS.schema.replace(QUANTITY, QUANTITY_SUM))
RECEIPTS = Table("receipts", "id_check bigint, created_at string, id_cashier bigint")
SALE_ITEMS = Table(
    "sale_items",
    f"id_sale bigint, id_check bigint, id_product bigint, quantity {QUANTITY}",
)
CART_EVENTS = Table(
    "cart_events",
    """event_id bigint, cart_id bigint, kind string, line_no int, id_product bigint, typed_quantity string,
    ts timestamp_ntz""",
)

RETAIL_WORKBOOK = Layout(
    "retail",
    (
        TableSheet(CATEGORIES),
        TableSheet(JOB_TITLES),
        TableSheet(STAFF),
        TableSheet(PRODUCTS),
        TableSheet(RECEIPTS),
        TableSheet(SALE_ITEMS, generate_keys=False),
    ),
    strict=True,
)

# Journal tables record the outcome of each input row and make reruns idempotent.
READ_EVENT_FILES = Table("read_cart_event_files", FILE_COLUMNS)
UNSOLD_PRESSES = Table("unsold_presses", CART_EVENTS.schema)
LATE_EVENTS = Table(
    "late_cart_events", f"{CART_EVENTS.schema}, id_check bigint, reason string"
)
BOOKED_LINES = Table(
    "booked_lines",
    f"""id_sale bigint, id_check bigint, cart_id bigint, created_at timestamp_ntz, id_cashier bigint,
    id_product bigint, quantity {QUANTITY}, stock_after {QUANTITY_SUM}, event_id bigint, checkout_id bigint,
    name_product string, price {PRICE}""",
)
REFUSED_ADDS = Table(
    "refused_adds",
    "event_id bigint, cart_id bigint, id_product bigint, typed_quantity string, reason string",
)
PRODUCT_ENTRIES = Table(
    "product_entries",
    f"""entry_id bigint, outcome string, id_product bigint, name_product string, price {PRICE}, id_category bigint,
    stock {QUANTITY}""",
)
DELIVERIES = Table(
    "deliveries", f"entry_id bigint, id_product bigint, quantity {QUANTITY}"
)
REFUSED_DELIVERIES = Table(
    "refused_deliveries",
    "entry_id bigint, typed_product string, typed_quantity string, reason string",
)
DEDUCTED_FILES = Table("deducted_files", FILE_COLUMNS)
DEDUCTED_SALES = Table("deducted_sales", "id_sale bigint")
DEDUCTIONS = Table("deductions", f"id_product bigint, sold {QUANTITY_SUM}")
REPAIRED_RECEIPTS = Table(
    "repaired_receipts", "id_check bigint, created_at string, repaired_day date"
)
# Maps each journal that affects ``products.stock`` to the SQL expression for its per-row stock delta.
STOCK_JOURNALS = {
    DELIVERIES: "quantity",
    DEDUCTIONS: "-sold",
    BOOKED_LINES: "-quantity",
}

# Published reports.
UNDATED_RECEIPTS = Table("undated_receipts", RECEIPTS.schema)
LOW_STOCK = Table(
    "low_stock",
    f"place int, id_product bigint, name_product string, stock {QUANTITY_SUM}",
)
DAILY_TOTALS = Table(
    "daily_totals",
    f"sale_day date, receipt_count bigint, line_count bigint, revenue {AMOUNT}",
)
DAILY_REPORTS = Table(
    "daily_reports",
    f"sale_day date, line_kind string, name_product string, total_qty {QUANTITY_SUM}, total_sum {AMOUNT}",
    key_size=3,
    partition_by="sale_day",
)
DAILY_PRODUCT_REVENUE = Table(
    "daily_product_revenue",
    f"sale_day date, name_product string, total_qty {QUANTITY_SUM}, total_sum {AMOUNT}, revenue_rank bigint",
    key_size=2,
    partition_by="sale_day",
)
