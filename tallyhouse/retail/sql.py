"""DuckDB reference queries for the retail outputs. Tests compare the Spark results against these queries."""


def _parse_decimal(expr: str, decimal_type: str = "DECIMAL(15,3)") -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
                     THEN try_cast(trim({expr}) AS {decimal_type}) END"""


def _parse_integer(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, ' *[-+]?\d+ *') THEN try_cast(trim({expr}) AS BIGINT) END"


def _lookup_title(list_name: str, key: str) -> str:
    return f"(SELECT title FROM lookups WHERE list_name = '{list_name}' AND id = {key})"


_AMOUNT = "(quantity::DECIMAL(26,3) * price)::DECIMAL(38,5)"

_SALES = rf"""
dated AS (
    SELECT *, try_cast(left(created_at, 10) AS DATE) AS sale_day, date_trunc('month', sale_day)::DATE AS sale_month
    FROM receipts
    WHERE regexp_full_match(created_at, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){{1,2}})?')
      AND year(sale_day) > 0
), sales AS (
    SELECT *, {_AMOUNT} AS amount FROM sale_items JOIN dated USING (id_check) JOIN products USING (id_product)
)"""

_DELIVERIES = f"""
deliveries AS (
    SELECT DISTINCT entry_id, entered_at::DATE AS delivery_day,
           {_parse_integer("typed_product")} AS id_product, {_parse_decimal("typed_quantity")} AS quantity
    FROM form_entries WHERE kind = 'delivery' AND quantity IS NOT NULL
)"""

_LEDGER = f"""{_SALES}, {_DELIVERIES},
ledger AS (
    SELECT id_product, ledger_day, sum(incoming) AS delivered, sum(outgoing) AS sold
    FROM (SELECT id_product, delivery_day AS ledger_day, quantity AS incoming, 0 AS outgoing FROM deliveries
          UNION ALL SELECT id_product, sale_day, 0, quantity FROM sales)
    SEMI JOIN products USING (id_product) GROUP BY ALL
)"""

_CARTS = f"""
presses AS (
    SELECT *, min(event_id) FILTER (kind = 'checkout') OVER (PARTITION BY cart_id) AS checkout_id,
           arg_min(ts, event_id) FILTER (kind = 'checkout') OVER (PARTITION BY cart_id) AS checked_out_at,
           {_parse_decimal("typed_quantity")} AS quantity
    FROM (SELECT DISTINCT * FROM cart_events) QUALIFY checkout_id IS NULL OR event_id <= checkout_id
), cart_lines AS (
    SELECT added.*, {_AMOUNT} AS line_total
    FROM presses added JOIN products USING (id_product)
    WHERE kind = 'add' AND quantity > 0 AND quantity <= stock AND NOT EXISTS (
        FROM presses removal WHERE removal.kind = 'remove' AND removal.cart_id = added.cart_id
                               AND removal.line_no = added.line_no AND removal.event_id > added.event_id)
)"""

PRODUCT_CATALOG = "SELECT id_product, name_product, price, stock FROM products"

LOW_STOCK = """
SELECT (row_number() OVER (ORDER BY stock, id_product))::INT AS place, id_product, name_product, stock
FROM products QUALIFY place <= 5"""

STOCK_VALUATION = f"""
SELECT id_category, {_lookup_title("categories", "id_category")} AS category, count(*) AS product_count,
       count(*) FILTER (stock <= 0) AS sold_out,
       coalesce(sum(stock::DECIMAL(26,3) * price) FILTER (stock > 0), 0) AS stock_value
FROM products GROUP BY id_category"""

PRODUCT_ADD = f"""
WITH forms AS (
    SELECT DISTINCT entry_id, name_product, {_parse_decimal("typed_price", "DECIMAL(12,2)")} AS price,
           {_parse_integer("typed_category")} AS id_category, {_parse_decimal("typed_quantity")} AS stock,
           CASE WHEN price IS NULL THEN 'bad_price' WHEN id_category IS NULL THEN 'bad_category'
                WHEN stock IS NULL THEN 'bad_stock' WHEN name_product <> '' THEN 'added'
                ELSE 'empty_name' END AS outcome
    FROM form_entries WHERE kind = 'new_product'
)
SELECT entry_id, outcome,
       CASE WHEN outcome = 'added' THEN (SELECT coalesce(max(id_product), 0) FROM products)
            + row_number() OVER (PARTITION BY outcome ORDER BY entry_id) END AS id_product,
       name_product, price, id_category, stock
FROM forms"""

WAREHOUSE_UPDATE = f"""
WITH {_DELIVERIES}, catalog AS (
    FROM products UNION ALL BY NAME FROM ({PRODUCT_ADD}) WHERE outcome = 'added'
), updated AS (
    SELECT id_product, name_product, price, id_category, stock + (
        SELECT coalesce(sum(quantity), 0) FROM deliveries
        WHERE deliveries.id_product = catalog.id_product AND (deliveries.entry_id > catalog.entry_id) IS NOT FALSE
    ) AS stock
    FROM catalog
)
SELECT *, CASE WHEN row_number() OVER least_first <= 5 THEN (row_number() OVER least_first)::INT END AS low_stock_rank
FROM updated WINDOW least_first AS (ORDER BY stock, id_product)"""

STOCK_REFILL = f"""
WITH {_DELIVERIES}
SELECT id_product, count(quantity) AS deliveries, coalesce(sum(quantity), 0) AS delivered, stock + delivered AS stock
FROM products LEFT JOIN deliveries USING (id_product) GROUP BY id_product, products.stock"""

STOCK_DEDUCT = """
SELECT id_product, coalesce(sum(quantity), 0) AS sold, stock - sold AS stock
FROM products LEFT JOIN sale_items USING (id_product) GROUP BY id_product, products.stock"""

STOCK_BALANCES = f"""
WITH {_DELIVERIES}, moves AS (
    SELECT id_product, quantity FROM deliveries UNION ALL SELECT id_product, -quantity FROM sale_items
)
SELECT id_product, count(quantity) AS movements, stock + coalesce(sum(quantity), 0) AS stock
FROM products LEFT JOIN moves USING (id_product) GROUP BY id_product, products.stock"""

STOCK_LEDGER = f"""
WITH {_LEDGER}
SELECT ledger.*, stock + sum(delivered - sold) OVER (PARTITION BY id_product ORDER BY ledger_day) AS closing_stock
FROM ledger JOIN products USING (id_product)"""

STOCKOUT_SPELLS = f"""
WITH {_LEDGER}, product_days AS (
    SELECT id_product, stock,
           unnest((SELECT generate_series(min(ledger_day), max(ledger_day), INTERVAL 1 DAY) FROM ledger))::DATE
               AS ledger_day
    FROM products
), out_days AS (
    FROM product_days LEFT JOIN ledger USING (id_product, ledger_day)
    QUALIFY stock + sum(coalesce(delivered - sold, 0)) OVER (PARTITION BY id_product ORDER BY ledger_day) <= 0
)
SELECT id_product, min(ledger_day) AS first_day, max(ledger_day) AS last_day, count(*)::INT AS days_out
FROM (SELECT *, ledger_day - (row_number() OVER (PARTITION BY id_product ORDER BY ledger_day))::INT AS spell
      FROM out_days)
GROUP BY id_product, spell"""

MIDYEAR_REORDER_LIST = f"""
WITH {_SALES}, recent AS (
    SELECT id_product, sum(quantity) AS recent_sold FROM sales
    WHERE sale_day BETWEEN DATE '2025-06-03' AND DATE '2025-06-30' GROUP BY ALL
)
SELECT id_product, stock, recent_sold, greatest(28 * stock / recent_sold, 0)::DOUBLE AS days_of_cover
FROM ({STOCK_BALANCES}) JOIN recent USING (id_product) WHERE recent_sold > 0 AND 4 * stock < recent_sold"""

MIDYEAR_STOCK_AGEING = f"""
WITH {_DELIVERIES}, on_hand AS ({STOCK_BALANCES}), delivered AS (
    SELECT id_product, entry_id, delivery_day AS received_day,
           greatest(0, least(quantity, stock + quantity - sum(quantity) OVER newest_first)) AS remaining_qty
    FROM deliveries JOIN on_hand USING (id_product) WHERE quantity > 0
    WINDOW newest_first AS (PARTITION BY id_product ORDER BY entry_id DESC)
), lots AS (
    FROM delivered
    UNION ALL
    SELECT id_product, NULL, NULL, stock - coalesce(sum(remaining_qty), 0)
    FROM on_hand LEFT JOIN delivered USING (id_product) GROUP BY id_product, stock
)
SELECT id_product, entry_id, received_day, (DATE '2025-06-30' - received_day)::INT AS age_days, remaining_qty,
       remaining_qty::DECIMAL(26,3) * price AS stock_value
FROM lots JOIN products USING (id_product) WHERE remaining_qty > 0"""

SALE_LINE_VALIDATE = f"""
SELECT event_id, cart_id, id_product, quantity,
       CASE WHEN stock IS NULL THEN 'unknown_product' WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity'
            WHEN quantity > stock THEN 'over_stock' ELSE 'accepted' END AS outcome,
       if(outcome = 'accepted', name_product, NULL) AS name_product, if(outcome = 'accepted', price, NULL) AS price,
       if(outcome = 'accepted', {_AMOUNT}, NULL) AS line_total
FROM (SELECT DISTINCT *, {_parse_decimal("typed_quantity")} AS quantity FROM cart_events WHERE kind = 'add')
LEFT JOIN products USING (id_product)"""

REFUSED_ADDS = f"""
SELECT event_id, cart_id, id_product, typed_quantity, outcome AS reason
FROM ({SALE_LINE_VALIDATE}) judged JOIN (SELECT DISTINCT event_id, typed_quantity FROM cart_events) USING (event_id)
WHERE outcome <> 'accepted' AND NOT EXISTS (
    FROM cart_events WHERE kind = 'checkout' AND cart_id = judged.cart_id AND event_id < judged.event_id)"""

UNMET_DEMAND = f"""
WITH {_CARTS}, wishes AS (
    SELECT cart_id, id_product, max(quantity) AS asked
    FROM ({SALE_LINE_VALIDATE}) SEMI JOIN ({REFUSED_ADDS}) USING (event_id) WHERE outcome = 'over_stock' GROUP BY ALL
), contents AS (
    SELECT cart_id, id_product, sum(quantity) AS held FROM cart_lines GROUP BY ALL
)
SELECT id_product, name_product, stock, count(*) AS carts, sum(asked - coalesce(held, 0)) AS unmet_qty,
       unmet_qty::DECIMAL(26,3) * price AS unmet_value
FROM wishes LEFT JOIN contents USING (cart_id, id_product) JOIN products USING (id_product)
WHERE asked > coalesce(held, 0) GROUP BY id_product, name_product, stock, price"""

OVERSOLD_LINES = f"""
WITH {_CARTS}, taken AS (
    SELECT *, stock - sum(quantity) OVER (PARTITION BY id_product ORDER BY checkout_id, event_id) AS stock_left
    FROM cart_lines JOIN products USING (id_product) WHERE checkout_id IS NOT NULL
)
SELECT event_id, cart_id, id_product, quantity, stock_left, least(quantity, -stock_left)::DECIMAL(15,3) AS short_qty,
       short_qty::DECIMAL(26,3) * price AS short_value
FROM taken WHERE stock_left < 0"""

PROMISED_STOCK = f"""
WITH {_CARTS}, claims AS (
    SELECT id_product, coalesce(sum(quantity) FILTER (checkout_id IS NOT NULL), 0) AS sold,
           count(DISTINCT cart_id) FILTER (checkout_id IS NULL) AS open_carts,
           sum(quantity) FILTER (checkout_id IS NULL) AS promised_qty
    FROM cart_lines GROUP BY id_product
)
SELECT id_product, name_product, products.stock - sold AS stock, open_carts, promised_qty,
       promised_qty::DECIMAL(26,3) * price AS promised_value, products.stock - sold - promised_qty AS free_stock
FROM claims JOIN products USING (id_product) WHERE open_carts > 0"""

CART_CONTENTS = f"""
WITH {_CARTS}
SELECT event_id, cart_id, (row_number() OVER (PARTITION BY cart_id ORDER BY event_id))::INT AS place,
       id_product, quantity, line_total, checkout_id IS NOT NULL AS checked_out
FROM cart_lines"""

CART_OUTCOMES = f"""
WITH {_CARTS}, carts AS (
    SELECT cart_id, arg_min(ts, event_id)::DATE AS cart_day,
           CASE WHEN cart_id NOT IN (SELECT cart_id FROM cart_lines) THEN 'empty'
                WHEN bool_or(kind = 'checkout') THEN 'sold' ELSE 'abandoned' END AS outcome
    FROM cart_events GROUP BY cart_id
)
SELECT cart_day, outcome, count(DISTINCT cart_id) AS carts, count(line_total) AS line_count,
       coalesce(sum(line_total), 0) AS cart_value
FROM carts LEFT JOIN cart_lines USING (cart_id) GROUP BY ALL"""

SOLD_CARTS = f"""
WITH {_CARTS}
SELECT cart_id, checked_out_at, count(*) AS line_count, sum(line_total) AS total_sum
FROM cart_lines WHERE checkout_id IS NOT NULL GROUP BY ALL"""

DEFAULT_CASHIER = "SELECT coalesce(min(id), 1) AS id_cashier FROM lookups WHERE list_name = 'employees'"

BOOKED_LINES = f"""
WITH {_CARTS}
SELECT (SELECT coalesce(max(id_sale), 0) FROM sale_items)
           + row_number() OVER (ORDER BY checkout_id, event_id) AS id_sale,
       (SELECT coalesce(max(id_check), 0) FROM receipts) + dense_rank() OVER (ORDER BY checkout_id) AS id_check,
       cart_id, date_trunc('second', checked_out_at) AS created_at,
       ({DEFAULT_CASHIER}) AS id_cashier,
       id_product, quantity, stock - sum(quantity) OVER (PARTITION BY id_product) AS stock_after
FROM cart_lines JOIN products USING (id_product) WHERE checkout_id IS NOT NULL"""

ARCHIVED_RECEIPTS = "SELECT id_check, created_at, id_cashier FROM receipts"

RECEIPT_TOTALS = f"""
SELECT id_check, count(*) AS line_count, sum({_AMOUNT}) AS total_sum
FROM sale_items JOIN receipts USING (id_check) JOIN products USING (id_product) GROUP BY ALL"""

_ITEM_LINES = rf"""string_agg(
    name_product || ' — ' || regexp_replace(quantity::VARCHAR, '00?$', '') || ' шт. × ' || price || ' = '
                 || round({_AMOUNT}, 2) || ' руб.', chr(10) ORDER BY id_sale)"""

RECEIPT_TEXT = f"""
SELECT id_check, concat_ws(chr(10), 'Чек №' || id_check, 'Дата: ' || created_at, '', {_ITEM_LINES}, '',
                           'ИТОГО: ' || round(sum({_AMOUNT}), 2) || ' руб.') AS receipt_text
FROM sale_items JOIN receipts USING (id_check) JOIN products USING (id_product) GROUP BY id_check, created_at"""

RECEIPT_PAGES = f"""
SELECT id_check, page, count(*) AS line_count, {_ITEM_LINES} AS page_text, sum({_AMOUNT}) AS page_sum
FROM (SELECT *, (row_number() OVER (PARTITION BY id_check ORDER BY id_sale) + 39) // 40 AS page
      FROM sale_items JOIN receipts USING (id_check) JOIN products USING (id_product))
GROUP BY id_check, page"""

CHARGED_RECEIPTS = f"""
SELECT id_check, cart_id, created_at, id_cashier, count(*) AS line_count, sum({_AMOUNT}) AS total_sum,
       concat_ws(chr(10), 'Чек №' || id_check, 'Дата: ' || created_at, '', {_ITEM_LINES}, '',
                 'ИТОГО: ' || round(total_sum, 2) || ' руб.') AS receipt_text
FROM ({BOOKED_LINES}) JOIN products USING (id_product) GROUP BY id_check, cart_id, created_at, id_cashier"""

MALFORMED_RECEIPTS = rf"""
WITH {_SALES}, spelt AS (
    SELECT *, regexp_extract(trim(created_at, ' '), '^[^ T]*') AS start,
           CASE WHEN regexp_full_match(start, '\d{{4}}(-\d\d?-|/\d\d?/)\d\d?') THEN regexp_split_to_array(start, '[-/]')
                WHEN regexp_full_match(start, '\d\d?\.\d\d?\.\d{{4}}') THEN list_reverse(split(start, '.')) END AS parts
    FROM receipts ANTI JOIN dated USING (id_check)
)
SELECT id_check, created_at,
       CASE WHEN parts[1] <> '0000' THEN try_cast(array_to_string(parts, '-') AS DATE) END AS repaired_day,
       coalesce(line_count, 0) AS line_count, coalesce(total_sum, 0) AS revenue
FROM spelt LEFT JOIN ({RECEIPT_TOTALS}) USING (id_check)"""

RECEIPT_REGISTER = f"""
WITH {_SALES}
SELECT id_check, created_at::TIMESTAMP AS sold_at, id_cashier,
       row_number() OVER (ORDER BY sold_at, id_check) AS register_no
FROM dated"""

DAILY_PRODUCT_REVENUE = f"""
WITH {_SALES}
SELECT sale_day, name_product, sum(quantity) AS total_qty, sum(amount) AS total_sum,
       rank() OVER (PARTITION BY sale_day ORDER BY total_sum DESC) AS revenue_rank
FROM sales GROUP BY sale_day, name_product"""

HOLIDAY_EVE_REPORT = f"""
WITH {_SALES}, that_day AS (FROM sales WHERE sale_day = DATE '2025-03-07')
SELECT 'product' AS line_kind, name_product, sum(quantity) AS total_qty, sum(amount) AS total_sum
FROM that_day GROUP BY name_product
UNION ALL SELECT 'total', NULL, NULL, coalesce(sum(amount), 0) FROM that_day"""

DAILY_TOTAL_REVENUE = f"""
WITH {_SALES}, calendar AS (
    SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day FROM dated
)
SELECT sale_day, (SELECT count(*) FROM dated WHERE dated.sale_day = calendar.sale_day) AS receipt_count,
       (SELECT coalesce(sum(amount), 0) FROM sales WHERE sales.sale_day = calendar.sale_day) AS revenue
FROM calendar"""

TRADING_DAY_TOTALS = f"""
WITH {_SALES}
SELECT sale_day, count(DISTINCT id_check) AS receipt_count, count(*) AS line_count, sum(amount) AS revenue
FROM sales GROUP BY ALL"""

LIVE_DAILY_REVENUE = f"SELECT sale_day, line_count, revenue FROM ({TRADING_DAY_TOTALS})"

CASHIER_MONTHLY_SALES = f"""
WITH {_SALES}, staff AS (
    SELECT id AS id_cashier, surname, {_lookup_title("jobs_titles", "person.id_job_title")} AS job_title
    FROM lookups person WHERE list_name = 'employees'
)
SELECT id_cashier, sale_month, surname, job_title, count(DISTINCT id_check) AS receipt_count,
       count(DISTINCT sale_day) AS active_days, coalesce(sum(amount), 0) AS revenue
FROM dated LEFT JOIN (SELECT id_check, amount FROM sales) USING (id_check) LEFT JOIN staff USING (id_cashier)
GROUP BY ALL"""

CATEGORY_REVENUE_ROLLUP = f"""
WITH {_SALES}, scopes AS (
    SELECT 'month' AS scope, id_category, sale_month, amount FROM sales
    UNION ALL SELECT 'category', id_category, NULL, amount FROM sales
    UNION ALL SELECT 'total', NULL, NULL, amount FROM sales
)
SELECT scope, id_category, sale_month, {_lookup_title("categories", "id_category")} AS category,
       count(*) AS line_count, sum(amount) AS revenue
FROM scopes GROUP BY scope, id_category, sale_month"""

EXACT_CATEGORY_REACH = f"""
WITH {_SALES}
SELECT id_category, period, count(*) AS line_count,
       count(DISTINCT id_check) AS receipts, count(DISTINCT id_product) AS products
FROM (SELECT *, unnest([strftime(sale_day, '%Y-%m'), 'all']) AS period FROM sales) GROUP BY ALL"""

MONTHLY_RECEIPT_TOTALS = f"WITH {_SALES} SELECT sale_month, id_check, sum(amount) AS total_sum FROM sales GROUP BY ALL"

JUNE_DEMAND_BASELINE = f"""
WITH {_SALES}, history AS (FROM sales WHERE sale_day < DATE '2025-06-03')
SELECT id_product, 28 * sum(quantity) / (SELECT DATE '2025-06-03' - min(sale_day) FROM history) AS baseline_qty,
       (SELECT coalesce(sum(quantity), 0) FROM sales WHERE sales.id_product = history.id_product
           AND sale_day BETWEEN DATE '2025-06-03' AND DATE '2025-06-30') AS actual_qty
FROM history GROUP BY id_product"""

PRODUCT_ABC_CLASSES = f"""
WITH ranked AS (
    SELECT id_product, coalesce(sum({_AMOUNT}), 0) AS revenue, row_number() OVER best_first AS place,
           sum(revenue) OVER best_first - revenue AS ahead, sum(greatest(revenue, 0)) OVER () AS total
    FROM products LEFT JOIN sale_items USING (id_product) GROUP BY id_product
    WINDOW best_first AS (ORDER BY revenue DESC, id_product)
)
SELECT id_product, revenue, place, CASE WHEN revenue > 0 THEN (ahead + revenue) / total END AS cumulative_share,
       CASE WHEN revenue <= 0 OR 20 * ahead >= 19 * total THEN 'C' WHEN 5 * ahead >= 4 * total THEN 'B' ELSE 'A' END
           AS abc_class
FROM ranked"""

BASKET_PAIRS = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY id_product) AS baskets
    FROM (SELECT DISTINCT id_check, id_product FROM sale_items WHERE quantity > 0)
)
SELECT a.id_product AS product_a, b.id_product AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT id_check) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.id_check = b.id_check AND a.id_product < b.id_product
GROUP BY product_a, product_b, a.baskets, b.baskets HAVING together >= 3"""
