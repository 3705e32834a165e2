"""Example-based retail tests, plus checks for outputs that have no reference SQL query."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.presets import june_demand_forecast
from tallyhouse.retail import jobs, queries, sql
from tallyhouse.retail.forecast import forecast_demand
from tallyhouse.retail.matching import match_product_names
from tallyhouse.retail.replay import replay_till
from tallyhouse.retail.tables import CART_EVENTS, PRODUCTS, RECEIPTS, SALE_ITEMS
from tallyhouse.sources.store import Store, read_tables
from tests import plain, rough
from tests.compare import assert_matches_sql, assert_same_rows, connect, to_tuples
from tests.tables import create_dataframe, read_rows, write_tables


@pytest.fixture
def shop(tmp_path):
    return write_tables(
        tmp_path / "shop",
        products=[
            (1, "tea", "10", 1, "5"),
            (2, "tea", "20", 1, "2"),
            (3, "bread", "2.5", 2, "0"),
            (4, "milk", "4", 1, "2"),
        ],
        receipts=[
            (1, "2025-04-01 00:00:00", 3),
            (2, "2025-04-01T23:59:59", 7),
            (3, "2025-04-02", 3),
            (4, "01.04.2025", 3),
        ],
        sale_items=[
            (2, 1, 3, "0.25"),
            (1, 1, 1, 2),
            (3, 2, 2, 1),
            (4, 3, 4, 3),
            (5, 4, 4, 1),
            (6, 2, 99, 1),
        ],
    )


def test_daily_reports_are_sorted_and_stored_per_day(spark, shop, out_dir):
    assert to_tuples(
        jobs.daily_revenue_report(spark, shop, out_dir, " 2025-04-01 ")
    ) == [
        ("product", "tea", 3, 40),
        ("product", "bread", 0.25, 0.625),
        ("total", None, None, 40.625),
    ]
    assert to_tuples(jobs.daily_revenue_report(spark, shop, out_dir)) == [
        ("total", None, None, 0)
    ]
    write_tables(shop, sale_items=[(7, 1, 4, 100)])
    assert jobs.daily_revenue_report(spark, shop, out_dir, "2025-04-01").first() == (
        "product",
        "milk",
        100,
        400,
    )
    assert Store(spark, out_dir).read("daily_reports").count() == 4 + 1


def test_backfill_overwrites_only_requested_day(spark, shop, out_dir):
    jobs.daily_product_revenue(spark, shop, out_dir)
    write_tables(shop, sale_items=[(7, 1, 4, 100), (8, 3, 3, 10)])
    published = jobs.daily_product_revenue(spark, shop, out_dir, "2025-04-02")
    assert_same_rows(
        published.selectExpr("day(sale_day)", "name_product", "revenue_rank"),
        [(1, "tea", 1), (1, "bread", 2), (2, "bread", 1), (2, "milk", 2)],
    )


def test_receipt_text_format(spark, shop):
    assert dict(queries.receipt_text(spark, shop).collect())[1].split("\n") == [
        "Чек №1",
        "Дата: 2025-04-01 00:00:00",
        "",
        "tea — 2.0 шт. × 10.00 = 20.00 руб.",
        "bread — 0.25 шт. × 2.50 = 0.63 руб.",
        "",
        "ИТОГО: 20.63 руб.",
    ]


def test_pagination_starts_at_one_and_skips_unknown_receipts(spark, shop):
    write_tables(shop, sale_items=[(70_000, 1, 4, 1), (8, 1, 99, 1), (9, 77, 1, 1)])
    pages = (
        queries.receipt_pages(spark, shop, lines_per_page=2)
        .filter("id_check IN (1, 77)")
        .orderBy("page")
    )
    assert to_tuples(pages) == [
        (
            1,
            1,
            2,
            "tea — 2.0 шт. × 10.00 = 20.00 руб.\nbread — 0.25 шт. × 2.50 = 0.63 руб.",
            20.625,
        ),
        (1, 2, 1, "milk — 1.0 шт. × 4.00 = 4.00 руб.", 4),
    ]


def test_daily_reports_include_repaired_receipts(spark, shop, out_dir):
    repaired = (4, "01.04.2025", date(2025, 4, 1), 1, 4)
    assert to_tuples(jobs.receipt_date_repair(spark, shop, out_dir)) == [repaired]
    assert queries.daily_total_revenue(spark, out_dir).orderBy("sale_day").first()[
        1:
    ] == (3, 44.625)
    write_tables(shop, receipts=[(5, "soon", 3)])
    assert_same_rows(
        jobs.receipt_date_repair(spark, shop, out_dir),
        [repaired, (5, "soon", None, 0, 0)],
    )
    store = Store(spark, out_dir)
    assert (
        to_tuples(store.read("undated_receipts")) == [(5, "soon", 3)]
        and store.read("receipts").count() == 5
    )


def test_replay_matches_sequential_reference(spark, any_dir, out_dir):
    adds, stock = plain.replay_cart_events(
        read_rows(any_dir, "cart_events"), read_rows(any_dir, "products")
    )
    assert_same_rows(jobs.checkout_replay(spark, any_dir, out_dir), adds)
    assert_same_rows(Store(spark, out_dir).read("replayed_stock"), stock.items())


def test_replay_handles_hot_products_exceeding_scan_size(spark, as_if_large):
    """Interleave large and small adds as stock runs out, so that undecided adds take several passes to resolve."""
    rng, events = random.Random(4), []
    for cart in range(150):
        raw_qty = rng.choice(["0.125", "1", str(rng.randint(20, 99)), "x"])
        events.append(
            (
                cart * 1000,
                cart,
                "add",
                1,
                rng.choice([1, 1, 2]) if cart % 50 else 3,
                raw_qty,
                rough.START_TIME,
            )
        )
        event_type = rng.choice(["checkout"] * 5 + ["remove"])
        events.append(
            (
                (cart + rng.randrange(9)) * 1000 + cart + 1,
                cart,
                event_type,
                1,
                None,
                None,
                rough.START_TIME,
            )
        )
    products = [(1, "a", "1", 1, "450"), (2, "b", "1", 1, "110"), (3, "c", "1", 1, "1")]
    replayed = replay_till(
        create_dataframe(spark, CART_EVENTS.schema, events),
        create_dataframe(spark, PRODUCTS.schema, products),
        scan_size=4,
    )
    assert_same_rows(replayed, plain.replay_cart_events(events, products)[0])


def test_frequent_itemsets_match_reference(spark, any_dir):
    items = {
        (basket, item)
        for _, basket, item, quantity in read_rows(any_dir, "sale_items")
        if quantity > 0
    }
    basket_count = len({basket for basket, _ in items})
    expected = [
        (",".join(map(str, itemset)), len(itemset), support, support / basket_count)
        for itemset, support in plain.frequent_sets(
            items, max(10, basket_count / 1000)
        ).items()
    ]
    assert_same_rows(queries.frequent_baskets(spark, any_dir), expected)


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, any_dir):
    statement = f"SELECT sale_month, list_sort(list(total_sum)) FROM ({sql.MONTHLY_RECEIPT_TOTALS}) GROUP BY ALL"
    totals_by_month = dict(connect(any_dir).sql(statement).fetchall())
    estimates = sorted(to_tuples(queries.receipt_quantiles_approx(spark, any_dir)))
    assert [row[:3] for row in estimates] == [
        (month, pct, len(totals_by_month[month]))
        for month in sorted(totals_by_month)
        for pct in (50, 90, 99)
    ]
    for month, pct, count, total in estimates:
        assert total in totals_by_month[month]
        assert 100 * bisect_left(totals_by_month[month], total) <= (pct + 0.5) * count
        assert 100 * bisect_right(totals_by_month[month], total) >= (pct - 0.5) * count


def test_approx_reach_is_within_tolerance_of_exact_counts(spark, any_dir):
    exact = sorted(connect(any_dir).sql(sql.EXACT_CATEGORY_REACH).fetchall())
    estimates = sorted(to_tuples(queries.category_reach_approx(spark, any_dir)))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_forecasts_cover_products_with_sales_history(spark, any_dir):
    forecasts = june_demand_forecast(spark, any_dir)
    assert_matches_sql(
        forecasts.drop("forecast_qty"), sql.JUNE_DEMAND_BASELINE, any_dir
    )
    assert all(0 <= row.forecast_qty < float("inf") for row in forecasts.collect())


def test_forecasts_beat_flat_baseline_on_holdout_weeks(spark, sample_dir, out_dir):
    forecasts = june_demand_forecast(spark, sample_dir, out_dir).collect()
    errors = Store(spark, out_dir).read("forecast_errors").first()
    assert errors.forecast_error == pytest.approx(
        sum(abs(row.forecast_qty - float(row.actual_qty)) for row in forecasts)
    )
    assert errors.forecast_error < 0.9 * errors.baseline_error


def test_future_sales_do_not_leak_into_forecasts(spark, tiny_dir):
    sale_items, receipts, products = read_tables(
        spark, tiny_dir, SALE_ITEMS, RECEIPTS, PRODUCTS
    )
    forecasts = [
        forecast_demand(sale_items, input_receipts, products, date(2025, 6, 3))[0].drop(
            "actual_qty"
        )
        for input_receipts in (receipts, receipts.filter("created_at < '2025-06-03'"))
    ]
    assert_same_rows(*forecasts)


def test_single_demand_spike_is_not_extrapolated(spark):
    cutoff = date(2025, 6, 3)
    receipts = create_dataframe(
        spark,
        RECEIPTS.schema,
        [(age, str(cutoff - timedelta(age)), 1) for age in range(1, 91)],
    )
    sale_items = create_dataframe(
        spark,
        SALE_ITEMS.schema,
        [(key, key if key <= 90 else 3, 1, 2) for key in range(1, 1000)],
    )
    forecasts, _ = forecast_demand(
        sale_items,
        receipts,
        create_dataframe(spark, PRODUCTS.schema, [(1, "tea", 1, 1, 1)]),
        cutoff,
    )
    assert forecasts.first().forecast_qty == pytest.approx(56, rel=0.1)


def compute_forecast_qty(spark, sales_by_age: dict[int, int]) -> float:
    cutoff = date(2025, 6, 3)
    receipts = create_dataframe(
        spark,
        RECEIPTS.schema,
        [(age, str(cutoff - timedelta(age)), 1) for age in sales_by_age],
    )
    ages = [age for age, count in sales_by_age.items() for _ in range(count)]
    sale_items = create_dataframe(
        spark, SALE_ITEMS.schema, [(key, age, 1, 1) for key, age in enumerate(ages)]
    )
    forecasts, _ = forecast_demand(
        sale_items,
        receipts,
        create_dataframe(spark, PRODUCTS.schema, [(1, "tea", 1, 1, 1)]),
        cutoff,
    )
    return forecasts.first().forecast_qty


def test_trend_includes_oldest_day_of_one_year_lookback(spark):
    constant_sales = dict.fromkeys(range(1, 366), 10)
    assert compute_forecast_qty(spark, constant_sales) == pytest.approx(280)
    assert compute_forecast_qty(spark, constant_sales | {365: 1}) > 280.5


@pytest.mark.parametrize(("days", "expected"), [(55, 28 * 72), (56, 28 * 113.5)])
def test_trend_requires_history_of_twice_the_horizon(spark, days, expected):
    assert compute_forecast_qty(
        spark, {age: 100 - age for age in range(1, days + 1)}
    ) == pytest.approx(expected)


@pytest.mark.parametrize("fillers", [0, 30])
def test_matching_groups_spelling_variants_but_not_distinct_products(spark, fillers):
    # The typos and the mix of Cyrillic and Latin characters are deliberate.
    variant_groups = [
        [
            "Чай зелёный 250 г",
            "Чай зелёный 250 г",
            " ЧАЙ  ЗЕЛЕНЫЙ 250Г ",
            "г 250 зелёный Чай",
            "Чaй зелëный, 250 г 🍋",
        ],
        ["Чай зелёный 25 г"],
        ["Сок 0,5 л", "COK 0.5л"],
        ["Сок 5,0 л"],
        ["Салфетки №3", "Салфтки № 3", "Сал\N{SOFT HYPHEN}фетки №3"],
        ["Миска"],
        ["Маска"],
        ["🍋"],
        ["🍊"],
        ["Вода 2 л 6 шт", "шт 6 л 2 Вода"],
        ["Вода 6 л 2 шт"],
        ["Вода 6 мл 2 шт"],
        ["Корица 100 г"],
        ["Курица 100 г"],
        ["Хлеб", "Хлб"],
        [
            "Молоко топлёное 3,2% арт. 7",
            "Малоко топлёное 3.2 % арт 7",
            "7 арт. 3,2% топлёное Молоко",
        ],
        *(
            [f"{word} №{number}"]
            for word in ("Салфетки", "Курица")
            for number in range(10, 10 + fillers)
        ),
    ]
    names = [(name, group) for group in variant_groups for name in group]
    products = create_dataframe(
        spark,
        PRODUCTS.schema,
        [(key, name, Decimal(1)) for key, (name, _) in enumerate(names)],
    )
    first_ids = {name: key for key, (name, _) in reversed(list(enumerate(names)))}
    expected = [
        (key, name, first_ids[group[0]], group[0], len(group), len(set(group)))
        for key, (name, group) in enumerate(names)
    ]
    assert_same_rows(match_product_names(products), expected)


def test_fuzzy_match_requires_same_category_and_price(spark):
    rows = [
        (1, "Салфетки", 5, 1),
        (2, "Салфтки", 5, 1),
        (3, "Салетки", 5, 2),
        (4, "Сафетки", 9, 1),
    ]
    matches = match_product_names(create_dataframe(spark, PRODUCTS.schema, rows))
    assert_same_rows(
        matches.select("id_product", "match_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_matching_preserves_all_products_and_groups_equivalent_names(spark, any_dir):
    matches = queries.product_name_matching(spark, any_dir).collect()
    assert sorted(row[:2] for row in matches) == sorted(
        row[:2] for row in read_rows(any_dir, "products")
    )
    match_ids = {}
    for row in matches:
        assert (
            match_ids.setdefault(
                tuple(sorted(row.name_product.lower().split())), row.match_id
            )
            == row.match_id
        )


def test_matched_revenue_aggregates_spelling_variants(spark, shop):
    write_tables(shop, products=[(5, " TEA", "1", 1, "0")], sale_items=[(7, 1, 5, 4)])
    expected = [
        (1, "tea", 2, 7, 44),
        (3, "bread", 1, 0.25, 0.625),
        (4, "milk", 1, 4, 16),
    ]
    assert_same_rows(queries.matched_product_revenue(spark, shop), expected)
