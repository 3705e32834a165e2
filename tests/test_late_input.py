"""Tests for late-arriving data, output directories used as input, and the read cost of small incremental runs."""

import random
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyhouse import presets
from tallyhouse.retail import jobs, queries
from tallyhouse.retail.tables import (
    DEDUCTED_FILES,
    MOVED_PRODUCTS,
    PRODUCTS,
    SALE_ITEMS,
)
from tallyhouse.sources.arrivals import read_new_files
from tallyhouse.sources.store import Store
from tallyhouse.streaming import retail as streams
from tallyhouse.streaming import runner
from tallyhouse.survey import jobs as survey_jobs
from tests import rough
from tests.compare import assert_same_rows, to_tuples
from tests.tables import write_tables

NOW = rough.START_TIME
TEA_PRODUCT = (1, "tea", "10", 1, "5")


def make_cart_event(event_id, kind, line_no=None, cart_id=1):
    return event_id, cart_id, kind, line_no, 1, "2", NOW


def make_delivery_entry(entry_id, product, quantity):
    fields = {"typed_product": str(product), "typed_quantity": str(quantity)}
    return {"entry_id": entry_id, "entered_at": NOW, "kind": "delivery", **fields}


def column(store, table, column_name):
    return sorted(row[column_name] for row in store.read(table).collect())


def test_add_arriving_after_checkout_is_booked_or_recorded_as_late(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "in",
        products=[TEA_PRODUCT],
        cart_events=[make_cart_event(5, "checkout")],
    )
    assert jobs.checkout(spark, data_dir, out_dir).isEmpty()
    write_tables(data_dir, cart_events=[make_cart_event(1, "add", 1)])
    assert to_tuples(jobs.checkout(spark, data_dir, out_dir)) == [
        (1, 1, 1, NOW, 1, 1, 2, 3)
    ]
    write_tables(
        data_dir,
        cart_events=[
            make_cart_event(1, "add", 1),
            *[make_cart_event(2, "add", 2)] * 2,
            make_cart_event(6, "add", 3),
        ],
    )
    for _ in range(2):
        assert jobs.checkout(spark, data_dir, out_dir).count() == 1
    late_events_df = Store(spark, out_dir).read("late_cart_events")
    assert to_tuples(late_events_df.select("event_id", "id_check", "reason")) == [
        (2, 1, "add_arrived_after_booking")
    ]


def test_out_of_order_cart_events_do_not_lose_lines(spark, tmp_path, out_dir):
    tables = rough.tables(seed=5)
    events = tables.pop("cart_events")
    random.Random(0).shuffle(events)
    data_dir = write_tables(tmp_path / "in", **tables)
    for batch_index in range(3):
        jobs.checkout(
            spark, write_tables(data_dir, cart_events=events[batch_index::3]), out_dir
        )
    jobs.checkout(spark, data_dir, str(tmp_path / "fresh"))
    store = Store(spark, out_dir)
    full_run_store = Store(spark, str(tmp_path / "fresh"))
    journals = ("booked_lines", "late_cart_events", "refused_adds")
    recorded_ids = [
        event_id for table in journals for event_id in column(store, table, "event_id")
    ]
    assert len(recorded_ids) == len(set(recorded_ids))
    assert set(column(full_run_store, "booked_lines", "event_id")) <= set(recorded_ids)


@pytest.mark.parametrize(
    ("job", "kinds", "journals"),
    [
        (
            jobs.warehouse_update,
            {"new_product", "delivery"},
            ["product_entries", "deliveries", "refused_deliveries"],
        ),
        (
            survey_jobs.roster_import,
            {"new_employee"},
            ["imported_employees", "rejected_employees"],
        ),
        (
            survey_jobs.question_import,
            {"new_test", "new_question"},
            ["test_entries", "imported_questions", "rejected_questions"],
        ),
        (survey_jobs.attempt_open, {"start_test"}, ["start_requests"]),
    ],
)
def test_out_of_order_forms_apply_exactly_once_and_late_forms_are_flagged(
    spark, job, kinds, journals, tmp_path, out_dir
):
    tables = rough.tables(seed=6)
    forms = [form for form in tables.pop("form_entries") if form["kind"] in kinds]
    random.Random(0).shuffle(forms)
    data_dir = write_tables(tmp_path / "in", **tables)
    for batch_index in range(2):
        job(spark, write_tables(data_dir, form_entries=forms[batch_index::2]), out_dir)
    store = Store(spark, out_dir)
    first_ids, second_ids = (
        {form["entry_id"] for form in forms[batch_index::2]} for batch_index in range(2)
    )
    assert sorted(
        entry for table in journals for entry in column(store, table, "entry_id")
    ) == sorted(first_ids | second_ids)
    assert column(store, "late_forms", "entry_id") == sorted(
        entry for entry in second_ids - first_ids if entry < max(first_ids)
    )


@pytest.fixture
def shop(tmp_path):
    return write_tables(
        tmp_path / "the shop",
        products=[TEA_PRODUCT],
        form_entries=[make_delivery_entry(1, 1, 10)],
        receipts=[(1, "2025-06-20", 1)],
        sale_items=[(1, 1, 1, 14)],
        cart_events=[make_cart_event(1, "add", 1), make_cart_event(2, "checkout")],
    )


def test_stock_reports_do_not_double_count_booked_movements(spark, shop, out_dir):
    reports = (queries.stock_ledger, queries.stockout_spells)
    reports += (presets.midyear_reorder_list, presets.midyear_stock_ageing)
    baseline_results = [to_tuples(report(spark, shop)) for report in reports]
    for job in (jobs.warehouse_update, jobs.stock_deduct):
        job(spark, shop, out_dir)
        for report, expected in zip(reports, baseline_results):
            assert_same_rows(report(spark, out_dir), expected)
    write_tables(shop, form_entries=[make_delivery_entry(2, 1, 3)])
    jobs.stock_refill(spark, shop, out_dir)
    jobs.checkout(spark, shop, out_dir)
    closing_stock = (
        queries.stock_ledger(spark, out_dir)
        .orderBy("ledger_day")
        .collect()[-1]
        .closing_stock
    )
    assert closing_stock == queries.product_catalog(spark, out_dir).first().stock == 2


def test_streams_reject_input_dir_with_committed_rows_they_would_miss(
    spark, shop, tmp_path, out_dir
):
    jobs.stock_refill(spark, shop, out_dir)
    with pytest.raises(ValueError, match="deliveries"):
        streams.stock_balance_stream(spark, out_dir, str(tmp_path / "stock"))
    jobs.checkout(spark, shop, out_dir)
    with pytest.raises(ValueError, match="receipts"):
        streams.daily_revenue_stream(spark, out_dir, str(tmp_path / "revenue"))


def test_issued_receipt_is_unaffected_by_catalog_updates(spark, shop, out_dir):
    (issued_receipt,) = jobs.charged_receipts(spark, shop, out_dir).collect()
    assert "tea — 2.0 шт. × 10.00 = 20.00 руб." in issued_receipt.receipt_text
    store = Store(spark, shop, out_dir)
    updated_df = store.read("products").selectExpr(
        "* EXCEPT (name_product, price)", "'new' AS name_product", "7 AS price"
    )
    store.commit(replace={MOVED_PRODUCTS: updated_df})
    write_tables(
        shop,
        cart_events=[
            make_cart_event(3, "add", 1, cart_id=2),
            make_cart_event(4, "checkout", cart_id=2),
        ],
    )
    first_receipt, second_receipt = (
        jobs.charged_receipts(spark, shop, out_dir).orderBy("id_check").collect()
    )
    assert first_receipt == issued_receipt and second_receipt.total_sum == 14
    assert_same_rows(
        queries.reprint_receipts(spark, out_dir), [first_receipt, second_receipt]
    )


@pytest.mark.parametrize("large", [False, True])
def test_paginated_receipt_preserves_all_lines_and_charged_prices(
    spark, shop, out_dir, request, large
):
    adds = [make_cart_event(10 + line, "add", line, cart_id=2) for line in range(1, 26)]
    write_tables(shop, cart_events=[*adds, make_cart_event(99, "checkout", cart_id=2)])
    store = Store(spark, shop, out_dir)
    store.commit(
        replace={
            PRODUCTS: store.read(PRODUCTS).selectExpr(
                "* EXCEPT (stock)", "100 AS stock"
            )
        }
    )
    issued_receipts = (
        jobs.charged_receipts(spark, shop, out_dir).orderBy("id_check").collect()
    )
    store = Store(spark, shop, out_dir)
    updated_df = store.read("products").selectExpr(
        "* EXCEPT (name_product, price)", "'new' AS name_product", "7 AS price"
    )
    store.commit(replace={MOVED_PRODUCTS: updated_df})
    if large:
        request.getfixturevalue("as_if_large")
    pages = (
        queries.reprint_receipt_pages(spark, out_dir, lines_per_page=10)
        .orderBy("id_check", "page")
        .collect()
    )
    assert [(page.page, page.line_count) for page in pages] == [
        (1, 1),
        (1, 10),
        (2, 10),
        (3, 5),
    ]
    for receipt in issued_receipts:
        receipt_pages = [page for page in pages if page.id_check == receipt.id_check]
        assert (
            "\n".join(page.page_text for page in receipt_pages)
            == receipt.receipt_text.split("\n\n")[1]
        )
        assert sum(page.page_sum for page in receipt_pages) == receipt.total_sum


def test_stock_deduct_rerun_skips_processed_files(spark, shop, out_dir):
    jobs.stock_deduct(spark, shop, out_dir)
    (processed_file,) = Path(shop).glob("sale_items.parquet/*")
    write_tables(shop, sale_items=[(1, 1, 1, 14), (2, 1, 1, 1)])
    new_sales_df, _ = read_new_files(
        Store(spark, shop, out_dir), SALE_ITEMS, DEDUCTED_FILES
    )
    (input_file,) = new_sales_df.inputFiles()
    assert processed_file.name not in input_file
    for _ in range(2):
        assert to_tuples(jobs.stock_deduct(spark, shop, out_dir)) == [(1, 15, -10)]


@contextmanager
def narrowed_reads(monkeypatch, module, has_column):
    """Record the row count after each key-range filter that ``module`` applies to a table containing ``has_column``."""
    row_counts, original_filter = [], module.near_keys

    def filter_spy(df, keys_df, key):
        filtered_df = original_filter(df, keys_df, key)
        if has_column in df.columns:
            row_counts.append(filtered_df.count())
        return filtered_df

    monkeypatch.setattr(module, "near_keys", filter_spy)
    yield row_counts


def test_small_batch_prunes_state_reads_for_large_cart(
    spark, tmp_path, out_dir, as_if_large, monkeypatch
):
    initial_events = [make_cart_event(line, "add", line) for line in range(1, 3001)]
    data_dir = write_tables(
        tmp_path / "in", products=[TEA_PRODUCT], cart_events=initial_events
    )
    streams.checkout_stream(spark, data_dir, out_dir)
    write_tables(
        data_dir,
        cart_events=[
            make_cart_event(3001, "remove", 2999),
            make_cart_event(3002, "add", 3001),
            make_cart_event(3003, "checkout"),
        ],
    )
    with narrowed_reads(monkeypatch, streams, "line_key") as row_counts:
        assert to_tuples(streams.checkout_stream(spark, data_dir, out_dir)) == [
            (1, NOW, 3000, 60_000)
        ]
    assert row_counts[-1] <= 3


def test_small_batch_prunes_stock_balance_reads(
    spark, tmp_path, out_dir, as_if_large, monkeypatch
):
    products = [(key, "tea", 1, 1, 5) for key in range(3000)]
    data_dir = write_tables(
        tmp_path / "in", products=products, form_entries=[], sale_items=[(1, 1, 7, 2)]
    )
    with narrowed_reads(monkeypatch, runner, "movements") as row_counts:
        assert to_tuples(
            streams.stock_balance_stream(spark, data_dir, out_dir).filter(
                "movements > 0"
            )
        ) == [(7, 1, 3)]
    assert row_counts == [1]
