"""Tests for incremental checkout: what a rerun writes, which files it reads, and which cashier it assigns."""

import os
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.keys import get_max_key
from tallyhouse.operators.ordering import number_groups_and_rows
from tallyhouse.retail import carts, jobs, queries, sql
from tallyhouse.retail.tables import MOVED_PRODUCTS, RECEIPTS
from tallyhouse.sources.store import Store
from tests import rough
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.stops import Stopped, stop_before_commit
from tests.tables import create_dataframe, write_tables

NOW = rough.START_TIME
TEA_PRODUCT = (1, "tea", "10", 1, "100000")


def make_cart_event(event_id, cart_id, kind, line_no=None, quantity="2"):
    return (
        event_id,
        cart_id,
        kind,
        line_no,
        *((1, quantity) if kind == "add" else (None, None)),
        NOW,
    )


def reference_booking(batches):
    """Return the expected booked lines, rejected adds and late events by processing each batch cart by cart."""
    seen, pending, receipts, lines, rejected_ids, late_ids = (
        set(),
        defaultdict(list),
        {},
        [],
        set(),
        set(),
    )
    for batch in batches:
        for event in sorted(set(batch) - seen):
            if event[1] not in receipts:
                pending[event[1]].append(event)
            elif event[0] < receipts[event[1]]:
                late_ids.add(event[0])
        seen.update(batch)
        closed_carts = []
        for cart_id, events in pending.items():
            cart = []
            for event_id, _, kind, line_no, _, quantity, _ in sorted(events):
                if kind == "checkout":
                    closed_carts += [(event_id, cart_id, cart)] if cart else []
                    break
                if kind == "remove":
                    cart = [line for line in cart if line[1] != line_no]
                elif quantity == "2":
                    cart.append((event_id, line_no))
                else:
                    rejected_ids.add(event_id)
        for checkout_id, cart_id, cart in sorted(closed_carts):
            receipts[cart_id] = checkout_id
            del pending[cart_id]
            lines += [
                (len(lines) + position, len(receipts), event_id)
                for position, (event_id, _) in enumerate(cart, 1)
            ]
    return lines, rejected_ids, late_ids


@pytest.mark.parametrize("large", [False, True])
def test_checkout_matches_reference_for_out_of_order_and_duplicate_events(
    spark, tmp_path, out_dir, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(large)
    kinds = rng.choices(["add", "remove", "checkout"], [12, 3, 2], k=400)
    events = [
        make_cart_event(
            event_id,
            max(0, rng.randint(-15, 30)),
            kind,
            rng.randint(1, 4),
            rng.choice("222x"),
        )
        for event_id, kind in enumerate(kinds)
    ]
    batches = [rng.choices(events, k=200) for _ in range(3)]
    data_dir = write_tables(tmp_path / "in", products=[TEA_PRODUCT])
    for batch in batches:
        jobs.checkout(spark, write_tables(data_dir, cart_events=batch), out_dir)
    store, (lines, rejected_ids, late_ids) = Store(spark, out_dir), reference_booking(
        batches
    )
    assert lines and rejected_ids and late_ids
    assert_same_rows(
        store.read("booked_lines").select("id_sale", "id_check", "event_id"), lines
    )
    assert_same_rows(store.read("refused_adds").select("event_id"), zip(rejected_ids))
    assert_same_rows(store.read("late_cart_events").select("event_id"), zip(late_ids))
    assert_same_rows(
        store.read("receipts").select("id_check"), {(line[1],) for line in lines}
    )
    assert store.read("products").first().stock == 100000 - 2 * len(lines)


def test_rerun_writes_rejected_add_when_no_cart_checks_out(spark, tmp_path, out_dir):
    first_batch = [make_cart_event(1, 1, "add", 1), make_cart_event(2, 1, "checkout")]
    data_dir = write_tables(
        tmp_path / "in", products=[TEA_PRODUCT], cart_events=first_batch
    )
    jobs.checkout(spark, data_dir, out_dir)
    write_tables(data_dir, cart_events=[make_cart_event(3, 2, "add", 1, "1,5")])
    with stop_before_commit(1), pytest.raises(Stopped):
        jobs.checkout(spark, data_dir, out_dir)
    for _ in range(2):
        jobs.checkout(spark, data_dir, out_dir)
    store = Store(spark, data_dir, out_dir)
    assert to_tuples(store.read("refused_adds")) == [(3, 2, 1, "1,5", "bad_quantity")]
    assert store.version == 2


def test_accepted_line_stays_in_cart_when_other_sales_deplete_stock(
    spark, tmp_path, out_dir
):
    first_batch = [
        make_cart_event(1, 1, "add", 1, "4"),
        make_cart_event(2, 2, "add", 1, "3"),
        make_cart_event(3, 2, "checkout"),
    ]
    data_dir = write_tables(
        tmp_path / "in", products=[(1, "tea", "10", 1, "5")], cart_events=first_batch
    )
    jobs.checkout(spark, data_dir, out_dir)
    write_tables(data_dir, cart_events=[make_cart_event(4, 1, "checkout")])
    incremental_df, full_run_df = (
        jobs.checkout(spark, data_dir, target_dir).drop("stock_after")
        for target_dir in (out_dir, None)
    )
    assert_same_rows(incremental_df, to_tuples(full_run_df))
    store = Store(spark, out_dir)
    assert (
        store.read("refused_adds").isEmpty()
        and store.read("products").first().stock == -2
    )


def test_pending_lines_use_price_at_booking_and_are_rejected_if_product_is_deleted(
    spark, tmp_path, out_dir
):
    first_batch = [make_cart_event(1, 1, "add", 1), (2, 1, "add", 2, 2, "1", NOW)]
    data_dir = write_tables(
        tmp_path / "in",
        products=[TEA_PRODUCT, (2, "jam", "3", 1, "9")],
        cart_events=first_batch,
    )
    jobs.checkout(spark, data_dir, out_dir)
    catalog_df = create_dataframe(
        spark, MOVED_PRODUCTS.schema, [(1, "tea", "12", 1, "0")]
    )
    Store(spark, data_dir, out_dir).commit(replace={MOVED_PRODUCTS: catalog_df})
    write_tables(
        data_dir,
        cart_events=[
            *first_batch,
            make_cart_event(3, 1, "add", 3),
            make_cart_event(4, 1, "checkout"),
        ],
    )
    assert to_tuples(
        jobs.charged_receipts(spark, data_dir, out_dir).select(
            "line_count", "total_sum"
        )
    ) == [(1, 24)]
    rejected_df = (
        Store(spark, out_dir).read("refused_adds").select("event_id", "reason")
    )
    assert_same_rows(rejected_df, [(2, "unknown_product"), (3, "over_stock")])


def test_promised_stock_is_released_on_removal_or_checkout(spark, tmp_path, out_dir):
    adds = [(1, "4"), (2, "3"), (2, "0.5"), (3, "6"), (4, "1")]
    first_batch = [
        make_cart_event(line, cart_id, "add", line, quantity)
        for line, (cart_id, quantity) in enumerate(adds)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        products=[(1, "tea", "10", 1, "5")],
        cart_events=first_batch * 2,
    )
    assert to_tuples(jobs.promised_stock(spark, data_dir, out_dir)) == [
        (1, "tea", 5, 3, 8.5, 85, -3.5)
    ]
    write_tables(
        data_dir,
        cart_events=[
            make_cart_event(10, 1, "checkout"),
            make_cart_event(11, 2, "remove", 2),
            make_cart_event(12, 4, "remove", 4),
        ],
    )
    for _ in range(2):
        assert to_tuples(jobs.promised_stock(spark, data_dir, out_dir)) == [
            (1, "tea", 1, 1, 3, 30, -2)
        ]


def test_rerun_skips_processed_files_and_unchanged_carts(
    spark, tmp_path, out_dir, monkeypatch
):
    abandoned_cart_events = [
        make_cart_event(cart_id, cart_id, "add", 1) for cart_id in range(1, 500)
    ]
    data_dir = write_tables(
        tmp_path / "in", products=[TEA_PRODUCT], cart_events=abandoned_cart_events
    )
    jobs.checkout(spark, data_dir, out_dir)

    # Corrupt the processed file so that reading it fails, preserving its name, size and timestamps.
    (processed_file,) = Path(data_dir).glob("cart_events.parquet/*")
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    event_counts = []
    original_validate = carts.judged_presses

    def validate_spy(events, products):
        event_counts.append(events.count())
        return original_validate(events, products)

    monkeypatch.setattr(carts, "judged_presses", validate_spy)
    write_tables(data_dir, cart_events=[make_cart_event(900, 7, "checkout")])
    assert to_tuples(jobs.checkout(spark, data_dir, out_dir)) == [
        (1, 1, 7, NOW, 1, 1, 2, 99998)
    ]
    assert event_counts == [2]


def test_rerun_finds_max_keys_without_scanning_historical_rows(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "in", receipts=[(5, str(NOW), 1)], sale_items=[(50, 5, 1, "1")]
    )
    historical_files = list(Path(data_dir).glob("*/*.parquet"))
    write_tables(
        data_dir,
        products=[TEA_PRODUCT],
        receipts=[(6, str(NOW), 1)],
        sale_items=[(60, 6, 1, "1")],
    )
    jobs.checkout(
        spark,
        write_tables(
            data_dir,
            cart_events=[
                make_cart_event(1, 1, "add", 1),
                make_cart_event(2, 1, "checkout"),
            ],
        ),
        out_dir,
    )

    # Corrupt the row data of the oldest files so that a scan fails, leaving their Parquet footers intact.
    for file in historical_files:
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )

    store = Store(spark, data_dir, out_dir)
    store.commit(
        append={RECEIPTS: create_dataframe(spark, RECEIPTS.schema, [(20, str(NOW), 1)])}
    )
    write_tables(
        data_dir,
        cart_events=[
            make_cart_event(3, 2, "add", 1),
            make_cart_event(4, 2, "checkout"),
        ],
    )
    assert_same_rows(
        jobs.checkout(spark, data_dir, out_dir).select("id_sale", "id_check"),
        [(61, 7), (62, 21)],
    )


@pytest.mark.parametrize("seen", [None, -9, -4, 0, 7])
def test_max_key_is_independent_of_previously_seen_key(spark, seen):
    keys_df = create_dataframe(spark, "id bigint", [(-9,), (None,), (-4,)])
    assert get_max_key(keys_df, "id", seen) == -4
    assert get_max_key(keys_df.filter("id > 0"), "id", seen) == 0


@pytest.mark.parametrize(
    ("lookups", "cashier"),
    [
        (
            [("employees", 7, "Ann"), ("employees", 4, None), ("categories", 2, "tea")],
            4,
        ),
        ([("employees", 0, "Ann"), ("employees", -3, "Bo", "Li", 99)], -3),
        ([("employees", 0, "Ann")], 0),
        ([("Employees", 5, "Ann"), ("employees ", 6, "Bo")], 1),
        (None, 1),
    ],
)
def test_receipts_are_assigned_to_default_cashier(spark, tmp_path, lookups, cashier):
    tables = {
        "products": [TEA_PRODUCT],
        "cart_events": [
            make_cart_event(1, 1, "add", 1),
            make_cart_event(2, 1, "checkout"),
        ],
    }
    data_dir = write_tables(
        tmp_path, **tables, **({"lookups": lookups} if lookups else {})
    )
    assert to_tuples(queries.default_cashier(spark, data_dir)) == [(cashier,)]
    assert jobs.checkout(spark, data_dir).first().id_cashier == cashier


def test_unmet_demand_counts_retries_after_rejection_as_one_request(spark, tmp_path):
    retried_adds = [
        make_cart_event(event_id, 1, "add", event_id, quantity)
        for event_id, quantity in enumerate(["9", "7", "4"])
    ]
    fulfilled_adds = [
        make_cart_event(event_id, 2, "add", event_id, quantity)
        for event_id, quantity in enumerate(["6", "3", "3"], 10)
    ]
    data_dir = write_tables(
        tmp_path,
        products=[(1, "tea", "10", 1, "5")],
        cart_events=retried_adds + fulfilled_adds,
    )
    assert to_tuples(queries.unmet_demand(spark, data_dir)) == [(1, "tea", 5, 1, 5, 50)]


def test_stock_is_allocated_in_checkout_order(spark, tmp_path):
    adds = [(1, "3"), (2, "4"), (3, "5"), (2, "5"), (1, "1.5"), (1, "6")]
    events = [
        make_cart_event(line, cart_id, "add", line, quantity)
        for line, (cart_id, quantity) in enumerate(adds)
    ]
    events += [
        make_cart_event(10, 2, "remove", 3),
        make_cart_event(11, 2, "checkout"),
        make_cart_event(12, 1, "checkout"),
    ]
    data_dir = write_tables(
        tmp_path, products=[(1, "tea", "10", 1, "5")], cart_events=events * 2
    )
    assert_same_rows(
        queries.oversold_lines(spark, data_dir),
        [(0, 1, 1, 3, -2, 2, 20), (4, 1, 1, 1.5, -3.5, 1.5, 15)],
    )


def test_shortfalls_sum_to_negative_stock_after_checkout(spark, tmp_path, as_if_large):
    rng = random.Random(3)
    events = [
        make_cart_event(
            line, rng.randint(1, 40), "add", line, rng.choice(["1", "2.125"])
        )
        for line in range(600)
    ]
    events += [
        make_cart_event(1000 - cart_id, cart_id, "checkout") for cart_id in range(1, 36)
    ]
    data_dir = write_tables(
        tmp_path, products=[(1, "tea", "10", 1, "300")], cart_events=events
    )
    oversold_df = queries.oversold_lines(spark, data_dir)
    assert_matches_sql(oversold_df, sql.OVERSOLD_LINES, data_dir)
    stock_after = jobs.checkout(spark, data_dir).first().stock_after
    assert to_tuples(oversold_df.selectExpr("-sum(short_qty)", "min(stock_left)")) == [
        (stock_after, stock_after)
    ]


def test_groups_spanning_partitions_get_a_single_group_number(spark, as_if_large):
    groups = [None] * 150 + [3] + [5] * 400 + list(range(6, 60)) + [60] * 200
    df = create_dataframe(
        spark,
        "cart bigint, line bigint",
        [(group, line) for line, group in enumerate(groups)],
    )
    group_numbers = {
        group: number for number, group in enumerate(dict.fromkeys(groups), 11)
    }
    expected = [
        (cart, line, group_numbers[cart], line - 4, groups.index(cart) == line)
        for line, cart in enumerate(groups)
    ]
    assert_same_rows(
        number_groups_and_rows(df.repartition(5), "cart", ["line"], 10, -5), expected
    )
    assert number_groups_and_rows(df.filter("line < 0"), "cart", ["line"]).isEmpty()
