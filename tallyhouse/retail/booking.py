"""Book point-of-sale events incrementally, so that cost scales with the new events rather than the full history.

Each event file is read by only one run. State for later runs is kept in two tables: ``booked_lines`` holds the add
events that were sold, and ``unsold_presses`` holds the other effective events, such as removals, checkouts and the
contents of open carts. Together they are used to deduplicate incoming events and to restore a cart's history when it
receives new ones. Both reads are pruned to the vicinity of the incoming ids, so abandoned carts add no cost to later
runs. Each commit also records the key high-water marks, which the next run uses as lower bounds to find the max keys.

An add event is validated against stock once, by the first run that sees it. The result is final regardless of sales or
deliveries while the cart is open. Name and price are looked up at booking time, so the event is rejected then if its
product no longer exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join, near_keys
from tallyhouse.plans.overlap import run_concurrently
from tallyhouse.plans.sizes import task_count
from tallyhouse.plans.staging import stage
from tallyhouse.retail import carts
from tallyhouse.retail.tables import (
    BOOKED_LINES,
    CART_EVENTS,
    LATE_EVENTS,
    MOVED_PRODUCTS,
    PRODUCTS,
    READ_EVENT_FILES,
    RECEIPTS,
    REFUSED_ADDS,
    SALE_ITEMS,
    STAFF,
    UNSOLD_PRESSES,
)
from tallyhouse.sources.arrivals import read_new_files
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

# Receipts, rejected adds and unsold events are far fewer than sold lines, so coalesce them to avoid small files.
TASKS_PER_SIDE_FILE = 8


def book_new_events(store: Store) -> None:
    """Apply all unprocessed event files in a single commit. Nothing is committed if there are no new files."""
    incoming, new_files = read_new_files(store, CART_EVENTS, READ_EVENT_FILES)
    if not store.has_written(BOOKED_LINES):
        events, late_events = incoming.selectExpr("*", "true AS is_new"), None
    elif new_files.isEmpty():
        return
    else:
        unbooked, late_events = _split_late_events(
            store, _deduplicate_new_events(store, incoming)
        )
        prior_events = _read_prior_cart_events(store, unbooked).selectExpr(
            "*", "false AS is_new"
        )
        events = stage(
            unbooked.selectExpr("*", "true AS is_new").unionByName(prior_events)
        )

    products = store.read(PRODUCTS)
    stored_tables = [
        store.read(table, missing_ok=True) for table in (RECEIPTS, SALE_ITEMS, STAFF)
    ]
    validated_events, state = run_concurrently(
        store.spark,
        lambda: carts.judged_presses(events, products),
        lambda: carts.till_state(*stored_tables, earlier=store.progress),
    )
    booking = carts.book_carts(validated_events, products, state)
    num_files = -(-task_count(validated_events) // TASKS_PER_SIDE_FILE)
    unsold = validated_events.filter(f"NOT ({carts.IS_SOLD})").coalesce(num_files)
    store.commit(
        replace={MOVED_PRODUCTS: booking.products},
        append={
            BOOKED_LINES: booking.lines,
            SALE_ITEMS: booking.sale_items,
            RECEIPTS: booking.receipts.coalesce(num_files),
            REFUSED_ADDS: unsold.filter("outcome != 'accepted'").withColumnRenamed(
                "outcome", "reason"
            ),
            UNSOLD_PRESSES: unsold.filter("is_new").selectExpr(
                "*", "if(kind = 'checkout', checked_out_at, NULL) AS ts"
            ),
            READ_EVENT_FILES: new_files,
            LATE_EVENTS: late_events,
        },
        progress=state._asdict(),
    )


def open_lines(store: Store) -> DataFrame:
    """Return the accepted add events still awaiting checkout, reading only the journal tables."""
    pending_adds = carts.counted_adds(store.read(UNSOLD_PRESSES)).filter(
        "checkout_id IS NULL AND NOT removed"
    )
    return pending_adds.join(store.read(REFUSED_ADDS), "event_id", "left_anti")


def _read_journal_near_keys(
    store: Store, journal: Table, events: DataFrame, key: str
) -> DataFrame:
    return near_keys(store.read(journal, missing_ok=True), events, key)


def _deduplicate_new_events(store: Store, incoming: DataFrame) -> DataFrame:
    """Deduplicate incoming events within the batch and against previous runs."""
    journals = (BOOKED_LINES, UNSOLD_PRESSES, LATE_EVENTS)
    seen_ids = reduce(
        DataFrame.union,
        (store.read(table, missing_ok=True).select("event_id") for table in journals),
    )
    # Stage the distinct rows first; otherwise Spark pushes the join down and sends an event's duplicates to one task.
    events = stage(incoming.distinct())
    return stage(
        events.join(near_keys(seen_ids, events, "event_id"), "event_id", "left_anti")
    )


def _split_late_events(store: Store, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the events of unbooked carts, and the late events that missed their cart's receipt, with a ``reason``."""
    booked = (
        _read_journal_near_keys(store, BOOKED_LINES, events, "cart_id")
        .select("cart_id", "checkout_id", "id_check")
        .distinct()
    )
    joined = stage(lookup_join(events, booked, "cart_id", "left", row_id="event_id"))
    return (
        joined.filter("id_check IS NULL").select(CART_EVENTS.columns),
        joined.filter("event_id < checkout_id").selectExpr(
            "*", "kind || '_arrived_after_booking' AS reason"
        ),
    )


def _read_prior_cart_events(store: Store, events: DataFrame) -> DataFrame:
    """Read previously stored events for the carts in ``events``. Rejected adds stay excluded, even after a restock."""
    unsold, rejected = (
        _read_journal_near_keys(store, journal, events, "cart_id")
        for journal in (UNSOLD_PRESSES, REFUSED_ADDS)
    )
    prior_events = lookup_join(
        unsold,
        events.select("cart_id").distinct(),
        "cart_id",
        "left_semi",
        row_id="event_id",
    )
    return prior_events.join(rejected, "event_id", "left_anti")
