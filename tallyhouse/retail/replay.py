"""Exact replay of POS events: each add-to-cart event is validated against the stock left by earlier checkouts.

Whether a line would be removed, sold or abandoned does not depend on stock, so that is resolved first, using joins.
Products can then be processed independently, but the adds for one product are sequentially dependent: each outcome
changes the stock available to later adds.

To avoid a full sequential scan per product, a distributed running sum gives a lower bound on stock by assuming that
every add not yet rejected is sold. Adds within this bound are always accepted, which covers all adds if stock never
runs short. Only the earliest remaining adds are scanned in order. Since stock never increases, later adds that exceed
the last scanned stock level are rejected in the same pass. This repeats until no adds are unresolved.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import number_rows_within_groups, with_running_sums
from tallyhouse.plans.staging import checkpoint, stage
from tallyhouse.retail.carts import counted_adds, validate_adds
from tallyhouse.retail.tables import QUANTITY_SUM

MAX_ADDS_PER_SCAN = 100_000
_SCANNED_COLUMNS = ("id_product", "event_id", "units", "sold_at", "assumed")


def replay_till(
    cart_events: DataFrame, products: DataFrame, scan_size: int = MAX_ADDS_PER_SCAN
) -> DataFrame:
    """Return each counted add event with the stock at event time (``stock_seen``) and its ``outcome``.

    The outcome is 'unknown_product', 'bad_quantity' or 'over_stock' if rejected, else 'removed', 'sold' or 'abandoned'.
    Open carts do not reserve stock and checkout does not revalidate it, so stock can go negative.
    """
    # Quantities are scaled to integer thousandths. ``sold_at`` is set if the add would be sold when accepted.
    adds = checkpoint(
        validate_adds(counted_adds(cart_events), products, cart_events).selectExpr(
            "event_id",
            "cart_id",
            "id_product",
            "removed",
            "bigint(quantity * 1000) AS units",
            "bigint(stock * 1000) AS assumed",
            "if(outcome = 'accepted' AND NOT removed, checkout_id, NULL) AS sold_at",
        )
    )
    matched_adds = adds.filter("assumed IS NOT NULL")
    matched_adds = checkpoint(
        _adjust_assumed_stock(
            matched_adds, matched_adds.filter("sold_at IS NOT NULL"), "-units"
        )
    )
    if rejected_dfs := list(_iter_refused_adds(matched_adds, scan_size)):
        matched_adds = _adjust_assumed_stock(
            matched_adds, reduce(DataFrame.unionByName, rejected_dfs), "units"
        )
    replayed = matched_adds.unionByName(
        adds.filter("assumed IS NULL")
    ).withColumnRenamed("assumed", "seen")
    return replayed.selectExpr(
        "event_id",
        "cart_id",
        "id_product",
        "cast(units * 0.001 AS decimal(15,3)) AS quantity",
        f"cast(seen * 0.001 AS {QUANTITY_SUM}) AS stock_seen",
        """CASE WHEN seen IS NULL THEN 'unknown_product'
                WHEN units IS NULL OR units <= 0 THEN 'bad_quantity'
                WHEN units > seen THEN 'over_stock'
                WHEN removed THEN 'removed'
                WHEN sold_at IS NULL THEN 'abandoned'
                ELSE 'sold' END AS outcome""",
    )


def _iter_refused_adds(adds: DataFrame, scan_size: int) -> Iterator[DataFrame]:
    """Yield the adds rejected for insufficient stock in each pass. ``assumed`` is the stock if all adds are sold."""
    unresolved = adds.filter("sold_at IS NOT NULL AND units > assumed").select(
        *_SCANNED_COLUMNS
    )
    while not unresolved.isEmpty():
        ranked = stage(
            number_rows_within_groups(
                unresolved, "place", ["id_product"], ["event_id"], keys_from=unresolved
            )
        )
        scanned = stage(_scan(ranked.filter(f"place <= {scan_size}")))
        remaining = ranked.filter(f"place > {scan_size}")
        if remaining.isEmpty():
            yield scanned.filter("units > seen")
            return
        remaining = lookup_join(
            remaining,
            scanned.groupBy("id_product").agg(F.expr("min(seen) AS seen")),
            "id_product",
        )
        rejected = scanned.unionByName(remaining).filter("units > seen")
        yield rejected
        adjusted = _adjust_assumed_stock(
            remaining.filter("units <= seen").select(*_SCANNED_COLUMNS),
            rejected,
            "units",
        )
        unresolved = stage(adjusted.filter("units > assumed"))


def _adjust_assumed_stock(
    adds: DataFrame, sales: DataFrame, delta_sql: str
) -> DataFrame:
    """Adjust each add's ``assumed`` stock by the running sum of ``delta_sql`` over the product's earlier ``sales``."""
    timeline = adds.selectExpr("*", "event_id AS moment").unionByName(
        sales.selectExpr(
            "id_product", "event_id", "sold_at AS moment", f"{delta_sql} AS change"
        ),
        allowMissingColumns=True,
    )
    cumulative = with_running_sums(
        timeline, ["id_product"], ["moment", "event_id"], keys_from=adds, moved="change"
    )
    return (
        cumulative.filter("change IS NULL")
        .withColumn("assumed", F.expr("assumed + moved"))
        .select(adds.columns)
    )


def _scan(adds: DataFrame) -> DataFrame:
    """Compute the actual stock (``seen``) from ``assumed``, the stock if all of these adds are accepted."""
    sorted_adds = adds.repartition("id_product").sortWithinPartitions(
        "id_product", "event_id"
    )
    return sorted_adds.mapInArrow(
        _scan_partition, StructType(list(adds.schema)).add("seen", "long")
    )


def _scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the stock at each add, restoring each rejected quantity from its cart's checkout onward."""
    current_product = None
    correction = 0
    pending_heap = []
    for batch in batches:
        stock_levels = []
        for product, event_id, units, sold_at, assumed in zip(
            *(batch[name].to_pylist() for name in _SCANNED_COLUMNS)
        ):
            if product != current_product:
                current_product = product
                correction = 0
                pending_heap = []
            while pending_heap and pending_heap[0][0] < event_id:
                correction += heapq.heappop(pending_heap)[1]
            stock = assumed + correction
            if units > stock:
                heapq.heappush(pending_heap, (sold_at, units))
            stock_levels.append(stock)
        yield batch.append_column("seen", pa.array(stock_levels, pa.int64()))


# Pickle the partition function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
