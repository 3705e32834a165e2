"""Insert-or-ignore: load rows into a keyed table without modifying existing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, near_keys
from tallyhouse.operators.ordering import number_rows_within_groups


def insert_ignore(
    existing: DataFrame,
    incoming: DataFrame,
    *,
    table: str,
    key: str,
    order: Sequence[str],
) -> DataFrame:
    """Determine the insert outcome of valid ``incoming`` rows, for any number of tables in one pass.

    ``existing`` holds the stored keys, without duplicates. In both inputs, the ``table`` column identifies the target
    table. Returns ``incoming`` with an ``outcome`` column:

    * 'key_stored': ignored because the key already exists.
    * 'key_repeated': ignored because an incoming row earlier in ``order`` has the same key.
    * 'loaded': inserted with the key it supplied.
    * 'generated': the row had no key and is assigned one, in ``order``, following the maximum stored or loaded key.
      A generated key therefore never conflicts with a supplied one.
    """
    join_keys = [table, key]
    sort_key = f"struct({', '.join(order)})"
    existing = existing.select(*join_keys)
    keyed = incoming.filter(f"{key} IS NOT NULL")

    first_per_key = keyed.groupBy(*join_keys).agg(F.expr(f"min({sort_key}) AS _first"))
    # An inner join lets Spark broadcast a small incoming batch, so the existing keys are scanned but not shuffled.
    conflicts = (
        near_keys(existing, keyed, key)
        .join(first_per_key.select(*join_keys), join_keys)
        .selectExpr("*", "true AS _taken")
    )
    outcome_expr = f"CASE WHEN _taken THEN 'key_stored' WHEN _first = {sort_key} THEN 'loaded' ELSE 'key_repeated' END"
    classified = lookup_join(
        keyed, first_per_key.join(conflicts, join_keys, "left"), join_keys
    ).selectExpr(*incoming.columns, f"{outcome_expr} AS outcome")

    max_keys = (
        existing.unionByName(keyed.select(*join_keys))
        .groupBy(table)
        .agg(F.expr(f"max({key}) AS _highest"))
    )
    keyless = incoming.filter(f"{key} IS NULL")
    generated = (
        number_rows_within_groups(keyless, "_number", [table], order, keys_from=keyless)
        .join(F.broadcast(max_keys), table, "left")  # one row per table
        .withColumn(key, F.expr("coalesce(_highest, 0) + _number"))
        .selectExpr(*incoming.columns, "'generated' AS outcome")
    )
    return classified.unionByName(generated)
