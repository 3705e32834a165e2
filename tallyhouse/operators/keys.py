"""Sequential surrogate keys that continue from a table's maximum key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans.overlap import run_concurrently


def get_max_key(table: DataFrame, key: str, known_key: int | None = None) -> int:
    """Return the maximum ``key`` in ``table``, or 0 if it is empty.

    Passing a previously seen key as ``known_key`` lets the Parquet reader skip lower keys. It never changes the result.
    """
    keys_desc = table.select(key).orderBy(F.desc(key))
    max_row = (
        known_key is not None and keys_desc.filter(F.col(key) >= known_key).first()
    ) or keys_desc.first()
    return (max_row[0] or 0) if max_row else 0


def assign_keys(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    after: DataFrame | None = None,
    where: str | None = None,
) -> DataFrame:
    """Assign consecutive ``key`` values in ``order``, starting at 1 or following the maximum key in ``after``.

    If ``where`` is given, only rows matching that SQL condition get a key. Other rows are kept with a null key.
    """
    if where is not None:
        df, order = df.selectExpr("*", f"({where}) IS NOT TRUE AS _keyless"), [
            "_keyless",
            *order,
        ]
    numbered_df, max_key = run_concurrently(
        df.sparkSession,
        lambda: number_rows(df, key, order),
        lambda: 0 if after is None else get_max_key(after, key),
    )
    skip_condition = "false" if where is None else "_keyless"
    return numbered_df.withColumn(
        key, F.expr(f"if({skip_condition}, NULL, {key} + {max_key}L)")
    ).drop("_keyless")


def get_or_create(
    lookup_df: DataFrame, requests: DataFrame, name_col: str, order: str
) -> DataFrame:
    """Resolve the names in ``requests`` against an ``(id, title)`` lookup table, generating ids for new names.

    Returns one row per distinct non-null name, with ``title``, ``id``, ``created`` and ``first_request`` (the minimum
    of the SQL expression ``order``). An existing name resolves to its minimum id. New names get ids following the
    table's maximum id, in order of first request.
    """
    requested = (
        requests.filter(f"{name_col} IS NOT NULL")
        .groupBy(F.col(name_col).alias("title"))
        .agg(F.expr(f"min({order}) AS first_request"))
    )
    existing = lookup_df.groupBy("title").agg(F.expr("min(id) AS listed_id"))
    names = requested.join(existing, "title", "left")
    return assign_keys(
        names, "id", ["first_request"], after=lookup_df, where="listed_id IS NULL"
    ).selectExpr(
        "coalesce(listed_id, id) AS id",
        "title",
        "listed_id IS NULL AS created",
        "first_request",
    )
