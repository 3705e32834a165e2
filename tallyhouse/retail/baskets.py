"""Market basket analysis. A basket is the set of products with a positive quantity under one receipt id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.itemsets import Baskets


def basket_pairs(sale_items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrence to that expected if the products were independent.
    """
    baskets = _baskets(sale_items)
    return baskets.frequent_pairs(min_baskets).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "support AS together",
        "support_a AS baskets_a",
        "support_b AS baskets_b",
        f"support * {baskets.count}D / (double(support_a) * support_b) AS lift",
    )


def frequent_baskets(
    sale_items: DataFrame, min_baskets: int = 10, support_divisor: int = 1000
) -> DataFrame:
    """Return frequent itemsets of any size.

    An itemset must occur in at least ``min_baskets`` baskets and in at least ``1 / support_divisor`` of all baskets.
    """
    baskets = _baskets(sale_items)
    min_support = max(
        min_baskets, (baskets.count + support_divisor - 1) // support_divisor
    )
    return baskets.frequent_sets(min_support).selectExpr(
        "array_join(cast(itemset AS array<string>), ',') AS product_ids",
        "size(itemset) AS set_size",
        "support AS baskets",
        f"try_divide(support, {baskets.count}) AS support",
    )


def _baskets(sale_items: DataFrame) -> Baskets:
    # The sale id distinguishes duplicate lines, so a salted join can distribute them across partitions too.
    return Baskets(
        sale_items.filter("quantity > 0").selectExpr(
            "id_sale", "id_check AS basket", "id_product AS item"
        )
    )
