"""Product catalog: listings, low-stock reporting, stock valuation and new product validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import to_decimal, to_integer
from tallyhouse.operators.joins import with_title
from tallyhouse.operators.keys import assign_keys
from tallyhouse.operators.ordering import top_k
from tallyhouse.retail.tables import PRICE, QUANTITY
from tallyhouse.sources.tables import get_submitted_forms

LOW_STOCK_SIZE = 5


def product_catalog(products: DataFrame) -> DataFrame:
    """Return every product with its price and stock, including sold-out products."""
    return products.select("id_product", "name_product", "price", "stock")


def low_stock(products: DataFrame, k: int = LOW_STOCK_SIZE) -> DataFrame:
    """Return the ``k`` products with the lowest stock, including zero and negative, breaking ties by lowest id."""
    return top_k(
        products.select("id_product", "name_product", "stock"),
        "place",
        k,
        "stock",
        "id_product",
    )


def stock_valuation(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the product count, sold-out count and value of positive stock per category id.

    Ids missing from ``categories`` are included.
    """
    per_category = products.groupBy("id_category").agg(
        F.expr("count(*) AS product_count"),
        F.expr("count_if(stock <= 0) AS sold_out"),
        F.expr("sum(price * greatest(stock, 0)) AS stock_value"),
    )
    return with_title(
        per_category, categories, "id_category", "category", "left"
    ).select("id_category", "category", "product_count", "sold_out", "stock_value")


def new_products(form_entries: DataFrame, products: DataFrame) -> DataFrame:
    """Parse and validate every 'new_product' form. Those with an ``outcome`` of 'added' get the next product ids.

    Negative values, duplicate names and unknown categories are not rejected.
    """
    forms = get_submitted_forms(
        form_entries,
        "new_product",
        "name_product",
        "typed_price",
        "typed_category",
        "typed_quantity",
    )
    validated = forms.selectExpr(
        "entry_id",
        "name_product",
        f"{to_decimal('typed_price', PRICE)} AS price",
        f"{to_integer('typed_category')} AS id_category",
        f"{to_decimal('typed_quantity', QUANTITY)} AS stock",
    ).selectExpr(
        "*",
        """CASE WHEN price IS NULL THEN 'bad_price'
                WHEN id_category IS NULL THEN 'bad_category'
                WHEN stock IS NULL THEN 'bad_stock'
                WHEN coalesce(name_product, '') = '' THEN 'empty_name'
                ELSE 'added' END AS outcome""",
    )
    return assign_keys(
        validated, "id_product", ["entry_id"], after=products, where="outcome = 'added'"
    )
