"""Fuzzy matching of product names to find duplicate catalog entries.

Two names match if they have the same word and number tokens, ignoring order, case, whitespace, punctuation, Unicode
normalization form and homoglyphs. If a name has several numbers, each must also be adjacent to the same words, on
either side, to distinguish six two-litre bottles from two six-litre bottles.

An edit distance of one in a single word may be a typo or a different word. It is treated as a typo if the rest of the
name, the category and the price all match. A substitution often produces a different word, so in that case the rest of
the name must also contain a word. All rules are pairwise, so a match does not depend on the size of the catalog.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.spelling import min_within_one_edit
from tallyhouse.plans.staging import stage
from tallyhouse.retail.sales import sold_quantities
from tallyhouse.retail.tables import QUANTITY_SUM

# Latin letters that look like Cyrillic ones in upper or lower case, and their Cyrillic counterparts.
LATIN_HOMOGLYPHS = "abcehkmoptxy"
CYRILLIC_HOMOGLYPHS = "авсенкмортху"
# Maximum length of a code, such as a unit or size. Distinct codes can differ by a single letter: 'л' and 'мл'.
CODE_LENGTH = 3

_WORD_OR_NUMBER = r"\p{L}+|[0-9]+(?:[.,][0-9]+)?%?|[%+]"
# A name's tokens, each paired with its adjacent numbers, sorted so that word order does not matter.
_TERMS = """sort_array(transform(words, (word, at) ->
    struct(word, concat_ws(' ', sort_array(array(get(numbers, at - 1), get(numbers, at + 1)))) AS ties)))"""


def match_product_names(products: DataFrame) -> DataFrame:
    """Assign each product to a cluster of products with matching names.

    ``match_id`` is the cluster's lowest product id and ``matched_name`` its most frequent spelling (the earliest on a
    tie). ``match_size`` and ``spellings`` count its products and distinct names.
    """
    spellings = stage(
        products.groupBy("name_product")
        .agg(F.expr("count(*) AS uses"), F.expr("min(id_product) AS first_id"))
        .withColumn("folded", _decompose(F.col("name_product")))
        .selectExpr("* EXCEPT (folded)", f"{_words('folded')} AS words")
        .selectExpr(
            "*",
            "transform(words, word -> if(word RLIKE '^[0-9]', word, NULL)) AS numbers",
        )
        .selectExpr(
            "* EXCEPT (numbers)",
            "if(array_min(numbers) < array_max(numbers), numbers, array()) AS numbers",
        )
        .selectExpr("* EXCEPT (words, numbers)", f"{_TERMS} AS terms")
        # A name with no tokens matches only itself.
        .selectExpr(
            "*", "if(size(terms) > 0, to_json(terms), name_product) AS name_key"
        )
    )
    nodes = spellings.groupBy("name_key").agg(F.expr("min(first_id) AS node"))
    name_nodes = stage(
        lookup_join(spellings, nodes, "name_key", row_id="first_id").drop("name_key")
    )
    keyed = lookup_join(
        name_nodes,
        stage(connected_components(_find_typo_edges(name_nodes, products))),
        "node",
        "left",
        row_id="first_id",
    )
    keyed = keyed.selectExpr(
        "name_product", "uses", "first_id", "coalesce(component, node) AS match_key"
    )
    clusters = keyed.groupBy("match_key").agg(
        F.expr("min(first_id) AS match_id"),
        F.expr("min_by(name_product, struct(-uses, first_id)) AS matched_name"),
        F.expr("sum(uses) AS match_size"),
        F.expr("count(*) AS spellings"),
    )
    return lookup_join(
        products, lookup_join(keyed, clusters, "match_key"), "name_product"
    ).select(
        "id_product",
        "name_product",
        "match_id",
        "matched_name",
        "match_size",
        "spellings",
    )


def matched_product_revenue(sale_items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate quantity and revenue per cluster of matching names, using each product's own price."""
    return (
        sold_quantities(sale_items)
        .join(products.select("id_product", "price"), "id_product")
        .join(match_product_names(products), "id_product")
        .groupBy("match_id", "matched_name", "spellings")
        .agg(
            F.expr(f"cast(sum(sold) AS {QUANTITY_SUM}) AS total_qty"),
            F.expr("sum(sold * price) AS total_sum"),
        )
    )


def _decompose(text: Column) -> Column:
    """Apply Unicode NFKD normalization, which Spark has no built-in function for."""
    return F.arrow_udf(lambda texts: pc.utf8_normalize(texts, "NFKD"), "string")(text)


def _words(decomposed: str) -> str:
    """Build SQL that tokenizes text, stripping diacritics and invisible characters: 'ё' becomes 'е', but 'й' is kept."""
    lowercased = f"replace(lower({decomposed}), 'и\N{COMBINING BREVE}', 'й')"
    stripped = rf"regexp_replace({lowercased}, r'[\p{{M}}\p{{Cf}}]', '')"
    normalized = (
        f"translate({stripped}, '{LATIN_HOMOGLYPHS},', '{CYRILLIC_HOMOGLYPHS}.')"
    )
    return f"regexp_extract_all(regexp_replace({normalized}, '(?<=[0-9]) +%', '%'), r'{_WORD_OR_NUMBER}', 0)"


def _find_typo_edges(name_nodes: DataFrame, products: DataFrame) -> DataFrame:
    """Return edges between names that differ by a typo, partitioned by numeric tokens since linked names share them."""
    is_word = rf"RLIKE r'^\p{{L}}{{{CODE_LENGTH + 1}}}'"
    # Sum the term hashes so that hashing the rest of a name takes one subtraction per word.
    hashed = name_nodes.selectExpr(
        "name_product",
        "node",
        "terms",
        "aggregate(terms, cast(0 AS decimal(38,0)), (total, term) -> total + xxhash64(term)) AS total",
        f"size(filter(terms, term -> term.word {is_word})) AS word_count",
        "xxhash64(size(terms), filter(terms.word, word -> word RLIKE '^[0-9]')) AS part",
    )
    candidates = lookup_join(
        products.select("name_product", "id_category", "price").distinct(),
        hashed,
        "name_product",
    )
    words = (
        candidates.selectExpr("*", "explode(terms) AS term")
        .filter(rf"term.word RLIKE r'^\p{{L}}{{{CODE_LENGTH}}}'")
        .selectExpr(
            "term.word",
            "to_json(struct(total - xxhash64(term) AS rest, term.ties, id_category, price)) AS setting",
            "struct(length(term.word) AS letters, node, word_count, part) AS entry",
        )
    )
    edges = min_within_one_edit(stage(words.distinct()), "word", "entry", ["setting"])
    allows_substitution = f"value.letters > {CODE_LENGTH} AND value.word_count > 1"
    return edges.filter(
        f"value.letters > lowest.letters OR ({allows_substitution})"
    ).selectExpr(
        "value.part",
        "greatest(value.node, lowest.node) AS high",
        "least(value.node, lowest.node) AS low",
    )
