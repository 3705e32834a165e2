"""Exact frequent itemset mining over baskets of any size."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.sizes import spread
from tallyhouse.plans.staging import checkpoint, stage

# Baskets with more lines than this count as large, and their pairs are generated in tiles of about this size.
TILE_SIZE = 512
# Maximum number of large baskets per item that are probed instead of enumerated.
MAX_PROBED_BASKETS = 32


class _GroupedBaskets(NamedTuple):
    """Small baskets as one row of sorted ``items`` each, and any large ones as distinct ``(basket, item)`` rows."""

    small: DataFrame
    large: DataFrame | None


class Baskets:
    """Market baskets built from integer ``(basket, item)`` lines. Duplicate lines are counted once.

    Attributes:
        count: The number of baskets.
    """

    def __init__(self, lines: DataFrame, tile_size: int = TILE_SIZE) -> None:
        self._lines, self._tile_size = lines, tile_size
        self.count, max_size = (
            _basket_sizes(lines)
            .selectExpr("count(*)", "coalesce(max(size), 0)")
            .first()
        )
        self._large_sizes = (
            stage(_basket_sizes(lines).filter(f"size > {tile_size}"))
            if max_size > tile_size
            else None
        )

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs ``a < b`` that meet ``min_support``, with ``support``, ``support_a`` and ``support_b``."""
        baskets = self._gather(min_support)
        return self._pairs(
            baskets, _find_frequent_items(baskets, min_support), min_support
        )

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return ``(itemset, support)`` for every itemset that occurs in at least ``min_support`` baskets.

        After pairs, itemsets grow by one item per pass. Each row represents one itemset in one basket and lists its
        candidate extensions, so rows stay in their partitions and only partial counts are shuffled. Items are ordered
        by ascending support, which avoids extending the many baskets of a very frequent item.
        """
        baskets = self._gather(min_support)
        frequent_items = _find_frequent_items(baskets, min_support)
        pairs = stage(
            self._pairs(baskets, frequent_items, min_support).selectExpr(
                "array(if(support_a <= support_b, a, b)) AS itemset",
                "if(support_a <= support_b, b, a) AS item",
                "support",
            )
        )
        item_extensions = _collect_extensions(pairs).selectExpr(
            "itemset[0] AS item", "extensions"
        )

        levels = [
            frequent_items.selectExpr("array() AS itemset", "item", "support"),
            pairs,
        ]
        occurrences = _extend_itemsets(
            _collect_basket_rows(baskets, pairs).selectExpr(
                "array() AS itemset", "items"
            ),
            item_extensions,
        )
        while not levels[-1].isEmpty():
            occurrences = checkpoint(_extend_itemsets(occurrences, item_extensions))
            levels.append(
                stage(
                    _filter_by_min_support(
                        occurrences.selectExpr("itemset", "explode(items) AS item"),
                        min_support,
                    )
                )
            )
            occurrences = lookup_join(
                occurrences, _collect_extensions(levels[-1]), "itemset"
            ).selectExpr("itemset", "array_intersect(extensions, items) AS items")
        return reduce(DataFrame.union, levels).selectExpr(
            "sort_array(itemset || array(item)) AS itemset", "support"
        )

    def _gather(self, min_support: int) -> _GroupedBaskets:
        """Group lines into baskets, pruning items that have too few lines to be frequent."""
        candidate_items = stage(
            self._lines.groupBy("item").count().filter(f"count >= {min_support}")
        )
        lines = lookup_join(self._lines, candidate_items, "item", "left_semi")
        large = None
        if self._large_sizes is not None:
            large = stage(
                lookup_join(lines, self._large_sizes, "basket", "left_semi")
                .select("basket", "item")
                .distinct()
            )
            lines = lookup_join(lines, self._large_sizes, "basket", "left_anti")
        small = (
            spread(lines, "basket")
            .groupBy("basket")
            .agg(F.expr("sort_array(collect_set(item)) AS items"))
        )
        return _GroupedBaskets(checkpoint(small.select("items")), large)

    def _pairs(
        self, baskets: _GroupedBaskets, frequent_items: DataFrame, min_support: int
    ) -> DataFrame:
        if baskets.large is None:
            pair_counts = _filter_by_min_support(
                _pairs_from_small_baskets(baskets.small), min_support
            )
        else:
            pair_counts = _count_pairs_by_probing(baskets, min_support, self._tile_size)
        pairs = pair_counts.filter(f"support >= {min_support}")
        for side in "ab":
            item_support = frequent_items.selectExpr(
                f"item AS {side}", f"support AS support_{side}"
            )
            pairs = lookup_join(
                pairs,
                item_support,
                side,
                keys_from=self._lines.selectExpr(f"item AS {side}"),
            )
        return pairs.select("a", "b", "support", "support_a", "support_b")


def _basket_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("basket").agg(F.expr("count(*) AS size"))


def _filter_by_min_support(df: DataFrame, min_support: int) -> DataFrame:
    """Return the distinct rows that occur at least ``min_support`` times, with their count as ``support``."""
    return (
        df.groupBy(df.columns)
        .agg(F.expr("count(*) AS support"))
        .filter(f"support >= {min_support}")
    )


def _find_frequent_items(baskets: _GroupedBaskets, min_support: int) -> DataFrame:
    items = baskets.small.selectExpr("explode(items) AS item")
    return stage(
        _filter_by_min_support(
            (
                items
                if baskets.large is None
                else items.union(baskets.large.select("item"))
            ),
            min_support,
        )
    )


def _pairs_from_small_baskets(small_baskets: DataFrame) -> DataFrame:
    """Pair each item with the later ones in its basket. Pairs are counted map-side; only partial counts shuffle."""
    exploded = small_baskets.selectExpr("posexplode(items) AS (at, a)", "items")
    return exploded.selectExpr("a", "explode(slice(items, at + 2, size(items))) AS b")


def _pairs_from_tiles(tiles: DataFrame) -> DataFrame:
    return (
        tiles.selectExpr("explode(lefts) AS a", "rights")
        .selectExpr("a", "explode(rights) AS b")
        .filter("a < b")
    )


def _count_pairs_by_probing(
    baskets: _GroupedBaskets, min_support: int, tile_size: int
) -> DataFrame:
    """Compute exact support for all candidate pairs without collecting or pairing a whole large basket at once.

    A frequent pair must occur in at least one basket that is not among either item's ``min_support - 1`` largest
    (the prefix filter of Chaudhuri et al., 2006). Each item's lines in its largest baskets are therefore deferred and
    only probed for pairs found elsewhere. The rest of each large basket is split into tiles spread across all tasks.
    """
    deferred = stage(
        _top_baskets_per_item(baskets.large, min(min_support - 1, MAX_PROBED_BASKETS))
    )
    remaining = stage(baskets.large.join(deferred, ["basket", "item"], "left_anti"))
    cooccurrences = _pairs_from_small_baskets(baskets.small)
    if has_remaining := not remaining.isEmpty():
        cooccurrences = cooccurrences.union(
            _pairs_from_tiles(_split_into_tiles(remaining, tile_size))
        )

    pairs = _filter_by_min_support(cooccurrences, 1)
    for side in "ab":
        deferred_baskets = deferred.groupBy(F.expr(f"item AS {side}")).agg(
            F.expr("sort_array(collect_list(basket)) AS aside")
        )
        item_occurrences = baskets.small.selectExpr(f"explode(items) AS {side}")
        pairs = lookup_join(
            pairs,
            deferred_baskets,
            side,
            "left",
            bounded_by=deferred,
            keys_from=item_occurrences,
        ).selectExpr("* EXCEPT (aside)", f"coalesce(aside, array()) AS aside_{side}")
    pairs = pairs.withColumn(
        "support", F.expr("support + size(array_intersect(aside_a, aside_b))")
    )
    return _add_probed_support(stage(pairs), remaining) if has_remaining else pairs


def _top_baskets_per_item(large_baskets: DataFrame, k: int) -> DataFrame:
    """Return each item's rows in its ``k`` largest baskets. Spark applies the limit before the shuffle."""
    return (
        lookup_join(large_baskets, _basket_sizes(large_baskets), "basket")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY item ORDER BY size DESC, basket) AS place",
        )
        .filter(f"place <= {k}")
        .select("basket", "item")
    )


def _split_into_tiles(items: DataFrame, tile_size: int) -> DataFrame:
    """Hash each basket's items into chunks of about ``tile_size`` and return one tile per pair of chunks."""
    chunks = (
        lookup_join(items, _basket_sizes(items), "basket")
        .selectExpr("basket", "item", f"ceil(size / {tile_size}) AS chunks")
        .groupBy("basket", "chunks", F.expr("pmod(xxhash64(item), chunks) AS chunk"))
        .agg(F.expr("collect_list(item) AS items"))
    )
    chunk_ids_expr = "explode(sequence(0, chunks - 1))"
    tile_keys = ["basket", "row", "column"]
    left_chunks = chunks.selectExpr(
        "basket", "chunk AS row", f"{chunk_ids_expr} AS column", "items AS lefts"
    )
    right_chunks = chunks.selectExpr(
        "basket", f"{chunk_ids_expr} AS row", "chunk AS column", "items AS rights"
    )
    return spread(left_chunks.join(right_chunks, tile_keys), *tile_keys).select(
        "lefts", "rights"
    )


def _add_probed_support(pairs: DataFrame, remaining: DataFrame) -> DataFrame:
    """Add support from the baskets where one item of a pair was deferred and the other is in ``remaining``."""
    probes = pairs.selectExpr(
        "a", "b", "explode(array_except(aside_a, aside_b)) AS basket", "b AS item"
    ).union(pairs.selectExpr("a", "b", "explode(array_except(aside_b, aside_a))", "a"))
    hits = (
        lookup_join(probes, remaining, ["basket", "item"], "left_semi")
        .groupBy("a", "b")
        .count()
    )
    return pairs.join(hits, ["a", "b"], "left").selectExpr(
        "a", "b", "support + coalesce(count, 0) AS support"
    )


def _collect_basket_rows(baskets: _GroupedBaskets, pairs: DataFrame) -> DataFrame:
    """Return one row per basket. Large baskets keep only the items in frequent pairs, to bound the row size."""
    if baskets.large is None:
        return baskets.small
    paired_items = pairs.selectExpr(
        "explode(array(itemset[0], item)) AS item"
    ).distinct()
    pruned_lines = lookup_join(baskets.large, paired_items, "item", "left_semi")
    pruned_baskets = pruned_lines.groupBy("basket").agg(
        F.expr("sort_array(collect_list(item)) AS items")
    )
    return baskets.small.union(pruned_baskets.select("items"))


def _collect_extensions(level: DataFrame) -> DataFrame:
    return level.groupBy("itemset").agg(
        F.expr("sort_array(collect_list(item)) AS extensions")
    )


def _extend_itemsets(occurrences: DataFrame, item_extensions: DataFrame) -> DataFrame:
    """Extend each itemset by each of its ``items``, keeping the candidates that follow that item in a frequent pair."""
    exploded = occurrences.filter("size(items) > 1").selectExpr(
        "*", "explode(items) AS item"
    )
    return (
        lookup_join(exploded, item_extensions, "item")
        .selectExpr(
            "itemset || array(item) AS itemset",
            "array_intersect(extensions, items) AS items",
        )
        .filter("size(items) > 0")
    )
