"""Near-duplicate detection using an exact Jaccard join with adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Under a global shingle ordering, two similar sets must share a shingle in their prefixes. If both prefixes are extended
by ``m - 1``, they must share ``m``. Each text's prefix length is chosen by estimated cost (see ``shingle_prefixes``),
the prefixes are joined, and only pairs with enough prefix matches are verified against their full sets.

Large clusters are connected without enumerating all their pairs. Exact duplicates enter the join only once. If a
shingle has a hot posting list, each text is first compared with one pivot from the list and, if it is not similar
enough, with a few secondary pivots that are missing the same shingles of that pivot. The full join then skips pairs
that are already connected or are ruled out by the length and positional filters, and splits long posting lists into
tiles. The cost remains quadratic, though distributed across all tasks, for a large group of texts whose pairwise
similarity is just below the threshold.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.shingle_prefixes import (
    TEXT_BYTES_PER_SHARD,
    build_ordered_shingle_sets,
)
from tallyhouse.operators.components import contract_to_stars
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.sizes import task_count
from tallyhouse.plans.staging import stage

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# A posting list is hot if more than this many texts are outside its largest component.
FEW_OUTLIERS_THRESHOLD = 4
NUM_SECONDARY_PIVOTS = 3
TEXTS_PER_TILE = 128
SIZE_BANDS_PER_DOUBLING = 32

_ENTRY = "struct(size, node, component, reach, matches)"
_CANDIDATE_CONDITION = (
    "other.component != component AND other.size <= reach AND size <= other.reach"
)


def cluster_similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Each text is lowercased (ASCII only) and converted to a set of shingles of ``shingle_words`` words; a shorter text
    is a single shingle. Two texts are connected if their Jaccard similarity is at least ``min_percent`` percent.
    Shingles are compared by 64-bit hash, so two sets of size ``n`` have a collision probability of about
    ``n * n / 2^64``.

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows are preserved, and empty
    input produces empty output. ``component_id`` is null only if no row in the component has an ID. A very long text is
    shingled in full by a single task, using about 20 times its size in memory.
    """
    if shingle_words < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is from 1 to 100 percent."
        )
    text = text_or_empty().cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        text.alias("text"),
    )
    doc_keys = stage(
        texts.selectExpr("doc_id", "text_key", "octet_length(text) AS bytes")
    )
    num_shards = max(
        task_count(docs),
        (doc_keys.select(F.sum("bytes")).first()[0] or 0) // TEXT_BYTES_PER_SHARD + 1,
    )
    shingle_sets = stage(
        build_ordered_shingle_sets(texts, num_shards, shingle_words, min_percent)
    )

    clustered = stage(
        shingle_sets.join(
            _find_components(shingle_sets.filter("size(prefix) > 0"), min_percent),
            "node",
            "left",
        )
        .join(
            doc_keys.groupBy("text_key").agg(F.min("doc_id").alias("first_id")),
            "text_key",
        )
        .selectExpr(
            "text_key", "size", "first_id", "coalesce(component, node) AS component"
        )
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("group_id")
    )
    return lookup_join(
        doc_keys,
        lookup_join(clustered, component_ids, "component"),
        "text_key",
        row_id="doc_id",
    ).selectExpr(
        "doc_id", "size AS n_shingles", "if(size > 0, group_id, doc_id) AS component_id"
    )


def _find_components(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge in the similarity graph."""
    labels = shingle_sets.sparkSession.sql(
        "SELECT 0L AS node, 0L AS component WHERE false"
    )
    unresolved_pair_counts = []
    posting_count = shingle_sets.selectExpr("sum(size(prefix))").first()[0] or 0
    for iteration in count():
        postings = _build_prefix_index(shingle_sets, labels, min_percent)
        posting_lists = stage(_unresolved_posting_lists(postings, iteration))
        hot_lists = posting_lists.filter(f"outsiders > {FEW_OUTLIERS_THRESHOLD}")
        unresolved_pair_counts.append(
            hot_lists.selectExpr(
                "sum(double(outsiders) * (insiders + outsiders))"
            ).first()[0]
            or 0
        )
        # Pivots are only an optimization. While many pairs remain, run two rounds, then more if each halves the count.
        if unresolved_pair_counts[-1] <= FEW_OUTLIERS_THRESHOLD * posting_count or (
            iteration >= 2
            and 2 * unresolved_pair_counts[-1] > unresolved_pair_counts[-2]
        ):
            break
        with_pivots = lookup_join(
            postings,
            hot_lists.selectExpr("shingle", "leader AS other"),
            "shingle",
            row_id="node",
        )
        pivot_pairs = (
            with_pivots.filter(_CANDIDATE_CONDITION)
            .groupBy("node")
            .agg(F.mode("other.node", deterministic=True).alias("other"))
        )
        scored_pairs = _verify_pairs(pivot_pairs, shingle_sets, min_percent)
        labels = _merged(
            labels,
            scored_pairs.union(
                _verify_pairs(
                    _pair_with_secondary_pivots(scored_pairs), shingle_sets, min_percent
                )
            ),
        )
    unresolved = stage(
        lookup_join(
            postings,
            posting_lists.select("shingle"),
            "shingle",
            "left_semi",
            row_id="node",
        )
    )
    return _merged(
        labels,
        _verify_pairs(
            _select_candidate_pairs(_find_prefix_matches(unresolved, min_percent)),
            shingle_sets,
            min_percent,
        ),
    )


def _build_prefix_index(
    shingle_sets: DataFrame, labels: DataFrame, min_percent: int
) -> DataFrame:
    """Build an inverted index with one posting per node and prefix ``shingle``.

    ``reach`` is the positional filter bound: the size of the largest set for which this shingle can be one of the first
    matches.
    """
    max_overlap_expr = "size - own - greatest(0, place - matches + 1)"
    return (
        shingle_sets.join(labels, "node", "left")
        .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        .selectExpr(
            "shingle",
            "node",
            "coalesce(component, node) AS component",
            "size",
            "own",
            "matches",
            f"({max_overlap_expr}) * {100 + min_percent} div {min_percent} - size AS reach",
        )
    )


def _unresolved_posting_lists(postings: DataFrame, iteration: int) -> DataFrame:
    """Return the shingles that span multiple components, each with a pivot in the ``leader`` column.

    The first iteration picks the posting with the largest ``reach`` relative to its size. Later iterations count and
    sample only postings that can match a set of their own size, since the others add little cost to the full join.
    """
    count_condition = "size <= reach" if iteration else "true"
    priority_expr = (
        f"struct(size > reach, xxhash64(node, {iteration}))"
        if iteration
        else "size / reach"
    )
    return (
        postings.groupBy("shingle", "component")
        .agg(
            F.expr(f"count_if({count_condition}) AS members"),
            F.expr(f"min(struct({priority_expr}, {_ENTRY} AS entry)) AS first"),
        )
        .groupBy("shingle")
        .agg(
            *_component_split_counts(),
            F.expr("min(first).entry AS leader"),
            F.expr("count(*) AS components"),
        )
        .filter("components > 1")
    )


def _pair_with_secondary_pivots(scored_pairs: DataFrame) -> DataFrame:
    """Pair each text that did not match its pivot with a few texts closer to the pivot that lack the same shingles."""
    missing_shingles = scored_pairs.selectExpr(
        "node", "other AS leader", "is_link", "distance", "explode(lacked) AS shingle"
    )
    secondary_pivots = missing_shingles.groupBy("leader", "shingle").agg(
        F.expr("min(struct(distance, node)) AS deputy")
    )
    rank_window = "PARTITION BY node ORDER BY deputy.distance - 2 * count, deputy.node"
    return (
        lookup_join(
            missing_shingles.filter("NOT is_link"),
            secondary_pivots,
            ["leader", "shingle"],
            row_id="node",
        )
        .filter("deputy.node != node")
        .groupBy("node", "deputy")
        .count()
        .selectExpr(
            "node",
            "deputy.node AS other",
            f"row_number() OVER ({rank_window}) AS place",
        )
        .filter(f"place <= {NUM_SECONDARY_PIVOTS}")
        .drop("place")
    )


def _component_split_counts() -> list[Column]:
    """Return aggregates that count the postings inside and outside a posting list's largest component."""
    return [
        F.expr("max(members) AS insiders"),
        F.expr("sum(members) - max(members) AS outsiders"),
    ]


def _find_prefix_matches(postings: DataFrame, min_percent: int) -> DataFrame:
    """Join each posting to every ``other`` posting of its shingle that has a smaller set and could yield a new edge.

    Each posting list is split into bands by set size, and each band into tiles. Tiles of the largest (``main``)
    component have negative IDs and are only probed by postings from other components.
    """
    band_keys = ["shingle", "band"]
    build_side = postings.filter("size <= reach").selectExpr(
        "*", f"{_size_band('size')} AS band"
    )
    size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    band_stats = stage(
        build_side.groupBy(*band_keys, "component")
        .agg(F.count("*").alias("members"), *size_bounds)
        .groupBy(band_keys)
        .agg(
            F.expr("max(struct(members, component)).component AS main"),
            *_component_split_counts(),
            *size_bounds,
        )
        .withColumnsRenamed({"size": "least_size", "reach": "most_reach"})
        .withColumns(
            {
                count_col: F.ceil(F.col(count_col) / TEXTS_PER_TILE)
                for count_col in ("insiders", "outsiders")
            }
        )
        .withColumnsRenamed({"insiders": "main_tiles", "outsiders": "other_tiles"})
    )
    tile_expr = "if(component = main, -1 - pmod(hash(node), main_tiles), pmod(hash(node), other_tiles))"
    tiles = (
        lookup_join(build_side, band_stats, band_keys, row_id="node")
        .groupBy(*band_keys, F.expr(f"{tile_expr} AS tile"))
        .agg(F.expr(f"collect_list({_ENTRY}) AS others"))
    )
    bands_expr = f"sequence({_size_band(f'(size * {min_percent} + 99) div 100')}, {_size_band('least(size, reach)')})"
    probes = postings.selectExpr("*", f"explode({bands_expr}) AS band")
    tile_probes = stage(
        lookup_join(probes, band_stats, band_keys, row_id="node")
        .filter(
            "least_size <= reach AND size <= most_reach AND (component != main OR other_tiles > 0)"
        )
        .selectExpr(
            *probes.columns,
            "explode(sequence(if(component = main, 0, -main_tiles), other_tiles - 1)) AS tile",
        )
    )
    matches_expr = (
        f"filter(others, other -> {_CANDIDATE_CONDITION} AND other < {_ENTRY})"
    )
    return lookup_join(
        tile_probes, tiles, [*band_keys, "tile"], row_id="node"
    ).selectExpr("*", f"explode({matches_expr}) AS other")


def _size_band(size_expr: str) -> str:
    return f"int(log2({size_expr}) * {SIZE_BANDS_PER_DOUBLING})"


def _select_candidate_pairs(prefix_matches: DataFrame) -> DataFrame:
    """Return the (``node``, ``other``) pairs that share at least the required number of prefix shingles."""
    pairs = prefix_matches.selectExpr(
        "node", "other.node AS other", "least(matches, other.matches) AS needed"
    )
    return (
        pairs.groupBy(pairs.columns)
        .count()
        .filter("count >= needed")
        .select("node", "other")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Compare the full shingle sets of the pairs that pass the prefix filter.

    Adds ``is_link`` (whether the pair meets the similarity threshold), ``distance`` (the size of the symmetric
    difference) and ``lacked`` (the ``shared`` shingles of ``other`` that are missing from ``node``).
    """
    pairs = stage(pairs)
    full_sets = shingle_sets.selectExpr(
        "node", "struct(size, matches, size(prefix) AS probed, shared) AS mine"
    )
    joined = lookup_join(pairs, full_sets, "node")
    joined = lookup_join(
        joined,
        full_sets.toDF("other", "theirs"),
        "other",
        keys_from=pairs,
        row_id="node",
    )
    prefixes = (
        "slice(mine.shared, 1, mine.probed), slice(theirs.shared, 1, theirs.probed)"
    )
    return stage(
        joined.filter(
            f"size(array_intersect({prefixes})) >= least(mine.matches, theirs.matches)"
        )
        .selectExpr(
            "*",
            "array_except(theirs.shared, mine.shared) AS lacked",
            "mine.size + theirs.size AS sizes",
        )
        .selectExpr("*", "size(theirs.shared) - size(lacked) AS overlap")
        .selectExpr(
            "node",
            "other",
            f"100L * overlap >= {min_percent} * (sizes - overlap) AS is_link",
            "sizes - 2 * overlap AS distance",
            "lacked",
        )
    )


def _merged(labels: DataFrame, scored_pairs: DataFrame) -> DataFrame:
    edges = scored_pairs.filter("is_link").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    return (
        labels
        if edges.isEmpty()
        else stage(contract_to_stars(edges.union(labels.filter("node != component"))))
    )
