import random
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import Baskets
from tallyhouse.operators.joins import lookup_min_key, lookup_join
from tallyhouse.operators.keys import assign_keys, get_or_create
from tallyhouse.operators.merge import insert_ignore
from tallyhouse.operators.ordering import (
    number_rows,
    number_rows_within_groups,
    rank_within,
    with_running_sums,
    top_k,
    with_previous_row,
)
from tallyhouse.operators.spelling import min_within_one_edit
from tallyhouse.plans import sizes
from tallyhouse.plans.skew import hot_key_predicate
from tests import plain
from tests.compare import assert_same_rows, to_tuples
from tests.tables import create_dataframe


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a DataFrame with many tied values, in which a null group and a large group each span several partitions."""
    rng = random.Random(0)
    rows = [
        (
            key,
            rng.choice([None, 5, 5, rng.randrange(40)]),
            rng.choice([3, 3, 3, key % 7]),
        )
        for key in range(600)
    ]
    rng.shuffle(rows)
    return create_dataframe(spark, "id bigint, team bigint, value bigint", rows)


def test_number_rows(skewed):
    numbered_df = number_rows(skewed, "n", [F.desc("id")])
    assert_same_rows(
        numbered_df.select("id", "n"), [(key, 600 - key) for key in range(600)]
    )


@pytest.mark.parametrize("by", [["team"], ["team", "value"], []])
def test_range_partitioned_windows_match_native_windows(skewed, by):
    window = Window.partitionBy(*by).orderBy("id")
    assert_same_rows(
        number_rows_within_groups(skewed, "n", by, ["id"]),
        skewed.select("*", F.row_number().over(window)),
    )
    assert_same_rows(
        with_running_sums(skewed, by, ["id"], total="value", odd="id % 2"),
        skewed.select(
            "*", F.sum("value").over(window), F.expr("sum(id % 2)").over(window)
        ),
    )
    assert_same_rows(
        with_previous_row(skewed, "before", ["id"], by, ["id"]).select(
            "id", "before.id"
        ),
        skewed.select("id", F.lag("id").over(window)),
    )


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_are_correct_across_partitions(skewed, descending):
    sort_order = F.desc("value") if descending else F.asc("value")
    team_window = Window.partitionBy("team")
    expected_df = skewed.select(
        "*",
        F.row_number().over(team_window.orderBy(sort_order, "id")),
        F.rank().over(team_window.orderBy(sort_order)),
    )
    assert_same_rows(
        rank_within(skewed, ["team"], "value", "id", descending), expected_df
    )


def test_top_k_returns_all_rows_when_fewer_than_k(spark):
    df = create_dataframe(spark, "id bigint, value bigint", [(3, 1), (1, 0), (2, 1)])
    assert to_tuples(top_k(df, "place", 5, "-value", "id")) == [
        (1, 2, 1),
        (2, 3, 1),
        (3, 1, 0),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(spark, skewed, how):
    lookup_df = create_dataframe(
        spark,
        "team int, label string",
        [(None, "none"), *((team, str(team)) for team in range(5, 30))],
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, "team", how), skewed.join(lookup_df, "team", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(sizes, "TINY_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(120_000).selectExpr("id", "if(id % 2 = 0, 7, id % 1000) AS key")
    joined_df = lookup_join(df, spark.range(1000).toDF("key"), "key")
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 30_000


def test_lookup_join_salts_by_row_id_only(spark, as_if_large):
    def get_partition_ids(points_expr: str) -> dict:
        df = (
            spark.range(400)
            .selectExpr("id", "7L AS key", f"{points_expr} AS points")
            .checkpoint()
        )
        joined_df = lookup_join(df, spark.range(9).toDF("key"), "key", row_id="id")
        return dict(joined_df.select("id", F.spark_partition_id()).collect())

    partition_ids = get_partition_ids("1")
    assert (
        partition_ids == get_partition_ids("id % 5")
        and max(Counter(partition_ids.values()).values()) < 120
    )


def test_hot_key_predicate_detects_any_number_of_hot_keys(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "200"})
    df = spark.range(30_000).selectExpr("id % 300 AS key")
    assert df.filter(hot_key_predicate(df, ["key"])).count() == 30_000


def test_lookup_min_key_returns_lowest_key_and_never_matches_null(spark):
    people_df = create_dataframe(
        spark, "id bigint, name string", [(9, "a"), (4, "a"), (1, None)]
    )
    names_df = create_dataframe(spark, "who string", [("a",), ("A",), (None,)])
    result_df = lookup_min_key(
        names_df, people_df, on="who", column="name", key="id", into="found"
    )
    assert_same_rows(result_df, [("a", 4), ("A", None), (None, None)])


def test_assign_keys_skips_rows_not_matching_predicate(skewed):
    existing_df = skewed.selectExpr("least(id, 10) AS key")
    keyed_rows = (
        assign_keys(skewed, "key", ["id"], after=existing_df, where="team = 5")
        .orderBy("id")
        .collect()
    )
    assigned_keys = [row.key for row in keyed_rows if row.team == 5]
    assert assigned_keys == list(range(11, 11 + len(assigned_keys)))
    assert {row.key for row in keyed_rows if row.team != 5} == {None}


def test_get_or_create(spark):
    existing_df = create_dataframe(
        spark, "id bigint, title string", [(7, "old"), (3, "old"), (8, None)]
    )
    requests_df = create_dataframe(
        spark,
        "n bigint, name string",
        [(4, "a"), (2, "z"), (9, "z"), (1, "old"), (0, None)],
    )
    expected = [(3, "old", False, 1), (9, "z", True, 2), (10, "a", True, 4)]
    assert_same_rows(get_or_create(existing_df, requests_df, "name", "n"), expected)


def test_insert_ignore(spark):
    existing_df = create_dataframe(spark, "t string, key bigint", [("x", 1), ("y", 50)])
    rows = [
        ("x", None, 1),
        ("x", 1, 2),
        ("x", 2, 4),
        ("x", 2, 3),
        ("x", None, 5),
        ("y", 1, 6),
        ("z", None, 7),
    ]
    merged_df = insert_ignore(
        existing_df,
        create_dataframe(spark, "t string, key bigint, n int", rows),
        table="t",
        key="key",
        order=["n"],
    )
    assert to_tuples(merged_df.orderBy("n").select("key", "outcome")) == [
        (3, "generated"),
        (1, "key_stored"),
        (2, "loaded"),
        (2, "key_repeated"),
        (4, "generated"),
        (1, "loaded"),
        (1, "generated"),
    ]


def reference_connected_components(edges) -> dict:
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.mark.parametrize("limit", [20, 1000])
def test_connected_components_of_long_chains_and_star_graphs(spark, limit):
    rng = random.Random(1)
    chain = rng.sample(range(-40, 40), 80)
    subgraphs = [
        list(zip(chain, chain[1:])),
        [(199, leaf) for leaf in range(100, 150)],
        [(201, 202), (203, 202), (205, 204)],
    ]
    edges = [
        (subgraph_id, max(edge), min(edge))
        for subgraph_id, subgraph in enumerate(subgraphs)
        for edge in subgraph
    ]
    components_df = connected_components(
        create_dataframe(spark, "part bigint, high bigint, low bigint", edges), limit
    )
    assert_same_rows(
        components_df,
        reference_connected_components([edge[1:] for edge in edges]).items(),
    )


def is_within_one_edit(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def test_one_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    rng = random.Random(2)
    texts = sorted(
        {
            "",
            *(
                "".join(rng.choices("aб🙂_", k=rng.choice([1, 5, 6, 7])))
                for _ in range(300)
            ),
        }
    )
    df = create_dataframe(spark, "id bigint, text string", enumerate(texts))
    pairs = [
        (high, low)
        for low, high in combinations(range(len(texts)), 2)
        if is_within_one_edit(texts[low], texts[high])
    ]
    edges = to_tuples(min_within_one_edit(df, "text", "id"))
    assert set(edges) <= set(pairs)
    assert reference_connected_components(edges) == reference_connected_components(
        pairs
    )


def test_long_strings_are_compared_without_truncation(spark):
    prefix = "ля" * 100_000
    texts = [
        prefix + "a",
        prefix + "b",
        prefix + "cd",
        "я" * 1_000_000,
        prefix[:77_777] + prefix[77_778:] + "cd",
    ]
    df = create_dataframe(spark, "id bigint, text string", enumerate(texts))
    assert_same_rows(min_within_one_edit(df, "text", "id"), [(1, 0), (4, 2)])


def generate_basket_items() -> set[tuple[int, int]]:
    rng = random.Random(3)
    basket_sizes = [40, 25, 12, 12, 9, 7] + [rng.randint(1, 5) for _ in range(60)]
    items = {
        (basket, item)
        for basket, size in enumerate(basket_sizes)
        for item in rng.sample(range(-5, 40), size)
    }
    return items | {
        (basket, item) for basket in range(3, 60, 7) for item in (-2, 9, 10, 11, 30)
    }


@pytest.mark.parametrize(
    ("min_support", "tile_size"), [(3, 100), (3, 4), (1, 4), (5, 8)]
)
def test_frequent_pairs_are_exact_for_any_tile_size(spark, min_support, tile_size):
    items = generate_basket_items()
    pair_counts = Counter(
        (a[1], b[1]) for a, b in combinations(sorted(items), 2) if a[0] == b[0]
    )
    lines_df = create_dataframe(
        spark, "basket bigint, item bigint", [*items, *sorted(items)[::9]]
    )
    pairs_df = Baskets(lines_df, tile_size).frequent_pairs(min_support)
    item_counts = Counter(item for _, item in items)
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_support
    ]
    assert_same_rows(pairs_df, expected)


def test_large_baskets_are_probed_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(100_000).selectExpr(
        "explode(array(-1L, -2L)) AS basket", "id AS item"
    )
    small_basket_df = create_dataframe(
        spark, "basket bigint, item bigint", [(1, 5), (1, 6), (1, -9)]
    )
    assert to_tuples(
        Baskets(large_baskets_df.union(small_basket_df)).frequent_pairs(3)
    ) == [(5, 6, 3, 3, 3)]


def test_frequent_itemsets_of_any_size_match_reference(spark):
    items = generate_basket_items()
    actual = (
        Baskets(
            create_dataframe(spark, "basket bigint, item bigint", items), tile_size=8
        )
        .frequent_sets(4)
        .collect()
    )
    expected = plain.frequent_sets(items, 4)
    assert max(map(len, expected)) >= 5
    assert sorted((tuple(row.itemset), row.support) for row in actual) == sorted(
        expected.items()
    )
