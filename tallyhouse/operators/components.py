"""Connected components of a graph made up of many disjoint subgraphs with highly skewed sizes."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import stage

MAX_EDGES_IN_ONE_TASK = 100_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_IN_ONE_TASK
) -> DataFrame:
    """Label each node in ``edges`` with the minimum node id of its component.

    Edges are ``(part, high, low)`` with ``high > low``. ``part`` identifies a subgraph, and no component may span two
    subgraphs. Small subgraphs are labelled within a task in a single pass. Larger ones are contracted with joins, in a
    number of iterations that is roughly logarithmic in the component size. Returns ``(node, component)``.
    """
    edges = stage(edges)
    num_partitions = edges.count() // max(1, max_edges_per_task) + 1
    large_parts = (
        edges.groupBy("part")
        .count()
        .filter(f"count > {max_edges_per_task}")
        .select("part")
    )
    if num_partitions == 1 or large_parts.isEmpty():
        return _label_components_locally(edges, num_partitions)
    small_part_labels = _label_components_locally(
        lookup_join(edges, large_parts, "part", "left_anti"), num_partitions
    )
    return small_part_labels.union(
        contract_to_stars(
            lookup_join(edges, large_parts, "part", "left_semi").drop("part")
        )
    )


def _label_components_locally(edges: DataFrame, num_partitions: int) -> DataFrame:
    return (
        edges.repartition(num_partitions, "part")
        .drop("part")
        .mapInArrow(_label_partition, "node bigint, component bigint")
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]:
        nodes, roots = find_component_roots(np.concatenate(endpoints, axis=1))
        yield pa.record_batch({"node": nodes, "component": roots})


def find_component_roots(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the 2 x N edge array ``endpoints`` and the minimum node in each one's component.

    Hooks each tree's root to its smallest neighbouring root and compresses paths until no edge connects two trees.
    """
    nodes, indices = np.unique(endpoints, return_inverse=True)
    left, right = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return nodes, nodes[root]


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Label each node in a graph of ``(high, low)`` edges with its component's minimum node id, using only joins.

    Alternates large-star and small-star steps (Kiveris et al., Connected Components in MapReduce and Beyond).
    """
    while True:
        edges = stage(
            lookup_join(
                edges,
                _lowest_neighbours(edges).withColumnRenamed("high", "low"),
                "low",
                "left",
            )
            .selectExpr("high", "coalesce(lowest, low) AS low")
            .distinct()
        )
        edges = stage(
            lookup_join(edges, _lowest_neighbours(edges), "high")
            .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
            .distinct()
        )
        if _is_star_forest(edges):
            roots = edges.selectExpr("low AS node", "low AS component").distinct()
            return roots.union(edges.select("high", "low"))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS misplaced")
    )
    return node_flags.filter("misplaced").isEmpty()


# Pickle the partition function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
