"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole search (Manku, Jain and Das Sarma 2007).

Fingerprints that differ in at most ``k`` bits agree on three of ``k + 3`` blocks. Every combination of three blocks is
therefore used as a join key, and the Hamming distance is verified only within the resulting buckets.

Three optimizations keep large clusters cheap. Fingerprints are deduplicated, so exact duplicates are searched once.
Oversized buckets are recursively split by the same principle, on the bits outside their mask, until they are small
enough. Each task emits a spanning forest of its verified edges instead of the full edge list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.documents import ROW_KEY, row_key, text_or_empty, pack_doc_struct
from tallyhouse.llm.sieve import sift
from tallyhouse.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    repartition_small_input,
)
from tallyhouse.operators.components import contract_to_stars, find_component_roots
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.sizes import spread
from tallyhouse.plans.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
KEY_BLOCKS = 3
MAX_BUCKET = 512
CHUNK_BYTES = 4 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return each row's 64-bit ``fingerprint`` and ``component_id``, the minimum ``doc_id`` of its connected component.

    Texts are ASCII-lowercased and split into shingles of ``shingle_words`` words; a shorter text is one shingle. A null
    text or one without words has fingerprint zero, which is matched like any other. Duplicate rows are preserved.
    ``component_id`` is null only if no row in the component has an id. Empty input produces empty output. A very long
    text is hashed in full by a single task, using about 200 bytes of memory per word.
    """
    return _cluster_by_fingerprint(
        docs, shingle_words, max_distance, max_bucket
    ).select("doc_id", "fingerprint", "component_id")


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Label each multi-row cluster with its minimum fingerprint as ``component``, as ids may be null or duplicated."""
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        *row_key(),
        text_or_empty().alias("text"),
    )
    schema = "doc_id bigint, id bigint, text_hash bigint, fingerprint bigint"
    fingerprinted = stage(
        map_batches(
            repartition_small_input(texts),
            _fingerprint_batches,
            schema,
            shingle_words=shingle_words,
        )
    )
    fingerprints = stage(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n")
        )
    )

    edges = stage(find_spanning_edges(fingerprints, max_distance, max_bucket))
    components = contract_to_stars(edges).withColumnRenamed("node", "fingerprint")
    clustered = stage(
        fingerprints.join(components, "fingerprint", "left")
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    group_ids = clustered.groupBy("component").agg(F.min("first_id").alias("group_id"))
    labels = stage(lookup_join(clustered, group_ids, "component").drop("first_id"))
    return lookup_join(
        fingerprinted, labels, "fingerprint", "left", row_id="id, text_hash"
    ).selectExpr(
        *fingerprinted.columns,
        "coalesce(group_id, doc_id) AS component_id",
        "component",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` cluster, breaking ties deterministically."""
    clusters = _cluster_by_fingerprint(docs, shingle_words, max_distance, MAX_BUCKET)
    members = stage(
        clusters.filter("component IS NOT NULL")
        .select("component", *ROW_KEY)
        .distinct()
    )
    canonical_keys = (
        members.groupBy("component")
        .agg(F.min(F.struct(*ROW_KEY)).alias("key"))
        .select("key.*")
    )
    duplicate_keys = members.join(canonical_keys, list(ROW_KEY), "left_anti")
    candidate_docs, unique_docs = sift(
        docs.select(pack_doc_struct(), *row_key()), members
    )
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.xxhash64(F.col("doc").dropFields("text").cast("string"))
    )
    # Each task deduplicates its rows before the shuffle. Avoid an anti join, which Spark would push below that step.
    deduped = (
        candidate_docs.withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(duplicate_keys, list(ROW_KEY), "left")
        .filter("component IS NULL")
    )
    return unique_docs.select("doc").union(deduped.select("doc")).select("doc.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, SEED) for shingle in map(b" ".join, shingles)], "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in chunk["text"].cast(pa.binary()).to_pylist()
        ]
        yield chunk.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``(high, low)`` edges that connect the given distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= 16 or max_bucket < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 16, and max_bucket at least 2 ** max_distance."
        )
    masks = [
        _to_signed_int64(sum(blocks))
        for blocks in combinations(
            _split_bit_blocks(0, max_distance + KEY_BLOCKS), KEY_BLOCKS
        )
    ]
    entries = _explode_bucket_keys(
        spread(fingerprints, "fingerprint"),
        F.array(*(F.lit(mask).cast("bigint") for mask in masks)),
    )
    small_bucket_dfs = []
    while True:
        oversized_buckets = stage(
            entries.groupBy("mask", "key")
            .count()
            .filter(F.col("count") > max_bucket)
            .drop("count")
        )
        if oversized_buckets.isEmpty():
            break
        small_bucket_dfs.append(
            lookup_join(entries, oversized_buckets, ["mask", "key"], "left_anti")
        )
        schema = "mask bigint, key bigint, finer array<bigint>"
        refined_masks = map_batches(
            oversized_buckets, _refine_masks, schema, parts=max_distance + 1
        )
        entries = stage(
            _explode_bucket_keys(
                lookup_join(entries, refined_masks, ["mask", "key"]), F.col("finer")
            ).distinct()
        )
    for level_df in small_bucket_dfs:
        entries = entries.unionByName(level_df)
    # Use a total ordering so that a retried task emits the same spanning forest.
    buckets = entries.repartition("mask", "key").sortWithinPartitions(
        "key", "mask", "fingerprint"
    )
    return map_batches(
        buckets, _verify_buckets, "high bigint, low bigint", max_distance=max_distance
    ).distinct()


def _explode_bucket_keys(df: DataFrame, masks: Column) -> DataFrame:
    return df.select("fingerprint", F.explode(masks).alias("mask")).selectExpr(
        "*", "fingerprint & mask AS key"
    )


def _split_bit_blocks(mask: int, count: int) -> list[int]:
    """Distribute the bits outside ``mask`` round-robin across ``count`` blocks."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [sum(free_bits[block::count]) for block in range(count)]


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _refine_masks(batches: Batches, parts: int) -> Batches:
    """Extend each bucket's mask into ``parts`` refined masks.

    If ``parts`` exceeds their Hamming distance, two fingerprints in a bucket agree on at least one refined mask.
    """
    for batch in batches:
        refined_masks = [
            [_to_signed_int64(mask | block) for block in _split_bit_blocks(mask, parts)]
            for mask in batch["mask"].to_pylist()
        ]
        yield batch.append_column(
            "finer", pa.array(refined_masks, pa.list_(pa.int64()))
        )


def _verify_buckets(batches: Batches, max_distance: int) -> Batches:
    """Merge-join the sorted entries with themselves; a batch's last bucket is carried into the next batch."""
    carryover = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        entries = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in ("mask", "key", "fingerprint")],
            ]
        )
        bucket_ids = np.cumsum(
            np.append(0, (entries[:2, 1:] != entries[:2, :-1]).any(axis=0))
        )
        carryover = entries[:, bucket_ids == bucket_ids[-1]]
        fingerprints = entries[2]
        bucket_ids = np.append(bucket_ids, -1)
        edges = [np.empty((2, 0), np.int64)]
        left = np.arange(len(fingerprints))
        lag = 1
        while len(left := left[bucket_ids[left + lag] == bucket_ids[left]]):
            matched = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + lag]).view(np.uint64)
                )
                <= max_distance
            ]
            edges.append(np.stack([fingerprints[matched], fingerprints[matched + lag]]))
            lag += 1
        nodes, roots = find_component_roots(np.hstack(edges))
        yield pa.record_batch(
            {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
        )
