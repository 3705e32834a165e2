"""Sort-based exact deduplication of document texts.

The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal texts adjacent, and
each text is compared in full with the previous one. Equality is never decided by a hash.

The partition key holds only a text prefix, a hash and the id. This keeps the sample small regardless of text length,
and lets a large group of duplicates, or of texts with a common prefix, span many partitions. The sorted rows are
compared one batch at a time. Only runs at a batch boundary can continue in another batch, so only these keep their text
and are merged afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.tasks import Batches, range_partition, map_batches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import stage

SPLITTER_BYTES = 16


def find_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest or largest id, depending on ``keep``),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). Null text is treated as empty. Exactly one
    row per group is kept, even if entire rows are duplicated; a row with a null id is kept only if all ids in its group
    are null. Empty input gives an empty result. A very long text is compared in full, and its task holds a few copies
    of it in memory.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    id_order = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    normalised = map_batches(
        texts, _normalise, "doc_id bigint, text binary"
    ).withColumns(
        {"head": F.substring("text", 1, SPLITTER_BYTES), "spread": F.xxhash64("text")}
    )
    sorted_docs = (
        range_partition(normalised, "head", "spread", id_order("doc_id"))
        .sortWithinPartitions("head", "spread", "text", id_order("doc_id"))
        .drop("head")
    )
    runs = map_batches(
        sorted_docs,
        _group_equal_texts,
        "ids array<bigint>, text_sha256 string, open_text binary",
    )
    runs = stage(runs.selectExpr("*", "monotonically_increasing_id() AS run"))

    interior_runs = runs.filter("open_text IS NULL").selectExpr(
        "ids",
        "text_sha256",
        "ids[0] AS keep_id",
        "bigint(size(ids)) AS group_size",
        "true AS leads",
    )
    boundary_runs = runs.filter("open_text IS NOT NULL")
    merged_runs = boundary_runs.join(
        _merge_boundary_runs(boundary_runs, keep), "run"
    ).select(*interior_runs.columns)
    return (
        interior_runs.union(merged_runs)
        .select("*", F.posexplode("ids").alias("place", "doc_id"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "leads AND place = 0 AS kept",
            "text_sha256",
        )
    )


def _merge_boundary_runs(boundary_runs: DataFrame, keep: str) -> DataFrame:
    """Compute each boundary run's ``keep_id``, ``group_size`` and ``leads`` across all batches containing its text."""
    id_sort_key = "ids[0]" if keep == "smallest" else "~ids[0]"
    run_sort_key = f"struct(ids[0] IS NULL, {id_sort_key}, run, ids[0] AS first_id)"
    groups = boundary_runs.groupBy("open_text").agg(
        F.expr(f"min({run_sort_key}) AS leader"), F.expr("sum(size(ids)) AS group_size")
    )
    runs = lookup_join(
        boundary_runs.select("run", "open_text"), groups, "open_text", row_id="run"
    )
    return runs.selectExpr(
        "run", "leader.first_id AS keep_id", "group_size", "run = leader.run AS leads"
    )


def _normalise(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.ascii_lower(batch["text"]).cast(pa.binary()),
            }
        )


def _group_equal_texts(batches: Batches) -> Batches:
    """Emit one row per run of consecutive equal texts in each batch."""
    for batch in filter(len, batches):
        texts, hashes = batch["text"], batch["spread"].to_numpy()
        text_changed = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.append(True, text_changed))
        is_boundary = (hashes[starts] == hashes[0]) | (hashes[starts] == hashes[-1])
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(
                    np.append(starts, len(batch)).astype(np.int32), batch["doc_id"]
                ),
                "text_sha256": [
                    hashlib.sha256(texts[start].as_buffer()).hexdigest()
                    for start in starts.tolist()
                ],
                "open_text": texts.take(pa.array(starts, mask=~is_boundary)),
            }
        )
