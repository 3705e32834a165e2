"""Packs documents into training sequences with bulk-synchronous best-fit bin packing, splitting only oversized ones.

Each round sorts the pending pieces together with the gaps (free space) of the open sequences by descending size, then
scans them with a stack. A gap is pushed, and a piece pops the top gap, which is the smallest free gap that fits it.
Pieces competing for the same gap are assigned in rank order, with later pieces taking the next smallest gap.

The scan is distributed. Each range partition computes only the local stack depth of its entries, and a per-partition
offset converts these to global depths. A piece is then matched with the preceding gap at the same depth. The gaps are
updated, and unmatched pieces carry over to the next round. A new sequence is opened only when a lower bound shows that
the pending pieces require it. To limit fragmentation, in the first rounds a piece skips a gap if the remainder would
be too small for most other pieces; two smaller pieces usually fit that gap better.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.documents import text_or_empty, unpack_doc_struct, pack_doc_struct
from tallyhouse.llm.tasks import (
    Batches,
    build_binary_array,
    iter_chunks,
    range_partition,
    map_batches,
    repartition_small_input,
)
from tallyhouse.llm.tokenizing import CHUNK_BYTES, broadcast_file, encoder
from tallyhouse.plans.staging import checkpoint, stage

CAPACITY = 2048
ENTRIES_PER_TASK = 500_000
STRICT_FIT_ROUNDS = 4
# A remainder counts as wasted space if it has at least this many tokens but is below this quantile of pending sizes.
MIN_USABLE_GAP = 3
USABLE_GAP_QUANTILE = 0.1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return packed sequences: ``sequence_id``, ``ids`` (see ``tokenize_and_split``), ``doc_ids`` and ``lengths``.

    The packing rounds use only the lengths; token ids are shuffled only to assemble the final sequences.
    """
    pieces = tokenize_and_split(docs, tokenizer_path, end_id, capacity)
    pieces = stage(pieces.withColumn("number", F.monotonically_increasing_id()))
    placements = best_fit(pieces.select("number", "length"), capacity).drop("length")
    return (
        pieces.join(placements, "number")
        .groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, zero-based ``piece``, ``start``, ``length``, and ``ids`` as little-endian unsigned 32-bit
    integers. Null or empty text yields one piece containing only ``end_id``. Duplicate and null document ids get no
    special handling, and empty input gives empty output. Each text, however long, is tokenized by a single task; its
    pieces are then processed independently.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        repartition_small_input(texts),
        _tokenize_and_split_batches,
        schema,
        tokenizer=tokenizer,
        end_id=end_id,
        capacity=capacity,
    )


def _tokenize_and_split_batches(
    batches: Batches, tokenizer: Broadcast, end_id: int, capacity: int
) -> Batches:
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        encoded = encoder(tokenizer.value).encode(chunk["text"], end_id)
        piece_counts = -(-np.diff(encoded.bounds) // capacity)
        doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        )
        bounds = np.append(
            encoded.bounds[doc_indices] + piece_indices * capacity, len(encoded.ids)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "ids": build_binary_array(encoded.ids, bounds),
            }
        )


def best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a zero-based ``sequence_id`` and contiguous ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    All columns are shuffled in every round, so keep the input narrow. Ties in length are broken by a row hash, which
    makes the result independent of input partitioning. Duplicate rows are placed separately, and empty input gives
    empty output.
    """
    spark = pieces.sparkSession
    # Each state row is a pending piece, a piece placed in a sequence, or the remaining gap of a sequence.
    state = checkpoint(
        pieces.select(
            pack_doc_struct(), F.col("length").cast("int").alias("size")
        ).selectExpr(
            "*",
            "false AS is_gap",
            "bigint(NULL) AS sequence_id",
            "bigint(NULL) AS offset",
        )
    )
    placed, num_sequences = [state.limit(0)], 0
    for round_no in count():
        pending_hist, gap_hist = _size_histograms(state, capacity)
        if not pending_hist.any():
            break
        num_new_sequences = min_new_sequences(pending_hist, gap_hist)
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(sum(pending_hist + gap_hist)) // ENTRIES_PER_TASK,
        )
        min_piece_size, max_piece_size = np.flatnonzero(pending_hist)[[0, -1]].tolist()
        new_sequences = spark.range(
            num_sequences,
            num_sequences + num_new_sequences,
            1,
            num_new_sequences // ENTRIES_PER_TASK + 1,
        )
        gaps = state.filter(f"is_gap AND size >= {min_piece_size}").selectExpr(
            "sequence_id", "size AS free"
        )
        max_slots = slots_per_gap(
            int(pending_hist.sum()), gap_hist, num_new_sequences, max_piece_size
        )
        slots = _slots(
            gaps.union(new_sequences.select("id", F.lit(capacity))),
            max_piece_size,
            max_slots,
        )
        pending = state.filter("sequence_id IS NULL").selectExpr(
            "doc", "size", "is_gap", "xxhash64(doc) AS rank"
        )
        entries = pending.unionByName(slots, allowMissingColumns=True).coalesce(
            num_partitions
        )
        usable_gap_size = int(
            np.searchsorted(
                np.cumsum(pending_hist), USABLE_GAP_QUANTILE * pending_hist.sum()
            )
        )
        matched = _match_pieces_to_gaps(
            _add_stack_depth(entries, num_partitions),
            capacity,
            usable_gap_size if round_no < STRICT_FIT_ROUNDS else 0,
        )
        state = checkpoint(_update_packing_state(matched, capacity)).coalesce(
            num_partitions
        )
        placed.append(state.filter("offset IS NOT NULL"))
        num_sequences += num_new_sequences
    return unpack_doc_struct(
        reduce(DataFrame.unionByName, placed),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def _size_histograms(state: DataFrame, capacity: int) -> np.ndarray:
    """Count pending pieces and gaps by size, collecting at most ``2 * capacity`` counts to the driver."""
    size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, entry_size, num_entries in (
        state.filter("offset IS NULL").groupBy("is_gap", size).count().collect()
    ):
        counts[int(is_gap), entry_size] = num_entries
    if counts[0, 0]:
        raise ValueError(
            f"{counts[0, 0]} pieces have a length that is not from 1 to {capacity}."
        )
    return counts


def min_new_sequences(pending_hist: np.ndarray, gap_hist: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given size histograms of pending pieces and gaps.

    For each size, pieces at least that large need enough total space and enough slots in gaps at least that large.
    """
    capacity = len(pending_hist) - 1
    sizes = np.arange(len(pending_hist))
    lower_bound = 0
    for size in np.flatnonzero(pending_hist):
        space_deficit = (pending_hist[size:] - gap_hist[size:]) @ sizes[size:]
        slot_deficit = (pending_hist[size:] - gap_hist[size:]) @ (sizes[size:] // size)
        lower_bound = max(
            lower_bound,
            -(-space_deficit // capacity),
            -(-slot_deficit // (capacity // size)),
        )
    return int(lower_bound)


def slots_per_gap(
    num_pieces: int, gap_hist: np.ndarray, num_new_sequences: int, max_piece_size: int
) -> int:
    """Return the fewest slots per gap that cover all pieces, so a few short pieces do not fragment every large gap."""
    slots_by_size = np.arange(len(gap_hist)) // max_piece_size
    feasible_limits = (
        limit
        for limit in range(1, slots_by_size[-1])
        if gap_hist @ np.minimum(slots_by_size, limit) + num_new_sequences * limit
        >= num_pieces
    )
    return next(feasible_limits, int(slots_by_size[-1]))


def _slots(gaps: DataFrame, max_piece_size: int, max_slots: int) -> DataFrame:
    """Split gaps that fit the largest pending piece several times into up to ``max_slots`` slots, to save rounds."""
    slot_count = f"greatest(1, least(free div {max_piece_size}, {max_slots}))"
    return gaps.selectExpr(
        "*", f"explode(sequence(1, {slot_count})) AS slot"
    ).selectExpr(
        f"if(slot > 1, {max_piece_size}, least(free, {max_piece_size} + free % {max_piece_size})) AS size",
        "true AS is_gap",
        "sequence_id AS rank",
        "sequence_id",
        "free",
    )


def _add_stack_depth(entries: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``depth``: the stack depth after a gap is pushed, or before a piece pops one."""
    sort_keys = [F.desc("size"), F.desc("is_gap"), F.col("rank")]
    sorted_entries = (
        range_partition(entries, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("rank")
    )
    with_depth = map_batches(
        sorted_entries,
        _compute_stack_depths,
        StructType(sorted_entries.schema.fields[:]).add("depth", "long"),
    )
    with_depth = checkpoint(
        with_depth.withColumn("range", F.spark_partition_id())
    ).coalesce(num_partitions)
    partition_deltas = dict(
        with_depth.groupBy("range").agg(F.expr("sum(if(is_gap, 1, -1))")).collect()
    )
    partition_offsets = accumulate(
        (partition_deltas.get(index, 0) for index in range(max(partition_deltas))),
        initial=0,
    )
    return with_depth.withColumn(
        "depth",
        F.expr(
            f"depth + array({', '.join(f'{depth}L' for depth in partition_offsets)})[range]"
        ),
    )


def _compute_stack_depths(batches: Batches) -> Batches:
    running_depth = 0
    for batch in filter(len, batches):
        is_gap = batch["is_gap"].to_numpy(zero_copy_only=False)
        depths = running_depth + np.cumsum(np.where(is_gap, 1, -1))
        running_depth = depths[-1]
        yield batch.append_column("depth", pa.array(depths + ~is_gap))


def _match_pieces_to_gaps(
    entries: DataFrame, capacity: int, usable_gap_size: int
) -> DataFrame:
    """Match each piece to its best-fit gap, unless that would waste a remainder smaller than ``usable_gap_size``.

    Each depth has at most one gap and one piece of each size, so window partitions stay small.
    """
    depth_window = Window.partitionBy("depth").orderBy(F.desc("size"), F.desc("is_gap"))
    wastes_space = f"top.free < {capacity} AND top.free - size BETWEEN {MIN_USABLE_GAP} AND {usable_gap_size - 1}"
    return (
        entries.withColumn("own", F.struct("sequence_id", "free"))
        .withColumn("top", F.lag("own").over(depth_window))
        .selectExpr(
            "doc",
            "size",
            "is_gap",
            "depth",
            f"if(is_gap, own, if({wastes_space}, NULL, top)) AS sequence",
        )
        .select("doc", "size", "is_gap", "depth", "sequence.*")
    )


def _update_packing_state(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to newly matched pieces and record each sequence's remaining gap. Unmatched pieces stay pending."""
    # Pending pieces have a null sequence_id, so spread them by depth to avoid a skewed window partition.
    sequence_window = Window.partitionBy(
        "sequence_id", F.expr("if(sequence_id IS NULL, depth, 0)")
    )
    ordered_window = sequence_window.orderBy(
        "is_gap", F.desc("size"), F.xxhash64("doc")
    )
    cumulative_size = F.sum(F.expr("if(is_gap, 0, size)")).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matched.withColumns(
            {
                "remaining": F.col("free") - cumulative_size,
                "is_last": F.lead("size").over(ordered_window).isNull(),
            }
        )
        .filter("NOT is_gap OR (is_last AND remaining > 0)")
        .selectExpr(
            "doc",
            "int(if(is_gap, remaining, size)) AS size",
            "is_gap",
            "sequence_id",
            f"if(is_gap, NULL, {capacity} - remaining - size) AS offset",
        )
    )
