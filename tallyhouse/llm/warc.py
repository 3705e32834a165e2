"""Write pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore lists
every candidate record in its split with the offset of its successor, and only candidates reachable from the start of
the file are kept. The record chain is resolved by pointer jumping at two levels: within a split, to find each
candidate's exit offset, and across splits, with self-joins that double the jump distance, to find each split's entry
offset.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import folders
from tallyhouse.llm import files, warc_records
from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.tasks import Batches, iter_chunks, split_ranges_by_size, map_batches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import stage

SPLIT_BYTES = 16 << 20
CHUNK_BYTES = 2 << 20

_CANDIDATE_SCHEMA = "file string, file_size long, start long, offsets array<long>, ends array<long>, exits array<long>"
_RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, url string, page_id bigint, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> int:
    """Write one WARC record per ``(page_id, url, html)`` row to a new ``folder`` and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` is written as a
    response and the others as revisits of it. Rows that tie for that id are all responses, as are duplicates whose ids
    are all null. Null html is treated as empty, and a missing URL becomes ``about:blank``. ``_SUCCESS`` marks a
    complete folder and is the only file written for empty input. A very large page is still a single record, and its
    task holds a few copies of it in memory.
    """
    spark = pages_df.sparkSession
    folder = files.create_output_folder(spark, folder)
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Detect duplicates with SHA-256, since SHA-1 is vulnerable to collision attacks.
    payloads_df = payloads_df.withColumn("content", F.sha2("payload", 256))
    duplicates_df = stage(
        payloads_df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    records_df = lookup_join(
        payloads_df, duplicates_df, "content", "left", row_id="page_id, url"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id <=> first_id, NULL, first_id) AS refers_to",
    )
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    counts_df = map_batches(
        records_df,
        _write_archive,
        "records bigint",
        folder=folder,
        date=timestamp,
        compress=compress,
    )
    n_records = counts_df.select(F.sum("records")).first()[0] or 0
    folders.create_text(spark, f"{folder}/_SUCCESS", "")
    return n_records


def _write_archive(batches: Batches, folder: str, date: str, compress: bool) -> Batches:
    rows = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_chunks(batches, "payload", CHUNK_BYTES)
    )
    if (first_row := next(rows, None)) is None:
        return
    file_name = (
        f"part-{TaskContext.get().partitionId():07d}.warc{'.gz' if compress else ''}"
    )
    n_records = 0
    with files.create(folder, file_name) as stream:
        for row in chain([first_row], rows):
            stream.write(warc_records.build_record(**row, date=date, compress=compress))
            n_records += 1
    yield pa.record_batch({"records": [n_records]})


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder`` into one row per record.

    Returns ``file``, ``offset``, ``record_type``, ``url``, ``page_id``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload`` (null for revisits). If a file's record chain breaks before EOF, the job fails in
    ``strict`` mode; otherwise the preceding records are returned, plus a row of type ``damaged`` at that offset.
    A folder without archives gives no rows. A record longer than a split is read whole by the task in which it starts.
    """
    folder = files.resolve_folder_uri(spark, folder)
    # The binaryFile source only lists files as long as the content column is not selected.
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    archives_df = files_df.selectExpr("path AS file", "length AS file_size").filter(
        "file_size > 0"
    )
    splits_per_file = F.ceil(F.col("file_size") / split_bytes)
    n_splits, max_splits_per_file = archives_df.select(
        F.sum(splits_per_file), F.max(splits_per_file)
    ).first()
    splits_df = archives_df.selectExpr(
        "*", f"explode(sequence(0L, file_size - 1, {split_bytes}L)) AS start"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        (n_splits or 0) * split_bytes // SPLIT_BYTES,
    )

    candidates_df = stage(
        map_batches(
            splits_df.repartition(n_partitions),
            _scan_splits,
            _CANDIDATE_SCHEMA,
            split_bytes=split_bytes,
        )
    )
    entry_offsets_df = (
        _entries(candidates_df, max_splits_per_file or 1)
        .groupBy("file", F.expr(f"offset - offset % {split_bytes}").alias("start"))
        .agg(F.min("offset").alias("entry"))
    )
    reachable_df = (
        candidates_df.drop("exits")
        .join(entry_offsets_df, ["file", "start"])
        .filter("entry < file_size")
    )
    return map_batches(
        reachable_df.repartition(n_partitions),
        _read_splits,
        _RECORD_SCHEMA,
        split_bytes=split_bytes,
        strict=strict,
    )


def _scan_splits(batches: Batches, split_bytes: int) -> Batches:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(split["file"]) as archive:
            offsets, ends = _find_candidate_records(
                archive, split["file"].endswith(".gz"), split["start"], split_bytes
            )
        tail_indices = _find_successors(offsets, ends)
        while (tail_indices[tail_indices] != tail_indices).any():
            tail_indices = tail_indices[tail_indices]
        arrays = {"offsets": offsets, "ends": ends, "exits": ends[tail_indices]}
        columns = {
            name: pa.array([values], pa.list_(pa.int64()))
            for name, values in arrays.items()
        }
        yield pa.record_batch(
            {name: [value] for name, value in split.items()} | columns
        )


def _find_candidate_records(
    archive: pa.NativeFile, is_gzip: bool, start: int, split_bytes: int
) -> np.ndarray:
    """Return the start and end offsets of all complete candidate records that start in the split."""
    magic = warc_records.GZIP_MAGIC if is_gzip else warc_records.PLAIN_MAGIC
    find_record_end = (
        warc_records.gzip_record_end if is_gzip else warc_records.plain_record_end
    )
    file_size = archive.size()
    data = archive.read_at(min(split_bytes + len(magic) - 1, file_size - start), start)

    def read(offset: int, size: int) -> bytes:
        if offset + size <= start + len(data):
            return data[offset - start : offset - start + size]
        return (
            archive.read_at(min(size, file_size - offset), offset)
            if offset < file_size
            else b""
        )

    offsets = (start + match.start() for match in re.finditer(re.escape(magic), data))
    candidates = [
        (offset, end) for offset in offsets if (end := find_record_end(read, offset))
    ]
    return np.array(candidates, np.int64).reshape(-1, 2).T


def _find_successors(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each candidate, return the index of the one starting at its end, or its own index if the split has none."""
    successors = np.searchsorted(offsets, ends).clip(max=len(offsets) - 1)
    return np.where(offsets[successors] == ends, successors, np.arange(len(offsets)))


def _entries(candidates_df: DataFrame, max_splits_per_file: int) -> DataFrame:
    """Return each ``(file, offset)`` at which the record chain from offset 0 enters a split or breaks."""
    edges_df = candidates_df.selectExpr(
        "file", "inline(arrays_zip(offsets, exits))"
    ).toDF("file", "offset", "target")
    reachable_df = candidates_df.filter("start = 0").selectExpr("file", "0L AS offset")
    # Keep only edges that start at offset 0 or at a target. Few do, as nearly all candidates in a split share one exit.
    targets_df = edges_df.selectExpr("file", "target AS offset").distinct()
    edges_df = edges_df.join(
        targets_df.union(reachable_df), ["file", "offset"], "left_semi"
    )
    for _ in range((max_splits_per_file - 1).bit_length()):
        edges_df = stage(edges_df)
        reachable_df = stage(
            reachable_df.union(
                reachable_df.join(edges_df, ["file", "offset"]).select("file", "target")
            )
        )
        next_edges_df = edges_df.select("file", "offset", "target").toDF(
            "file", "target", "beyond"
        )
        edges_df = edges_df.join(next_edges_df, ["file", "target"]).selectExpr(
            "file", "offset", "beyond AS target"
        )
    return reachable_df


def _read_splits(batches: Batches, split_bytes: int, strict: bool) -> Batches:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, _RECORD_SCHEMA.split(", "))
        ]
    )
    for batch in batches:
        for split in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            path, offsets, ends = (
                split["file"],
                np.array(split["offsets"], np.int64),
                np.array(split["ends"], np.int64),
            )
            is_reachable = offsets == split["entry"]
            successors = _find_successors(offsets, ends)
            for _ in range(len(offsets).bit_length()):
                is_reachable[successors[is_reachable]] = True
                successors = successors[successors]
            offsets, ends = offsets[is_reachable].tolist(), ends[is_reachable].tolist()

            with files.open_file(path) as archive:
                for start_idx, end_idx in split_ranges_by_size(
                    np.subtract(ends, offsets), CHUNK_BYTES
                ):
                    base = offsets[start_idx]
                    data = archive.read_at(ends[end_idx - 1] - base, base)
                    records = [
                        {
                            "file": path,
                            "offset": offset,
                            **warc_records.parse_record(
                                data[offset - base : end - base]
                            ),
                        }
                        for offset, end in zip(
                            offsets[start_idx:end_idx], ends[start_idx:end_idx]
                        )
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

            chain_end = ends[-1] if ends else split["entry"]
            if chain_end < min(split["start"] + split_bytes, split["file_size"]):
                if strict:
                    raise ValueError(
                        f"{path} has no whole WARC record at byte {chain_end}."
                    )
                yield pa.RecordBatch.from_pylist(
                    [{"file": path, "offset": chain_end, "record_type": "damaged"}],
                    schema,
                )
