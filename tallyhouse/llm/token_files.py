"""Read and write token ids as compressed binary shards.

A folder contains ``shard-<number>.ids`` files in ascending ``doc_id`` order, and the Parquet table ``index`` with one
row per block. The index is written last, so its presence marks the folder as complete.

A shard is a sequence of blocks of whole documents. Each block can be verified and decoded independently:

    header     magic, document count, token count, metadata bytes, payload bytes, CRC-32 of the uncompressed token ids
    metadata   zlib-compressed: delta-encoded document ids, their null mask, and document lengths
    payload    compressed token ids; see ``range_coder``
    trailer    CRC-32 of all of the above
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import files, range_coder
from tallyhouse.llm.documents import ROW_KEY, row_key, text_or_empty
from tallyhouse.llm.tasks import (
    Batches,
    build_binary_array,
    iter_chunks,
    split_ranges_by_size,
    range_partition,
    map_batches,
)
from tallyhouse.llm.tokenizing import (
    CHUNK_BYTES,
    ID_TYPE,
    EncodedTexts,
    broadcast_file,
    encoder,
)
from tallyhouse.operators.ordering import with_running_sums
from tallyhouse.plans.staging import stage

BLOCK_IDS = 1 << 21
BLOCKS_PER_TASK = 4
MAGIC = b"TID1"

_HEADER = struct.Struct("<4sIQQQI")
_BLOCK_INDEX_SCHEMA = "shard int, offset bigint, size bigint, n_ids bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new ``folder`` in blocks of about ``block_ids`` tokens.

    Null text is treated as empty and encodes to just ``end_id``. Duplicate rows are preserved. Rows that share an id
    are ordered deterministically, and null ids sort last. Empty input produces an empty index. Documents are never
    split, so a very long one produces an oversized block that a single task encodes in memory.
    """
    spark = docs.sparkSession
    folder = files.create_output_folder(spark, folder)
    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *row_key(),
    )
    sorted_df = (
        range_partition(texts_df, *ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
        .drop(*ROW_KEY)
    )
    options = {"folder": folder, "end_id": end_id, "block_ids": block_ids}
    blocks_df = map_batches(
        sorted_df,
        _write_shard,
        _BLOCK_INDEX_SCHEMA,
        tokenizer=broadcast_file(spark, tokenizer_path),
        **options,
    )
    index_df = with_running_sums(stage(blocks_df), [], ["shard", "offset"], end="n_ids")
    index_df.selectExpr(*blocks_df.columns, "end - n_ids AS start").write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode blocks in parallel. A checksum mismatch fails the job.

    Returns ``doc_id``, ``start`` (the total token count of all preceding documents), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    folder = files.resolve_folder_uri(spark, folder)
    index_df = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start bigint").parquet(
        f"{folder}/index"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index_df.count() // BLOCKS_PER_TASK
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        index_df.repartition(n_partitions), _read_blocks, schema, folder=folder
    )


def pack_block(doc_ids: pa.Array, encoded: EncodedTexts) -> bytes:
    """Serialize the given documents into one block."""
    id_deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    metadata = zlib.compress(
        np.stack([id_deltas, null_mask, np.diff(encoded.bounds)])
        .astype("<i8")
        .tobytes(),
        1,
    )
    payload = range_coder.encode(encoded.ids)
    header = _HEADER.pack(
        MAGIC,
        len(doc_ids),
        len(encoded.ids),
        len(metadata),
        len(payload),
        zlib.crc32(encoded.ids),
    )
    block = header + metadata + payload
    return block + zlib.crc32(block).to_bytes(4, "little")


def unpack_block(block: bytes) -> tuple[pa.Array, EncodedTexts]:
    """Deserialize a block produced by ``pack_block``. Raises ``ValueError`` if the block is corrupt."""
    if not block.startswith(MAGIC) or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise ValueError("The block does not match its checksum.")
    _, _, n_ids, metadata_size, _, ids_crc = _HEADER.unpack_from(block)
    payload_offset = _HEADER.size + metadata_size
    id_deltas, null_mask, lengths = np.frombuffer(
        zlib.decompress(block[_HEADER.size : payload_offset]), "<i8"
    ).reshape(3, -1)
    ids = range_coder.decode(block[payload_offset:-4], n_ids)
    if zlib.crc32(ids) != ids_crc:
        raise ValueError("The decoded ids do not match their checksum.")
    return pa.array(np.cumsum(id_deltas), mask=null_mask != 0), EncodedTexts(
        ids, np.append(0, np.cumsum(lengths))
    )


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:07d}.ids"


def _write_shard(
    batches: Batches, tokenizer: Broadcast, folder: str, end_id: int, block_ids: int
) -> Batches:
    blocks = _fill_blocks(batches, tokenizer, end_id, block_ids)
    if (first_block := next(blocks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    index_rows = []
    offset = 0
    with files.create(folder, _shard_name(shard_id)) as stream:
        for doc_ids, encoded in chain([first_block], blocks):
            size = stream.write(pack_block(doc_ids, encoded))
            index_rows.append(
                {"offset": offset, "size": size, "n_ids": len(encoded.ids)}
            )
            offset += size
    yield pa.RecordBatch.from_pylist(index_rows).add_column(
        0, "shard", pa.array([shard_id] * len(index_rows), pa.int32())
    )


def _fill_blocks(
    batches: Batches, tokenizer: Broadcast, end_id: int, block_ids: int
) -> Iterator[tuple[pa.Array, EncodedTexts]]:
    """Tokenize documents and group them into blocks, carrying each chunk's remainder over to the next block."""
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, ID_TYPE)
    bounds = np.zeros(1, np.int64)
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        encoded = encoder(tokenizer.value).encode(chunk["text"], end_id)
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        ids = np.append(ids, encoded.ids)
        bounds = np.append(bounds, bounds[-1] + encoded.bounds[1:])
        *full_ranges, (tail_start, _) = split_ranges_by_size(np.diff(bounds), block_ids)
        for start, end in full_ranges:
            yield doc_ids[start:end], EncodedTexts(
                ids[bounds[start] : bounds[end]],
                bounds[start : end + 1] - bounds[start],
            )
        doc_ids = doc_ids[tail_start:]
        ids = ids[bounds[tail_start] :]
        bounds = bounds[tail_start:] - bounds[tail_start]
    if len(doc_ids):
        yield doc_ids, EncodedTexts(ids, bounds)


def _read_blocks(batches: Batches, folder: str) -> Batches:
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard_uri = f"{folder}/{_shard_name(block['shard'])}"
        with files.open_file(shard_uri) as shard:
            block_bytes = shard.read_at(block["size"], block["offset"])
        try:
            doc_ids, encoded = unpack_block(block_bytes)
        except ValueError as error:
            raise ValueError(
                f"{shard_uri} is damaged at byte {block['offset']}. {error}"
            ) from error
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": block["start"] + encoded.bounds[:-1],
                "n_tokens": np.diff(encoded.bounds),
                "ids": build_binary_array(encoded.ids, encoded.bounds),
            }
        )
