"""Pre-filter documents with a Bloom filter before joining them to cleaning results, using only built-in functions.

A cleaning step drops or edits a minority of the documents, but joining its results back would shuffle every text. The
affected ids are therefore added to a blocked Bloom filter (Putze, Sanders and Singler, 2007), a table of at most
``MAX_BLOCKS`` 64-bit blocks that is small enough to broadcast. Rows rejected by the filter skip the shuffle. The rest
go through an exact join, so a false positive shuffles one extra text and does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 21
BITS_PER_ID = 3
# The false positive rate is about 1% at IDS_PER_BLOCK, and nearly 50% at MAX_IDS_PER_BLOCK.
IDS_PER_BLOCK = 4
MAX_IDS_PER_BLOCK = 32


def sift(df: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``id`` may be in ``lookup_df`` and rows whose ``id`` definitely is not.

    Every row is in exactly one output, and rows with the same id, including null, stay together. Each output scans
    ``df``, and ``lookup_df`` is read twice, so both should be materialized. If ``lookup_df`` would saturate the largest
    filter, the second scan is not worthwhile and all rows go to the first output.
    """
    count = lookup_df.count()
    if count > MAX_BLOCKS * MAX_IDS_PER_BLOCK:
        return df, df.filter("false")
    num_blocks = min(MAX_BLOCKS, count // IDS_PER_BLOCK + 1)
    # Each 6-bit field of the hash selects a bit within the block; the remaining bits select the block.
    *bit_hashes, block_hash = (
        f"shiftrightunsigned(xxhash64(bigint(id)), {6 * field})"
        for field in range(BITS_PER_ID + 1)
    )
    block = F.expr(f"{block_hash} % {num_blocks} AS _block")
    bitmask = " | ".join(
        f"shiftleft(1L, int({bit_hash} & 63))" for bit_hash in bit_hashes
    )

    bloom_filter = lookup_df.groupBy(block).agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    probed = df.select("*", block).join(F.broadcast(bloom_filter), "_block", "left")
    is_hit = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return probed.filter(is_hit).drop("_block", "_bits"), probed.filter(~is_hit).drop(
        "_block", "_bits"
    )
