"""Boilerplate removal: drops lines that are shared by many distinct sites. Uses only built-in Spark functions.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches are bounded in size and merged before the
shuffle, so a line that appears on every page causes no skew. An exact distinct count is computed only for lines whose
estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    ROW_KEY,
    WHITE_SPACE,
    bind_once,
    lines,
    row_key,
    extract_host,
    text_or_empty,
    unpack_doc_struct,
    pack_doc_struct,
)
from tallyhouse.llm.sieve import sift
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import stage

MIN_SITES = 10
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
DOUBT = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    *,
    keep_originals: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Lines are trimmed before comparison, and blank lines are always kept. A site is the host of ``source``. Rows without
    a site do not contribute to the counts but still have their boilerplate removed. All input rows are returned,
    including duplicates, and empty input gives empty output. Null text stays null with zero lines, and text that is
    entirely boilerplate becomes empty. Each text, however long, is split by a single task, which holds both the text
    and its lines in memory.

    By default, an article mirrored on many sites is removed entirely. With ``keep_originals``, a document keeps the
    boilerplate lines that appear on no site under a smaller ``doc_id``, if they make up more than half its characters.
    """
    occurrences = stage(extract_line_occurrences(docs))
    boilerplate = stage(find_boilerplate_lines(occurrences, min_sites, sketch_bits))
    # Stage the result: Spark only splits a skewed join if neither side comes directly from an aggregation.
    removals = stage(
        lookup_join(
            occurrences, boilerplate, "line_hash", row_id="id, text_hash, place"
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("collect_set(place) AS places"),
            F.expr("collect_set(if(id = first_id, place, NULL)) AS own"),
        )
    )
    candidates, unaffected = sift(docs.select(pack_doc_struct(), *row_key()), removals)
    # Never broadcast the removals: they grow with the corpus and are much larger in memory than on disk.
    annotated = candidates.join(
        removals.hint("merge"), list(ROW_KEY), "left"
    ).unionByName(unaffected, allowMissingColumns=True)

    text = F.col("doc.text")
    removed_positions = F.col("places")
    original_positions = F.col("own")
    if keep_originals:
        is_original = (F.size(original_positions) > 0) & (
            2 * _length_of_lines(text, original_positions) > F.length(text)
        )
        annotated = annotated.withColumn(
            "places",
            F.when(
                is_original, F.array_except(removed_positions, original_positions)
            ).otherwise(removed_positions),
        )

    def drop_boilerplate_lines(text_lines: Column) -> Column:
        return F.transform(
            F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), removed_positions
            ),
            lambda pos: text_lines[pos],
        )

    return unpack_doc_struct(
        annotated,
        text=F.when(removed_positions.isNull(), text).otherwise(
            F.array_join(bind_once(lines(text), drop_boilerplate_lines), "\n")
        ),
        n_lines=F.when(text != "", F.size(lines(text))).otherwise(0).cast("bigint"),
        n_removed_lines=F.coalesce(F.array_size(removed_positions), F.lit(0)).cast(
            "bigint"
        ),
    )


def _length_of_lines(text: Column, positions: Column) -> Column:
    return bind_once(
        lines(text),
        lambda text_lines: F.aggregate(
            positions, F.lit(0), lambda acc, pos: acc + F.length(text_lines[pos])
        ),
    )


def extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: the document key, ``site``, position (``place``) and 128-bit ``line_hash``."""
    return (
        docs.select(
            *row_key(),
            extract_host(F.col("source")).alias("site"),
            lines(text_or_empty()).alias("lines"),
        )
        .select(*ROW_KEY, "site", F.posexplode_outer("lines").alias("place", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter("line != ''")
        .select(*ROW_KEY, "site", "place", F.unhex(F.md5("line")).alias("line_hash"))
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the ``line_hash`` of each line on at least ``min_sites`` sites, and its smallest id there as ``first_id``.

    Each HyperLogLog sketch has ``2 ** sketch_bits`` registers.
    """
    if min_sites < 2:
        raise ValueError(
            "A line must be on at least two sites to count as boilerplate."
        )
    margin = math.ceil(min_sites * DOUBT * 1.04 / math.sqrt(2**sketch_bits))
    occurrences_with_site = occurrences.filter("site IS NOT NULL")
    estimates = stage(
        occurrences_with_site.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
            F.min("id").alias("first_id"),
        )
        .filter(F.col("sites") >= min_sites - margin)
    )
    is_above_margin = F.col("sites") >= min_sites + margin
    borderline = estimates.filter(~is_above_margin).select("line_hash")
    confirmed = (
        lookup_join(
            occurrences_with_site,
            borderline,
            "line_hash",
            "left_semi",
            row_id="id, text_hash, place",
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"), F.min("id").alias("first_id"))
        .filter(F.col("sites") >= min_sites)
    )
    return estimates.filter(is_above_margin).union(confirmed).drop("sites")
