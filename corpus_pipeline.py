"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Low-quality documents and hosts are filtered first so they do not affect counts in later stages. Boilerplate is removed
before near-duplicate detection because it makes different pages look similar. Document-level deduplication runs before
substring deduplication, which is more expensive.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns, regardless of their names.
Every stage returns an empty table for empty input and processes texts of any length without truncation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import line_dedup, quality, queries, simhash, substring_dedup
from tallyhouse.llm.documents import apply_text_operator, filter_by_min_words
from tallyhouse.plans.staging import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a low-quality host.

    Duplicate rows are kept or dropped together. Rows without a source are evaluated on text alone. Ids are optional.
    """
    return quality.keep_good_documents(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sites. Every row is kept, even if its text becomes empty.

    The first copy of a widely mirrored article keeps its body, so the corpus retains one copy. Null and empty texts are
    unchanged, duplicate rows are cleaned identically, and rows without a source do not add to a line's site count.
    """
    return apply_text_operator(
        docs, partial(line_dedup.remove_boilerplate, keep_originals=True)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near duplicates.

    Duplicate rows form one cluster, as do all null and empty texts. Missing ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 words or more from all but the first document that contains them.

    This is the last stage that removes text, so it also drops documents now below the minimum word count, including
    null and empty texts. Rows that share an id are not deduplicated against each other, and missing ids sort last.
    """
    return filter_by_min_words(
        apply_text_operator(docs, substring_dedup.remove_repeated_passages),
        quality.QualityRules().min_words,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences, returning one row per document piece.

    Every row is packed, including duplicates and rows without an id. A null or empty text yields only the end token.
    """
    return queries.compute_piece_placements(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", strip_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
