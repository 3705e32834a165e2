"""The operators applied, with production settings, to ``documents.parquet`` and ``pages.parquet`` of a folder.

Each returns a compact account of its operator's result: verdicts, counts and digests in place of texts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    line_dedup,
    packing,
    quality,
    simhash,
    token_files,
    warc,
)
from tallyhouse.llm.collocations import top_collocations
from tallyhouse.llm.documents import text_or_empty, extract_words
from tallyhouse.llm.jaccard_join import cluster_similar_documents
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.tokenizing import vocabulary_path
from tallyhouse.plans.staging import new_staging_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
TOKEN_FILE_END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The newest document (largest id) in a group is the one kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level rules."""
    metrics = quality.add_quality_metrics(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_quality_rules(metrics.drop("text")).select(
        "doc_id",
        *metric_names,
        "base_failed",
        "kept",
        "rule_failed",
        "host_failed",
        "host_rate",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.encode_texts(
        docs, vocabulary_path(BYTE_RANKS, tokenizer_dir), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_text.extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, storing duplicates as revisit records, and return the records read back."""
    output_path = out_dir or new_staging_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_path)
    records = warc.read_archives(spark, output_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with boilerplate lines removed, plus its original and removed line counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the placement of each piece."""
    return compute_piece_placements(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def compute_piece_placements(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split and pack ``docs``, returning each piece with its token id checksum, sequence id and offset."""
    pieces = packing.tokenize_and_split(
        docs, vocabulary_path(WORD_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return packing.best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as range-coded shards, then read them back and return their checksums."""
    output_path = out_dir or new_staging_path(spark, "tokens")
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        tokenizer_path,
        TOKEN_FILE_END_ID,
    )
    return (
        token_files.read_token_files(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("kept", extract_words(text_or_empty())).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def jaccard_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, min_percent: int = 90
) -> DataFrame:
    """Return each document's distinct shingle count and its near-duplicate group by Jaccard similarity."""
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents"), shingle_words, min_percent
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations for each language, ranked by association strength."""
    return top_collocations(read_table(spark, data_dir, "documents"))
