"""Data skew tests: fully duplicated rows (including the ID) can dominate a table and must not all go to one task."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import (
    collocations,
    exact_dedup,
    jaccard_join,
    packing,
    periodic_runs,
    simhash,
    substring_dedup,
    token_files,
)
from tallyhouse.llm.tasks import range_partition
from tests.llm.corpus import DOCUMENTS, bag, random_text

NUM_DUPLICATE_ROWS = 800
NUM_OTHER_ROWS = 400


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [
        (doc_id, random_text(doc_id, 60), "a") for doc_id in range(NUM_OTHER_ROWS)
    ] + [(None, random_text(0, 60), "a")] * NUM_DUPLICATE_ROWS
    path = str(tmp_path_factory.mktemp("repeated") / "documents.parquet")
    spark.createDataFrame(rows, DOCUMENTS).repartition(8).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(autouse=True)
def a_task_per_file(as_if_large, configure):
    configure({"spark.sql.files.minPartitionNum": "8"})


def test_duplicate_rows_span_range_partitions(docs):
    partition_sizes_df = (
        range_partition(docs, "doc_id").groupBy(F.spark_partition_id()).count()
    )
    assert (
        max(row["count"] for row in partition_sizes_df.collect())
        <= NUM_DUPLICATE_ROWS / 2
    )


def test_exact_dedup_keeps_one_row_across_partitions(docs):
    duplicates_df = exact_dedup.find_exact_duplicates(
        docs.filter("doc_id IS NULL")
    ).select("group_size", "kept")
    assert bag(duplicates_df) == {
        (NUM_DUPLICATE_ROWS, True): 1,
        (NUM_DUPLICATE_ROWS, False): NUM_DUPLICATE_ROWS - 1,
    }


def test_duplicate_rows_span_shards(spark, docs, out_dir, tokenizer_path, library_ids):
    token_files.write_token_files(docs, out_dir, tokenizer_path, end_id=1)
    shard_sizes_df = (
        spark.read.parquet(f"{out_dir}/index").groupBy("shard").sum("n_ids")
    )
    assert max(
        n_ids for _, n_ids in shard_sizes_df.collect()
    ) <= NUM_DUPLICATE_ROWS / 2 * len(library_ids(random_text(0, 60)))
    written_rows = sorted(
        token_files.read_token_files(spark, out_dir).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in written_rows] == [
        *range(NUM_OTHER_ROWS),
        *[None] * NUM_DUPLICATE_ROWS,
    ]


def test_duplicate_chunks_get_distinct_placements(docs):
    placements_df = packing.best_fit(
        docs.selectExpr("doc_id", "25 AS length"), capacity=100
    ).select("sequence_id", "offset")
    assert bag(placements_df) == bag(
        (i // 4, i % 4 * 25) for i in range(NUM_OTHER_ROWS + NUM_DUPLICATE_ROWS)
    )


def test_simhash_drops_duplicate_rows_before_shuffle(docs):
    deduped_df = simhash.drop_near_duplicates(docs)
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    map_side_plan = plan[plan.index("row_number(), 1, Partial") :].partition(
        "FileScan"
    )[0]
    assert "Exchange" not in map_side_plan
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(
        range(NUM_OTHER_ROWS)
    )


def test_windows_of_duplicate_rows_are_shuffled_once(docs, monkeypatch):
    original_fn = substring_dedup._repeated_windows
    captured_inputs = []
    monkeypatch.setattr(
        substring_dedup,
        "_repeated_windows",
        lambda df, *args: captured_inputs.append(df) or original_fn(df, *args),
    )
    cleaned_df = substring_dedup.remove_repeated_passages(docs)
    assert bag(cleaned_df.select("n_removed")) == {
        (0,): NUM_OTHER_ROWS,
        (60,): NUM_DUPLICATE_ROWS,
    }
    assert captured_inputs[0].count() == NUM_OTHER_ROWS + 1


def test_deduplicates_texts_before_similarity_join(docs):
    clusters_df = jaccard_join.cluster_similar_documents(docs).select(
        "doc_id", "component_id"
    )
    assert bag(clusters_df) == bag(
        [(doc_id, doc_id) for doc_id in range(NUM_OTHER_ROWS)]
        + [(None, 0)] * NUM_DUPLICATE_ROWS
    )


def test_handles_table_with_only_blank_texts(spark):
    rows = [(1, None, None), (2, "", "en"), (2, "", "en"), (3, " \n", "en")]
    blank_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert bag(jaccard_join.cluster_similar_documents(blank_df)) == bag(
        (row[0], 0, row[0]) for row in rows
    )
    assert collocations.top_collocations(blank_df, min_count=1).isEmpty()
    assert bag(
        periodic_runs.collapse_runs(blank_df).filter("size(runs) = 0").drop("runs")
    ) == bag(rows)
