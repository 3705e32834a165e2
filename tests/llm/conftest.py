from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.queries import WORD_TOKENIZER
from tallyhouse.llm.tokenizing import vocabulary_path
from tests.llm.corpus import DOCUMENTS, edge_case_documents


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    spark.createDataFrame(odd_rows, DOCUMENTS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 999")


@pytest.fixture(scope="session")
def tiny_rows(tiny_dir) -> list[tuple]:
    table = pq.read_table(
        f"{tiny_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return vocabulary_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def in_small_batches(as_if_large, configure):
    """Make groups span partitions and Arrow batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
