"""Tests for filesystem URI handling. All buckets and accounts are fictitious and are never contacted."""

import pytest
from pyarrow import fs

from tallyhouse.llm import files, token_files, warc


@pytest.mark.parametrize(
    ("address", "for_arrow"),
    [
        ("s3a://bucket/crawl/a b#1.warc", "s3://bucket/crawl/a%20b%231.warc"),
        (
            "wasbs://box@account.blob.core.windows.net/a",
            "abfss://box@account.blob.core.windows.net/a",
        ),
        ("hdfs://node:8020/a", "hdfs://node:8020/a"),
        ("file:/mnt/100%", "file:/mnt/100%25"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(address, for_arrow):
    assert files.to_arrow_uri(address) == for_arrow


def test_arrow_resolves_converted_uri_to_same_object():
    filesystem, path = fs.FileSystem.from_uri(
        files.to_arrow_uri("s3a://bucket/a b") + "?region=eu-west-1"
    )
    assert (filesystem.type_name, path) == ("s3", "bucket/a b")


def test_unsupported_filesystem_fails_fast(spark, tokenizer_path):
    invalid_docs = spark.range(1)
    unsupported_uri = "ftp://host.example/out"
    for job in (
        lambda: warc.write_archives(invalid_docs, unsupported_uri),
        lambda: warc.read_archives(spark, unsupported_uri),
        lambda: token_files.write_token_files(
            invalid_docs, unsupported_uri, tokenizer_path, 1
        ),
        lambda: token_files.read_token_files(spark, unsupported_uri),
    ):
        with pytest.raises(ValueError, match="Tasks cannot open"):
            job()
