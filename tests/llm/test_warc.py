"""All pages and archives in these tests are synthetic."""

import base64
import gzip
from hashlib import sha1
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tallyhouse.llm import files, queries
from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.llm.warc_records import build_record
from tests.llm.corpus import bag, random_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def make_record(page_id, payload, compress=False):
    return build_record(
        page_id, "http://a.example/", payload, None, "2025-01-01T00:00:00Z", compress
    )


def reference_records(rows, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        first_id = min(
            (key for key, other in payloads if other == payload and key is not None),
            default=None,
        )
        type_and_ref = (
            ("response", None)
            if first_id == page_id or len(payload) < min_bytes
            else ("revisit", first_id)
        )
        yield page_id, len(payload), base64.b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


def make_edge_case_pages():
    embedded_records = (make_record(666, b"inner") * 3).decode()
    rows = [
        (page_id, f"http://a.example/{page_id}", random_text(page_id % 9, 40))
        for page_id in range(10, 40)
    ]
    return rows + [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/\r\nContent-Length: 0\r\n\r\n", embedded_records),
        # The last embedded record ends exactly where the enclosing one does, so a real record follows it.
        (4, "http://a.example/" + "long" * 5000, embedded_records[:-4]),
        (5, "http://a.example/é", random_text(20, 5000) + embedded_records + "😀"),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (None, "u", "twice"),
        (None, "u", "without an id"),
    ]


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 700), (True, 900), (False, 1 << 20)]
)
def test_edge_case_pages_round_trip_at_any_split_size(
    spark, tmp_path, compress, split_bytes
):
    archive_dir = str(tmp_path / "web archive")
    rows = make_edge_case_pages()
    pages = with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2))
    assert write_archives(pages, archive_dir, compress=compress) == len(rows)
    records = read_archives(spark, archive_dir, split_bytes).collect()
    assert bag([row[name] for name in INDEX_COLUMNS] for row in records) == bag(
        reference_records(rows)
    )
    assert {row.payload for row in records} == {
        None,
        *((html or "").encode() for _, _, html in rows),
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, out_dir, as_if_large
):
    rows = [
        (page_id, "u", "tiny" if page_id % 2 else "large enough")
        for page_id in range(60)
    ]
    write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA), out_dir, min_revisit_bytes=5
    )
    assert bag(read_archives(spark, out_dir).select(*INDEX_COLUMNS)) == bag(
        reference_records(rows, 5)
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in Path(out_dir).glob("*.gz")
    )


def test_gzip_member_inside_payload_is_not_read_as_record(spark, tmp_path):
    outer_member = gzip.compress(
        make_record(1, make_record(666, b"inner", compress=True)), compresslevel=0
    )
    (tmp_path / "a.warc.gz").write_bytes(
        outer_member + make_record(2, b"next", compress=True)
    )
    assert sorted(
        row.page_id for row in read_archives(spark, str(tmp_path), 300).collect()
    ) == [1, 2]


def test_truncated_archive_raises_or_is_marked_damaged(spark, tmp_path):
    complete_record = make_record(1, b"first")
    (tmp_path / "a.warc").write_bytes(complete_record + make_record(2, b"second")[:-9])
    (tmp_path / "b.warc").write_bytes(b"no archive at all")
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_archives(spark, str(tmp_path)).collect()
    records = read_archives(spark, str(tmp_path), 300, strict=False).select(
        "offset", "record_type"
    )
    assert bag(records) == bag(
        [(0, "response"), (len(complete_record), "damaged"), (0, "damaged")]
    )


def test_task_retry_leaves_single_file(tmp_path):
    with pytest.raises(OSError), files.create(tmp_path.as_uri(), "part.warc") as stream:
        stream.write(b"half")
        raise OSError
    assert not (tmp_path / "part.warc").exists()
    for _ in range(2):
        with files.create(tmp_path.as_uri(), "part.warc") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_sample_records_match_reference(spark, tiny_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{tiny_dir}/pages.parquet").to_pylist()
    ]
    assert bag(queries.warc_round_trip(spark, tiny_dir)) == bag(reference_records(rows))


def test_empty_input(spark, out_dir):
    assert write_archives(spark.createDataFrame([], PAGES_SCHEMA), out_dir) == 0
    assert read_archives(spark, out_dir).collect() == []
