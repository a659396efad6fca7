"""Tests for WARC round trips, revisit records and corruption handling. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest

from martwright.llm import queries, warc
from martwright.llm.corpus import TABLES
from martwright.llm.warc_files import read_chunks, stream_chunks, write_chunks
from tests.comparison import collect_sorted_rows, scale_folder
from tests.llm.samples import (
    assert_matches_corpus_sql,
    generate_text,
    table,
    with_colliding_columns,
)

WARC_DATE = "2026-01-31T12:00:00Z"
TEXT_WITH_WARC_HEADER = (
    "ก\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + generate_text(1, 30_000)
)
PAGES = [
    (1, "http://a.example/x y\r\nWARC-Type: revisit", TEXT_WITH_WARC_HEADER),
    (9, None, TEXT_WITH_WARC_HEADER),
    (2, "u", "é" * 500),
    (3, "u", "é" * 500),
    (4, "u", "x" * 999),
    (5, "u", "x" * 999),
    (6, "u", None),
    (7, "", ""),
]


def build_warc_record(payload, digest):
    headers = f"WARC-Record-ID: <urn:x:1>\r\nWARC-Payload-Digest:\r\n sha1:{digest}\r\nContent-Length: {len(payload)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_round_trip_preserves_payload_bytes_with_running_digests(
    spark, tmp_path, like_a_cluster
):
    pages_df = with_colliding_columns(
        table(
            spark,
            TABLES["pages"],
            [*PAGES, PAGES[0], (None, "u", TEXT_WITH_WARC_HEADER)],
        )
    )
    folder = f"{tmp_path}/my archives"
    files = write_chunks(
        warc.pages_to_chunks(pages_df, WARC_DATE, chunk_bytes=7001), folder
    ).collect()
    assert len(files) > 1 and sum(row.records for row in files) == 9

    chunks_df = read_chunks(spark, folder, chunk_bytes=4096)
    payloads = {}
    for row in chunks_df.orderBy("record_id", "chunk_no").collect():
        payloads[row.record_id] = payloads.get(row.record_id, b"") + row.data
        assert (
            len(row.data) <= 4096
            and row.running_digest == hashlib.sha1(payloads[row.record_id]).hexdigest()
        )
    assert sorted(payload.decode() for payload in payloads.values() if payload) == [
        "x" * 999
    ] * 2 + ["é" * 500, TEXT_WITH_WARC_HEADER]

    records_df = warc.list_records(chunks_df)
    assert collect_sorted_rows(
        records_df.filter("refers_to IS NOT NULL").select("page_id", "refers_to")
    ) == [(None, 9), (1, 9), (2, 3)]
    assert collect_sorted_rows(records_df.select("digest_ok").distinct()) == [(True,)]
    assert collect_sorted_rows(
        records_df.filter("page_id IN (1, 9)").select("url")
    ) == [
        ("about:blank",),
        ("http://a.example/x%20y%0D%0AWARC-Type:%20revisit",),
    ]
    with pytest.raises(FileExistsError):
        write_chunks(chunks_df, folder)
    write_chunks(chunks_df, f"{tmp_path}/copy")
    assert collect_sorted_rows(
        warc.list_records(read_chunks(spark, f"{tmp_path}/copy", 4096))
    ) == collect_sorted_rows(records_df)


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_archived_pages_matches_sql(spark, tmp_path, rows):
    table(spark, TABLES["pages"], rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_corpus_sql(
        queries.archived_pages(spark, str(tmp_path)), "page_records", str(tmp_path)
    )


def test_archived_pages_matches_sql_on_sample_data(spark):
    folder = scale_folder("sf0.001")
    assert_matches_corpus_sql(
        queries.archived_pages(spark, folder), "page_records", folder
    )


def test_streams_large_record_with_bounded_memory():
    compressed = io.BytesIO(
        gzip.compress(build_warc_record(bytes(2**26), "unknown"), compresslevel=1)
    )
    tracemalloc.start()
    total_bytes = sum(
        len(chunk["data"])
        for chunk in stream_chunks(gzip.GzipFile(fileobj=compressed), 2**16)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == 2**26 and peak_memory < 2**21


def test_verifies_hex_and_base32_digests():
    digest = hashlib.sha1(b"abc")
    declared_digests = (
        digest.hexdigest(),
        base64.b32encode(digest.digest()).decode(),
        "0" * 40,
    )
    archive = io.BytesIO(
        b"".join(build_warc_record(b"abc", declared) for declared in declared_digests)
    )
    assert [chunk["digest_ok"] for chunk in stream_chunks(archive, 2)] == [
        None,
        True,
        None,
        True,
        None,
        False,
    ]


def test_truncated_file_fails_read_and_missing_chunk_fails_write(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(build_warc_record(b"abcdef", "x")[:-7])
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_chunks(spark, str(tmp_path)).collect()
    chunks_df = warc.pages_to_chunks(
        table(spark, TABLES["pages"], PAGES[:1]), WARC_DATE
    )
    with pytest.raises(Exception, match="do not make up its payload"):
        write_chunks(chunks_df.filter("chunk_no != 1"), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/*.gz"))
