"""Test WARC round trips and capture assembly, including the record linking conventions of other crawlers."""

import gzip
import hashlib
import random
import zlib

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from pricepanel.llm import queries, queries_sql
from pricepanel.llm.byte_streams import open_chunk_stream, iter_files, scan_file_chunks
from pricepanel.llm.captures import assemble_captures, metadata_field, resolve_revisits
from pricepanel.llm.warc import parse_archive, read_records, write_archives
from tests.llm.corpora import (
    assert_equals_sql,
    frame,
    sort_rows,
    with_conflicting_columns,
)

LONG, SHORT = "é" * 50, "x" * 99
# Synthetic page content that mimics a WARC record boundary.
FORGED_WARC_CONTENT = "<p>\0\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}?q=1#top", LONG)
        for page_id in (30, 4, 100)
    ),
    *((page_id, "http://example.org", SHORT) for page_id in (5, 6, 6)),
    (7, None, None),
    (8, "", ""),
    (9, "http://example.org/a b\r\nWARC-Type: revisit", FORGED_WARC_CONTENT),
    (10, "http://example.org/long", "<b>long</b>" * 400_000),
    (None, "http://example.org/anonymous", LONG),
]


def round_trip_warc(spark, rows, archive_dir):
    pages = with_conflicting_columns(
        frame(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )
    write_archives(pages, str(archive_dir), queries.CAPTURED_AT)
    return assemble_captures(read_records(spark, str(archive_dir)))


def record(record_type, record_id, *concurrent_to, block=b"made up"):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
    ]
    lines += [
        *(f"WARC-Concurrent-To: <{linked_id}>" for linked_id in concurrent_to),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_as_nested_captures(spark, tmp_path):
    captures = round_trip_warc(spark, PAGES, tmp_path / "archives")
    page_id_col = metadata_field("page-id").cast("long")
    by_page = {
        row.page_id: row
        for row in captures.withColumn("page_id", page_id_col).collect()
    }
    assert len(by_page) == len(PAGES) - 1
    expected = set()
    for page_id, _, html in PAGES:
        capture = by_page[page_id]
        payload = (html or "").encode()
        is_revisit = html == LONG and page_id != 4
        assert (
            len(capture.requests),
            len(capture.metadata),
            capture.others,
            capture.part,
        ) == (1, 1, [], 0)
        assert capture.response.payload == (b"" if is_revisit else payload)
        digest = hashlib.sha256(payload).hexdigest()
        assert capture.response.declared_digest == f"sha256:{digest}"
        expected.add(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", 4) if is_revisit else ("response", None)),
                1,
                1,
            )
        )
    assert (
        by_page[30].requests[0].http_head == "GET /30?q=1 HTTP/1.1\r\nHost: example.org"
    )
    assert by_page[7].target_uri == "about:blank"
    assert sort_rows(resolve_revisits(captures, page_id_col).collect()) == sort_rows(
        expected
    )

    members = []
    for archive in (tmp_path / "archives").glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(PAGES)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_resolves_links_in_either_direction_and_across_archives(spark, tmp_path):
    plain = [
        record("response", "r1"),
        record("request", "q2"),
        record("metadata", "m1", "q1"),
        record("warcinfo", "w"),
    ]
    plain += [
        record("metadata", "m2", "q2", "r2"),
        record("request", "q3", "lost"),
        record("metadata", "m3", "lost"),
    ]
    gzip_records = [
        record("request", "q1", "r1"),
        record("response", "r2", "q2", "r1"),
        record("response", "r1"),
    ]
    gzip_records += [
        record("metadata", "a", "b"),
        record("metadata", "b", "a"),
        record("request", "q1", "r1"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    actual = [
        (
            row.capture_id,
            row.response is not None,
            [rec.record_id for rec in row.requests + row.metadata + row.others],
        )
        for row in assemble_captures(
            with_conflicting_columns(read_records(spark, str(tmp_path)))
        ).collect()
    ]
    assert sorted(actual) == [
        ("<a>", False, ["<a>"]),
        ("<b>", False, ["<b>"]),
        ("<lost>", False, ["<q3>", "<m3>"]),
        ("<r1>", True, ["<q1>", "<m1>"]),
        ("<r2>", True, ["<q2>", "<m2>"]),
        ("<w>", False, ["<w>"]),
    ]


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_records = (record("metadata", f"m{i}", "r") for i in range(300))
    (tmp_path / "crowded.warc").write_bytes(
        b"".join([record("response", "r"), *metadata_records])
    )
    rows = assemble_captures(
        read_records(spark, str(tmp_path)), part_records=50
    ).collect()
    assert (
        sum(len(row.metadata) for row in rows) == 300
        and max(len(row.metadata) for row in rows) < 80
    )
    assert [row.part for row in rows if row.response] == [0]


def test_corruption_is_reported_after_valid_records():
    # These archives are intentionally corrupted.
    valid = record("response", "r")
    for content in (
        valid + valid[:-9],
        valid + b"junk",
        gzip.compress(valid) + gzip.compress(valid)[:30],
    ):
        assert [rec["record_type"] for rec in parse_archive([content])] == [
            "response",
            "damaged",
        ]


def test_corrupt_archive_does_not_affect_others_in_same_task(
    spark, session_settings, tmp_path
):
    session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    # Every second archive is intentionally corrupted, with many trailing bytes after the point of corruption.
    for i in range(12):
        junk = b"junk\r\n" * 5000 * (i % 2)
        (tmp_path / f"{i}.warc.gz").write_bytes(
            gzip.compress(record("response", i)) + junk
        )
    counts = read_records(spark, str(tmp_path)).groupBy("record_type").count()
    assert dict(counts.collect()) == {"response": 12, "damaged": 6}


def test_chunked_scan_preserves_bytes_and_keeps_each_file_in_one_partition(
    spark, session_settings, tmp_path
):
    session_settings({"spark.sql.files.maxPartitionBytes": "100k"})
    random_bytes = random.Random(1).randbytes(3_000_000)
    contents = (
        random_bytes,
        gzip.compress(random_bytes),
        b"\r\n",
        b"a\r\r\n\r\n",
        b"\r\n\xff\r",
    )
    for extension in ".warc", ".warc.gz":
        for i, content in enumerate(contents):
            (tmp_path / f"{i}{extension}").write_bytes(content)
        chunks_df = scan_file_chunks(spark, str(tmp_path), extension, "\r\n")
        assert chunks_df.select(
            "file_path", spark_partition_id()
        ).distinct().count() == len(contents)
        assert chunks_df.agg(F.max(length("piece"))).first()[0] < len(random_bytes) / 5
        actual = {
            path: open_chunk_stream(chunks).read()
            for path, chunks in iter_files(chunks_df.toArrow().to_batches())
        }
        assert tuple(actual[path] for path in sorted(actual)) == contents


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert (
        resolve_revisits(
            round_trip_warc(spark, [], tmp_path / "archives"), metadata_field("page-id")
        ).count()
        == 0
    )


def test_report_matches_sql_on_sample_data(spark, sample_dir):
    assert_equals_sql(
        queries.warc_captures(spark, sample_dir), queries_sql.WARC_CAPTURES, sample_dir
    )
