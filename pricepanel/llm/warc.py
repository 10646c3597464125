"""Write pages as WARC 1.1 archives and read archives into a DataFrame of records.

Reads and writes use Spark's built-in file formats, so they work with any storage Spark supports, and a lost executor
leaves no partial archive behind. :mod:`pricepanel.llm.captures` joins the records into one row per capture.
"""

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricepanel.llm.byte_streams import open_chunk_stream, iter_files, scan_file_chunks
from pricepanel.storage import filesystem
from pricepanel.storage.output import writer
from pricepanel.storage.scratch import materialize_with_counts

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
CONTENT_TYPES = "response", "revisit", "resource"
DAMAGED_RECORD_TYPE = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_MAX_BROADCAST_DIGESTS = 200_000
_BATCH_BYTES = 2**23
_RENAMING_THREADS = 16
# Chunk delimiters: they occur at least once per record in plain archives, and by chance about every 64 KiB in gzip.
_SEPARATORS = {".warc": "\r\n\r\n", ".warc.gz": "\r\n"}


def _concat_text(*parts: Column | str) -> Column:
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def _record_id(role: str, page_key: Column) -> Column:
    """Build a name-based UUID, so record ids stay stable when an archive is rewritten."""
    digest = md5(_concat_text(role, page_key))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(fields: dict[str, Column | str], block: Column) -> Column:
    """Serialize a complete WARC record, omitting header fields with null values."""
    fields = fields | {"Content-Length": octet_length(block)}
    header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *(_concat_text(f"{name}: ", value) for name, value in fields.items()),
    )
    return _concat_text(header, "\r\n\r\n", block, "\r\n\r\n").cast("binary")


def _build_page_records(captured_at: datetime) -> list[Column]:
    """Build the request, response (or revisit) and metadata records for a page."""
    uri = col("uri")
    html = col("html")
    page_key = col("page_key")
    original_key = col("original")
    is_revisit = coalesce(original_key != page_key, lit(False))
    content_id = _record_id("content", page_key)
    common = {
        "WARC-Date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": uri,
    }

    def build_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(record_type, page_key),
        }
        return _build_record(
            fields
            | common
            | {"WARC-Concurrent-To": content_id, "Content-Type": content_type},
            block,
        )

    host, path = (
        regexp_extract(uri, "^[^:/?#]+://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    content_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": content_id,
        **common,
        "WARC-Payload-Digest": _concat_text("sha256:", col("digest")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("content", original_key)),
        "Content-Type": "application/http; msgtype=response",
    }
    response = _concat_text(
        _RESPONSE_HEAD,
        octet_length(html),
        "\r\n\r\n",
        when(is_revisit, "").otherwise(html),
    )
    request = _concat_text("GET /", path, " HTTP/1.1\r\nHost: ", host, "\r\n\r\n")
    return [
        build_concurrent_record(
            "request", "application/http; msgtype=request", request
        ),
        _build_record(content_fields, response),
        build_concurrent_record(
            "metadata",
            "application/warc-fields",
            concat_ws("", _concat_text("page-id: ", col("page_id"), "\r\n")),
        ),
    ]


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    """Rename ``.txt`` part files to ``.warc.gz``. Runs in parallel because each rename is a separate storage call."""

    def rename(name: str) -> None:
        filesystem.rename(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(
            pool.map(
                rename,
                (
                    name
                    for name in filesystem.list_child_names(spark, folder)
                    if name.endswith(".txt")
                ),
            )
        )


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new ``folder``, one gzip member per record.

    Each page produces a request, a response with the UTF-8 HTML, and a metadata record with its id. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the smallest id gets the response and the rest get revisit records.

    Null HTML is written as empty, a missing URL as ``about:blank``, and spaces and control characters in a URL as
    ``%20``. Pages with a null id sort last among duplicates. Duplicate rows produce duplicate records, and other
    columns are ignored.
    """
    html = coalesce("html", lit(""))
    uri = regexp_replace(
        coalesce(nullif("url", lit("")), lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    prepared = pages.select(
        "page_id", uri.alias("uri"), html.alias("html"), sha2(html, 256).alias("digest")
    )
    prepared = prepared.withColumn(
        "page_key", md5(concat_ws(" ", "digest", "uri", "page_id"))
    )
    original_key = F.min(struct(col("page_id").isNull(), "page_id", "page_key"))[
        "page_key"
    ]
    duplicate_digests = (
        prepared.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_key.alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    originals, counts = materialize_with_counts(
        duplicate_digests.drop("pages"), "originals", size=lit(1)
    )
    originals = (
        broadcast(originals) if counts["size"] <= _MAX_BROADCAST_DIGESTS else originals
    )

    @arrow_udf("binary")
    def gzip_members(*records: pa.Array) -> pa.Array:
        def compress_records(page_records: tuple[pa.Scalar, ...]) -> bytes:
            members = b"".join(
                gzip.compress(record.as_py(), compresslevel=3, mtime=0)
                for record in page_records
            )
            # Small gzip members end in a zero byte. Drop it, as the text writer adds it back as the line separator.
            return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[
                :-1
            ]

        return pa.array(map(compress_records, zip(*records)), pa.binary())

    rows = prepared.join(originals, "digest", "left").select(
        gzip_members(*_build_page_records(captured_at)).cast("string")
    )
    writer(rows).option("maxRecordsPerFile", 20_000).text(folder, lineSep="\0")
    _rename_part_files(pages.sparkSession, folder)


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    """Read header fields up to the next blank line, keyed by lowercase name."""
    fields: dict[str, list[str]] = {}
    values: list[str] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and values:
            values[-1] = f"{values[-1]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t"))
    return fields


def _read_record(stream: BinaryIO) -> dict:
    """Parse one record from a stream positioned just after its version line."""
    fields = _read_fields(stream)
    headers = {name: values[0] for name, values in fields.items()}
    length = int(headers.get("content-length", ""))
    if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
        raise EOFError("The block is not as long as its header says")
    http_head, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, payload = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type", "").lower(),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "declared_digest": headers.get("warc-payload-digest"),
        "http_head": None if http_head is None else http_head.decode(errors="replace"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def parse_archive(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive. On corrupt input, yield a ``damaged`` record and stop."""
    stream = open_chunk_stream(chunks)
    if stream.peek(1).startswith(b"\x1f"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("No record starts here")
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        yield {
            "record_id": None,
            "record_type": DAMAGED_RECORD_TYPE,
            "concurrent_to": [],
            "payload": str(error).encode(),
        }


def read_records(
    spark: SparkSession, folder: str, with_content: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one ``RECORD_SCHEMA`` row per record.

    ``payload`` is the block after any HTTP headers; ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed
    from it. If ``with_content`` is false, response, revisit and resource records keep both but have a null payload.
    A missing record id is generated from the archive path and record index. Archives are streamed, so they can be any
    size, but each record must be under 2 GiB.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path, chunks in iter_files(batches):
            for index, record in enumerate(parse_archive(chunks)):
                record.update(
                    archive=path, record_id=record["record_id"] or f"<{path}#{index}>"
                )
                if not with_content and record["record_type"] in CONTENT_TYPES:
                    record["payload"] = None
                rows.append(record)
                batch_bytes += 1024 + len(record["payload"] or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    plain, gzipped = (
        scan_file_chunks(spark, folder, extension, separator)
        for extension, separator in _SEPARATORS.items()
    )
    return plain.union(gzipped).mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )
