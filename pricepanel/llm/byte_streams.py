"""Stream binary files of any size through tasks using Spark's text reader.

The ``binaryFile`` source loads a whole file into one value, which does not scale to gigabyte crawl archives. The text
reader instead breaks a file into chunks at a separator. With Hadoop's passthrough codec, the file is neither
decompressed nor split across partitions, so a single task receives all of its raw chunks in order.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"
}
# Spark's bundled shaded Hadoop client reads this setting from the second key.
_EXTENSION_SETTINGS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def scan_file_chunks(
    spark: SparkSession, directory: str, extension: str, separator: str
) -> DataFrame:
    """Recursively read files with ``extension`` as chunks ending in ``separator``. Do not shuffle the result."""
    reader = spark.read.options(
        **_PASSTHROUGH_CODEC_OPTIONS, **dict.fromkeys(_EXTENSION_SETTINGS, extension)
    )
    lines = reader.text(
        directory,
        lineSep=separator,
        pathGlobFilter=f"*{extension}",
        recursiveFileLookup=True,
    )
    chunk = concat(col("value").cast("binary"), lit(separator.encode())).alias("piece")
    return lines.select("_metadata.file_path", "_metadata.file_size", chunk)


def _take_bytes(chunks: Iterable[bytes], num_bytes: int) -> Iterator[bytes]:
    for chunk in chunks:
        yield chunk[:num_bytes]
        num_bytes -= len(chunk)


def iter_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield ``(path, chunks)`` per file in a :func:`scan_file_chunks` partition. Files need not be fully consumed."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["file_path"].to_pylist(),
            batch["file_size"].to_pylist(),
            batch["piece"],
        )
    )
    for (path, file_size), file_rows in groupby(rows, lambda row: row[:2]):
        # Truncate to the file size, since the separator appended to the last chunk may not be in the file.
        yield path, _take_bytes((chunk.as_py() for *_, chunk in file_rows), file_size)


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._unread or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._unread = chunk[:size], chunk[size:]
        return size


def open_chunk_stream(chunks: Iterable[bytes]) -> io.BufferedReader:
    """Return a file object that reads lazily from ``chunks``."""
    return io.BufferedReader(_ChunkReader(chunks))
