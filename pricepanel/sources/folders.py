"""Read folders of many small files as DataFrames with one row per file.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and either fail on an unreadable
file or drop it silently, whereas a manifest has to account for all of them. They also collect the full listing on
the driver. This module instead uses Arrow on the executors to list files and read only the requested ones.
"""

import errno
import os
import time
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, timestamp_micros

from pricepanel.functions.paths import is_download, relative_path
from pricepanel.schemas import BIGINT, BOOLEAN, STRING, schema
from pricepanel.session import get_shuffle_partitions
from pricepanel.storage.filesystem import qualify_path
from pricepanel.storage.scratch import materialize

# Folders down to this depth are distributed across tasks; deeper levels are listed recursively within each task.
SHARED_DEPTH = 3

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Keep batches small: a worker holds several copies while sending one to Spark, and retains that memory afterwards.
_BATCH_BYTES = 2**20
_BATCH_ENTRIES = 10_000
_RETRY_PAUSES = 0.1, 1.0
# Non-retryable errors: the file is missing, inaccessible, not a regular file, or corrupt.
_LASTING_FAULTS = {
    errno.ENOENT,
    errno.ENOTDIR,
    errno.EACCES,
    errno.EPERM,
    errno.EISDIR,
    errno.ELOOP,
    errno.EBADMSG,
}
_ENTRY = schema(
    path=STRING, is_folder=BOOLEAN, filesize_bytes=BIGINT, modified_us=BIGINT
)


@dataclass(frozen=True)
class Folder:
    """A folder accessible to all executors. Listing is separate from reading, so files can be filtered first."""

    filesystem: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Resolve ``location`` as Spark would, on a mounted disk, HDFS, S3 or any other Arrow filesystem."""
        scheme, _, path = qualify_path(spark, location).partition(":")
        filesystem, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
        )
        if filesystem.get_file_info(root).type != fs.FileType.Directory:
            raise FileNotFoundError(f"No such folder: {location}")
        return cls(filesystem, root.rstrip("/"))

    def list_files(self, spark: SparkSession, recursive: bool = True) -> DataFrame:
        """Return each file's ``relative_path``, ``filesize_bytes`` and ``modified_at``.

        The listing is materialized so that retried tasks see the same files even if the folder changes.
        """
        null_bigint = lit(None).cast("bigint")
        root_df = (
            spark.range(0, 1, 1, 1)
            .select(lit(self.root), lit(True), null_bigint, null_bigint)
            .toDF(*_ENTRY.names)
        )
        entries_df = root_df.mapInArrow(
            partial(_expand_folders, self.filesystem, False), _ENTRY
        )
        for depth in range(1, SHARED_DEPTH + 1) if recursive else ():
            expand_level = partial(
                _expand_folders, self.filesystem, depth == SHARED_DEPTH
            )
            entries_df = entries_df.repartition(
                get_shuffle_partitions(spark), "path"
            ).mapInArrow(expand_level, _ENTRY)
        files = entries_df.filter(~col("is_folder")).select(
            relative_path(col("path"), self.root).alias("relative_path"),
            "filesize_bytes",
            timestamp_micros("modified_us").alias("modified_at"),
        )
        return materialize(files, "listing")

    def read(self, files: DataFrame) -> DataFrame:
        """Add a binary ``content`` column to a listing. It is null for missing, inaccessible or corrupt files.

        Other I/O errors are retried and then fail the task, so a transient outage never marks a valid file as bad.
        """
        filesystem = self.filesystem

        @arrow_udf("binary")
        def read_files(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _read_files(filesystem, paths)

        # The listing is much smaller than the file contents, so its size must not determine the partition count.
        repartitioned_df = files.repartition(
            get_shuffle_partitions(files.sparkSession), "relative_path"
        )
        return repartitioned_df.withColumn(
            "content", read_files(concat(lit(f"{self.root}/"), "relative_path"))
        )


def _list_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool, int | None, int]]:
    """Yield a folder's direct children. Local listings are streamed; Arrow loads other listings in full."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            yield info.path, info.type == fs.FileType.Directory, info.size, (
                info.mtime_ns or 0
            ) // 1000
        return
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                stat_result = entry.stat(follow_symlinks=entry.is_file())
                yield entry.path, entry.is_dir(), stat_result.st_size, stat_result.st_mtime_ns // 1000


def _walk(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool, int | None, int]]:
    for path, is_folder, *metadata in _list_entries(filesystem, folder):
        yield from (
            _walk(filesystem, path) if is_folder else [(path, is_folder, *metadata)]
        )


def _expand_folders(
    filesystem: fs.FileSystem, deep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass files through and replace each folder with its entries in bounded batches, recursively if ``deep``."""
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        folders = batch["path"].filter(is_folder).to_pylist()
        entries = chain.from_iterable(
            (_walk if deep else _list_entries)(filesystem, folder) for folder in folders
        )
        while chunk := list(islice(entries, _BATCH_ENTRIES)):
            yield pa.record_batch(list(zip(*chunk)), schema=batch.schema)


def _read_once(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except OSError as error:
        # Object stores report permission errors only in the message, without an errno.
        if (
            isinstance(error, FileNotFoundError)
            or error.errno in _LASTING_FAULTS
            or "ACCESS_DENIED" in str(error)
        ):
            return None
        raise


def _read_file(filesystem: fs.FileSystem, path: str) -> bytes | None:
    for retry_delay in _RETRY_PAUSES:
        with suppress(OSError):
            return _read_once(filesystem, path)
        time.sleep(retry_delay)
    return _read_once(filesystem, path)


def _read_files(
    filesystem: fs.FileSystem, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield the content of each file, batched by total bytes rather than by file count."""
    contents, buffered_bytes = [], 0
    for path in chain.from_iterable(batch.to_pylist() for batch in batches):
        contents.append(_read_file(filesystem, path))
        buffered_bytes += len(contents[-1] or b"")
        if buffered_bytes > _BATCH_BYTES:
            yield pa.array(contents, pa.binary())
            contents, buffered_bytes = [], 0
    if contents:
        yield pa.array(contents, pa.binary())


def scan_raw_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read a folder's ``.json`` and ``.txt`` downloads using the ``raw_files`` schema."""
    folder = Folder.at(spark, location)
    return folder.read(
        folder.list_files(spark).filter(is_download(col("relative_path")))
    )
