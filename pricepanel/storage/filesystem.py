"""Helpers built on the session's Hadoop FileSystem API, supporting any path that Spark can write to."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it, including the scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if the path is missing or is a file."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, since each Py4J round trip costs a fraction of a millisecond.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def iter_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a directory's entry names, or nothing if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if fs.isDirectory(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system. The destination must not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


class TemporaryFolder:
    """A randomly named temporary directory, deleted on close or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def close(self) -> None:
        """Recursively delete the directory."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def _resolve_path_without_checksums(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve a path, bypassing local checksum files, which would make a truncated or edited file unreadable."""
    fs, hadoop_path = _resolve_path(spark, path)
    is_checksum_fs = is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return fs.getRawFileSystem() if is_checksum_fs else fs, hadoop_path


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or malformed, e.g. truncated by an interrupted write."""
    fs, hadoop_path = _resolve_path_without_checksums(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_path_without_checksums(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(value, indent=2).encode())
