"""Shared helpers and settings for writing output and reading it back."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from pricepanel.session import session_defaults
from pricepanel.storage import filesystem

# On local and mounted disks, Hadoop writes a checksum file next to every output file. This slows down writing many
# small files and makes manually edited CSVs unreadable. These options have no effect on HDFS or object stores.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PLAIN_COMMIT = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that behaves consistently regardless of session defaults and writes a ``_SUCCESS`` marker."""
    return rows.write.options(**_NO_CHECKSUM_FILES, **_PLAIN_COMMIT)


def replace_output(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> int:
    """Overwrite the output at ``path`` with ``rows`` and return the number of rows written.

    Spark clears the directory on overwrite, so this raises FileExistsError if it contains anything but Spark output.
    """
    names = filesystem.list_child_names(rows.sparkSession, path)
    unexpected_files = [
        name for name in names if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} holds files that are not earlier output, such as {unexpected_files[0]}"
        )
    observation = Observation()
    observed_rows = rows.observe(observation, count("*").alias("rows"))
    writer(observed_rows).mode("overwrite").format(file_format).options(**options).save(
        path
    )
    return observation.get["rows"]


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. The path must not already exist."""
    writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def batch_file_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark lists files with one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def pack_small_files(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which scans pack hundreds of small files into each task instead of the default 32."""
    settings = {
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.files.maxPartitionBytes": "32m",
    }
    return session_defaults(spark, settings)
