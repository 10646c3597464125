"""The manifest: one row per download, with its status, record count, date range and size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from pricepanel.functions.dates import parse_iso_date
from pricepanel.operators.payloads import HAS_DATA, list_downloads
from pricepanel.operators.records import read_records
from pricepanel.schemas import MANIFEST_SCHEMA


def record_counts() -> Column:
    """Return an aggregate that counts all of a file's list elements, including those that produce no bar."""
    return count("position").alias("rows")


def date_coverage() -> list[Column]:
    """Return aggregates for a file's first and last trade date, including records without a close."""
    return [
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
    ]


def summarize_files(records: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate parsed records to one manifest row per file, appending any ``extra_aggs`` as columns.

    All of a file's records are in one task, so only its aggregated row is shuffled.
    """
    aggregates = [
        record_counts(),
        *date_coverage(),
        *(column.alias(name) for name, column in extra_aggs.items()),
    ]
    per_file = records.groupBy(
        "ticker", "relative_path", "status", "filesize_bytes"
    ).agg(*aggregates)
    return per_file.select(*MANIFEST_SCHEMA.names, *extra_aggs)


def build_manifest(files: DataFrame) -> DataFrame:
    """Build a manifest row for every download, including empty, invalid and unreadable files."""
    return summarize_files(read_records(files))


def sort_manifest(manifest: DataFrame) -> DataFrame:
    """Order the manifest by path."""
    return manifest.orderBy("relative_path")


def with_parsed_dates(manifest: DataFrame) -> DataFrame:
    """Parse ``start_date`` and ``end_date`` from strings that may have been edited manually."""
    return manifest.withColumns(
        {name: parse_iso_date(col(name)) for name in ("start_date", "end_date")}
    )


def filter_has_data(manifest: DataFrame) -> DataFrame:
    """Keep the rows whose status is exactly ``has_data``."""
    return manifest.filter(col("status") == HAS_DATA)


def get_listed_files(manifest: DataFrame) -> DataFrame:
    """Return the distinct ``relative_path`` and ``ticker`` pairs that the manifest lists as ``has_data``."""
    return filter_has_data(manifest).select("relative_path", "ticker").distinct()


def join_manifest_payloads(manifest: DataFrame, payloads: DataFrame) -> DataFrame:
    """Inner join ``payloads`` to the manifest's ``has_data`` files, taking the ticker from the manifest.

    A listed file that no longer exists produces no rows.
    """
    return payloads.drop("ticker").join(get_listed_files(manifest), "relative_path")


def manifest_changes(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Diff the stored manifest against the current downloads, adding ``change``: same, changed, gone or new.

    New files have nulls in the other manifest columns. Only paths and sizes are compared, so no file is read.
    """
    current_files = list_downloads(files).select(
        "relative_path", col("filesize_bytes").alias("current_bytes")
    )
    joined = manifest.withColumn("is_stored", lit(True)).join(
        current_files, "relative_path", "full"
    )
    change = (
        when(isnull("is_stored"), "new")
        .when(isnull("current_bytes"), "gone")
        .when(col("current_bytes") == col("filesize_bytes"), "same")
        .otherwise("changed")
    )
    metadata_columns = [
        name for name in MANIFEST_SCHEMA.names if name != "relative_path"
    ]
    return joined.select("relative_path", change.alias("change"), *metadata_columns)
