"""Queries that expose each intermediate ingest step, for tracing a file or record through the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from pricepanel.functions import dates, paths
from pricepanel.functions.json_values import json_type
from pricepanel.operators import manifest, payloads, records
from pricepanel.plans.settings import EXCHANGE_ZONE, MAIN_DOWNLOAD_FOLDER
from pricepanel.schemas import PRICE_COLUMNS, VALUE_COLUMNS, VOLUME_COLUMNS
from pricepanel.sources.tables import load_files, load_manifest, load_table

_RECORD_KEY = ("relative_path", "position")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.read_payload_text(
        payloads.list_downloads(load_files(spark, data_dir, "raw_files"))
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.read_documents(load_files(spark, data_dir, "raw_files"))


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.read_records(load_files(spark, data_dir, "raw_files"))


def _select_element_columns(rows: DataFrame, *columns: Column | str) -> DataFrame:
    return rows.dropna(subset="position").select(*_RECORD_KEY, *columns)


def ticker_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ticker from each download's filename."""
    return payloads.list_downloads(load_table(spark, data_dir, "raw_files")).select(
        "relative_path", "ticker"
    )


def relative_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's path relative to the main download folder, or null for files outside it."""
    path_in_folder = paths.relative_path(col("relative_path"), MAIN_DOWNLOAD_FOLDER)
    return load_table(spark, data_dir, "raw_files").select(
        "relative_path", path_in_folder.alias("path_in_folder")
    )


def read_payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded and stripped text of each download."""
    return _load_texts(spark, data_dir).select("relative_path", "text")


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's top-level JSON type, or null if the full text is not valid JSON."""
    return payloads.parse_payloads(_load_texts(spark, data_dir)).select(
        "relative_path", "top_kind"
    )


def salvage_embedded_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download parsed as is, parsed after stripping surrounding text, or failed to parse."""
    return _load_documents(spark, data_dir).select("relative_path", "parsed_as")


def unwrap_record_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each download's record list, and its key if it is nested in an object."""
    return _load_documents(spark, data_dir).select(
        "relative_path", "list_key", array_size("records").alias("elements")
    )


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each download."""
    return _load_documents(spark, data_dir).select("relative_path", "status")


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and JSON type of every list element."""
    elements = payloads.explode_records(_load_documents(spark, data_dir))
    return _select_element_columns(
        elements, json_type(col("record")).alias("json_type")
    )


def resolve_date_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch milliseconds from each element's first populated date field."""
    return _select_element_columns(_load_records(spark, data_dir), "stamp_ms")


def resolve_close_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's raw close as text, from either supported key."""
    return _select_element_columns(
        _load_records(spark, data_dir),
        records.resolve_close_field(col("record")).alias("raw_close"),
    )


def project_canonical_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every element onto the canonical bar columns, before casting to numbers or dates."""
    projected = records.project_canonical_bars(
        payloads.explode_records(_load_documents(spark, data_dir))
    )
    return _select_element_columns(projected, "ticker", "raw_date", *VALUE_COLUMNS)


def drop_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the records that have a valid date."""
    return _select_element_columns(
        records.drop_missing_dates(_load_records(spark, data_dir)), "trade_date"
    )


def drop_missing_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the records that have a valid date and a close. Unparsable closes become null."""
    return _select_element_columns(
        records.filter_valid_records(_load_records(spark, data_dir)),
        "trade_date",
        "close",
    )


def coerce_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every element's prices and turnover as numbers."""
    return _select_element_columns(_load_records(spark, data_dir), *PRICE_COLUMNS)


def coerce_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every element's volumes as integers."""
    return _select_element_columns(_load_records(spark, data_dir), *VOLUME_COLUMNS)


def epoch_ms_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed record's timestamp to a date, in UTC and in the exchange's time zone."""
    epoch_ms = col("trade_ms")
    return load_table(spark, data_dir, "bar_feed").select(
        "record_id",
        dates.epoch_ms_to_date(epoch_ms).alias("utc_date"),
        dates.epoch_ms_to_date(epoch_ms, EXCHANGE_ZONE).alias("local_date"),
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the list elements in each download."""
    return (
        _load_records(spark, data_dir)
        .groupBy("relative_path")
        .agg(manifest.record_counts())
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date in each download."""
    return (
        _load_records(spark, data_dir)
        .groupBy("relative_path")
        .agg(*manifest.date_coverage())
    )


def join_manifest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current metadata for the files that the stored manifest lists as having data and that still exist."""
    listed_files = manifest.join_manifest_payloads(
        load_manifest(spark, data_dir), load_table(spark, data_dir, "raw_files")
    )
    return listed_files.select(
        "ticker", "relative_path", "filesize_bytes", "modified_at"
    )
