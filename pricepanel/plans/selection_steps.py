"""Intermediate results of each ticker selection step, for tracing why a ticker is included or excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pricepanel.functions import dates, numbers
from pricepanel.operators import manifest, selection
from pricepanel.plans.settings import AUDITED_RULES
from pricepanel.sources import csv_tables
from pricepanel.sources.tables import load_manifest, load_table
from pricepanel.storage.scratch import scratch_path


def _select_manifest_columns(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return load_manifest(spark, data_dir).select("relative_path", *columns)


def _select_audit_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return selection.audit_rules(load_manifest(spark, data_dir), AUDITED_RULES).select(
        "relative_path", column
    )


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored manifest's start and end dates, with null for unparseable values."""
    return _select_manifest_columns(spark, data_dir, "start_date", "end_date")


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored manifest's start and end dates as ISO 8601 strings."""
    return _select_manifest_columns(
        spark,
        data_dir,
        *(
            dates.format_iso_date(col(name)).alias(name)
            for name in ("start_date", "end_date")
        )
    )


def default_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored manifest's row counts, defaulting nulls to 0."""
    return _select_manifest_columns(
        spark, data_dir, numbers.default_row_count(col("rows")).alias("rows")
    )


def sort_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored manifest by path."""
    return manifest.sort_manifest(load_manifest(spark, data_dir))


def filter_has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored manifest to selection candidates (rows with status ``has_data``)."""
    return manifest.filter_has_data(load_manifest(spark, data_dir))


def span_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span of each candidate's history in calendar days."""
    return _select_audit_column(spark, data_dir, "span_days")


def rule_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate meets the minimum row count."""
    return _select_audit_column(spark, data_dir, "rows_ok")


def rule_min_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate's history starts by the cutoff date."""
    return _select_audit_column(spark, data_dir, "start_ok")


def rule_min_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate's history meets the minimum span."""
    return _select_audit_column(spark, data_dir, "span_ok")


def flag_included(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each candidate passes all three selection rules."""
    return selection.select_universe(load_manifest(spark, data_dir), AUDITED_RULES)


def rank_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default selection rules and sort by row count, descending."""
    return selection.rank_by_coverage(
        selection.select_universe(load_manifest(spark, data_dir))
    )


def selected_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers marked for inclusion in the manually maintained list."""
    return selection.selected_tickers(load_table(spark, data_dir, "ticker_picks"))


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored manifest as CSV and read it back."""
    path = scratch_path(spark, "manifest")
    csv_tables.write_manifest(load_manifest(spark, data_dir), path)
    return csv_tables.scan_manifest(spark, path)


def write_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three selection rules, write the result as CSV and read it back."""
    path = scratch_path(spark, "selection")
    csv_tables.write_selection(flag_included(spark, data_dir), path)
    return csv_tables.scan_selection(spark, path)
