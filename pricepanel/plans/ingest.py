"""Queries over the raw downloads."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from pricepanel.jobs import full_run, side_tables, stages, upkeep
from pricepanel.jobs.full_run import FullRun, OutputLayout
from pricepanel.operators import ingest_reports, records, strays
from pricepanel.operators.panel import EmptyPanelError
from pricepanel.operators.price_files import parse_price_files
from pricepanel.plans.settings import EXCHANGE_ZONE, STANDARD_RULES
from pricepanel.sources.tables import load_files, load_manifest, load_panel, load_table
from pricepanel.sources.ticker_store import write_prices_by_ticker
from pricepanel.storage.scratch import scratch_path


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every download by status, record count, date range and size, and write the manifest."""
    return stages.profile(
        load_files(spark, data_dir, "raw_files"), scratch_path(spark, "manifest")
    ).table


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest, then the validated and typed bars of its files as CSV per ticker."""
    paths = OutputLayout.under(scratch_path(spark, "ingest"))
    return stages.ingest(
        load_files(spark, data_dir, "raw_files"), paths.manifest, paths.store
    ).table


def raw_to_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage, from the downloads to the daily returns of the tickers with enough history."""
    return (
        FullRun(spark, scratch_path(spark, "run"), STANDARD_RULES)
        .run(load_files(spark, data_dir, "raw_files"))
        .table
    )


def returns_from_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same returns as :func:`raw_to_returns`, for callers that do not need the intermediate files."""
    return full_run.returns_from_downloads(
        load_files(spark, data_dir, "raw_files"), STANDARD_RULES
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, and count the files, candidates, selected tickers and rows that each stage stored."""
    pipeline = FullRun(spark, scratch_path(spark, "run"), STANDARD_RULES)
    with suppress(EmptyPanelError):
        pipeline.run(load_files(spark, data_dir, "raw_files"))
    return pipeline.audit()


def ingest_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bars of the files listed in the stored manifest, and report each file's outcome."""
    output_dir = scratch_path(spark, "listed")
    files = load_files(spark, data_dir, "raw_files")
    return stages.normalize(
        files,
        load_manifest(spark, data_dir),
        f"{output_dir}/bars",
        f"{output_dir}/report.csv",
    ).table


def identify_stray_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each download with an unknown name to the stored ticker whose closes it shares."""
    files = load_files(spark, data_dir, "raw_files")
    listings = load_table(spark, data_dir, "listings")
    return strays.identify_stray_downloads(files, listings, load_panel(spark, data_dir))


def refresh_ticker_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing price files into a per-ticker store, then overwrite the tickers that have new downloads."""
    store_dir = scratch_path(spark, "store")
    write_prices_by_ticker(
        parse_price_files(load_files(spark, data_dir, "bar_files")), store_dir
    )
    return upkeep.refresh_store(load_files(spark, data_dir, "raw_files"), store_dir)


def incremental_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored manifest, parsing only new and changed downloads, and report what changed."""
    history = upkeep.ManifestHistory(spark, scratch_path(spark, "manifests"))
    return history.update(
        load_files(spark, data_dir, "raw_files"), stored=load_manifest(spark, data_dir)
    )


def local_date_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded bars with dates in the exchange's time zone, correcting the one-day shift of UTC dates."""
    return records.read_local_date_bars(
        load_files(spark, data_dir, "raw_files"), EXCHANGE_ZONE
    )


def newest_download_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping downloads, keeping the bars from the latest file for each ticker and date."""
    return records.read_latest_download_bars(load_files(spark, data_dir, "raw_files"))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw record that produces no bar, with its location and rejection reason."""
    return side_tables.quarantine_records(
        load_files(spark, data_dir, "raw_files"), scratch_path(spark, "quarantine")
    )


def payload_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download was parsed directly, extracted from surrounding text or unwrapped from an object."""
    return ingest_reports.payload_parse_report(load_files(spark, data_dir, "raw_files"))


def raw_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and JSON types that raw records use, to detect schema drift."""
    return ingest_reports.raw_key_census(load_files(spark, data_dir, "raw_files"))


def ticker_file_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that were downloaded into several files."""
    return ingest_reports.ticker_file_collisions(
        load_table(spark, data_dir, "raw_files")
    )


def reconcile_raw_with_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's dates that match, differ, or appear only in the downloads or only in the stored panel."""
    raw_bars = records.normalize_prices(load_files(spark, data_dir, "raw_files"))
    return ingest_reports.reconcile_with_panel(raw_bars, load_panel(spark, data_dir))
