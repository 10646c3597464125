"""Queries that detect, count or repair data quality issues in the long-format panel."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.analytics import corporate
from pricepanel.jobs import curation, side_tables
from pricepanel.operators import calendar, quality
from pricepanel.sources.tables import load_panel, load_table
from pricepanel.storage.scratch import scratch_path


def one_bar_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the panel by ticker and date, writing discarded conflicting bars to a side table."""
    output_dir = scratch_path(spark, "day-bars")
    return side_tables.store_day_bars(
        load_panel(spark, data_dir), f"{output_dir}/bars", f"{output_dir}/outvoted"
    )


def bar_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars failing each quality check by ticker and year, with subtotals."""
    return quality.build_quality_rollup(load_panel(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more days in which a ticker's close is unchanged."""
    return quality.stale_price_runs(load_panel(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each ticker's return outliers, which may indicate bad prices or unadjusted splits."""
    return quality.return_outliers(load_panel(spark, data_dir))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive trading sessions for which a ticker has no bar."""
    return calendar.find_missing_sessions(
        load_panel(spark, data_dir), load_table(spark, data_dir, "trading_days")
    )


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker's series to the exchange calendar, forward-filling missing closes."""
    return calendar.forward_fill_closes(
        load_panel(spark, data_dir), load_table(spark, data_dir, "trading_days")
    )


def closed_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars dated on non-trading days, along with the session they may belong to."""
    return calendar.find_closed_day_bars(
        load_panel(spark, data_dir), load_table(spark, data_dir, "trading_days")
    )


def slipped_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and repair closes that are off by a power of ten from the bar's low-high range."""
    return quality.find_decimal_shift_errors(load_panel(spark, data_dir))


def split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate announced splits against prices and detect persistent level shifts with no announced split."""
    return corporate.check_splits(
        load_panel(spark, data_dir), load_table(spark, data_dir, "corporate_actions")
    )


def curated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged, repaired and split-adjusted panel with one bar per day, and quarantine all other rows."""
    inputs = (
        load_table(spark, data_dir, name)
        for name in ("price_bars", "bar_feed", "trading_days", "corporate_actions")
    )
    output_dir = scratch_path(spark, "curated")
    return curation.publish_curated_panel(
        *inputs, f"{output_dir}/panel", f"{output_dir}/quarantine"
    ).table
