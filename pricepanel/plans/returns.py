"""Queries that compute returns and incrementally update the returns and price panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricepanel.jobs import side_tables, stages, upkeep
from pricepanel.operators import feed, returns
from pricepanel.operators.panel import preview_rows
from pricepanel.plans.settings import AUDIT_TIMESTAMP, LATEST_LOAD_START, PREVIEW_TICKER
from pricepanel.schemas import BAR_KEY, RETURN_COLUMNS
from pricepanel.sources.tables import load_panel, load_table
from pricepanel.storage.scratch import scratch_path


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add simple and log close-to-close returns to every bar, and write the returns panel."""
    return stages.compute_returns(
        load_panel(spark, data_dir), scratch_path(spark, "returns")
    ).table


def unfilled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's previous close, gap in days and simple return without forward-filling null closes."""
    return returns.compute_unfilled_returns(load_panel(spark, data_dir))


def ticker_returns_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten closes and returns for the preview ticker."""
    return returns.preview_ticker_returns(load_panel(spark, data_dir), PREVIEW_TICKER)


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the sorted panel."""
    return preview_rows(load_panel(spark, data_dir))


def incremental_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical returns, then append the latest load's returns without reprocessing the history."""
    panel = load_panel(spark, data_dir)
    is_latest_load = col("trade_date") >= LATEST_LOAD_START
    returns_store = upkeep.StoredReturns(spark, scratch_path(spark, "stored-returns"))
    returns_store.extend(panel.filter(~is_latest_load), load=0)
    return returns_store.extend(panel.filter(is_latest_load), load=1).select(
        *BAR_KEY, "close", *RETURN_COLUMNS
    )


def upsert_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed record for each ticker and session into a stored copy of the panel."""
    panel_store = upkeep.StoredPanel(spark, scratch_path(spark, "stored-panel"))
    panel_store.create(load_panel(spark, data_dir))
    return panel_store.merge_feed(load_table(spark, data_dir, "bar_feed"))


def restated_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published returns that are restated by feed corrections or late-arriving bars."""
    return feed.find_restated_returns(
        load_panel(spark, data_dir), load_table(spark, data_dir, "bar_feed")
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each fetched bar with its validity interval (SCD Type 2)."""
    return side_tables.store_revision_history(
        load_table(spark, data_dir, "bar_feed"), scratch_path(spark, "history")
    )


def bars_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the feed's bars as of the end of January 2020, excluding later corrections."""
    return feed.bars_known_at(
        load_table(spark, data_dir, "bar_feed"), lit(AUDIT_TIMESTAMP)
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records by arrival delay in days to help choose a streaming watermark delay."""
    return feed.compute_lateness_histogram(load_table(spark, data_dir, "bar_feed"))
