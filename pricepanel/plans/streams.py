"""Streaming queries that process all available input and return the resulting output table."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources.tables import load_panel, stream_table
from pricepanel.storage.scratch import scratch_path
from pricepanel.streaming.coverage import FetchBursts, LiveUniverse
from pricepanel.streaming.ingest import CleanFeed, RawIngest
from pricepanel.streaming.prices import HourlyCandles, LiveReturns, PriceAlerts


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads as they arrive, appending each file's manifest row and bars exactly once."""
    return RawIngest(spark, scratch_path(spark, "raw-ingest")).catch_up(
        stream_table(spark, data_dir, "raw_files")
    )


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the feed, and store or quarantine each record exactly once."""
    return CleanFeed(spark, scratch_path(spark, "clean-feed")).catch_up(
        stream_table(spark, data_dir, "bar_feed")
    )


def stream_live_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily closes and returns as snapshots, closing bars and corrections arrive."""
    return LiveReturns(spark, scratch_path(spark, "live-returns")).catch_up(
        stream_table(spark, data_dir, "bar_feed")
    )


def stream_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live manifest of the feed and track when each ticker reaches the minimum record count."""
    return LiveUniverse(spark, scratch_path(spark, "live-universe")).catch_up(
        stream_table(spark, data_dir, "bar_feed")
    )


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's intraday snapshots into hourly OHLC candles by event time."""
    return HourlyCandles(spark, scratch_path(spark, "candles")).catch_up(
        stream_table(spark, data_dir, "bar_feed")
    )


def stream_fetch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's records into bursts separated by gaps of more than 30 minutes."""
    return FetchBursts(spark, scratch_path(spark, "bursts")).catch_up(
        stream_table(spark, data_dir, "bar_feed")
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming price that deviates more than 20% from the ticker's last stored close."""
    job = PriceAlerts(spark, scratch_path(spark, "alerts"), load_panel(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "bar_feed"))
