"""Approximate queries based on sketches or indexes, and queries that fit models."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.analytics import nearest, sketches
from pricepanel.jobs import side_tables
from pricepanel.models import anomalies, garch, next_move, regimes, segments, volatility
from pricepanel.plans.settings import HELD_OUT_START
from pricepanel.sources.tables import load_panel, load_table
from pricepanel.storage.scratch import scratch_path


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market-wide distribution of daily returns for each month, including its tails."""
    return sketches.monthly_return_quantiles(load_panel(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate active ticker counts per month, per year and overall."""
    monthly_sketches = side_tables.store_activity_sketches(
        load_panel(spark, data_dir), scratch_path(spark, "activity")
    )
    return sketches.active_tickers_by_period(monthly_sketches)


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tickers (heavy hitters) in the feed, with estimated record counts."""
    return sketches.find_frequent_tickers(load_table(spark, data_dir, "bar_feed"))


def approx_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most similar return series in the whole market."""
    return nearest.nearest_peers(load_panel(spark, data_dir))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier for whether a ticker's next price move is up, and score the held-out period."""
    return next_move.train_and_score(
        load_panel(spark, data_dir), HELD_OUT_START, scratch_path(spark, "next-move")
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of each ticker's monthly volatility, and forecast the held-out period."""
    return volatility.train_and_forecast(
        load_panel(spark, data_dir), HELD_OUT_START, scratch_path(spark, "volatility")
    )


def ticker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tickers into four segments by volatility, trading frequency and staleness, and save the model."""
    return segments.fit_and_assign(
        load_panel(spark, data_dir), scratch_path(spark, "segments")
    )


def garch_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to every ticker's returns, and forecast the next day's variance."""
    return garch.garch_fits(load_panel(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect calm and turbulent market regimes from all tickers' returns, and label each date."""
    return regimes.detect_market_regimes(load_panel(spark, data_dir))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an anomaly detection model, and score every bar."""
    return anomalies.fit_and_score(
        load_panel(spark, data_dir), scratch_path(spark, "normal-bars")
    )
