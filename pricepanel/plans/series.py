"""Queries for per-ticker time series analysis."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.analytics import corporate, indicators, monthly, risk
from pricepanel.sources.tables import load_panel, load_table


def per_ticker_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day exponential moving average and 14-day relative strength index for each daily close."""
    return indicators.compute_smoothed_indicators(load_panel(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's 20-day moving average price and annualized 20-day and 60-day volatility."""
    return indicators.rolling_volatility(load_panel(spark, data_dir))


def yearly_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each close with the ticker's trailing 52-week range, and flag new highs and lows."""
    return indicators.trailing_highs_lows(load_panel(spark, data_dir))


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return risk.max_drawdowns(load_panel(spark, data_dir))


def return_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return, volatility, value at risk and expected shortfall by ticker and year."""
    return risk.yearly_risk_summary(load_panel(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily panel into monthly price bars."""
    return monthly.monthly_bars(load_panel(spark, data_dir))


def monthly_return_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly returns to one row per ticker and year, including the annual return."""
    return monthly.monthly_return_grid(load_panel(spark, data_dir))


def monthly_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active days, VWAP, median turnover and Amihud illiquidity by ticker and month."""
    return monthly.monthly_liquidity(load_panel(spark, data_dir))


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes for splits, and compute total returns that include dividends."""
    return corporate.adjusted_returns(
        load_panel(spark, data_dir), load_table(spark, data_dir, "corporate_actions")
    )


def renamed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch the histories of renamed tickers into continuous series."""
    return corporate.stitch_renamed_tickers(
        load_panel(spark, data_dir), load_table(spark, data_dir, "listings")
    )


def share_class_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price ratio of each non-voting share to its issuer's voting share."""
    return corporate.share_class_spread(
        load_panel(spark, data_dir), load_table(spark, data_dir, "listings")
    )
