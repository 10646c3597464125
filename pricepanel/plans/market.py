"""Queries that compare tickers with each other and with the market."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.analytics import (
    backtest,
    corporate,
    cross_section,
    factors,
    market,
    min_variance,
    peers,
    repeat_trades,
)
from pricepanel.operators.selection import select_point_in_time_universe
from pricepanel.plans.settings import COST_RATE, STANDARD_RULES
from pricepanel.session import limit_task_size
from pricepanel.sources.tables import load_panel, load_table


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily market return, market breadth and an equal-weight index of all tickers."""
    return market.equal_weight_index(load_panel(spark, data_dir))


def sector_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's daily return, weighted by market capitalization."""
    return market.sector_weighted_returns(
        load_panel(spark, data_dir), load_table(spark, data_dir, "listings")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers."""
    return market.top_movers(load_panel(spark, data_dir))


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's market beta and residual volatility."""
    return market.market_betas(load_panel(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly index weights by turnover, capped at 5 percent per constituent."""
    return market.capped_index_weights(load_panel(spark, data_dir))


def repeat_trade_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a repeat-sales index for thin trading, allocating each multi-day return across the dates it spans."""
    return repeat_trades.repeat_trade_index(load_panel(spark, data_dir))


def action_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean market-adjusted return around each type of corporate action."""
    return corporate.event_study(
        load_panel(spark, data_dir), load_table(spark, data_dir, "corporate_actions")
    )


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form monthly quintile portfolios by past-year performance, and compute their forward returns."""
    return cross_section.momentum_quintiles(load_panel(spark, data_dir))


def factor_premia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly factor premia for size, momentum and prior-month return."""
    return cross_section.factor_premia(
        load_panel(spark, data_dir), load_table(spark, data_dir, "listings")
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top three industry peers by return correlation."""
    return peers.correlated_peers(
        load_panel(spark, data_dir), load_table(spark, data_dir, "listings")
    )


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components, linked by strongly correlated returns."""
    return peers.correlation_groups(
        load_panel(spark, data_dir), load_table(spark, data_dir, "listings")
    )


def principal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three statistical factors that explain the most common variation in returns."""
    return factors.principal_factors(load_panel(spark, data_dir))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily value of an equal-weight portfolio selected at each month end, net of transaction costs."""
    panel = load_panel(spark, data_dir)
    adjusted = corporate.adjusted_returns(
        panel, load_table(spark, data_dir, "corporate_actions")
    )
    prices = adjusted.select("ticker", "trade_date", adjusted["wealth"].alias("price"))
    universe = select_point_in_time_universe(panel, STANDARD_RULES.min_rows)
    with limit_task_size(spark, panel.count()):
        return backtest.backtest(
            prices, universe.filter(universe["include"] == "yes"), COST_RATE
        )


def min_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance weights over the whole market, using a shrinkage covariance estimate."""
    return min_variance.min_variance_portfolio(load_panel(spark, data_dir))
