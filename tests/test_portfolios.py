"""Tests of the backtest against a daily simulation, and of minimum-variance weights against a dense covariance matrix."""

import numpy as np
import pytest

from pricepanel.analytics.backtest import backtest
from pricepanel.analytics.min_variance import min_variance_portfolio
from pricepanel.plans import market, series_sql, universe_sql
from tests.support import (
    assert_same_rows,
    closes,
    day,
    reference_daily_returns,
    run_sql,
    table,
)


def test_backtest_matches_reference_simulation(spark, data_dir):
    adjusted = run_sql(series_sql.ADJUSTED_RETURNS, data_dir).to_pandas()
    prices = (
        adjusted.pivot(index="trade_date", columns="ticker", values="wealth")
        .sort_index()
        .ffill()
    )
    universe = (
        run_sql(universe_sql.POINT_IN_TIME_UNIVERSE, data_dir)
        .to_pandas()
        .query("include == 'yes'")
    )
    month_ends = {dt.replace(day=1): dt for dt in prices.index}
    cash, shares, expected = 1.0, {}, []
    for dt, price in prices.iterrows():
        holdings, traded = {
            ticker: quantity * price[ticker] for ticker, quantity in shares.items()
        }, 0.0
        value = cash + sum(holdings.values())
        if dt == month_ends[dt.replace(day=1)]:
            members = set(
                universe["ticker"][universe["month"] == dt.replace(day=1)]
            ) & set(price.dropna().index)
            targets = {ticker: value / len(members) for ticker in members}
            traded = sum(
                abs(targets.get(ticker, 0) - holdings.get(ticker, 0))
                for ticker in targets | holdings
            )
            value -= 0.005 * traded
            cash, shares = value * (not members), {
                ticker: value / len(members) / price[ticker] for ticker in members
            }
        expected.append(
            (dt, float(value), len(shares), float(traded), float(0.005 * traded))
        )
    assert any(row[2] for row in expected)
    assert_same_rows(
        market.portfolio_backtest(spark, data_dir), expected, tolerance=1e-10
    )


def test_backtest_holds_positions_through_month_without_prices_then_liquidates(spark):
    rows = [
        ("A", day(0), 1.0),
        ("B", day(1), 5.0),
        ("A", day(60), 3.0),
        ("A", day(61), 2.0),
        ("B", day(95), 9.0),
    ]
    prices = spark.createDataFrame(rows, ["ticker", "trade_date", "price"])
    members = spark.createDataFrame(
        [*zip("ABC", [day(0)] * 3), ("A", day(31))], ["ticker", "month"]
    )
    expected = [
        (1.0, 0, 0.0),
        (0.9, 2, 1.0),
        (1.8, 2, 0.0),
        (1.215, 0, 1.35),
        (1.215, 0, 0.0),
    ]
    result = backtest(prices, members, cost_rate=0.1).select(
        "trade_date", "value", "holdings", "traded"
    )
    assert_same_rows(result, [(dt, *row) for (_, dt, _), row in zip(rows, expected)])


def test_min_variance_weights_satisfy_optimality_conditions(spark, data_dir):
    returns = reference_daily_returns(data_dir).pivot(
        index="trade_date", columns="ticker", values="log_return"
    )
    returns = returns.loc[:, (returns.count() >= 100) & (returns.nunique() > 1)]
    scaled = (
        (returns - returns.mean()).fillna(0) / np.sqrt(returns.count() - 1)
    ).to_numpy()
    covariance = scaled.T @ scaled * (0.9 + 0.1 * np.eye(scaled.shape[1]))

    portfolio = (
        market.min_variance_portfolio(spark, data_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    weights = portfolio["weight"].to_numpy()
    assert portfolio["n"].to_dict() == returns.count().to_dict()
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert (covariance @ weights).min() >= (1 - 1e-6) * weights @ covariance @ weights
    np.testing.assert_allclose(
        portfolio["portfolio_covariance"], covariance @ weights, rtol=1e-7
    )
    np.testing.assert_allclose(
        portfolio["volatility"], np.sqrt(252 * covariance.diagonal())
    )


def test_identical_series_get_equal_weights_and_leveraged_series_gets_zero(spark):
    prices = np.array([1.0, 1.1, 0.9, 1.3, 1.2])
    bars = closes("A", prices) + closes("B", prices) + closes("WILD", prices**3)
    weights = min_variance_portfolio(
        table(spark, "price_bars", bars), min_returns=2
    ).select("ticker", "weight")
    assert_same_rows(weights, [("A", 0.5), ("B", 0.5), ("WILD", 0.0)])
