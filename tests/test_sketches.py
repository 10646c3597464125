"""Tests that sketches stay within their documented error bounds, even when the input exceeds their capacity."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import add_months, col, floor, lit, when

from pricepanel.analytics import sketches
from pricepanel.plans import estimates
from tests.support import (
    assert_same_rows,
    reference_daily_returns,
    collect_rows,
    run_sql,
)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    returns = reference_daily_returns(data_dir)
    by_month = returns.groupby(returns["trade_date"].map(lambda dt: dt.replace(day=1)))[
        "log_return"
    ].apply(sorted)
    estimated = estimates.approx_return_quantiles(spark, data_dir).collect()
    assert {row.month: row.n for row in estimated} == by_month.map(len).to_dict()
    for row in estimated:
        for name, quantile in sketches.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.001) * row.n), 1)
            max_rank = min(math.ceil((quantile + 0.001) * row.n), row.n)
            assert (
                by_month[row.month][min_rank - 1] - 1e-12
                <= row[name]
                <= by_month[row.month][max_rank - 1] + 1e-12
            )


def test_active_ticker_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT ticker)
        FROM (SELECT ticker, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS period
              FROM price_bars WHERE share_volume > 0)
        GROUP BY period"""
    assert_same_rows(
        estimates.approx_active_tickers(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_distinct_count_over_month_range_is_accurate_and_ignores_duplicates(spark):
    month = (col("id") % 3).cast("int")
    panel = spark.range(300_000).select(
        (floor(col("id") / 3) + 50_000 * month).cast("string").alias("ticker"),
        add_months(lit(date(2020, 1, 15)), month).alias("trade_date"),
        lit(1).alias("share_volume"),
    )
    baseline, with_duplicates = (
        sketches.active_tickers_between(
            sketches.activity_sketches(bars), date(2020, 2, 1), date(2020, 3, 1)
        ).first()
        for bars in (panel, panel.union(panel.repartition(7)))
    )
    assert baseline.bars == 200_000 and baseline.active_tickers == pytest.approx(
        150_000, rel=0.03
    )
    assert with_duplicates.active_tickers == baseline.active_tickers


def test_heavy_hitters_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
        SELECT ticker, count(*) AS n, (sum(n) OVER ())::BIGINT AS total
        FROM bar_feed GROUP BY ticker QUALIFY n > 0.0075 * total"""
    assert_same_rows(
        estimates.approx_heavy_tickers(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_heavy_hitters_are_detected_in_long_tailed_distribution(spark):
    total, bucket = 1_000_000, col("id") % 10_000
    ticker = (
        when(bucket < 3000, "flood")
        .when(bucket < 3101, "above")
        .when(bucket < 3150, "below")
    )
    feed = spark.range(0, total, numPartitions=20).select(
        ticker.otherwise(col("id").cast("string")).alias("ticker")
    )
    counts = {"above": 10_100, "flood": 300_000}
    expected = [
        (name, pytest.approx(count, abs=total / 800), total)
        for name, count in counts.items()
    ]
    assert sorted(collect_rows(sketches.find_frequent_tickers(feed))) == expected
