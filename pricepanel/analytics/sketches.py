"""Approximate aggregations using fixed-size sketches, built in one pass per task and merged by Spark."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    expr,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from pricepanel.functions.dates import month_start
from pricepanel.operators.series import day_returns

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A theta sketch of 2^14 hashes is exact up to that many tickers, and has a standard error of 0.8% above that.
_SKETCH_BITS = 14


def monthly_return_quantiles(panel: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate log return quantiles per month across all tickers, with relative rank error at most ``rank_error``."""
    estimates = percentile_approx(
        "log_return", list(QUANTILES.values()), int(1 / rank_error)
    )
    monthly = (
        day_returns(panel)
        .groupBy(month_start("trade_date").alias("month"))
        .agg(count("*").alias("n"), estimates.alias("estimates"))
    )
    return monthly.select(
        "month",
        "n",
        *(col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def activity_sketches(panel: DataFrame) -> DataFrame:
    """Count the bars with positive share volume per month and build a theta sketch of their tickers."""
    return (
        panel.filter(col("share_volume") > 0)
        .groupBy(month_start("trade_date").alias("month"))
        .agg(
            count("*").alias("bars"),
            theta_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
        )
    )


def _activity_aggregates() -> list[Column]:
    distinct_tickers = theta_sketch_estimate(theta_union_agg("tickers", _SKETCH_BITS))
    return [
        zeroifnull(F.sum("bars")).alias("bars"),
        distinct_tickers.alias("active_tickers"),
    ]


def active_tickers_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count bars and estimate distinct tickers over a range of months, using only :func:`activity_sketches` output."""
    return sketches.filter(col("month").between(first_month, last_month)).agg(
        *_activity_aggregates()
    )


def active_tickers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up bar counts and distinct ticker estimates by month, by year and overall (``all``)."""
    labels = {
        "year": date_format("month", "yyyy"),
        "month": date_format("month", "yyyy-MM"),
    }
    periods = (
        sketches.withColumns(labels)
        .rollup("year", "month")
        .agg(*_activity_aggregates())
    )
    return periods.select(
        coalesce("month", "year", lit("all")).alias("period"), "bars", "active_tickers"
    )


def find_frequent_tickers(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all tickers with more than ``min_share`` of deliveries, excluding any with less than half that share.

    A frequent-items sketch avoids shuffling a row per ticker. It is sized to keep the frequency error below
    ``min_share / 8``, and the filter threshold is midway between the two bounds.
    """
    k = int(2 / min_share)
    max_tracked = int(32 / min_share)
    summary = feed.agg(
        expr(f"approx_top_k(ticker, {k}, {max_tracked})").alias("leaders"),
        count("*").alias("total_deliveries"),
    )
    top_tickers = summary.select(
        inline("leaders").alias("ticker", "deliveries"), "total_deliveries"
    )
    return top_tickers.filter(
        col("deliveries") > 0.75 * min_share * col("total_deliveries")
    )
