"""Technical indicators: one row per daily close, each computed from the ticker's history up to that day."""

from collections.abc import Sequence
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    lag,
    lit,
    posexplode_outer,
    rint,
    row_number,
    size,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from pricepanel.operators.series import (
    TRADING_DAYS_PER_YEAR,
    as_sorted_array,
    day_closes,
    date_ordered_window,
    per_ticker_batches,
    cumulative_window,
    ticker_window,
    with_day_returns,
)
from pricepanel.schemas import BAR_KEY

_COARSE_STEP = 2.0**-20


def _compute_ema_and_rsi(
    days: pd.DataFrame, ema_days: int, rsi_days: int
) -> dict[str, pd.Series]:
    ticker_codes = pd.factorize(days["ticker"])[0]

    def compute_ema(values: pd.Series, alpha: float) -> pd.Series:
        return (
            values.groupby(ticker_codes)
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .droplevel(0)
        )

    price_change = days["close"].groupby(ticker_codes).diff()
    avg_gain = compute_ema(price_change.clip(lower=0), 1 / rsi_days)
    avg_loss = compute_ema((-price_change).clip(lower=0), 1 / rsi_days)
    return {
        f"ema_{ema_days}": compute_ema(days["close"], 2 / (ema_days + 1)),
        f"rsi_{rsi_days}": 100 * avg_gain / (avg_gain + avg_loss),
    }


def compute_smoothed_indicators(
    panel: DataFrame, ema_days: int = 20, rsi_days: int = 14
) -> DataFrame:
    """Return daily closes with their exponential moving average (EMA) and Wilder's relative strength index (RSI).

    Both are recursive over the full history, which window functions cannot express. RSI is null until the first price
    change.
    """
    indicator_schema = f"ema_{ema_days} double, rsi_{rsi_days} double"
    return per_ticker_batches(
        day_closes(panel),
        partial(_compute_ema_and_rsi, ema_days=ema_days, rsi_days=rsi_days),
        indicator_schema,
    )


def _running_sum(value: Column) -> Column:
    """Build a two-part prefix sum from which :func:`_moving_sum` computes any window sum in constant time.

    The coarse parts are multiples of a power of two and sum exactly, while the fine remainders stay small. An
    outlier therefore causes no precision loss once it has left the window.
    """
    coarse = rint(value / _COARSE_STEP) * _COARSE_STEP
    return struct(
        F.sum(coarse).over(cumulative_window()).alias("coarse"),
        F.sum(value - coarse).over(cumulative_window()).alias("fine"),
    )


def _moving_sum(running_sum: Column, window_size: int) -> Column:
    """Return the sum of the last ``window_size`` rows, or null if no row precedes that window."""

    def lagged_diff(part: Column) -> Column:
        return part - lag(part, window_size).over(date_ordered_window())

    return lagged_diff(running_sum["coarse"]) + lagged_diff(running_sum["fine"])


def _annualized_deviation(total: Column, sum_squares: Column, count: int) -> Column:
    sum_squared_deviations = sum_squares - total * total / count
    is_rounding_error = sum_squared_deviations < 1e-14 * sum_squares
    return sqrt(
        when(is_rounding_error, 0.0).otherwise(sum_squared_deviations)
        * (TRADING_DAYS_PER_YEAR / (count - 1))
    )


def rolling_volatility(
    panel: DataFrame, average_days: int = 20, window_sizes: Sequence[int] = (20, 60)
) -> DataFrame:
    """Compute the moving average close and the annualized volatility of log returns for each of ``window_sizes``.

    Window sizes count the ticker's own daily closes. Each value is null until its window is full.
    """
    log_return = zeroifnull("log_return")
    running_sums = with_day_returns(day_closes(panel)).withColumns(
        {
            "total": _running_sum(log_return),
            "squares": _running_sum(log_return * log_return),
        }
    )

    is_window_full = row_number().over(date_ordered_window()) >= average_days
    average_col = f"average_{average_days}"
    rolling_exprs = {
        average_col: when(
            is_window_full,
            avg("close").over(date_ordered_window().rowsBetween(1 - average_days, 0)),
        )
    }
    volatility_exprs = []
    for days in window_sizes:
        total_col = f"total_{days}"
        squares_col = f"squares_{days}"
        rolling_exprs |= {
            total_col: _moving_sum(col("total"), days),
            squares_col: _moving_sum(col("squares"), days),
        }
        volatility_exprs.append(
            _annualized_deviation(col(total_col), col(squares_col), days).alias(
                f"volatility_{days}"
            )
        )
    return running_sums.withColumns(rolling_exprs).select(
        *BAR_KEY, average_col, *volatility_exprs
    )


def trailing_highs_lows(panel: DataFrame, calendar_days: int = 364) -> DataFrame:
    """Compare each daily close with the highest and lowest close of the preceding ``calendar_days``.

    Spark re-aggregates a sliding window row by row. Scanning a slice of the ticker's array of closes is much cheaper.
    """
    day_window = ticker_window().orderBy(unix_date("trade_date"))
    expired_window = day_window.rangeBetween(
        Window.unboundedPreceding, -calendar_days - 1
    )
    close = col("day.close")
    num_expired = col("day.expired")
    trailing_ranges = (
        day_closes(panel)
        .withColumn("expired", F.count("*").over(expired_window).cast("int"))
        .groupBy("ticker")
        .agg(as_sorted_array("close", "expired").alias("days"))
        .withColumn("closes", col("days.close"))
        .select("ticker", "closes", posexplode_outer("days").alias("earlier", "day"))
        .withColumn(
            "prior", F.slice("closes", num_expired + 1, col("earlier") - num_expired)
        )
        .withColumns(
            {"prior_high": array_max("prior"), "prior_low": array_min("prior")}
        )
    )
    return trailing_ranges.select(
        "ticker",
        "day.trade_date",
        close,
        "prior_high",
        "prior_low",
        size("prior").cast("bigint").alias("prior_days"),
        coalesce(close > col("prior_high"), lit(False)).alias("new_high"),
        coalesce(close < col("prior_low"), lit(False)).alias("new_low"),
    )
