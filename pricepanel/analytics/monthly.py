"""Monthly aggregations of the daily panel: bars, returns and liquidity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lag,
    max_by,
    median,
    min_by,
    month,
    try_sum,
    when,
    year,
)

from pricepanel.functions.dates import month_number, month_start
from pricepanel.functions.numbers import is_positive_finite, positive_or_null
from pricepanel.operators.series import (
    day_closes,
    month_closes,
    ticker_window,
    with_day_returns,
)


def monthly_bars(panel: DataFrame) -> DataFrame:
    """Aggregate the panel into one OHLCV bar per ticker and month.

    Rows are first aggregated per day, taking the minimum low and the maximum of the other values, so that duplicates
    and cumulative snapshots are not double-counted.
    """
    sum_columns = ("turnover", "share_volume", "trade_volume")
    daily_bars = day_closes(
        panel,
        open=F.max(positive_or_null(col("open"))),
        high=F.max(positive_or_null(col("high"))),
        low=F.min(positive_or_null(col("low"))),
        **{name: F.max(name) for name in sum_columns},
    )
    return daily_bars.groupBy("ticker", month_start("trade_date").alias("month")).agg(
        count("*").alias("days"),
        min_by("open", when(isnotnull("open"), col("trade_date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "trade_date").alias("close"),
        *(try_sum(name).alias(name) for name in sum_columns),
    )


def _period_over_period_return(period: Column) -> Column:
    """Compute the simple return since the ticker's previous row, or null if the periods are not consecutive."""
    window = ticker_window().orderBy(period)
    return when(
        lag(period).over(window) == period - 1,
        col("close") / lag("close").over(window) - 1,
    )


def monthly_return_grid(panel: DataFrame) -> DataFrame:
    """Pivot monthly returns into one row per ticker and year, with columns ``m01`` to ``m12`` and the annual return.

    Closes are not forward-filled: if a period has no close, its return and the next period's return are null.
    """
    monthly_returns = (
        month_closes(panel)
        .withColumn("number", month_number("month"))
        .withColumn("change", _period_over_period_return(col("number")))
    )
    pivoted = monthly_returns.groupBy("ticker", year("month").alias("year")).agg(
        *(
            F.max(when(month("month") == n, col("change"))).alias(f"m{n:02d}")
            for n in range(1, 13)
        ),
        max_by("close", "month").alias("close"),
    )
    return pivoted.withColumn(
        "year_return", _period_over_period_return(col("year"))
    ).drop("close")


def monthly_liquidity(panel: DataFrame) -> DataFrame:
    """Compute active days, VWAP, median turnover and Amihud illiquidity per ticker and month.

    Illiquidity is the mean absolute log return per million of turnover.
    """
    daily = with_day_returns(
        day_closes(
            panel,
            turnover=F.max("turnover"),
            shares=F.max("share_volume").cast("double"),
        )
    )
    active_days = daily.filter(
        is_positive_finite(col("turnover")) & is_positive_finite(col("shares"))
    )
    return active_days.groupBy("ticker", month_start("trade_date").alias("month")).agg(
        count("*").alias("active_days"),
        (F.sum("turnover") / F.sum("shares")).alias("vwap"),
        median("turnover").alias("median_turnover"),
        (avg(F.abs("log_return") / col("turnover")) * 1_000_000).alias("illiquidity"),
    )
