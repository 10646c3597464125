"""Data quality checks for the panel: duplicate dates, invalid values, gaps, stale prices and return outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log10,
    max_by,
    median,
    month,
    sqrt,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from pricepanel.functions.numbers import positive_or_null
from pricepanel.operators.panel import tie_break_keys
from pricepanel.operators.series import (
    day_closes,
    day_returns,
    date_ordered_window,
    cumulative_window,
    repartition_by_ticker,
    ticker_window,
)
from pricepanel.schemas import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def deduplicate_daily_bars(panel: DataFrame) -> DataFrame:
    """Keep the last bar per ticker and date in panel sort order, with total (``row_count``) and distinct
    (``versions``) bar counts.
    """
    version_counts = panel.groupBy(*BAR_COLUMNS).count()
    daily_bars = version_counts.groupBy(*BAR_KEY).agg(
        max_by(struct(*VALUE_COLUMNS), struct(*tie_break_keys())).alias("winner"),
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
    )
    return daily_bars.select(*BAR_KEY, "winner.*", "row_count", "versions")


def find_conflicting_bars(panel: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Return bars that differ from the one :func:`deduplicate_daily_bars` kept. They may be real, misdated sessions."""
    values = struct(*VALUE_COLUMNS)
    conflicts = daily_bars.filter(col("versions") > 1).select(
        *BAR_KEY, values.alias("winner")
    )
    return (
        panel.join(conflicts, list(BAR_KEY))
        .filter(values != col("winner"))
        .select(*BAR_COLUMNS)
    )


def build_quality_rollup(panel: DataFrame) -> DataFrame:
    """Count the bars with each data quality issue per ticker and year, per ticker, per year and overall.

    Subtotal rows use an empty string for all tickers and 0 for all years.
    """
    low = col("low")
    high = col("high")
    close = col("close")
    issue_conditions = {
        "null_close": close.isNull(),
        "nonpositive_close": close <= 0,
        "missing_range": isnull("open") | high.isNull() | low.isNull(),
        "inverted_range": high < low,
        "close_outside": (close < low) | (close > high),
        "no_volume": zeroifnull("share_volume") <= 0,
    }
    # Count each month's distinct days with a bitmask to avoid shuffling a row per ticker and date.
    distinct_days = bit_count(bit_or(expr("shiftleft(1L, day(trade_date))")))
    monthly_df = panel.groupBy(
        "ticker", year("trade_date").alias("year"), month("trade_date")
    ).agg(
        count("*").alias("bars"),
        (count("*") - distinct_days).alias("repeated"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    metrics = ["bars", "repeated", *issue_conditions]
    level = lit(["ticker_year", "ticker", "year", "all"])[grouping_id()]
    totals = monthly_df.cube("ticker", "year").agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in metrics)
    )
    return totals.fillna({"ticker": "", "year": 0}).select(
        "level", "ticker", "year", *metrics
    )


def stale_price_runs(panel: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` identical daily closes, flagging those that reach the ticker's last date."""
    daily_closes = repartition_by_ticker(day_closes(panel), panel).withColumns(
        {
            "moved": col("close") != lag("close").over(date_ordered_window()),
            "is_last": lead("trade_date").over(date_ordered_window()).isNull(),
        }
    )
    runs = (
        daily_closes.withColumn("run", count_if("moved").over(cumulative_window()))
        .groupBy("ticker", "run")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("days"),
            F.max("close").alias("close"),
            bool_or("is_last").alias("ongoing"),
        )
    )
    return runs.filter(col("days") >= min_days).drop("run")


def return_outliers(
    panel: DataFrame, min_returns: int = 50, max_score: float = 6.0
) -> DataFrame:
    """Find log returns whose absolute robust z-score within the ticker exceeds ``max_score``.

    The score uses the exact median and median absolute deviation, which, unlike the mean and variance, are not
    inflated by the outliers being detected.
    """
    window = ticker_window()
    deviation = col("deviation")
    scored_df = (
        day_returns(panel)
        .withColumns(
            {
                "n": count("*").over(window),
                "deviation": col("log_return") - median("log_return").over(window),
            }
        )
        .filter(col("n") >= min_returns)
        .withColumn(
            "score",
            try_divide(deviation, MAD_TO_SIGMA * median(F.abs(deviation)).over(window)),
        )
    )
    return scored_df.filter(F.abs("score") > max_score).select(
        *BAR_KEY, "close", "prev_close", "log_return", "score"
    )


def repaired_close(tolerance: float = 0.001) -> Column:
    """Rescale an out-of-range close by a power of ten if that puts it in the bar's low-high range; otherwise null."""
    low = col("low")
    high = col("high")
    close = col("close")
    repaired = try_divide(
        close,
        10 ** F.round(log10(positive_or_null(try_divide(close, sqrt(low * high))))),
    )
    is_valid_repair = (repaired != close) & repaired.between(
        low * (1 - tolerance), high * (1 + tolerance)
    )
    return when((low > 0) & ~close.between(low, high) & is_valid_repair, repaired)


def find_decimal_shift_errors(panel: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return the bars with a non-null :func:`repaired_close`."""
    repaired = repaired_close(tolerance).alias("repaired_close")
    return panel.select(*BAR_KEY, "low", "high", "close", repaired).filter(
        isnotnull("repaired_close")
    )
