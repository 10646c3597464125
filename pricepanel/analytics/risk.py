"""Per-ticker risk metrics: maximum drawdown, volatility, value at risk and expected shortfall."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    lead,
    max_by,
    row_number,
    stddev_samp,
    struct,
    when,
    year,
)

from pricepanel.operators.series import (
    TRADING_DAYS_PER_YEAR,
    day_closes,
    day_returns,
    date_ordered_window,
    cumulative_window,
)


def max_drawdowns(panel: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates.

    Every close at the running peak starts a new episode. The recovery date is the first trade date after the episode.
    """
    close, peak = col("close"), col("peak")
    daily_closes = (
        day_closes(panel)
        .withColumns(
            {
                "peak": F.max(close).over(cumulative_window()),
                "next_date": lead("trade_date").over(date_ordered_window()),
            }
        )
        .withColumn(
            "peak_date",
            F.max(when(close == peak, col("trade_date"))).over(cumulative_window()),
        )
    )
    episodes = daily_closes.groupBy("ticker", "peak_date").agg(
        F.min(struct((close / peak).alias("ratio"), "trade_date")).alias("trough"),
        max_by("next_date", "trade_date").alias("recovery_date"),
    )
    episode = struct(
        "trough.ratio",
        col("trough.trade_date").alias("trough_date"),
        "peak_date",
        "recovery_date",
    )
    worst_episodes = (
        episodes.groupBy("ticker")
        .agg(F.min(episode).alias("worst"))
        .select("ticker", "worst.*")
    )
    has_drawdown = col("ratio") < 1
    return worst_episodes.select(
        "ticker",
        (1 - col("ratio")).alias("max_drawdown"),
        *(
            when(has_drawdown, col(name)).alias(name)
            for name in ("peak_date", "trough_date", "recovery_date")
        ),
    )


def yearly_risk_summary(panel: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute mean return, annualized volatility, 95% historical VaR and expected shortfall per ticker and year.

    The tail is the worst 5% of simple returns, with the row count rounded up. Losses are negative.
    """
    window = Window.partitionBy("ticker", "year")
    ranked = (
        day_returns(panel)
        .withColumn("year", year("trade_date"))
        .withColumn(
            "in_tail",
            row_number().over(window.orderBy("pct_return"))
            <= ceil(count("*").over(window) / 20),
        )
    )
    tail_return = when(col("in_tail"), col("pct_return"))
    summary = ranked.groupBy("ticker", "year").agg(
        count("*").alias("n"),
        avg("pct_return").alias("mean_return"),
        (stddev_samp("pct_return") * TRADING_DAYS_PER_YEAR**0.5).alias("volatility"),
        F.max(tail_return).alias("var_95"),
        avg(tail_return).alias("shortfall_95"),
    )
    return summary.filter(col("n") >= min_returns)
