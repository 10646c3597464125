"""Market-wide analytics: indices, sector returns, top movers and market betas."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    exp,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from pricepanel.functions.dates import month_start
from pricepanel.functions.numbers import is_positive_finite
from pricepanel.operators.series import day_returns


def with_market_return(df: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``market_return``, the mean log return per date. Rows whose date is absent from ``returns`` are dropped."""
    daily_market_returns = returns.groupBy("trade_date").agg(
        avg("log_return").alias("market_return")
    )
    return df.join(broadcast(daily_market_returns), "trade_date")


def equal_weight_index(panel: DataFrame) -> DataFrame:
    """Compute daily market breadth, mean log return and the index level compounded from a base of 100."""
    close = col("close")
    prev_close = col("prev_close")
    daily_stats = (
        day_returns(panel)
        .groupBy("trade_date")
        .agg(
            count("*").alias("tickers"),
            count_if(close > prev_close).alias("advancers"),
            count_if(close < prev_close).alias("decliners"),
            avg("log_return").alias("market_return"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    return daily_stats.withColumn(
        "level", 100 * exp(F.sum("market_return").over(Window.orderBy("trade_date")))
    )


def sector_weighted_returns(panel: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each sector's cap-weighted daily simple return and share of market cap, using previous-close caps."""
    constituents = listings.filter(col("shares_issued") > 0).fillna(
        {"sector": "unknown"}
    )
    market_cap = col("prev_close") * col("shares_issued")
    sector_returns = (
        day_returns(panel)
        .join(constituents, "ticker")
        .groupBy("sector", "trade_date")
        .agg(
            count("*").alias("tickers"),
            F.sum(market_cap).alias("start_value"),
            (F.sum(market_cap * col("pct_return")) / F.sum(market_cap)).alias(
                "weighted_return"
            ),
        )
    )
    total_market_cap = F.sum("start_value").over(Window.partitionBy("trade_date"))
    return sector_returns.withColumn(
        "value_share", col("start_value") / total_market_cap
    )


def top_movers(panel: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each date's ``top_n`` gainers and losers. Spark applies the limit per partition before the shuffle."""
    pct_return = col("pct_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(pct_return).desc(), "ticker"
    )
    return (
        day_returns(panel)
        .filter(pct_return != 0)
        .withColumn("side", when(pct_return > 0, "gain").otherwise("loss"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("trade_date", "side", "rank", "ticker", "close", pct_return)
    )


def market_betas(panel: DataFrame, min_returns: int = 50) -> DataFrame:
    """Regress each ticker's daily log returns on the market's for beta, alpha, R-squared and residual volatility."""
    returns = day_returns(panel)
    moments = (
        with_market_return(returns, returns)
        .groupBy("ticker")
        .agg(
            count("*").alias("n"),
            avg("market_return").alias("market_mean"),
            avg("log_return").alias("own_mean"),
            var_pop("market_return").alias("market_variance"),
            var_pop("log_return").alias("own_variance"),
            covar_pop("market_return", "log_return").alias("covariance"),
        )
    )
    n = col("n")
    beta = try_divide("covariance", "market_variance")
    explained_variance = beta * col("covariance")
    return moments.filter(n >= min_returns).select(
        "ticker",
        n,
        beta.alias("beta"),
        (col("own_mean") - beta * col("market_mean")).alias("alpha"),
        try_divide(explained_variance, "own_variance").alias("r_squared"),
        sqrt(
            try_divide(F.abs(col("own_variance") - explained_variance) * n, n - 2)
        ).alias("residual_volatility"),
    )


def capped_index_weights(panel: DataFrame, cap: float = 0.05) -> DataFrame:
    """Compute monthly index weights proportional to turnover, capped at ``max(cap, 2 / n)`` for n constituents.

    No iterative redistribution is needed. With the k largest constituents capped, the rest are scaled by
    ``(1 - k * cap) / uncapped_turnover``, and the correct k maximizes this scale. Since k is below
    ``1 / cap``, only each month's top few constituents need to be ranked.
    """
    constituents = (
        panel.filter(is_positive_finite(col("turnover")))
        .groupBy("ticker", "trade_date")
        .agg(F.max("turnover").alias("turnover"))
        .groupBy(month_start("trade_date").alias("month"), "ticker")
        .agg(F.sum("turnover").alias("turnover"))
    )
    rank_window = Window.partitionBy("month").orderBy(desc("turnover"), "ticker")
    max_capped = math.ceil(1 / cap)
    ranked = constituents.select(
        "month", "ticker", row_number().over(rank_window).alias("rank")
    )
    top_constituents = ranked.filter(col("rank") <= max_capped)
    # Bucket the rest into one final rank. Summing from that rank up avoids precision loss from very large turnovers.
    rank_totals = (
        constituents.join(broadcast(top_constituents), ["month", "ticker"], "left")
        .groupBy("month", coalesce("rank", lit(max_capped + 1)).alias("rank"))
        .agg(count("*").alias("members"), F.sum("turnover").alias("turnover"))
    )
    month_window = Window.partitionBy("month")
    uncapped_turnover = F.sum("turnover").over(month_window.orderBy(desc("rank")))
    monthly_scales = (
        rank_totals.withColumn(
            "cap", greatest(lit(cap), 2 / F.sum("members").over(month_window))
        )
        .withColumn("scale", (1 - (col("rank") - 1) * col("cap")) / uncapped_turnover)
        .groupBy("month", "cap")
        .agg(F.max("scale").alias("scale"))
    )
    weight = least("cap", col("scale") * col("turnover")).alias("weight")
    return constituents.join(broadcast(monthly_scales), "month").select(
        "month", "ticker", "turnover", weight
    )
