"""Backtest an equal-weight portfolio with month-end rebalancing.

All amounts within a month scale with its opening portfolio value. Growth and turnover are therefore computed relative
to that value for all months in parallel, and only the compounding across months is sequential.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    product,
    try_divide,
    when,
    zeroifnull,
)

from pricepanel.functions.dates import month_start
from pricepanel.operators.series import date_ordered_window, ticker_window
from pricepanel.session import limit_task_size
from pricepanel.storage.scratch import materialize, materialize_with_counts


def _build_monthly_positions(daily_prices: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per ticker and month in which it is held, or ``bought`` at month end.

    Held positions include their purchase price (``base``) and their ``growth`` factor through month end.
    """
    months = (
        daily_prices.select("month")
        .distinct()
        .withColumn("next_month", lead("month").over(Window.orderBy("month")))
    )
    month_end_prices = daily_prices.groupBy("ticker", "month").agg(
        max_by("price", "trade_date").alias("price")
    )
    monthly_states = (
        month_end_prices.unionByName(
            members.withColumn("is_member", lit(True)), allowMissingColumns=True
        )
        .groupBy("ticker", "month")
        .agg(F.max("price").alias("price"), (count("is_member") > 0).alias("is_member"))
        .join(broadcast(months), "month")
        .withColumn(
            "price",
            last("price", ignorenulls=True).over(ticker_window().orderBy("month")),
        )
        .withColumn("bought", col("is_member") & isnotnull("price"))
    )
    holdings = monthly_states.filter("bought").select(
        "ticker", col("next_month").alias("month"), col("price").alias("base")
    )
    growth = try_divide(coalesce("price", "base"), "base")
    return (
        monthly_states.join(holdings.dropna(), ["ticker", "month"], "full")
        .filter(col("bought") | isnotnull("base"))
        .select("ticker", "month", "bought", "base", growth.alias("growth"))
    )


def _summarize_positions_by_month(positions: DataFrame) -> DataFrame:
    """Count the tickers ``held`` and bought per month, and compute month-end turnover as a portfolio fraction."""
    monthly_totals = positions.groupBy("month").agg(
        count("base").alias("held"),
        count_if("bought").alias("members"),
        F.sum("growth").alias("grown"),
    )
    target_weight = when(col("bought"), 1 / col("members"))
    drifted_weight = try_divide("growth", "grown")
    return (
        positions.join(broadcast(monthly_totals), "month")
        .groupBy("month", "held", "members")
        .agg(
            F.sum(F.abs(zeroifnull(target_weight) - zeroifnull(drifted_weight))).alias(
                "turnover"
            )
        )
    )


def _compute_daily_gains(daily_prices: DataFrame, positions: DataFrame) -> DataFrame:
    """Sum the daily ``gain`` of all holdings relative to their base prices, and join the monthly summary."""
    return (
        daily_prices.join(positions, ["ticker", "month"], "left")
        .groupBy("month", "trade_date")
        .agg(F.sum(try_divide("step", "base")).alias("gain"))
        .join(broadcast(_summarize_positions_by_month(positions)), "month", "left")
        .fillna(0)
    )


def backtest(prices: DataFrame, members: DataFrame, cost_rate: float) -> DataFrame:
    """Compute daily portfolio ``value``, ``holdings``, amount ``traded`` and ``cost``, starting from 1 in cash.

    Args:
        prices: daily ``price`` series, which should be adjusted for dividends and splits. Forward-filled without limit.
        members: each ``ticker`` to hold after the last date of a ``month``. Tickers with no price by then are skipped.
        cost_rate: transaction cost as a fraction of the amount traded.
    """
    price_change = col("price") - lag("price").over(date_ordered_window())
    daily_prices = prices.withColumns(
        {"month": month_start("trade_date"), "step": price_change}
    )
    daily_prices, counts = materialize_with_counts(
        daily_prices, "prices", days=lit(True)
    )
    with limit_task_size(prices.sparkSession, counts["days"]):
        positions = materialize(
            _build_monthly_positions(daily_prices, members.select("ticker", "month")),
            "positions",
        )
        daily_gains = materialize(
            _compute_daily_gains(daily_prices, positions), "daily-gains"
        )

    month_window = Window.partitionBy("month").orderBy("trade_date")
    date_window = Window.orderBy("trade_date")
    is_month_end = col("is_last")
    growth = col("growth")
    turnover = col("turnover")
    after_cost_factor = 1 - cost_rate * turnover
    prior_growth = product(when(is_month_end, growth * after_cost_factor)).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gross_value = coalesce(prior_growth, lit(1.0)) * growth
    return (
        daily_gains.withColumn(
            "is_last", lead("trade_date").over(month_window).isNull()
        )
        .withColumn(
            "growth",
            1 + zeroifnull(try_divide(F.sum("gain").over(month_window), "held")),
        )
        .withColumn("turnover", when(is_month_end, turnover).otherwise(0.0))
        .select(
            "trade_date",
            (gross_value * after_cost_factor).alias("value"),
            when(is_month_end, col("members")).otherwise(col("held")).alias("holdings"),
            (gross_value * turnover).alias("traded"),
            (gross_value * turnover * cost_rate).alias("cost"),
        )
    )
