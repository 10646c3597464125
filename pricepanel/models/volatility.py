"""Forecast next month's volatility from last month's and the long-run level, based on Corsi's HAR model (2009)."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    last_day,
    lead,
    least,
    lit,
    log,
    sqrt,
    when,
)

from pricepanel.functions.dates import month_start
from pricepanel.models.linear import LinearModel
from pricepanel.models.storage import Saveable
from pricepanel.operators.series import day_returns, ticker_window
from pricepanel.storage.scratch import materialize_with_counts

logger = logging.getLogger(__name__)

FEATURES = ("last_level", "usual_level", "last_core", "usual_core")

# Clipping threshold for core volatility. A larger return is more likely a bad price or a split, which will not recur.
_CORE_RETURN = 0.15
_NAIVE_BASELINE = LinearModel(0.0, {"last_level": 1.0})


@dataclass(frozen=True)
class HeldOutReport(Saveable):
    """Mean squared log error, ``ln(forecast / realized)``, of the model and of a naive baseline that repeats last month.

    ``training_months`` is 0 if there was no training data.
    """

    months: int
    model_error: float | None
    repeat_error: float | None
    training_months: int


def build_monthly_features(panel: DataFrame, min_returns: int = 10) -> DataFrame:
    """Build features, from earlier months only, for each ``month`` that follows one with a known volatility.

    A month's volatility is the root mean square of its log returns. ``previous`` is the preceding month's volatility.
    ``realized`` is the month's own, and is null if the month has insufficient data or lies in the future.
    """
    abs_return = F.abs("log_return")
    monthly_stats = (
        day_returns(panel)
        .groupBy("ticker", month_start("trade_date").alias("observed"))
        .agg(
            count("*").alias("n"),
            sqrt(avg(abs_return**2)).alias("volatility"),
            sqrt(avg(least(abs_return, lit(_CORE_RETURN)) ** 2)).alias("core"),
        )
        .filter((col("n") >= min_returns) & (col("volatility") > 0))
        .withColumn("month", add_months("observed", 1))
    )
    window = ticker_window().orderBy("observed")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    realized = when(
        lead("observed").over(window) == col("month"), lead("volatility").over(window)
    )
    return monthly_stats.select(
        "ticker",
        "month",
        realized.alias("realized"),
        col("volatility").alias("previous"),
        log("volatility").alias("last_level"),
        avg(log("volatility")).over(cumulative_window).alias("usual_level"),
        log("core").alias("last_core"),
        avg(log("core")).over(cumulative_window).alias("usual_core"),
    )


def forecast(features: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the model's ``forecast`` for each row of :func:`build_monthly_features`."""
    return features.select(
        "ticker", "month", "realized", "previous", exp(model.column()).alias("forecast")
    )


def evaluate(forecasts: DataFrame, training_months: int) -> HeldOutReport:
    """Evaluate the forecasts and the previous-month baseline against realized volatility."""
    errors = (
        avg(log(col(name) / col("realized")) ** 2) for name in ("forecast", "previous")
    )
    return HeldOutReport(
        *forecasts.agg(count("realized"), *errors).first(), training_months
    )


def train_and_forecast(panel: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on the months that end before ``cutoff`` and forecast the remaining months that have a realized volatility.

    Writes ``model.json`` and ``report.json``. If there is no training data, the forecast repeats last month's
    volatility and the report shows zero ``training_months``.
    """
    spark = panel.sparkSession
    is_train = last_day("month") < cutoff
    features, counts = materialize_with_counts(
        build_monthly_features(panel).dropna(subset="realized"), "months", past=is_train
    )
    model = _NAIVE_BASELINE
    if counts["past"]:
        ridge = LinearRegression(solver="normal", regParam=0.01)
        model = LinearModel.fit(
            ridge, features.filter(is_train), FEATURES, log("realized")
        )
    model.save(spark, f"{model_dir}/model.json")

    forecasts = forecast(features.filter(~is_train), model)
    report = evaluate(forecasts, counts["past"])
    report.save(spark, f"{model_dir}/report.json")
    logger.info("Volatility model in %s: %s", model_dir, report)
    return forecasts
