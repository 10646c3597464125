"""Multivariate anomaly detection on each bar's prices, range and volumes.

Each bar is described by signals, mostly log ratios, that are comparable across tickers. The signals of normal bars are
modelled as a multivariate Gaussian, fitted with iterative trimming to prevent outlier masking. The anomaly score is the
Mahalanobis distance with a penalty for each missing signal; the more rarely a signal is missing, the larger its penalty.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    isnull,
    lag,
    least,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from pricepanel.functions.numbers import positive_or_null
from pricepanel.models.storage import Saveable
from pricepanel.operators.series import day_closes, date_ordered_window, ticker_window
from pricepanel.schemas import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS
from pricepanel.storage.scratch import materialize

SIGNALS = (
    "price_jump",
    "day_range",
    "close_in_range",
    "open_in_range",
    "price_paid",
    "volume",
    "trade_size",
    "impossible_values",
)

# Bars beyond the trim threshold are excluded from the next fit; those beyond the review threshold need manual review.
_TRIM_THRESHOLD = 6.0
REVIEW_THRESHOLD = 15.0
_FIT_ITERATIONS = 3
# Lower bound on each signal's standard deviation, so a single price tick is never flagged as an anomaly.
_MIN_DEVIATION = 0.01


def bar_signals(panel: DataFrame) -> DataFrame:
    """Return every bar with its :data:`SIGNALS`. A ratio is null if any of its inputs is missing or not positive."""
    log = {name: F.log(positive_or_null(col(name))) for name in VALUE_COLUMNS}
    close = log["close"]
    shares = log["share_volume"]
    trade_size = log["share_volume"] - log["trade_volume"]
    prev_close, next_close = (
        coalesce(lag(close, days).over(date_ordered_window()), close)
        for days in (1, -1)
    )
    baselines = day_closes(
        panel, share_volume=F.max("share_volume"), trade_volume=F.max("trade_volume")
    ).select(
        *BAR_KEY,
        # A three-day rolling median tracks a stock split but ignores a one-off decimal point error.
        greatest(
            least(prev_close, next_close),
            least(close, greatest(prev_close, next_close)),
        ).alias("usual_close"),
        avg(shares).over(ticker_window()).alias("usual_shares"),
        avg(trade_size).over(ticker_window()).alias("usual_trade_size"),
    )
    midpoint = (log["high"] + log["low"]) / 2
    is_impossible = (
        (least(*VALUE_COLUMNS) < 0) | (col("close") == 0) | (col("high") < col("low"))
    )
    signals = {
        "price_jump": close - col("usual_close"),
        "day_range": log["high"] - log["low"],
        "close_in_range": close - midpoint,
        "open_in_range": log["open"] - midpoint,
        "price_paid": log["turnover"] - shares - midpoint,
        "volume": shares - col("usual_shares"),
        "trade_size": trade_size - col("usual_trade_size"),
        "impossible_values": when(is_impossible, 1.0).otherwise(0.0),
    }
    return (
        panel.join(baselines, list(BAR_KEY), "left")
        .withColumns(signals)
        .select(*BAR_COLUMNS, *SIGNALS)
    )


def _compute_means_and_covariance(
    signals: DataFrame,
) -> tuple[list[float], list[list[float]]] | None:
    """Compute the means and covariance of bars with all signals in one aggregation. Return None if there are none."""
    size = len(SIGNALS)
    values = [col(name) for name in SIGNALS]
    rows, columns = np.triu_indices(size)
    mean_products = (
        avg(values[row] * values[column]) for row, column in zip(rows, columns)
    )
    means, products = (
        signals.dropna(subset=SIGNALS)
        .agg(array(*map(avg, values)), array(*mean_products))
        .first()
    )
    if None in means:
        return None
    second_moments = np.zeros((size, size))
    second_moments[rows, columns] = second_moments[columns, rows] = products
    return (
        means,
        (
            second_moments - np.outer(means, means) + _MIN_DEVIATION**2 * np.eye(size)
        ).tolist(),
    )


@dataclass(frozen=True)
class BarAnomalyModel(Saveable):
    """The signals' ``means`` and ``covariance`` over normal bars, and each signal's null rate over all bars."""

    means: list[float]
    covariance: list[list[float]]
    missing_shares: list[float]

    @classmethod
    def fit(cls, signals: DataFrame) -> Self:
        """Fit the model on the output of :func:`bar_signals`."""
        missing_shares = list(
            signals.agg(
                *(zeroifnull(avg(_is_missing(name))) for name in SIGNALS)
            ).first()
        )
        model = cls([0.0] * len(SIGNALS), np.eye(len(SIGNALS)).tolist(), missing_shares)
        for _ in range(_FIT_ITERATIONS):
            if moments := _compute_means_and_covariance(
                signals.filter(model._squared_distance() < _TRIM_THRESHOLD**2)
            ):
                model = cls(*moments, missing_shares)
        return model

    def score(self, signals: DataFrame) -> DataFrame:
        """Return each bar with its ``anomaly_score``, top contributor (``main_signal``) and ``needs_review`` flag."""
        squared_score = self._squared_distance()
        contributions = []
        for i, (name, deviation) in enumerate(zip(SIGNALS, self._deviations())):
            penalty = _is_missing(name) * (
                -2 * math.log(max(self.missing_shares[i], 1e-9))
            )
            contribution = deviation * deviation / self.covariance[i][i] + penalty
            contributions.append(
                struct(contribution.alias("weight"), lit(name).alias("name"))
            )
            squared_score += penalty
        main_signal = greatest(*contributions)["name"].alias("main_signal")
        scored = signals.select(
            *BAR_COLUMNS, sqrt(squared_score).alias("anomaly_score"), main_signal
        )
        return scored.withColumn(
            "needs_review", col("anomaly_score") > REVIEW_THRESHOLD
        )

    def _deviations(self) -> list[Column]:
        return [zeroifnull(col(name) - mean) for name, mean in zip(SIGNALS, self.means)]

    def _squared_distance(self) -> Column:
        deviations = self._deviations()
        whitening = np.tril(np.linalg.inv(np.linalg.cholesky(self.covariance))).tolist()
        whitened = (
            sum(weight * value for weight, value in zip(row, deviations) if weight)
            for row in whitening
        )
        return sum(value**2 for value in whitened)


def _is_missing(signal: str) -> Column:
    return isnull(signal).cast("double")


def fit_and_score(panel: DataFrame, model_dir: str) -> DataFrame:
    """Fit a model on the panel's normal bars, save it to ``model.json`` and score every bar."""
    signals = materialize(bar_signals(panel), "bar-signals")
    model = BarAnomalyModel.fit(signals)
    model.save(panel.sparkSession, f"{model_dir}/model.json")
    return model.score(signals)
