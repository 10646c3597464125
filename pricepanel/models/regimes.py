"""Calm and turbulent market regimes: a two-state hidden Markov model of the market return (Hamilton, 1989).

Spark aggregates all tickers' returns to one row per date. The model is fitted to those rows on the driver, as the row
count does not grow with the number of tickers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, when

from pricepanel.operators.series import day_returns

# Returns are clipped to this magnitude so that a single bad price cannot mark a day as turbulent.
MAX_RETURN = 0.1

# Regimes are persistent. These pseudocounts prevent a single outlier day from being labelled as its own regime.
_PRIOR_TRANSITION_COUNTS = np.array([[100.0, 1.0], [1.0, 100.0]])
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


def compute_daily_market_returns(panel: DataFrame) -> DataFrame:
    """Compute, per date, the number of ``tickers`` with a return, their mean ``market_return`` and two clipped means.

    ``clipped_return``, the model input, is the mean clipped return. ``mean_move`` is the mean absolute clipped return.
    """
    clipped = greatest(least("log_return", lit(MAX_RETURN)), lit(-MAX_RETURN))
    by_date = day_returns(panel).groupBy("trade_date")
    return by_date.agg(
        count("*").alias("tickers"),
        avg("log_return").alias("market_return"),
        avg(clipped).alias("clipped_return"),
        avg(F.abs(clipped)).alias("mean_move"),
    )


def _compute_emissions(
    returns: np.ndarray, sample_weights: np.ndarray, posteriors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a weighted Gaussian per state and return each date's scaled emission likelihoods and the state variances."""
    weights = posteriors * sample_weights[:, None] + 1e-12
    weights /= weights.sum(axis=0)
    squared_deviations = (returns[:, None] - returns @ weights) ** 2
    # The variance floor keeps a state from collapsing onto a few identical observations.
    variances = (weights * squared_deviations).sum(axis=0) + 1e-3 * returns.var()
    log_likelihood = (
        -0.5
        * (squared_deviations / variances + np.log(variances))
        * sample_weights[:, None]
    )
    return np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True)), variances


def _forward_backward(
    emissions: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each date's posterior state probabilities and the re-estimated transition matrix."""
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for day in range(1, len(emissions)):
        forward[day] *= forward[day - 1] @ transition / forward[day - 1].sum()
    for day in range(len(emissions) - 1, 0, -1):
        weighted_backward = emissions[day] * backward[day]
        backward[day - 1] = transition @ weighted_backward / weighted_backward.sum()
    posteriors = forward * backward
    joint_probs = (
        forward[:-1, :, None] * transition * (emissions * backward)[1:, None, :]
    )
    counts = (joint_probs / joint_probs.sum(axis=(1, 2), keepdims=True)).sum(
        axis=0
    ) + _PRIOR_TRANSITION_COUNTS
    return posteriors / posteriors.sum(axis=1, keepdims=True), counts / counts.sum(
        axis=1, keepdims=True
    )


def _estimate_turbulent_probability(daily_returns: pa.Table) -> np.ndarray:
    """Fit the model with Baum-Welch and return each date's probability of the higher-variance state."""
    ticker_counts = daily_returns["tickers"].to_numpy()
    returns = daily_returns["clipped_return"].to_numpy()
    if len(np.unique(returns)) < 2:
        return np.zeros(len(returns))
    sample_weights = np.minimum(ticker_counts / np.median(ticker_counts), 1) ** 2

    is_volatile = np.abs(returns) > np.average(np.abs(returns), weights=sample_weights)
    posteriors = np.where(is_volatile[:, None], [0.1, 0.9], [0.9, 0.1])
    transition = _PRIOR_TRANSITION_COUNTS / _PRIOR_TRANSITION_COUNTS.sum(
        axis=1, keepdims=True
    )
    for _ in range(_MAX_ITERATIONS):
        prev_posteriors = posteriors
        emissions, variances = _compute_emissions(returns, sample_weights, posteriors)
        posteriors, transition = _forward_backward(emissions, transition)
        if np.abs(posteriors - prev_posteriors).max() < _TOLERANCE:
            break
    return posteriors[:, variances.argmax()]


def detect_market_regimes(panel: DataFrame) -> DataFrame:
    """Return :func:`compute_daily_market_returns` with ``turbulent_probability`` and the more likely ``regime``.

    Labels (calm or turbulent) are inferred from the full history, including later dates. A date on which few tickers
    traded, such as a holiday with some misdated bars, is down-weighted and mostly takes the regime of adjacent dates.
    """
    daily_returns = compute_daily_market_returns(panel).toArrow().sort_by("trade_date")
    scored = panel.sparkSession.createDataFrame(
        daily_returns.append_column(
            "turbulent_probability", [_estimate_turbulent_probability(daily_returns)]
        )
    )
    return scored.withColumn(
        "regime",
        when(col("turbulent_probability") > 0.5, "turbulent").otherwise("calm"),
    )
