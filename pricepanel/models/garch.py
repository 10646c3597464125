"""Per-ticker GARCH(1,1) models (Bollerslev, 1986) with variance targeting: long-run variance equals sample variance.

The variance follows ``h(t+1) = (1 - alpha - beta) * v + alpha * r(t)^2 + beta * h(t)`` from ``h(1) = v``. The recursion
is sequential in time, so each task vectorizes it across a batch of tickers and candidate parameters.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, size

from pricepanel.analytics.matrices import flatten_lists
from pricepanel.operators.series import build_return_vectors

MAX_PERSISTENCE = 0.999

# The likelihood can have several local maxima, so the pattern search starts from the best point of a grid search.
_INITIAL_ALPHAS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4)
_INITIAL_BETAS = (0.0, 0.5, 0.7, 0.85, 0.9, 0.96)
_INITIAL_PARAM_GRID = np.array(
    [
        pair
        for pair in product(_INITIAL_ALPHAS, _INITIAL_BETAS)
        if sum(pair) <= MAX_PERSISTENCE
    ]
)
_SEARCH_DIRECTIONS = np.array(
    [(0, 0), (1, 0), (-1, 0), (0, 2), (0, -2), (1, -1), (-1, 1)]
)
_INITIAL_STEP_SIZE = 0.04
_SEARCH_ITERATIONS = 16

_FIT_SCHEMA = (
    "ticker string, n bigint, long_variance double, alpha double, beta double, log_likelihood double, "
    "next_variance double"
)


def _compute_loss(
    shocks: np.ndarray, lengths: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss (-2 * log-likelihood) and variance forecast for each ticker and candidate ``(alpha, beta)``.

    ``shocks`` holds each ticker's squared returns divided by its long-run variance, sorted by descending series length.
    """
    alpha = candidates[..., 0].copy()
    beta = candidates[..., 1].copy()
    omega = 1 - alpha - beta
    loss = np.zeros_like(alpha)
    variance = np.ones_like(alpha)
    for day, num_active in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
        shock = shocks[:num_active, day, None]
        current_variance = variance[:num_active]
        loss[:num_active] += np.log(current_variance) + shock / current_variance
        variance[:num_active] = (
            omega[:num_active]
            + alpha[:num_active] * shock
            + beta[:num_active] * current_variance
        )
    return loss, variance


def _constrain_params(candidates: np.ndarray) -> np.ndarray:
    """Clip candidate parameters to the stationary region, leaving a margin for rounding error."""
    limit = MAX_PERSISTENCE - 1e-12
    alpha = candidates[..., 0].clip(0, limit)
    return np.stack([alpha, candidates[..., 1].clip(0, limit - alpha)], axis=-1)


def _fit_batch(series: pa.RecordBatch) -> pa.RecordBatch:
    series = series.take(
        pc.array_sort_indices(
            pc.list_value_length(series["returns"]), order="descending"
        )
    )
    lengths = pc.list_value_length(series["returns"]).to_numpy().astype(np.int64)
    squared_returns = np.zeros((len(lengths), lengths[0]), order="F")
    squared_returns[np.arange(lengths[0]) < lengths[:, None]] = (
        flatten_lists(series["returns"]) ** 2
    )
    long_variance = squared_returns.sum(axis=1) / lengths
    shocks = squared_returns / long_variance[:, None]

    ticker_idx = np.arange(len(lengths))
    candidates = np.tile(_INITIAL_PARAM_GRID, (len(lengths), 1, 1))
    step = np.full(len(lengths), _INITIAL_STEP_SIZE)
    for _ in range(_SEARCH_ITERATIONS):
        loss, variance = _compute_loss(shocks, lengths, candidates)
        best_idx = loss.argmin(axis=1)
        best_params = candidates[ticker_idx, best_idx]
        step = np.where(best_idx == 0, step / 2, step)
        candidates = _constrain_params(
            best_params[:, None] + step[:, None, None] * _SEARCH_DIRECTIONS
        )
    return pa.record_batch(
        {
            "ticker": series["ticker"],
            "n": lengths,
            "long_variance": long_variance,
            "alpha": best_params[:, 0],
            "beta": best_params[:, 1],
            "log_likelihood": -0.5
            * (loss[ticker_idx, best_idx] + lengths * np.log(long_variance)),
            "next_variance": variance[ticker_idx, best_idx] * long_variance,
        }
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_fit_batch, batches)


def garch_fits(panel: DataFrame, min_returns: int = 250) -> DataFrame:
    """Estimate each ticker's ``alpha`` and ``beta`` by maximum likelihood and forecast its one-step-ahead variance."""
    has_nonzero_return = (array_min("returns") < 0) | (array_max("returns") > 0)
    series = build_return_vectors(panel).filter(
        (size("returns") >= min_returns) & has_nonzero_return
    )
    return series.select("ticker", "returns").mapInArrow(_fit_batches, _FIT_SCHEMA)
