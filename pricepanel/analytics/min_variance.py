"""Fully invested, long-only minimum-variance portfolio over the whole market.

The shrinkage covariance matrix is diagonal plus low-rank, with that rank bounded by the number of dates. Given the
portfolio's daily return series, each ticker's optimal weight can therefore be computed independently. Newton's method
solves for that series with one pass over the tickers per iteration, without ever building a ticker-by-ticker matrix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricepanel.analytics.matrices import MarketSeries, build_return_matrix, unit_matrix
from pricepanel.operators.series import TRADING_DAYS_PER_YEAR

_PORTFOLIO_SCHEMA = "ticker string, n bigint, volatility double, weight double, portfolio_covariance double"
_MAX_ITERATIONS = 200


def _build_ticker_terms(batch: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    """Return each ticker's centred, unit-norm return vector with its inverse standard deviation appended."""
    stddev = np.nanstd(build_return_matrix(batch, calendar), axis=1, ddof=1)
    return np.column_stack([unit_matrix(batch, calendar), 1 / stddev])


def _get_active_terms(
    pull: np.ndarray, batch: pa.RecordBatch, calendar: np.ndarray
) -> np.ndarray:
    terms = _build_ticker_terms(batch, calendar)
    return terms[terms @ pull > 0]


def _solve_min_variance(
    market: MarketSeries, shrinkage: float
) -> tuple[np.ndarray, float]:
    """Return the dual vector and the sum of unnormalized weights, where each ticker's unnormalized weight is
    ``max(terms @ dual_vector, 0) / stddev``.

    The objective is quadratic for a fixed active set of tickers. Each Newton step moves to that quadratic's minimum,
    and is halved if the objective increases.
    """
    sample_cov_weight = 1 - shrinkage
    num_dates = len(market.calendar)
    series = np.zeros(num_dates)
    best_series = np.zeros(num_dates)
    best_objective = np.inf
    for _ in range(_MAX_ITERATIONS):
        dual_vector = np.append(-sample_cov_weight * series, 1)
        gram = market.gram(partial(_get_active_terms, dual_vector))
        objective = (
            shrinkage * sample_cov_weight * series @ series
            + dual_vector @ gram @ dual_vector
        )
        if objective > best_objective * (1 + 1e-9):
            series = (series + best_series) / 2
            continue
        best_series, best_objective = series, objective
        series = np.linalg.solve(
            shrinkage * np.eye(num_dates) + sample_cov_weight * gram[:-1, :-1],
            gram[:-1, -1],
        )
        if np.linalg.norm(series - best_series) <= 1e-9 * (
            np.linalg.norm(series) + 1e-3 * np.sqrt(gram[-1, -1])
        ):
            return dual_vector, gram[-1] @ dual_vector
    raise ArithmeticError(
        f"The portfolio did not settle within {_MAX_ITERATIONS} steps"
    )


def min_variance_portfolio(
    panel: DataFrame, shrinkage: float = 0.1, min_returns: int = 100
) -> DataFrame:
    """Compute each ticker's ``weight``, annual ``volatility`` and daily ``portfolio_covariance`` from ``n`` log returns.

    Off-diagonal covariances are scaled by ``1 - shrinkage``. ``portfolio_covariance`` equals the portfolio variance
    for held tickers and exceeds it for all others.
    """
    market = MarketSeries.of(panel, min_returns)
    if market.tickers == 0:
        return panel.sparkSession.createDataFrame([], _PORTFOLIO_SCHEMA)
    (dual_vector, total_weight), calendar = (
        _solve_min_variance(market, shrinkage),
        market.calendar,
    )

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = _build_ticker_terms(batch, calendar)
            stddev = 1 / terms[:, -1]
            margin = terms @ dual_vector
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "n": pc.list_value_length(batch["returns"]).cast(pa.int64()),
                    "volatility": stddev * np.sqrt(TRADING_DAYS_PER_YEAR),
                    "weight": np.maximum(margin, 0) / stddev / total_weight,
                    "portfolio_covariance": shrinkage
                    * (1 + stddev * np.maximum(-margin, 0))
                    / total_weight,
                }
            )

    return market.series.mapInArrow(compute_weights, _PORTFOLIO_SCHEMA)
