"""Statistical factors from principal component analysis (PCA) of daily returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricepanel.analytics.matrices import MarketSeries, unit_matrix

_FACTORS_SCHEMA = "factor int, trade_date date, score double, explained double"


def principal_factors(
    panel: DataFrame, num_factors: int = 3, min_returns: int = 100
) -> DataFrame:
    """Compute the leading right singular vectors of the centred, normalized ticker-by-date log return matrix.

    Each factor has unit norm and its largest-magnitude entry is positive. ``explained`` is its explained variance ratio.
    """
    market = MarketSeries.of(panel, min_returns)
    if market.tickers == 0:
        return panel.sparkSession.createDataFrame([], _FACTORS_SCHEMA)
    num_dates = len(market.calendar)
    eigenvalues, eigenvectors = np.linalg.eigh(market.gram(unit_matrix))
    eigenvalues = eigenvalues[::-1][:num_factors]
    eigenvectors = eigenvectors.T[::-1][:num_factors]

    nonzero_indices = np.flatnonzero(eigenvalues > 1e-12 * eigenvalues[0])
    signs = np.sign(
        eigenvectors[
            nonzero_indices, np.abs(eigenvectors[nonzero_indices]).argmax(axis=1)
        ]
    )
    factors = {
        "factor": np.repeat(nonzero_indices + 1, num_dates).astype(np.int32),
        "trade_date": np.tile(market.calendar, len(nonzero_indices)).astype(
            "datetime64[D]"
        ),
        "score": (eigenvectors[nonzero_indices] * signs[:, None]).ravel(),
        "explained": np.repeat(
            eigenvalues[nonzero_indices] / market.tickers, num_dates
        ),
    }
    return panel.sparkSession.createDataFrame(pa.table(factors))
