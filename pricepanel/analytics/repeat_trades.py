"""A repeat-sales index, following Bailey, Muth and Nourse (1963), for a market with many thinly traded tickers.

Each return is an observation of the market move between two dates. Index levels are fitted by weighted least squares,
with lower weights for longer intervals. The executors aggregate the normal equations, which have one unknown per date
and one term per linked pair of dates. Their size depends only on the calendar, so they are solved on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_date

from pricepanel.operators.graphs import local_connected_components
from pricepanel.operators.series import day_returns

_TOLERANCE = 1e-14
_MAX_ITERATIONS_PER_DATE = 20


def _solve_levels(
    start_idx: np.ndarray,
    end_idx: np.ndarray,
    weights: np.ndarray,
    weighted_returns: np.ndarray,
    date_mask: np.ndarray,
) -> np.ndarray:
    """Solve for the log levels of the dates in ``date_mask``, relative to the first date.

    Each weighted return spans ``start_idx`` to ``end_idx``. Uses conjugate gradients with each date's total weight as a
    Jacobi preconditioner. The highest-weight date is held fixed, since a single early bar would be a poor reference.
    """
    num_dates = len(date_mask)
    diagonal = np.bincount(start_idx, weights, num_dates) + np.bincount(
        end_idx, weights, num_dates
    )
    is_free = date_mask & (np.arange(num_dates) != np.argmax(diagonal * date_mask))

    def compute_net_flow(flow: np.ndarray) -> np.ndarray:
        return (
            np.bincount(end_idx, flow, num_dates)
            - np.bincount(start_idx, flow, num_dates)
        ) * is_free

    levels = np.zeros(num_dates)
    residual = compute_net_flow(weighted_returns)
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(_MAX_ITERATIONS_PER_DATE * num_dates):
        if not error > _TOLERANCE**2 * initial_error:
            return levels - levels[0]
        matvec = compute_net_flow(weights * (direction[end_idx] - direction[start_idx]))
        step = error / (direction @ matvec)
        levels = levels + step * direction
        residual = residual - step * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    raise ArithmeticError("The index levels did not converge")


def repeat_trade_index(panel: DataFrame) -> DataFrame:
    """Compute the index ``level`` (base 100) for every date connected to the earliest date by a chain of returns."""
    returns = day_returns(panel).withColumns(
        {"a": unix_date("prev_date"), "b": unix_date("trade_date")}
    )
    interval_totals = (
        returns.groupBy("a", "b").agg(count("*"), F.sum("log_return")).toArrow()
    )
    if not len(interval_totals):
        return panel.sparkSession.createDataFrame(
            [], "trade_date date, level double, returns_ending bigint"
        )

    starts, ends, counts, sums = (
        column.to_numpy()
        for column in interval_totals.sort_by("b").sort_by("a").columns
    )
    days = np.union1d(starts, ends)
    start_idx = np.searchsorted(days, starts)
    end_idx = np.searchsorted(days, ends)
    connected = local_connected_components(len(days), start_idx, end_idx) == 0
    index = {
        "trade_date": days.astype("datetime64[D]"),
        "level": 100
        * np.exp(
            _solve_levels(
                start_idx,
                end_idx,
                counts / (ends - starts),
                sums / (ends - starts),
                connected,
            )
        ),
        "returns_ending": np.bincount(end_idx, counts, len(days)).astype(np.int64),
    }
    return panel.sparkSession.createDataFrame(pa.table(index).filter(connected))
