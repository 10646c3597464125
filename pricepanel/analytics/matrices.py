"""Ticker-by-date return matrices for linear algebra on the executors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, explode, lit, size

from pricepanel.operators.series import build_return_vectors
from pricepanel.storage.scratch import materialize_with_counts

RowBuilder = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]
PartitionMatrixBuilder = Callable[[Iterator[pa.RecordBatch]], np.ndarray | int]

_MATRIX_ROW_SCHEMA = "place bigint, entries array<double>"
_MAX_DENSE_ENTRIES = 2**19


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a 1-D NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length lists as the rows of a float64 matrix."""
    return flatten_lists(vectors).astype(np.float64).reshape(len(vectors), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], num_cols: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one fits in a few megabytes as a dense matrix with ``num_cols`` columns."""
    batch_size = max(1, _MAX_DENSE_ENTRIES // max(1, num_cols))
    return (
        batch.slice(offset, batch_size)
        for batch in batches
        for offset in range(0, batch.num_rows, batch_size)
    )


def build_return_matrix(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray
) -> np.ndarray:
    """Align ``build_return_vectors`` rows to the sorted day numbers in ``calendar``, with NaN for missing returns."""
    row_indices = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["days"]).to_numpy()
    )
    matrix = np.full((series.num_rows, len(calendar)), np.nan)
    matrix[row_indices, np.searchsorted(calendar, flatten_lists(series["days"]))] = (
        flatten_lists(series["returns"])
    )
    return matrix


def unit_matrix(series: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    """Mean-centre each ticker's returns, fill missing values with 0 and normalize to unit L2 norm."""
    returns = build_return_matrix(series, calendar)
    centred = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def find_top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top ``k`` non-NaN scores. Ties go to the first column."""
    remaining_scores = np.where(np.isnan(scores), -np.inf, scores)
    row_indices = np.arange(len(scores))
    top_indices = [np.empty((2, 0), dtype=int)]
    for _ in range(min(k, scores.shape[1])):
        col_indices = remaining_scores.argmax(axis=1)
        top_indices.append(
            np.stack([row_indices, col_indices])[
                :, remaining_scores[row_indices, col_indices] > -np.inf
            ]
        )
        remaining_scores[row_indices, col_indices] = -np.inf
    return tuple(np.concatenate(top_indices, axis=1))


def _compute_unit_vectors(
    calendar: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, len(calendar)):
        vectors = to_list_array(
            unit_matrix(batch, calendar).ravel(), np.full(batch.num_rows, len(calendar))
        )
        yield pa.record_batch({"ticker": batch["ticker"], "vector": vectors})


def _matrix_to_record_batch(
    row_indices: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    lengths = np.full(len(row_indices), matrix.shape[1])
    return pa.record_batch(
        {"place": row_indices, "entries": to_list_array(matrix.ravel(), lengths)}
    )


def _compute_partition_matrix(
    matrix_of: PartitionMatrixBuilder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matrix = matrix_of(batches)
    if isinstance(matrix, np.ndarray):
        yield _matrix_to_record_batch(np.arange(len(matrix)), matrix)


def _sum_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row_index, entries in zip(batch["place"].to_pylist(), batch["entries"]):
            totals[row_index] = totals.get(row_index, 0) + entries.values.to_numpy()
    if totals:
        yield _matrix_to_record_batch(
            np.array(list(totals)), np.array(list(totals.values()))
        )


def sum_partition_matrices(
    df: DataFrame, matrix_of: PartitionMatrixBuilder
) -> np.ndarray:
    """Sum per-partition matrices on the executors. ``matrix_of`` builds each one, or returns 0 to skip a partition."""
    partial_sums = df.mapInArrow(
        partial(_compute_partition_matrix, matrix_of), _MATRIX_ROW_SCHEMA
    )
    total = (
        partial_sums.repartition("place")
        .mapInArrow(_sum_matrix_rows, _MATRIX_ROW_SCHEMA)
        .toArrow()
    )
    return stack_vectors(total.sort_by("place")["entries"])


def _compute_partition_gram_matrix(
    rows_of: RowBuilder, calendar: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray | int:
    return sum(
        block.T @ block
        for block in (
            rows_of(batch, calendar) for batch in split_batches(batches, len(calendar))
        )
    )


@dataclass(frozen=True)
class MarketSeries:
    """Materialized return ``series``, with the number of ``tickers`` and a sorted ``calendar`` of distinct days."""

    series: DataFrame
    tickers: int
    calendar: np.ndarray

    @classmethod
    def of(cls, panel: DataFrame, min_returns: int) -> Self:
        """Build from the tickers with at least ``min_returns`` returns and nonzero variance."""
        is_eligible = (size("returns") >= min_returns) & (
            array_min("returns") < array_max("returns")
        )
        series, counts = materialize_with_counts(
            build_return_vectors(panel).filter(is_eligible), "series", tickers=lit(True)
        )
        days = series.select(explode("days").alias("day")).distinct().toArrow()["day"]
        return cls(series, counts["tickers"], np.sort(days.to_numpy()))

    def unit_vectors(self) -> DataFrame:
        """Return each ``ticker`` with its :func:`unit_matrix` row as ``vector``."""
        return self.series.mapInArrow(
            partial(_compute_unit_vectors, self.calendar),
            "ticker string, vector array<double>",
        )

    def gram(self, rows_of: RowBuilder) -> np.ndarray:
        """Compute the Gram matrix ``M.T @ M`` on the executors, where ``rows_of(batch, calendar)`` builds rows of M.

        The result has one row and one column per date, so its size is independent of the number of tickers.
        """
        return sum_partition_matrices(
            self.series, partial(_compute_partition_gram_matrix, rows_of, self.calendar)
        )
