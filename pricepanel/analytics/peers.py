"""Exact return correlations within each industry, without materializing a row per ticker pair.

Each industry is partitioned into blocks of bounded size. A task processes a pair of blocks (a tile), computes its
correlations with a few matrix multiplications, and emits only a few rows per ticker. This avoids skew by splitting a
large industry into many evenly sized tasks.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from pricepanel.analytics.matrices import (
    find_top_k_indices,
    flatten_lists,
    build_return_matrix,
)
from pricepanel.operators.graphs import connected_components, local_connected_components
from pricepanel.operators.series import build_return_vectors, ticker_window
from pricepanel.session import get_shuffle_partitions
from pricepanel.storage.scratch import materialize

BLOCK_TICKERS = 512
# Correlations equal to this many decimal places are ties; further digits are floating-point noise.
_ROUNDING_DIGITS = 12


class _CorrelationBlock(NamedTuple):
    """Matrices with a row for each of ``tickers`` and a column for each of ``peers``, both sorted."""

    tickers: np.ndarray
    peers: np.ndarray
    common_days: np.ndarray
    correlation: np.ndarray


def _two_pass_correlation(x: np.ndarray, y: np.ndarray) -> float:
    valid = ~np.isnan(x + y)
    return (
        np.corrcoef(x[valid], y[valid])[0, 1]
        if np.ptp(x[valid]) and np.ptp(y[valid])
        else np.nan
    )


def _pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common date count and the correlation over those dates (NaN if undefined) for each pair of rows."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = x**2 @ has_y
    sum_sq_y = has_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / days
        sq_dev_y = sum_sq_y - sum_y**2 / days
        correlation = (x @ y - sum_x * sum_y / days) / np.sqrt(sq_dev_x * sq_dev_y)
    is_defined = (days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    # Constant or near-constant series cause catastrophic cancellation, so recompute these rare pairs in two passes.
    for i, j in np.argwhere(
        is_defined & ((sq_dev_x < 1e-4 * sum_sq_x) | (sq_dev_y < 1e-4 * sum_sq_y))
    ):
        correlation[i, j] = _two_pass_correlation(left[i], right[j])
    return days.astype(np.int64), np.where(
        is_defined, correlation.round(_ROUNDING_DIGITS), np.nan
    )


def _correlate_tile(tile: pa.Table, min_days: int) -> Iterator[_CorrelationBlock]:
    """Yield the correlations within a tile's single block, or between its two blocks in both directions."""
    tile = tile.sort_by("ticker")
    calendar = np.unique(flatten_lists(tile["days"]))
    low, high = (
        tile.filter(pc.equal(tile["block"], tile[side]))
        for side in ("low_block", "high_block")
    )
    days, correlation = _pairwise_correlation(
        build_return_matrix(low, calendar),
        build_return_matrix(high, calendar),
        min_days,
    )
    low_tickers = low["ticker"].to_numpy()
    high_tickers = high["ticker"].to_numpy()
    if tile["low_block"][0] == tile["high_block"][0]:
        np.fill_diagonal(correlation, np.nan)
    else:
        yield _CorrelationBlock(high_tickers, low_tickers, days.T, correlation.T)
    yield _CorrelationBlock(low_tickers, high_tickers, days, correlation)


def _reduce_tiles(
    series: DataFrame,
    listings: DataFrame,
    block_tickers: int,
    reduce_tile: Callable[[pa.Table], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply ``reduce_tile`` to the series of every block and every pair of blocks within each industry."""
    members = listings.filter(isnotnull("industry_id")).select("ticker", "industry_id")
    industries = members.groupBy("industry_id").agg(
        ceil(F.count("*") / block_tickers).alias("blocks")
    )
    bucketed = members.join(industries, "industry_id").withColumn(
        "block", pmod(xxhash64("ticker"), col("blocks"))
    )
    tile_key = ["industry_id", "low_block", "high_block"]
    return (
        series.join(bucketed, "ticker")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        # Tiles are small but compute-heavy, so set the partition count to stop Spark from coalescing them by size.
        .repartition(get_shuffle_partitions(series.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(reduce_tile, output_schema)
    )


def _find_top_peers_in_tile(tile: pa.Table, count: int, min_days: int) -> pa.Table:
    tables = []
    for block in _correlate_tile(tile, min_days):
        rows, columns = find_top_k_indices(block.correlation, count)
        top_peers = {
            "ticker": pa.array(block.tickers[rows], pa.string()),
            "peer": pa.array(block.peers[columns], pa.string()),
            "common_days": block.common_days[rows, columns],
            "correlation": block.correlation[rows, columns],
        }
        tables.append(pa.table(top_peers))
    return pa.concat_tables(tables)


def correlated_peers(
    panel: DataFrame,
    listings: DataFrame,
    count: int = 3,
    min_days: int = 60,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Find each ticker's top ``count`` industry peers by log return correlation over at least ``min_days`` days."""
    candidates = _reduce_tiles(
        build_return_vectors(panel).filter(size("days") >= min_days),
        listings,
        block_tickers,
        lambda tile: _find_top_peers_in_tile(tile, count, min_days),
        "ticker string, peer string, common_days bigint, correlation double",
    )
    rank = (
        row_number()
        .over(ticker_window().orderBy(desc("correlation"), "peer"))
        .alias("rank")
    )
    return candidates.select(
        "ticker", rank, "peer", "common_days", "correlation"
    ).filter(col("rank") <= count)


def _count_links_in_tile(tile: pa.Table, threshold: float, min_days: int) -> pa.Table:
    """Return each linked ticker's degree (``links``) and the smallest ticker in its component within the tile."""
    tickers = np.sort(tile["ticker"].to_numpy())
    edges = []
    for block in _correlate_tile(tile, min_days):
        rows, columns = np.nonzero(block.correlation >= threshold)
        edges.append(
            [
                np.searchsorted(tickers, block.tickers)[rows],
                np.searchsorted(tickers, block.peers)[columns],
            ]
        )
    sources, targets = np.concatenate(edges, axis=1)
    degrees = np.bincount(sources, minlength=len(tickers))
    roots = tickers[local_connected_components(len(tickers), sources, targets)]
    is_split = np.full(len(tickers), tile["blocks"][0].as_py() > 1)
    return pa.table(
        {"ticker": tickers, "leader": roots, "links": degrees, "is_split": is_split}
    ).filter(degrees > 0)


def correlation_groups(
    panel: DataFrame,
    listings: DataFrame,
    threshold: float = 0.6,
    min_days: int = 60,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Group each industry's tickers into connected components, linking pairs correlated at ``threshold`` or above.

    Each tile computes its local components and emits one edge per ticker, regardless of graph density. Only industries
    that span several tiles need a global merge. An isolated ticker forms a singleton group.
    """
    series = materialize(build_return_vectors(panel), "series")
    tile_components = materialize(
        _reduce_tiles(
            series.filter(size("days") >= min_days),
            listings,
            block_tickers,
            lambda tile: _count_links_in_tile(tile, threshold, min_days),
            "ticker string, leader string, links bigint, is_split boolean",
        ),
        "links",
    )
    merged = connected_components(
        tile_components.filter("is_split").select("ticker", "leader").toDF("a", "b")
    )
    ticker_groups = (
        tile_components.select("ticker", "leader", "links")
        .union(merged.select("node", "component", lit(0)))
        .union(series.select("ticker", "ticker", lit(0)))
        .groupBy("ticker")
        .agg(F.min("leader").alias("group_ticker"), F.sum("links").alias("links"))
    )
    group_sizes = ticker_groups.groupBy("group_ticker").agg(
        F.count("links").alias("group_size")
    )
    return ticker_groups.join(group_sizes, "group_ticker").select(
        "ticker", "group_ticker", "group_size", "links"
    )
