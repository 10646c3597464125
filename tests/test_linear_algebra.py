"""Tests for regressions, factors, indices and peer search, compared with dense NumPy solutions."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pricepanel.analytics import factors, matrices, nearest, peers, repeat_trades
from pricepanel.analytics.cross_section import fit_grouped_ols
from pricepanel.plans import estimates, market, market_sql
from pricepanel.plans.shared_sql import DAILY_SERIES_CTES
from pricepanel.sources.tables import load_panel, load_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    closes,
    day,
    reference_daily_returns,
    run_sql,
    table,
)


def test_factor_premia_match_least_squares(spark, data_dir):
    sql = f"WITH {DAILY_SERIES_CTES} FROM month_closes JOIN listings USING (ticker) WHERE shares_issued > 0"
    monthly_closes = run_sql(sql, data_dir).to_pandas()
    log_closes = np.log(
        monthly_closes.pivot(index="month", columns="ticker", values="close")
    )
    prev_log_closes = log_closes.shift(1)
    log_shares = np.log(monthly_closes.groupby("ticker")["shares_issued"].first())
    terms = [
        log_closes - prev_log_closes,
        prev_log_closes * 0 + 1,
        prev_log_closes + log_shares,
        log_closes.shift(2) - log_closes.shift(13),
        prev_log_closes - log_closes.shift(2),
    ]
    expected = []
    for month in log_closes.index:
        rows = (
            pd.concat([term.loc[month] for term in terms], axis=1).dropna().to_numpy()
        )
        if len(rows):
            coefficients = (
                np.linalg.lstsq(rows[:, 1:], rows[:, 0])[0].tolist()
                if len(rows) >= 10
                else [None] * 4
            )
            expected.append((month, len(rows), *coefficients))
    assert_same_rows(market.factor_premia(spark, data_dir), expected, tolerance=1e-10)


def test_ols_coefficients_are_null_without_unique_solution(spark):
    z_regressors = {
        "free": lambda x: x * x,
        "collinear": lambda x: 0.3 * x - 1,
        "constant": lambda x: 0.1 * x / x,
    }
    rows = [
        (name, x, z(x), 1 + 2 * x - z(x))
        for name, z in z_regressors.items()
        for x in (0.7, 1.3, 2.9, 3.0, 4.1)
    ]
    rows += [("few", x, x * x, 1.0) for x in (1.0, 2.0, 3.0)]
    fits = fit_grouped_ols(
        spark.createDataFrame(rows, ["key", "x", "z", "y"]),
        "key",
        "y",
        ["x", "z"],
        min_rows=4,
    )
    null_fits = [
        (name, n, None, None, None)
        for name, n in [("collinear", 5), ("constant", 5), ("few", 3)]
    ]
    assert_same_rows(fits, [("free", 5, 1.0, 2.0, -1.0), *null_fits])


def load_normalized_columns(data_dir: str) -> pd.DataFrame:
    returns = reference_daily_returns(data_dir).pivot(
        index="trade_date", columns="ticker", values="log_return"
    )
    returns = returns.loc[:, (returns.count() >= 100) & (returns.nunique() > 1)].dropna(
        how="all"
    )
    centred = (returns - returns.mean()).fillna(0)
    return centred / np.linalg.norm(centred, axis=0)


def test_principal_factors_match_dense_svd(spark, data_dir):
    matrix = load_normalized_columns(data_dir)
    vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    expected = [
        (n + 1, trade_date, score, float(singular_values[n] ** 2 / matrix.shape[1]))
        for n in range(3)
        for trade_date, score in zip(
            matrix.index,
            (vectors[:, n] * np.sign(max(vectors[:, n], key=abs))).tolist(),
        )
    ]
    result = factors.principal_factors(load_panel(spark, data_dir))
    assert_same_rows(result, expected, tolerance=1e-7)


def test_partition_gram_matrix_avoids_densifying_full_batch():
    num_tickers, calendar = 10_000, np.arange(500)
    days = np.tile(calendar, num_tickers // 100)
    lengths = np.full(num_tickers, 5)
    returns = np.random.default_rng(0).normal(size=len(days))
    batch = pa.record_batch(
        {
            "days": matrices.to_list_array(days, lengths),
            "returns": matrices.to_list_array(returns, lengths),
        }
    )
    tracemalloc.start()
    gram = matrices._compute_partition_gram_matrix(
        matrices.unit_matrix, calendar, iter([batch])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    dense = matrices.unit_matrix(batch, calendar)
    np.testing.assert_allclose(gram, dense.T @ dense, atol=1e-9)
    assert peak_bytes < dense.nbytes


def test_identical_tickers_have_a_single_factor(spark):
    bars = [bar for ticker in "AB" for bar in closes(ticker, [1.0, 2.0, 1.5, 4.0, 4.0])]
    result = factors.principal_factors(table(spark, "price_bars", bars), min_returns=2)
    assert_same_rows(result.select("factor", "explained"), [(1, 1.0)] * 4)


def test_repeat_trade_index_matches_weighted_least_squares(spark, data_dir):
    returns = reference_daily_returns(data_dir)
    index = (
        market.repeat_trade_index(spark, data_dir)
        .toPandas()
        .set_index("trade_date")
        .sort_index()
    )
    start_idx, end_idx = (
        index.index.get_indexer(returns[column])
        for column in ("prev_date", "trade_date")
    )
    assert ((start_idx < 0) == (end_idx < 0)).all() and index.index[0] == returns[
        "prev_date"
    ].min()

    normal_matrix = np.zeros((len(index), len(index)))
    rhs = np.zeros(len(index))
    for start, end, row in zip(
        start_idx[start_idx >= 0],
        end_idx[start_idx >= 0],
        returns[start_idx >= 0].itertuples(),
    ):
        weight = 1 / (row.trade_date - row.prev_date).days
        normal_matrix[np.ix_([start, end], [start, end])] += [
            [weight, -weight],
            [-weight, weight],
        ]
        rhs[[start, end]] += [-weight * row.log_return, weight * row.log_return]
    levels = 100 * np.exp([0, *np.linalg.solve(normal_matrix[1:, 1:], rhs[1:])])
    np.testing.assert_allclose(index["level"], levels, rtol=1e-10)
    assert (
        index["returns_ending"].tolist() == np.bincount(end_idx[end_idx >= 0]).tolist()
    )


def test_repeat_trade_index_links_backwards_and_skips_disconnected_dates(spark):
    bars = closes("A", [1.0]) + closes("A", [4.0], 3) + closes("B", [10.0, 20.0], 2)
    bars += closes("APART", [1.0], 1) + closes("APART", [9.0], 5)
    result = repeat_trades.repeat_trade_index(table(spark, "price_bars", bars))
    assert_same_rows(
        result, [(day(0), 100.0, 0), (day(2), 200.0, 0), (day(3), 400.0, 2)]
    )


def test_repeat_trade_index_retains_precision_with_outlier_date(spark):
    prices = [1.1**n for n in range(50)]
    bars = [bar for n in range(300) for bar in closes(f"T{n}", prices)] + closes(
        "T0", [0.5], first_day=-700_000
    )
    index = (
        repeat_trades.repeat_trade_index(table(spark, "price_bars", bars))
        .toArrow()
        .sort_by("trade_date")
    )
    np.testing.assert_allclose(
        index["level"], [100, *(200 * price for price in prices)], rtol=1e-11
    )


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        (peers.correlated_peers, market_sql.CORRELATED_PEERS),
        (peers.correlation_groups, market_sql.CORRELATION_GROUPS),
    ],
    ids=["peers", "groups"],
)
def test_splitting_industries_into_blocks_preserves_results(
    spark, data_dir, analysis, sql
):
    result = analysis(
        load_panel(spark, data_dir),
        load_table(spark, data_dir, "listings"),
        block_tickers=3,
    )
    assert_matches_sql(result, sql, data_dir)


def assert_good_neighbours(result, data_dir):
    matrix = load_normalized_columns(data_dir)
    exact_similarities = matrix.T @ matrix
    neighbours = result.toPandas().sort_values(["ticker", "rank"])
    assert set(neighbours["ticker"]) == set(exact_similarities.index)
    hits = 0
    for ticker, rows in neighbours.groupby("ticker"):
        peer_similarities = exact_similarities[ticker].drop(ticker)
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and rows["peer"].is_unique
        assert rows["similarity"].is_monotonic_decreasing
        np.testing.assert_allclose(
            rows["similarity"], peer_similarities[rows["peer"]], rtol=0, atol=1e-7
        )
        hits += (
            peer_similarities[rows["peer"]]
            >= peer_similarities.nlargest(5).iloc[-1] - 1e-12
        ).sum()
    assert hits / len(neighbours) >= 0.85


def test_approx_nearest_peers_meet_recall_threshold(spark, data_dir):
    assert_good_neighbours(estimates.approx_nearest_peers(spark, data_dir), data_dir)


def test_fraction_of_pairs_compared_decreases_with_ticker_count(spark):
    compared_fractions = []
    for num_tickers in 1000, 10_000:
        rng = np.random.default_rng(num_tickers)
        industry_factors = rng.normal(size=(num_tickers // 25, 250))[
            rng.integers(num_tickers // 25, size=num_tickers)
        ]
        series = (
            rng.normal(size=(num_tickers, 250))
            + 0.7 * industry_factors
            + 0.3 * rng.normal(size=250)
        )
        vectors = series / np.linalg.norm(series, axis=1, keepdims=True)
        ticker_vectors = pa.table(
            {"ticker": map(str, range(num_tickers)), "vector": list(vectors)}
        )
        search = nearest.search_peers(spark.createDataFrame(ticker_vectors), count=5)
        neighbours = search.peers.filter("int(ticker) < 500").toPandas()
        top5_threshold = np.sort(vectors[:500] @ vectors.T)[:, -6]
        assert (
            neighbours["similarity"]
            >= top5_threshold[neighbours["ticker"].astype(int)] - 1e-6
        ).sum() >= 0.85 * 5 * 500
        compared_fractions.append(search.comparisons / num_tickers**2)
    assert compared_fractions[1] < compared_fractions[0] / 2.5


def test_peer_search_reports_recall_and_shards_skewed_cell(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_SHARD_BYTES", 2**15, raising=False)
    series = np.random.default_rng(1).normal(size=(900, 60))
    series[:400] = series[0]
    vectors = series / np.linalg.norm(series, axis=1, keepdims=True)
    ticker_vectors = pa.table(
        {"ticker": map(str, range(len(vectors))), "vector": list(vectors)}
    )
    search = nearest.search_peers(spark.createDataFrame(ticker_vectors), count=5)
    neighbours = search.peers.toPandas()
    top5_threshold = np.sort(vectors @ vectors.T)[:, -6]
    assert (
        len(neighbours.drop_duplicates(["ticker", "peer"]))
        == len(neighbours)
        == 5 * len(vectors)
    )
    assert (
        (
            neighbours["similarity"]
            >= top5_threshold[neighbours["ticker"].astype(int)] - 1e-6
        ).mean()
        >= search.recall
        >= 0.9
    )


def test_peer_search_maintains_recall_on_unclustered_data(spark):
    series = np.random.default_rng(0).normal(size=(1200, 250))
    vectors = series / np.linalg.norm(series, axis=1, keepdims=True)
    ticker_vectors = pa.table(
        {"ticker": map(str, range(len(vectors))), "vector": list(vectors)}
    )
    neighbours = nearest.search_peers(
        spark.createDataFrame(ticker_vectors), count=5
    ).peers.toPandas()
    top5_threshold = np.sort(vectors @ vectors.T)[:, -6]
    assert (
        neighbours["similarity"]
        >= top5_threshold[neighbours["ticker"].astype(int)] - 1e-6
    ).mean() >= 0.8


@pytest.mark.parametrize("tickers", ["A", "AB", "ABC", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
def test_nearest_peers_handles_identical_or_few_tickers(spark, tickers):
    bars = [bar for ticker in tickers for bar in closes(ticker, [1.0, 2.0, 1.5, 4.0])]
    result = nearest.nearest_peers(table(spark, "price_bars", bars), min_returns=2)
    expected = [
        (ticker, rank, 1.0)
        for ticker in tickers
        for rank in range(1, min(len(tickers), 6))
    ]
    assert_same_rows(result.drop("peer"), expected, tolerance=1e-6)
