"""Tests for ML models: holdout accuracy, absence of look-ahead bias, and scoring parity after save and load."""

import math
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, when, xxhash64

from pricepanel.models import anomalies, garch, next_move, regimes, segments, volatility
from pricepanel.models.linear import LinearModel
from pricepanel.plans import estimates
from pricepanel.plans.settings import HELD_OUT_START
from pricepanel.sources.tables import load_panel
from tests.support import (
    assert_same_rows,
    closes,
    day,
    reference_daily_returns,
    collect_rows,
    table,
)


def perturb_prices_from(panel, start_date: date):
    """Return the panel with deterministic noise applied to prices on or after `start_date`."""
    noise = pmod(xxhash64("ticker", "trade_date"), 9) / 50
    factor = when(F.col("trade_date") >= start_date, 1 + noise).otherwise(1)
    return panel.withColumns(
        {name: F.col(name) * factor for name in ("close", "high", "turnover")}
    )


def make_bars_from_returns(ticker: str, log_returns: np.ndarray) -> list[dict]:
    return closes(ticker, (100 * np.exp(np.cumsum([0, *log_returns]))).tolist())


def test_next_move_beats_random_baseline_and_reports_auc(spark, sample_dir, tmp_path):
    panel = load_panel(spark, sample_dir)
    scored = next_move.train_and_score(panel, HELD_OUT_START, str(tmp_path))
    returns = reference_daily_returns(sample_dir).query(
        "trade_date >= @HELD_OUT_START and close != prev_close"
    )
    assert_same_rows(
        scored.drop("prob_up"),
        zip(returns["ticker"], returns["trade_date"], returns["log_return"] > 0),
    )

    moves = scored.toPandas()
    up_probs, down_probs = (
        moves.loc[moves["went_up"] == label, "prob_up"].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(up_probs[:, None] - down_probs).mean() + 1) / 2
    report = next_move.HoldoutReport.load(spark, f"{tmp_path}/report.json")
    assert auc > 0.52 and (report.moves, report.area_under_roc) == (
        len(moves),
        pytest.approx(auc, abs=1e-4),
    )

    holdout = next_move.build_move_features(panel).filter(
        F.col("trade_date") >= HELD_OUT_START
    )
    assert_same_rows(
        next_move.score_moves(
            holdout, LinearModel.load(spark, f"{tmp_path}/model.json")
        ),
        scored,
    )


def test_next_move_has_no_lookahead_bias(spark, awkward_dir, tmp_path):
    panel = load_panel(spark, awkward_dir)
    cutoff = date(2019, 3, 5)
    baseline, perturbed = (
        next_move.train_and_score(bars, HELD_OUT_START, str(tmp_path))
        .filter(F.col("trade_date") <= cutoff)
        .toPandas()
        for bars in (panel, perturb_prices_from(panel, cutoff).repartition(3))
    )
    joined = baseline.merge(perturbed, on=["ticker", "trade_date"])
    assert joined["trade_date"].max() == cutoff and joined["prob_up_x"].equals(
        joined["prob_up_y"]
    )


def test_next_move_predicts_even_odds_without_training_data(spark, tmp_path):
    scored = next_move.train_and_score(
        table(spark, "price_bars", closes("A", [1.0, 2.0])), day(0), str(tmp_path)
    )
    assert collect_rows(scored) == [("A", day(1), True, 0.5)]


def test_volatility_forecast_beats_naive_baseline(spark, sample_dir, tmp_path):
    panel = load_panel(spark, sample_dir)
    forecasts = volatility.train_and_forecast(panel, HELD_OUT_START, str(tmp_path))
    returns = reference_daily_returns(sample_dir)
    by_month = returns.groupby(
        ["ticker", pd.PeriodIndex(returns["trade_date"], freq="M")]
    )["log_return"]
    realized = {
        key: math.sqrt((group**2).mean())
        for key, group in by_month
        if len(group) >= 10 and group.any()
    }
    expected = [
        (ticker, month.start_time.date(), value, realized[ticker, month - 1])
        for (ticker, month), value in realized.items()
        if month.year >= 2019 and (ticker, month - 1) in realized
    ]
    assert_same_rows(forecasts.drop("forecast"), expected)

    forecasts_pdf = forecasts.toPandas()
    errors = [
        (np.log(forecasts_pdf[col] / forecasts_pdf["realized"]) ** 2).mean()
        for col in ("forecast", "previous")
    ]
    report = volatility.HeldOutReport.load(spark, f"{tmp_path}/report.json")
    assert errors[0] < 0.8 * errors[1] and [
        report.model_error,
        report.repeat_error,
    ] == pytest.approx(errors)

    cutoff = date(2019, 6, 1)
    model = LinearModel.load(spark, f"{tmp_path}/model.json")
    ex_ante = volatility.forecast(
        volatility.build_monthly_features(panel.filter(F.col("trade_date") < cutoff)),
        model,
    )
    june = forecasts.filter(F.col("month") == cutoff)
    assert_same_rows(
        ex_ante.join(june, ["ticker", "month"], "left_semi").drop("realized"),
        june.drop("realized"),
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, data_dir, tmp_path
):
    assigned = segments.fit_and_assign(load_panel(spark, data_dir), str(tmp_path))
    expected = [
        (
            ticker,
            rows.log_return.abs().mean(),
            len(rows) / (rows.trade_date.max() - rows.prev_date.min()).days,
            zero_rate,
        )
        for ticker, rows in reference_daily_returns(data_dir).groupby("ticker")
        if len(rows) >= 50
        for zero_rate in [(rows.log_return == 0).mean()]
    ]
    assert_same_rows(
        assigned.drop("segment"),
        [(ticker, *map(float, features)) for ticker, *features in expected],
    )

    tickers = assigned.toPandas()
    features = tickers[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    distances = (
        (
            scaled.to_numpy()[:, None]
            - scaled.groupby(tickers["segment"]).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assigned_distances = distances[np.arange(len(tickers)), tickers["segment"]]
    assert set(tickers["segment"]) == {0, 1, 2, 3}
    assert (
        assigned_distances == distances.min(axis=1)
    ).mean() >= 0.97 and assigned_distances.sum() <= 0.5 * scaled.size
    assert_same_rows(
        segments.SegmentationModel.load(spark, f"{tmp_path}/model.json").assign(
            assigned.drop("segment")
        ),
        assigned,
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, kinds
):
    bars = [
        bar for n in range(6) for bar in closes(f"T{n}", [1.0, 2.0 + n % kinds] * 30)
    ]
    assigned = segments.fit_and_assign(table(spark, "price_bars", bars), str(tmp_path))
    assert_same_rows(
        assigned.select("ticker", "segment"), [(f"T{n}", n % kinds) for n in range(6)]
    )


def garch_likelihood(
    returns: list[float], alpha: float, beta: float
) -> tuple[float, float]:
    variance = long_run_variance = sum(value**2 for value in returns) / len(returns)
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (math.log(variance) + value**2 / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, variance


def test_garch_fits_are_consistent_and_no_worse_than_grid_search(spark, data_dir):
    series = (
        reference_daily_returns(data_dir).groupby("ticker")["log_return"].apply(list)
    )
    fits = estimates.garch_fits(spark, data_dir).collect()
    assert {fit.ticker: fit.n for fit in fits} == {
        t: len(r) for t, r in series.items() if len(r) >= 250 and any(r)
    }
    grid = [
        params
        for params in product((0, 0.05, 0.1, 0.2), (0, 0.5, 0.7, 0.85, 0.9))
        if sum(params) <= 0.999
    ]
    for fit in fits:
        returns = series[fit.ticker]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.long_variance == pytest.approx(np.mean(np.square(returns)))
        assert (fit.log_likelihood, fit.next_variance) == pytest.approx(
            garch_likelihood(returns, fit.alpha, fit.beta)
        )
        assert (
            fit.log_likelihood
            >= max(garch_likelihood(returns, *params)[0] for params in grid) - 1e-8
        )


def test_garch_recovers_parameters_of_simulated_series(spark):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(0).normal(size=8000):
        returns.append(shock * math.sqrt(variance))
        variance = 0.08e-4 + 0.14 * returns[-1] ** 2 + 0.78 * variance
    fit = garch.garch_fits(
        table(spark, "price_bars", make_bars_from_returns("A", np.array(returns)))
    ).first()
    assert (fit.alpha, fit.beta) == pytest.approx((0.14, 0.78), abs=0.03)


def test_regimes_detect_simulated_turbulence_and_ignore_outlier_bar(spark):
    rng = np.random.default_rng(0)
    is_turbulent = np.repeat([False, True, False, True, False], [80, 30, 90, 25, 75])
    market = rng.normal(size=300) * np.where(is_turbulent, 0.025, 0.005)
    bars = [
        bar
        for n in range(20)
        for bar in make_bars_from_returns(f"T{n}", market + rng.normal(0, 0.01, 300))
    ]
    bars += closes("T0", [1e6], 301)
    labels = (
        regimes.detect_market_regimes(table(spark, "price_bars", bars))
        .toPandas()
        .sort_values("trade_date")
    )
    assert ((labels["regime"][:300] == "turbulent") == is_turbulent).mean() > 0.95
    assert (
        labels["regime"].iloc[-1] == "calm"
        and labels["turbulent_probability"].between(0, 1).all()
    )


@pytest.mark.parametrize(
    "prices", [[1.0, 2.0], [3.0] * 5, [1.0, 1.0, 1.0, 1.0, 1.0, 1.05]]
)
def test_regimes_handle_short_history(spark, prices):
    labels = regimes.detect_market_regimes(
        table(spark, "price_bars", closes("A", prices))
    ).collect()
    assert len(labels) == len(prices) - 1 and all(
        0 <= row.turbulent_probability <= 1 for row in labels
    )


def test_injected_anomalies_are_flagged_for_review(spark, tmp_path):
    rng = np.random.default_rng(0)
    bars = [
        bar
        for n in range(10)
        for bar in make_bars_from_returns(f"T{n}", rng.normal(0, 0.01, 199))
    ]
    for bar in bars:
        close, shares, (up, down, open_offset) = (
            bar["close"],
            int(rng.lognormal(8, 0.5)),
            rng.uniform(0, 0.02, 3),
        )
        bar |= {
            "open": close * (0.99 + open_offset),
            "high": close * (1 + up),
            "low": close * (1 - down),
        }
        bar |= {"turnover": close * shares, "share_volume": shares}
        bar["trade_volume"] = int(shares / rng.uniform(50, 150))
    price_spike, wide_range, bad_turnover, inverted_range = (
        bars[50],
        bars[450],
        bars[850],
        bars[1250],
    )
    price_spike |= {
        name: price_spike[name] * 10
        for name in ("open", "high", "low", "close", "turnover")
    }
    wide_range |= {"high": wide_range["close"] * 1.25, "low": wide_range["close"] * 0.8}
    inverted_range |= {"high": inverted_range["low"], "low": inverted_range["high"]}
    bad_turnover["turnover"] *= 3

    scores = anomalies.fit_and_score(table(spark, "price_bars", bars), str(tmp_path))
    signals = {
        "T0": "price_jump",
        "T2": "day_range",
        "T4": "price_paid",
        "T6": "impossible_values",
    }
    expected = [(ticker, day(50), signal) for ticker, signal in signals.items()]
    assert_same_rows(
        scores.filter("needs_review").select("ticker", "trade_date", "main_signal"),
        expected,
    )


def test_all_bars_have_finite_anomaly_scores_and_review_rate_is_low(spark, data_dir):
    panel = load_panel(spark, data_dir)
    scores = estimates.bar_anomaly_scores(spark, data_dir)
    assert_same_rows(scores.select(*panel.columns), panel)
    scores_pdf = scores.toPandas()
    assert (
        np.isfinite(scores_pdf["anomaly_score"]).all()
        and 0 < scores_pdf["needs_review"].mean() < 0.02
    )


@pytest.mark.parametrize("training_months", [0, 1, 10])
def test_volatility_model_handles_small_training_sets(spark, tmp_path, training_months):
    prices = np.exp(
        np.cumsum(np.random.default_rng(0).normal(0, np.linspace(0.01, 0.05, 420)))
    )
    panel = table(spark, "price_bars", closes("A", prices))
    forecasts = volatility.train_and_forecast(
        panel, date(2020, 2 + training_months, 1), str(tmp_path)
    ).toPandas()
    assert (
        volatility.HeldOutReport.load(spark, f"{tmp_path}/report.json").training_months
        == training_months
    )
    assert np.allclose(forecasts["forecast"], forecasts["previous"]) == (
        training_months == 0
    )
    weights = LinearModel.load(spark, f"{tmp_path}/model.json").weights
    assert (weights.get("usual_core", 0) != 0) == (training_months > 1)


def test_regimes_output_unclipped_market_return(spark):
    (row,) = regimes.detect_market_regimes(
        table(spark, "price_bars", closes("A", [1.0, math.e]))
    ).collect()
    assert (row.market_return, row.clipped_return) == (
        pytest.approx(1),
        regimes.MAX_RETURN,
    )
