"""Tests for returns on the long-format panel, and for the slicing that spreads a skewed ticker across tasks."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from pricepanel.analytics.cross_section import momentum_quintiles
from pricepanel.operators import returns, series
from pricepanel.operators.feed import (
    bars_known_at,
    compute_lateness_histogram,
    build_revision_history,
)
from pricepanel.operators.ordered_groups import OrderedGroups, count_before
from pricepanel.plans import market_sql, returns_sql
from pricepanel.sources.tables import load_panel, load_table
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_same_rows,
    closes,
    day,
    make_feed_rows,
    collect_rows,
    to_epoch_ms,
    table,
    write_tables,
)

# (close, simple return with forward fill, simple return without forward fill, log return)
RETURN_CASES = [
    (None, None, None, None),
    (10.0, None, None, None),
    (11.0, 0.1, 0.1, math.log(1.1)),
    (None, 0.0, None, None),
    (math.nan, 0.0, None, None),
    (22.0, 1.0, None, None),
    (0.0, -1.0, -1.0, None),
    (0.0, None, None, None),
    (5.0, math.inf, math.inf, None),
    (-5.0, -2.0, -2.0, None),
    (-10.0, 1.0, 1.0, math.log(2)),
    (0.0, -1.0, -1.0, None),
    (-1.0, -math.inf, -math.inf, None),
]


@pytest.mark.parametrize("fill_nulls", [True, False])
def test_returns_handle_missing_zero_and_negative_closes(spark, fill_nulls):
    panel = table(
        spark, "price_bars", closes("A", [close for close, *_ in RETURN_CASES])
    )
    result = returns.daily_returns(panel, fill_nulls).select(
        "trade_date", "close_pct_return", "close_log_return"
    )
    expected = [
        (day(n), filled if fill_nulls else raw, log)
        for n, (_, filled, raw, log) in enumerate(RETURN_CASES)
    ]
    assert_same_rows(result, expected)


def test_log_returns_are_additive_and_null_tickers_are_dropped(spark):
    bars = (
        closes("A", [4.0, 9.0, 1.0, 8.0])
        + closes("a", [1.0, 3.0])
        + closes(None, [1.0])
    )
    totals = (
        returns.daily_returns(table(spark, "price_bars", bars))
        .groupBy("ticker")
        .sum("close_log_return")
    )
    assert_same_rows(totals, [("A", math.log(2)), ("a", math.log(3))])


def test_series_tails_contain_last_bar_and_last_non_null_close(spark):
    panel = table(
        spark,
        "price_bars",
        closes("A", [None, 1.0, 2.0, None, math.nan]) + closes("B", [5.0]),
    )
    assert_same_rows(
        returns.get_series_tails(panel),
        [("A", day(2), 2.0), ("A", day(4), None), ("B", day(0), 5.0)],
    )


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    """Write a skewed dataset with two hot tickers, a long run of null closes and many exact duplicates."""
    choose = random.Random(0).choice
    # NaN and null closes sort equally, so the NaN row gets a distinct `high` as a tiebreaker.
    prices = [{"close": close} for close in (None, 0.0, -1.0, 1.0, 2.0, 3.5)] + [
        {"close": math.nan, "high": 1.0}
    ]
    bars = [
        {
            "ticker": ticker,
            "trade_date": day(choose(range(6))),
            "open": choose([None, 1.0, 2.0]),
            **choose(prices),
        }
        for ticker in ["HOT"] * 500 + ["WARM"] * 900 + list("abcdefgh") * 5
    ]
    bars += closes("HOT", [None], 3) * 800 + closes("HOT", [2.0], 4) * 800
    records = [
        {
            "record_id": n,
            "fetched_at": NOON.replace(minute=choose(range(9))),
            "ticker": "HOT" if n % 9 else "cold",
        }
        | {
            "trade_ms": to_epoch_ms(day(0)),
            "close": 1.0 if 200 < n < 700 else choose([1.0, 2.0]),
        }
        for n in range(900)
    ]
    return write_tables(
        tmp_path_factory.mktemp("flooded"),
        price_bars=bars,
        bar_feed=records + [records[5]] * 900,
    )


def test_slicing_does_not_change_returns(spark, flooded_dir):
    result = returns.daily_returns(
        load_panel(spark, flooded_dir).repartition(9), max_unsliced_rows=10
    )
    assert_matches_sql(result, returns_sql.DAILY_RETURNS, flooded_dir)


def test_slicing_does_not_change_feed_results(spark, flooded_dir):
    feed = load_table(spark, flooded_dir, "bar_feed").repartition(9)
    assert_matches_sql(
        build_revision_history(feed, max_unsliced_rows=10),
        returns_sql.BAR_REVISION_HISTORY,
        flooded_dir,
    )
    assert_matches_sql(
        compute_lateness_histogram(feed), returns_sql.FEED_LATENESS, flooded_dir
    )


def test_slicing_does_not_change_quintiles(spark, sample_dir, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "60"})
    result = momentum_quintiles(load_panel(spark, sample_dir), max_unsliced_rows=10)
    assert_matches_sql(result, market_sql.MOMENTUM_QUINTILES, sample_dir)


def test_group_of_exact_duplicates_is_spread_across_partitions(spark):
    df = (
        spark.range(0, 40_000, numPartitions=16)
        .select(lit("HOT"), col("id") * 0)
        .toDF("key", "value")
    )
    numbered = OrderedGroups.of(
        df, ["key"], [col("value")], max_unsliced_rows=1000
    ).with_columns(n=count_before())
    partition_counts = (
        numbered.rows().groupBy(spark_partition_id()).agg(F.count("n")).collect()
    )
    assert max(count for _, count in partition_counts) <= 15_000
    assert sorted(row.n for row in numbered.rows().collect()) == list(range(40_000))


def test_bars_known_at_returns_point_in_time_snapshot(spark):
    feed = table(
        spark,
        "bar_feed",
        make_feed_rows(
            (1, 10, 0, 5.0), (2, 20, 0, 5.0), (3, 30, 0, 6.0), (4, 30, 0, 7.0)
        ),
    )
    snapshots = [
        collect_rows(bars_known_at(feed, lit(NOON.replace(minute=m))).select("close"))
        for m in (9, 10, 29, 30)
    ]
    assert snapshots == [[], [(5.0,)], [(5.0,)], [(7.0,)]]


@pytest.mark.parametrize("apply", [series.per_ticker_pandas, series.per_ticker_batches])
def test_per_ticker_udfs_receive_complete_sorted_series(spark, session_settings, apply):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    lengths = {"A": 20, "B": 1, "C": 7, "D": 3, "E": 9, "F": 2}
    bars = [
        bar
        for ticker, length in lengths.items()
        for bar in closes(ticker, np.arange(1.0, length + 1).tolist())
    ]

    def running_total(pdf: pd.DataFrame) -> dict[str, pd.Series]:
        return {"total": pdf.groupby("ticker")["close"].cumsum()}

    result = apply(
        series.day_closes(table(spark, "price_bars", reversed(bars))),
        running_total,
        "total double",
    )
    assert_same_rows(
        result, [(*bar.values(), bar["close"] * (bar["close"] + 1) / 2) for bar in bars]
    )
