"""Tests for data quality checks, repairs and sort order, using hand-computed expected results."""

import json
import math

import pyarrow.parquet as pq
import pytest

from pricepanel.analytics.corporate import check_splits
from pricepanel.jobs.curation import publish_curated_panel
from pricepanel.operators.calendar import find_closed_day_bars
from pricepanel.operators.feed import compute_lateness_histogram
from pricepanel.operators.quality import find_decimal_shift_errors
from pricepanel.operators.records import read_latest_download_bars
from pricepanel.operators.strays import identify_stray_downloads
from pricepanel.plans import panel_steps, selection_steps
from tests.support import (
    NOON,
    assert_same_rows,
    closes,
    day,
    make_download,
    make_feed_rows,
    collect_rows,
    to_epoch_ms,
    table,
    write_tables,
)


def make_split_actions(spark, *splits):
    rows = (
        {"ticker": ticker, "ex_date": day(offset), "kind": "split", "amount": amount}
        for ticker, offset, amount in splits
    )
    return table(spark, "corporate_actions", rows)


def calendar(spark, pattern):
    """Build a trading calendar starting at day 0, where ``o`` is a trading day and ``-`` is a closed day."""
    return table(
        spark,
        "trading_days",
        (
            {"trade_date": day(n), "is_open": flag == "o"}
            for n, flag in enumerate(pattern)
        ),
    )


def bars_to_download(path, bars, modified_at=NOON):
    return make_download(
        path,
        json.dumps(
            [{"d": to_epoch_ms(bar["trade_date"]), "v": bar["close"]} for bar in bars]
        ),
        modified_at,
    )


def test_split_is_confirmed_only_near_announced_ratio(spark):
    cases = {
        "near": (2.0, 2.2),
        "too_big": (2.0, 10.0),
        "too_small": (10.0, 4.0),
        "flat": (1.1, 1.0),
        "up": (0.5, 0.5),
    }
    bars = [
        bar
        for name, (_, observed) in cases.items()
        for bar in closes(name, [observed, observed, 1.0, 1.0])
    ]
    bars += closes("silent", [3.0, 3.0, 1.0, 1.0]) + closes(
        "blip", [3.0, 3.0, 1.0, 3.0]
    )
    actions = make_split_actions(
        spark, *((name, 2, announced) for name, (announced, _) in cases.items())
    )
    verdicts = dict(
        check_splits(table(spark, "price_bars", bars), actions)
        .select("ticker", "verdict")
        .collect()
    )
    contradicted = dict.fromkeys(["too_big", "too_small", "flat"], "contradicted")
    assert (
        verdicts
        == {"near": "confirmed", "up": "confirmed", "silent": "unannounced"}
        | contradicted
    )


def test_repairs_only_closes_off_by_a_power_of_ten(spark):
    bars = [
        bar | {"low": 12.0, "high": 13.0}
        for bar in closes("A", [1250.0, 0.125, 12.5, 140.0, -125.0, 0.0, None])
    ]
    repairs = find_decimal_shift_errors(
        table(spark, "price_bars", bars + closes("B", [1250.0]))
    )
    assert_same_rows(
        repairs.select("close", "repaired_close"), [(1250.0, 12.5), (0.125, 12.5)]
    )


def test_closed_day_bars_report_previous_session(spark):
    bars = table(
        spark,
        "price_bars",
        closes("A", [1.0] * 3) + closes("B", [1.0], 3) * 2 + closes("B", [1.0], 9),
    )
    expected = [
        ("A", day(0), 1, None, False),
        ("A", day(2), 1, day(1), False),
        ("B", day(3), 2, day(1), True),
    ]
    assert_same_rows(find_closed_day_bars(bars, calendar(spark, "-o--o")), expected)


def test_overlapping_dates_use_latest_download(spark):
    older = bars_to_download(
        "a/A.json", closes("A", [1.0, 2.0, 3.0]), NOON.replace(hour=1)
    )
    newer = bars_to_download(
        "b/A.json", closes("A", [20.0], 1) * 2 + closes("A", [40.0], 3)
    )
    bars = read_latest_download_bars(
        table(
            spark,
            "raw_files",
            [older, newer, bars_to_download("c/A.json", closes("A", [9.0], 3))],
        )
    )
    assert_same_rows(bars.select("close"), zip([1.0, 20.0, 20.0, 3.0, 40.0]))


def test_lateness_is_measured_in_days_behind_high_watermark(spark):
    minutes = {1: 3000, 2: 2999, 3: 3000 - 1440, 4: 3000 - 1441, 5: 9000, 6: 9000}
    feed = table(
        spark,
        "bar_feed",
        make_feed_rows(*((seq, minute, 0, 1.0) for seq, minute in minutes.items())) * 2,
    )
    assert_same_rows(compute_lateness_histogram(feed), [(0, 3), (1, 2), (2, 1)])


def test_sort_queries_return_ordered_rows(spark, tmp_path):
    sorted_bars = [
        ("A", day(0), None),
        ("A", day(0), 2.0),
        ("A", day(1), 1.0),
        ("B", day(0), 0.5),
        ("a", day(-1), 3.0),
    ]
    files = [("Z", "a", 7), ("B", "b", 90), ("A", "c", 7), ("C", "d", None)]
    tables_dir = write_tables(
        tmp_path,
        price_bars=[
            dict(zip(["ticker", "trade_date", "close"], bar))
            for bar in sorted_bars[::-1]
        ],
        manifest_rows=[
            dict(zip(["ticker", "relative_path", "rows"], row), status="has_data")
            for row in files[::-1]
        ],
    )
    for query in panel_steps.sort_panel, panel_steps.sort_within_ticker:
        assert (
            collect_rows(
                query(spark, tables_dir).select("ticker", "trade_date", "close")
            )
            == sorted_bars
        )
    assert [
        row.ticker for row in selection_steps.sort_manifest(spark, tables_dir).collect()
    ] == list("ZBAC")
    assert [
        row.ticker
        for row in selection_steps.rank_by_coverage(spark, tables_dir).collect()
    ] == list("BAZC")


def test_stray_download_matches_all_tickers_sharing_half_its_closes(spark):
    owner_closes = [1.0] * 25 + [float(n) for n in range(2, 17)]
    panel = (
        closes("OWNER", owner_closes) * 2
        + closes("TWIN", owner_closes)
        + closes("HALF", owner_closes[20:], 20)
        + closes("LESS", owner_closes[21:], 21)
    )
    panel += [bar for n in range(5) for bar in closes(f"PENNY{n}", [1.0] * (18 + n))]
    closes_by_path = {
        "who.json": owner_closes,
        "OWNER.json": owner_closes,
        "short.json": owner_closes[:9],
        "none.json": [-1.0],
    }
    files = table(
        spark,
        "raw_files",
        (
            bars_to_download(path, closes("", prices))
            for path, prices in closes_by_path.items()
        ),
    )
    result = identify_stray_downloads(
        files,
        table(spark, "listings", [{"ticker": "OWNER"}]),
        table(spark, "price_bars", panel),
    )
    assert_same_rows(
        result,
        [
            ("who.json", "who", 40, 6, "OWNER", 40),
            ("short.json", "short", 9, 0, None, None),
        ],
    )


def test_every_merged_row_is_published_or_quarantined(spark, tmp_path):
    bars = (
        closes("A", [9.0, 8.0, 7.0])
        + closes("A", [8.0], 1)
        + closes("A", [6.0], 1)
        + closes("A", [math.nan], 3)
    )
    bars += [
        closes("A", [800.0], 4)[0] | {"low": 7.0, "high": 9.0},
        *closes("A", [99.0, 4.0], 5),
    ]
    inputs = table(spark, "price_bars", bars), table(
        spark, "bar_feed", make_feed_rows((1, 0, 5, 4.0))
    )
    paths = f"{tmp_path}/panel", f"{tmp_path}/quarantine"
    result = publish_curated_panel(
        *inputs,
        calendar(spark, "-o-o-oo"),
        make_split_actions(spark, ("A", 5, 2.0), ("A", 6, 3.0)),
        *paths,
    )

    published = pq.read_table(
        paths[0],
        columns=["trade_date", "close", "split_status", "adjusted_close", "log_return"],
    )
    assert collect_rows(published) == [
        (day(1), 8.0, None, 4.0, None),
        (day(3), 8.0, None, 4.0, pytest.approx(0)),
        (day(5), 4.0, "confirmed", 4.0, pytest.approx(0)),
        (day(6), 4.0, "contradicted", 4.0, pytest.approx(0)),
    ]
    expected_quarantined = [
        (9.0, "no_session"),
        (7.0, "session_taken"),
        (8.0, "same_day"),
        (6.0, "same_day"),
        (None, "no_close"),
    ]
    assert_same_rows(
        spark.read.parquet(paths[1]).select("close", "reason"), expected_quarantined
    )
    assert result.counts == {"published": 4, "quarantined": 5}
