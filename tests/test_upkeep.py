"""Tests that table maintenance jobs are incremental, idempotent and recover from interruptions."""

import json
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from pricepanel import cli
from pricepanel.jobs import side_tables, upkeep
from pricepanel.operators.price_files import parse_price_files
from pricepanel.plans import ingest_sql, returns_sql
from pricepanel.sources.tables import load_manifest, load_panel, load_table
from pricepanel.sources.ticker_store import write_prices_by_ticker
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    closes,
    make_feed_rows,
    series_folder,
    table,
    write_files,
    write_tables,
)


def get_file_mtimes(folder: Path, pattern: str = "**/part-*") -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.glob(pattern)}


def undo_last_commit(table_dir: Path) -> None:
    """Delete the latest version's _SUCCESS marker to simulate a job killed just before committing."""
    max(table_dir.glob("*/_SUCCESS")).unlink()


def test_refresh_store_is_idempotent_and_does_not_rewrite_other_tickers(
    spark, awkward_dir, tmp_path
):
    write_prices_by_ticker(
        parse_price_files(load_table(spark, awkward_dir, "bar_files")), str(tmp_path)
    )
    mtimes_before = get_file_mtimes(series_folder(tmp_path, "T00.N0000"))
    for _ in range(2):
        store = upkeep.refresh_store(
            load_table(spark, awkward_dir, "raw_files"), str(tmp_path)
        )
        assert_matches_sql(store, ingest_sql.REFRESH_TICKER_STORE, awkward_dir)
    assert (
        mtimes_before
        and get_file_mtimes(series_folder(tmp_path, "T00.N0000")) == mtimes_before
    )


def test_repeated_manifest_update_reports_no_changes(spark, awkward_dir, tmp_path):
    files = load_table(spark, awkward_dir, "raw_files")
    history = upkeep.ManifestHistory(spark, str(tmp_path))
    first_report = history.update(files, stored=load_manifest(spark, awkward_dir))
    assert {row.change for row in first_report.collect()} == {
        "new",
        "changed",
        "same",
        "gone",
    }
    assert_same_rows(
        history.update(files),
        first_report.filter("change != 'gone'").withColumn("change", lit("same")),
    )


def test_manifest_update_skips_unchanged_files_and_keeps_previous_version_on_failure(
    spark, tmp_path
):
    history = upkeep.ManifestHistory(spark, str(tmp_path))
    download_dir = tmp_path / "downloads"
    history.update_from_folder(
        write_files(download_dir, {"A.json": "[1,2]", "B.json": "[1]"})
    )
    report = history.update_from_folder(
        write_files(download_dir, {"A.json": "[123]", "B.json": "[1,2,3]"})
    )
    assert_same_rows(
        report.select("ticker", "change", "rows"),
        [("A", "same", 2), ("B", "changed", 3)],
    )
    undo_last_commit(tmp_path)
    assert_same_rows(history.current().select("ticker", "rows"), [("A", 2), ("B", 1)])


def test_merge_feed_is_atomic_idempotent_and_order_independent(spark, tmp_path):
    panel = upkeep.StoredPanel(spark, str(tmp_path))
    panel.create(
        table(spark, "price_bars", closes("A", [1.0, 2.0]) * 2 + closes("A", [3.0], 40))
    )
    newer_feed = table(
        spark, "bar_feed", make_feed_rows((2, 9, 1, 20.0), (3, 9, 70, 70.0))
    )
    older_feed = table(
        spark, "bar_feed", make_feed_rows((9, 0, 1, 19.0), (8, 0, 2, 5.0))
    )
    unchanged = [(1.0, "kept"), (1.0, "kept"), (3.0, "kept")]

    assert_same_rows(
        panel.merge_feed(newer_feed).select("close", "change"),
        [*unchanged, (20.0, "updated"), (70.0, "inserted")],
    )
    undo_last_commit(tmp_path)
    assert_same_rows(panel.bars().select("close"), zip([1.0, 1.0, 2.0, 2.0, 3.0]))

    for _ in range(2):
        assert_same_rows(
            panel.merge_feed(newer_feed).select("close"),
            zip([1.0, 1.0, 3.0, 20.0, 70.0]),
        )
    expected = [*unchanged, (20.0, "kept"), (70.0, "kept"), (5.0, "inserted")]
    assert_same_rows(panel.merge_feed(older_feed).select("close", "change"), expected)
    (february_partition,) = panel.table.partitions_of(
        table(spark, "price_bars", closes("A", [3.0], 40))
    )
    assert len(list(tmp_path.glob(f"*/part={february_partition}"))) == 1


def test_correction_rewrites_one_bucket_of_one_month(spark, tmp_path):
    bars = [
        bar
        for ticker in ["A", *map(str, range(79))]
        for bar in closes(ticker, [1.0] * 60)
    ]
    upkeep.StoredPanel(spark, str(tmp_path), buckets=8).create(
        table(spark, "price_bars", bars)
    )
    panel = upkeep.StoredPanel(spark, str(tmp_path))
    merged = panel.merge_feed(table(spark, "bar_feed", make_feed_rows((1, 0, 5, 2.0))))
    assert_same_rows(
        merged.groupBy("change").count(), [("kept", len(bars) - 1), ("updated", 1)]
    )
    assert (
        spark.read.parquet(str(tmp_path / panel.table.latest().name)).count()
        < len(bars) / 8
    )


def test_incremental_returns_match_full_recompute(spark, awkward_dir, tmp_path):
    panel = load_panel(spark, awkward_dir)
    stored_returns = upkeep.StoredReturns(spark, str(tmp_path))
    boundaries = [
        "1900-01-01",
        "2018-03-01",
        "2019-11-30",
        "2019-12-01",
        "2019-12-03",
        "2100-01-01",
    ]
    loads = [
        panel.filter(f"trade_date >= '{start}' and trade_date < '{end}'")
        for start, end in pairwise(boundaries)
    ]
    for load_id, bars in enumerate(loads):
        mtimes_before = get_file_mtimes(tmp_path / "returns")
        stored_returns.extend(bars, load_id)
        assert get_file_mtimes(tmp_path / "returns").items() >= mtimes_before.items()
        if load_id in (2, 4):
            undo_last_commit(tmp_path / "tails")

    undo_last_commit(tmp_path / "returns")
    for load_id in (4, 4, 1):
        stored_returns.extend(loads[load_id], load_id)
    assert_matches_sql(stored_returns.read(), returns_sql.DAILY_RETURNS, awkward_dir)


def test_extend_rejects_overlapping_and_out_of_order_loads(spark, tmp_path):
    stored_returns = upkeep.StoredReturns(spark, str(tmp_path))
    stored_returns.extend(table(spark, "price_bars", closes("A", [1.0, 2.0])), load=5)
    with pytest.raises(ValueError, match="2020-01-02"):
        stored_returns.extend(table(spark, "price_bars", closes("A", [3.0], 1)), load=6)
    with pytest.raises(ValueError, match="cannot follow"):
        stored_returns.extend(table(spark, "price_bars", closes("A", [3.0], 2)), load=4)


def test_rejected_bars_are_stored_excluding_duplicates_of_selected_bar(spark, tmp_path):
    bars = [
        bar for close in (5.0, 5.0, 4.0, 4.0, None) for bar in closes("A", [close])
    ] + closes("B", [1.0]) * 2
    side_tables.store_day_bars(
        table(spark, "price_bars", bars),
        str(tmp_path / "bars"),
        str(tmp_path / "outvoted"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "outvoted")).select("close"),
        zip([4.0, 4.0, None]),
    )


def test_cli_updates_stored_tables(spark, tmp_path, capsys):
    records = make_feed_rows((1, 0, 1, 9.0), (2, 0, 2, 2.0))
    data_dir = write_tables(
        tmp_path, price_bars=closes("A", [1.0, 2.0]), bar_feed=records
    )
    panel_path = f"{data_dir}/price_bars.parquet"
    feed_path = f"{data_dir}/bar_feed.parquet"
    cli.main(
        [
            "update-manifest",
            write_files(tmp_path / "downloads", {"A.json": "[]"}),
            f"{tmp_path}/manifests",
        ]
    )
    cli.main(["merge-feed", feed_path, f"{tmp_path}/panel", "--initial", panel_path])
    cli.main(
        ["extend-returns", panel_path, f"{tmp_path}/returns", "--load", "20200102"]
    )
    cli.main(["stream", "alerts", data_dir, f"{tmp_path}/alerts"])
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert reports == [
        {"new": 1},
        {"inserted": 1, "kept": 1, "updated": 1},
        {"returns": 2},
        {"rows": 1},
    ]
