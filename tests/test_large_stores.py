"""Tests for the read and write optimizations that let a per-ticker store scale to many tickers."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricepanel.jobs import full_run, stages
from pricepanel.operators.selection import HistoryRules
from pricepanel.sources import ticker_store
from pricepanel.sources.ticker_store import (
    TickerStore,
    scan_price_csvs,
    write_prices_by_ticker,
)
from pricepanel.storage.scratch import materialize
from tests.support import (
    SimulatedStop,
    assert_same_rows,
    closes,
    make_download,
    series_folder,
    stop,
    table,
)


def store(spark, folder, **prices):
    bars = table(
        spark,
        "price_bars",
        (bar for ticker, series in prices.items() for bar in closes(ticker, series)),
    )
    write_prices_by_ticker(bars, str(folder))
    return bars


def read_stored_closes(spark, folder):
    return scan_price_csvs(spark, str(folder)).select("ticker", "close")


def test_short_series_are_written_and_overwritten_without_per_folder_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(TickerStore, "_writer", stop)
    store(spark, tmp_path, A=[1.0, 2.0], B=[3.0], C=[4.0])
    store(spark, tmp_path, A=[5.0], D=[6.0])
    TickerStore(spark, str(tmp_path)).clear(spark.createDataFrame([("C",)], ["ticker"]))
    assert_same_rows(
        read_stored_closes(spark, tmp_path), [("A", 5.0), ("B", 3.0), ("D", 6.0)]
    )
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 4


def test_short_series_fully_overwrites_multipart_series(spark, tmp_path):
    store(spark, tmp_path, A=[1.0] * 3000, B=[2.0] * 3000, C=[3.0])
    assert all(
        len(list(series_folder(tmp_path, ticker).iterdir())) > 1 for ticker in "AB"
    )
    store(spark, tmp_path, A=[4.0])
    TickerStore(spark, str(tmp_path)).clear(spark.createDataFrame([("B",)], ["ticker"]))
    assert_same_rows(read_stored_closes(spark, tmp_path), [("A", 4.0), ("C", 3.0)])


def test_interrupted_write_preserves_existing_series(spark, tmp_path):
    def yield_batch_then_fail():
        yield pa.record_batch(
            {
                "ticker": ["A"],
                "folder": [folder.name],
                "line": [b"A,2020-01-01,,,,9.0,,,\n"],
            }
        )
        stop()

    store(spark, tmp_path, A=[1.0])
    folder = series_folder(tmp_path, "A")
    with pytest.raises(SimulatedStop):
        list(
            ticker_store._write_single_parts(
                str(folder.parent), yield_batch_then_fail()
            )
        )
    assert_same_rows(read_stored_closes(spark, tmp_path), [("A", 1.0)])
    store(spark, tmp_path, A=[2.0])
    assert_same_rows(read_stored_closes(spark, tmp_path), [("A", 2.0)])


def test_full_store_scan_skips_partition_discovery(spark, tmp_path):
    store(spark, tmp_path, A=[1.0], B=[2.0])
    assert (
        "symbol#"
        not in scan_price_csvs(spark, str(tmp_path))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_large_store_scans_selected_tickers_in_shard_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ticker_store, "_FOLDERS_PER_SCAN", 2, raising=False)
    bars = store(spark, tmp_path, **dict.fromkeys("ABCDEF", [1.0, 2.0]))
    # Give an unselected ticker an invalid header so the job fails if its file is read.
    next(series_folder(tmp_path, "B").iterdir()).write_text("not,a,header\n1,2,3\n")
    selected_tickers = materialize(
        spark.createDataFrame(zip("ADFZ"), ["ticker"]), "picked"
    )
    result = TickerStore(spark, str(tmp_path)).bars(selected_tickers)
    assert result._jdf.queryExecution().analyzed().toString().count("] csv") == 3
    assert_same_rows(result, bars.filter("ticker IN ('A', 'D', 'F')"))


def test_direct_task_writes_match_fallback_writer_bytes(spark, tmp_path, monkeypatch):
    def write_and_read_parts(name):
        store(
            spark,
            tmp_path / name,
            **dict.fromkeys(tickers, [0.1 + 0.2, None, float("inf"), 1e-7]),
        )
        return {
            path.parts[-3:-1]: path.read_bytes()
            for path in (tmp_path / name).rglob("part-*")
        }

    tickers = ["00000022", 'q"x,y', " pad ", "é", "#x", "a\nb", "a\\b", ""]
    with monkeypatch.context() as patch:
        patch.setattr(TickerStore, "_writer", stop)
        direct_output = write_and_read_parts("on disk")
    monkeypatch.setattr(TickerStore, "_disk_path", lambda self: None)
    assert direct_output == write_and_read_parts("elsewhere") and len(
        direct_output
    ) == len(tickers)


def test_ticker_lookup_avoids_full_store_listing(spark, tmp_path, monkeypatch):
    store(spark, tmp_path, A=[1.0], EMPTY=[2.0], UNASKED=[3.0])
    next(series_folder(tmp_path, "EMPTY").iterdir()).write_text("")
    (series_folder(tmp_path, "EMPTY") / "_unfinished-1").write_text("ticker")
    requested_tickers = spark.createDataFrame(
        zip(["A", "A", "EMPTY", "ABSENT", None]), "ticker string"
    )
    with monkeypatch.context() as patch:
        patch.setattr(TickerStore, "_load_files", stop)
        assert_same_rows(
            TickerStore(spark, str(tmp_path)).having_file(requested_tickers), zip("AA")
        )
    monkeypatch.setattr(TickerStore, "_disk_path", lambda self: None)
    assert_same_rows(
        TickerStore(spark, str(tmp_path)).having_file(requested_tickers), zip("AA")
    )


def test_full_run_and_audit_read_many_small_files_per_task(
    spark, tmp_path, monkeypatch
):
    def record_partition_count(func, arg_index):
        def wrapper(*args):
            partition_counts.append(args[arg_index].rdd.getNumPartitions())
            return func(*args)

        return wrapper

    partition_counts = []
    monkeypatch.setattr(
        stages, "write_panel", record_partition_count(stages.write_panel, 0)
    )
    monkeypatch.setattr(
        full_run, "stage_counts", record_partition_count(full_run.stage_counts, 1)
    )
    run = full_run.FullRun(spark, str(tmp_path), HistoryRules(min_rows=1))
    run.run(
        table(
            spark,
            "raw_files",
            (make_download(f"T{n}.json", '[{"d":1,"v":2}]') for n in range(400)),
        )
    )
    assert [row.n for row in run.audit().filter("ticker = ''").collect()] == [400] * 6
    assert (
        len(partition_counts) == 2
        and max(partition_counts) <= spark.sparkContext.defaultParallelism + 1
    )


def test_large_downloads_table_is_parsed_with_more_tasks_than_cores(spark, tmp_path):
    # Use random bytes as the download content so compression does not shrink the table.
    rng = random.Random(1)
    names = [f"T{n}.json" for n in range(64)]
    files = {
        "relative_path": names,
        "filesize_bytes": [2**19] * 64,
        "content": [rng.randbytes(2**19) for _ in names],
    }
    pq.write_table(pa.table(files), tmp_path / "files.parquet", row_group_size=1)
    original_conf = spark.conf.getAll
    records = stages.parse_downloads(
        spark.read.parquet(str(tmp_path / "files.parquet"))
    )
    assert_same_rows(records.select("relative_path"), zip(names))
    assert len(records.inputFiles()) >= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == original_conf
