"""Tests for readers and writers using real files."""

import errno
import io
import math
import os
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from pricepanel.operators.panel import union_price_sets
from pricepanel.schemas import BAR_COLUMNS, BIGINT, MANIFEST_SCHEMA, schema
from pricepanel.sources import csv_tables, folders, panels, ticker_store
from pricepanel.storage import scratch
from pricepanel.storage.output import replace_output
from pricepanel.storage.versioned import AppendTable, MergeTable
from tests.support import (
    assert_same_rows,
    closes,
    read_csv_lines,
    day,
    collect_rows,
    series_folder,
    table,
    write_files,
)

BAR_HEADER = ",".join(BAR_COLUMNS)
MANIFEST_HEADER = ",".join(MANIFEST_SCHEMA.names)


@pytest.mark.parametrize("as_uri", [False, True])
def test_folder_scan_lists_downloads_recursively(spark, tmp_path, as_uri):
    contents = {
        "A.json": "[1]",
        "empty.TXT": "",
        "_a/.b.json": "x",
        "1/2/3/4/5/D.Json": "[]",
        "k=v/é %20 [*].txt": "é",
    }
    write_files(
        tmp_path,
        contents | {"notes.csv": "", "A.json.bak": "[]", "folder.json/inner.md": ""},
    )
    os.utime(tmp_path / "A.json", (0, 86_400))
    files = folders.scan_raw_files(
        spark, tmp_path.as_uri() if as_uri else f"{tmp_path}/"
    )
    expected = [
        (name, len(text.encode()), text.encode()) for name, text in contents.items()
    ]
    assert_same_rows(files.drop("modified_at"), expected)
    assert collect_rows(files.agg(F.min("modified_at"))) == [
        (datetime(1970, 1, 2, tzinfo=UTC),)
    ]


def test_unreadable_file_keeps_its_row_and_size(spark, tmp_path):
    root = tmp_path / "new %20 #1"
    files = folders.scan_raw_files(
        spark, write_files(root, {"A.json": "[1]", "B.json": "[]"})
    )
    (root / "A.json").unlink()
    assert_same_rows(
        files.drop("modified_at"), [("A.json", 3, None), ("B.json", 2, b"[]")]
    )


def test_transient_errors_are_retried_and_never_mark_file_unreadable(spark):
    def read_with_errors(*error_codes):
        pending_errors = list(error_codes)

        def open_input_stream(path, compression):
            if pending_errors:
                raise OSError(pending_errors.pop(0), "made up")
            return io.BytesIO(b"[]")

        flaky_folder = folders.Folder(
            SimpleNamespace(open_input_stream=open_input_stream), ""
        )
        return flaky_folder.read(
            spark.createDataFrame([("A.json",)], ["relative_path"])
        )

    assert read_with_errors(errno.ETIMEDOUT, errno.EIO).first().content == b"[]"
    assert read_with_errors(errno.EACCES).first().content is None
    with pytest.raises(Exception, match="made up"):
        read_with_errors(*[errno.ETIMEDOUT] * 3).first()


@pytest.mark.parametrize(
    "filesystem",
    [fs.LocalFileSystem(), fs.SubTreeFileSystem("/", fs.LocalFileSystem())],
)
def test_large_folder_is_listed_in_bounded_batches(tmp_path, monkeypatch, filesystem):
    monkeypatch.setattr(folders, "_BATCH_ENTRIES", 10)
    root = write_files(
        tmp_path, {f"{'deep/' * (n % 2)}{n}.json": "" for n in range(25)}
    )
    root = root if isinstance(filesystem, fs.LocalFileSystem) else root.lstrip("/")
    entry = pa.record_batch(
        {"path": [root], "is_folder": [True], "filesize_bytes": [0], "modified_us": [0]}
    )
    assert [
        len(batch) for batch in folders._expand_folders(filesystem, True, [entry])
    ] == [0, 10, 10, 5]


def test_whole_files_are_read_in_size_bounded_batches(tmp_path):
    contents = {f"{n}.json": str(n % 10) * 300_000 for n in range(30)}
    paths = pa.array(f"{tmp_path}/{name}" for name in contents)
    write_files(tmp_path, contents)
    batches = list(folders._read_files(fs.LocalFileSystem(), [paths]))
    assert pa.concat_arrays(batches).to_pylist() == [
        text.encode() for text in contents.values()
    ]
    assert max(batch.nbytes for batch in batches) < 1_500_000


def test_folder_scan_accepts_empty_folder_and_raises_on_missing_folder(spark, tmp_path):
    assert folders.scan_raw_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        folders.scan_raw_files(spark, str(tmp_path / "nowhere"))


def test_manifest_csv_is_sorted_and_round_trips(spark, tmp_path):
    rows = [
        (" b ", 'z, "q"\\.json', "error", 0, None, None, 5),
        ("007", "a/007.json", "has_data", 2, date(1, 1, 1), date(9999, 12, 31), 9),
        ("", "m\n/.json", "empty_file", 0, None, None, 0),
    ]
    path = str(tmp_path / "manifest.csv")
    write_files(tmp_path, {"manifest.csv": MANIFEST_HEADER})
    csv_tables.write_manifest(spark.createDataFrame(rows[:1], MANIFEST_SCHEMA), path)
    assert (
        csv_tables.write_manifest(spark.createDataFrame(rows, MANIFEST_SCHEMA), path)
        == 3
    )
    lines = read_csv_lines(path)
    assert lines[:2] == [
        MANIFEST_HEADER,
        "007,a/007.json,has_data,2,0001-01-01,9999-12-31,9",
    ]
    assert lines[-1] == ' b ,"z, ""q""\\.json",error,0,,,5'
    assert_same_rows(csv_tables.scan_manifest(spark, path), rows)


def test_manifest_columns_are_resolved_by_name(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "manifest.csv": "status,note,relative_path,rows,ticker\nhas_data,x,A.json,7,A\n"
        },
    )
    manifest = csv_tables.scan_manifest(spark, str(tmp_path / "manifest.csv"))
    assert manifest.dtypes == spark.createDataFrame([], MANIFEST_SCHEMA).dtypes
    assert_same_rows(manifest, [("A", "A.json", "has_data", 7, None, None, None)])


@pytest.mark.parametrize(
    "text",
    [
        'ticker,include\n007,yes\n"",no\n,yes\n',
        '\N{ZERO WIDTH NO-BREAK SPACE}include,my.note,ticker\r\nyes,"a,b",007\r\nno,,""\r\nyes,c,\r\n',
    ],
)
def test_selection_reads_required_columns_and_distinguishes_empty_from_null(
    spark, tmp_path, text
):
    selection = csv_tables.scan_selection(
        spark, f"{write_files(tmp_path, {'list.csv': text})}/list.csv"
    )
    assert_same_rows(
        selection.select("ticker", "include"),
        [("007", "yes"), ("", "no"), (None, "yes")],
    )


def test_selection_without_include_column_raises(spark, tmp_path):
    with pytest.raises(csv_tables.MissingColumnError, match="include"):
        csv_tables.scan_selection(
            spark, write_files(tmp_path, {"list.csv": "ticker,rows\nA,1\n"})
        )


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    write_files(tmp_path, {"A.json": "[]"})
    with pytest.raises(FileExistsError):
        replace_output(spark.range(1), str(tmp_path))
    assert (tmp_path / "A.json").exists()


def test_store_round_trips_edge_case_tickers_and_values(spark, tmp_path):
    tickers = [
        "00000022",
        "1e3",
        "a b%20/c",
        "../up",
        'q"x,y',
        " pad ",
        "é",
        "è",
        "long" * 100,
    ]
    tickers += ["_x", "#x", "null", "A", "a", "k=v", "[*]", "a\nb", ""]
    values = {
        "open": 1e-7,
        "high": math.inf,
        "low": -0.5,
        "turnover": 1.2345678901234567e22,
        "share_volume": 2**62,
    }
    bars = table(
        spark,
        "price_bars",
        [
            bar | values
            for ticker in tickers
            for bar in closes(ticker, [0.1 + 0.2, None])
        ],
    )
    ticker_store.write_prices_by_ticker(bars, str(tmp_path))
    store = ticker_store.PriceFolder(spark, str(tmp_path))
    requested = table(
        spark, "ticker_picks", ({"ticker": ticker} for ticker in [*tickers, "absent"])
    )
    assert_same_rows(store.bars(requested), bars, tolerance=0)
    assert_same_rows(store.having_file(requested).select("ticker"), zip(tickers))
    assert all(path.name.isascii() for path in tmp_path.rglob("*"))


def test_short_and_very_long_series_have_the_same_sorted_layout(spark, tmp_path):
    days = {"HOT": 300_000, "cold": 30}
    bars = table(
        spark,
        "price_bars",
        (bar for ticker in days for bar in closes(ticker, [1.0] * days[ticker])[::-1]),
    )
    ticker_store.write_prices_by_ticker(bars, str(tmp_path))
    for ticker in days:
        lines = (f"{ticker},{day(n)},,,,1.0,,," for n in range(days[ticker]))
        assert read_csv_lines(series_folder(tmp_path, ticker)) == [BAR_HEADER, *lines]
    assert len(list(series_folder(tmp_path, "HOT").iterdir())) > 1
    assert {path.parent.name for path in tmp_path.rglob("*.csv")} == {
        "symbol=HOT",
        "symbol=cold",
    }


def test_stored_series_is_fully_overwritten_and_supersedes_flat_file(spark, tmp_path):
    folder = write_files(tmp_path, {"OTHER.csv": "close\n9", "A.csv": "close\n8"})
    for prices in ([1.0], [2.0, 3.0, 4.0], [5.0]):
        ticker_store.write_prices_by_ticker(
            table(spark, "price_bars", closes("A", prices)), folder
        )
        assert_same_rows(
            ticker_store.scan_price_csvs(spark, folder).select("close"),
            zip([*prices, 9.0]),
        )
    ticker_a = spark.createDataFrame([("A",)], ["ticker"])
    ticker_store.TickerStore(spark, folder).clear(ticker_a)
    assert_same_rows(
        ticker_store.scan_price_csvs(spark, folder).select("close"), [(9.0,)]
    )
    assert_same_rows(
        ticker_store.PriceFolder(spark, folder).having_file(ticker_a), ticker_a
    )


def test_exact_duplicates_are_written_by_multiple_tasks(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates = table(spark, "price_bars", closes("HOT", [1.0]) * 4000).repartition(8)
    ticker_store.write_prices_by_ticker(duplicates, str(tmp_path / "store"))
    panels.write_panel(duplicates, str(tmp_path / "panel"))
    assert (
        len(list(tmp_path.glob("store/**/part-*")))
        == len(list(tmp_path.glob("panel/part-*")))
        == 4
    )


def test_flat_price_files_are_parsed_with_per_file_headers(spark, tmp_path):
    contents = {
        "A.csv": "\N{ZERO WIDTH NO-BREAK SPACE}close,trade_date\n1.5,2020-01-01\n",
        "B.csv": 'ticker,note,trade_date,close\nA,"two\nlines",2020-01-02,2\n',
        "C.csv": BAR_HEADER,
        "D.csv.bak": "close\n1",
        "old/E.csv": "close\n1",
    }
    prices = ticker_store.PriceFolder(spark, write_files(tmp_path, contents))
    expected = table(spark, "price_bars", closes("A", [1.5]) + closes("B", [2.0], 1))
    assert_same_rows(prices.bars(), expected)
    assert_same_rows(
        prices.having_file(spark.createDataFrame(zip("ABCDE"), ["ticker"])), zip("ABC")
    )


def test_panel_written_by_pandas_is_read_with_declared_schema(spark, tmp_path):
    columns = {
        "ticker": "A",
        "trade_date": pd.to_datetime([day(0)]),
        "close": 1.5,
        "trade_volume": 7.0,
    }
    pd.DataFrame(columns, index=[9]).to_parquet(tmp_path / "panel.parquet")
    expected = table(spark, "price_bars", [closes("A", [1.5])[0] | {"trade_volume": 7}])
    original_conf = spark.conf.getAll
    for _ in range(2):
        assert_same_rows(
            panels.scan_panel(spark, str(tmp_path / "panel.parquet")), expected
        )
    assert spark.conf.getAll == original_conf


def test_price_sets_are_unioned_by_name(spark):
    first = spark.createDataFrame(
        [(1.5, "A", "x")] * 2, "close double, ticker string, remark string"
    )
    second = spark.createDataFrame([("B", 2.0)], "ticker string, open double")
    result = union_price_sets([first, second])
    assert result.columns == ["ticker", "open", "close"]
    assert_same_rows(result, [("A", None, 1.5), ("A", None, 1.5), ("B", 2.0, None)])


def test_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), schema(id=BIGINT))
    assert append_table.read().isEmpty()
    for version in (0, 0, 1):
        append_table.append(spark.range(version, version + 1), version)
    (tmp_path / append_table.latest().name / "_SUCCESS").unlink()
    assert_same_rows(append_table.read(), [(0,)])
    append_table.append(spark.range(5, 6), append_table.next_number())
    assert_same_rows(append_table.read(), [(0,), (5,)])


def test_compaction_reduces_folders_and_preserves_rows_even_if_interrupted(
    spark, tmp_path
):
    append_table = AppendTable(spark, str(tmp_path), schema(id=BIGINT))
    for version in range(11):
        append_table.append(spark.range(version, version + 1), version)
        append_table.compact(fan_in=3)
    assert [
        (version.first, version.number) for version in append_table.newest_first()
    ] == [(10, 10), (9, 9), (0, 8)]
    assert len(append_table.superseded_folders()) == 9 + 3
    assert_same_rows(append_table.read(), zip(range(11)))
    next(tmp_path.glob("*tier02*/_SUCCESS")).unlink()
    assert_same_rows(append_table.read(), zip(range(11)))


def test_merge_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    merge_table = MergeTable(
        spark, str(tmp_path), schema(id=BIGINT), floor(col("id") / 10)
    )
    merge_table.replace_partitions(spark.range(-5, 25, 10), 0)
    snapshot = merge_table.read()
    first_version = merge_table.latest()
    assert merge_table.merge(
        spark.range(16, 18), lambda existing, updates: existing.union(updates), 1
    ) == {1}
    assert_same_rows(snapshot, zip([-5, 5, 15]))
    assert_same_rows(merge_table.read(), zip([-5, 5, 15, 16, 17]))
    assert merge_table.superseded_folders() == [
        f"{tmp_path}/{first_version.name}/part=1"
    ]

    (tmp_path / merge_table.latest().name / "_partitions.json").unlink()
    assert_same_rows(merge_table.read([0, 1]), zip([5, 15, 16, 17]))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.shared_folder(
            make_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    assert scratch.shared_folder(make_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_session("yarn", {}))
