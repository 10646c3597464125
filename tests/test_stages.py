"""Tests for the stages from raw downloads to the returns panel, run individually, end to end and via the CLI."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricepanel import cli
from pricepanel.jobs import stages
from pricepanel.jobs.full_run import (
    FullRun,
    OutputLayout,
    UnfinishedStageError,
    returns_from_downloads,
)
from pricepanel.operators.panel import EmptyPanelError
from pricepanel.operators.selection import HistoryRules
from pricepanel.schemas import BAR_COLUMNS, MANIFEST_SCHEMA
from pricepanel.sources.csv_tables import scan_manifest
from pricepanel.sources.ticker_store import PriceFolder, scan_price_csvs
from tests.support import (
    SimulatedStop,
    assert_same_rows,
    read_csv_lines,
    day,
    make_download,
    series_folder,
    to_epoch_ms,
    stop,
    table,
    write_files,
    write_tables,
)

MIN_THREE_ROWS_RULES = HistoryRules(min_rows=3)


def prices(*values: float | None) -> str:
    return json.dumps(
        [
            {"tradeDate": to_epoch_ms(day(n)), "close": close}
            for n, close in enumerate(values)
        ][::-1]
    )


DOWNLOADS = {
    "x/LONG.json": prices(1, 2, 3),
    "SHORT.json": prices(4, 5),
    "NONE.json": "",
    "y/LONG.txt": "[]",
}
LONG_RETURNS = [("LONG", None), ("LONG", 1.0), ("LONG", 0.5)]


def downloads(spark, contents=DOWNLOADS):
    return table(
        spark,
        "raw_files",
        (make_download(path, content) for path, content in contents.items()),
    )


def select_simple_returns(result):
    return result.table.select("ticker", "close_pct_return")


@pytest.fixture
def paths(tmp_path):
    return OutputLayout.under(str(tmp_path))


def test_ingest_overwrites_only_downloaded_tickers(spark, paths):
    first = {
        f"{ticker}.json": prices(1, 2)
        for ticker in ("KEPT", "NEWER", "EMPTIED", "BROKEN", "SCALARS")
    }
    second = {
        "NEWER.json": prices(9),
        "EMPTIED.json": prices(None),
        "BROKEN.json": "[",
        "SCALARS.json": "[1]",
    }
    stages.ingest(downloads(spark, first), paths.manifest, paths.store)
    result = stages.ingest(downloads(spark, second), paths.manifest, paths.store)
    assert result.counts == {"files": 4, "tickers": 2, "bars": 1}
    stored = scan_price_csvs(spark, paths.store).groupBy("ticker").sum("close")
    assert_same_rows(
        stored, [("KEPT", 3.0), ("BROKEN", 3.0), ("SCALARS", 3.0), ("NEWER", 9.0)]
    )
    assert read_csv_lines(series_folder(paths.store, "EMPTIED")) == [
        ",".join(BAR_COLUMNS)
    ]


def test_normalize_uses_manifest_and_reports_skipped_files(
    spark, tmp_path, paths, capsys
):
    contents = {
        "A.dat": prices(1, None),
        "spoilt": "{",
        "blank": "",
        "scalar": "7",
        "bare": "[1]",
        "dud": prices(None),
    }
    raw_dir = write_files(
        tmp_path / "raw", contents | {"B.json": prices(2), "UNLISTED.json": prices(3)}
    )
    entries = [f"has_data,{name.upper()},{name}" for name in [*contents, "gone"]]
    write_files(
        tmp_path,
        {
            "manifest.csv": "\n".join(
                ["status,ticker,relative_path", "error,B,B.json", *entries]
            )
        },
    )
    write_files(Path(paths.store), {"BARE.csv": "close\n5", "DUD.csv": "close\n6"})

    cli.main(
        ["normalize", raw_dir, paths.manifest, paths.store, f"{tmp_path}/report.csv"]
    )
    assert read_csv_lines(tmp_path / "report.csv")[1:] == [
        "A.dat,A.DAT,written,,2,1",
        "bare,BARE,no_rows,,1,0",
        "blank,BLANK,unparsable,,0,0",
        "dud,DUD,all_dropped,,1,0",
        "gone,GONE,vanished,,0,0",
        "scalar,SCALAR,no_list,,0,0",
        "spoilt,SPOILT,unparsable,,0,0",
    ]
    assert (
        json.loads(capsys.readouterr().out).items()
        >= {"unparsable": 2, "written": 1, "bars": 1}.items()
    )
    assert_same_rows(
        scan_price_csvs(spark, paths.store).select("ticker", "close"),
        [("A.DAT", 1.0), ("BARE", 5.0)],
    )


def test_empty_file_stem_gives_same_returns_in_staged_and_direct_runs(spark, tmp_path):
    files = downloads(spark, {"x/.json": prices(1, 2, 3), "x/A.json": prices(4, 5, 6)})
    stored = FullRun(spark, str(tmp_path), MIN_THREE_ROWS_RULES).run(files).table
    assert stored.count() == 6
    assert_same_rows(stored, returns_from_downloads(files, MIN_THREE_ROWS_RULES))


def test_audit_counts_reflect_rows_dropped_by_a_stage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        stages, "daily_returns", lambda panel, fill_nulls: panel.limit(2)
    )
    pipeline = FullRun(spark, str(tmp_path), MIN_THREE_ROWS_RULES)
    pipeline.run(downloads(spark))
    totals = {
        "files": 4,
        "candidates": 2,
        "selected": 1,
        "bars": 5,
        "panel": 3,
        "returns": 2,
    }
    ticker_counts = [("ticker_bars", "LONG", 3), ("ticker_bars", "SHORT", 2)]
    assert_same_rows(
        pipeline.audit(),
        [*ticker_counts, *((stage, "", n) for stage, n in totals.items())],
    )


def test_cli_audits_manual_selection_csv(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, listings=[{"ticker": ticker} for ticker in ("AB", "Ab", "É")]
    )
    write_files(
        tmp_path, {"list.csv": "include,ticker\nYES,Ab\nno,Ab\ny, ab \nyes,é\nyes,\n"}
    )
    cli.main(
        [
            "audit-selection",
            f"{data_dir}/list.csv",
            f"{data_dir}/listings.parquet",
            f"{data_dir}/audit",
        ]
    )
    assert json.loads(capsys.readouterr().out) == {
        "conflicting": 1,
        "unclear": 1,
        "unlisted": 2,
        "without_ticker": 1,
    }
    expected = [
        ("Ab", 1, 1, 0, True, True, True, None),
        (" ab ", 0, 0, 1, False, False, False, "AB"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/audit"),
        [*expected, ("é", 1, 0, 0, True, False, False, None)],
    )


def test_select_ranks_tickers_and_fails_on_invalid_row_count(spark, tmp_path, paths):
    lines = [
        ",".join(MANIFEST_SCHEMA.names),
        "B,b,has_data,50,2020-01-01,,1",
        "C,c,has_data,,2020,,1",
        "A,z,has_data,50,,,1",
    ]
    write_files(
        tmp_path,
        {
            "manifest.csv": "\r\n".join(
                [*lines, "D,d,has_data,51,,,1", "E,e,Has_data,99,,,1"]
            )
        },
    )
    stages.select(scan_manifest(spark, paths.manifest), paths.selection)
    ranked = ["D,d,51,,,yes", "A,z,50,,,yes", "B,b,50,2020-01-01,,yes", "C,c,0,,,no"]
    assert read_csv_lines(paths.selection) == [
        "ticker,relative_path,rows,start_date,end_date,include",
        *ranked,
    ]

    write_files(tmp_path, {"manifest.csv": "\n".join([*lines, "D,d,has_data,1.5,,,1"])})
    with pytest.raises(Exception, match="neither blank nor an integer: 1.5"):
        stages.select(scan_manifest(spark, paths.manifest), paths.selection)
    assert read_csv_lines(paths.selection)[1:] == ranked


def test_assemble_reports_missing_files_and_fails_only_if_all_are_missing(
    spark, tmp_path, paths
):
    contents = {
        "B.csv": "trade_date,close\n2020-01-02,1\n2020-01-01,2",
        "A.csv": "trade_date\n2020-01-03",
    }
    files = PriceFolder(spark, write_files(tmp_path / "flat", contents))

    def make_selection(tickers):
        return table(
            spark,
            "ticker_picks",
            ({"ticker": ticker, "include": "yes"} for ticker in tickers),
        )

    with pytest.raises(EmptyPanelError):
        stages.assemble(files, make_selection("XY"), paths.panel, paths.missing)
    assert not Path(paths.panel).exists()

    result = stages.assemble(files, make_selection("BXA"), paths.panel, paths.missing)
    assert result.counts == {"selected": 3, "missing": 1, "panel": 3}
    assert read_csv_lines(paths.missing) == ["ticker", "X"]
    assert pq.read_table(paths.panel)["trade_date"].to_pylist() == [
        day(2),
        day(0),
        day(1),
    ]


def test_interrupted_run_resumes_at_unfinished_stage(spark, tmp_path, monkeypatch):
    pipeline = FullRun(spark, str(tmp_path), MIN_THREE_ROWS_RULES)

    def write_partial_panel(panel, path):
        panel.limit(1).write.parquet(path)
        raise SimulatedStop

    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(stages, "write_panel", write_partial_panel)
        pipeline.run(downloads(spark))
    with pytest.raises(UnfinishedStageError):
        pipeline.run_stage("returns")

    monkeypatch.setattr(stages, "ingest", stop)
    monkeypatch.setattr(stages, "select", stop)
    result = FullRun(spark, str(tmp_path), MIN_THREE_ROWS_RULES).run(downloads(spark))
    assert_same_rows(select_simple_returns(result), LONG_RETURNS)
    expected = {
        "files": 4,
        "bars": 5,
        "candidates": 2,
        "selected": 1,
        "panel": 3,
        "returns": 3,
    }
    assert result.counts.items() >= expected.items()


def test_run_with_empty_selection_resumes_with_new_rules(
    spark, tmp_path, paths, monkeypatch
):
    with pytest.raises(EmptyPanelError):
        FullRun(spark, str(tmp_path)).run(downloads(spark))
    assert not Path(paths.panel).exists()
    monkeypatch.setattr(stages, "ingest", stop)
    assert_same_rows(
        select_simple_returns(
            FullRun(spark, str(tmp_path), MIN_THREE_ROWS_RULES).run(downloads(spark))
        ),
        LONG_RETURNS,
    )


def test_completed_run_restarts_from_scratch_and_respects_manual_edits_between_stages(
    spark, tmp_path, paths
):
    pipeline = FullRun(spark, str(tmp_path), MIN_THREE_ROWS_RULES)
    pipeline.run(downloads(spark, {"OLD.json": prices(1, 1, 1)}))
    assert_same_rows(
        select_simple_returns(pipeline.run(downloads(spark))), LONG_RETURNS
    )

    for part_file in Path(paths.selection).glob("part-*"):
        part_file.write_text(part_file.read_text().replace(",no", ",YES"))
    pipeline.run_stage("assemble")
    assert_same_rows(
        select_simple_returns(pipeline.run_stage("returns")),
        [*LONG_RETURNS, ("SHORT", None), ("SHORT", 0.25)],
    )


def test_cli_runs_stages_without_modifying_input_files(spark, tmp_path, paths, capsys):
    raw_dir = write_files(tmp_path / "raw", DOWNLOADS)
    cli.main(["ingest", raw_dir, paths.manifest, paths.store])
    rule_args = ["--min-rows=1", "--latest-start=2020-01-01", "--min-span-days=2"]
    cli.main(["select", paths.manifest, paths.selection, *rule_args])
    cli.main(["assemble", paths.store, paths.selection, paths.panel])
    cli.main(["returns", paths.panel, paths.returns, "--timestamps"])
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {"returns": 3}
    assert min(pq.read_table(paths.returns)["trade_date"].to_pylist()) == datetime(
        2020, 1, 1
    )
    assert {
        str(path.relative_to(raw_dir)): path.read_text()
        for path in Path(raw_dir).rglob("*.*")
    } == DOWNLOADS

    cli.main(["preview", paths.returns, "--ticker=LONG", "--rows=2"])
    stdout = capsys.readouterr().out
    assert "2020-01-02" in stdout and "2020-01-03" not in stdout


def test_cli_reports_missing_manifest(spark, paths):
    with pytest.raises(SystemExit, match="No such CSV file"):
        cli.main(["select", paths.manifest, paths.selection])


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["queries"])
    cli.main(["query", "panel_preview", awkward_dir, "--output", str(tmp_path / "out")])
    *listing, counts = capsys.readouterr().out.splitlines()
    assert any(line.startswith("panel_preview") for line in listing)
    assert json.loads(counts) == {"rows": 5}
