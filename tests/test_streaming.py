"""Tests that streaming output is independent of arrival order, batching, failures and restarts."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricepanel.plans import ingest_sql, streams_sql
from pricepanel.sources.tables import load_panel, stream_table
from pricepanel.storage.versioned import AppendTable, MergeTable
from pricepanel.streaming.coverage import FetchBursts, LiveUniverse
from pricepanel.streaming.ingest import (
    CleanFeed,
    FolderIngest,
    RawIngest,
    create_trigger_stream,
)
from pricepanel.streaming.prices import HourlyCandles, LiveReturns, PriceAlerts
from tests.support import (
    NOON,
    SimulatedStop,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    closes,
    day,
    make_feed_rows,
    stop,
    table,
    write_files,
)


class Inbox:
    """A streaming file source that receives rows one Parquet file at a time."""

    def __init__(self, spark, folder: Path, name: str) -> None:
        self.files = folder / f"{name}.parquet"
        self.files.mkdir()
        self.stream = stream_table(spark, str(folder), name)

    def deliver(self, rows: pa.Table) -> None:
        staging_path = self.files.with_suffix(".draft")
        pq.write_table(rows, staging_path)
        staging_path.rename(self.files / f"{len(list(self.files.iterdir()))}.parquet")


def run_with_restarts(job, source: Inbox, rows: pa.Table) -> None:
    """Run the job on three randomly ordered batches, failing before the first is stored and after the second is."""
    indices = random.Random(0).sample(range(rows.num_rows), rows.num_rows)
    store_batch = job.store_batch

    for failing_batch_id, fail_after_write in enumerate([False, True]):

        def store_with_failure(
            batch,
            batch_id,
            failing_batch_id=failing_batch_id,
            fail_after_write=fail_after_write,
        ):
            if fail_after_write or batch_id < failing_batch_id:
                store_batch(batch, batch_id)
            if batch_id == failing_batch_id:
                raise SimulatedStop

        source.deliver(rows.take(indices[failing_batch_id::3]))
        job.store_batch = store_with_failure
        with pytest.raises(StreamingQueryException, match="SimulatedStop"):
            job.catch_up(source.stream)

    source.deliver(rows.take(indices[2::3]))
    job.store_batch = store_batch
    job.catch_up(source.stream)


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (CleanFeed, streams_sql.STREAM_CLEAN_FEED),
        (LiveReturns, streams_sql.STREAM_LIVE_RETURNS),
        (LiveUniverse, streams_sql.STREAM_UNIVERSE),
        (HourlyCandles, streams_sql.STREAM_HOURLY_CANDLES),
        (FetchBursts, streams_sql.STREAM_FETCH_BURSTS),
        (PriceAlerts, streams_sql.STREAM_PRICE_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_feed_jobs_handle_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, job_type, sql
):
    static_inputs = [load_panel(spark, awkward_dir)] if job_type is PriceAlerts else []
    job = job_type(spark, str(tmp_path / "job"), *static_inputs)
    run_with_restarts(
        job,
        Inbox(spark, tmp_path, "bar_feed"),
        pq.read_table(f"{awkward_dir}/bar_feed.parquet"),
    )
    assert_matches_sql(job.result(), sql, awkward_dir)


def test_raw_ingest_handles_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path
):
    job = RawIngest(spark, str(tmp_path / "job"))
    run_with_restarts(
        job,
        Inbox(spark, tmp_path, "raw_files"),
        pq.read_table(f"{awkward_dir}/raw_files.parquet"),
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_RAW_INGEST, awkward_dir)
    assert_matches_sql(job.manifest.read(), ingest_sql.BUILD_MANIFEST, awkward_dir)


def test_invalid_records_are_quarantined_once_with_reason(spark, awkward_dir, tmp_path):
    job = CleanFeed(spark, str(tmp_path))
    job.catch_up(stream_table(spark, awkward_dir, "bar_feed"))
    reasons = Counter(row.reason for row in job.quarantine.read().collect())
    assert reasons == {"no_date": 2, "bad_date": 2, "no_close": 1}


def records(*rows: tuple[int, int, int, float]) -> pa.Table:
    return make_arrow_table("bar_feed", make_feed_rows(*rows))


def test_late_record_merges_two_bursts(spark, tmp_path):
    job = FetchBursts(spark, str(tmp_path / "job"))
    source = Inbox(spark, tmp_path, "bar_feed")
    source.deliver(records((1, 0, 0, 1.0), (2, 60, 0, 1.0)))
    assert job.catch_up(source.stream).count() == 2
    source.deliver(records((3, 30, 0, 1.0)))
    assert_same_rows(
        job.catch_up(source.stream), [("A", NOON, NOON + timedelta(hours=1), 3)]
    )


def test_late_bar_updates_next_return_across_months(spark, tmp_path):
    job = LiveReturns(spark, str(tmp_path / "job"))
    source = Inbox(spark, tmp_path, "bar_feed")
    source.deliver(records((1, 0, 0, 1.0), (2, 0, 100, 8.0)))
    job.catch_up(source.stream)
    source.deliver(records((3, 0, 40, 2.0), (4, -5, 0, 99.0)))
    returns = job.catch_up(source.stream).select("close", "close_pct_return")
    assert_same_rows(returns, [(1.0, None), (2.0, 1.0), (8.0, 3.0)])


def test_watermark_bounds_state_size(spark, tmp_path):
    job = CleanFeed(spark, str(tmp_path / "job"), max_lateness="1 hour")
    source = Inbox(spark, tmp_path, "bar_feed")
    source.deliver(records((1, 0, 0, 1.0), (2, 600, 0, 1.0)))
    job.catch_up(source.stream)
    source.deliver(records((1, 0, 0, 1.0), (2, 600, 0, 1.0), (3, 590, 0, 1.0)))
    query = job.start(source.stream)
    query.awaitTermination()
    assert_same_rows(job.result().select("record_id"), zip([1, 2, 3]))
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_folder_ingest_loads_each_download_exactly_once(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing zone"
    payload = '[0, {"d": 1, "v": 2}]'
    job = FolderIngest(
        spark,
        str(tmp_path / "job"),
        write_files(landing_dir, {"a/A %20.json": payload, "E.json": ""}),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="SimulatedStop"
    ):
        patch.setattr("pricepanel.streaming.ingest.summarize_files", stop)
        job.catch_up(create_trigger_stream(spark))
    write_files(landing_dir, {"B.txt": "oops", "C.csv": payload, "_D.json": payload})
    for _ in range(2):
        assert_same_rows(
            job.catch_up(create_trigger_stream(spark)).select("position", "ticker"),
            [(1, "A %20"), (1, "_D")],
        )
    statuses = [
        ("A %20", "has_data"),
        ("B", "invalid_json"),
        ("_D", "has_data"),
        ("E", "empty_file"),
    ]
    assert_same_rows(job.manifest.read().select("ticker", "status"), statuses)


@pytest.fixture
def folders_read(monkeypatch):
    """Record a (table name, folder) pair for every version or partition scanned during the test."""
    scanned = []
    for table_cls in AppendTable, MergeTable:

        def record_scan(self, folders, original_scan=table_cls._scan):
            scanned.extend((Path(self.path).name, folder) for folder in folders)
            return original_scan(self, folders)

        monkeypatch.setattr(table_cls, "_scan", record_scan)
    return scanned


def test_live_returns_do_not_read_or_rewrite_unaffected_months(
    spark, tmp_path, folders_read
):
    job = LiveReturns(spark, str(tmp_path / "job"))
    source = Inbox(spark, tmp_path, "bar_feed")
    history = make_feed_rows(*((n, 0, n, 1.0) for n in range(730)))
    source.deliver(
        make_arrow_table(
            "bar_feed",
            (
                record | {"ticker": ticker}
                for ticker in "ABCDEFGH"
                for record in history
            ),
        )
    )
    job.catch_up(source.stream)
    source.deliver(records((999, 1, 120, 2.0)))
    folders_read.clear()
    job.start(source.stream).awaitTermination()
    assert Counter(name for name, _ in set(folders_read)) == {"returns": 3, "months": 1}
    assert (
        len(list(tmp_path.glob(f"job/returns/{job.returns.latest().name}/part=*"))) == 2
    )
    nonzero_returns = (
        job.result()
        .filter("close_pct_return != 0")
        .select("ticker", "trade_date", "close_pct_return")
    )
    assert_same_rows(nonzero_returns, [("A", day(120), 1.0), ("A", day(121), -0.5)])


def test_live_universe_writes_only_tickers_in_current_batch(
    spark, tmp_path, folders_read
):
    job = LiveUniverse(spark, str(tmp_path / "job"), min_rows=2)
    source = Inbox(spark, tmp_path, "bar_feed")
    other_ticker_rows = (
        record | {"ticker": str(record["record_id"])}
        for record in make_feed_rows(*((n, 0, 0, 1.0) for n in range(500)))
    )
    source.deliver(
        make_arrow_table(
            "bar_feed", [*other_ticker_rows, *make_feed_rows((998, 5, 0, 1.0))]
        )
    )
    job.catch_up(source.stream)
    source.deliver(records((999, 0, 3, 1.0)))
    folders_read.clear()
    job.start(source.stream).awaitTermination()
    assert not folders_read and job.selection.read([1]).count() == 1
    job.selection.compact(job._combine, fan_in=2)
    assert job.selection.read().count() == 501
    expected_row = ("A", 2, day(0), day(3), "yes", NOON + timedelta(minutes=5))
    assert_same_rows(job.result().filter("include = 'yes'"), [expected_row])


def test_alerts_scan_one_month_of_closes_regardless_of_base_date(
    spark, tmp_path, folders_read
):
    panel = table(
        spark, "price_bars", closes("A", [1.0] * 20) + closes("B", [1.0] * 730)
    )
    job = PriceAlerts(spark, str(tmp_path / "job"), panel)
    source = Inbox(spark, tmp_path, "bar_feed")
    source.deliver(records((1, 0, 400, 3.0)))
    job.start(source.stream).awaitTermination()
    assert [name for name, _ in folders_read] == ["closes"]
    assert_same_rows(job.result().select("base_date", "ratio"), [(day(19), 3.0)])


def test_running_stream_updates_existing_candle(spark, tmp_path):
    job = HourlyCandles(spark, str(tmp_path / "job"))
    source = Inbox(spark, tmp_path, "bar_feed")
    query = job.start(source.stream, every="100 milliseconds")
    try:
        for batch in (
            records((1, 30, -1, 5.0)),
            records((1, 30, -1, 5.0), (2, 10, -1, 7.0)),
        ):
            source.deliver(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [("A", NOON, 2, 7.0, 7.0, 5.0, 5.0)])
