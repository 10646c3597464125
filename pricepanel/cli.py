"""Run the stages over a download folder, keep their output current, or run a ready-made query."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricepanel.jobs import stages, upkeep
from pricepanel.jobs.full_run import STAGES, FullRun, UnfinishedStageError
from pricepanel.operators.panel import EmptyPanelError, preview_rows
from pricepanel.operators.returns import ticker_returns
from pricepanel.operators.selection import HistoryRules
from pricepanel.plans.catalog import catalog
from pricepanel.schemas import BAR_FEED_SCHEMA, INPUT_TABLE_SCHEMAS, RETURN_COLUMNS
from pricepanel.session import build_session
from pricepanel.sources.csv_tables import (
    MissingColumnError,
    scan_manifest,
    scan_selection,
)
from pricepanel.sources.folders import Folder, scan_raw_files
from pricepanel.sources.panels import scan_panel
from pricepanel.sources.tables import load_panel, stream_table
from pricepanel.sources.ticker_store import PriceFolder
from pricepanel.storage.output import store_table
from pricepanel.streaming.coverage import FetchBursts, LiveUniverse
from pricepanel.streaming.ingest import (
    CleanFeed,
    FolderIngest,
    RawIngest,
    create_trigger_stream,
)
from pricepanel.streaming.prices import HourlyCandles, LiveReturns, PriceAlerts

Counts = dict[str, int]

_STREAM_JOBS = {
    "downloads": RawIngest,
    "feed": CleanFeed,
    "returns": LiveReturns,
    "candles": HourlyCandles,
    "alerts": PriceAlerts,
    "universe": LiveUniverse,
    "bursts": FetchBursts,
}


def _build_history_rules(options: argparse.Namespace) -> HistoryRules:
    return HistoryRules(options.min_rows, options.latest_start, options.min_span_days)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Write the manifest of a download folder, then its bars as CSV per ticker."""
    return stages.ingest(
        scan_raw_files(spark, options.downloads), options.manifest, options.store
    ).counts


def _normalize(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Store the bars of the files that an edited manifest lists, and report what became of each."""
    manifest = scan_manifest(spark, options.manifest)
    return stages.normalize(
        Folder.at(spark, options.downloads), manifest, options.store, options.report
    ).counts


def _watch(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Start or resume ingesting the downloads that land in a folder."""
    job = FolderIngest(spark, options.output, options.downloads)
    job.start(create_trigger_stream(spark), options.every).awaitTermination()
    return {"files": job.manifest.read().count(), "bars": job.result().count()}


def _audit_selection(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Check a hand-kept selection against a Parquet table of listings, and store the findings."""
    listings = spark.read.schema(INPUT_TABLE_SCHEMAS["listings"]).parquet(
        options.listings
    )
    audit, counts = stages.audit_selection(
        scan_selection(spark, options.selection), listings
    )
    store_table(audit, options.output)
    return counts


def _select(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Flag the downloads in a manifest that have enough history."""
    return stages.select(
        scan_manifest(spark, options.manifest),
        options.selection,
        _build_history_rules(options),
    ).counts


def _assemble(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Combine the selected tickers' CSV files into one Parquet panel."""
    prices = PriceFolder(spark, options.prices)
    selection = scan_selection(spark, options.selection)
    missing_path = options.missing or f"{options.panel.rstrip('/')}.missing.csv"
    return stages.assemble(prices, selection, options.panel, missing_path).counts


def _returns(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Add simple and log returns to a panel."""
    panel = scan_panel(spark, options.panel)
    return stages.compute_returns(
        panel, options.returns, not options.no_fill, options.timestamps
    ).counts


def _run(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Run all four stages under one output folder, taking up a stopped run where it ended."""
    run = FullRun(spark, options.output, _build_history_rules(options))
    files = (
        scan_raw_files(spark, options.downloads)
        if options.only in (None, "ingest")
        else None
    )
    return (
        run.run_stage(options.only, files)
        if options.only
        else run.run(files, resume=not options.restart)
    ).counts


def _count_changes(report: DataFrame) -> Counts:
    return dict(report.groupBy("change").count().orderBy("change").collect())


def _update_manifest(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Add a version to a download folder's manifests, reading only new and changed files."""
    return _count_changes(
        upkeep.ManifestHistory(spark, options.manifests).update_from_folder(
            options.downloads
        )
    )


def _merge_feed(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Merge a Parquet file or folder of feed records into a stored panel."""
    stored = upkeep.StoredPanel(spark, options.stored_panel)
    if options.initial:
        stored.create(scan_panel(spark, options.initial))
    return _count_changes(
        stored.merge_feed(spark.read.schema(BAR_FEED_SCHEMA).parquet(options.feed))
    )


def _extend_returns(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Add the returns of newly loaded bars to stored returns."""
    added = upkeep.StoredReturns(spark, options.stored_returns).extend(
        scan_panel(spark, options.bars), options.load
    )
    return {"returns": added.count()}


def _stream(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Start or resume a stream over a folder of input tables."""
    fixed_inputs = (
        [load_panel(spark, options.tables)] if options.job == "alerts" else []
    )
    job = _STREAM_JOBS[options.job](spark, options.output, *fixed_inputs)
    source = stream_table(
        spark, options.tables, "raw_files" if options.job == "downloads" else "bar_feed"
    )
    job.start(source, options.every).awaitTermination()
    return {"rows": job.result().count()}


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of a stored panel, or of one ticker in it."""
    panel = scan_panel(spark, options.panel)
    if options.ticker:
        panel = panel.filter(panel["ticker"] == options.ticker)
    first_rows = preview_rows(panel, options.rows)
    if options.ticker and set(RETURN_COLUMNS) <= set(panel.columns):
        first_rows = ticker_returns(first_rows, options.ticker)
    first_rows.show(options.rows)


def _query(spark: SparkSession, options: argparse.Namespace) -> Counts | None:
    """Run a ready-made query over a folder of input tables, and show or store its result."""
    result = catalog()[options.name](spark, options.tables)
    if options.output:
        return {"rows": store_table(result, options.output).count()}
    result.show(options.rows, truncate=40)
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricepanel", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the configured cluster",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        handler: Callable, *positionals: str, with_rules: bool = False
    ) -> argparse.ArgumentParser:
        title = handler.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(
            title, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        for name in positionals:
            added.add_argument(name)
        if with_rules:
            added.add_argument(
                "--min-rows",
                type=int,
                default=HistoryRules.min_rows,
                help="fewest raw records",
            )
            added.add_argument(
                "--latest-start",
                type=date.fromisoformat,
                help="date by which history must have begun",
            )
            added.add_argument(
                "--min-span-days",
                type=int,
                help="fewest days from the first date to the last",
            )
        return added

    command(_ingest, "downloads", "manifest", "store")
    command(_normalize, "downloads", "manifest", "store", "report")
    command(_select, "manifest", "selection", with_rules=True)
    command(_audit_selection, "selection", "listings", "output")

    assemble = command(_assemble, "prices", "selection", "panel")
    assemble.add_argument(
        "--missing",
        help="where to list the tickers without a file; by default beside the panel",
    )

    returns = command(_returns, "panel", "returns")
    returns.add_argument(
        "--no-fill", action="store_true", help="do not carry closes over null ones"
    )
    returns.add_argument(
        "--timestamps", action="store_true", help="store dates as midnight timestamps"
    )

    run = command(_run, "downloads", "output", with_rules=True)
    run.add_argument(
        "--only",
        choices=STAGES,
        help="run one stage from the stored output of those before it",
    )
    run.add_argument(
        "--restart",
        action="store_true",
        help="start from the first stage even after a stop",
    )

    command(_update_manifest, "downloads", "manifests")

    merge_feed = command(_merge_feed, "feed", "stored_panel")
    merge_feed.add_argument(
        "--initial", help="the panel to start from, if none is stored yet"
    )

    extend_returns = command(_extend_returns, "bars", "stored_returns")
    extend_returns.add_argument(
        "--load", type=int, required=True, help="a rising number, such as 20200131"
    )

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("tables")
    stream.add_argument("output")
    for streaming in stream, command(_watch, "downloads", "output"):
        streaming.add_argument(
            "--every", help='keep running with a batch this often, such as "1 minute"'
        )

    preview = command(_preview, "panel")
    preview.add_argument("--ticker")
    preview.add_argument("--rows", type=int, default=10)

    query = command(_query)
    query.add_argument(
        "name",
        choices=catalog(),
        metavar="name",
        help="one of those that the queries command lists",
    )
    query.add_argument("tables")
    query.add_argument(
        "--output",
        help="store the result as Parquet at this new path instead of showing it",
    )
    query.add_argument("--rows", type=int, default=20)

    commands.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print its counts as JSON."""
    options = _build_parser().parse_args(arguments)
    if options.command == "queries":
        for name, query in catalog().items():
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pricepanel").setLevel(logging.INFO)
    try:
        counts = options.handler(
            SparkSession.getActiveSession() or build_session(options.cores), options
        )
    except (
        FileNotFoundError,
        FileExistsError,
        MissingColumnError,
        EmptyPanelError,
        UnfinishedStageError,
    ) as problem:
        raise SystemExit(f"pricepanel: {problem}") from problem
    if counts is not None:
        print(json.dumps(counts))
