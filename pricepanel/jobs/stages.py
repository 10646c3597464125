"""Pipeline stages from raw downloads to the returns panel. Each persists its result and reports its counts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from pricepanel.operators.audit import audit_selection_list, skip_report
from pricepanel.operators.manifest import (
    build_manifest,
    join_manifest_payloads,
    get_listed_files,
    summarize_files,
)
from pricepanel.operators.panel import require_nonempty
from pricepanel.operators.payloads import parse_documents
from pricepanel.operators.price_files import PriceFiles
from pricepanel.operators.records import (
    filter_valid_records,
    is_valid_bar,
    is_object,
    read_records,
    extract_records,
    drop_json_columns,
)
from pricepanel.operators.returns import daily_returns
from pricepanel.operators.selection import (
    HistoryRules,
    select_universe,
    selected_tickers,
)
from pricepanel.schemas import BAR_COLUMNS
from pricepanel.session import session_defaults
from pricepanel.sources.csv_tables import (
    CSV_DIALECT,
    scan_manifest,
    scan_selection,
    write_manifest,
    write_selection,
)
from pricepanel.sources.folders import Folder
from pricepanel.sources.panels import scan_panel, write_panel, write_returns
from pricepanel.sources.ticker_store import TickerStore
from pricepanel.storage.output import pack_small_files, replace_output
from pricepanel.storage.scratch import cached, materialize, materialize_with_counts

logger = logging.getLogger(__name__)

# A default-sized input partition takes minutes to parse, leaving most cores idle while straggler tasks finish.
# Each row holds an entire file, so the default batch size of 4096 rows can exhaust the heap.
_SHORT_PARSING_TASKS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}


class StageResult(NamedTuple):
    """The output table and counts of a pipeline stage."""

    table: DataFrame
    counts: dict[str, int]


def _report_stage_result(stage: str, table: DataFrame, **counts: int) -> StageResult:
    logger.info("%s: %s", stage, counts)
    return StageResult(table, counts)


def parse_downloads(files: DataFrame) -> DataFrame:
    """Parse downloads into a scratch table of typed records, so multiple outputs share a single JSON parse."""
    with session_defaults(files.sparkSession, _SHORT_PARSING_TASKS):
        return materialize(drop_json_columns(read_records(files)), "records")


def replace_tickers(records: DataFrame, store_dir: str) -> StageResult:
    """Overwrite the stored bars of every ticker with a JSON object in ``records``, even if it has no valid bars.

    The result table lists the replaced tickers.
    """
    bar_counts = (
        records.filter(is_object())
        .groupBy("ticker")
        .agg(count_if(is_valid_bar()).alias("bars"))
    )
    has_no_bars = col("bars") == 0
    store = TickerStore(records.sparkSession, store_dir)
    bar_counts, counts = materialize_with_counts(
        bar_counts, "replaced", tickers=lit(True), bars=col("bars"), emptied=has_no_bars
    )
    store.replace(filter_valid_records(records))
    if counts.pop("emptied"):
        store.clear(bar_counts.filter(has_no_bars))
    return StageResult(bar_counts.select("ticker"), counts)


def profile(files: DataFrame, manifest_path: str) -> StageResult:
    """Profile the downloads and write only the manifest."""
    file_count = write_manifest(build_manifest(files), manifest_path)
    return _report_stage_result(
        "profile", scan_manifest(files.sparkSession, manifest_path), files=file_count
    )


def normalize(
    files: DataFrame | Folder, manifest: DataFrame, store_dir: str, report_path: str
) -> StageResult:
    """Store bars from the files marked ``has_data`` in the manifest, using the manifest's tickers.

    No other file is opened or parsed. The result table, also written as CSV, contains the ``outcome`` of each
    listed file. The counts include the number of files per outcome.
    """
    spark = manifest.sparkSession
    if isinstance(files, Folder):
        listed_files = files.read(
            join_manifest_payloads(manifest, files.list_files(spark))
        )
    else:
        listed_files = join_manifest_payloads(manifest, files)
    records = materialize(
        drop_json_columns(extract_records(parse_documents(listed_files))), "records"
    )
    write_counts = replace_tickers(records, store_dir).counts

    report = materialize(skip_report(manifest, records), "skip-report")
    replace_output(report.orderBy("relative_path"), report_path, "csv", **CSV_DIALECT)
    return _report_stage_result(
        "normalize",
        report,
        **write_counts,
        **dict(sorted(report.groupBy("outcome").count().collect())),
    )


def ingest(files: DataFrame, manifest_path: str, store_dir: str) -> StageResult:
    """Write the manifest and the bars of its files, parsing each download once. The result table contains the bars.

    The manifest is read back and compared with the parsed results file by file. It is joined to the records only if
    they differ.
    """
    records = parse_downloads(files)
    manifest = materialize(summarize_files(records), "manifest")
    file_count = write_manifest(manifest, manifest_path)
    reloaded_manifest = scan_manifest(files.sparkSession, manifest_path)
    if (
        not get_listed_files(manifest)
        .subtract(get_listed_files(reloaded_manifest))
        .isEmpty()
    ):
        logger.warning(
            "%s does not read back as it was written, and is followed as it reads",
            manifest_path,
        )
        records = materialize(
            join_manifest_payloads(reloaded_manifest, records), "listed-records"
        )
    write_counts = replace_tickers(records, store_dir).counts
    return _report_stage_result(
        "ingest",
        filter_valid_records(records).select(*BAR_COLUMNS),
        files=file_count,
        **write_counts,
    )


def select(
    manifest: DataFrame, selection_path: str, rules: HistoryRules = HistoryRules()
) -> StageResult:
    """Write the ranked candidates, flagging whether each meets the history rules."""
    candidate_count = write_selection(select_universe(manifest, rules), selection_path)
    return _report_stage_result(
        "select",
        scan_selection(manifest.sparkSession, selection_path),
        candidates=candidate_count,
    )


def audit_selection(selection: DataFrame, listings: DataFrame) -> StageResult:
    """Validate a manual selection before assembly, counting tickers that fail each check and entries with no ticker."""
    failure_conditions = {
        "conflicting": col("conflicting"),
        "unclear": col("unclear_entries") > 0,
        "unlisted": ~col("listed"),
    }
    audit, counts = materialize_with_counts(
        audit_selection_list(selection, listings),
        "selection-audit",
        **failure_conditions,
    )
    if null_ticker_count := selection.filter(isnull("ticker")).count():
        logger.warning(
            "%d entries of the selection list have no ticker", null_ticker_count
        )
    return _report_stage_result(
        "audit", audit, **counts, without_ticker=null_ticker_count
    )


def assemble(
    prices: PriceFiles, selection: DataFrame, panel_path: str, missing_path: str
) -> StageResult:
    """Write the selected tickers' bars as one sorted panel, and list tickers with no price file in a CSV.

    Raises:
        EmptyPanelError: if no selected ticker has a file, in which case nothing is written.
    """
    selected = selected_tickers(selection)
    has_file = isnotnull("has_file")
    file_status = selected.join(
        prices.having_file(selected).withColumn("has_file", lit(True)), "ticker", "left"
    )
    tickers, counts = materialize_with_counts(
        file_status, "selected-tickers", selected=lit(True), missing=~has_file
    )
    available_tickers = require_nonempty(tickers.filter(has_file))

    if replace_output(
        tickers.filter(~has_file).select("ticker"), missing_path, "csv", **CSV_DIALECT
    ):
        logger.warning(
            "%d selected tickers have no price file; they are listed in %s",
            counts["missing"],
            missing_path,
        )
    # Cache to avoid repeating the expensive CSV parse: sorting scans its input twice, once for sampling.
    with pack_small_files(selection.sparkSession), cached(
        prices.bars(available_tickers)
    ) as panel:
        row_count = write_panel(panel, panel_path)
    return _report_stage_result(
        "assemble",
        scan_panel(selection.sparkSession, panel_path),
        **counts,
        panel=row_count,
    )


def compute_returns(
    panel: DataFrame,
    returns_path: str,
    fill_nulls: bool = True,
    dates_as_timestamps: bool = False,
) -> StageResult:
    """Write the panel with each bar's simple and log return."""
    row_count = write_returns(
        daily_returns(panel, fill_nulls), returns_path, dates_as_timestamps
    )
    return _report_stage_result(
        "returns", scan_panel(panel.sparkSession, returns_path), returns=row_count
    )
