"""Resumable end-to-end pipeline that runs all stages under one output directory."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pricepanel.jobs import stages
from pricepanel.jobs.stages import StageResult
from pricepanel.operators.audit import stage_counts
from pricepanel.operators.manifest import summarize_files
from pricepanel.operators.panel import assemble_panel
from pricepanel.operators.records import filter_valid_records
from pricepanel.operators.returns import daily_returns
from pricepanel.operators.selection import HistoryRules, select_universe
from pricepanel.sources.csv_tables import scan_manifest, scan_selection
from pricepanel.sources.panels import scan_panel
from pricepanel.sources.ticker_store import PriceFolder
from pricepanel.storage import filesystem
from pricepanel.storage.output import pack_small_files
from pricepanel.storage.scratch import materialize, scratch_scope

STAGES = ("ingest", "select", "assemble", "returns")


class UnfinishedStageError(RuntimeError):
    """Raised when a required upstream stage has not completed."""


@dataclass(frozen=True)
class OutputLayout:
    """Output paths for a pipeline run."""

    manifest: str
    store: str
    selection: str
    missing: str
    panel: str
    returns: str
    progress: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Build the default layout under ``root``."""
        return cls(
            manifest=f"{root}/manifest.csv",
            store=f"{root}/bars",
            selection=f"{root}/selection.csv",
            missing=f"{root}/missing_tickers.csv",
            panel=f"{root}/panel.parquet",
            returns=f"{root}/returns.parquet",
            progress=f"{root}/_progress",
        )


class FullRun:
    """Pipeline that builds the returns panel from raw downloads for tickers with sufficient history.

    Each stage reads only persisted upstream output. A progress file tracks completed stages. Before a stage starts, it
    and all downstream stages are removed from that file, so partial or stale output is never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_root: str,
        rules: HistoryRules = HistoryRules(),
    ) -> None:
        self.spark = spark
        self.paths = OutputLayout.under(output_root)
        self.rules = rules

    def run(self, files: DataFrame, resume: bool = True) -> StageResult:
        """Run all stages on the downloads in ``files``, and return the returns panel and every stage's counts.

        An interrupted run resumes from its first incomplete stage, unless ``resume`` is false.
        """
        *upstream_stages, final_stage = STAGES[
            self._reusable_stages() if resume else 0 :
        ]
        for stage in upstream_stages:
            with scratch_scope(self.spark):
                self.run_stage(stage, files)
        return StageResult(self.run_stage(final_stage).table, self.counts())

    def run_stage(self, stage: str, files: DataFrame | None = None) -> StageResult:
        """Run one stage from persisted upstream output. Only ``ingest`` requires ``files``."""
        stage_index = STAGES.index(stage)
        upstream_progress = self._progress()[:stage_index]
        if len(upstream_progress) < stage_index:
            raise UnfinishedStageError(
                f"Cannot run {stage} before {STAGES[len(upstream_progress)]} has finished"
            )
        if stage == "ingest" and files is None:
            raise ValueError("The ingest stage needs the raw files")
        self._save_progress(upstream_progress)
        result = self._execute(stage, files)
        self._save_progress(
            [
                *upstream_progress,
                {"stage": stage, "counts": result.counts, "rules": repr(self.rules)},
            ]
        )
        return result

    def counts(self) -> dict[str, int]:
        """Return the counts reported by completed stages."""
        return {
            name: count
            for entry in self._progress()
            for name, count in entry["counts"].items()
        }

    def audit(self) -> DataFrame:
        """Compute counts for each output. Requires a completed ``select``; incomplete stages are treated as empty."""
        spark = self.spark
        paths = self.paths
        completed = {entry["stage"] for entry in self._progress()}
        if "select" not in completed:
            raise UnfinishedStageError("Cannot audit a run before select has finished")
        bars = PriceFolder(spark, paths.store).bars()
        panel = (
            scan_panel(spark, paths.panel) if "assemble" in completed else bars.limit(0)
        )
        returns = (
            scan_panel(spark, paths.returns)
            if "returns" in completed
            else bars.limit(0)
        )
        manifest = scan_manifest(spark, paths.manifest)
        selection = scan_selection(spark, paths.selection)
        with pack_small_files(spark):
            return stage_counts(manifest, bars, selection, panel, returns)

    def _execute(self, stage: str, files: DataFrame | None) -> StageResult:
        spark, paths = self.spark, self.paths
        if stage == "ingest":
            return stages.ingest(files, paths.manifest, paths.store)
        if stage == "select":
            return stages.select(
                scan_manifest(spark, paths.manifest), paths.selection, self.rules
            )
        if stage == "assemble":
            prices = PriceFolder(spark, paths.store)
            selection = scan_selection(spark, paths.selection)
            return stages.assemble(prices, selection, paths.panel, paths.missing)
        return stages.compute_returns(scan_panel(spark, paths.panel), paths.returns)

    def _reusable_stages(self) -> int:
        """Count the stages an interrupted run can skip. Changed rules invalidate ``select`` and downstream stages."""
        completed = self._progress()
        if len(completed) == len(STAGES):
            return 0
        for stage_index, entry in enumerate(completed):
            if entry["stage"] == "select" and entry["rules"] != repr(self.rules):
                return stage_index
        return len(completed)

    def _progress(self) -> list[dict]:
        return filesystem.read_json(self.spark, self.paths.progress) or []

    def _save_progress(self, completed: list[dict]) -> None:
        filesystem.write_json(self.spark, self.paths.progress, completed)


def returns_from_downloads(
    files: DataFrame, rules: HistoryRules = HistoryRules()
) -> DataFrame:
    """Compute the same returns panel as :class:`FullRun` without writing its CSV files or panels."""
    records = stages.parse_downloads(files)
    selection = select_universe(summarize_files(records), rules)
    return daily_returns(
        materialize(assemble_panel(filter_valid_records(records), selection), "panel")
    )
