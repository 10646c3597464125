"""Incremental updates to stored outputs. Every job is safe to rerun after an interruption."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from pricepanel.jobs.stages import parse_downloads, replace_tickers
from pricepanel.operators.feed import (
    get_latest_records,
    merge_winners,
    usable_records,
    with_null_feed_metadata,
)
from pricepanel.operators.manifest import build_manifest, manifest_changes
from pricepanel.operators.returns import daily_returns, get_series_tails
from pricepanel.schemas import (
    BAR_COLUMNS,
    BARS_SCHEMA,
    BIGINT,
    DATE,
    DOUBLE,
    MANIFEST_SCHEMA,
    RETURNS_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from pricepanel.sources.csv_tables import scan_manifest, write_manifest
from pricepanel.sources.folders import Folder
from pricepanel.sources.ticker_store import scan_price_csvs
from pricepanel.storage.scratch import materialize
from pricepanel.storage.versioned import (
    AppendTable,
    MergeTable,
    VersionStore,
    month_bucket_partition,
    resolve_bucket_count,
)


def refresh_store(files: DataFrame, store_dir: str) -> DataFrame:
    """Overwrite the downloaded tickers in a per-ticker store and return the store's full contents.

    Empty, invalid and unreadable downloads are skipped. Each bar's ``origin`` is ``new`` or ``kept``.
    """
    replaced = replace_tickers(parse_downloads(files), store_dir).table.select(
        "ticker", lit("new").alias("origin")
    )
    return (
        scan_price_csvs(files.sparkSession, store_dir)
        .join(replaced, "ticker", "left")
        .fillna({"origin": "kept"})
    )


class ManifestHistory:
    """Versioned manifests of a download folder. Updates add a version, so a failure cannot corrupt the current one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = VersionStore(spark, root)

    def current(self) -> DataFrame:
        """Return the latest committed manifest, or an empty one if none exists."""
        spark = self._versions.spark
        latest = self._versions.latest()
        if latest is None:
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        return scan_manifest(spark, f"{self._versions.path}/{latest.name}")

    def update(self, files: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """Write a new manifest version, parsing only downloads that are new or have changed size.

        Args:
            files: the current downloads.
            stored: the baseline manifest. Defaults to the current version.

        Returns:
            One row per path in either input, with its ``change``: new, changed, same or gone. Deleted files are
            omitted from the written manifest.
        """
        return self._update(
            files, lambda pending: pending, self.current() if stored is None else stored
        )

    def update_from_folder(self, location: str) -> DataFrame:
        """Update the manifest from a download folder, like :meth:`update`, without opening unchanged files."""
        folder = Folder.at(self._versions.spark, location)
        return self._update(
            folder.list_files(self._versions.spark), folder.read, self.current()
        )

    def _update(
        self,
        files: DataFrame,
        load_content: Callable[[DataFrame], DataFrame],
        stored: DataFrame,
    ) -> DataFrame:
        changes = manifest_changes(files, stored)
        needs_parsing = col("change").isin("new", "changed")
        # Materialize so Spark knows the list's size and can broadcast it if small, avoiding a shuffle of file content.
        pending = materialize(
            changes.filter(needs_parsing).select("relative_path", "change"),
            "pending-files",
        )
        profiled = build_manifest(
            load_content(files.join(pending, "relative_path", "left_semi"))
        )
        report = changes.filter(~needs_parsing).unionByName(
            profiled.join(pending, "relative_path")
        )
        report = materialize(report, "manifest-changes")
        current_files = report.filter(col("change") != "gone")
        write_manifest(
            current_files, self._versions.new_folder(self._versions.next_number())
        )
        return report


class StoredPanel:
    """Long-format panel table that supports upserts from feeds.

    Each month is partitioned into ``buckets`` by ticker, and a merge rewrites only the affected partitions. Choose a
    bucket count that gives partitions of a few hundred megabytes. The count is persisted when the table is created.
    """

    _SCHEMA = schema(BARS_SCHEMA, fetched_at=TIMESTAMP, record_id=BIGINT, change=STRING)

    def __init__(self, spark: SparkSession, root: str, buckets: int = 4) -> None:
        self.table = MergeTable(
            spark,
            root,
            self._SCHEMA,
            month_bucket_partition(resolve_bucket_count(spark, root, buckets)),
        )

    def create(self, panel: DataFrame) -> None:
        """Write the initial bars. This is a no-op if the table is already initialized."""
        self.table.replace_partitions(
            with_null_feed_metadata(panel).withColumn("change", lit("kept")), number=0
        )

    def bars(self) -> DataFrame:
        """Read the current panel."""
        return self.table.read().select(*BAR_COLUMNS)

    def merge_feed(self, feed: DataFrame) -> DataFrame:
        """Atomically upsert the latest valid record for each ticker and trading session.

        Returns the updated panel, with this merge's effect on each bar in ``change``: inserted, updated or kept.
        """
        table = self.table
        affected_partitions = table.merge(
            get_latest_records(usable_records(feed)), merge_winners, table.next_number()
        )
        change = when(
            table.partition.isin(affected_partitions), col("change")
        ).otherwise("kept")
        return table.read().select(*BAR_COLUMNS, change.alias("change"))


class StoredReturns:
    """Append-only returns panel built from incremental loads.

    Each ticker's latest bars are checkpointed with every load, so the next load neither reads nor rewrites history.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._returns = AppendTable(spark, f"{root}/returns", RETURNS_SCHEMA)
        self._tails = AppendTable(
            spark, f"{root}/tails", schema(ticker=STRING, trade_date=DATE, close=DOUBLE)
        )

    def read(self) -> DataFrame:
        """Read the returns from all committed loads."""
        return self._returns.read()

    def extend(self, bars: DataFrame, load: int) -> DataFrame:
        """Append returns for newly loaded bars and return those rows. Rerunning a committed load is a no-op.

        Args:
            bars: the new bars, each dated after its ticker's latest stored bar.
            load: the load's sequence number, which must be strictly increasing.
        """
        if load >= self._returns.next_number():
            latest_bars = self._current_tails()
            _validate_append_order(bars, latest_bars)
            series = bars.unionByName(
                latest_bars.withColumn("is_tail", lit(True)), allowMissingColumns=True
            )
            self._returns.append(daily_returns(series).filter(isnull("is_tail")), load)
            self._current_tails()
        elif all(version.number != load for version in self._returns.newest_first()):
            raise ValueError(
                f"Load {load} cannot follow load {self._returns.latest().number}"
            )
        return self._returns.read([load])

    def _current_tails(self) -> DataFrame:
        """Return each ticker's latest bars, first updating the checkpoint if it is behind the last committed load."""
        checkpointed_load = self._tails.next_number() - 1
        last_load = self._returns.next_number() - 1
        if checkpointed_load < last_load:
            new_bars = self._returns.read(
                range(checkpointed_load + 1, last_load + 1)
            ).select(*self._tails.schema.names)
            self._tails.append(
                get_series_tails(self._tails.read([checkpointed_load]).union(new_bars)),
                last_load,
            )
        return self._tails.read([last_load])


def _validate_append_order(bars: DataFrame, latest_bars: DataFrame) -> None:
    start_dates = bars.groupBy("ticker").agg(F.min("trade_date").alias("first_new"))
    if (
        overlap := start_dates.join(latest_bars, "ticker")
        .filter(col("first_new") <= col("trade_date"))
        .first()
    ):
        raise ValueError(
            f"The new bar of {overlap.ticker} on {overlap.first_new} is not after its stored ones"
        )
