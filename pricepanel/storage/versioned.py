"""Versioned Parquet tables with atomic commits, for jobs that may be interrupted at any time.

Each change is a regular Spark write to a new version directory, committed by its ``_SUCCESS`` marker. Existing data is
never modified or deleted, so readers see a consistent snapshot, and writes are idempotent per version number. Version
numbers must increase monotonically, and each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pricepanel.functions.dates import month_number
from pricepanel.storage import filesystem
from pricepanel.storage.output import batch_file_listing, writer
from pricepanel.storage.scratch import cached

_VERSION_FOLDER_PATTERN = re.compile(
    r"v(?P<number>\d{19})(?:_tier(?P<tier>\d\d)_from(?P<first>\d+))?-\w+"
)
_PARTITION_COLUMN = "part"
_PARTITION_METADATA_FILE = "_partitions.json"


class Version(NamedTuple):
    """A committed version directory. A ``tier`` above 0 marks a compaction of versions ``first`` through ``number``."""

    number: int
    name: str
    first: int
    tier: int


def resolve_bucket_count(spark: SparkSession, root: str, default_count: int) -> int:
    """Return the ticker bucket count of the tables under ``root``, initializing it to ``default_count`` if unset."""
    if stored_count := filesystem.read_json(spark, f"{root}/_buckets.json"):
        return stored_count
    filesystem.write_json(spark, f"{root}/_buckets.json", default_count)
    return default_count


def month_bucket_partition(num_buckets: int, month: Column | None = None) -> Column:
    """Build a partition key from the month and ticker hash bucket, limiting write amplification from corrections."""
    month = month_number("trade_date") if month is None else month
    return month.cast("bigint") * num_buckets + pmod(
        xxhash64("ticker"), lit(num_buckets)
    )


@dataclass(frozen=True, eq=False)
class VersionStore:
    """Manages the numbered version directories under ``path``."""

    spark: SparkSession
    path: str

    def new_folder(self, number: int, suffix: str = "") -> str:
        """Return an output path for a version. Each attempt gets a unique path to isolate it from failed attempts."""
        return f"{self.path}/v{number:019d}{suffix}-{uuid.uuid4().hex[:8]}"

    def _folders(self) -> Iterator[Version]:
        for name in reversed(filesystem.list_child_names(self.spark, self.path)):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                yield Version(
                    int(match["number"]),
                    name,
                    int(match["first"] or match["number"]),
                    int(match["tier"] or 0),
                )

    def _is_finished(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{self.path}/{version.name}/_SUCCESS")

    def newest_first(self) -> Iterator[Version]:
        """Lazily yield committed versions, newest first, skipping those superseded by compaction."""
        covered_from = None
        for version in self._folders():
            if (
                covered_from is None or version.number < covered_from
            ) and self._is_finished(version):
                covered_from = version.first
                yield version

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        """Return the lowest valid number for a new version."""
        latest = self.latest()
        return latest.number + 1 if latest else 0


@dataclass(frozen=True, eq=False)
class _ParquetVersionStore(VersionStore):
    schema: StructType

    def _scan(self, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        with batch_file_listing(self.spark):
            rows = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        # limit(0) tells the optimizer that the relation is empty, so it can simplify downstream joins and unions.
        return rows if folders else rows.limit(0)


class AppendTable(_ParquetVersionStore):
    """An append-only table whose contents are the union of all versions."""

    def read(self, version_numbers: Collection[int] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        if version_numbers is None:
            return self._scan([version.name for version in self.newest_first()])
        selected = (
            version
            for version in self._folders()
            if version.tier == 0 and version.number in version_numbers
        )
        return self._scan(
            [version.name for version in selected if self._is_finished(version)]
        )

    def append(self, rows: DataFrame, number: int) -> None:
        """Append ``rows`` as version ``number``. No-op if the table has already reached that version."""
        if number >= self.next_number():
            writer(rows.select(*self.schema.names)).parquet(self.new_folder(number))

    def compact(
        self,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        fan_in: int = 8,
    ) -> None:
        """Compact the latest ``fan_in`` versions into the next tier with ``merge_fn``, as long as they share a tier.

        When called after every append, this keeps read and write amplification logarithmic in the number of appends.
        """
        while (
            len(latest := list(islice(self.newest_first(), fan_in))) == fan_in
            and latest[0].tier == latest[-1].tier
        ):
            folder = self.new_folder(
                latest[0].number,
                f"_tier{latest[0].tier + 1:02d}_from{latest[-1].first}",
            )
            rows = merge_fn(self._scan([version.name for version in latest])).select(
                *self.schema.names
            )
            writer(rows.hint("rebalance")).parquet(folder)

    def superseded_folders(self) -> list[str]:
        """List directories superseded by compaction. A retention job may delete them once no reader is using them."""
        active_versions = set(self.newest_first())
        superseded = (
            version
            for version in self._folders()
            if version not in active_versions and self._is_finished(version)
        )
        return [f"{self.path}/{version.name}" for version in superseded]


@dataclass(frozen=True, eq=False)
class MergeTable(_ParquetVersionStore):
    """A copy-on-write table. Each version stores the partitions it changed, and reads use the latest copy of each.

    ``partition`` must be a low-cardinality integer expression, such as a month number or hash bucket.
    """

    partition: Column

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or all by default. Later writes do not affect the result."""
        latest_versions = self._newest_copies()
        selected = (
            latest_versions
            if partitions is None
            else latest_versions.keys()
            & {f"{_PARTITION_COLUMN}={value}" for value in partitions}
        )
        return self._scan(
            [
                f"{latest_versions[partition]}/{partition}"
                for partition in sorted(selected)
            ]
        )

    def partitions(self) -> set[int]:
        """Return the values of all non-empty partitions."""
        return {
            int(name.removeprefix(f"{_PARTITION_COLUMN}="))
            for name in self._newest_copies()
        }

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {value for (value,) in rows.select(self.partition).distinct().collect()}

    def replace_partitions(self, rows: DataFrame, number: int) -> None:
        """Overwrite the partitions present in ``rows``. No-op if the table has already reached version ``number``."""
        if number >= self.next_number():
            # Rebalancing splits large partitions across tasks and writes each small one as a single file.
            rebalanced = rows.select(
                *self.schema.names, self.partition.alias(_PARTITION_COLUMN)
            ).hint("rebalance", _PARTITION_COLUMN)
            folder = self.new_folder(number)
            writer(rebalanced).partitionBy(_PARTITION_COLUMN).parquet(folder)
            filesystem.write_json(
                self.spark,
                f"{folder}/{_PARTITION_METADATA_FILE}",
                self._newest_copies(),
            )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        number: int,
    ) -> set[int]:
        """Overwrite the affected partitions with ``merge_fn(existing, updates)`` and return their partition values."""
        with cached(updates):
            affected_partitions = self.partitions_of(updates)
            if affected_partitions:
                self.replace_partitions(
                    merge_fn(self.read(affected_partitions), updates), number
                )
        return affected_partitions

    def superseded_folders(self) -> list[str]:
        """List superseded partition directories. A retention job may delete them once no reader is using them."""
        version_names = [version.name for version in self.newest_first()]
        copies = [
            (name, partition)
            for name in version_names
            for partition in self._partitions_in(name)
        ]
        latest_versions = self._newest_copies()
        return [
            f"{self.path}/{name}/{partition}"
            for name, partition in copies
            if name != latest_versions[partition]
        ]

    def _partitions_in(self, version_name: str) -> list[str]:
        children = filesystem.list_child_names(
            self.spark, f"{self.path}/{version_name}"
        )
        return [
            child for child in children if child.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _newest_copies(self) -> dict[str, str]:
        """Map each partition to its latest version. Every write saves this mapping to avoid listing older versions."""
        latest_versions: dict[str, str] = {}
        for name in (version.name for version in self.newest_first()):
            if saved_versions := filesystem.read_json(
                self.spark, f"{self.path}/{name}/{_PARTITION_METADATA_FILE}"
            ):
                return saved_versions | latest_versions
            latest_versions = (
                dict.fromkeys(self._partitions_in(name), name) | latest_versions
            )
        return latest_versions
