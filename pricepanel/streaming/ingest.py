"""Streaming jobs that validate incoming data and append it to tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from pricepanel.functions.paths import is_download
from pricepanel.operators.feed import validate_feed
from pricepanel.operators.manifest import summarize_files
from pricepanel.operators.records import (
    filter_valid_records,
    read_records,
    drop_json_columns,
)
from pricepanel.schemas import (
    BAR_FEED_SCHEMA,
    BARS_SCHEMA,
    BIGINT,
    INT,
    MANIFEST_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from pricepanel.sources.folders import Folder
from pricepanel.sources.tables import repartition_files
from pricepanel.storage.scratch import cached
from pricepanel.storage.versioned import AppendTable
from pricepanel.streaming.base import DeduplicatedFeedJob, StreamJob


class RawIngest(StreamJob):
    """Append each download's valid records to ``bars`` and record every file, even invalid ones, in ``manifest``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.bars = AppendTable(
            spark,
            f"{root}/bars",
            schema(schema(relative_path=STRING, position=INT), BARS_SCHEMA),
        )
        self.manifest = AppendTable(spark, f"{root}/manifest", MANIFEST_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("relative_path", "filesize_bytes", "content")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            drop_json_columns(read_records(repartition_files(batch)))
        ) as records:
            self.bars.append(filter_valid_records(records), batch_id)
            self.manifest.append(summarize_files(records), batch_id)
        self.bars.compact()
        self.manifest.compact()

    def result(self) -> DataFrame:
        return self.bars.read()


class FolderIngest(RawIngest):
    """Ingest downloads from a landing directory. Files must be fully written before they are moved there.

    Spark's file source skips empty and hidden files, so this job is driven by :func:`create_trigger_stream` and lists
    the directory itself. Each batch first records its files in ``arrivals``, so a replay processes the same files.
    """

    def __init__(self, spark: SparkSession, root: str, location: str) -> None:
        super().__init__(spark, root)
        self.folder = Folder.at(spark, location)
        self.arrivals = AppendTable(
            spark,
            f"{root}/arrivals",
            schema(relative_path=STRING, filesize_bytes=BIGINT),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        downloads = self.folder.list_files(self.spark).filter(
            is_download(col("relative_path"))
        )
        with cached(
            downloads.join(self.arrivals.read(), "relative_path", "left_anti")
        ) as new_files:
            if not new_files.isEmpty():
                self.arrivals.append(new_files, batch_id)
        if self.manifest.next_number() < self.arrivals.next_number():
            super().store_batch(
                self.folder.read(self.arrivals.read([batch_id])), batch_id
            )
        self.arrivals.compact()


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, to drive jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


class CleanFeed(DeduplicatedFeedJob):
    """Deduplicate the feed, writing valid records to ``records`` and invalid ones to ``quarantine`` with a reason."""

    def __init__(
        self, spark: SparkSession, root: str, max_lateness: str | None = None
    ) -> None:
        super().__init__(spark, root, max_lateness)
        record_schema = schema(
            schema(record_id=BIGINT, fetched_at=TIMESTAMP), BARS_SCHEMA
        )
        self.records = AppendTable(spark, f"{root}/records", record_schema)
        self.quarantine = AppendTable(
            spark, f"{root}/quarantine", schema(BAR_FEED_SCHEMA, reason=STRING)
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return validate_feed(self.first_deliveries(source))

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid_count, invalid_count = batch.agg(
                count_if(isnull("reason")), count("reason")
            ).first()
            if valid_count:
                self.records.append(batch.filter(isnull("reason")), batch_id)
            if invalid_count:
                self.quarantine.append(batch.filter(isnotnull("reason")), batch_id)
        self.records.compact()
        self.quarantine.compact()

    def result(self) -> DataFrame:
        return self.records.read()
