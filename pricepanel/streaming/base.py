"""Base classes for streaming jobs: checkpointing, deduplication and exactly-once output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricepanel.session import session_defaults
from pricepanel.storage.scratch import scratch_scope

# Keep deduplication state on disk rather than on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``root``.

    Spark checkpoints to ``root/checkpoint`` and replays the last micro-batch after an interruption. The batch ID is
    used as the table version number, which makes writes idempotent and guarantees exactly-once output.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede the sink."""

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables. The batch must be fully consumed, even on replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every`` (e.g. "1 minute"), or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        sink = self.prepare(source).writeStream.foreachBatch(self._store_and_tidy)
        with session_defaults(self.spark, _ROCKSDB_STATE_CONFIG):
            return (
                sink.option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return :meth:`result`."""
        self.start(source).awaitTermination()
        return self.result()

    def _store_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, then delete its intermediate tables so they don't accumulate in long-running streams."""
        with scratch_scope(self.spark):
            self.store_batch(batch, batch_id)


class DeduplicatedFeedJob(StreamJob, ABC):
    """Base class for bar feed jobs that require deduplicated input.

    By default, all record IDs are kept in state, so late records are never dropped. Setting ``max_lateness``
    (e.g. "30 days") bounds the state with a watermark, at the cost of dropping records that arrive later than that.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_lateness: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.max_lateness = max_lateness

    def first_deliveries(self, feed: DataFrame) -> DataFrame:
        """Deduplicate the feed. State is keyed by record ID, so a high-volume ticker does not cause skew."""
        if self.max_lateness is None:
            return feed.dropDuplicates(["record_id"])
        return feed.withWatermark("fetched_at", self.max_lateness).dropDuplicates(
            ["record_id", "fetched_at"]
        )
