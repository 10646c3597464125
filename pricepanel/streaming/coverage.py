"""Streaming jobs that monitor feed coverage per ticker."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    floor,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    unix_micros,
)
from pyspark.sql.types import ArrayType

from pricepanel.functions.dates import utc_day_number
from pricepanel.functions.text import yes_or_no
from pricepanel.operators.feed import session_date
from pricepanel.operators.series import ticker_window
from pricepanel.schemas import BIGINT, DATE, STRING, TIMESTAMP, schema
from pricepanel.storage.scratch import cached
from pricepanel.storage.versioned import AppendTable, MergeTable
from pricepanel.streaming.base import DeduplicatedFeedJob


class LiveUniverse(DeduplicatedFeedJob):
    """Track each ticker's record count, date range and the time at which it reached ``min_rows`` records.

    A late record can move that time earlier, so each row stores the ticker's ``min_rows`` earliest fetch times.
    ``min_rows`` must not change after the first run. A batch updates tickers across the whole table, so its upserts are
    appended and merged with existing rows on read or during compaction.
    """

    _SCHEMA = schema(
        ticker=STRING,
        rows=BIGINT,
        start_date=DATE,
        end_date=DATE,
        include=STRING,
        qualified_at=TIMESTAMP,
        earliest=ArrayType(TIMESTAMP),
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_rows: int = 50,
        max_lateness: str | None = None,
    ) -> None:
        super().__init__(spark, root, max_lateness)
        self.min_rows = min_rows
        self.selection = AppendTable(spark, f"{root}/selection", self._SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.first_deliveries(
            source.select(
                "record_id", "fetched_at", "ticker", session_date().alias("date")
            )
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            counts = batch.groupBy("ticker").agg(
                count("*").alias("rows"),
                F.min("date").alias("start_date"),
                F.max("date").alias("end_date"),
            )
            # Spark applies this limit before the shuffle, so a skewed ticker's rows never all land in one task.
            earliest_fetches = (
                batch.withColumn(
                    "place", row_number().over(ticker_window().orderBy("fetched_at"))
                )
                .filter(col("place") <= self.min_rows)
                .select("ticker", array("fetched_at").alias("earliest"))
            )
            self.selection.append(
                self._combine(
                    counts.unionByName(earliest_fetches, allowMissingColumns=True)
                ),
                batch_id,
            )
            # The state store requires the batch to be fully consumed, even on a replay that skips the append.
            batch.count()
        self.selection.compact(self._combine)

    def _combine(self, partial_aggregates: DataFrame) -> DataFrame:
        ticker_stats = partial_aggregates.groupBy("ticker").agg(
            F.sum("rows").alias("rows"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.slice(
                sort_array(flatten(collect_list("earliest"))), 1, self.min_rows
            ).alias("earliest"),
        )
        return ticker_stats.withColumns(
            {
                "include": yes_or_no(col("rows") >= self.min_rows),
                "qualified_at": get("earliest", self.min_rows - 1),
            }
        )

    def result(self) -> DataFrame:
        return self._combine(self.selection.read()).drop("earliest")


def _aggregate_time_range(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("records").alias("records"),
    )


class FetchBursts(DeduplicatedFeedJob):
    """Sessionize each ticker's records into bursts separated by more than ``max_gap``.

    Records in the same tumbling window (slot) of that length always share a burst. The job stores each slot's first
    and last timestamp and record count, updating them for late records, and merges slots with short gaps into bursts.
    """

    _SCHEMA = schema(
        ticker=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, records=BIGINT
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_gap: timedelta = timedelta(minutes=30),
        max_lateness: str | None = None,
    ) -> None:
        super().__init__(spark, root, max_lateness)
        self.silence_us = max_gap // timedelta(microseconds=1)
        self.slots = MergeTable(
            spark, f"{root}/slots", self._SCHEMA, utc_day_number("first_at")
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.first_deliveries(source.select("record_id", "fetched_at", "ticker"))

    def _by_slot(self, intervals: DataFrame) -> DataFrame:
        slot = floor(unix_micros("first_at") / self.silence_us)
        return _aggregate_time_range(
            intervals.groupBy("ticker", self.slots.partition, slot)
        ).select(*self._SCHEMA.names)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        record_intervals = batch.select(
            "ticker", "fetched_at", "fetched_at", lit(1)
        ).toDF(*self._SCHEMA.names)
        self.slots.merge(
            self._by_slot(record_intervals),
            lambda existing, updates: self._by_slot(existing.union(updates)),
            batch_id,
        )

    def result(self) -> DataFrame:
        window = ticker_window().orderBy("first_at")
        gap_us = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
        sessionized = (
            self.slots.read()
            .withColumn("after_silence", gap_us > self.silence_us)
            .withColumn("burst", count_if("after_silence").over(window))
        )
        return _aggregate_time_range(sessionized.groupBy("ticker", "burst")).drop(
            "burst"
        )
