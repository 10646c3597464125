"""Streaming jobs that derive daily returns, hourly candles and price alerts from the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    isnan,
    lag,
    lead,
    lit,
    size,
    struct,
    transform,
    unix_millis,
    when,
    window,
)
from pyspark.sql.types import ArrayType

from pricepanel.functions.dates import DAY_MS, month_number, utc_day_number
from pricepanel.functions.numbers import is_positive_finite
from pricepanel.functions.returns import log_return, pct_return
from pricepanel.operators.feed import FETCH_ORDER, get_latest_records, usable_records
from pricepanel.operators.series import (
    day_closes,
    date_ordered_window,
    asof_join_prior_close,
)
from pricepanel.schemas import (
    BAR_KEY,
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    RETURN_COLUMNS,
    STRING,
    TIMESTAMP,
    schema,
)
from pricepanel.storage.scratch import cached, materialize
from pricepanel.storage.versioned import (
    MergeTable,
    month_bucket_partition,
    resolve_bucket_count,
)
from pricepanel.streaming.base import DeduplicatedFeedJob, StreamJob

_TICK_SCHEMA = schema(fetched_at=TIMESTAMP, record_id=BIGINT, close=DOUBLE)


def _upsert_days(stored: DataFrame, revised: DataFrame) -> DataFrame:
    return stored.join(revised, list(BAR_KEY), "left_anti").unionByName(revised)


def _merge_months(stored: DataFrame, added: DataFrame) -> DataFrame:
    months = array_distinct(flatten(collect_list("months")))
    return stored.union(added).groupBy("ticker").agg(months.alias("months"))


class LiveReturns(StreamJob):
    """Maintain the latest close and its returns for each ticker and date.

    Upserting the latest record is idempotent, so the stream itself is stateless. The table is partitioned by month
    and into ``buckets`` ticker buckets. An index table lists each ticker's ``months``, so a batch reads only the
    affected months and each ticker's previous and next stored months, regardless of gaps.
    """

    _SCHEMA = schema(
        schema(ticker=STRING, trade_date=DATE),
        _TICK_SCHEMA,
        **dict.fromkeys(RETURN_COLUMNS, DOUBLE),
    )

    def __init__(self, spark: SparkSession, root: str, buckets: int = 4) -> None:
        super().__init__(spark, root)
        self.buckets = resolve_bucket_count(spark, root, buckets)
        self.returns = MergeTable(
            spark, f"{root}/returns", self._SCHEMA, month_bucket_partition(self.buckets)
        )
        ticker_partition = month_bucket_partition(self.buckets, lit(0))
        self.months = MergeTable(
            spark,
            f"{root}/months",
            schema(ticker=STRING, months=ArrayType(INT)),
            ticker_partition,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return usable_records(source).select(*BAR_KEY, *_TICK_SCHEMA.names)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert each day whose latest record is in the batch, and the next day, whose returns depend on it."""
        with cached(get_latest_records(batch)) as latest:
            self.returns.merge(
                self._revised(self._nearby_days(latest, batch_id), latest),
                _upsert_days,
                batch_id,
            )

    def _nearby_days(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Read the batch tickers' stored days in the affected and adjacent months, and add new months to the index."""
        batch_months = batch.groupBy("ticker").agg(
            collect_set(month_number("trade_date")).alias("touched")
        )
        month_index = self.months.read(self.months.partitions_of(batch))
        stored_months = coalesce("months", array())

        def with_adjacent_months(month: Column) -> Column:
            before = F.filter(stored_months, lambda m: m < month)
            after = F.filter(stored_months, lambda m: m > month)
            return array(array_max(before), month, array_min(after))

        with cached(batch_months.join(month_index, "ticker", "left")) as tickers:
            months_to_read = array_intersect(
                stored_months, flatten(transform("touched", with_adjacent_months))
            )
            lookup_keys = tickers.select(
                "ticker", explode(months_to_read).alias("month")
            )
            lookup_keys = lookup_keys.select(
                "ticker",
                month_bucket_partition(self.buckets, col("month")).alias("part"),
            )
            days = self.returns.read(
                [
                    partition
                    for (partition,) in lookup_keys.select("part").distinct().collect()
                ]
            )
            index_updates = tickers.filter(
                size(array_except("touched", stored_months)) > 0
            )
            self.months.merge(
                index_updates.select("ticker", col("touched").alias("months")),
                _merge_months,
                batch_id,
            )
        return days.withColumn("part", self.returns.partition).join(
            lookup_keys, ["ticker", "part"], "left_semi"
        )

    @staticmethod
    def _revised(stored: DataFrame, batch: DataFrame) -> DataFrame:
        candidates = stored.select(*batch.columns, lit(False).alias("is_new")).union(
            batch.select("*", lit(True))
        )
        close = col("close")
        previous_close = col("previous")
        days = get_latest_records(candidates).withColumns(
            {
                "previous": lag(close).over(date_ordered_window()),
                "is_revised": col("is_new")
                | lag("is_new", default=False).over(date_ordered_window()),
            }
        )
        return days.filter("is_revised").select(
            *batch.columns,
            pct_return(close, previous_close).alias("close_pct_return"),
            log_return(close, previous_close).alias("close_log_return"),
        )

    def result(self) -> DataFrame:
        return self.returns.read().drop("fetched_at")


def _combine_candles(partial_candles: DataFrame) -> DataFrame:
    return partial_candles.groupBy("ticker", "hour_start").agg(
        F.sum("records").alias("records"),
        F.min("first").alias("first"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last").alias("last"),
    )


class HourlyCandles(DeduplicatedFeedJob):
    """Maintain an OHLC candle per ticker and UTC hour from snapshots fetched within a day of their session's start.

    Each candle stores the timestamps of its first and last snapshots, so late data can update it at any time.
    """

    _SCHEMA = schema(
        ticker=STRING,
        hour_start=TIMESTAMP,
        records=BIGINT,
        first=_TICK_SCHEMA,
        high=DOUBLE,
        low=DOUBLE,
        last=_TICK_SCHEMA,
    )

    def __init__(
        self, spark: SparkSession, root: str, max_lateness: str | None = None
    ) -> None:
        super().__init__(spark, root, max_lateness)
        self.candles = MergeTable(
            spark, f"{root}/candles", self._SCHEMA, utc_day_number("hour_start")
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        fetched_ms = unix_millis("fetched_at")
        is_intraday = col("trade_ms").between(fetched_ms - DAY_MS + 1, fetched_ms)
        snapshots = source.filter(is_positive_finite(col("close")) & is_intraday)
        return self.first_deliveries(snapshots.select("ticker", *_TICK_SCHEMA.names))

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        tick = struct(*FETCH_ORDER, "close")
        hour_start = window("fetched_at", "1 hour")["start"]
        tick_candles = batch.select(
            "ticker", hour_start, lit(1), tick, "close", "close", tick
        ).toDF(*self._SCHEMA.names)
        self.candles.merge(
            _combine_candles(tick_candles),
            lambda old, new: _combine_candles(old.unionByName(new)),
            batch_id,
        )

    def result(self) -> DataFrame:
        open_price = col("first.close").alias("open")
        close_price = col("last.close").alias("close")
        return self.candles.read().select(
            "ticker", "hour_start", "records", open_price, "high", "low", close_price
        )


def _explode_effective_months(closes: DataFrame) -> DataFrame:
    """Emit each daily close for every ``month`` in the table from its own through that of the ticker's next close."""
    close_month = month_number("trade_date")
    next_close_month = lead(month_number("trade_date")).over(date_ordered_window())
    closes = materialize(
        closes.withColumns({"own": close_month, "following": next_close_month}),
        "day-closes",
    )
    months = lit(
        sorted(month for (month,) in closes.select("own").distinct().collect())
    ).cast("array<int>")
    effective_months = F.filter(
        months, lambda month: month.between(col("own"), coalesce("following", month))
    )
    is_same_month = col("own") == col("following")
    return closes.withColumn(
        "month", explode(when(is_same_month, array("own")).otherwise(effective_months))
    )


class PriceAlerts(StreamJob):
    """Store an alert for each record whose close is outside ``band`` times the ticker's prior close in ``panel``.

    Alerts are rare, so they are deduplicated on write and the stream itself is stateless. The panel's daily closes are
    written once, partitioned by month. Each partition also holds every ticker's last close before that month, so a
    batch reads only its own months.
    """

    _SCHEMA = schema(
        record_id=BIGINT,
        ticker=STRING,
        trade_date=DATE,
        close=DOUBLE,
        base_date=DATE,
        base_close=DOUBLE,
        ratio=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        panel: DataFrame,
        band: tuple[float, float] = (0.8, 1.2),
    ) -> None:
        super().__init__(spark, root)
        self.band = band
        self.alerts = MergeTable(
            spark, f"{root}/alerts", self._SCHEMA, month_number("trade_date")
        )
        closes_schema = schema(ticker=STRING, trade_date=DATE, close=DOUBLE, month=INT)
        self.closes = MergeTable(spark, f"{root}/closes", closes_schema, col("month"))
        if self.closes.latest() is None:
            self.closes.replace_partitions(
                _explode_effective_months(day_closes(panel)), number=0
            )

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            usable_records(source)
            .filter(~isnan("close"))
            .select("record_id", *BAR_KEY, "close")
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored_months = lit(sorted(self.closes.partitions())).cast("array<int>")
        lookup_month = array_max(
            F.filter(stored_months, lambda month: month <= month_number("trade_date"))
        )
        with cached(batch), cached(batch.select(*BAR_KEY).distinct()) as days:
            lookup_keys = days.select("ticker", lookup_month.alias("month"))
            closes = self.closes.read(self.closes.partitions_of(lookup_keys)).join(
                lookup_keys, ["ticker", "month"], "left_semi"
            )
            prior_closes = asof_join_prior_close(days, closes)
            ratios = batch.join(prior_closes, list(BAR_KEY)).withColumn(
                "ratio", col("close") / col("base_close")
            )
            alerts = ratios.filter(~col("ratio").between(*self.band))
            self.alerts.merge(
                alerts, lambda old, new: old.unionByName(new).distinct(), batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read()
