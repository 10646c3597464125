"""Daily time series with at most one row per ticker and date.

Analysis starts by aggregating the panel to daily series. Partial aggregation reduces the rows of frequently polled
tickers before the shuffle. Each ticker's row count is then bounded by the number of calendar days, which makes
per-ticker windows and arrays safe, and tables with one row per date small enough to broadcast.
"""

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    lag,
    last,
    log,
    sort_array,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from pricepanel.functions.dates import month_start
from pricepanel.functions.numbers import is_positive_finite
from pricepanel.schemas import schema
from pricepanel.session import (
    get_shuffle_partitions,
    limit_task_size,
    estimate_task_count,
)
from pricepanel.storage.scratch import materialize

TRADING_DAYS_PER_YEAR = 252

PandasCalculation = Callable[[pd.DataFrame], Mapping[str, pd.Series]]


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker."""
    return Window.partitionBy("ticker")


def date_ordered_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return ticker_window().orderBy("trade_date")


def cumulative_window() -> WindowSpec:
    """Return a window over the ticker's rows up to and including the current row."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_days_window() -> WindowSpec:
    """Return a window over the ticker's rows before the current row."""
    return date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)


def as_sorted_array(*columns: str) -> Column:
    """Collect a ticker's rows into a date-sorted array of structs of ``trade_date`` and ``columns``."""
    return sort_array(collect_list(struct("trade_date", *columns)))


def filter_priced_bars(panel: DataFrame) -> DataFrame:
    """Keep the bars that have a ticker, a date and a positive finite close.

    The null checks are explicit because Spark would infer them only for branches that end in a join, which would
    prevent scan reuse across branches.
    """
    return panel.filter(
        isnotnull("ticker") & isnotnull("trade_date") & is_positive_finite(col("close"))
    )


def day_closes(panel: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the highest positive finite ``close`` per ticker and date, plus ``extra_aggs`` over the same bars."""
    aggregates = (
        column.alias(name)
        for name, column in {"close": F.max("close"), **extra_aggs}.items()
    )
    return filter_priced_bars(panel).groupBy("ticker", "trade_date").agg(*aggregates)


def repartition_by_ticker(series: DataFrame, panel: DataFrame) -> DataFrame:
    """Repartition ``series`` by ticker into partitions of bounded size, for chained windows and aggregations.

    Each operator in the chain buffers its whole partition, which Spark would otherwise size by compressed bytes. The
    source ``panel`` is counted eagerly, so it should be cheap to scan.

    The upstream aggregations also buffer their partitions, and only session settings control their size. If the panel
    needs more tasks than the session provides, the series is first computed with smaller tasks and materialized.
    """
    spark = panel.sparkSession
    row_count = panel.count()
    task_count = estimate_task_count(spark, row_count)
    if task_count > min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        with limit_task_size(spark, row_count):
            series = materialize(series, "series")
    return series.repartition(task_count, "ticker")


def with_ticker_windows(
    series: DataFrame, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
) -> DataFrame:
    """Add the window expressions returned by ``build_columns``, evaluated over each ticker's date-ordered series."""
    return series.withColumns(dict(build_columns(date_ordered_window())))


def _rebatch_by_ticker(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Realign sorted batches so that no ticker is split across batches."""
    pending_rows = None
    for batch in batches:
        batch = pd.concat([pending_rows, batch], ignore_index=True)
        is_last_ticker = batch["ticker"] == batch["ticker"].iloc[-1]
        pending_rows = batch[is_last_ticker].reset_index(drop=True)
        if not is_last_ticker.all():
            yield batch[~is_last_ticker]
    if pending_rows is not None:
        yield pending_rows


def per_ticker_batches(
    series: DataFrame, calculate: PandasCalculation, added: str
) -> DataFrame:
    """Add columns computed in pandas on multi-ticker batches, for logic that window functions cannot express.

    Args:
        series: a daily series, such as :func:`day_closes`.
        calculate: takes the complete series of one or more tickers, sorted by ticker and date, and returns the new
            columns by name, each with one value per row.
        added: the DDL schema of the new columns, such as ``"peak double, days int"``.
    """

    def add_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _rebatch_by_ticker(batches):
            yield batch.assign(**calculate(batch))

    sorted_series = series.repartition("ticker").sortWithinPartitions(
        "ticker", "trade_date"
    )
    return sorted_series.mapInPandas(
        add_columns, schema(series.schema, StructType.fromDDL(added))
    )


def per_ticker_pandas(
    series: DataFrame, calculate: PandasCalculation, added: str
) -> DataFrame:
    """Add columns computed in pandas one ticker at a time. Simpler but slower than :func:`per_ticker_batches`."""

    def add_columns(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values("trade_date", ignore_index=True)
        return sorted_pdf.assign(**calculate(sorted_pdf))

    return series.groupBy("ticker").applyInPandas(
        add_columns, schema(series.schema, StructType.fromDDL(added))
    )


def with_day_returns(closes: DataFrame) -> DataFrame:
    """Add ``prev_date``, ``prev_close``, ``pct_return`` and ``log_return``, all null on a ticker's first day."""
    lagged = with_ticker_windows(
        closes,
        lambda window: {
            "prev_date": lag("trade_date").over(window),
            "prev_close": lag("close").over(window),
        },
    )
    ratio = col("close") / col("prev_close")
    return lagged.withColumns({"pct_return": ratio - 1, "log_return": log(ratio)})


def day_returns(panel: DataFrame) -> DataFrame:
    """Compute returns between a ticker's consecutive daily closes, regardless of gaps, dated by the later close."""
    return with_day_returns(day_closes(panel)).filter(isnotnull("prev_close"))


def build_return_vectors(panel: DataFrame) -> DataFrame:
    """Build one row per ticker with a daily close: its log ``returns`` in date order and their epoch ``days``."""
    point = struct(unix_date("trade_date").alias("day"), "log_return")
    points = sort_array(collect_list(when(isnotnull("log_return"), point))).alias(
        "points"
    )
    series = with_day_returns(day_closes(panel)).groupBy("ticker").agg(points)
    return series.select(
        "ticker",
        col("points.day").alias("days"),
        col("points.log_return").alias("returns"),
    )


def month_closes(panel: DataFrame) -> DataFrame:
    """Return each ticker's last daily close in each calendar ``month`` that has one."""
    last_close = F.max(struct("trade_date", "close"))["close"].alias("close")
    return (
        filter_priced_bars(panel)
        .groupBy("ticker", month_start("trade_date").alias("month"))
        .agg(last_close)
    )


def asof_join_prior_close(ticker_dates: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the latest prior ``base_date`` and ``base_close`` to distinct ``(ticker, trade_date)`` rows.

    This as-of join unions both sides and forward-fills over one window, to avoid joining each date to the ticker's
    full history. Rows without a prior close are dropped.
    """
    close_struct = struct(
        col("trade_date").alias("base_date"), col("close").alias("base_close")
    ).alias("own")
    combined = closes.select("ticker", "trade_date", close_struct).unionByName(
        ticker_dates, allowMissingColumns=True
    )
    asof_window = ticker_window().orderBy("trade_date", isnotnull("own"))
    prior_close = last("own", ignorenulls=True).over(
        asof_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = combined.withColumn("base", prior_close).filter(
        isnull("own") & isnotnull("base")
    )
    return matched.select("ticker", "trade_date", "base.*")
