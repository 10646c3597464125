"""Build the long-format panel: one table of bars for many tickers. A ticker may have multiple bars per date."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from pricepanel.functions.numbers import nan_to_null
from pricepanel.operators.ordered_groups import repartition_evenly_by_range
from pricepanel.operators.selection import selected_tickers
from pricepanel.schemas import BAR_COLUMNS, BARS_SCHEMA, PRICE_COLUMNS

# Bars with the same ticker and date are sorted by value, so results do not depend on input order.
TIE_BREAKERS = (
    "close",
    "open",
    "high",
    "low",
    "turnover",
    "share_volume",
    "trade_volume",
)


class EmptyPanelError(RuntimeError):
    """Raised when none of the selected tickers has price data."""


def tie_break_keys(columns: Iterable[str] = BAR_COLUMNS) -> list[Column]:
    """Return the sort keys within a date, limited to ``columns``. Nulls sort first, and NaN is treated as null."""
    key_names = [name for name in TIE_BREAKERS if name in columns]
    return [
        nan_to_null(col(name)) if name in PRICE_COLUMNS else col(name)
        for name in key_names
    ]


def series_sort_keys(columns: Iterable[str] = BAR_COLUMNS) -> list[Column]:
    """Return the sort keys within a ticker."""
    return [col("trade_date"), *tie_break_keys(columns)]


def project_known_columns(bars: DataFrame) -> DataFrame:
    """Select whichever of the nine bar columns are present, in schema order."""
    return bars.select(*(name for name in BAR_COLUMNS if name in bars.columns))


def with_all_bar_columns(bars: DataFrame) -> DataFrame:
    """Cast the bar columns to their schema types and add missing ones as nulls."""
    existing = {name: col(name) for name in bars.columns}
    return bars.withColumns(
        {
            field.name: existing.get(field.name, lit(None)).cast(field.dataType)
            for field in BARS_SCHEMA
        }
    )


def union_price_sets(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union bar DataFrames by column name, filling missing columns with null and keeping duplicates."""
    projected_dfs = map(project_known_columns, dfs)
    return project_known_columns(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), projected_dfs
        )
    )


def keep_selected_prices(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter ``bars`` to the rows whose ticker is in ``tickers``.

    Spark broadcasts ``tickers`` only if it is small. Otherwise it splits a skewed ticker across tasks, provided that
    ``tickers`` is materialized (as in :func:`selected_tickers`) and is not the direct output of an aggregation.
    """
    return bars.join(tickers, "ticker", "left_semi")


def assemble_panel(bars: DataFrame, selection: DataFrame) -> DataFrame:
    """Build the long-format panel for the tickers included in ``selection``."""
    return keep_selected_prices(
        project_known_columns(bars), selected_tickers(selection)
    )


def require_nonempty(df: DataFrame) -> DataFrame:
    """Return ``df``, or raise :class:`EmptyPanelError` if it is empty, to avoid overwriting a valid panel."""
    if df.isEmpty():
        raise EmptyPanelError(
            "No selected ticker has price data, so there is no panel to write"
        )
    return df


def sort_within_ticker(
    bars: DataFrame, ticker_columns: Iterable[str] = ("ticker",)
) -> DataFrame:
    """Range partition and sort bars by series for one writer per task, splitting very long series evenly."""
    sort_keys = [*ticker_columns, *series_sort_keys(bars.columns)]
    return repartition_evenly_by_range(bars, sort_keys).sortWithinPartitions(*sort_keys)


def sort_panel(panel: DataFrame) -> DataFrame:
    """Sort the panel by ticker, date and values. The partition ID key spreads exact duplicates across tasks."""
    return panel.orderBy(
        "ticker", *series_sort_keys(panel.columns), spark_partition_id()
    )


def preview_rows(panel: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows of the sorted panel. Spark plans this as a top-k, without a full sort."""
    return panel.orderBy("ticker", *series_sort_keys(panel.columns)).limit(num_rows)
