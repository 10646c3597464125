"""Compute close-to-close returns for every bar in the long-format panel.

Each return is relative to the ticker's previous row, regardless of the date gap. That row may have the same date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct

from pricepanel.functions.dates import span_days
from pricepanel.functions.numbers import nan_to_null
from pricepanel.functions.returns import log_return, pct_return
from pricepanel.operators.ordered_groups import (
    MAX_UNSLICED_ROWS,
    OrderedGroups,
    last_non_null_before,
)
from pricepanel.operators.panel import preview_rows, series_sort_keys
from pricepanel.schemas import RETURN_COLUMNS


def _with_previous_values(groups: OrderedGroups) -> DataFrame:
    close = nan_to_null(col("close"))
    prev_bar = struct(col("trade_date").alias("prev_date"), close.alias("prev_close"))
    df = groups.with_columns(
        previous=last_non_null_before(prev_bar),
        prev_known_close=last_non_null_before(close),
    ).rows()
    return df.select("*", "previous.*").drop("previous")


def with_previous_close(
    panel: DataFrame, max_unsliced_rows: int = MAX_UNSLICED_ROWS
) -> DataFrame:
    """Add the previous row's ``prev_date`` and ``prev_close``, and the last non-null close as ``prev_known_close``."""
    bars = panel.filter(isnotnull("ticker"))
    return _with_previous_values(
        OrderedGroups.of(
            bars, ["ticker"], series_sort_keys(panel.columns), max_unsliced_rows
        )
    )


def _with_returns(bars: DataFrame, fill_nulls: bool) -> DataFrame:
    close = nan_to_null(col("close"))
    prev_close = col("prev_close")
    last_known = col("prev_known_close")
    simple_return = (
        pct_return(coalesce(close, last_known), last_known)
        if fill_nulls
        else pct_return(close, prev_close)
    )
    return bars.withColumns(
        {
            "close_pct_return": simple_return,
            "close_log_return": log_return(close, prev_close),
        }
    )


def daily_returns(
    panel: DataFrame,
    fill_nulls: bool = True,
    max_unsliced_rows: int = MAX_UNSLICED_ROWS,
) -> DataFrame:
    """Add ``close_pct_return`` and ``close_log_return`` to every bar that has a ticker.

    With ``fill_nulls``, the simple return uses forward-filled closes, so a null close has a return of 0 and the
    price change appears on the next bar with a close. The log return is never filled.
    """
    return _with_returns(
        with_previous_close(panel, max_unsliced_rows), fill_nulls
    ).select(*panel.columns, *RETURN_COLUMNS)


def compute_unfilled_returns(panel: DataFrame) -> DataFrame:
    """Compute each bar's previous close, the days since that close, and the simple return without forward filling."""
    gap_days = span_days(col("prev_date"), col("trade_date")).alias("gap_days")
    returns = _with_returns(with_previous_close(panel), fill_nulls=False)
    return returns.select(
        "ticker", "trade_date", "close", "prev_close", gap_days, "close_pct_return"
    )


def ticker_returns(returns: DataFrame, ticker: str) -> DataFrame:
    """Select one ticker's dates, closes and returns from a returns panel."""
    return returns.filter(col("ticker") == ticker).select(
        "trade_date", "close", *RETURN_COLUMNS
    )


def preview_ticker_returns(
    panel: DataFrame, ticker: str, num_rows: int = 10
) -> DataFrame:
    """Compute returns for a ticker's first bars. Returns depend only on earlier rows, so no full sort is needed."""
    first_bars = preview_rows(panel.filter(col("ticker") == ticker), num_rows)
    groups = OrderedGroups(["ticker"], series_sort_keys(panel.columns), first_bars)
    return ticker_returns(
        _with_returns(_with_previous_values(groups), fill_nulls=True), ticker
    )


def get_series_tails(panel: DataFrame) -> DataFrame:
    """Return each ticker's last bars with and without a close, the only state needed to compute later returns."""
    close = nan_to_null(col("close"))
    last_bar = F.max(struct("trade_date", close.alias("close"))).alias("last_bar")
    return (
        panel.groupBy("ticker", close.isNull())
        .agg(last_bar)
        .select("ticker", "last_bar.*")
    )
