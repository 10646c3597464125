"""Publish a curated panel for analysis and quarantine every rejected row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    log,
    product,
    when,
)

from pricepanel.analytics.corporate import check_splits
from pricepanel.functions.numbers import is_positive_finite, nan_to_null
from pricepanel.jobs.stages import StageResult
from pricepanel.operators.calendar import find_closed_day_bars
from pricepanel.operators.feed import (
    get_latest_records,
    merge_winners,
    usable_records,
    with_null_feed_metadata,
)
from pricepanel.operators.quality import deduplicate_daily_bars, repaired_close
from pricepanel.operators.series import ticker_window
from pricepanel.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS
from pricepanel.session import limit_task_size
from pricepanel.storage.output import replace_output
from pricepanel.storage.scratch import materialize


def _repair_bars(merged: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Correct misscaled closes and non-trading-day dates, and set a rejection ``reason`` on invalid bars."""
    bars = merged.select(*BAR_COLUMNS).withColumns(
        {name: nan_to_null(col(name)) for name in PRICE_COLUMNS}
    )
    bars = materialize(
        bars.withColumn("close", coalesce(repaired_close(), "close")), "repaired-closes"
    )
    has_valid_close = coalesce(is_positive_finite(col("close")), lit(False))
    closed_day_bars = materialize(
        find_closed_day_bars(bars.filter(has_valid_close), trading_days), "late-days"
    )
    reason = (
        when(~has_valid_close, "no_close")
        .when(isnotnull("bars") & isnull("last_session"), "no_session")
        .when(~col("session_is_free"), "session_taken")
    )
    trade_date = coalesce(when(reason.isNull(), col("last_session")), "trade_date")
    repaired_bars = bars.join(closed_day_bars, list(BAR_KEY), "left").withColumns(
        {"trade_date": trade_date, "reason": reason}
    )
    return repaired_bars.select(*BAR_COLUMNS, "reason")


def _adjust_for_splits(daily_bars: DataFrame, actions: DataFrame) -> DataFrame:
    splits = check_splits(daily_bars, actions).withColumnRenamed(
        "verdict", "split_status"
    )
    date_desc_window = ticker_window().orderBy(desc("trade_date"))
    confirmed_ratio = when(col("split_status") == "confirmed", col("announced"))
    adjustment_factor = product(confirmed_ratio).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_bars.join(splits, list(BAR_KEY), "left")
        .withColumn(
            "adjusted_close", col("close") / coalesce(adjustment_factor, lit(1.0))
        )
        .withColumn(
            "log_return",
            log(col("adjusted_close") / lead("adjusted_close").over(date_desc_window)),
        )
        .select(*BAR_COLUMNS, "split_status", "adjusted_close", "log_return")
    )


def publish_curated_panel(
    panel: DataFrame,
    feed: DataFrame,
    trading_days: DataFrame,
    actions: DataFrame,
    path: str,
    quarantine_path: str,
) -> StageResult:
    """Merge the feed, repair closes and dates, deduplicate daily bars, and adjust for splits confirmed by prices.

    A bar on a non-trading day rolls back to the previous session if its ticker has no bar there. Every merged row is
    either published or quarantined. Quarantined rows keep any repairs and have one of the reasons ``no_close``,
    ``no_session``, ``session_taken`` or ``same_day``.
    """
    with limit_task_size(panel.sparkSession, panel.count() + feed.count()):
        merged = merge_winners(
            with_null_feed_metadata(panel), get_latest_records(usable_records(feed))
        )
        bars = materialize(_repair_bars(merged, trading_days), "repaired-bars")
        valid_bars = bars.filter(isnull("reason")).drop("reason")
        daily_bars = materialize(
            deduplicate_daily_bars(valid_bars).select(*BAR_COLUMNS), "day-bars"
        )

        duplicate_bars = valid_bars.exceptAll(daily_bars).withColumn(
            "reason", lit("same_day")
        )
        curated = _adjust_for_splits(daily_bars, actions)
        counts = {
            "quarantined": replace_output(
                bars.dropna(subset="reason").union(duplicate_bars), quarantine_path
            ),
            "published": replace_output(curated.orderBy(*BAR_KEY), path),
        }
    return StageResult(
        panel.sparkSession.read.schema(curated.schema).parquet(path), counts
    )
