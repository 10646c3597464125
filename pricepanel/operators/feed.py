"""Transformations for the price feed, which contains snapshots, closing bars, corrections and duplicate deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    greatest,
    isnull,
    last,
    lit,
    log,
    nullifzero,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from pricepanel.functions.dates import DAY_MS, epoch_ms_to_date
from pricepanel.functions.numbers import positive_or_null
from pricepanel.operators.ordered_groups import (
    MAX_UNSLICED_ROWS,
    OrderedGroups,
    following,
    max_before,
    last_non_null_before,
    count_before,
)
from pricepanel.operators.series import preceding_days_window
from pricepanel.schemas import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS
from pricepanel.storage.scratch import materialize

# Sort key for deduplication: among records for the same session, the last in this order takes precedence.
FETCH_ORDER = ("fetched_at", "record_id")


def session_date() -> Column:
    """Return the UTC date of a record's session, or null if its timestamp is missing, zero or out of range."""
    return epoch_ms_to_date(nullifzero("trade_ms"))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add ``trade_date`` and a rejection ``reason``: no_date, bad_date, no_close, or null for a valid record."""
    reason = (
        when(zeroifnull("trade_ms") == 0, "no_date")
        .when(isnull("trade_date"), "bad_date")
        .when(isnull("close"), "no_close")
    )
    return feed.withColumn("trade_date", session_date()).withColumn("reason", reason)


def usable_records(feed: DataFrame) -> DataFrame:
    """Return the records that have a valid date and a close, as bars with ``record_id`` and ``fetched_at``."""
    return (
        validate_feed(feed)
        .filter(isnull("reason"))
        .select("record_id", "fetched_at", *BAR_COLUMNS)
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each ticker and date. Idempotent, and safe to apply to any union of its results."""
    value_columns = [
        name for name in records.columns if name not in (*BAR_KEY, *FETCH_ORDER)
    ]
    latest = F.max(struct(*FETCH_ORDER, *value_columns)).alias("latest")
    return records.groupBy(*BAR_KEY).agg(latest).select(*BAR_KEY, "latest.*")


def with_null_feed_metadata(panel: DataFrame) -> DataFrame:
    """Add null ``fetched_at`` and ``record_id`` columns to panel bars that did not come from the feed."""
    return panel.withColumns(
        {
            "fetched_at": lit(None).cast("timestamp"),
            "record_id": lit(None).cast("bigint"),
        }
    )


def merge_winners(panel: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert the latest feed records (``winners``) into the panel, replacing all bars with the same ticker and date.

    Both tables have the bar columns, ``fetched_at`` and ``record_id``; the last two are null for bars that did not
    come from the feed. A bar is never replaced by an older record, so feeds can be merged in any order. Adds
    ``change``: inserted, updated or kept.
    """
    # Spark splits a skewed partition across tasks only if the other side of the join does not end in an aggregate.
    winners = materialize(winners, "winners")
    fetch_key = struct(*FETCH_ORDER)
    # Spark pushes the semi join below the aggregation if ``winners`` is small enough to broadcast.
    existing = (
        panel.groupBy(*BAR_KEY)
        .agg(F.max(fetch_key).alias("stored_fetch"))
        .join(winners, [*BAR_KEY], "left_semi")
    )
    is_new = isnull("stored_fetch")
    upserts = (
        winners.join(existing, list(BAR_KEY), "left")
        .filter(is_new | (fetch_key >= col("stored_fetch")))
        .withColumn("change", when(is_new, "inserted").otherwise("updated"))
    )
    incoming_keys = winners.select(
        *(col(name).alias(f"new_{name}") for name in BAR_KEY),
        fetch_key.alias("new_fetch"),
    )
    is_replaced = [
        *(col(name) == col(f"new_{name}") for name in BAR_KEY),
        fetch_key <= col("new_fetch"),
    ]
    unchanged = panel.join(incoming_keys, is_replaced, "left_anti").withColumn(
        "change", lit("kept")
    )
    columns = [*BAR_COLUMNS, *FETCH_ORDER, "change"]
    return unchanged.select(*columns).union(upserts.select(*columns))


def find_restated_returns(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """Find the published daily returns whose close or previous close changes when the feed is merged into the panel.

    The old and new series are computed as columns of one table, which avoids building the merged panel.
    """
    price = positive_or_null(col("close"))
    null_price = lit(None).cast("double")
    latest_records = get_latest_records(
        usable_records(feed).select(*BAR_KEY, *FETCH_ORDER, "close")
    )
    existing = panel.select(
        *BAR_KEY,
        price.alias("old"),
        null_price.alias("fed"),
        lit(False).alias("replaced"),
    )
    daily_closes = (
        existing.union(latest_records.select(*BAR_KEY, null_price, price, lit(True)))
        .groupBy(*BAR_KEY)
        .agg(
            F.max("old").alias("old_close"),
            when(bool_or("replaced"), F.max("fed"))
            .otherwise(F.max("old"))
            .alias("new_close"),
        )
    )
    old, new, old_prev, new_prev = map(
        col, ("old_close", "new_close", "old_before", "new_before")
    )
    with_prev_closes = daily_closes.withColumns(
        {
            "old_before": last(old, ignorenulls=True).over(preceding_days_window()),
            "new_before": last(new, ignorenulls=True).over(preceding_days_window()),
        }
    )
    restated = with_prev_closes.filter(
        old.isNotNull() & ~(old.eqNullSafe(new) & old_prev.eqNullSafe(new_prev))
    )
    return restated.select(
        *BAR_KEY,
        old,
        new,
        log(old / old_prev).alias("old_return"),
        log(new / new_prev).alias("new_return"),
    )


def build_revision_history(
    feed: DataFrame, max_unsliced_rows: int = MAX_UNSLICED_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each session's bar. A version is valid from its fetch time to the next version's.

    A record starts a new version if its values differ from the previous record's. Duplicate deliveries sort next
    to the original, so no separate deduplication is needed.
    """
    values = struct(*VALUE_COLUMNS)
    versions = (
        OrderedGroups.of(
            usable_records(feed),
            BAR_KEY,
            [col(name) for name in FETCH_ORDER],
            max_unsliced_rows,
        )
        .with_columns(values_before=last_non_null_before(values))
        .filter(~values.eqNullSafe(col("values_before")))
        .with_columns(
            earlier_versions=count_before(), valid_to=following(col("fetched_at"))
        )
        .rows()
    )
    version = (col("earlier_versions") + 1).cast("int").alias("version")
    valid_from = col("fetched_at").alias("valid_from")
    return versions.select(
        *BAR_KEY, version, "record_id", valid_from, "valid_to", *VALUE_COLUMNS
    )


def bars_known_at(feed: DataFrame, as_of: Column) -> DataFrame:
    """Return a point-in-time snapshot of the feed's bars at ``as_of``. The time filter is pushed down to the scan."""
    return get_latest_records(
        usable_records(feed.filter(col("fetched_at") <= as_of))
    ).select(*BAR_COLUMNS)


def compute_lateness_histogram(feed: DataFrame) -> DataFrame:
    """Count records by lateness in days (rounded up), relative to the latest fetch time delivered before them.

    Record IDs increase with first delivery, so they give the arrival order. The result shows how many records a
    streaming watermark would drop.
    """
    arrivals = feed.select(
        lit(0).alias("feed"), "record_id", unix_micros("fetched_at").alias("fetched_us")
    )
    ordered_feed = OrderedGroups.in_slices(
        materialize(arrivals.distinct(), "arrivals"), ["feed"], [col("record_id")]
    )
    with_latest_fetch = ordered_feed.with_columns(
        latest_us=max_before(col("fetched_us"))
    ).rows()
    delay_us = greatest(col("latest_us") - col("fetched_us"), lit(0))
    days_late = ceil(delay_us / (DAY_MS * 1000)).alias("days_late")
    return with_latest_fetch.groupBy(days_late).agg(count("*").alias("records"))
