"""Convert loosely typed raw records into validated, typed bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, to_json, when

from pricepanel.functions.dates import epoch_ms_to_date
from pricepanel.functions.json_values import (
    is_truthy,
    json_integer,
    json_type,
    member_json,
    member_text,
)
from pricepanel.functions.numbers import coerce_price, coerce_volume
from pricepanel.operators.evaluation import with_columns_once
from pricepanel.operators.payloads import explode_records, newest_path, read_documents
from pricepanel.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    PRICE_COLUMNS,
    VALUE_COLUMNS,
    VOLUME_COLUMNS,
)
from pricepanel.storage.scratch import materialize

# Raw record keys: the date keys in order of precedence, and the source key for each bar column.
DATE_KEYS = ("tradeDate", "d", "date")
VALUE_KEYS = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "turnover": "turnover",
    "share_volume": "shareVolume",
    "trade_volume": "tradeVolume",
}
CLOSE_ALIAS = "v"
KNOWN_KEYS = (*DATE_KEYS, *VALUE_KEYS.values(), CLOSE_ALIAS)

# Rejection reasons, in order of precedence.
NOT_OBJECT = "not_object"
NO_DATE = "no_date"
BAD_DATE = "bad_date"
NO_CLOSE = "no_close"


def resolve_date_field(record: Column) -> Column:
    """Return the JSON text of the first truthy date field, falling back to the last date key's value."""
    *preferred, fallback = (member_json(record, key) for key in DATE_KEYS)
    return coalesce(*(when(is_truthy(value), value) for value in preferred), fallback)


def resolve_close_field(record: Column) -> Column:
    """Return the text of ``close``, or of a truthy ``v`` if it is missing or null. Only ``close`` can be zero."""
    fallback = when(
        is_truthy(member_json(record, CLOSE_ALIAS)), member_text(record, CLOSE_ALIAS)
    )
    return coalesce(member_text(record, "close"), fallback)


def project_canonical_bars(records: DataFrame) -> DataFrame:
    """Extract ``raw_date`` and the seven value fields as strings, using the canonical bar column names."""
    record = col("record")
    values = {name: member_text(record, key) for name, key in VALUE_KEYS.items()}
    return records.withColumns(
        {
            "raw_date": resolve_date_field(record),
            **values,
            "close": resolve_close_field(record),
        }
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add the epoch timestamp ``stamp_ms``, its UTC ``trade_date``, and the rejection ``reason``, if any.

    The close is validated before numeric coercion, so an unparseable close yields a bar with a null close. A record
    whose ``date`` is zero is rejected but still dated 1970-01-01, which appears in the manifest's date range.
    """
    timestamped_df = records.withColumn("stamp_ms", json_integer(col("raw_date")))
    trade_date = epoch_ms_to_date(col("stamp_ms"))
    no_date_reason = when(json_type(col("record")) == "object", NO_DATE).when(
        isnotnull("position"), NOT_OBJECT
    )
    reason = (
        when(~is_truthy(col("raw_date")), no_date_reason)
        .when(trade_date.isNull(), BAD_DATE)
        .when(isnull("close"), NO_CLOSE)
    )
    return with_columns_once(timestamped_df, trade_date=trade_date, reason=reason)


def coerce_values(bars: DataFrame) -> DataFrame:
    """Parse the seven string value columns as numbers. Invalid values become null; zeros and negatives are kept."""
    prices = {name: coerce_price(col(name)) for name in PRICE_COLUMNS}
    volumes = {name: coerce_volume(col(name)) for name in VOLUME_COLUMNS}
    return bars.withColumns(prices | volumes)


def extract_records(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into validated, typed records, keeping the file metadata."""
    return coerce_values(
        validate_records(project_canonical_bars(explode_records(documents)))
    )


def read_records(files: DataFrame) -> DataFrame:
    """Parse all downloads and apply :func:`extract_records`.

    The manifest, the bars and the ingest reports are all derived from this DataFrame. Column pruning ensures that
    each computes only the columns it uses.
    """
    return extract_records(read_documents(files))


def drop_json_columns(records: DataFrame) -> DataFrame:
    """Select only the :func:`read_records` columns needed for the manifest, the bars and their reports."""
    return records.select(
        "relative_path",
        "filesize_bytes",
        "status",
        "parsed_as",
        "position",
        "reason",
        *BAR_COLUMNS,
    )


def is_valid_bar() -> Column:
    """Check whether a :func:`read_records` row is a record with a date and a close."""
    return isnotnull("position") & isnull("reason")


def is_object() -> Column:
    """Check whether a :func:`read_records` row is a JSON object, even if it fails validation."""
    return isnotnull("position") & ~col("reason").eqNullSafe(NOT_OBJECT)


def drop_missing_dates(records: DataFrame) -> DataFrame:
    """Drop records with a missing or unparseable date."""
    return records.filter(isnotnull("trade_date") & ~col("reason").eqNullSafe(NO_DATE))


def drop_missing_closes(records: DataFrame) -> DataFrame:
    """Drop records that have a date but no close. Records with an unparseable close are kept."""
    return records.filter(~col("reason").eqNullSafe(NO_CLOSE))


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records without deduplicating, since two records on one UTC date can be separate sessions."""
    return drop_missing_closes(drop_missing_dates(records))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their source location, rejection reason and JSON text."""
    rejected_df = records.filter(isnotnull("reason"))
    return rejected_df.select(
        "relative_path",
        "position",
        "ticker",
        "reason",
        to_json("record").alias("record"),
    )


def normalize_prices(files: DataFrame) -> DataFrame:
    """Normalize all downloads to the nine-column bar schema, with UTC trade dates."""
    return filter_valid_records(read_records(files)).select(*BAR_COLUMNS)


def read_local_date_bars(files: DataFrame, time_zone: str) -> DataFrame:
    """Read bars from all downloads, with ``trade_date`` in the exchange's ``time_zone`` and a separate ``utc_date``.

    Sessions are timestamped at local midnight, so the UTC date is a day early in time zones ahead of UTC.
    """
    return filter_valid_records(read_records(files)).select(
        "ticker",
        epoch_ms_to_date(col("stamp_ms"), time_zone).alias("trade_date"),
        col("trade_date").alias("utc_date"),
        *VALUE_COLUMNS,
    )


def read_latest_download_bars(files: DataFrame) -> DataFrame:
    """Read bars from all downloads, keeping only those from the latest file for each ticker and date.

    Overlapping downloads then extend and correct each other instead of duplicating the dates they share.
    """
    valid_df = filter_valid_records(read_records(files)).select(
        *BAR_COLUMNS, "relative_path", "modified_at"
    )
    bars = materialize(valid_df, "bars")
    latest_paths = bars.groupBy(*BAR_KEY).agg(newest_path().alias("relative_path"))
    return bars.join(latest_paths, latest_paths.columns, "left_semi").select(
        *BAR_COLUMNS, "relative_path"
    )
