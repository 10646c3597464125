"""Date conversions that are independent of the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    datediff,
    floor,
    from_utc_timestamp,
    lit,
    month,
    nullif,
    regexp_extract,
    timestamp_millis,
    trunc,
    unix_millis,
    when,
    year,
)

DAY_MS = 86_400_000
# Inclusive epoch millisecond bounds of the years 1 to 9999.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999

_TIME_PATTERN = r"(?:[01]?\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:[.,]\d+)?)?)?"
_UTC_OFFSET_PATTERN = r"(?:Z| ?[+-]\d\d(?::?\d\d)?)"
_ISO_DATE_PATTERN = (
    rf"^((?!0000)\d\d\d\d-\d\d-\d\d)(?:[T ]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)?\z"
)


def epoch_ms_to_date(ms: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in ``zone``, or null outside the years 1 to 9999."""
    if zone != "UTC":
        local_ms = unix_millis(from_utc_timestamp(timestamp_millis(ms), zone))
        ms = when(ms.between(FIRST_MS, LAST_MS), local_ms)
    return when(
        ms.between(FIRST_MS, LAST_MS),
        date_from_unix_date(floor(ms / DAY_MS).cast("int")),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, optionally followed by ``T`` or a space and a time. Return null if invalid."""
    return nullif(regexp_extract(text, _ISO_DATE_PATTERN, 1), lit("")).try_cast("date")


def format_iso_date(date: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``, or as an empty string if it is null."""
    return coalesce(date.cast("string"), lit(""))


def span_days(start: Column, end: Column) -> Column:
    """Count calendar days from ``start`` to ``end``: 0 for the same day, negative if ``end`` is earlier."""
    return datediff(end, start)


def convert_trade_date(trade_date: Column, to: Literal["date", "timestamp"]) -> Column:
    """Truncate a DATE or TIMESTAMP_NTZ to a DATE, or to a TIMESTAMP_NTZ at midnight."""
    return trade_date.cast("date").cast(
        {"date": "date", "timestamp": "timestamp_ntz"}[to]
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index for month-based window frames."""
    return year(date) * 12 + month(date)


def utc_day_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole UTC days since the Unix epoch."""
    return floor(unix_millis(timestamp) / DAY_MS)
