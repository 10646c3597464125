"""Helpers for parsing numbers from untrusted text and handling NaN and infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnan,
    lit,
    raise_error,
    replace,
    trim,
    when,
)

# A cast alone is too lenient: it parses "12d" as 12 and "NaN" as a number.
_DECIMAL = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_INTEGER = r"^\s*[+-]?\d++\s*\z"


def coerce_price(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Return null for anything else."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def format_price(price: Column) -> Column:
    """Format a price so it round-trips through :func:`coerce_price`, even if infinite. NaN becomes null."""
    return replace(nan_to_null(price).cast("string"), lit("Infinity"), lit("1e999"))


def coerce_volume(text: Column) -> Column:
    """Parse a 64-bit integral value, such as ``120``, ``120.0`` or ``1.2e2``. Return null for anything else."""
    as_decimal = text.try_cast("decimal(38,18)")
    as_bigint = as_decimal.try_cast("bigint")
    is_integral = (
        text.rlike(_DECIMAL)
        & (as_decimal == as_bigint)
        & (text.try_cast("double") == as_bigint)
    )
    return when(text.rlike(_INTEGER), text.try_cast("bigint")).when(
        is_integral, as_bigint
    )


def required_integer(text: Column, field: str) -> Column:
    """Parse an integer, returning null for blank text. Invalid text fails the job with an error naming ``field``."""
    error_message = concat(
        lit(f"The {field} field is neither blank nor an integer: "), text
    )
    return coalesce(
        text.try_cast("bigint"), when(trim(text) != "", raise_error(error_message))
    )


def default_row_count(row_count: Column) -> Column:
    """Cast a row count to bigint, defaulting null to 0."""
    return coalesce(row_count, lit(0)).cast("bigint")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def is_positive_finite(value: Column) -> Column:
    """Check whether a value is positive and finite. Both predicates are pushed down to Parquet scans."""
    return (value > 0) & (value < math.inf)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive and finite, otherwise null."""
    return when(is_positive_finite(value), value)
