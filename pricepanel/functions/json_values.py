"""Helpers for reading semi-structured records stored as Spark VARIANT values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    regexp_extract,
    substring,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

# Falsy JSON values, as serialized by ``to_json``.
BLANK_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

_QUOTED_INTEGER = r'^"(?: |\\[tnr])*+([+-]?\d++)(?: |\\[tnr])*+"$'


def member_text(record: Column, key: str) -> Column:
    """Extract ``key`` as a string. Return null if it is missing or null, or if the record is not an object."""
    return try_variant_get(record, f"$.{key}", "string")


def member_json(record: Column, key: str) -> Column:
    """Extract ``key`` as JSON text, which distinguishes ``0`` from ``"0"``. Return null if it is missing."""
    return to_json(try_variant_get(record, f"$.{key}", "variant"))


def is_truthy(json_text: Column) -> Column:
    """Check whether a value is present and is not null, false, numeric zero or empty."""
    return coalesce(~json_text.isin(*BLANK_VALUES), lit(False))


def json_integer(json_text: Column) -> Column:
    """Parse a JSON number (truncating it) or a quoted integer as a bigint. Return null for anything else."""
    quoted_digits = nullif(regexp_extract(json_text, _QUOTED_INTEGER, 1), lit(""))
    number = json_text.try_cast("double").try_cast("bigint")
    return when(json_text.rlike(r"^-?\d"), number).otherwise(
        quoted_digits.try_cast("bigint")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_by_first_char = {
        "n": "null",
        "t": "boolean",
        "f": "boolean",
        '"': "string",
        "[": "array",
        "{": "object",
    }
    type_map = create_map(
        *(lit(item) for pair in type_by_first_char.items() for item in pair)
    )
    return coalesce(
        try_element_at(type_map, substring(to_json(value), 1, 1)), lit("number")
    )
