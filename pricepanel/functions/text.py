"""Helpers for decoding binary payloads and formatting booleans for CSV output."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    replace,
    when,
)

# All Unicode whitespace; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
_REPLACEMENT_ESCAPE = r"\ufffd"


def decode_payload(content: Column) -> Column:
    """Decode JSON bytes as UTF-8, dropping invalid bytes and trimming whitespace.

    Spark can only replace invalid bytes with U+FFFD. Existing occurrences of that character are JSON-escaped
    first, so they are preserved when the replacement characters are removed.
    """
    text = content.cast("string")
    repaired_text = make_valid_utf8(
        replace(text, lit(_REPLACEMENT), lit(_REPLACEMENT_ESCAPE))
    )
    valid_text = when(is_valid_utf8(text), text).otherwise(
        replace(repaired_text, lit(_REPLACEMENT), lit(""))
    )
    return btrim(valid_text, lit(WHITESPACE))


def yes_or_no(flag: Column) -> Column:
    """Format a boolean as ``yes`` if true, or ``no`` if false or null."""
    return when(flag, "yes").otherwise("no")
