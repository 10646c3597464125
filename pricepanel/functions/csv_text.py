"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader matches columns by position, so it cannot read a set of files with different headers. These
expressions split the text into lines and fields, which the caller then maps to columns using each file's header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_NON_BLANK_LINE = rf"(?<![^\r\n])(?=[ \t]*+[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def first_line(content: Column) -> Column:
    """Return the text before the first LF or CRLF."""
    return regexp_replace(substring_index(content, "\n", 1), r"\r\z", "")


def csv_lines(content: Column) -> Column:
    """Split CSV text into non-blank lines, including the header. Line breaks inside quoted fields are preserved."""
    return regexp_extract_all(content, lit(_NON_BLANK_LINE), 0)


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'(?s)^"(.*)"\z', "$1"), lit('""'), lit('"'))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote them."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def data_line_count(content: Column) -> Column:
    """Count the non-blank lines after the first line."""
    return size(csv_lines(regexp_replace(content, r"\A[^\n]*+", "")))
