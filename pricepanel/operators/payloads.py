"""Parse raw downloads into records.

Each step adds columns to a table with one row per file, so no step shuffles, and a bad file affects only its own row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    posexplode_outer,
    regexp_extract,
    struct,
    substr,
    substring,
    unix_micros,
    when,
)

from pricepanel.functions.json_documents import (
    list_elements,
    parse_list,
    parse_member,
    parse_object,
    parse_whole,
)
from pricepanel.functions.paths import file_name, is_download, ticker_from_filename
from pricepanel.functions.text import decode_payload
from pricepanel.operators.evaluation import with_columns_once

HAS_DATA = "has_data"

_EMBEDDED_ARRAY_PATTERN = r"(?s)^[^\[]*+(\[.*\])"


def list_downloads(files: DataFrame) -> DataFrame:
    """Filter to ``.json`` and ``.txt`` files and derive ``ticker`` from the file name."""
    path = col("relative_path")
    return files.filter(is_download(path)).withColumn(
        "ticker", ticker_from_filename(file_name(path))
    )


def newest_path() -> Column:
    """Return an aggregate for the path of the most recently modified file, breaking ties by smallest path."""
    return F.min(struct(-unix_micros("modified_at"), "relative_path"))["relative_path"]


def read_payload_text(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its decoded and stripped ``text``, which is null for an unreadable file."""
    return files.withColumn("text", decode_payload(col("content"))).drop("content")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse the full text of each payload as JSON.

    Adds ``top_kind`` (array, object or scalar; null for invalid JSON), ``elements`` (the contents of a top-level
    array) and ``wrapped`` (the location of an array nested in a top-level object).
    """
    text = col("text")
    first_char = substring(text, 1, 1)
    parsed_df = payloads.withColumns(
        {
            "elements": when(first_char == "[", parse_list(text)),
            "wrapped": when(first_char == "{", parse_object(text)),
        }
    )
    top_kind = (
        when(isnotnull("elements"), "array")
        .when(isnotnull("wrapped"), "object")
        .when(
            ~first_char.isin("[", "{")
            & (parse_whole(text, "string").isNotNull() | (text == "null")),
            "scalar",
        )
    )
    return parsed_df.withColumn("top_kind", top_kind)


def salvage_embedded_arrays(documents: DataFrame) -> DataFrame:
    """Fall back to parsing from the first ``[`` to the last ``]`` when the full text is not valid JSON.

    This recovers arrays inside HTML or after a status line or byte-order mark. Adds ``parsed_as``: ``whole``,
    ``salvaged`` or ``none``.
    """
    is_valid_json = isnotnull("top_kind")
    is_salvaged = isnotnull("salvaged")
    embedded_text = when(
        ~is_valid_json, regexp_extract("text", _EMBEDDED_ARRAY_PATTERN, 1)
    )
    return (
        documents.withColumn("embedded", embedded_text)
        .withColumn("salvaged", parse_list(col("embedded")))
        .withColumns(
            {
                "parsed_as": when(is_valid_json, "whole")
                .when(is_salvaged, "salvaged")
                .otherwise("none"),
                "top_kind": coalesce("top_kind", when(is_salvaged, "array")),
                "elements": coalesce("elements", "salvaged"),
            }
        )
        .drop("embedded", "salvaged")
    )


def unwrap_record_lists(documents: DataFrame) -> DataFrame:
    """Add ``records``: the parsed array, or an object's first direct array value, whose key is ``list_key``."""
    remaining_text = substr("text", "wrapped.start")
    records = list_elements(
        coalesce("elements", parse_list(remaining_text, parse_member))
    )
    return documents.withColumns(
        {"list_key": col("wrapped.key"), "records": records}
    ).drop("elements", "wrapped")


def classify_payloads(documents: DataFrame) -> DataFrame:
    """Add each file's ``status``. ``has_data`` means the record list is non-empty, even if no record is valid."""
    status = (
        when(isnull("text"), "error")
        .when(col("text") == "", "empty_file")
        .when(isnull("records"), "invalid_json")
        .when(array_size("records") == 0, "empty_array")
        .otherwise(HAS_DATA)
    )
    return with_columns_once(documents, status=status)


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse every file regardless of its name, adding its status, record list and parse method."""
    return (
        files.transform(read_payload_text)
        .transform(parse_payloads)
        .transform(salvage_embedded_arrays)
        .transform(unwrap_record_lists)
        .transform(classify_payloads)
        .drop("text")
    )


def read_documents(files: DataFrame) -> DataFrame:
    """Parse the downloads in ``files``, deriving each ticker from the file name."""
    return parse_documents(list_downloads(files))


def explode_records(documents: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per element, with a zero-based ``position`` and a variant ``record``.

    A file without elements keeps one row with a null position, so one pass yields both the manifest and the bars.
    """
    return documents.select(
        "*", posexplode_outer("records").alias("position", "record")
    ).drop("records")
