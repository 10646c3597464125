"""Read and write the manifest and selection list: human-readable CSV files that may be edited manually.

Spark writes each as a folder of part files. Every part has a header, and file name order matches row order. The
readers accept either such a folder or a single file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from pricepanel.functions.numbers import required_integer
from pricepanel.operators.manifest import sort_manifest, with_parsed_dates
from pricepanel.operators.selection import rank_by_coverage
from pricepanel.schemas import MANIFEST_SCHEMA, SELECTION_SCHEMA
from pricepanel.storage import filesystem
from pricepanel.storage.output import replace_output

# RFC 4180, with whitespace preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "multiLine": "true",
}


class MissingColumnError(ValueError):
    """Raised when a CSV file is missing a required column."""


def _scan_text_fields(
    spark: SparkSession, path: str, schema: StructType, *required_columns: str
) -> DataFrame:
    """Read the columns in ``schema`` as strings, matched by header name.

    Missing optional columns are null, and extra columns are ignored. An unquoted empty field is null, while ``""``
    is an empty string. The scan fails if a part file's header differs from that of the first.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No such CSV file: {path}")
    # Spark distinguishes nulls from empty strings only if nullValue is set to a non-empty sentinel.
    raw_df = spark.read.options(
        **CSV_DIALECT, enforceSchema=False, nullValue="\uffff"
    ).csv(path)
    raw_df = raw_df.toDF(
        *(name.lstrip("\N{ZERO WIDTH NO-BREAK SPACE}") for name in raw_df.columns)
    )
    if missing_columns := [
        name for name in required_columns if name not in raw_df.columns
    ]:
        raise MissingColumnError(f"{path} has no column named {missing_columns[0]}")
    null_string = lit(None).cast("string")
    return raw_df.select(
        *(
            name if name in raw_df.columns else null_string.alias(name)
            for name in schema.names
        )
    )


def scan_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest. Only ``ticker``, ``relative_path`` and ``status`` are required.

    Unparseable dates become null, but a non-integer ``rows`` value fails the job.
    """
    raw_df = _scan_text_fields(
        spark, path, MANIFEST_SCHEMA, "ticker", "relative_path", "status"
    )
    return with_parsed_dates(raw_df).withColumns(
        {
            "ticker": coalesce("ticker", lit("")),
            "rows": required_integer(col("rows"), "rows"),
            "filesize_bytes": col("filesize_bytes").try_cast("bigint"),
        }
    )


def write_manifest(manifest: DataFrame, path: str) -> int:
    """Overwrite the manifest, ordered by path, and return the number of files in it."""
    return replace_output(
        sort_manifest(manifest.select(*MANIFEST_SCHEMA.names)),
        path,
        "csv",
        **CSV_DIALECT,
    )


def scan_selection(spark: SparkSession, path: str) -> DataFrame:
    """Read a selection list. Only ``ticker`` and ``include`` are required; invalid dates and counts become null."""
    raw_df = _scan_text_fields(spark, path, SELECTION_SCHEMA, "ticker", "include")
    return with_parsed_dates(raw_df).withColumn("rows", col("rows").try_cast("bigint"))


def write_selection(selection: DataFrame, path: str) -> int:
    """Overwrite the selection list, longest history first, and return the number of candidates in it."""
    return replace_output(
        rank_by_coverage(selection.select(*SELECTION_SCHEMA.names)),
        path,
        "csv",
        **CSV_DIALECT,
    )
