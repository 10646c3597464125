"""Column expressions for parsing and classifying file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    md5,
    regexp_replace,
    substr,
    substring,
    substring_index,
    when,
)

# Raw download extensions are case-insensitive; the per-ticker price file extension is case-sensitive.
DOWNLOAD_PATTERN = r"(?i)\.(json|txt)\z"
PRICE_FILE_SUFFIX = ".csv"


def is_download(path: Column) -> Column:
    """Check whether the path has a raw download extension."""
    return path.rlike(DOWNLOAD_PATTERN)


def is_price_file(name: Column) -> Column:
    """Check whether the name has the per-ticker price file extension. Backups such as ``.csv.bak`` do not match."""
    return name.endswith(PRICE_FILE_SUFFIX)


def file_name(path: Column) -> Column:
    """Return the basename of a path."""
    return substring_index(path, "/", -1)


def ticker_from_filename(name: Column) -> Column:
    """Extract the ticker by stripping the last extension: ``ABC.N0000.json`` becomes ``ABC.N0000``."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def relative_path(path: Column, root: str) -> Column:
    """Return ``path`` relative to ``root``, or null if it is outside that directory."""
    prefix = root.rstrip("/") + "/"
    return when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))


def sanitize_folder_name(ticker: Column) -> Column:
    """Convert a ticker to a folder name that is valid on any file system and in any locale.

    Safe tickers are unchanged. Others are truncated, sanitized to ASCII and suffixed with a hash to avoid collisions.
    """
    slug = regexp_replace(substring(ticker, 1, 64), r"[^A-Za-z0-9.-]", "_")
    return when(ticker.rlike(r"^[A-Za-z0-9.-]{1,64}\z"), ticker).otherwise(
        concat_ws("~", slug, md5(ticker))
    )
