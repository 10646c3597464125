"""Auxiliary tables that keep data dropped during panel cleaning available for querying.

Each table is a snapshot of one run, so its output path must not already exist.
"""

from pyspark.sql import DataFrame

from pricepanel.analytics.sketches import activity_sketches
from pricepanel.operators.feed import build_revision_history
from pricepanel.operators.quality import deduplicate_daily_bars, find_conflicting_bars
from pricepanel.operators.records import read_records, rejected_records
from pricepanel.storage.output import replace_output, store_table


def quarantine_records(files: DataFrame, path: str) -> DataFrame:
    """Write every raw record rejected during ingestion, with its source location and rejection reason."""
    return store_table(rejected_records(read_records(files)), path)


def store_day_bars(panel: DataFrame, path: str, conflicts_path: str) -> DataFrame:
    """Write bars deduplicated by ticker and date, and write the discarded conflicting bars to a second table."""
    daily_bars = store_table(deduplicate_daily_bars(panel), path)
    replace_output(find_conflicting_bars(panel, daily_bars), conflicts_path)
    return daily_bars


def store_revision_history(feed: DataFrame, path: str) -> DataFrame:
    """Write every version of each fetched bar with its validity interval."""
    return store_table(build_revision_history(feed), path)


def store_activity_sketches(panel: DataFrame, path: str) -> DataFrame:
    """Write monthly sketches for estimating the distinct count of active tickers over any range of months."""
    return store_table(activity_sketches(panel), path)
