"""Audit tables for validating a pipeline run, from raw downloads to returns, and its manifest and selection list."""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    translate,
    trim,
    when,
    zeroifnull,
)

from pricepanel.operators.manifest import filter_has_data
from pricepanel.operators.records import is_valid_bar, is_object
from pricepanel.operators.selection import selected_tickers
from pricepanel.storage.scratch import materialize


def stage_counts(
    manifest: DataFrame,
    bars: DataFrame,
    selection: DataFrame,
    panel: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Count the rows stored by each stage and the bars of each candidate ticker.

    Each count comes from the stage's own table, so row loss is visible. Total rows have an empty string as the ticker.
    """
    candidates = filter_has_data(manifest)
    increments = bars.select("ticker", lit(1).alias("n")).union(
        candidates.select("ticker", lit(0))
    )
    bar_counts = materialize(
        increments.groupBy("ticker").agg(F.sum("n").alias("n")), "ticker-bars"
    )
    totals = {
        "files": manifest.agg(count("*")),
        "candidates": candidates.agg(count("*")),
        "selected": selected_tickers(selection).agg(count("*")),
        "bars": bar_counts.agg(zeroifnull(F.sum("n"))),
        "panel": panel.agg(count("*")),
        "returns": returns.agg(count("*")),
    }
    total_rows = (
        total.select(lit(stage), lit(""), "*") for stage, total in totals.items()
    )
    return reduce(
        DataFrame.union,
        total_rows,
        bar_counts.select(lit("ticker_bars").alias("stage"), "ticker", "n"),
    )


def skip_report(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Report, for each ``has_data`` manifest row, whether its file's ``records`` produced bars and, if not, why."""
    file_counts = records.groupBy("relative_path", "ticker", "status", "parsed_as").agg(
        count("position").alias("found_rows"),
        count_if(is_object()).alias("objects"),
        count_if(is_valid_bar()).alias("bars"),
    )
    outcome = (
        when(isnull("status"), "vanished")
        .when(col("status") == "error", "unreadable")
        .when(col("parsed_as") == "none", "unparsable")
        .when(col("status") == "invalid_json", "no_list")
        .when(col("objects") == 0, "no_rows")
        .when(col("bars") == 0, "all_dropped")
        .otherwise("written")
    )
    listed_files = filter_has_data(manifest).select(
        "relative_path", "ticker", col("rows").alias("listed_rows")
    )
    count_columns = (zeroifnull(name).alias(name) for name in ("found_rows", "bars"))
    return listed_files.join(file_counts, ["relative_path", "ticker"], "left").select(
        "relative_path",
        "ticker",
        outcome.alias("outcome"),
        "listed_rows",
        *count_columns
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def audit_selection_list(selection: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize each ticker's flags in a manually maintained selection list and check that the ticker is listed.

    Any flag other than yes or no counts as unclear. For an unlisted ticker, suggest a listed one that differs only in
    ASCII case and leading or trailing spaces.
    """
    flag = _ascii_lower("include")
    normalized_ticker = _ascii_lower(trim("ticker")).alias("likeness")
    yes_count = count_if(flag == "yes")
    no_count = count_if(flag == "no")
    entries = (
        selection.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(
            yes_count.alias("yes_entries"),
            no_count.alias("no_entries"),
            (count("*") - yes_count - no_count).alias("unclear_entries"),
            (yes_count > 0).alias("selected"),
            ((yes_count > 0) & (no_count > 0)).alias("conflicting"),
        )
    )
    variants = listings.groupBy(normalized_ticker).agg(
        collect_set("ticker").alias("alike")
    )
    is_listed = coalesce(array_contains("alike", col("ticker")), lit(False))
    audit_columns = {
        "listed": is_listed,
        "suggested_ticker": when(~is_listed, array_min("alike")),
    }
    return (
        entries.select("*", normalized_ticker)
        .join(variants, "likeness", "left")
        .withColumns(audit_columns)
        .drop("likeness", "alike")
    )
