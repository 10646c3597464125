"""Match downloads with unrecognized names to tickers by comparing their prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    count,
    greatest,
    lit,
    row_number,
    struct,
)

from pricepanel.operators.payloads import list_downloads
from pricepanel.operators.records import filter_valid_records, read_records
from pricepanel.operators.series import filter_priced_bars
from pricepanel.storage.scratch import materialize

_MATCH_KEYS = ["trade_date", "close"]


def _count_shared_points(
    file_points: DataFrame, panel_points: DataFrame, min_shared: int
) -> DataFrame:
    """Count the ``shared`` points for each pair of file and candidate ticker (``owner``).

    Only pairs that share at least ``min_shared`` points and at least half of the file's ``points`` are returned.

    Round prices are common to many tickers, and joining on them would pair each file with most of the market. Prefix
    filtering avoids this: a qualifying ticker must match at least ``min_shared`` of the file's rarest
    ``points - min_overlap + min_shared`` points. Only those are joined to the whole panel; the common points are
    looked up for the remaining candidates.
    """
    min_overlap = greatest(ceil(col("points") / 2), lit(min_shared))
    ticker_counts = panel_points.groupBy(*_MATCH_KEYS).agg(count("*").alias("owners"))
    rarity_rank = row_number().over(
        Window.partitionBy("relative_path").orderBy(
            asc_nulls_first("owners"), *_MATCH_KEYS
        )
    )
    flagged = file_points.filter(col("points") >= min_shared).join(
        ticker_counts, _MATCH_KEYS, "left"
    )
    flagged = materialize(
        flagged.withColumn(
            "is_rare", rarity_rank <= col("points") - min_overlap + min_shared
        ),
        "stray-points",
    )

    pair_keys = ["relative_path", "points", "owner"]
    rare_counts = (
        flagged.filter("is_rare")
        .join(panel_points, _MATCH_KEYS)
        .groupBy(*pair_keys)
        .agg(count("*").alias("shared"))
    )
    candidates = materialize(
        rare_counts.filter(col("shared") >= min_shared), "suspected-owners"
    )
    common_matches = (
        flagged.filter(~col("is_rare"))
        .join(candidates.select("relative_path", "owner"), "relative_path")
        .join(panel_points, ["owner", *_MATCH_KEYS], "left_semi")
    )
    totals = (
        candidates.union(common_matches.select(*pair_keys, lit(1)))
        .groupBy(*pair_keys)
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.filter(col("shared") >= min_overlap)


def identify_stray_downloads(
    files: DataFrame, listings: DataFrame, panel: DataFrame, min_shared: int = 10
) -> DataFrame:
    """Match each download with an unlisted name to the panel ticker that shares the most (date, close) pairs.

    ``points`` counts a file's distinct pairs of date and positive close. ``candidates`` counts the tickers that share
    at least ``min_shared`` and at least half of them. Ties are broken by ticker in ascending order. Files with listed
    names are not parsed.
    """
    unlisted_files = list_downloads(files).join(
        listings.select("ticker"), "ticker", "left_anti"
    )
    distinct_points = (
        filter_priced_bars(filter_valid_records(read_records(unlisted_files)))
        .select("relative_path", "ticker", *_MATCH_KEYS)
        .distinct()
    )
    point_count = count("*").over(Window.partitionBy("relative_path"))
    file_points = materialize(
        distinct_points.withColumn("points", point_count), "file-points"
    )
    panel_closes = filter_priced_bars(panel).select(
        col("ticker").alias("owner"), *_MATCH_KEYS
    )
    panel_points = materialize(
        panel_closes.join(file_points, _MATCH_KEYS, "left_semi").distinct(),
        "panel-points",
    )

    best_match = F.min(struct(-col("shared"), "owner"))["owner"]
    matches = (
        _count_shared_points(file_points, panel_points, min_shared)
        .groupBy("relative_path")
        .agg(
            count("*").alias("candidates"),
            best_match.alias("matched_ticker"),
            F.max("shared").alias("shared_points"),
        )
    )
    file_summary = file_points.select("relative_path", "ticker", "points").distinct()
    return file_summary.join(matches, "relative_path", "left").fillna({"candidates": 0})
