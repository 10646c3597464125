"""Select the tickers that have sufficient price history."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    isnotnull,
    lead,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from pricepanel.functions.dates import month_number, month_start, span_days
from pricepanel.functions.numbers import default_row_count
from pricepanel.functions.text import yes_or_no
from pricepanel.operators.manifest import filter_has_data
from pricepanel.schemas import SELECTION_SCHEMA
from pricepanel.storage.scratch import materialize


@dataclass(frozen=True)
class HistoryRules:
    """Thresholds that a download must meet to be selected. All bounds are inclusive.

    Attributes:
        min_rows: Minimum number of raw records, including invalid ones.
        latest_start: Latest allowed start date. None disables the rule.
        min_span_days: Minimum number of days from the first date to the last. None or 0 disables the rule.
    """

    min_rows: int = 50
    latest_start: date | None = None
    min_span_days: int | None = None

    def as_struct(self) -> Column:
        """Return the thresholds as a literal struct, so a single rule set and a grid are evaluated the same way."""
        return struct(
            lit(self.min_rows).alias("min_rows"),
            lit(self.latest_start and self.latest_start.isoformat())
            .cast("date")
            .alias("latest_start"),
            lit(self.min_span_days or 0).alias("min_span_days"),
        )


def rule_min_rows(row_count: Column, min_rows: Column) -> Column:
    """Check that the record count is at least ``min_rows``. A null count is treated as 0."""
    return default_row_count(row_count) >= min_rows


def rule_min_start(start: Column, latest_start: Column) -> Column:
    """Check that the history starts by ``latest_start``. A null start fails unless ``latest_start`` is null."""
    return latest_start.isNull() | coalesce(start <= latest_start, lit(False))


def rule_min_span(start: Column, end: Column, min_span_days: Column) -> Column:
    """Check that the history spans at least ``min_span_days``. Passes if either date is null or the minimum is 0."""
    return (min_span_days == 0) | coalesce(
        span_days(start, end) >= min_span_days, lit(True)
    )


def _evaluate_rules(thresholds: Column) -> dict[str, Column]:
    start = col("start_date")
    end = col("end_date")
    return {
        "rows_ok": rule_min_rows(col("rows"), thresholds["min_rows"]),
        "start_ok": rule_min_start(start, thresholds["latest_start"]),
        "span_ok": rule_min_span(start, end, thresholds["min_span_days"]),
    }


def passes_rules(thresholds: Column) -> Column:
    """Check whether a manifest row passes all three rules, given in the :meth:`HistoryRules.as_struct` format."""
    rows_ok, start_ok, span_ok = _evaluate_rules(thresholds).values()
    return rows_ok & start_ok & span_ok


def flag_included(candidates: DataFrame, rules: HistoryRules) -> DataFrame:
    """Project manifest rows to the six selection columns, with ``include`` set to ``yes`` or ``no``."""
    columns = {
        "include": yes_or_no(passes_rules(rules.as_struct())),
        "rows": default_row_count(col("rows")),
    }
    return candidates.withColumns(columns).select(*SELECTION_SCHEMA.names)


def select_universe(
    manifest: DataFrame, rules: HistoryRules = HistoryRules()
) -> DataFrame:
    """Set ``include`` for each download that has data. Rejected downloads are kept to allow manual overrides."""
    return flag_included(filter_has_data(manifest), rules)


def rank_by_coverage(selection: DataFrame) -> DataFrame:
    """Sort a selection by descending record count, then by ticker."""
    return selection.orderBy(desc("rows"), "ticker", "relative_path")


def _is_selected() -> Column:
    return isnotnull("ticker") & (lower("include") == "yes")


def selected_tickers(selection: DataFrame) -> DataFrame:
    """Materialize the distinct tickers marked ``yes`` in any row. Matching ignores case but does not trim whitespace."""
    return materialize(
        selection.filter(_is_selected()).select("ticker").distinct(), "selected"
    )


def audit_rules(manifest: DataFrame, rules: HistoryRules) -> DataFrame:
    """Report which of the three rules each candidate passes."""
    thresholds = rules.as_struct()
    return filter_has_data(manifest).select(
        "ticker",
        "relative_path",
        span_days(col("start_date"), col("end_date")).alias("span_days"),
        *(result.alias(name) for name, result in _evaluate_rules(thresholds).items()),
        yes_or_no(passes_rules(thresholds)).alias("include"),
    )


def sweep_thresholds(manifest: DataFrame, grid: Sequence[HistoryRules]) -> DataFrame:
    """Count the files, tickers and records each rule set in ``grid`` would select, in one pass over the manifest."""
    exploded_rules = explode(
        array(*(rules.as_struct() for rules in dict.fromkeys(grid)))
    ).alias("rules")
    ticker_counts = (
        filter_has_data(manifest)
        .select("*", exploded_rules)
        .filter(passes_rules(col("rules")))
        .groupBy("rules", "ticker")
        .agg(
            count("*").alias("files"),
            F.sum(default_row_count(col("rows"))).alias("records"),
        )
    )
    zero = lit(0)
    zero_counts = manifest.sparkSession.range(0, 1, 1, 1).select(
        exploded_rules, zero, zero, zero
    )
    totals = (
        ticker_counts.select("rules", "files", lit(1).alias("tickers"), "records")
        .union(zero_counts)
        .groupBy("rules")
        .agg(*(F.sum(name).alias(name) for name in ("files", "tickers", "records")))
    )
    latest_start = coalesce(col("rules.latest_start").cast("string"), lit("off")).alias(
        "latest_start"
    )
    return totals.select(
        "rules.min_rows",
        latest_start,
        "rules.min_span_days",
        "files",
        "tickers",
        "records",
    )


def diff_universes(old_selection: DataFrame, new_selection: DataFrame) -> DataFrame:
    """Compare two selections, labelling tickers as added, kept or dropped, with a reason for each dropped ticker."""
    old_df = old_selection.filter(_is_selected()).select(
        "ticker", lit(True).alias("was_in"), lit(None).alias("is_in")
    )
    new_df = new_selection.select("ticker", lit(False), _is_selected())
    in_old, in_new = col("was_in"), col("is_in")
    tickers = (
        old_df.union(new_df)
        .groupBy("ticker")
        .agg(bool_or(in_old).alias("was_in"), bool_or(in_new).alias("is_in"))
    )
    return tickers.filter(in_old | in_new).select(
        "ticker",
        when(~in_old, "added")
        .when(in_new, "kept")
        .otherwise("dropped")
        .alias("change"),
        when(in_new.isNull(), "no_data").when(~in_new, "failed_rules").alias("reason"),
    )


def select_point_in_time_universe(panel: DataFrame, min_rows: int) -> DataFrame:
    """Select tickers as of each month, using only bars up to that month to avoid look-ahead and survivorship bias.

    A ticker is included in a month if it has a bar in that month and at least ``min_rows`` cumulative bars. Each
    ticker has one row per month, from its first month to the panel's last.
    """
    monthly_counts = panel.groupBy(
        "ticker", month_start("trade_date").alias("active_month")
    ).agg(count("*").alias("rows"), F.max("trade_date").alias("last_date"))
    window = Window.partitionBy("ticker").orderBy("active_month")
    intervals = monthly_counts.withColumns(
        {
            "rows_so_far": F.sum("rows").over(window),
            "next_active": lead(month_number("active_month")).over(window),
        }
    )
    end_month_exclusive = panel.agg(month_number(F.max("trade_date")) + 1).scalar()
    ticker_months = (
        intervals.withColumn(
            "length",
            coalesce("next_active", end_month_exclusive) - month_number("active_month"),
        )
        .withColumn("months_idle", explode_outer(sequence(lit(0), col("length") - 1)))
        .withColumn("month", add_months("active_month", "months_idle"))
    )
    include = yes_or_no((col("rows_so_far") >= min_rows) & (col("months_idle") == 0))
    return ticker_months.select(
        "ticker", "month", "rows_so_far", "last_date", include.alias("include")
    )
