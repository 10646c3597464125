"""Queries that select the ticker universe and assemble its panel."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.jobs import stages
from pricepanel.jobs.full_run import OutputLayout
from pricepanel.operators import price_files, selection
from pricepanel.plans.settings import AUDITED_RULES, STANDARD_RULES, RULE_SWEEP_GRID
from pricepanel.sources.tables import load_files, load_manifest, load_panel, load_table
from pricepanel.storage.scratch import scratch_path


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the downloads in the stored manifest that have enough history, and write the ranked list."""
    return stages.select(
        load_manifest(spark, data_dir), scratch_path(spark, "selection"), STANDARD_RULES
    ).table


def selection_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the three history rules each candidate passes."""
    return selection.audit_rules(load_manifest(spark, data_dir), AUDITED_RULES)


def selection_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, tickers and records retained by each of 27 combinations of history thresholds."""
    return selection.sweep_thresholds(load_manifest(spark, data_dir), RULE_SWEEP_GRID)


def universe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manually maintained selection list with the universe recomputed from the history rules."""
    recomputed_df = selection.select_universe(
        load_manifest(spark, data_dir), STANDARD_RULES
    )
    return selection.diff_universes(
        load_table(spark, data_dir, "ticker_picks"), recomputed_df
    )


def point_in_time_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select tickers for each month using only the history available as of month end."""
    return selection.select_point_in_time_universe(
        load_panel(spark, data_dir), STANDARD_RULES.min_rows
    )


def selection_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting entries, invalid flags and unknown tickers in the manually maintained selection list."""
    picks_df, listings_df = (
        load_table(spark, data_dir, name) for name in ("ticker_picks", "listings")
    )
    return stages.audit_selection(picks_df, listings_df).table


def assemble_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the selected tickers' CSV files, regardless of column layout, into one sorted Parquet panel."""
    prices = price_files.PriceFileTable(load_files(spark, data_dir, "bar_files"))
    paths = OutputLayout.under(scratch_path(spark, "assembly"))
    return stages.assemble(
        prices, load_table(spark, data_dir, "ticker_picks"), paths.panel, paths.missing
    ).table


def missing_selected_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selected tickers whose price file is missing or empty."""
    selected_df = selection.selected_tickers(
        load_table(spark, data_dir, "ticker_picks")
    )
    return price_files.find_missing_tickers(
        selected_df, load_table(spark, data_dir, "bar_files")
    )


def csv_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the header layouts of the price files, including each layout's missing and extra columns."""
    return price_files.profile_headers(load_table(spark, data_dir, "bar_files"))
