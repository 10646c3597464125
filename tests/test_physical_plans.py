"""Tests for the physical plan properties that determine whether a job scales."""

import json
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from pricepanel.jobs import full_run, stages
from pricepanel.operators import feed, manifest, panel, price_files, records, returns
from pricepanel.operators.selection import HistoryRules, selected_tickers
from pricepanel.plans.catalog import catalog
from pricepanel.sources.tables import load_panel, load_table
from pricepanel.sources.ticker_store import PriceFolder, write_prices_by_ticker
from pricepanel.storage.scratch import materialize
from tests.support import make_download, make_feed_rows, table, write_files


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[- ]Exchange ", plan))


@pytest.fixture(autouse=True)
def unabridged_plans(session_settings):
    session_settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize(
    ("operator", "exchanges"),
    [(records.normalize_prices, 0), (manifest.build_manifest, 1)],
)
def test_ingest_avoids_python_udfs_and_redundant_json_parsing(
    spark, awkward_dir, operator, exchanges
):
    plan = get_executed_plan(operator(load_table(spark, awkward_dir, "raw_files")))
    array_parsers = ["array", "salvaged", "wrapped"]
    other_parsers = ["object", "scalar", "refused record"]
    assert plan.count("from_json(") == len(array_parsers) * len(
        ["as variants", "as pieces"]
    ) + len(other_parsers)
    assert count_shuffles(plan) == exchanges and "Python" not in plan


def test_returns_use_one_shuffle_and_one_window(spark, awkward_dir):
    plan = get_executed_plan(returns.daily_returns(load_panel(spark, awkward_dir)))
    assert count_shuffles(plan) == 1 and plan.count("Window [") == 1


def test_preview_uses_filter_pushdown_and_top_k(spark, awkward_dir):
    plan = get_executed_plan(catalog()["ticker_returns_preview"](spark, awkward_dir))
    assert (
        "EqualTo(ticker,QOVAZ.N0000)" in plan
        and "TakeOrderedAndProject" in plan
        and count_shuffles(plan) == 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "garch_fits",
        "max_drawdowns",
        "monthly_return_grid",
        "per_ticker_smoothing",
        "return_outliers",
        "return_risk_summary",
        "rolling_volatility",
        "stale_price_runs",
        "yearly_highs_lows",
    ],
)
def test_series_queries_prune_columns_and_reuse_partitioning(spark, awkward_dir, name):
    plan = get_executed_plan(catalog()[name](spark, awkward_dir))
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date,close:double>" in plan
        and "GreaterThan(close,0.0)" in plan
    )
    assert (
        count_shuffles(plan) == 2 and "partial_max" in plan.rpartition("Exchange ")[2]
    )


@pytest.mark.parametrize(
    "name", ["market_betas", "action_event_study", "capped_index_weights"]
)
def test_query_branches_share_one_panel_scan(spark, awkward_dir, name):
    assert (
        get_executed_plan(catalog()[name](spark, awkward_dir)).count(
            "price_bars.parquet"
        )
        == 1
    )


def test_unselected_ticker_files_are_not_parsed_or_opened(spark, awkward_dir, tmp_path):
    selected = selected_tickers(load_table(spark, awkward_dir, "ticker_picks"))
    table_source = price_files.PriceFileTable(
        load_table(spark, awkward_dir, "bar_files")
    )
    folder_source = PriceFolder(
        spark, write_files(tmp_path, {"T00.N0000.csv": "close\n1"})
    )
    for source, expensive_op in [
        (table_source, "regexp_extract_all"),
        (folder_source, "ArrowEvalPython"),
    ]:
        after_join, _, before_join = get_executed_plan(source.bars(selected)).partition(
            "LeftSemi"
        )
        assert expensive_op in after_join and expensive_op not in before_join


def test_ticker_store_uses_dynamic_partition_pruning(spark, awkward_dir, tmp_path):
    write_prices_by_ticker(load_panel(spark, awkward_dir), str(tmp_path))
    selected = selected_tickers(load_table(spark, awkward_dir, "ticker_picks"))
    assert "IN dynamicpruning" in get_executed_plan(
        PriceFolder(spark, str(tmp_path)).bars(selected)
    )


@pytest.mark.parametrize("name", ["top_movers", "capped_index_weights"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(catalog()[name](spark, awkward_dir)),
    )


@pytest.fixture
def small_skew(session_settings):
    """Disable automatic broadcast joins and lower the AQE skewed partition threshold to a few kilobytes."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )


def make_skewed_panel(spark) -> DataFrame:
    """Build a panel in which half of all bars belong to ticker A on a single date."""
    ticker = (
        when(col("id") % 2 == 0, "A")
        .otherwise((col("id") % 999).cast("string"))
        .alias("ticker")
    )
    bars = spark.range(0, 40_000, 1, 8).select(
        ticker, lit("2020-01-01").alias("trade_date"), col("id").alias("close")
    )
    return materialize(panel.with_all_bar_columns(bars), "hot-day")


def test_selection_uses_skew_join_for_hot_ticker(spark, small_skew):
    picks = table(
        spark,
        "ticker_picks",
        ({"ticker": ticker, "include": "yes"} for ticker in ["A", "A", "1", "3"]),
    )
    assert "skew=true" in get_executed_plan(
        panel.keep_selected_prices(make_skewed_panel(spark), selected_tickers(picks))
    )


def test_returns_from_downloads_use_skew_join_for_hot_ticker(
    spark, small_skew, monkeypatch
):
    def make_json(count):
        return json.dumps([{"d": n * 86_400_000, "v": n} for n in range(1, count)])

    def materialize_spy(df, purpose):
        plans.append(get_executed_plan(df))
        return materialize(df, purpose)

    plans = []
    hot_files = [make_download(f"{n}/A.json", make_json(3000)) for n in range(8)]
    files = table(
        spark,
        "raw_files",
        hot_files + [make_download(f"{n}.json", make_json(9)) for n in range(99)],
    )
    monkeypatch.setattr(full_run, "materialize", materialize_spy)
    result = full_run.returns_from_downloads(
        files.repartition(8), HistoryRules(min_rows=1)
    )
    assert "skew=true" in plans[0] and "Join" not in get_executed_plan(result)


def test_merge_uses_skew_join_for_hot_ticker_date(spark, small_skew):
    latest_records = feed.get_latest_records(
        feed.usable_records(
            table(spark, "bar_feed", make_feed_rows((1, 0, 0, 1.0), (2, 0, 1, 1.0)))
        )
    )
    plan = get_executed_plan(
        feed.merge_winners(
            feed.with_null_feed_metadata(make_skewed_panel(spark)), latest_records
        )
    )
    assert re.search(r"skew=true.*LeftAnti", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("ticker_returns", "EqualTo(ticker,QOVAZ.N0000)"),
        ("bars_known_at", "LessThanOrEqual(fetched_at"),
    ],
)
def test_lookups_push_down_filters_and_shuffle_once(spark, awkward_dir, name, pushed):
    plan = get_executed_plan(catalog()[name](spark, awkward_dir))
    assert pushed in plan and count_shuffles(plan) == 1


def test_ingest_does_not_join_records_to_manifest(spark, awkward_dir, tmp_path):
    bars = stages.ingest(
        load_table(spark, awkward_dir, "raw_files"),
        f"{tmp_path}/manifest",
        f"{tmp_path}/store",
    ).table
    assert "Join" not in get_executed_plan(bars)


def test_write_prices_by_ticker_evaluates_input_once(spark, awkward_dir, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)
    bars = load_panel(spark, awkward_dir)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    write_prices_by_ticker(bars.mapInArrow(count_rows, bars.schema), str(tmp_path))
    assert row_counter.value == bars.count()
