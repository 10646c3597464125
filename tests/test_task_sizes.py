"""Tests that task count, not task size, grows with row count, regardless of the session's shuffle partition setting."""

import re

import pytest
from pyspark.sql import DataFrame

from pricepanel import session
from pricepanel.plans.catalog import catalog
from pricepanel.sources.tables import load_panel
from pricepanel.storage import output
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def twenty_tasks_of_bars(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        session,
        "ROWS_PER_TASK",
        load_panel(spark, sample_dir).count() // 20 + 1,
        raising=False,
    )


@pytest.mark.parametrize(
    "name", ["adjusted_returns", "split_check", "stale_price_runs"]
)
def test_chained_window_partitions_scale_with_panel_size(spark, sample_dir, name):
    assert catalog()[name](spark, sample_dir).rdd.getNumPartitions() == 20


def get_ticker_shuffle_partitions(df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle by ticker in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in re.findall(
            r"Exchange \w+partitioning\(ticker#.*, (\d+)\), [A-Z_]+,", plan
        )
    ]


@pytest.mark.parametrize(
    "name", ["portfolio_backtest", "curated_panel", "reconcile_raw_with_panel"]
)
def test_ticker_shuffle_partitions_scale_with_row_count(
    spark, sample_dir, monkeypatch, name
):
    def record_partition_counts(df):
        partition_counts.extend(get_ticker_shuffle_partitions(df))
        return original_writer(df)

    partition_counts = []
    original_writer = output.writer
    original_conf = spark.conf.getAll
    monkeypatch.setattr(output, "writer", record_partition_counts)
    partition_counts.extend(
        get_ticker_shuffle_partitions(catalog()[name](spark, sample_dir))
    )
    assert min(partition_counts) > 10 > session.get_shuffle_partitions(spark)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name", ["adjusted_returns", "split_check", "stale_price_runs"]
)
def test_daily_close_aggregation_partitions_scale_with_panel_size(
    spark, sample_dir, monkeypatch, name
):
    def record_partition_counts(df):
        partition_counts.extend(get_ticker_shuffle_partitions(df))
        return original_writer(df)

    partition_counts = []
    original_writer = output.writer
    original_conf = spark.conf.getAll
    monkeypatch.setattr(output, "writer", record_partition_counts)
    result = catalog()[name](spark, sample_dir)
    assert {*partition_counts, *get_ticker_shuffle_partitions(result)} == {20}
    assert spark.conf.getAll == original_conf
    monkeypatch.undo()
    assert_same_rows(result, catalog()[name](spark, sample_dir))
