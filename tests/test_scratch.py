"""Tests that intermediate tables are cleaned up once no longer needed, and that nothing else is deleted."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from pricepanel.jobs.full_run import FullRun
from pricepanel.operators.graphs import connected_components
from pricepanel.operators.selection import HistoryRules
from pricepanel.sources.folders import scan_raw_files
from pricepanel.storage import scratch
from pricepanel.storage.scratch import materialize, materialize_steps, scratch_scope
from pricepanel.streaming.ingest import FolderIngest, create_trigger_stream
from tests.support import SimulatedStop


@pytest.fixture
def stored_tables(tmp_path, monkeypatch):
    """Use a per-test scratch folder and return a function that lists the purpose labels of its tables."""
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_dir.as_uri())
    return lambda: sorted(
        marker.parent.name.partition("-")[0] for marker in scratch_dir.rglob("_SUCCESS")
    )


@pytest.fixture
def downloads(tmp_path):
    """Create a folder containing one downloaded file with a single bar."""
    folder = tmp_path / "downloads"
    folder.mkdir()
    (folder / "A.json").write_text('[{"d": 86400000, "v": 1.5}]')
    return str(folder)


def test_scratch_scope_removes_only_its_own_tables_even_on_failure(
    spark, stored_tables
):
    source_df = materialize(spark.range(3), "before")
    with pytest.raises(SimulatedStop), scratch_scope(
        spark
    ), ThreadPoolExecutor() as pool:
        materialize(source_df, "outer")
        pool.submit(materialize, source_df, "elsewhere").result()
        with scratch_scope(spark):
            materialize(source_df, "inner")
        assert stored_tables() == ["before", "elsewhere", "outer"]
        raise SimulatedStop
    assert materialize(source_df, "after").count() == 3
    assert stored_tables() == ["after", "before", "elsewhere"]


def test_materialize_steps_retains_only_input_and_latest_result(spark, stored_tables):
    snapshots = []

    def double_ids(df):
        snapshots.append(stored_tables())
        return materialize(df, "helper").withColumn("id", 2 * col("id"))

    result = materialize_steps(
        materialize(spark.range(3), "input"), [(name, double_ids) for name in "abc"]
    )
    assert sorted(row.id for row in result.collect()) == [0, 8, 16]
    assert [*snapshots, stored_tables()] == [
        ["input"],
        ["a", "input"],
        ["b", "input"],
        ["c", "input"],
    ]


def test_streaming_ingest_cleans_up_scratch_tables(
    spark, stored_tables, downloads, tmp_path
):
    assert (
        FolderIngest(spark, str(tmp_path / "job"), downloads)
        .catch_up(create_trigger_stream(spark))
        .count()
        == 1
    )
    assert stored_tables() == []


def test_full_run_cleans_up_parsed_records(spark, stored_tables, downloads, tmp_path):
    job = FullRun(spark, str(tmp_path / "run"), HistoryRules(min_rows=1))
    assert job.run(scan_raw_files(spark, downloads)).table.count() == 1
    assert stored_tables() == ["listing"]


def test_connected_components_retains_only_final_result(spark, stored_tables):
    edges = spark.range(4).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    assert sorted(connected_components(edges).collect()) == [
        (node, 0) for node in range(1, 5)
    ]
    assert stored_tables() == ["components"]
