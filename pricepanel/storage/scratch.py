"""Materialization and caching of intermediate results, tolerant of executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from pricepanel.storage.filesystem import TemporaryFolder
from pricepanel.storage.output import store_table

_working_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pricepanel-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder of its own.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_local_folder().name).as_uri()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for output that is retained after the application exits."""
    return f"{shared_folder(spark)}/pricepanel-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def _working_folder(spark: SparkSession) -> str:
    """Return the scratch directory of the innermost :func:`scratch_scope`, falling back to the application's."""
    if scope_dir := _scope.get():
        return scope_dir
    key = spark.sparkContext.applicationId, shared_folder(spark)
    if key not in _working_folders:
        _working_folders[key] = TemporaryFolder(
            spark, shared_folder(spark), "pricepanel-work"
        ).path
    return _working_folders[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables this thread creates in the block on block exit instead of at application exit.

    Any DataFrame that depends on them must be written or collected inside the block.
    """
    with closing(TemporaryFolder(spark, _working_folder(spark), "scope")) as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to an intermediate table in the shared directory and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return store_table(
        rows, f"{_working_folder(rows.sparkSession)}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def materialize_with_counts(
    rows: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Run :func:`materialize` and sum each of ``metrics`` in the same pass. Boolean metrics count matching rows."""
    observation = Observation()
    totals = (
        zeroifnull(F.sum(metric.cast("bigint"))).alias(name)
        for name, metric in metrics.items()
    )
    return materialize(rows.observe(observation, *totals), purpose), observation.get


def materialize_steps(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply the named steps in sequence, materializing after each one, and return the final result.

    Once a step's result is written, its intermediate tables and the previous result are deleted, so a chain of any
    length only needs storage for two results.
    """
    spark, previous_folder = rows.sparkSession, None
    for name, step in steps:
        folder = TemporaryFolder(spark, _working_folder(spark), "step")
        with scratch_scope(spark):
            rows = store_table(step(rows), f"{folder.path}/{name}")
        if previous_folder:
            previous_folder.close()
        previous_folder = folder
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
