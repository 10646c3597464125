"""Helpers for creating and configuring a Spark session.

The library works in any session: results do not depend on the time zone or ANSI mode.
"""

import math
import pickle
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Price rows are narrow, so windowing even 1 MB is expensive. Allow smaller partitions to keep cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# This many price rows fit in the first memory page of each sort, window and aggregate in a task.
ROWS_PER_TASK = 250_000
_ROWS_WORTH_A_TASK = 10_000


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local cores, or on the ``spark-submit`` master if ``cores`` is None."""
    builder = SparkSession.builder.appName("pricepanel").config(map=DEFAULT_SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate a task count for ``rows`` rows that limits task size and uses the available cores."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, rows // _ROWS_WORTH_A_TASK + 1
    )
    return max(math.ceil(rows / ROWS_PER_TASK), target_parallelism)


def limit_task_size(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Return a context manager that limits scan and shuffle partition sizes for a job over ``rows`` price rows.

    Spark sizes partitions by compressed bytes, but price rows are many times larger in memory.
    """
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_task_count(spark, rows)
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "8m",
    }
    return session_defaults(spark, settings)


class _PickledWithCode:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        # Keep array buffers out-of-band to avoid an extra copy during serialization and deserialization.
        buffers = []
        pickled = cloudpickle.dumps(self.value, buffer_callback=buffers.append)
        return partial(pickle.loads, buffers=buffers), (pickled,)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, serializing this package's classes with cloudpickle as for tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))
