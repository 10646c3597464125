"""Skew-aware window calculations over ordered groups.

A Spark window sends each group to one task, which stalls a job when one ticker holds a third of the rows.
:class:`OrderedGroups` counts the rows per group first. Non-skewed groups use a regular window. Skewed groups are range
partitioned into slices of consecutive rows, each with its own window. State from neighbouring slices (their last
value or row count) is joined in from a small table of per-slice aggregates. Both paths produce the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pricepanel.session import get_shuffle_partitions
from pricepanel.storage.scratch import materialize

# Up to this size, sorting a group in a single task is faster than slicing it across the cluster.
MAX_UNSLICED_ROWS = 250_000

_SLICE, _ORIGIN = "_slice", "_origin"


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation that can be evaluated per slice and then merged.

    Attributes:
        over: Applies the calculation to a column over a window.
        value: The input column.
        summarize: Takes the sort key and returns the aggregate that summarizes a slice.
        combine: Merges a row's result within its slice with the result over the other slices' summaries.
    """

    over: Callable[[Column, WindowSpec], Column]
    value: Column
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_non_null_before(value: Column) -> WindowCalculation:
    """Get the last non-null ``value`` in the group's preceding rows. For a struct, this is the previous row."""
    return WindowCalculation(
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        value=value,
        summarize=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        combine=coalesce,
    )


def max_before(value: Column) -> WindowCalculation:
    """Get the maximum ``value`` in the group's preceding rows."""
    return WindowCalculation(
        over=lambda column, window: F.max(column).over(_preceding_rows_window(window)),
        value=value,
        summarize=lambda sort_key: F.max(value),
        combine=greatest,
    )


def following(value: Column) -> WindowCalculation:
    """Get the next row's ``value``, or null for the group's last row. ``value`` must never be null."""
    return WindowCalculation(
        over=lambda column, window: lead(column).over(window),
        value=value,
        summarize=lambda sort_key: min_by(value, sort_key),
        combine=coalesce,
    )


def count_before() -> WindowCalculation:
    """Count the preceding rows in the group."""
    return WindowCalculation(
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows_window(window)), lit(0)
        ),
        value=lit(1),
        summarize=lambda sort_key: count("*"),
        combine=lambda local_count, offset: local_count + offset,
    )


def _find_skewed_groups(
    df: DataFrame, group_hash: Column, max_unsliced_rows: int
) -> list[int]:
    """Return the hashes of groups larger than both ``max_unsliced_rows`` and the average shuffle partition.

    There are always fewer such groups than shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    observation = Observation()
    group_sizes = (
        df.groupBy(group_hash)
        .count()
        .observe(observation, F.sum("count").alias("rows"))
    )
    largest = (
        group_sizes.filter(col("count") > max_unsliced_rows)
        .orderBy(desc("count"))
        .limit(num_partitions)
        .collect()
    )
    return [
        key for key, size in largest if size > observation.get["rows"] / num_partitions
    ]


def repartition_evenly_by_range(
    df: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Range partition ``df`` into evenly sized partitions, even if most rows are exact duplicates.

    The input partition ID breaks ties between duplicates and is stable across task retries.
    """
    tagged_df = df.withColumn(_ORIGIN, spark_partition_id())
    return tagged_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_keys, _ORIGIN
    ).drop(_ORIGIN)


def _assign_slice_ids(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Assign a slice ID per range partition and materialize, since Spark resamples the bounds on every evaluation."""
    return materialize(
        repartition_evenly_by_range(df, sort_keys).withColumn(
            _SLICE, spark_partition_id()
        ),
        "slices",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the non-null columns ``keys`` and sorted ascending by ``order`` within each group."""

    keys: Sequence[str]
    order: Sequence[Column]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        max_unsliced_rows: int = MAX_UNSLICED_ROWS,
    ) -> Self:
        """Detect and slice skewed groups. This eagerly counts rows per key, so ``df`` should be cheap to scan."""
        group_hash = xxhash64(*keys)
        skewed_hashes = _find_skewed_groups(df, group_hash, max_unsliced_rows)
        # Repartition here to keep the sort keys and other expressions that a window adds out of the shuffle.
        if not skewed_hashes:
            return cls(keys, order, df.repartition(*keys))
        is_skewed = group_hash.isin(skewed_hashes)
        sliced = _assign_slice_ids(df.filter(is_skewed), [*keys, *order])
        return cls(keys, order, df.filter(~is_skewed).repartition(*keys), sliced)

    @classmethod
    def in_slices(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> Self:
        """Slice every group. Intended for low-cardinality keys; ``df`` should be cheap to scan."""
        return cls(keys, order, df.limit(0), _assign_slice_ids(df, [*keys, *order]))

    def with_columns(self, **calculations: WindowCalculation) -> Self:
        """Add one column for each calculation."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unsliced = self.whole.withColumns(
            {name: calc.over(calc.value, window) for name, calc in calculations.items()}
        )
        return replace(
            self,
            whole=unsliced,
            sliced=self.sliced and self._calculate_by_slice(calculations),
        )

    def _calculate_by_slice(
        self, calculations: dict[str, WindowCalculation]
    ) -> DataFrame:
        slice_key = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        sort_key = struct(*self.order)

        summaries = self.sliced.groupBy(*slice_key).agg(
            *(
                calc.summarize(sort_key).alias(name)
                for name, calc in calculations.items()
            )
        )
        carryover = struct(
            *(
                calc.over(col(name), group_window).alias(name)
                for name, calc in calculations.items()
            )
        )
        # Small enough to broadcast: at most one row per shuffle partition plus one per skewed group.
        carryover_df = broadcast(
            summaries.select(*slice_key, carryover.alias("_carried"))
        )
        result_columns = {
            name: calc.combine(
                calc.over(calc.value, slice_window), col("_carried")[name]
            )
            for name, calc in calculations.items()
        }
        partitioned_df = self.sliced.repartitionById(
            get_shuffle_partitions(self.sliced.sparkSession), _SLICE
        )
        return (
            partitioned_df.join(carryover_df, slice_key)
            .withColumns(result_columns)
            .drop("_carried")
        )

    def filter(self, condition: Column) -> Self:
        """Filter rows by ``condition``. Subsequent calculations see only the matching rows."""
        return replace(
            self,
            whole=self.whole.filter(condition),
            sliced=self.sliced and self.sliced.filter(condition),
        )

    def rows(self) -> DataFrame:
        """Return all rows, in no particular order."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE))
        )
