"""Array column expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    call_function,
    ceil,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    zip_with,
)

from pricepanel.functions.binding import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, in log2(n) passes over the array."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: coalesce(combine(value, get(acc, i - stride)), value)
        )

    def scan(array: Column) -> Column:
        last_step = ceil(log2(greatest(size(array), lit(2)))).cast("int") - 1
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The first two struct fields must be ``start`` and ``end``.

    The result is sorted by ``start``. Any other fields come from the first span in each merged group.
    """

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span["start"] > get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(first_spans, ends, lambda span, end: span.withField("end", end))

    def running_max_end(sorted_spans: Column) -> Column:
        return prefix_scan(transform(sorted_spans, lambda span: span["end"]), greatest)

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            running_max_end(sorted_spans),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def split_around_spans(data: Column, spans: Column, unit_bytes: int = 1) -> Column:
    """Split binary ``data`` into the n + 1 segments around n merged spans, with offsets in units of ``unit_bytes``."""

    def split(buffer: Column) -> Column:
        starts = array_prepend(
            transform(spans, lambda span: (span["end"] * unit_bytes).cast("int")), 0
        )
        ends = transform(spans, lambda span: (span["start"] * unit_bytes).cast("int"))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(
                buffer, start + 1, coalesce(end, length(buffer)) - start
            ),
        )

    return let(data, split)
