"""Test the array expressions against plain Python results."""

import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col, lit

from pricepanel.llm.expressions import merge_spans, split_around_spans, prefix_scan
from tests.llm.corpora import frame


def test_prefix_scan_computes_cumulative_sums_for_short_arrays(spark):
    rng = random.Random(0)
    df = frame(
        spark,
        [([rng.randrange(99) for _ in range(n)],) for n in range(35)],
        values=pa.list_(pa.int64()),
    )
    for values, sums in df.select(
        "values", prefix_scan(col("values"), lambda a, b: a + b)
    ).collect():
        assert sums == list(accumulate(values))


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    df = frame(
        spark,
        [(0, []), (1, [(9, 10), (1, 5), (2, 3), (5, 6), (7, 8), (7, 8)])],
        n=pa.int8(),
        spans=pa.list_(span_type),
    )
    merged = df.orderBy("n").select(merge_spans(col("spans")).alias("spans"))
    without_spans, with_spans = merged.select(
        "spans", split_around_spans(lit(b"0123456789"), col("spans"))
    ).collect()
    assert tuple(without_spans) == ([], [b"0123456789"])
    assert tuple(with_spans) == ([(1, 6), (7, 8), (9, 10)], [b"0", b"6", b"8", b""])
