"""Test KD-tree search against brute-force inner product search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pricepanel.llm import queries, queries_sql
from pricepanel.llm.search import KdTree, TopKHits, build_index, median_split, quantize
from tests.llm.corpora import assert_equals_sql, frame, with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))
    )


def run_search(spark, rows, query_rows, k, skip_own=True, **options):
    index = build_index(vectors(spark, rows), **options)
    query_df = vectors(spark, query_rows).withColumnRenamed("vec_id", "query_id")
    return sorted(
        map(tuple, index.top_k(query_df, k, skip_own, block_rows=16).collect())
    )


def reference_search(rows, query_rows, k, skip_own=True):
    hits = []
    for query_id, query in query_rows:
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in rows
            if i != query_id or not skip_own
        )
        hits += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(("dimensions", "shard_rows"), [(2, 30), (24, 200)])
def test_handles_ties_and_duplicate_vectors_across_shards_and_blocks(
    spark, dimensions, shard_rows
):
    rng = random.Random(dimensions)
    rows = [
        (
            i,
            (
                [rng.randint(-3, 3) for _ in range(dimensions)]
                if i % 3
                else [2] * dimensions
            ),
        )
        for i in range(-99, 400)
    ]
    rows += [
        (1000, [0] * dimensions),
        (1001, []),
        (1002, [5]),
        (1003, [1] * (dimensions + 3)),
    ]
    query_rows = rows[::13] + rows[-4:]
    assert run_search(
        spark, rows, query_rows, 7, shard_rows=shard_rows, leaf_size=4
    ) == reference_search(rows, query_rows, 7)


def test_handles_invalid_rows_duplicate_ids_and_large_scores(spark):
    valid = [(1, [2**30 + 1, 3]), (2, [2**30 + 3, -1]), (3, [2**30 + 3, 0])]
    rows = [
        *valid,
        valid[0],
        (2, [2**30 + 9, 0]),
        (4, None),
        (5, [1, None]),
        (None, [1, 1]),
        (6, [2**62, 0]),
    ]
    assert run_search(
        spark, rows, rows, 5, skip_own=False, leaf_size=1
    ) == reference_search(valid, valid, 5, skip_own=False)


def test_empty_tables(spark):
    assert (
        run_search(spark, [], [(1, [1])], 3)
        == run_search(spark, [(1, [1])], [], 3)
        == []
    )


def test_quantize_floors_values_and_nulls_non_finite_or_out_of_range(spark):
    vector = lit([0.99, -0.001, float("nan"), float("-inf"), 1e300])
    assert spark.range(1).select(quantize(vector, 64)).first()[0] == [
        63,
        -1,
        None,
        None,
        None,
    ]


def test_bounding_boxes_and_propagated_threshold_prune_search():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (20_000, 3))
    query_vectors = rng.integers(-1000, 1000, (50, 3))
    kth_scores = np.sort(query_vectors @ points.T)[:, -5]
    comparison_counts = []
    for threshold in np.full(50, -(2**62)), kth_scores - 1:
        tree = KdTree(np.arange(20_000), points, median_split(points, 32))
        hits = TopKHits(threshold, np.zeros(50, int), 5)
        tree.search(query_vectors, None, hits)
        assert (hits.scores[:, -1] == kth_scores).all()
        comparison_counts.append(tree.compared)
    assert comparison_counts[1] < comparison_counts[0] < 0.1 * 50 * 20_000


def test_report_matches_sql_on_sample_data(spark, sample_dir):
    assert_equals_sql(
        queries.top_inner_products(spark, sample_dir),
        queries_sql.TOP_INNER_PRODUCTS,
        sample_dir,
    )
