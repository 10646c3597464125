"""Exact top-k inner product search with one KD-tree per shard.

Vectors are hash-partitioned into shards, and each shard is split at the median of its widest dimension until the leaves
are small. Queries are run against the shards in blocks, over a few passes of increasing size. Each query's current k-th
best score becomes its threshold for the next pass, so later shards prune every bounding box that cannot beat the
threshold and emit only the hits that do.

Pruning is effective in low dimensions. In high dimensions most leaves are scanned, with one matrix multiplication each,
and the cost is proportional to queries times vectors, as for any exact search.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pricepanel.storage.scratch import materialize, materialize_with_counts

_NO_SCORE = -(2**63) + 1
_PASS_GROWTH_FACTOR = 8
_QUERIES_PER_TRAVERSAL = 256
_HITS_SCHEMA = "query_id long, vec_id long, score long"
_RANKED_HITS_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where it is null, non-finite or overflows a long."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Return one integer vector per id, dropping rows that contain nulls or whose scores could overflow a long."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = df.select(col(id_column).cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.filter(col(id_column).isNotNull() & (squared_norm < 9e18))
    return valid_df.groupBy(id_column).agg(F.min("vector").alias("vector"))


def _to_padded_matrix(
    vectors: pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond ``dimensions`` would only multiply zeros and are dropped."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(lengths.max(), dimensions or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def median_split(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the leaf id of each point. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""
    leaf_ids = np.empty(len(points), np.int64)
    stack = [(1, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if len(indices) <= leaf_size:
            leaf_ids[indices] = node
            continue
        mid = len(indices) // 2
        split_dim = np.ptp(points[indices], axis=0).argmax()
        indices = indices[np.argpartition(points[indices, split_dim], mid)]
        stack += [(2 * node, indices[:mid]), (2 * node + 1, indices[mid:])]
    return leaf_ids


class TopKHits:
    """The top k hits for a batch of queries. Unfilled slots hold the threshold that a hit must beat."""

    def __init__(
        self, cutoff_scores: np.ndarray, cutoff_ids: np.ndarray, k: int
    ) -> None:
        self.scores = np.repeat(cutoff_scores[:, None], k, axis=1)
        self.ids = np.repeat(cutoff_ids[:, None], k, axis=1)

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge the entries of ``scores`` (``query_idx`` by ``ids``) selected by ``mask`` into the top k."""
        k = self.scores.shape[1]
        cutoff = self.scores[query_idx, -1:]
        rows, columns = np.nonzero(
            mask
            & (
                (scores > cutoff)
                | (scores == cutoff) & (ids < self.ids[query_idx, -1:])
            )
        )
        changed = np.unique(query_idx[rows])
        all_query_idx = np.concatenate([np.repeat(changed, k), query_idx[rows]])
        all_scores = np.concatenate(
            [self.scores[changed].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        order = np.lexsort([all_ids, -all_scores, all_query_idx])
        top_idx = order[
            np.searchsorted(all_query_idx[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = all_scores[top_idx], all_ids[top_idx]


class KdTree:
    """A KD-tree over one shard, storing the points of each leaf and the tight bounding box of each node."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_ids: np.ndarray
    ) -> None:
        self.leaves = {
            leaf: (ids[leaf_ids == leaf], points[leaf_ids == leaf])
            for leaf in np.unique(leaf_ids).tolist()
        }
        self.boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._enclose(1)
        self.compared = 0

    def _enclose(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        if node in self.leaves:
            points = self.leaves[node][1]
        else:
            points = np.array([*self._enclose(2 * node), *self._enclose(2 * node + 1)])
        self.boxes[node] = points.min(axis=0).astype(float), points.max(axis=0).astype(
            float
        )
        return self.boxes[node]

    def bounds(self, node: int, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the node's bounding box."""
        low, high = self.boxes[node]
        return queries @ low + np.maximum(queries, 0) @ (high - low)

    def likeliest_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf each query reaches by greedily descending to the child with the higher upper bound."""
        nodes = np.ones(len(queries), np.int64)
        for node in sorted(self.boxes.keys() - self.leaves.keys()):
            batch = queries[nodes == node]
            nodes[nodes == node] = 2 * node + (
                self.bounds(2 * node + 1, batch) > self.bounds(2 * node, batch)
            )
        return nodes

    def search(
        self, queries: np.ndarray, skip_ids: np.ndarray | None, top_hits: TopKHits
    ) -> None:
        """Update ``top_hits`` with every point that could be in a query's top k. Similar queries share a traversal."""
        float_queries = queries.astype(float)
        max_abs_scores = np.abs(float_queries) @ np.abs(self.boxes[1]).max(axis=0)
        # Doubles multiply faster and are exact below 2**53. Above that, the bounds need a tolerance for rounding error.
        exact_queries = float_queries if max_abs_scores.max() < 2**52 else queries
        tol = np.floor(max_abs_scores * 2**-40)
        order = np.argsort(self.likeliest_leaves(float_queries), kind="stable")
        for batch_idx in np.array_split(
            order, math.ceil(len(order) / _QUERIES_PER_TRAVERSAL)
        ):
            heap = [(0.0, 1, batch_idx, np.full(len(batch_idx), np.inf))]
            while heap:
                _, node, active, bounds = heapq.heappop(heap)
                active = active[bounds + tol[active] >= top_hits.scores[active, -1]]
                if not len(active):
                    continue
                if node in self.leaves:
                    ids, points = self.leaves[node]
                    scores = (
                        exact_queries[active] @ points.T.astype(exact_queries.dtype)
                    ).astype(np.int64)
                    top_hits.offer(
                        active,
                        ids,
                        scores,
                        np.True_ if skip_ids is None else ids != skip_ids[active, None],
                    )
                    self.compared += scores.size
                    continue
                for child in 2 * node, 2 * node + 1:
                    bounds = self.bounds(child, float_queries[active])
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class KdIndex:
    """A materialized table of ``vec_id``, ``vector``, ``shard`` and ``leaf``, with its shard count."""

    rows: DataFrame
    shards: int

    def top_k(
        self, queries: DataFrame, k: int, skip_own: bool = False, block_rows: int = 8192
    ) -> DataFrame:
        """Return up to ``k`` hits with the highest inner product for each query, breaking ties by smaller id.

        ``queries`` has ``query_id`` and ``vector``, and is cleaned as in :func:`build_index`. ``skip_own`` excludes the
        vector with the same id as the query. Each task holds one shard and ``block_rows`` queries. The result has
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, and is empty if there are no queries or no vectors.
        """
        if k < 1:
            raise ValueError("k is at least 1")

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return pa.table(
                    dict.fromkeys(
                        ["query_id", "vec_id", "score"], np.empty(0, np.int64)
                    )
                )
            points = _to_padded_matrix(shard["vector"])
            query_ids, cutoff_scores, cutoff_ids = (
                block[name].to_numpy() for name in ("query_id", "bar_score", "bar_id")
            )
            top_hits = TopKHits(cutoff_scores, cutoff_ids, k)
            tree = KdTree(shard["vec_id"].to_numpy(), points, shard["leaf"].to_numpy())
            tree.search(
                _to_padded_matrix(block["vector"], points.shape[1]),
                query_ids if skip_own else None,
                top_hits,
            )
            new = np.nonzero(
                (top_hits.scores != cutoff_scores[:, None])
                | (top_hits.ids != cutoff_ids[:, None])
            )
            return pa.table(
                {
                    "query_id": query_ids[new[0]],
                    "vec_id": top_hits.ids[new],
                    "score": top_hits.scores[new],
                }
            )

        queries, counts = materialize_with_counts(
            _select_valid_vectors(queries, "query_id"), "queries", size=lit(1)
        )
        num_blocks = max(1, math.ceil(counts["size"] / block_rows))
        queries = queries.withColumn("block", pmod(F.hash("query_id"), lit(num_blocks)))
        best_hits = queries.sparkSession.createDataFrame([], _RANKED_HITS_SCHEMA).limit(
            0
        )
        shards_searched = 0
        while shards_searched < self.shards:
            # Block b searches shards in the order b, b + 1, ..., which balances each pass across all shards.
            step_range = (
                shards_searched,
                min(self.shards, max(1, shards_searched * _PASS_GROWTH_FACTOR)) - 1,
            )
            cutoffs = coalesce("score", lit(_NO_SCORE)).alias("bar_score"), zeroifnull(
                "vec_id"
            ).alias("bar_id")
            query_rows = (
                queries.join(best_hits.filter(col("rank") == k), "query_id", "left")
                .withColumn("step", explode(sequence(*map(lit, step_range))))
                .withColumn("shard", (col("block") + col("step")) % self.shards)
                .select("shard", "block", "query_id", "vector", *cutoffs)
            )
            index_rows = self.rows.withColumn(
                "block", explode(self._visiting_blocks(num_blocks, *step_range))
            )
            cogrouped = index_rows.groupBy("shard", "block").cogroup(
                query_rows.groupBy("shard", "block")
            )
            hits = cogrouped.applyInArrow(search_shard, _HITS_SCHEMA).unionByName(
                best_hits.drop("rank")
            )
            best_hits = materialize(_rank_top_k(hits, k), "best-hits")
            shards_searched = step_range[1] + 1
        return best_hits

    def _visiting_blocks(
        self, num_blocks: int, first_step: int, last_step: int
    ) -> Column:
        def is_routed_to_shard(block: Column) -> Column:
            return pmod(col("shard") - block, lit(self.shards)).between(
                first_step, last_step
            )

        return F.filter(sequence(lit(0), lit(num_blocks - 1)), is_routed_to_shard)


def build_index(
    vectors: DataFrame, shard_rows: int = 16_384, leaf_size: int = 256
) -> KdIndex:
    """Index a table of ``vec_id`` and integer ``vector``. Use :func:`quantize` to convert non-integer vectors.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm overflows a long. Duplicate
    ids keep the smallest vector. Shorter vectors are zero-padded, and other columns are ignored. Shards are
    hash-partitioned by id, so a vector with many copies does not cause skew.
    """

    def assign_leaves(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        return shard.append_column(
            "leaf",
            pa.array(median_split(_to_padded_matrix(shard["vector"]), leaf_size)),
        )

    valid_df, counts = materialize_with_counts(
        _select_valid_vectors(vectors, "vec_id"), "vectors", size=lit(1)
    )
    num_shards = max(1, math.ceil(counts["size"] / shard_rows))
    sharded = valid_df.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    ).groupBy("shard")
    index_rows = sharded.applyInArrow(
        assign_leaves, "vec_id long, vector array<long>, shard int, leaf long"
    )
    return KdIndex(materialize(index_rows, "kd-index"), num_shards)
