"""Near-duplicate detection using SimHash fingerprints and exact range search in a vantage-point tree.

Each tree node splits fingerprints by Hamming distance to its vantage point. The outer branch holds those beyond its
radius, and the inner branch holds those within the radius plus ``max_distance``. By the triangle inequality, any two
matching fingerprints share at least one branch, so all other branches can be pruned.

The top levels of the tree are built from a sample. Their leaves define the shards, which overlap at the boundaries, and
each task builds the subtree for its shard. Fingerprints are deduplicated first, and each shard emits a spanning forest
instead of all matching pairs, so neither exact nor near duplicates cause quadratic output.
"""

from collections.abc import Iterator
from itertools import count, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from pricepanel.llm.documents import document_key, deduplicate_by_document_key
from pricepanel.operators.graphs import connected_components, local_connected_components
from pricepanel.session import broadcast_value, get_shuffle_partitions
from pricepanel.storage.scratch import materialize, materialize_with_counts

BITS = 64
SHINGLE_SEED = 42
_LEAF_SIZE = 128
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE = 2**21
_SHARD_SIZES = 10_000, 2_000_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 2**15):
        bits = np.unpackbits(
            hashes[start : start + 2**15].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bitwise majority of the XXH64 hashes of its shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ),
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


class BallSplit(NamedTuple):
    """The split criterion of a vantage-point tree node."""

    vantage: np.uint64
    radius: int
    max_distance: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``points`` into the inner and outer branches. Points just beyond the radius belong to both."""
        distance = np.bitwise_count(points ^ self.vantage)
        return (
            points[distance <= self.radius + self.max_distance],
            points[distance > self.radius],
        )


class Node(NamedTuple):
    """An internal node in the top levels of the tree. An integer child is a shard id."""

    ball: BallSplit
    inner: "Node | int"
    outer: "Node | int"


def _find_best_split(points: np.ndarray, max_distance: int) -> BallSplit | None:
    """Return the split that minimizes the larger branch, or None if no split shrinks it enough.

    Tries a few vantage points from inside and outside the set.
    """
    candidates = points[[0, len(points) // 2]]
    best_split, best_size = None, 0.8 * len(points)
    for vantage in (*candidates, *(~candidates * np.uint64(0x9E3779B97F4A7C15))):
        cum_counts = np.cumsum(
            np.bincount(
                np.bitwise_count(points ^ vantage), minlength=BITS + 1 + max_distance
            )
        )
        max_branch_sizes = np.maximum(
            cum_counts[max_distance:], len(points) - cum_counts[: BITS + 1]
        )
        if max_branch_sizes.min() < best_size:
            best_split = BallSplit(
                vantage, int(max_branch_sizes.argmin()), max_distance
            )
            best_size = max_branch_sizes.min()
    return best_split


def _build_vp_tree(
    sample: np.ndarray, leaf_size: float, max_distance: int, shard_ids: Iterator[int]
) -> Node | int:
    ball = _find_best_split(sample, max_distance) if len(sample) > leaf_size else None
    if ball is None:
        return next(shard_ids)
    return Node(
        ball,
        *(
            _build_vp_tree(branch, leaf_size, max_distance, shard_ids)
            for branch in ball.branches(sample)
        ),
    )


def _assign_points_to_shards(
    node: Node | int, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of shard ids and points for each shard that receives any of ``points``."""
    if isinstance(node, int):
        yield np.full(len(points), node), points
        return
    for child, branch in zip((node.inner, node.outer), node.ball.branches(points)):
        if len(branch):
            yield from _assign_points_to_shards(child, branch)


def _find_close_pairs(points: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield every pair within ``max_distance`` at least once, as the columns of two-row arrays of bounded size."""
    ball = _find_best_split(points, max_distance) if len(points) > _LEAF_SIZE else None
    if ball is not None:
        for branch in ball.branches(points):
            yield from _find_close_pairs(branch, max_distance)
        return
    for start in range(0, len(points), _LEAF_SIZE):
        remaining = points[start:]
        left, right = np.nonzero(
            np.bitwise_count(remaining[:_LEAF_SIZE, None] ^ remaining) <= max_distance
        )
        if (left < right).any():
            yield remaining[np.stack([left, right])[:, left < right]]


def spanning_forest(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a two-row array pairing each non-root point with the smallest point in its connected component.

    ``points`` must be sorted in ascending order.
    """

    def reduce_to_forest(edges: list[np.ndarray]) -> np.ndarray:
        roots = local_connected_components(len(points), *np.concatenate(edges, axis=1))
        non_roots = np.flatnonzero(roots != np.arange(len(points)))
        return np.stack([non_roots, roots[non_roots]])

    edges, num_buffered = [np.empty((2, 0), np.int64)], 0
    for pairs in _find_close_pairs(points, max_distance):
        edges.append(np.searchsorted(points, pairs))
        num_buffered += pairs.shape[1]
        if num_buffered > 2**20:
            edges, num_buffered = [reduce_to_forest(edges)], 0
    return points[reduce_to_forest(edges)]


def _fingerprints_to_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def link_fingerprints(
    distinct_df: DataFrame, size: int, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance``.

    ``distinct_df`` holds ``size`` distinct fingerprints. ``shard_size`` is the target number of fingerprints per task.
    Neither the shard size nor the sampling affects the resulting components.
    """
    spark = distinct_df.sparkSession
    shard_size = shard_size or int(
        np.clip(size // get_shuffle_partitions(spark), *_SHARD_SIZES)
    )
    fraction = min(1.0, _SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE / max(size, 1))
    points = distinct_df.select("fingerprint")
    sample = points.filter(
        pmod(xxhash64("fingerprint"), lit(2**40)) < fraction * 2**40
    ).toArrow()
    tree = broadcast_value(
        spark,
        _build_vp_tree(
            np.sort(_fingerprints_to_uint64(sample)),
            fraction * shard_size,
            max_distance,
            count(),
        ),
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, fingerprints = map(
                np.concatenate,
                zip(
                    *_assign_points_to_shards(
                        tree.value, _fingerprints_to_uint64(batch)
                    )
                ),
            )
            yield pa.record_batch(
                {"shard": shard_ids, "fingerprint": fingerprints.view(np.int64)}
            )

    def build_edges(shard: pa.Table) -> pa.Table:
        non_roots, roots = spanning_forest(
            np.sort(_fingerprints_to_uint64(shard)), max_distance
        ).view(np.int64)
        return pa.table({"a": non_roots, "b": roots})

    return (
        points.mapInArrow(assign_shards, "shard long, fingerprint long")
        .groupBy("shard")
        .applyInArrow(build_edges, "a long, b long")
    )


class _DuplicateGroups(NamedTuple):
    documents: DataFrame
    members: DataFrame
    leaders: DataFrame


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int | None
) -> _DuplicateGroups:
    """Compute each document's fingerprint, each fingerprint's component and each component's smallest document key.

    All three are materialized so that adaptive query execution can split joins skewed by a fingerprint or component.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    documents = materialize(
        docs.select(document_key().alias("key"), fingerprint), "fingerprints"
    )
    distinct_df, counts = materialize_with_counts(
        documents.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-fingerprints",
        size=lit(1),
    )
    components = connected_components(
        link_fingerprints(distinct_df, counts["size"], max_distance, shard_size)
    )
    joined_df = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        joined_df.withColumn("component", coalesce("component", "fingerprint")),
        "members",
    )
    canonical_keys = materialize(
        members.groupBy("component").agg(F.min("key").alias("key")), "leaders"
    )
    return _DuplicateGroups(documents, members, canonical_keys)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`simhash` ``fingerprint`` and ``component_id`` (its group's smallest id).

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected component is a group. Null
    and blank texts share fingerprint 0 and are linked like any other text. Duplicate rows are preserved, and
    ``component_id`` is null if all ids in the group are null. Other columns are ignored. Empty input returns no rows.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, shard_size)
    canonical_ids = groups.leaders.select(
        "component", col("key.doc_id").alias("component_id")
    )
    labels = groups.members.drop("key").join(canonical_ids, "component")
    return groups.documents.join(labels, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by a hash of the text. A row with a null id is kept only if
    its group has no non-null id.
    """
    canonical_keys = _group_near_duplicates(
        docs, shingle_words, max_distance, shard_size
    ).leaders
    return (
        deduplicate_by_document_key(docs)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )
