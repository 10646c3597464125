"""Approximate nearest neighbor search over return series with an inverted file index (Sivic and Zisserman, 2003).

Spherical k-means clusters all tickers into cells, and each ticker is compared only with the members of its nearest
cells. The number of cells to probe is tuned by running an exact search for a bounded audit sample of tickers. Recall is
therefore maintained even when the data has no cluster structure, although the speedup is then small.

Cells are packed into shards that fit in memory. Each query ticker is shuffled once to every shard in which it probes a
cell, and all comparisons are matrix multiplications.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from pricepanel.analytics.matrices import (
    MarketSeries,
    to_list_array,
    find_top_k_indices,
    flatten_lists,
    split_batches,
    sum_partition_matrices,
)
from pricepanel.operators.series import ticker_window
from pricepanel.session import broadcast_value
from pricepanel.storage.scratch import materialize_with_counts

# Below this many tickers, the index uses a single cell.
_MIN_INDEXED_TICKERS = 256
_CENTRE_UPDATES = 5
_AUDITED_TICKERS = 1000
_SHARD_BYTES, _SEEKER_BLOCK_BYTES = 2**28, 2**29
_PRODUCT_ROWS = 1024
_PEERS = "ticker string, rank int, peer string, similarity double"
_ROUTES = "ticker string, vector binary, cell bigint, shard bigint, probes array<int>, shards array<bigint>"
_MATCHES = "ticker string, compared bigint, matches array<struct<peer: string, similarity: double>>"


class PeerSearchResult(NamedTuple):
    """The ``peers`` found, the total ticker and centroid ``comparisons``, and the ``recall`` on the audit sample."""

    peers: DataFrame
    comparisons: int
    recall: float


def _serialize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each vector to bytes, which Spark transfers much faster than an array."""
    for batch in batches:
        vectors = flatten_lists(batch["vector"]).reshape(batch.num_rows, -1)
        yield pa.record_batch(
            {
                "ticker": batch["ticker"],
                "vector": pa.array(map(bytes, vectors), pa.binary()),
            }
        )


def _deserialize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(
        len(vectors), -1
    )


def _sample_by_hash(vectors: DataFrame, count: int, salt: str) -> pa.Table:
    """Sample ``count`` tickers by salted hash, so the sample is deterministic across runs."""
    sampled_tickers = (
        vectors.select("ticker")
        .orderBy(xxhash64("ticker", lit(salt)), "ticker")
        .limit(count)
    )
    return (
        vectors.join(broadcast(sampled_tickers), "ticker", "left_semi")
        .toArrow()
        .sort_by("ticker")
    )


def _sum_vectors_by_centroid(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Sum the vectors assigned to each centroid, with the vector count in the last column."""
    num_cells, num_dates = centres.value.shape
    sums = np.zeros((num_cells, num_dates + 1))
    for batch in split_batches(batches, num_dates):
        vectors = _deserialize_vectors(batch["vector"])
        for cell, vector in zip((vectors @ centres.value.T).argmax(axis=1), vectors):
            sums[cell, :-1] += vector
            sums[cell, -1] += 1
    return sums


def _fit_centroids(
    vectors: DataFrame, num_cells: int, iterations: int
) -> tuple[Broadcast, np.ndarray]:
    """Run spherical k-means and return the broadcast unit centroids and the ticker count per cell."""
    centres = _deserialize_vectors(
        _sample_by_hash(vectors, num_cells, "centres")["vector"]
    )
    for _ in range(iterations + 1):
        broadcast_centres = broadcast_value(vectors.sparkSession, centres)
        sums = sum_partition_matrices(
            vectors.select("vector"),
            partial(_sum_vectors_by_centroid, broadcast_centres),
        )
        norms = np.linalg.norm(sums[:, :-1], axis=1, keepdims=True)
        centres = np.divide(sums[:, :-1], norms, out=centres.copy(), where=norms > 0)
    return broadcast_centres, sums[:, -1].astype(int)


def _find_audit_neighbors(
    centres: Broadcast,
    audited: Broadcast,
    count: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the audit sample's exact top matches per batch, with the number of ``probes`` needed to find each."""
    queries = _deserialize_vectors(audited.value["vector"])
    probes = (
        np.argsort(-(queries @ centres.value.T), axis=1, kind="stable").argsort(axis=1)
        + 1
    )
    for batch in split_batches(batches, queries.shape[1]):
        vectors = _deserialize_vectors(batch["vector"])
        cells = (vectors @ centres.value.T).argmax(axis=1)
        scores = queries @ vectors.T
        rows, columns = find_top_k_indices(scores, count + 1)
        pairs = {
            "ticker": audited.value["ticker"].combine_chunks().take(rows),
            "peer": batch["ticker"].take(columns),
        }
        yield pa.record_batch(
            pairs
            | {
                "similarity": scores[rows, columns],
                "probes": probes[rows, cells[columns]],
            }
        )


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(ticker_window().orderBy(desc("similarity"), "peer"))
    return (
        matches.filter(col("ticker") != col("peer"))
        .withColumn("rank", rank)
        .filter(col("rank") <= count)
    )


def _tune_probe_count(
    vectors: DataFrame, centres: Broadcast, count: int, recall: float
) -> tuple[int, float]:
    """Return the minimum probe count that exceeds ``recall`` by three standard errors, and its audit sample recall."""
    audited = broadcast_value(
        vectors.sparkSession, _sample_by_hash(vectors, _AUDITED_TICKERS, "audit")
    )
    matches = vectors.mapInArrow(
        partial(_find_audit_neighbors, centres, audited, count),
        "ticker string, peer string, similarity float, probes bigint",
    )
    required_probes = (
        _select_top_matches(matches, count)
        .select("probes")
        .toArrow()["probes"]
        .to_numpy()
    )
    target_recall = min(
        1, recall + 3 * math.sqrt(recall * (1 - recall) / _AUDITED_TICKERS)
    )
    probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return probes, float(np.mean(required_probes <= probes))


def _assign_cells_and_shards(
    centres: Broadcast,
    sizes: np.ndarray,
    probes: int,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each ticker's assigned ``cell`` and ``shard``, the cells it ``probes``, and the ``shards`` containing them.

    Cells are laid out contiguously and split into equal-sized shards, so a large cell can span several shards.
    """
    slots = np.maximum(sizes, 1)
    offsets = np.cumsum(slots) - slots
    shard_size = math.ceil(slots.sum() / shards)
    shard_ids = np.arange(shards)
    spans = (offsets[:, None] // shard_size <= shard_ids) & (
        shard_ids <= (offsets + slots - 1)[:, None] // shard_size
    )
    for batch in split_batches(batches, centres.value.shape[1]):
        nearest = np.argsort(
            -(_deserialize_vectors(batch["vector"]) @ centres.value.T),
            axis=1,
            kind="stable",
        )[:, :probes]
        cell = nearest[:, 0]
        shard_mask = spans[nearest].any(axis=1)
        yield pa.record_batch(
            {
                "ticker": batch["ticker"],
                "vector": batch["vector"],
                "cell": cell,
                "shard": (offsets[cell] + batch["draw"].to_numpy() % slots[cell])
                // shard_size,
                "probes": to_list_array(
                    nearest.ravel().astype(np.int32), np.full(len(cell), probes)
                ),
                "shards": to_list_array(
                    np.nonzero(shard_mask)[1], shard_mask.sum(axis=1)
                ),
            }
        )


def _update_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    first: int,
) -> None:
    """Merge ``scores`` into the top-k scores and IDs of ``rows`` in place. Candidate IDs start at ``first``."""
    improves = scores.max(axis=1) > top_scores[rows].min(axis=1)
    count = top_scores.shape[1]
    rows = rows[improves]
    merged = np.hstack([top_scores[rows], scores[improves]])
    top_columns = np.argpartition(merged, -count, axis=1)[:, -count:]
    previous_ids = np.take_along_axis(
        top_ids[rows], np.minimum(top_columns, count - 1), axis=1
    )
    top_scores[rows] = np.take_along_axis(merged, top_columns, axis=1)
    top_ids[rows] = np.where(
        top_columns < count, previous_ids, first + top_columns - count
    )


class _Shard:
    """An in-memory index shard, stored by input batch. A member's ID is its row index across all batches."""

    def __init__(self) -> None:
        self.tickers: list[str] = []
        self._batches: list[tuple[int, np.ndarray]] = []
        self._runs: list[tuple[int, int, np.ndarray]] = []

    def add(self, members: pa.RecordBatch) -> None:
        """Add a batch of members, which must be sorted by cell."""
        offset = len(self.tickers)
        vectors = _deserialize_vectors(members["vector"])
        self.tickers += members["ticker"].to_pylist()
        self._batches.append((offset, vectors))
        for cell, start, size in zip(
            *np.unique(
                members["cell"].to_numpy(), return_index=True, return_counts=True
            )
        ):
            for i in range(start, start + size, _PRODUCT_ROWS):
                self._runs.append(
                    (
                        cell,
                        offset + i,
                        vectors[i : min(i + _PRODUCT_ROWS, start + size)],
                    )
                )

    def matches(self, queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
        """Return each query's top ``count`` matches in its probed cells, and the number of members ``compared``."""
        vectors = _deserialize_vectors(queries["vector"])
        probes = flatten_lists(queries["probes"])
        order = np.argsort(probes, kind="stable")
        probed_cells = probes[order].astype(int)
        query_rows = order // (len(probes) // len(vectors))
        top_scores = np.full((len(vectors), count), -np.inf, np.float32)
        top_ids = np.full((len(vectors), count), -1)
        comparisons = np.zeros(len(vectors), int)
        for cell, offset, members in self._runs:
            start, end = np.searchsorted(probed_cells, [cell, cell + 1])
            for i in range(start, end, _PRODUCT_ROWS):
                rows = query_rows[i : min(i + _PRODUCT_ROWS, end)]
                _update_top_k(
                    top_scores, top_ids, rows, vectors[rows] @ members.T, offset
                )
                comparisons[rows] += len(members)
        found = top_ids >= 0
        columns = (
            pa.array(self.tickers).take(top_ids[found]),
            self._cosines(vectors, top_ids)[found],
        )
        matches = to_list_array(
            pa.StructArray.from_arrays(columns, ["peer", "similarity"]),
            found.sum(axis=1),
        )
        return pa.record_batch(
            {"ticker": queries["ticker"], "compared": comparisons, "matches": matches}
        )

    def _cosines(self, vectors: np.ndarray, member_ids: np.ndarray) -> np.ndarray:
        """Compute each vector's dot product with the members in ``member_ids``, accumulating in double precision."""
        cosines = np.zeros(member_ids.shape)
        for offset, members in self._batches:
            for rank, local_ids in enumerate(member_ids.T - offset):
                rows = np.flatnonzero((local_ids >= 0) & (local_ids < len(members)))
                cosines[rows, rank] = np.einsum(
                    "ij,ij->i",
                    vectors[rows],
                    members[local_ids[rows]],
                    dtype=np.float64,
                )
        return cosines


def _search_shard(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one shard into memory, then search it for each batch of queries. Member rows must precede query rows."""
    shard = _Shard()
    for batch in batches:
        num_members = batch["seeks"].false_count
        if num_members:
            shard.add(batch[:num_members])
        if num_members < batch.num_rows and shard.tickers:
            yield shard.matches(batch[num_members:], count)


def _search_probed_cells(
    vectors: DataFrame, centres: Broadcast, sizes: np.ndarray, probes: int, count: int
) -> DataFrame:
    """Find each ticker's top ``count`` matches per probed shard. Each task handles one shard and one query block."""
    num_tickers = int(sizes.sum())
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    min_splits = min(
        math.ceil(num_tickers / _PRODUCT_ROWS), math.ceil(math.sqrt(parallelism))
    )
    total_bytes = num_tickers * centres.value[0].nbytes
    shards, blocks = (
        max(min_splits, math.ceil(total_bytes / limit))
        for limit in (_SHARD_BYTES, _SEEKER_BLOCK_BYTES)
    )
    route = partial(_assign_cells_and_shards, centres, sizes, probes, shards)
    routes = vectors.withColumn("draw", xxhash64("ticker")).mapInArrow(route, _ROUTES)
    member_tasks = sequence(col("shard") * blocks, (col("shard") + 1) * blocks - 1)
    query_tasks = transform(
        "shards", lambda shard: shard * blocks + pmod(F.hash("ticker"), lit(blocks))
    )
    tasks = posexplode(concat(member_tasks, query_tasks).cast("array<int>")).alias(
        "place", "task"
    )
    return (
        routes.select("ticker", "vector", "cell", "probes", tasks)
        .withColumn("seeks", col("place") >= blocks)
        .repartitionById(shards * blocks, "task")
        .sortWithinPartitions("seeks", "cell", "ticker")
        .mapInArrow(partial(_search_shard, count), _MATCHES)
    )


def search_peers(
    vectors: DataFrame, count: int, recall: float = 0.9
) -> PeerSearchResult:
    """Find the approximate ``count`` nearest peers of each ``ticker`` by unit ``vector``, at the target ``recall``.

    Every ticker is indexed and queried. Only the probe count is estimated from a sample of 1,000 tickers.
    """
    float_vectors = vectors.select("ticker", col("vector").cast("array<float>"))
    serialized = float_vectors.mapInArrow(
        _serialize_vectors, "ticker string, vector binary"
    )
    vectors, input_counts = materialize_with_counts(
        serialized, "vectors", tickers=lit(True)
    )
    num_tickers = input_counts["tickers"]
    if num_tickers < 2:
        return PeerSearchResult(
            vectors.sparkSession.createDataFrame([], _PEERS), 0, 1.0
        )
    num_cells, iterations = (
        (4 * math.isqrt(num_tickers), _CENTRE_UPDATES)
        if num_tickers >= _MIN_INDEXED_TICKERS
        else (1, 0)
    )
    centres, sizes = _fit_centroids(vectors, num_cells, iterations)
    probes, measured_recall = _tune_probe_count(vectors, centres, count, recall)
    # Request one extra match because each ticker also matches itself.
    matches = _search_probed_cells(vectors, centres, sizes, probes, count + 1)
    matches, search_counts = materialize_with_counts(
        matches, "matches", pairs=col("compared")
    )
    peers = _select_top_matches(
        matches.select("ticker", inline("matches")), count
    ).select("ticker", "rank", "peer", "similarity")
    setup_comparisons = num_tickers * (
        num_cells * (iterations + 3) + min(num_tickers, _AUDITED_TICKERS)
    )
    return PeerSearchResult(
        peers, setup_comparisons + search_counts["pairs"], measured_recall
    )


def nearest_peers(
    panel: DataFrame, count: int = 5, min_returns: int = 100
) -> DataFrame:
    """Find each ticker's ``count`` nearest peers by cosine similarity of mean-centred log returns.

    Similarities are exact to single precision, and recall is at least 90%.
    """
    return search_peers(MarketSeries.of(panel, min_returns).unit_vectors(), count).peers
