"""Exact substring deduplication: remove long repeated passages using a distributed suffix sort.

1. Split each text into runs of suffixes (see :mod:`pricepanel.llm.suffix_sort`). A run whose leading bytes have a
   unique hash cannot have an equal neighbour in the suffix array, so it is excluded from the sort.
2. Sample splitters from the remaining suffixes and use them to range-partition the suffixes by their leading bytes.
3. Sort each bucket with multikey quicksort and emit the suffixes that equal a neighbour.
4. Neighbours across a bucket boundary can only be equal if both equal its splitter. These are detected during
   partitioning, so a passage with millions of copies does not skew any bucket.

Hashes are only used to prune candidates. Every removal is confirmed by a byte comparison.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from pricepanel.functions.binding import let
from pricepanel.llm import batches
from pricepanel.llm.batches import Shard, find_parent_indices
from pricepanel.llm.documents import (
    document_key,
    deduplicate_by_document_key,
    text_or_empty,
)
from pricepanel.llm.expressions import merge_spans, split_around_spans
from pricepanel.llm.passages import find_shared_spans
from pricepanel.llm.suffix_sort import Runs, SuffixOrder, extract_runs
from pricepanel.session import broadcast_value, get_shuffle_partitions
from pricepanel.storage.scratch import materialize, materialize_with_counts

_OVERSAMPLING = 16
# Caps the number of broadcast splitters and their sample size. Beyond this limit, buckets get larger instead.
_MAX_BUCKETS = 200_000


class _Splitters(NamedTuple):
    """Boundaries of evenly sized ranges: ascending sort ``keys`` and their source suffix locations (``owners``)."""

    keys: np.ndarray
    owners: pa.Table


def _to_run_columns(
    doc_keys: pa.Array, shard: Shard, runs: Runs, base_offsets: np.ndarray | None = None
) -> dict:
    """Convert ``runs`` to columns with document-relative starts. ``base_offsets`` locates each text in its document."""
    text_idx = find_parent_indices(shard.offsets, runs.start)
    start = (
        runs.start
        - shard.offsets[text_idx]
        + (0 if base_offsets is None else base_offsets[text_idx])
    )
    return {
        "key": doc_keys.take(text_idx),
        "start": start,
        "count": runs.count,
        "lead": runs.lead,
    }


def _unpack_runs(table: pa.Table) -> tuple[Shard, Runs]:
    """Convert a table of runs with a ``bytes`` column into a single shard and the runs over it."""
    shard = batches.to_shard(table["bytes"])
    return shard, Runs(
        shard.offsets[:-1], table["count"].to_numpy(), table["lead"].to_numpy()
    )


def _find_periodic_runs(
    shard: Shard, runs: Runs, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, Runs]:
    """Return the indices of runs that repeat the bytes at the previous anchor, and the suffix ranges proven repeated.

    Periodic text such as ``ha ha ha ...`` produces one run per period, which would otherwise cost many times its size.
    """
    candidates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    start = runs.start[candidates]
    size = runs.count[candidates] + length - 1
    prev_start = start - np.diff(runs.start + runs.lead)[candidates - 1]
    matches = [
        shard.data[a : a + n] == shard.data[b : b + n]
        for a, b, n in zip(start, prev_start, size)
    ]
    periodic = np.array(matches, bool) & (
        prev_start >= shard.offsets[find_parent_indices(shard.offsets, start)]
    )
    first, end = batches.merge_overlapping_spans(
        prev_start[periodic], (start + runs.count[candidates])[periodic] + 1
    )
    return candidates[periodic], Runs(first, end - 1 - first, np.zeros_like(first))


def _hash_runs(texts: DataFrame, order: SuffixOrder, schema: str) -> DataFrame:
    """Return all runs with a ``hash`` of their leading bytes, which is null for ranges already known to be repeated."""
    prefix_length = order.shared_bytes(order.reach)

    def hash_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for rows, shard in batches.shards(batch["text"]):
                runs, keys = extract_runs(shard, order), batch["key"][rows]
                prefixes = (
                    shard.data[anchor : anchor + prefix_length]
                    for anchor in (runs.start + runs.lead).tolist()
                )
                hashes = np.fromiter(map(xxh3_64_intdigest, prefixes), np.uint64).view(
                    np.int64
                )
                periodic, repeated = _find_periodic_runs(
                    shard, runs, hashes, order.length
                )
                aperiodic = np.delete(np.arange(len(hashes)), periodic)
                yield pa.record_batch(
                    _to_run_columns(keys, shard, runs.take(aperiodic))
                    | {"hash": hashes[aperiodic]}
                )
                null_hashes = pa.nulls(len(repeated.start), pa.int64())
                yield pa.record_batch(
                    _to_run_columns(keys, shard, repeated) | {"hash": null_hashes}
                )

    return texts.mapInArrow(hash_partition, f"{schema}, hash long")


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("key").agg(
        sort_array(collect_set(struct("start", "count", "lead"))).alias("runs")
    )


def _attach_run_bytes(documents: DataFrame, length: int) -> DataFrame:
    """Explode each document's ``runs`` array into one row per run, adding the ``bytes`` its suffixes start with."""

    def add_bytes_to_runs(text: Column) -> Column:
        def add_bytes(run: Column) -> Column:
            position = (run["start"] + 1).cast("int")
            size = (run["count"] + length - 1).cast("int")
            return run.withField("bytes", substring(text, position, size))

        return transform("runs", add_bytes)

    return documents.select("key", inline(let(col("text"), add_bytes_to_runs)))


def _sample_splitters(
    texts: DataFrame, runs: DataFrame, fraction: float, order: SuffixOrder
) -> _Splitters:
    """Sample one suffix from each of a ``fraction`` of the runs, sort the sample and pick evenly spaced splitters."""

    @arrow_udf("binary")
    def sort_key(prefixes: pa.Array, leads: pa.Array) -> pa.Array:
        shard = batches.to_shard(prefixes)
        return pa.array(
            map(bytes, order.keys(shard.data, shard.offsets[:-1], leads.to_numpy())),
            pa.binary(),
        )

    offset = pmod(F.hash("key", "start"), "count")
    sampled_runs = runs.filter(
        pmod(xxhash64("key", "start"), lit(2**40)) < fraction * 2**40
    ).withColumns(
        {"start": col("start") + offset, "count": lit(1), "lead": col("lead") - offset}
    )
    suffixes = _attach_run_bytes(
        texts.join(broadcast(_group_runs_by_document(sampled_runs)), "key"),
        order.length,
    )
    sample = materialize(
        suffixes.select("key", "start", sort_key("bytes", "lead").alias("sort_key")),
        "suffix-sample",
    )
    splitters = (
        sample.orderBy("sort_key")
        .filter(monotonically_increasing_id() % _OVERSAMPLING == 0)
        .toArrow()
    )
    keys, first_indices = np.unique(
        np.array(splitters["sort_key"].to_pylist(), order.key_type), return_index=True
    )
    return _Splitters(keys, splitters.select(["key", "start"]).take(first_indices))


def _assign_buckets(
    rows: pa.Table, splitters: _Splitters, order: SuffixOrder
) -> Iterator[pa.Table]:
    """Assign each run to a ``bucket``, halving runs that cross a bucket boundary.

    Suffixes found to be repeated during assignment are emitted with null ``bytes`` and distributed across all buckets.
    """
    shard, runs = _unpack_runs(rows)

    def to_table(subset: Runs) -> pa.Table:
        return pa.table(
            _to_run_columns(rows["key"], shard, subset, rows["start"].to_numpy())
        )

    def route(table: pa.Table, run_bytes: list, buckets: np.ndarray) -> pa.Table:
        table = table.append_column("bytes", pa.array(run_bytes, pa.binary()))
        return table.append_column("bucket", pa.array(buckets, pa.int32()))

    def route_known_repeats(table: pa.Table) -> pa.Table:
        salts = xxh3_64_intdigest(shard.data[: 2**16]) % 2**32 + np.arange(len(table))
        return route(table, [None] * len(table), salts % (len(splitters.keys) + 1))

    def find_buckets(keys: np.ndarray, side: str) -> np.ndarray:
        return np.searchsorted(splitters.keys, keys.view(order.key_type).ravel(), side)

    for span in order.spans():
        runs = runs.cut(span)[0]
        duplicates, distinct_idx = order.twins(shard.data, runs)
        yield route_known_repeats(to_table(duplicates))
        runs = runs.take(distinct_idx)
        keys = order.keys(shard.data, runs.start, runs.lead)
        unshared_bytes = keys[:, order.shared_bytes(span) + (span == 1) :]
        unshared_bytes[:] = 0x00
        min_bucket = find_buckets(keys, "left")
        unshared_bytes[:] = 0xFF
        resolved = min_bucket == find_buckets(keys, "right")
        assigned, runs = runs.take(resolved), runs.take(~resolved)
        ends = assigned.start + assigned.count + order.length - 1
        yield route(
            to_table(assigned),
            [shard.data[a:b] for a, b in zip(assigned.start, ends)],
            min_bucket[resolved],
        )

    # Each remaining suffix equals a splitter. Both are repeats, unless the splitter was sampled from this same suffix.
    tied, boundary = to_table(runs), splitters.owners.take(min_bucket[~resolved])
    location_pairs = zip(
        tied.select(["key", "start"]).to_pylist(), boundary.to_pylist()
    )
    is_repeat = pa.array(
        [suffix_loc != splitter_loc for suffix_loc, splitter_loc in location_pairs],
        pa.bool_(),
    )
    boundary = boundary.append_column("count", tied["count"]).append_column(
        "lead", tied["lead"]
    )
    yield from (
        route_known_repeats(table.filter(is_repeat))
        for table in (tied, boundary.cast(tied.schema))
    )


def _find_repeated_suffixes(
    runs: DataFrame, splitters: _Splitters, order: SuffixOrder, schema: str
) -> DataFrame:
    """Return the repeated suffixes in ``runs``, which must have a ``bytes`` column."""
    broadcast_splitters = broadcast_value(runs.sparkSession, splitters)

    def route_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            tables = _assign_buckets(
                pa.Table.from_batches([batch]), broadcast_splitters.value, order
            )
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        rows = bucket.filter(bucket["bytes"].is_valid())
        shard, unsorted = _unpack_runs(rows)
        repeats = pa.table(
            _to_run_columns(
                rows["key"],
                shard,
                order.repeated(shard.data, unsorted),
                rows["start"].to_numpy(),
            )
        )
        known_repeats = bucket.filter(bucket["bytes"].is_null()).select(
            repeats.column_names
        )
        return pa.concat_tables([repeats, known_repeats.cast(repeats.schema)])

    routed = runs.mapInArrow(route_partition, f"{schema}, bytes binary, bucket int")
    return (
        routed.repartitionById(len(splitters.keys) + 1, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_repeats, schema)
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_runs: int = 30_000,
    shared_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once. No copy is kept.

    Texts are compared as UTF-8 bytes. A repeat may occur within one document and overlap itself, but never spans two
    documents. ``bucket_runs`` is the target number of runs per sort task, at about ``1.3 * min_bytes`` bytes per run.
    Returns one row per document with ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, exclusive ``end``) and
    the ``kept`` bytes, which may not align with character boundaries.

    A passage of many short words can be shorter than ``min_bytes``, in which case it is kept. If ``shared_words`` is
    set (minimum 16), a ``shared`` column is appended. It holds the spans, as word offsets into the input, of all
    passages of at least that many words that also occur in another document, whether or not they were removed. Words
    are delimited by any sequence of ASCII whitespace.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with the same id and text
    are deduplicated; all other rows are separate documents, even if their ids are equal or null. Other columns are
    ignored, and empty input returns no rows.
    """
    order = SuffixOrder(min_bytes)
    docs = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    texts = docs.select(document_key().alias("key"), "text")
    schema = f"key {texts.schema['key'].dataType.simpleString()}, start long, count long, lead long"
    unique_docs = deduplicate_by_document_key(docs).select("key", "row.text")
    shared_spans = (
        None
        if shared_words is None
        else find_shared_spans(texts, unique_docs, shared_words)
    )

    runs = materialize(_hash_runs(texts, order, schema), "suffix-runs")
    dup_hashes = materialize(
        runs.groupBy("hash").count().filter(col("count") > 1).select("hash"),
        "shared-hashes",
    )
    candidates, counts = materialize_with_counts(
        runs.join(dup_hashes, "hash", "left_semi").drop("hash"),
        "candidate-runs",
        runs=lit(1),
    )
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(counts["runs"] / bucket_runs),
    )
    sample_fraction = (
        _OVERSAMPLING * min(num_buckets, _MAX_BUCKETS) / max(counts["runs"], 1)
    )
    splitters = _sample_splitters(texts, candidates, sample_fraction, order)

    # All joins reuse the same shuffle of the texts. Sorting keeps bucket assignment deterministic across task retries.
    candidate_docs = unique_docs.join(
        _group_runs_by_document(candidates), "key"
    ).sortWithinPartitions("key")
    repeated = _find_repeated_suffixes(
        _attach_run_bytes(candidate_docs, min_bytes), splitters, order, schema
    )
    repeated = repeated.union(runs.filter(col("hash").isNull()).drop("hash"))
    byte_span = struct(
        "start", (col("start") + col("count") + min_bytes - 1).alias("end")
    )
    removals = repeated.groupBy("key").agg(
        merge_spans(collect_set(byte_span)).alias("spans")
    )

    spans = coalesce("spans", array())
    kept = array_join(
        split_around_spans(col("text"), spans).cast("array<string>"), ""
    ).cast("binary")
    result = unique_docs.join(removals, "key", "left")
    columns = [
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        kept.alias("kept"),
    ]
    if shared_spans is None:
        return result.select(*columns)
    return result.join(shared_spans, "key", "left").select(
        *columns, coalesce("shared", array()).alias("shared")
    )
