"""Detect long word sequences shared between documents, regardless of their length in bytes.

1. Sliding word windows are grouped into runs using the algorithm in :mod:`pricepanel.llm.suffix_sort`, applied to
   words instead of bytes. Identical windows have the same *head*: the words common to every window in their run.
2. If a run's head is unique to one document, none of its windows are shared. If the full run is shared, all are.
3. Only the remaining runs, mostly at passage boundaries, are compared window by window.

Runs and windows are considered equal when two 64-bit hashes match: the head hash and the hash of all their words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from pricepanel.functions.binding import let
from pricepanel.llm import batches
from pricepanel.llm.batches import Shard, Words, find_parent_indices
from pricepanel.llm.expressions import merge_spans
from pricepanel.llm.suffix_sort import SuffixOrder, extract_runs
from pricepanel.storage.scratch import materialize, materialize_steps

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_BYTE_CLASSES = batches.build_byte_class_table(_WORD_PATTERN.encode())


def _hash_token_spans(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    view = memoryview(tokens)
    spans = (
        view[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )
    return np.fromiter(map(xxh3_64_intdigest, spans), np.uint64).view(np.int64)


def _extract_word_runs(
    keys: pa.Array, words: Words, order: SuffixOrder
) -> pa.RecordBatch:
    """Extract word runs, collapsing consecutive duplicates (``ha ha ha ...``) into one row with a ``times`` count."""
    tokens = words.hashes()
    runs = extract_runs(Shard(tokens.astype(np.uint8).tobytes(), words.offsets), order)
    doc_indices = find_parent_indices(words.offsets, runs.start)
    run_hashes = _hash_token_spans(tokens, runs.start, runs.count + order.length - 1)
    is_new_run = np.diff(doc_indices, prepend=-1) != 0
    is_new_run[1:] |= run_hashes[1:] != run_hashes[:-1]
    runs = runs.take(is_new_run)
    doc_indices = doc_indices[is_new_run]
    return pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "start": runs.start - words.offsets[doc_indices],
            "count": runs.count,
            "times": np.diff(np.flatnonzero(is_new_run), append=len(is_new_run)),
            "head": _hash_token_spans(
                tokens, runs.start + runs.lead, order.shared_bytes(order.reach)
            ),
            "hash": run_hashes[is_new_run],
        }
    )


def _summarize_occurrences(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's minimum document key hash (``holder``) and a multi-document flag (``several``)."""
    key_hash = xxhash64("key")
    return df.groupBy(*group_cols).agg(
        F.min(key_hash).alias("holder"),
        (F.min(key_hash) != F.max(key_hash)).alias("several"),
    )


def _find_candidate_runs(texts: DataFrame, order: SuffixOrder) -> DataFrame:
    """Return runs with a shared head. ``several`` flags fully shared runs and ``chosen`` marks a representative."""

    def extract_partition_runs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice, shard in batches.shards(batch["text"]):
                yield _extract_word_runs(
                    batch["key"][row_slice], shard.words(_WORD_BYTE_CLASSES), order
                )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start long, count long, times long, head long, hash long"
    runs = materialize(texts.mapInArrow(extract_partition_runs, schema), "word-runs")
    shared_heads = materialize(
        _summarize_occurrences(runs, "head").filter("several").select("head"),
        "shared-heads",
    )
    candidates = materialize(
        runs.join(shared_heads, "head", "left_semi"), "runs-with-shared-heads"
    )
    annotated_runs = candidates.join(
        materialize(_summarize_occurrences(candidates, "head", "hash"), "run-holders"),
        ["head", "hash"],
    )
    return annotated_runs.withColumn("chosen", xxhash64("key") == col("holder")).drop(
        "hash", "holder"
    )


def _hash_windows(documents: DataFrame, runs: DataFrame, window_size: int) -> DataFrame:
    """Explode ``runs`` into windows, each with a ``hash`` and a word ``span`` covering all ``times`` repetitions."""

    def hash_runs(words: Column) -> Column:
        def with_hashes(run: Column) -> Column:
            positions = sequence(run["start"] + 1, run["start"] + run["count"]).cast(
                "array<int>"
            )
            return run.withField(
                "hashes",
                transform(
                    positions, lambda pos: xxhash64(F.slice(words, pos, window_size))
                ),
            )

        return transform("runs", with_hashes)

    runs_by_doc = runs.groupBy("key").agg(
        collect_list(struct(runs.drop("key").columns)).alias("runs")
    )
    words = regexp_extract_all(col("text").cast("string"), lit(_WORD_PATTERN), 0)
    runs = documents.join(runs_by_doc, "key").select(
        "key", inline(let(words, hash_runs))
    )
    start = col("start") + col("skip")
    span = struct(
        start.alias("start"),
        (start + col("count") * (col("times") - 1) + window_size).alias("end"),
    )
    windows = runs.select("*", posexplode("hashes").alias("skip", "hash"))
    return windows.select("key", "head", "hash", "several", span.alias("span"))


def find_shared_spans(
    texts: DataFrame, documents: DataFrame, min_words: int
) -> DataFrame:
    """Return ``key`` and ``shared`` spans for each document sharing ``min_words`` consecutive words with another.

    Both inputs contain the same ``key`` and binary ``text``. ``texts`` is only scanned. ``documents`` must be unique
    on ``key``, the join key, which lets the join reuse the caller's existing shuffle of the texts.
    """
    order = SuffixOrder(min_words)
    runs = materialize_steps(
        texts, [("candidate-word-runs", lambda df: _find_candidate_runs(df, order))]
    )
    duplicate_runs = runs.filter("several")
    unresolved_runs = runs.filter(~col("several"))
    representatives = duplicate_runs.filter("chosen").join(
        unresolved_runs.select("head").distinct(), "head", "left_semi"
    )
    windows = _hash_windows(
        documents,
        materialize(unresolved_runs.unionByName(representatives), "compared-runs"),
        min_words,
    )

    key_hash = xxhash64("key")
    window_flags = windows.groupBy("head", "hash").agg(
        (F.max("several") | (F.min(key_hash) != F.max(key_hash))).alias("shared")
    )
    # Add a separate shuffle so adaptive query execution can split partitions skewed by very frequent windows.
    shared_windows = (
        window_flags.filter("shared").select("head", "hash").hint("rebalance")
    )
    window_spans = (
        windows.filter(~col("several"))
        .join(shared_windows, ["head", "hash"], "left_semi")
        .select("key", "span")
    )
    end = col("start") + col("count") * col("times") + min_words - 1
    run_spans = duplicate_runs.select(
        "key", struct("start", end.alias("end")).alias("span")
    )
    return (
        run_spans.union(window_spans)
        .groupBy("key")
        .agg(merge_spans(collect_set("span")).alias("shared"))
    )
