"""Detect benchmark contamination in training documents using suffix arrays.

Each task groups its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is then looked up by binary search, first by a packed prefix of a few words and then one word at a time,
until no suffix in the shard extends the match. This yields the longest verbatim matches and their positions. Words are
compared exactly, and the search does not shuffle documents.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
)

from pricepanel.llm import batches
from pricepanel.llm.batches import Shard, Words, sizes_to_offsets, find_parent_indices
from pricepanel.llm.documents import document_key, text_or_empty
from pricepanel.llm.expressions import merge_spans
from pricepanel.session import broadcast_value
from pricepanel.storage.scratch import materialize

# A word consists of digits, lowercase letters and non-ASCII bytes.
WORD_BYTE_CLASSES = batches.build_byte_class_table(rb"[0-9a-z\x80-\xff]")

_SEPARATOR_ID = 0
_ITEM_END_ID = -1
_PREFIX_BITS = 62
_FINDINGS_SCHEMA = """struct<n_words: long, spans: array<struct<start: long, end: long>>,
    matches: array<struct<item_id: string, words: long, doc_start: long, item_start: long>>>"""
_ARRAY_FIELDS = "spans", "matches"


class Tokens(NamedTuple):
    """Texts encoded as token ids, each text terminated by a sentinel. Text ``i`` starts at ``offsets[i]``."""

    ids: np.ndarray
    offsets: np.ndarray


class Probes(NamedTuple):
    """Benchmark suffixes at least one window long, sorted by ``heads``, their packed prefixes of ``words`` words."""

    starts: np.ndarray
    heads: np.ndarray
    words: np.ndarray
    word_bits: int


class BenchmarkIndex(NamedTuple):
    """A search index over a block of benchmark items. Matching item ``i`` requires at least ``windows[i]`` words."""

    item_ids: pa.Array
    vocabulary: pa.Array
    tokens: Tokens
    windows: np.ndarray
    probes: Probes


def _encode_words(words: Words, vocabulary: pa.Array, sentinel_id: int) -> Tokens:
    """Encode words as 1-based token ids. Out-of-vocabulary words become separators, since no match can span them."""
    token_ids = (
        pc.index_in(words.values, vocabulary).fill_null(_SEPARATOR_ID - 1).to_numpy()
        + 1
    )
    return Tokens(
        np.insert(token_ids, words.offsets[1:], sentinel_id),
        words.offsets + np.arange(len(words.offsets)),
    )


def build_suffix_array(token_ids: np.ndarray) -> np.ndarray:
    """Return the positions of all non-separator tokens in suffix order. ``token_ids`` must end with a separator.

    Uses prefix doubling: each pass doubles the sorted prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(token_ids)
    rank = np.where(token_ids == _SEPARATOR_ID, np.arange(size) - size, token_ids)
    suffixes = np.flatnonzero(token_ids != _SEPARATOR_ID)
    active, step = np.arange(len(suffixes)), 1
    while len(active):
        tied = suffixes[active]
        keys = rank[tied] * 2 * max(size, token_ids.max()) + rank[tied + step]
        order = np.argsort(keys)
        suffixes[active], keys = tied[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied[order]] = np.maximum.accumulate(np.where(is_boundary[:-1], active, 0))
        active = active[~(is_boundary[:-1] & is_boundary[1:])]
        step = 2 * step
    return suffixes


def _pack_prefixes(
    token_ids: np.ndarray,
    starts: np.ndarray,
    word_bits: int,
    limit: np.ndarray | int = _PREFIX_BITS,
) -> np.ndarray:
    """Pack each suffix's leading tokens into an order-preserving integer, stopping at a separator or at ``limit``."""
    prefixes = np.zeros(len(starts), np.int64)
    is_active = np.ones(len(starts), bool)
    for depth in range(_PREFIX_BITS // word_bits):
        next_ids = token_ids.take(starts + depth, mode="clip")
        is_active &= (next_ids != _SEPARATOR_ID) & (depth < limit)
        prefixes = prefixes << word_bits | next_ids * is_active
    return prefixes


def _find_prefix_ranges(
    train_ids: np.ndarray, suffixes: np.ndarray, probes: Probes
) -> np.ndarray:
    """Return four rows for probes with a matching prefix: start, prefix length, and low and high suffix array bounds."""
    prefixes = np.append(
        _pack_prefixes(train_ids, suffixes, probes.word_bits), 1 << _PREFIX_BITS
    )
    lengths = probes.words.astype(np.int64)
    prefix_ends = probes.heads + (
        1 << probes.word_bits * (_PREFIX_BITS // probes.word_bits - lengths)
    )
    low = np.searchsorted(prefixes, probes.heads)
    hits = np.flatnonzero(prefixes[low] < prefix_ends)
    return np.stack(
        [
            probes.starts[hits],
            lengths[hits],
            low[hits],
            np.searchsorted(prefixes, prefix_ends[hits]),
        ]
    )


def _find_lower_bounds(
    token_ids: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Run a vectorized binary search for each range's first suffix whose token at ``depth`` is at least its target."""
    low, high, active = low.copy(), high.copy(), np.arange(len(low))
    while len(active := active[low[active] < high[active]]):
        mid = (low[active] + high[active]) // 2
        is_below = token_ids[suffixes[mid] + depth[active]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
    return low


def _find_maximal_matches(
    train_ids: np.ndarray, benchmark: BenchmarkIndex
) -> Iterator[np.ndarray]:
    """Yield maximal matches of at least one window as three-row arrays: training start, benchmark start and length."""
    suffixes = build_suffix_array(train_ids)
    item_tokens = benchmark.tokens
    prev_ids = train_ids[suffixes - 1]
    run_ids = np.cumsum(np.diff(prev_ids, prepend=0) != 0)
    starts, depth, low, high = _find_prefix_ranges(
        train_ids, suffixes, benchmark.probes
    )
    min_lengths = benchmark.windows[find_parent_indices(item_tokens.offsets, starts)]
    while len(starts):
        next_ids = item_tokens.ids[starts + depth]
        next_low = _find_lower_bounds(train_ids, suffixes, low, high, depth, next_ids)
        next_high = _find_lower_bounds(
            train_ids, suffixes, next_low, high, depth, next_ids + 1
        )
        for first, end in (low, next_low), (next_high, high):
            completed = np.flatnonzero((depth >= min_lengths) & (first < end))
            for batch_slice in batches.slice_by_size((end - first)[completed], 2**20):
                batch = completed[batch_slice]
                sizes = end[batch] - first[batch]
                indices = np.arange(sizes.sum()) + np.repeat(
                    first[batch] - sizes_to_offsets(sizes)[:-1], sizes
                )
                matches = np.stack(
                    [
                        suffixes[indices],
                        np.repeat(starts[batch], sizes),
                        np.repeat(depth[batch], sizes),
                    ]
                )
                yield matches[:, prev_ids[indices] != item_tokens.ids[matches[1] - 1]]
        active = np.flatnonzero(next_low < next_high)
        first = next_low[active]
        last = next_high[active] - 1
        # Prune a probe if every occurrence follows the item's previous word: the probe for that word covers them all.
        active = active[
            (run_ids[first] != run_ids[last])
            | (prev_ids[first] != item_tokens.ids[starts[active] - 1])
        ]
        starts, min_lengths, depth, low, high = (
            arr[active] for arr in (starts, min_lengths, depth + 1, next_low, next_high)
        )


def _search_shard(shard: Shard, benchmark: BenchmarkIndex) -> pa.StructArray:
    words = shard.lower_ascii().words(WORD_BYTE_CLASSES)
    train_tokens = _encode_words(words, benchmark.vocabulary, _SEPARATOR_ID)
    num_docs = len(words.offsets) - 1
    match_batches = [
        np.empty((3, 0), np.int64),
        *_find_maximal_matches(train_tokens.ids, benchmark),
    ]
    train_pos, benchmark_pos, lengths = np.concatenate(match_batches, axis=1)

    starts, ends = batches.merge_overlapping_spans(train_pos, train_pos + lengths)
    doc_idx = find_parent_indices(train_tokens.offsets, starts)
    doc_offsets = train_tokens.offsets[doc_idx]
    spans = batches.group_structs_by_parent(
        doc_idx, num_docs, start=starts - doc_offsets, end=ends - doc_offsets
    )

    doc_idx = find_parent_indices(train_tokens.offsets, train_pos)
    item_idx = find_parent_indices(benchmark.tokens.offsets, benchmark_pos)
    order = np.lexsort([benchmark_pos, train_pos, -lengths])
    longest = order[
        np.unique(
            (doc_idx * len(benchmark.item_ids) + item_idx)[order], return_index=True
        )[1]
    ]
    matches = batches.group_structs_by_parent(
        doc_idx[longest],
        num_docs,
        item_id=benchmark.item_ids.take(item_idx[longest]),
        words=lengths[longest],
        doc_start=(train_pos - train_tokens.offsets[doc_idx])[longest],
        item_start=(benchmark_pos - benchmark.tokens.offsets[item_idx])[longest],
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), spans, matches], ["n_words", "spans", "matches"]
    )


def _match_benchmark_block(text: Column, block: Broadcast) -> Column:
    @arrow_udf(_FINDINGS_SCHEMA)
    def search_suffix_arrays(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_search_shard(shard, block.value) for _, shard in batches.shards(texts)]
        )

    return search_suffix_arrays(text).alias("found")


def _build_probes(item_tokens: Tokens, windows: np.ndarray, word_bits: int) -> Probes:
    starts = np.flatnonzero(item_tokens.ids != _ITEM_END_ID)
    item_idx = find_parent_indices(item_tokens.offsets, starts)
    has_full_window = starts + windows[item_idx] < item_tokens.offsets[item_idx + 1]
    starts = starts[has_full_window]
    lengths = np.minimum(windows[item_idx[has_full_window]], _PREFIX_BITS // word_bits)
    prefixes = _pack_prefixes(item_tokens.ids, starts, word_bits, limit=lengths)
    order = np.argsort(prefixes)
    return Probes(
        starts[order].astype(np.int32),
        prefixes[order],
        lengths[order].astype(np.int8),
        word_bits,
    )


def _build_benchmark_index(items: list[Row], window: int) -> BenchmarkIndex:
    words = (
        batches.to_shard(pa.array([item.text for item in items], pa.binary()))
        .lower_ascii()
        .words(WORD_BYTE_CLASSES)
    )
    vocabulary = words.values.unique()
    tokens = _encode_words(words, vocabulary, _ITEM_END_ID)
    windows = np.minimum(window, np.diff(words.offsets))
    item_ids = pa.array([item.item_id for item in items], pa.string())
    probes = _build_probes(
        tokens, windows, word_bits=max(1, len(vocabulary).bit_length())
    )
    return BenchmarkIndex(item_ids, vocabulary, tokens, windows, probes)


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[Broadcast]:
    """Index and broadcast the benchmark as one or more blocks, each holding at most ``max_bytes`` or a single item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    block, used_bytes = [], 0
    for item in items.toLocalIterator():
        item_bytes = len(item.text) + len(item.item_id or "") + 1
        if block and used_bytes + item_bytes > max_bytes:
            yield broadcast_value(
                benchmark.sparkSession, _build_benchmark_index(block, window)
            )
            block, used_bytes = [], 0
        block.append(item)
        used_bytes += item_bytes
    yield broadcast_value(benchmark.sparkSession, _build_benchmark_index(block, window))


def _materialize_block_matches(docs: DataFrame, block: Broadcast) -> DataFrame:
    """Materialize the ``key`` and findings of each document that matches ``block``, then destroy the broadcast."""
    findings = docs.select(
        document_key().alias("key"), _match_benchmark_block(col("text"), block)
    )
    hits = materialize(
        findings.filter(F.size("found.spans") > 0).dropDuplicates(["key"]),
        "benchmark-hits",
    )
    block.destroy()
    return hits


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its findings, scanning the documents once per benchmark block.

    Scans after the first materialize only their findings, never the document text.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    blocks = _broadcast_benchmark_blocks(benchmark, window, block_bytes)
    findings = _match_benchmark_block(col("text"), next(blocks))
    results = docs.select(
        document_key().alias("key"), struct("*").alias("row"), findings
    ).select("key", "row", "found.*")
    if hits := [_materialize_block_matches(docs, block) for block in blocks]:
        extra_findings = (
            reduce(DataFrame.union, hits)
            .groupBy("key")
            .agg(collect_list("found").alias("more"))
        )
        merged_arrays = {
            name: coalesce(flatten(array_prepend(f"more.{name}", col(name))), name)
            for name in _ARRAY_FIELDS
        }
        results = results.join(
            materialize(extra_findings, "benchmark-hits"), "key", "left"
        ).withColumns(merged_arrays)
    return results


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 2**23
) -> DataFrame:
    """Find where each document matches ``window`` consecutive words of a ``benchmark`` item, or all of a shorter item.

    ``benchmark`` must have ``item_id`` and ``text``, and is broadcast in blocks of ``block_bytes``. Matching ignores
    ASCII case and ASCII punctuation. Positions are 0-based word offsets. Returns one row per row of ``docs`` with:

    - ``doc_id`` and ``n_words``;
    - ``spans``: the merged ranges of matched words, as ``start`` and exclusive ``end``;
    - ``matches``: for each matched benchmark row, its ``item_id`` as a string and the ``words``, ``doc_start`` and
      ``item_start`` of its longest match, with ties broken by earliest position.

    Null and empty texts in either input have no words and never match. Null ids are preserved, duplicate rows are
    searched independently, and extra columns are ignored. An empty benchmark produces no matches.
    """
    return _search_documents(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    ).select(
        "row.doc_id",
        "n_words",
        merge_spans(col("spans")).alias("spans"),
        sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 2**23
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a match, preserving all input columns."""
    return (
        _search_documents(docs, benchmark, window, block_bytes)
        .filter(F.size("spans") == 0)
        .select("row.*")
    )
