"""Sort suffixes by their leading bytes within a single task to find those with equal prefixes.

Consecutive suffixes overlap in all but one byte, so they are processed in runs. A suffix's *anchor* (minimizer) is the
position of the smallest hash within its first ``reach`` bytes, and its *lead* is the offset to that position. Both
depend only on the suffix's own bytes, so suffixes with equal prefixes have the same lead. A *run* is a sequence of
consecutive suffixes that share an anchor.

Suffixes are compared from the anchor outwards: first the bytes shared by all suffixes in a run, then those shared by
each half of the run, and so on. A run can therefore be partitioned and sorted as a unit, and is halved only while those
leading bytes tie with other runs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from pricepanel.llm.batches import Shard, find_parent_indices

_GRAM_BYTES = 8
_TOKEN_BYTES = 64
_HASH_BLOCK = 2**15


def multikey_quicksort(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return each string's rank (the number of strings that sort before it), ordering by group and then by bytes.

    Strings in a group must have equal length. Each step does a three-way partition around a pivot on one token, and
    only strings equal to the pivot advance to their next token. Steps are vectorized across all unfinished ranges.
    """
    num_strings = len(starts)
    rank = np.searchsorted(np.sort(groups), groups)
    active = np.random.default_rng(num_strings).permutation(
        np.flatnonzero(np.bincount(rank)[rank] > 1)
    )
    if not len(active):
        return rank
    width = int(min(_TOKEN_BYTES, lengths.min()))
    tokens = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
    depth = np.zeros(num_strings, np.int64)
    pivots = np.zeros(num_strings, np.int64)
    while len(active):
        token = tokens[
            starts[active] + np.minimum(depth[active], lengths[active] - width)
        ]
        pivots[rank[active]] = np.arange(len(active))
        pivot = pivots[rank[active]]
        pivot_token = token[pivot]
        less = token < pivot_token
        equal = token == pivot_token
        partition = 3 * pivot + 2 - 2 * less - equal
        partition_sizes = np.bincount(partition, minlength=3 * len(active))
        rank[active] += ~less * (
            partition_sizes[3 * pivot] + ~equal * partition_sizes[3 * pivot + 1]
        )
        depth[active] += width * equal
        active = active[
            (partition_sizes[partition] > 1) & (depth[active] < lengths[active])
        ]
    return rank


class Runs(NamedTuple):
    """Runs of ``count`` suffixes beginning at ``start``. The lead starts at ``lead`` and decreases by 1 per suffix."""

    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray

    def take(self, selector: np.ndarray) -> "Runs":
        """Select runs by index array or boolean mask."""
        return Runs(*(column[selector] for column in self))

    def cut(self, span: int) -> tuple["Runs", np.ndarray]:
        """Split each run where its leads cross a multiple of ``span``. Return the sub-runs and their parent indices."""
        head = np.minimum(self.count, self.lead % span + 1)
        tail_idx = np.flatnonzero(head < self.count)
        tails = Runs(self.start + head, self.count - head, self.lead - head).take(
            tail_idx
        )
        return concat_runs([Runs(self.start, head, self.lead), tails]), np.concatenate(
            [np.arange(len(head)), tail_idx]
        )


def concat_runs(parts: list[Runs]) -> Runs:
    """Concatenate several :class:`Runs` into one."""
    return Runs(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class SuffixOrder:
    """An ordering of suffixes by their first ``length`` bytes, compared from the anchor outwards."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 2 * _GRAM_BYTES:
            raise ValueError(f"Repeats must be at least {2 * _GRAM_BYTES} bytes long")

    @property
    def reach(self) -> int:
        """The anchor window size: a power of two small enough that a whole run shares over a third of the bytes."""
        return min(256, 1 << int(0.65 * self.length).bit_length() - 1)

    @property
    def key_type(self) -> str:
        """The NumPy dtype of the sort keys."""
        return f"S{self.length + 1}"

    def spans(self) -> Iterator[int]:
        """Yield the maximum number of leads a sub-run covers at each level, halving from ``reach`` down to 1."""
        return (self.reach >> level for level in range(self.reach.bit_length()))

    def shared_bytes(self, span: int) -> int:
        """Return the number of leading key bytes shared by all suffixes in a sub-run of up to ``span`` leads."""
        return self.length - span + 1

    @cached_property
    def _reading(self) -> np.ndarray:
        """The order in which a suffix's bytes are compared, indexed by lead."""
        lead, pos = np.ogrid[: self.reach, : self.length]
        priority = sum(
            (pos >= lead % span) & (pos < lead % span + self.shared_bytes(span))
            for span in self.spans()
        )
        return np.argsort(-priority, axis=1, kind="stable").astype(np.int32)

    def keys(self, data: bytes, start: np.ndarray, lead: np.ndarray) -> np.ndarray:
        """Build one sort key row per suffix: its first ``length`` bytes in comparison order, followed by its lead."""
        positions = self._reading[lead] + start.astype(np.int32)[:, None]
        return np.column_stack(
            [np.frombuffer(data, np.uint8)[positions], lead.astype(np.uint8)]
        )

    def anchors(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where the anchor changes, and the new anchor at each."""
        padded = data + bytes(self.reach + _GRAM_BYTES)
        ngrams = np.ndarray(len(data) + self.reach, "<u8", padded, strides=(1,))
        offsets = np.arange(_HASH_BLOCK + self.reach, dtype=np.uint64)
        positions, anchors = [], []
        for block_start in range(0, len(data) + 1, _HASH_BLOCK):
            block = ngrams[block_start : block_start + _HASH_BLOCK + self.reach - 1]
            window_min = (
                block * np.uint64(0x9E3779B97F4A7C15) & np.uint64(0xFFFFFFFF00000000)
                | offsets[: len(block)]
            )
            for level in range(1, self.reach.bit_length()):
                window_min = np.minimum(
                    window_min[: -(self.reach >> level)],
                    window_min[self.reach >> level :],
                )
            changes = np.concatenate(
                [[0], np.flatnonzero(window_min[1:] != window_min[:-1]) + 1]
            )
            positions.append(block_start + changes)
            anchors.append(
                block_start
                + (window_min[changes] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            )
        positions = np.concatenate(positions)
        anchors = np.concatenate(anchors)
        is_new_anchor = np.diff(anchors, prepend=-1) != 0
        return positions[is_new_anchor], anchors[is_new_anchor]

    def twins(
        self, data: bytes, runs: Runs, groups: np.ndarray | int = 0
    ) -> tuple[Runs, np.ndarray]:
        """Return the runs that have a byte-identical duplicate in their group, and one index per distinct run."""
        group_keys = (groups * self.reach + runs.lead) * self.reach + runs.count - 1
        rank = multikey_quicksort(
            data, runs.start, runs.count + self.length - 1, group_keys
        )
        return (
            runs.take(np.bincount(rank)[rank] > 1),
            np.unique(rank, return_index=True)[1],
        )

    def repeated(self, data: bytes, runs: Runs) -> Runs:
        """Sort the suffixes in ``runs`` and return those that match a neighbour on all ``length`` bytes."""
        repeats = []
        rank = np.zeros(len(runs.start), np.int64)
        for span in self.spans():
            runs, parent_idx = runs.cut(span)
            lengths = np.full(len(parent_idx), self.shared_bytes(span))
            group_keys = 2 * rank[parent_idx] + runs.lead // span % 2
            rank = multikey_quicksort(
                data, runs.start + runs.lead % span, lengths, group_keys
            )
            duplicates, distinct_idx = self.twins(data, runs, rank)
            repeats.append(duplicates)
            tied_idx = distinct_idx[
                np.bincount(rank[distinct_idx])[rank[distinct_idx]] > 1
            ]
            runs, rank = runs.take(tied_idx), rank[tied_idx]
        return concat_runs(repeats)


def extract_runs(shard: Shard, order: SuffixOrder) -> Runs:
    """Return the runs of all suffixes that have at least ``order.length`` bytes before the end of their text."""
    changes, anchors = order.anchors(shard.data)
    limits = np.maximum(shard.offsets[:-1], shard.offsets[1:] - order.length + 1)
    boundaries = np.unique(np.concatenate([changes, shard.offsets, limits]))
    start = boundaries[:-1]
    runs = Runs(
        start, np.diff(boundaries), anchors[find_parent_indices(changes, start)] - start
    )
    return runs.take(start < limits[find_parent_indices(shard.offsets, start)])
