"""Array helpers that run within a task to split a batch of texts into shards and tokenize each shard into words."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def hash_values(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, hashing each distinct word only once."""
        encoded = self.values.dictionary_encode()
        return hash_values(encoded.dictionary)[encoded.indices.to_numpy()]


class Shard(NamedTuple):
    """A batch of texts concatenated into one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    def words(self, class_table: bytes) -> Words:
        """Tokenize into maximal runs of same-class bytes, skipping class 0; see :func:`build_byte_class_table`."""
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = byte_classes[boundaries[:-1]] != 0
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
        return Words(
            segments.filter(pa.array(is_word)),
            np.searchsorted(boundaries[:-1][is_word], self.offsets),
        )

    def lower_ascii(self) -> "Shard":
        """Return a copy of the shard with ASCII letters lowercased."""
        return Shard(self.data.lower(), self.offsets)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none matches."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next(
            (n for n, pattern in indexed_patterns if re.match(pattern, bytes([byte]))),
            0,
        )
        for byte in range(256)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(find_parent_indices(offsets, offsets[start] + max_size))
        )
        yield slice(start, end)
        start = end


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def to_shard(texts: pa.Array | pa.ChunkedArray) -> Shard:
    """Concatenate ``texts`` into a single shard, treating nulls as empty."""
    values = [
        value or b""
        for value in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
    return Shard(
        b"".join(values),
        sizes_to_offsets(np.fromiter(map(len, values), np.int64, len(values))),
    )


def shards(texts: pa.Array, max_bytes: int = 2**21) -> Iterator[tuple[slice, Shard]]:
    """Yield ``(row slice, shard)`` pairs of bounded size, without splitting any text."""
    for row_slice in slice_by_size(byte_sizes(texts), max_bytes):
        yield row_slice, to_shard(texts[row_slice])


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Adjacent spans stay separate so that no merged span crosses a text boundary."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_group_start], max_ends[np.roll(is_group_start, -1)]


def group_structs_by_parent(
    parent_indices: np.ndarray, num_parents: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build one list of structs per parent. ``parent_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(num_parents + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
