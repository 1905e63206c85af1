"""NumPy utilities for vectorized operations on variable-length rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of this many bytes, so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted(self) -> "Ragged":
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        return sorted_rows

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.sorted()
        mask = mark_run_starts(sorted_rows.values)
        mask[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(mask)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column. Null lists become empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes))


class KeySet:
    """A set of 64-bit hashes, optimized for bulk lookups in which most values are misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._mask = (16 << len(self.keys).bit_length()) - 1
        self._maybe = np.zeros(self._mask + 1, bool)
        self._maybe[self.keys.view(np.int64) & self._mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``values`` and their indices in ``keys``."""
        candidates = np.flatnonzero(self._maybe[values.view(np.int64) & self._mask])
        key_indices = np.minimum(
            np.searchsorted(self.keys, values[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == values[candidates]
        return candidates[is_match], key_indices[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def portions(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split rows into contiguous slices weighing at most ``max_weight`` plus their last row."""
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(weights)[:-1] // max_weight)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` bytes. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return portions(sizes + _ROW_OVERHEAD_BYTES, slice_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply a row-wise function one slice at a time to bound its memory usage."""
    results = [
        func(texts[row_slice]) for row_slice in iter_text_slices(texts, slice_bytes)
    ]
    return pa.concat_arrays(results) if results else func(texts)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component over edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return Ragged(matrix.ravel(), np.arange(num_rows + 1) * num_cols).to_arrow()


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by numeric ``keys`` into one batch per key."""

    def iter_keyed_chunks() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            starts = np.flatnonzero(mark_run_starts(*key_columns)).tolist()
            for start, end in pairwise([*starts, len(batch)]):
                yield [column[start] for column in key_columns], batch[start:end]

    for _, group in groupby(iter_keyed_chunks(), key=itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in group])
