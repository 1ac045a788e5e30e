"""Ragged arrays for use within a task: variable-length lists stored as flat NumPy values and offsets, as in Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose sizes sum to roughly ``limit``. A single row is never split."""
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


class RaggedArray(NamedTuple):
    """An array of variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert from an Arrow list array, treating null lists as empty."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls(
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
            lists.flatten().to_numpy(),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def lists(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            sizes_to_offsets(sizes),
            self.values[concat_ranges(self.offsets[rows], sizes)],
        )

    def extended(self, other: RaggedArray) -> RaggedArray:
        """Concatenate each list with the corresponding list in ``other``."""
        offsets = self.offsets + other.offsets
        values = np.empty(offsets[-1], self.values.dtype)
        values[concat_ranges(offsets[:-1], self.sizes)] = self.values
        values[concat_ranges(offsets[:-1] + self.sizes, other.sizes)] = other.values
        return RaggedArray(offsets, values)

    def as_sets(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = RaggedArray(self.offsets, self.values.copy())
        for values in sorted_lists.lists():
            values.sort()
        is_first = np.ones(len(sorted_lists.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return RaggedArray(
            np.searchsorted(unique_indices, self.offsets),
            sorted_lists.values[unique_indices],
        )

    def padded(self, width: int) -> np.ndarray:
        """Return a dense matrix with one row per list, zero-padded to ``width``."""
        matrix = np.zeros((len(self.sizes), width), self.values.dtype)
        matrix[np.arange(width) < self.sizes[:, None]] = self.values
        return matrix

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting unsigned 64-bit hashes as Spark's signed longs."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)
