"""Ragged arrays: variable-length rows in one NumPy array, for vectorized batch processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def to_contiguous(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total size, excluding the last row, is within ``limit``."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    split_points = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> Self:
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray], dtype: DTypeLike) -> Self:
        return cls.of_sizes(
            np.concatenate([np.empty(0, dtype), *rows]), list(map(len, rows))
        )

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow array of numeric lists. Null lists become empty rows."""
        lists = to_contiguous(lists)
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    @classmethod
    def from_binary(
        cls, strings: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Self:
        """Build from the bytes of Arrow strings, read as ``dtype``. Nulls become empty rows."""
        strings = to_contiguous(strings).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
        return cls(values, (bounds - bounds[0]) // np.dtype(dtype).itemsize)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        buffers = map(
            pa.py_buffer, (self.bounds * self.values.itemsize, self.values.ravel())
        )
        strings = pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])
        return strings.cast(pa.binary())

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Return the row-wise sums of ``per_value``, which holds one integer per value."""
        prefix_sums = np.concatenate(([0], np.cumsum(per_value, dtype=np.int64)))
        return np.diff(prefix_sums[self.bounds])

    def where(self, mask: np.ndarray) -> Self:
        return self.of_sizes(self.values[mask], self.sums(mask))

    def take(self, indices: np.ndarray) -> Self:
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return self.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def merged(self, group_bounds: np.ndarray) -> Self:
        """Concatenate the rows between consecutive ``group_bounds`` into one row per group."""
        return type(self)(self.values, self.bounds[group_bounds])
