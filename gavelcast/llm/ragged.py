"""Ragged arrays: variable-length rows stored in one flat NumPy array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build rows of consecutive integers with the given starts and sizes."""
        offsets = sizes_to_offsets(sizes)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in that row."""
        return np.repeat(per_row, self.sizes)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum ``per_value`` within each row, wrapping on 64-bit overflow."""
        return np.diff(sizes_to_offsets(per_value)[self.bounds])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving every row."""
        return RaggedArray(self.values[mask], sizes_to_offsets(mask)[self.bounds])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets
