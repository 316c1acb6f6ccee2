"""Compressed sparse row (CSR) matrices for the small batches of documents processed within a task."""

from typing import NamedTuple

import numpy as np

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_list_indices,
    ranges,
    run_offsets,
)


class Csr(NamedTuple):
    """CSR matrix. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``values`` and (ascending) ``columns``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, offsets: np.ndarray, columns: np.ndarray, width: int) -> "Csr":
        """Build a binary matrix with ones at the given positions."""
        return cls(offsets, columns, np.ones(len(columns), np.int32), width)

    @classmethod
    def summing(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> "Csr":
        """Build a matrix from coordinate (COO) entries in any order, summing duplicates. Sorted input is fastest."""
        if (np.diff(flat_indices := rows * shape[1] + columns) < 0).any():
            order = np.argsort(flat_indices, kind="stable")
            flat_indices = flat_indices[order]
            rows = rows[order]
            columns = columns[order]
            values = values[order]
        run_starts = run_offsets(flat_indices)[:-1]
        offsets = lengths_to_offsets(np.bincount(rows[run_starts], minlength=shape[0]))
        return cls(
            offsets,
            columns[run_starts],
            np.add.reduceat(values, run_starts, dtype=values.dtype),
            shape[1],
        )

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return offsets_to_list_indices(self.offsets)

    def squared(self) -> "Csr":
        return self._replace(values=self.values**2)

    def renumbered(self, column_map: np.ndarray, width: int) -> "Csr":
        """Remap column ``j`` to ``column_map[j]``, dropping columns mapped to a negative index."""
        columns = column_map[self.columns]
        valid_indices = np.flatnonzero(columns >= 0)
        return Csr(
            np.searchsorted(valid_indices, self.offsets),
            columns[valid_indices],
            self.values[valid_indices],
            width,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows(), self.values * vector[self.columns], self.height
        ).astype(np.float64)

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows."""
        weighted_values = np.repeat(weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, weighted_values, self.width).astype(np.float64)

    def transposed(self) -> "Csr":
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return Csr(offsets, self.rows()[order], self.values[order], self.height)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply using Gustavson's algorithm (1978): each output row is a weighted sum of rows of ``other``."""
        starts = other.offsets[self.columns]
        lengths = other.offsets[1:][self.columns] - starts
        indices = ranges(starts, lengths)
        products = np.repeat(self.values, lengths) * other.values[indices]
        return Csr.summing(
            np.repeat(self.rows(), lengths),
            other.columns[indices],
            products,
            (self.height, other.width),
        )
