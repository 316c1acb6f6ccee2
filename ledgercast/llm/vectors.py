"""Embedding validation, hashing, normalization and batching helpers for the vector operators."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast.llm.arrays import ArrowColumn, to_contiguous


def is_valid_vector() -> Column:
    """Return a predicate for rows with a non-null ``vec_id`` and a finite, nonzero ``embedding``."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def hash_columns(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns. The collision probability is negligible."""
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *columns)), 16, "0") for salt in range(2)
    ]
    return F.unhex(F.concat(*hex_hashes))


def to_scaled_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert valid, equal-length vectors to float64 rows, scaled by powers of two so that squaring cannot overflow."""
    matrix = (
        to_contiguous(vectors)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_normalized_matrix(vectors: ArrowColumn) -> np.ndarray:
    matrix = to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def batch_indices_by_length(
    vectors: ArrowColumn, max_rows: int
) -> Iterator[np.ndarray]:
    """Group vectors by length and yield their indices in batches of at most ``max_rows``."""
    lengths = to_contiguous(vectors).value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield from np.split(indices, range(max_rows, len(indices), max_rows))
