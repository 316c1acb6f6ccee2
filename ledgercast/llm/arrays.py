"""Ragged arrays stored as flat values plus offsets: list ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_list_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate(([True], changes, [len(columns[0]) > 0])))


def to_contiguous(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack_ragged(
    column: ArrowColumn, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a ragged array of ``dtype``. Nulls become empty lists."""
    binary = to_contiguous(column.cast(pa.large_binary())).fill_null(b"")
    if len(binary) == 0:
        return np.empty(0, dtype), lengths_to_offsets([])
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column, which Spark transfers much faster than an array column."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_bounded_slices(
    offsets: np.ndarray, max_values: int, max_lists: int
) -> Iterator[slice]:
    """Yield slices of consecutive lists within both limits. A list longer than ``max_values`` gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_lists)
        yield slice(start, stop)
        start = stop
