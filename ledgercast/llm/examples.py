"""Labelled texts stored as sparse feature rows on the executors, for models trained on sums over all rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgercast.llm.frames import Rows, map_groups, map_partitions
from ledgercast.llm.sparse import Csr
from ledgercast.runtime import BROADCAST_LIMIT_BYTES, materialize, shared_value

T = TypeVar("T")

CHUNK_BYTES = 1 << 20
BYTES_PER_ROW = 64

# Each task produces one model-sized array of partial sums per pass. If their combined size exceeds the collect limit,
# they are first reduced by slice on the executors. They are transferred compressed and decompressed one at a time.
MAX_TASKS = 16
MAX_COLLECTED_SUMS = 1 << 21
_CODEC = "zstd"

# Quantization step. Its multiples sum without rounding error, so totals do not depend on summation order.
_GRAIN = 2.0**-24

_STORED_TYPES = {
    "buckets": "<i4",
    "labels": "<f8",
    "offsets": "<i8",
    "columns": "<i4",
    "values": "u1",
}
_SLICES = "slice INT, used BINARY, overall ARRAY<DOUBLE>, by_bucket ARRAY<BINARY>"

# Bucket indices, overall sums, and a matrix of sums with one column per bucket.
_Sums = tuple[np.ndarray, np.ndarray, np.ndarray]


class Chunk(NamedTuple):
    """A batch of training examples. Column ``j`` of ``rows`` corresponds to feature ``buckets[j]``."""

    buckets: np.ndarray
    rows: Csr
    labels: np.ndarray


@dataclass(frozen=True)
class Examples:
    """Training examples in chunks of bounded text size. Chunking is independent of input order and partitioning."""

    chunks: DataFrame
    width: int
    n_tasks: int

    @classmethod
    def of(
        cls,
        labelled_df: DataFrame,
        featurize: Callable[[pa.ChunkedArray], Csr],
        width: int,
    ) -> "Examples":
        """Build examples from a materialized DataFrame with ``text`` and ``label`` columns.

        ``featurize`` must return a matrix with ``width`` columns of byte values.
        """

        def serialize_chunk(table: pa.Table) -> Rows:
            table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
            matrix = featurize(table["text"])
            buckets, columns = np.unique(matrix.columns, return_inverse=True)
            arrays = (
                buckets,
                table["label"].to_numpy(),
                matrix.offsets,
                columns,
                matrix.values,
            )
            return {
                name: [arr.astype(dtype).tobytes()]
                for (name, dtype), arr in zip(_STORED_TYPES.items(), arrays)
            }

        [total_bytes] = labelled_df.selectExpr(
            f"sum(zeroifnull(octet_length(text)) + {BYTES_PER_ROW})"
        ).first()
        n_chunks = math.ceil((total_bytes or 1) / CHUNK_BYTES)
        n_tasks = min(
            n_chunks,
            labelled_df.sparkSession.sparkContext.defaultParallelism,
            MAX_TASKS,
        )
        hashed_df = labelled_df.selectExpr(
            "*",
            "xxhash64(text) AS draw",
            f"int(pmod(xxhash64(text), {n_chunks})) AS chunk",
        )
        schema = ", ".join(f"{name} BINARY" for name in _STORED_TYPES)
        chunks = map_groups(
            hashed_df.repartitionById(n_tasks, F.col("chunk")),
            ["chunk"],
            serialize_chunk,
            schema,
        )
        return cls(materialize(chunks), width, n_tasks)

    def total(
        self,
        func: Callable[[Chunk, T], tuple[np.ndarray, np.ndarray]],
        model: T,
        n_rows: int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``func`` to every chunk in a single pass and sum the results.

        ``func`` returns a chunk's overall values and ``n_rows`` values per bucket. Requires at least one example.
        """
        width = self.width
        n_slices = (
            self.n_tasks if self.n_tasks * n_rows * width > MAX_COLLECTED_SUMS else 1
        )

        def merge_sums(
            partial_sums: Iterable[_Sums],
        ) -> tuple[np.ndarray, np.ndarray] | None:
            totals = None
            for buckets, overall, by_bucket in partial_sums:
                totals = totals or (np.zeros(len(overall)), np.zeros((n_rows, width)))
                totals[0][:] += np.rint(overall / _GRAIN) * _GRAIN
                for total, row in zip(totals[1], by_bucket, strict=True):
                    total[buckets] += np.rint(row / _GRAIN) * _GRAIN
            return totals

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
            local_model = get_model()
            chunks = (
                _opened(row) for batch in batches for row in batch.to_struct_array()
            )
            if totals := merge_sums(
                (chunk.buckets, *func(chunk, local_model)) for chunk in chunks
            ):
                yield from _compress_sums(*totals, n_slices)

        def aggregate_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
            if totals := merge_sums(
                _decompress_sums(part)
                for batch in batches
                for part in batch.to_pylist()
            ):
                yield from _compress_sums(*totals, 1)

        with shared_value(
            self.chunks.sparkSession, model, BROADCAST_LIMIT_BYTES
        ) as get_model:
            sums_df = map_partitions(self.chunks, aggregate_partition, _SLICES)
            if n_slices > 1:
                sums_df = map_partitions(
                    sums_df.repartitionById(n_slices, "slice"), aggregate_slice, _SLICES
                )
            return merge_sums(map(_decompress_sums, sums_df.collect()))


def _compress_sums(
    overall: np.ndarray, by_bucket: np.ndarray, n_slices: int
) -> Iterator[Rows]:
    """Split the sums into ``n_slices`` compressed rows that add up to the original values.

    Bytes are grouped by significance to improve compression, since quantization zeroes the low-order bytes.
    """
    for slice_id in range(n_slices):
        nonzero_mask = np.zeros(by_bucket.shape[1], bool)
        nonzero_mask[slice_id::n_slices] = by_bucket[:, slice_id::n_slices].any(axis=0)
        byte_planes = (
            row[nonzero_mask].astype("<f8").view(np.uint8).reshape(-1, 8).T.tobytes()
            for row in by_bucket
        )
        yield {
            "slice": [slice_id],
            "used": [np.packbits(nonzero_mask).tobytes()],
            "overall": [np.zeros_like(overall) if slice_id else overall],
            "by_bucket": [
                [
                    pa.compress(row_bytes, _CODEC, asbytes=True)
                    for row_bytes in byte_planes
                ]
            ],
        }


def _decompress_sums(part: Row | Rows) -> _Sums:
    buckets = np.flatnonzero(np.unpackbits(np.frombuffer(part["used"], np.uint8)))
    by_bucket = np.empty((len(part["by_bucket"]), len(buckets)), "<f8")
    for row, compressed in zip(by_bucket, part["by_bucket"]):
        byte_planes = np.frombuffer(
            pa.decompress(compressed, row.nbytes, _CODEC, asbytes=True), np.uint8
        )
        row.view(np.uint8).reshape(-1, 8)[:] = byte_planes.reshape(8, -1).T
    return buckets, np.array(part["overall"]), by_bucket


def _opened(serialized: pa.StructScalar) -> Chunk:
    arrays = (
        np.frombuffer(serialized[name].as_buffer(), dtype)
        for name, dtype in _STORED_TYPES.items()
    )
    buckets, labels, offsets, columns, values = arrays
    return Chunk(
        buckets,
        Csr(offsets, columns.astype(np.intp), values.astype(np.float64), len(buckets)),
        labels,
    )
