"""Exact k-means on integer vectors, using a PCA lower bound to prune most centroids.

Rotating onto the principal axes preserves distances and concentrates the variance in the leading coordinates. Each
vector is stored with a sketch: those coordinates and the residual norm. The squared distance in the leading coordinates
plus the squared difference of the residual norms is a lower bound on the full squared distance. Exact integer distances
are computed only for centroids this bound cannot prune, so the result matches standard Lloyd iterations regardless of
the rotation and partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.errors import SizeLimitError
from ledgercast.llm.arrays import ArrowColumn, to_contiguous
from ledgercast.llm.frames import Rows, map_batches, map_partitions, require, stored
from ledgercast.runtime import BROADCAST_LIMIT_BYTES, broadcast_if_small, materialize

# Bounds are relaxed by this fraction of the two squared norms, which far exceeds single-precision rounding error.
BOUND_TOLERANCE = 1e-5

_VALUES_PER_BATCH = 1 << 21
_ASSIGNMENT_SCHEMA = "vec_id BIGINT, cluster INT, distance BIGINT, measured INT"


class Clustering(NamedTuple):
    """``members`` has a row per vector and ``clusters`` one per centroid; :func:`cluster_vectors` lists the columns."""

    members: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class Rotation:
    """A PCA projection: the ``mean`` vector and the leading principal ``axes`` as orthonormal columns."""

    mean: np.ndarray
    axes: np.ndarray

    def sketch(self, points: np.ndarray) -> np.ndarray:
        """Return the leading coordinates and residual norm. Sketch distance is a lower bound on point distance."""
        centred = points - self.mean
        projected = centred @ self.axes
        return np.column_stack(
            (projected, np.linalg.norm(centred - projected @ self.axes.T, axis=1))
        )


@dataclass(frozen=True)
class Centroids:
    """Integer centroid ``points`` and their ``sketches``."""

    points: np.ndarray
    sketches: np.ndarray

    def nearest(
        self, points: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid, squared distance to it, and number of exact distance computations."""
        squared_norms = (sketches**2).sum(axis=1)[:, None] + (self.sketches**2).sum(
            axis=1
        )
        lower_bounds = (
            1 - BOUND_TOLERANCE
        ) * squared_norms - 2 * sketches @ self.sketches.T
        distances = np.full(lower_bounds.shape, np.iinfo(np.int64).max)

        def compute_distances(rows: np.ndarray, centroid_ids: np.ndarray) -> None:
            diffs = points[rows] - self.points[centroid_ids]
            distances[rows, centroid_ids] = np.einsum("ij,ij->i", diffs, diffs)

        rows = np.arange(len(points))
        best_candidates = lower_bounds.argmin(axis=1)
        compute_distances(rows, best_candidates)
        candidate_mask = lower_bounds <= distances[rows, best_candidates, None]
        candidate_mask[rows, best_candidates] = False
        compute_distances(*np.nonzero(candidate_mask))
        return (
            distances.argmin(axis=1),
            distances.min(axis=1),
            candidate_mask.sum(axis=1) + 1,
        )


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    k: int = 16,
    rounds: int = 3,
    scale: int = 64,
    leading: int = 32,
    seed: int = 1,
) -> Clustering:
    """Cluster the rows whose ``embedding`` has ``dimensions`` finite components, quantized as ``floor(scale * x)``.

    Centroids 0, 1, ... are initialized to the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``. Each round
    assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's
    centroid to the floor of its mean. A final assignment follows. ``leading``, the number of principal components,
    only affects performance.

    ``members`` has ``vec_id``, ``cluster``, the squared ``distance`` and ``measured``, the number of exact distances
    computed. ``clusters`` has ``cluster``, ``centroid``, ``size`` and ``inertia`` (sum of distances, null on overflow).

    Vectors that are null, have the wrong length or contain a null or non-finite component are dropped. Vectors large
    enough to overflow a distance are not clustered and appear in ``members`` with nulls. Duplicate rows count
    separately, rows with a null id are picked last as initial centroids, and other columns are ignored. With fewer than
    ``k`` vectors, there are as many clusters as vectors.
    """
    require(
        min(dimensions, k, scale) >= 1 and min(rounds, leading) >= 0,
        "a count is zero or negative",
    )
    if 8 * dimensions * (2 * k + dimensions) > BROADCAST_LIMIT_BYTES:
        raise SizeLimitError(
            f"{k} centroids of {dimensions} components are too many to send to every task"
        )
    spark = vectors.sparkSession
    embedding = F.col("embedding").cast("array<double>")

    def all_below(limit: float) -> Column:
        return F.forall(embedding, lambda value: F.abs(value) < limit)

    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    valid_df = valid_df.where(
        (F.array_size(embedding) == dimensions) & all_below(math.inf)
    )
    in_range = all_below((math.isqrt(2**61 // dimensions) - 1) / scale)
    quantized = F.transform(embedding, lambda value: F.floor(value * scale).cast("int"))
    points = valid_df.where(in_range).select("vec_id", quantized.alias("point"))

    rotation = fit_rotation(points, dimensions, leading)
    points = stored(_with_sketches(points, rotation))
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_df = (
        points.select(sample_key.alias("draw"), "point")
        .orderBy(F.asc_nulls_last("draw"), "point")
        .limit(k)
    )
    centroids = _lists_to_matrix(initial_df.toArrow()["point"], dimensions, np.int64)
    for _ in range(rounds):
        centroids, previous = (
            _update_centroids(points, Centroids(centroids, rotation.sketch(centroids))),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break

    members = materialize(
        _assign_clusters(points, Centroids(centroids, rotation.sketch(centroids)))
    )
    centroid_table = pa.table(
        {
            "cluster": range(len(centroids)),
            "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
        }
    )
    totals = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.try_sum("distance").alias("inertia")
    )
    clusters = spark.createDataFrame(
        centroid_table, "cluster INT, centroid ARRAY<BIGINT>"
    )
    clusters = clusters.join(broadcast_if_small(totals, k), "cluster", "left")
    clusters = clusters.withColumns(
        {"size": F.zeroifnull("size"), "inertia": F.nvl2("size", "inertia", F.lit(0))}
    )
    out_of_range_df = valid_df.where(~in_range).select("vec_id")
    return Clustering(
        members.unionByName(out_of_range_df, allowMissingColumns=True),
        materialize(clusters),
    )


def fit_rotation(points: DataFrame, dimensions: int, leading: int) -> Rotation:
    """Fit the principal axes of the ``point`` column from second moments accumulated per partition."""

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        moments = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            augmented = np.column_stack(
                (
                    np.ones(len(batch)),
                    _lists_to_matrix(batch["point"], dimensions, np.float64),
                )
            )
            moments += augmented.T @ augmented
        yield {"line": np.arange(len(moments)), "sums": list(moments)}

    partial_sums = map_partitions(
        points.select("point"), accumulate_moments, "line INT, sums ARRAY<DOUBLE>"
    )
    moments = _merge_partial_sums(partial_sums, (dimensions + 1, dimensions + 1))
    mean = moments[0, 1:] / max(moments[0, 0], 1)
    _, axes = np.linalg.eigh(
        moments[1:, 1:] / max(moments[0, 0], 1) - np.outer(mean, mean)
    )
    return Rotation(mean, axes[:, ::-1][:, :leading].copy())


def _with_sketches(points: DataFrame, rotation: Rotation) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator[Rows]:
        sketches = rotation.sketch(
            _lists_to_matrix(batch["point"], len(rotation.mean), np.float64)
        ).astype(np.float32)
        sketch_column = pa.FixedSizeListArray.from_arrays(
            sketches.ravel(), sketches.shape[1]
        )
        yield {
            "vec_id": batch["vec_id"],
            "point": batch["point"],
            "sketch": sketch_column,
        }

    return map_batches(
        points, sketch_batch, "vec_id BIGINT, point ARRAY<INT>, sketch ARRAY<FLOAT>"
    )


def _iter_point_batches(
    batch: pa.RecordBatch, centroids: Centroids
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield sub-batches with their points and sketches, sized to fit in memory even if no centroid is pruned."""
    batch_size = max(_VALUES_PER_BATCH // centroids.points.size, 1)
    for rows in (
        batch.slice(start, batch_size) for start in range(0, len(batch), batch_size)
    ):
        points = _lists_to_matrix(rows["point"], centroids.points.shape[1], np.int64)
        yield rows, points, _lists_to_matrix(
            rows["sketch"], centroids.sketches.shape[1], np.float64
        )


def _update_centroids(points: DataFrame, centroids: Centroids) -> np.ndarray:
    """Run one Lloyd iteration. Each task emits one partial sum per centroid, regardless of cluster size."""
    shape = len(centroids.points), centroids.points.shape[1] + 1

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        totals = np.zeros(shape, np.int64)
        for _, vectors, sketches in (
            sub_batch
            for batch in batches
            for sub_batch in _iter_point_batches(batch, centroids)
        ):
            np.add.at(
                totals,
                centroids.nearest(vectors, sketches)[0],
                np.insert(vectors, 0, 1, axis=1),
            )
        yield {
            "line": np.flatnonzero(totals[:, 0]),
            "sums": list(totals[totals[:, 0] > 0]),
        }

    totals = _merge_partial_sums(
        map_partitions(
            points.drop("vec_id"), sum_by_cluster, "line INT, sums ARRAY<BIGINT>"
        ),
        shape,
    )
    return np.where(
        totals[:, :1] > 0,
        totals[:, 1:] // np.maximum(totals[:, :1], 1),
        centroids.points,
    )


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    def assign_batch(batch: pa.RecordBatch) -> Iterator[Rows]:
        for rows, vectors, sketches in _iter_point_batches(batch, centroids):
            cluster, distance, n_evaluated = centroids.nearest(vectors, sketches)
            yield {
                "vec_id": rows["vec_id"],
                "cluster": cluster,
                "distance": distance,
                "measured": n_evaluated,
            }

    return map_batches(points, assign_batch, _ASSIGNMENT_SCHEMA)


def _merge_partial_sums(partial_sums: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Aggregate the per-task ``sums`` into a matrix, using ``line`` as the row index."""
    cells = (
        partial_sums.selectExpr("line", "posexplode(sums)")
        .groupBy("line", "pos")
        .sum("col")
        .toArrow()
    )
    row_indices, column_indices, totals = (
        column.to_numpy() for column in cells.columns
    )
    matrix = np.zeros(shape, totals.dtype)
    matrix[row_indices, column_indices] = totals
    return matrix


def _lists_to_matrix(lists: ArrowColumn, width: int, dtype: type) -> np.ndarray:
    return to_contiguous(lists).flatten().to_numpy().astype(dtype).reshape(-1, width)
