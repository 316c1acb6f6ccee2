import hashlib
import math

import numpy as np
import pytest

from ledgercast.llm import queries
from ledgercast.llm.clustering import cluster_vectors
from tests.llm.builders import VECTOR_SCHEMA, sort_rows, with_conflicting_columns


def reference_k_means(rows, k, rounds, scale):
    """Run k-means with exact Python integers and return each row's (id, cluster, distance) and the centroids."""
    points = [
        (vec_id, [math.floor(scale * x) for x in vector]) for vec_id, vector, _ in rows
    ]
    seed_candidates = [
        ("z" if n is None else hashlib.sha256(b"1:%d" % n).hexdigest(), point)
        for n, point in points
    ]
    centroids = [point for _, point in sorted(seed_candidates)[:k]]

    def find_nearest_centroid(point):
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), n)
            for n, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(rounds):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [sum(axis) // len(members) for axis in zip(*members)]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids


def assert_matches_reference_k_means(
    spark, rows, invalid_rows=(), k=8, rounds=3, scale=64, **options
):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*rows, *invalid_rows], VECTOR_SCHEMA)
    ).selectExpr("*", "1 point", "2 cluster")
    members_df, clusters_df = cluster_vectors(
        vectors_df, len(rows[0][1]), k, rounds, scale, **options
    )
    expected, centroids = reference_k_means(rows, k, rounds, scale)
    assert sort_rows(members_df.drop("measured").collect()) == sort_rows(expected)
    cluster_distances = [
        [distance for _, label, distance in expected if label == n]
        for n in range(len(centroids))
    ]
    summaries = [
        (n, centroid, len(distances), sum(distances))
        for n, (centroid, distances) in enumerate(zip(centroids, cluster_distances))
    ]
    assert sort_rows(clusters_df.collect()) == sort_rows(summaries)
    return members_df


def matrix_to_rows(matrix):
    return [(n, vector, 0) for n, vector in enumerate(matrix.astype(float).tolist())]


@pytest.mark.parametrize("leading", [0, 2, 12])
def test_ties_and_negative_means_match_reference_k_means(spark, leading):
    grid = np.random.default_rng(0).integers(-2, 2, (400, 5))
    assert_matches_reference_k_means(
        spark, matrix_to_rows(grid), scale=1, leading=leading
    )


def test_distance_bound_prunes_most_centroids_for_low_rank_data(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 3)) @ rng.normal(size=(3, 24)) + rng.normal(
        0, 0.05, (500, 24)
    )
    members_df = assert_matches_reference_k_means(
        spark, matrix_to_rows(vectors), k=16, leading=3
    )
    assert members_df.selectExpr("avg(measured)").first()[0] < 1.2


def test_bound_rounding_does_not_affect_assignment_to_close_centroids_far_from_mean(
    spark,
):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 3, (300, 4)) + 10**8 * rng.choice([-1, 1], (300, 1))
    assert_matches_reference_k_means(spark, matrix_to_rows(vectors), scale=1, leading=2)


def test_handles_edge_case_rows_duplicate_vectors_and_empty_clusters(spark):
    vectors = np.random.default_rng(3).normal(size=(60, 3))
    vectors[::3] = 0
    rows = [
        *matrix_to_rows(vectors),
        (None, [9.0, 9.0, 9.0], None),
        (7, [1.0, 2.0, 3.0], 1),
        (7, [1.0, 2.0, 3.0], 1),
    ]
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 2.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    members_df = assert_matches_reference_k_means(
        spark, rows, [(100, vector, 0) for vector in invalid], k=16, rounds=0
    )
    assert members_df.select("cluster").distinct().count() < 16
    assert_matches_reference_k_means(spark, rows[-4:], k=16)


def test_vector_gets_null_cluster_if_distances_would_overflow(spark):
    members_df, _ = cluster_vectors(
        spark.createDataFrame([(1, [1.0], 0), (2, [1e30], 0)], VECTOR_SCHEMA), 1
    )
    assert sort_rows(members_df.collect()) == [(1, 0, 0, 1), (2, None, None, None)]


def test_query_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.embedding_clusters(spark, tmp_path).collect() == []
