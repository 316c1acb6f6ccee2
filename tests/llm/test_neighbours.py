import numpy as np
import pytest

from ledgercast.llm import neighbours
from ledgercast.llm.neighbours import (
    CrossPolytopeLsh,
    nearest_neighbours,
    rotate_randomly,
)
from tests.llm.builders import VECTOR_SCHEMA, sort_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            [(vec_id, vector, 0) for vec_id, vector in rows], VECTOR_SCHEMA
        )
    )


def test_pseudo_random_rotation_is_orthogonal_and_spreads_basis_vectors():
    rotated = rotate_randomly(np.eye(64), np.random.default_rng(0))
    assert np.allclose(rotated.T @ rotated, np.eye(64)) and np.abs(rotated).max() < 0.7


@pytest.mark.parametrize("bits", [0, 7, 10])
def test_multi_probe_starts_at_primary_bucket_and_covers_all_buckets(bits):
    lsh = CrossPolytopeLsh(3, bits)
    vectors = np.random.default_rng(0).normal(size=(5, 12))
    buckets = lsh.probe(vectors, 5000)
    assert (buckets[:, :, :1] == lsh.probe(vectors, 1)).all() and (
        buckets[:, :, :9] == lsh.probe(vectors, 9)
    ).all()
    assert sorted(buckets[0].ravel()) == list(range(3 << max(bits, 5)))


@pytest.mark.parametrize("bucket_rows", [512, 4])
def test_recall_generalizes_beyond_tuning_sample_and_scores_are_exact(
    spark, bucket_rows
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    matrix[::3] = matrix[0] + 0.1 * rng.normal(size=(1000, 24))
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    queries = vectors.where("vec_id % 10 = 0")
    actual = nearest_neighbours(
        vectors, queries, bucket_rows=bucket_rows, tuning_queries=60
    ).collect()

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    assert sorted(row[:2] for row in actual) == [
        (query_id, rank) for query_id in range(0, 3000, 10) for rank in range(1, 6)
    ]
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-14)
        for row in actual
    )
    assert (
        np.mean(
            [row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in actual]
        )
        >= 0.93
    )


def test_outlier_query_widens_search_until_it_has_enough_candidates(spark, monkeypatch):
    original_hash, calls = neighbours._hashed, []

    def hash_spy(vectors, lsh, probes):
        calls.append((vectors.count(), lsh.n_buckets(8), probes))
        return original_hash(vectors, lsh, probes)

    monkeypatch.setattr(neighbours, "_hashed", hash_spy)
    monkeypatch.setattr(neighbours, "MANY_PROBES", 8)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=8) + 1e-3 * rng.normal(size=(300, 8))
    matrix[0] *= -1
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    actual = nearest_neighbours(
        vectors, vectors.where("vec_id < 2"), recall=0.3, tables=2, bucket_rows=4
    ).collect()

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected_ids = np.argsort(-(unit_vectors[:2] @ unit_vectors.T), axis=1)[:, 1:6]
    assert [row.vec_id for row in sorted(actual)] == expected_ids.ravel().tolist()
    assert calls == [
        (300, 128, 1),
        (2, 128, 1),
        (1, 128, 8),
        (300, 32, 1),
        (1, 32, 8),
        (1, 32, 64),
    ]


def test_breaks_ties_by_smallest_id(spark):
    vectors = make_vectors_df(
        spark, [(n, [2.0 ** (n % 2), 3 * 2.0 ** (n % 2), 0.0]) for n in range(200)]
    )
    actual = (
        nearest_neighbours(vectors, vectors.where("vec_id IN (2, 150)"))
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.vec_id for row in actual] == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (None, [1.0, 0.0]),
    ]
    vectors = make_vectors_df(
        spark, [*rows, (0, [1.0] * 40), *enumerate(invalid_vectors, 3)]
    )
    actual = nearest_neighbours(
        vectors, vectors.where("vec_id = 0 OR vec_id > 2"), recall=0.1
    ).collect()
    assert sort_rows(actual) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_empty_input_returns_no_rows(spark):
    assert (
        nearest_neighbours(
            make_vectors_df(spark, []), make_vectors_df(spark, [])
        ).collect()
        == []
    )
