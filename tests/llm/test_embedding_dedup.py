import numpy as np
import pytest

from ledgercast.llm import embedding_dedup
from ledgercast.llm.cover_tree import DISTANCE_TOLERANCE, CoverTree, find_linked_nodes
from ledgercast.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.builders import (
    VECTOR_SCHEMA,
    compute_degrees_and_components,
    sort_rows,
    with_conflicting_columns,
)


def make_clustered_vectors(seed, count, dimensions):
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(12, dimensions))
    noise = rng.choice([1e-9, 0.05, 0.3, 1], (count, 1)) * rng.normal(
        size=(count, dimensions)
    )
    points = centres[rng.integers(12, size=count)] + noise
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_covering_and_radius_halving_invariants():
    tree, _ = CoverTree.build(make_clustered_vectors(1, 400, 5))
    for node in np.flatnonzero(tree.radii > DISTANCE_TOLERANCE):
        centre = tree.points[tree.starts[node]]
        children = tree.children(np.array([node]))
        assert (
            tree.starts[children[0]] == tree.starts[node]
            and tree.stops[children[-1]] == tree.stops[node]
        )
        distances = np.linalg.norm(
            tree.points[tree.starts[node] : tree.stops[node]] - centre, axis=1
        )
        assert distances.max() == pytest.approx(tree.radii[node])
        assert tree.radii[children].max() <= 2 ** np.ceil(np.log2(tree.radii[node])) / 2


@pytest.mark.parametrize("dimensions", [2, 5, 40])
def test_traversal_reports_each_linked_pair_once_and_mostly_in_bulk(dimensions):
    left, right = (
        CoverTree.build(make_clustered_vectors(seed, 600, dimensions))[0]
        for seed in (1, 2)
    )
    pair_counts = np.zeros((600, 600), int)
    n_node_pairs = 0
    for nodes in find_linked_nodes(left, right, 0.93):
        for a, b in zip(*nodes):
            pair_counts[
                left.starts[a] : left.stops[a], right.starts[b] : right.stops[b]
            ] += 1
            n_node_pairs += 1
    assert (
        pair_counts == (left.points @ right.points.T >= 0.93)
    ).all() and n_node_pairs < 0.7 * pair_counts.sum()


@pytest.mark.parametrize(("dimensions", "cell_rows"), [(24, 2048), (3, 60)])
def test_links_and_components_match_brute_force_with_and_without_cell_splitting(
    spark, dimensions, cell_rows
):
    points = make_clustered_vectors(3, 500, dimensions)
    ids = np.random.default_rng(0).permutation(500).tolist()
    points[:40], labels = points[0], np.minimum(np.arange(500) % 5, 2)
    vectors_df = spark.createDataFrame(
        zip(ids, (7 * points).tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    n_links, components = compute_degrees_and_components(
        ids, (points @ points.T >= 0.93) & (labels[:, None] == labels)
    )
    expected = zip(
        ids,
        n_links,
        components,
        (vec_id == component_id for vec_id, component_id in zip(ids, components)),
    )
    assert sort_rows(
        find_near_duplicate_vectors(vectors_df, 0.93, ["label"], cell_rows).collect()
    ) == sort_rows(expected)


def test_tiling_shuffles_each_tree_once_per_tile_and_preserves_links(
    spark, monkeypatch
):
    original, captured = embedding_dedup._tiles, []
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: captured.extend((args[1], original(*args))) or captured[1],
    )
    points = np.random.default_rng(4).normal(size=(400, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        [(n, point, 0) for n, point in enumerate(points.tolist())], VECTOR_SCHEMA
    )
    actual = (
        find_near_duplicate_vectors(vectors_df, 0.65, cell_rows=40, tile_trees=5)
        .drop("kept")
        .collect()
    )
    n_links, components = compute_degrees_and_components(
        range(400), points @ points.T >= 0.65
    )
    assert sum(n_links) > 200 and sort_rows(actual) == sort_rows(
        zip(range(400), n_links, components)
    )
    tile_sizes = [
        row["count"] for row in captured[1].groupBy("line", "column").count().collect()
    ]
    assert (
        len(tile_sizes) > 3
        and max(tile_sizes) <= 10
        and sum(tile_sizes) < 0.7 * captured[0].count()
    )


def test_prunes_distant_cell_pairs_and_splits_cells_of_parallel_vectors(
    spark, monkeypatch
):
    original = embedding_dedup._split_cells
    captured = []
    monkeypatch.setattr(
        embedding_dedup,
        "_split_cells",
        lambda *args: captured.extend(original(*args)) or captured,
    )
    rows = [
        (n, [float(n) * (n % 4 == axis) for axis in range(4)], 0) for n in range(1, 201)
    ]
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(rows, VECTOR_SCHEMA), cell_rows=30
    ).collect()
    assert {(row.n_links, row.component_id) for row in actual} == {
        (49, 1),
        (49, 2),
        (49, 3),
        (49, 4),
    }
    cell_sizes = [row[1] for row in captured[0].groupBy("cell").count().collect()]
    n_cell_pairs = captured[1].count()
    assert (
        max(cell_sizes) <= 30
        and n_cell_pairs < len(cell_sizes) * (len(cell_sizes) - 1) / 4
    )


def test_edge_case_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0, 0.0], 0),
        (15, [1.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 0.0], 0), (20, [1e300, 0.0], 0), (21, [0.0, 1.0], 0)] + 2 * [
        (21, [1.0, 0.1], 0)
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA)),
        within=["label"],
    ).collect()
    linked_rows = [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert sort_rows(actual) == sort_rows(
        [(n, 0, n, True) for n in (*range(16), None, 21)] + linked_rows
    )


def test_empty_table_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )
