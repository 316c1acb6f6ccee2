"""Tests for gradient boosting, using synthetic data with known conditional quantiles."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from ledgercast.errors import ConfigurationError
from ledgercast.model.trees import (
    LARGE_BATCH_ROWS,
    Trees,
    rank_encode,
    iter_leaf_assignments,
    predict,
    route_rows,
    iter_tree_outputs,
    trees_to_nodes,
)
from ledgercast.profiles import BASIC, BoostingSettings
from tests.builders import make_df

FEATURES = ["trend", "risky", "noise"]
LEVELS = (0.1, 0.5, 0.9)
SETTINGS = BoostingSettings(learning_rate=0.1, max_leaves=6, min_leaf_rows=30)
PROFILE = replace(
    BASIC,
    boosting=SETTINGS,
    levels=LEVELS,
    validation_rounds=300,
    patience=20,
    refit_rounds=None,
)


def sample(n_rows, seed):
    rng = np.random.default_rng(seed)
    features = np.stack(
        [rng.uniform(-1, 1, n_rows), rng.integers(0, 2, n_rows), rng.random(n_rows)]
    )
    return features, features[0] + (0.2 + 0.6 * features[1]) * rng.normal(size=n_rows)


def make_dataset(spark, features, labels):
    numeric_fields = ", ".join(f"{name} DOUBLE" for name in [*FEATURES, "y_12m"])
    schema = f"ticker STRING, fiscalDateEnding DATE, asof_date DATE, {numeric_fields}"
    dates = [date(2001, 1, 1) + timedelta(days=n) for n in range(len(labels))]
    return make_df(
        spark,
        schema,
        [("A", day, day, *values) for day, *values in zip(dates, *features, labels)],
    )


def stored(ensembles):
    return {
        percentile: trees_to_nodes(trees, FEATURES).to_pylist()
        for percentile, trees in ensembles.items()
    }


@pytest.mark.parametrize(
    "option",
    [{"learning_rate": 0}, {"max_leaves": 1}, {"min_leaf_rows": 0}, {"l2": -1}],
)
def test_rejects_invalid_boosting_settings(option):
    with pytest.raises(ConfigurationError):
        BoostingSettings(**option)


@pytest.mark.parametrize("levels", [(), (0.5, 0.25), (0.5, 0.5), (0.025,), (1.0,)])
def test_rejects_invalid_quantile_levels(levels):
    with pytest.raises(ConfigurationError):
        replace(BASIC, levels=levels)


def random_trees(n_trees, max_splits, rng):
    """Generate random trees over three features, ranging from a single leaf to ``max_splits`` splits."""
    trees = Trees.roots(n_trees, max_splits)
    for tree, n_splits in enumerate(np.linspace(0, max_splits, n_trees, dtype=int)):
        leaves = [0]
        for split in range(n_splits):
            trees.parent[tree, split] = leaves.pop(rng.integers(len(leaves)))
            trees.feature[tree, split], trees.threshold[tree, split] = (
                rng.integers(3),
                rng.normal(),
            )
            leaves += 2 * split + 1, 2 * split + 2
    return trees._replace(value=rng.normal(size=trees.value.shape))


@pytest.mark.parametrize("max_splits", [1, 126, 254, 300])
def test_large_batch_leaf_assignments_match_top_down_traversal(max_splits):
    rng = np.random.default_rng(0)
    trees = random_trees(4, max_splits, rng)
    features = rng.normal(size=(3, LARGE_BATCH_ROWS))
    features[0, :9] = np.nan
    assignments = list(iter_leaf_assignments(trees, features))
    assert [len(nodes) for nodes, _ in assignments] == list(trees.n_splits + 1)
    expected = np.vstack([nodes for _, nodes in route_rows(trees, features)])
    assert np.array_equal(
        [nodes[leaf_indices] for nodes, leaf_indices in assignments], expected
    )


@pytest.mark.parametrize(("digits", "width"), [(1, 1), (9, 2)])
def test_rank_encoding_uses_compact_dtype_and_preserves_predictions(digits, width):
    rng = np.random.default_rng(0)
    special_values = [np.nan, np.inf, -np.inf, -0.0]
    trees = random_trees(80, 30, rng)
    features = rng.normal(size=(3, 600)).round(digits)
    trees = trees._replace(threshold=trees.threshold.round(digits))
    trees.threshold[-4:, 0], features[:, :4] = special_values, special_values
    assert rank_encode(trees, features)[1].itemsize == width
    assert np.array_equal(
        predict(trees, features), sum(iter_tree_outputs(trees, features))
    )
