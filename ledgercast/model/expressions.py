"""Convert trees to SQL expressions, which Spark compiles into the same stage that produces the input rows."""

from collections.abc import Iterable, Sequence

import numpy as np

from ledgercast.functions.names import double_literal
from ledgercast.model.trees import UNUSED, Trees

# Spark's parser and analyzer are recursive, and every tree in a sum and every split adds a level of nesting.
MAX_NESTING_DEPTH = 100


def ensemble_to_sql(trees: Trees, feature_exprs: Sequence[str]) -> str:
    """Build the SQL expression for the raw prediction. ``feature_exprs`` must never evaluate to null.

    Trees are summed in order, so the result is bitwise identical to :func:`ledgercast.model.trees.predict`.
    """
    return " + ".join(
        [
            "0D",
            *(_tree_to_sql(trees.take(i), feature_exprs) for i in range(trees.n_trees)),
        ]
    )


def count_nodes(ensembles: Iterable[Trees]) -> int:
    return sum(int((2 * trees.n_splits + 1).sum()) for trees in ensembles)


def nesting_depth(trees: Trees) -> int:
    """Return an upper bound on the nesting depth of the expression built by :func:`ensemble_to_sql`."""
    depths = np.zeros(trees.value.shape, np.int32)
    tree_idx = np.arange(trees.n_trees)
    for split, parents in enumerate(trees.parent.T):
        depths[:, 2 * split + 1 : 2 * split + 3] = np.where(
            parents == UNUSED, 0, depths[tree_idx, parents] + 1
        )[:, None]
    return trees.n_trees + int(depths.max(initial=0))


def _tree_to_sql(tree: Trees, feature_exprs: Sequence[str]) -> str:
    node_exprs = [double_literal(value) for value in tree.value]
    for split in reversed(np.flatnonzero(tree.parent != UNUSED)):
        condition = f"{feature_exprs[tree.feature[split]]} <= {double_literal(tree.threshold[split])}"
        node_exprs[tree.parent[split]] = (
            f"IF({condition}, {node_exprs[2 * split + 1]}, {node_exprs[2 * split + 2]})"
        )
    return node_exprs[0]
