"""Regression trees as flat arrays, which tasks apply to a whole Arrow batch at a time."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgercast.errors import MissingInputError

UNUSED = -1
MAX_NODES_PER_TREE = np.iinfo(np.int16).max

# Trees are applied in slices of about this many (tree, row) pairs, which keeps the working arrays in the CPU cache.
PAIRS_PER_SLICE = 1 << 16

# From this many rows on, it pays to apply trees one by one.
LARGE_BATCH_ROWS = 1 << 14

# Values are ranked before a model is applied if it has this many splits per feature, and there are this many rows.
MIN_SPLITS_FOR_RANKING = 200
MIN_ROWS_FOR_RANKING = 500


class Trees(NamedTuple):
    """One tree per row of each array, as a list of splits.

    Node 0 is the root. Split k divides node ``parent[k]``: rows whose ``feature[k]`` is at most ``threshold[k]`` go
    to node 2k + 1, the others to node 2k + 2. ``value`` and ``cover`` (the number of training rows) are per node.
    Smaller trees are padded with splits whose parent is ``UNUSED``.
    """

    parent: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def roots(
        cls, count: int, max_splits: int, threshold_type: type = np.float64
    ) -> "Trees":
        """``count`` trees of a single leaf, with room to grow."""
        splits = (count, max_splits)
        nodes = (count, 2 * max_splits + 1)
        return cls(
            parent=np.full(splits, UNUSED, np.int16),
            feature=np.zeros(splits, np.int16),
            threshold=np.zeros(splits, threshold_type),
            gain=np.zeros(splits),
            value=np.zeros(nodes),
            cover=np.zeros(nodes, np.int64),
        )

    @property
    def n_trees(self) -> int:
        return len(self.parent)

    @property
    def n_splits(self) -> np.ndarray:
        return (self.parent != UNUSED).sum(axis=1)

    def take(self, which) -> "Trees":
        """The trees that a slice, mask or list of positions selects."""
        return type(self)(*(array[which] for array in self))

    def followed_by(self, others: "Trees") -> "Trees":
        return type(self)(*(np.concatenate(pair) for pair in zip(self, others)))

    def is_leaf(self) -> np.ndarray:
        """Per tree and node, whether the node exists and is not split."""
        leaf = np.arange(self.value.shape[1]) <= 2 * self.n_splits[:, None]
        tree, split = np.nonzero(self.parent != UNUSED)
        leaf[tree, self.parent[tree, split]] = False
        return leaf


class Shapes(NamedTuple):
    """What tasks need of :class:`Trees`: the splits, and the node values if they are known."""

    parent: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray | None = None

    @classmethod
    def of(cls, trees: Trees) -> "Shapes":
        """Without the padding that none of the trees needs."""
        width = trees.n_splits.max(initial=0)
        return cls(
            *(array[:, :width] for array in trees[:3]), trees.value[:, : 2 * width + 1]
        )


def route_rows(
    trees: Trees | Shapes, columns: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """For successive slices of ``trees``, the node that each row reaches in each. ``columns`` is features by rows.

    Every split is one comparison over a whole column, which is several times faster than walking down per row.
    A child's number exceeds its parent's, so a row's newest node is its greatest.
    """
    n_rows = columns.shape[1]
    step = max(1, PAIRS_PER_SLICE // max(n_rows, 1))
    # As an unsigned number, ``UNUSED`` lies above every node's.
    number = np.min_scalar_type(2 * trees.parent.shape[1] + 1).type
    for start in range(0, len(trees.parent), step):
        part = slice(start, start + step)
        parent = trees.parent[part].astype(number)
        feature = trees.feature[part]
        threshold = trees.threshold[part]
        node = np.zeros((len(parent), n_rows), number)
        for split in range((trees.parent[part] != UNUSED).sum(axis=1).max()):
            left = columns.take(feature[:, split], axis=0) <= threshold[:, split, None]
            child = number(2 * split + 2) - left.view(np.uint8)
            child *= (node == parent[:, split, None]).view(np.uint8)
            np.maximum(node, child, out=node)
        yield part, node


def iter_leaf_assignments(
    trees: Trees | Shapes, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per tree, a list of node numbers that has all its leaves, and the place in it of the leaf of each row."""
    if columns.shape[1] >= LARGE_BATCH_ROWS:
        return (
            _compute_leaf_indices(*(array.tolist() for array in tree), columns)
            for tree in zip(*trees[:3])
        )
    numbers = np.arange(2 * trees.parent.shape[1] + 1)
    return ((numbers, own) for _, nodes in route_rows(trees, columns) for own in nodes)


def _compute_leaf_indices(
    parent: list, feature: list, threshold: list, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """One tree from its leaves up, which takes less than half the array operations of :func:`route`.

    A subtree gives each row the place of its leaf, counted from the right; a lone leaf needs no array for that.
    """
    split_of = {node: split for split, node in enumerate(parent)}
    number = np.min_scalar_type(len(parent) + 1)
    downwards, waiting = [], [0]
    while waiting:
        downwards.append(node := waiting.pop())
        if node in split_of:
            waiting += 2 * split_of[node] + 2, 2 * split_of[node] + 1
    leaves, subtrees = [], []
    for node in reversed(downwards):
        if (split := split_of.get(node)) is None:
            leaves.append(node)
            subtrees.append((1, None))
            continue
        (n_left, left), (n_right, right) = subtrees.pop(), subtrees.pop()
        places = (
            (columns[feature[split]] <= threshold[split])
            .view(np.uint8)
            .astype(number, copy=False)
        )
        if n_left > 1:
            left += n_right
            places *= left
        elif n_right > 1:
            places *= n_right
        if n_right > 1:
            np.maximum(places, right, out=places)
        subtrees.append((n_left + n_right, places))
    return np.array(leaves), (
        subtrees[0][1] if len(leaves) > 1 else np.zeros(columns.shape[1], number)
    )


def iter_tree_outputs(
    trees: Trees | Shapes, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """What each tree, in order, adds to the prediction of every row."""
    for values, (nodes, places) in zip(
        trees.value, iter_leaf_assignments(trees, columns)
    ):
        yield values[nodes].take(places)


def predict(trees: Trees | Shapes, columns: np.ndarray) -> np.ndarray:
    """The raw predictions. Trees are added in order, so equal rows get equal bits in any batch."""
    if columns.shape[1] >= MIN_ROWS_FOR_RANKING and (
        trees.parent != UNUSED
    ).sum() > MIN_SPLITS_FOR_RANKING * len(columns):
        trees, columns = rank_encode(trees, columns)
    total = np.zeros(columns.shape[1])
    for output in iter_tree_outputs(trees, columns):
        total += output
    return total


def rank_encode(
    trees: Trees | Shapes, columns: np.ndarray
) -> tuple[Shapes, np.ndarray]:
    """Thresholds and values as ranks among their feature's thresholds, which compare alike and mostly fit a byte."""
    # No value is at most NaN, so such a threshold keeps a rank below that of any value.
    used = (trees.parent != UNUSED) & ~np.isnan(trees.threshold)
    splits = [used & (trees.feature == feature) for feature in range(len(columns))]
    edges = [np.unique(trees.threshold[own]) for own in splits]
    number = np.min_scalar_type(max(map(len, edges)) + 1)
    thresholds = np.zeros(used.shape, number)
    ranks = np.empty(columns.shape, number)
    for feature, (own, sorted_edges) in enumerate(zip(splits, edges)):
        thresholds[own] = np.searchsorted(sorted_edges, trees.threshold[own]) + 1
        ranks[feature] = np.searchsorted(sorted_edges, columns[feature]) + 1
    return Shapes(trees.parent, trees.feature, thresholds, trees.value), ranks


def vectors_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Equally long Arrow lists as a new matrix with one row per array position. Null becomes NaN."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), width)
        .T.copy()
    )


def matrix_to_vectors(columns: np.ndarray) -> pa.Array:
    """The inverse of :func:`as_columns`."""
    width, n_rows = columns.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, columns.T.ravel()
    )


def trees_from_nodes(node_lists: pa.ListArray, features: Sequence[str]) -> Trees:
    """Trees from their stored form, in which each is a list of nodes that name their children.

    All trees are walked down together, one depth at a time.
    """
    nodes = node_lists.flatten()
    stored = {field.name: nodes.field(field.name) for field in nodes.type}
    names = stored.pop("feature")
    unknown = set(names.drop_null().unique().to_pylist()) - set(features)
    if unknown:
        raise MissingInputError(
            f"the trees split on features that their model does not list: {sorted(unknown)}"
        )
    feature = (
        pc.index_in(names, pa.array(features, pa.string())).fill_null(UNUSED).to_numpy()
    )
    stored = {name: values.fill_null(0).to_numpy() for name, values in stored.items()}
    addresses = (node_lists.value_parent_indices().to_numpy() << 32) + stored["node_no"]
    by_address = np.argsort(addresses)

    trees = Trees.roots(
        len(node_lists), pc.max(node_lists.value_lengths()).as_py() // 2
    )
    tree = np.arange(trees.n_trees)
    node_no, place = np.zeros_like(tree), np.zeros_like(tree)
    while len(tree):
        found = by_address[
            np.searchsorted(addresses, (tree << 32) + node_no, sorter=by_address)
        ]
        trees.value[tree, place], trees.cover[tree, place] = (
            stored["leaf_value"][found],
            stored["cover"][found],
        )
        tree, place, found = (
            values[feature[found] != UNUSED] for values in (tree, place, found)
        )
        split = (
            trees.n_splits[tree] + np.arange(len(tree)) - np.searchsorted(tree, tree)
        )
        trees.parent[tree, split], trees.feature[tree, split] = place, feature[found]
        trees.threshold[tree, split], trees.gain[tree, split] = (
            stored["threshold"][found],
            stored["gain"][found],
        )
        node_no = np.column_stack(
            [stored["left_node"][found], stored["right_node"][found]]
        ).ravel()
        tree, place = (
            tree.repeat(2),
            np.column_stack([2 * split + 1, 2 * split + 2]).ravel(),
        )
    return trees


def trees_to_nodes(trees: Trees, features: Sequence[str]) -> pa.Array:
    """The stored form: one list of node structs per tree."""
    sizes = 2 * trees.n_splits + 1
    exists = np.arange(trees.value.shape[1]) < sizes[:, None]
    leaf = trees.is_leaf()[exists]
    tree, split = np.nonzero(trees.parent != UNUSED)

    def at_splits(values: np.ndarray) -> pa.Array:
        by_node = np.zeros(exists.shape, values.dtype)
        by_node[tree, trees.parent[tree, split]] = values
        return pa.array(by_node[exists], mask=leaf)

    fields = {
        "node_no": pa.array(np.nonzero(exists)[1], pa.int32()),
        "feature": pa.array(features, pa.string()).take(
            at_splits(trees.feature[tree, split])
        ),
        "threshold": at_splits(trees.threshold[tree, split]),
        "left_node": at_splits(2 * split.astype(np.int32) + 1),
        "right_node": at_splits(2 * split.astype(np.int32) + 2),
        "leaf_value": pa.array(trees.value[exists], mask=~leaf),
        "cover": pa.array(trees.cover[exists]),
        "gain": at_splits(trees.gain[tree, split]),
    }
    nodes = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), nodes
    )
