"""Cover tree over one cell of unit vectors, with dual-tree traversal (Beygelzimer et al., 2006)."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgercast.llm.arrays import lengths_to_offsets, ranges

# Distances derived from dot products are accurate to about 1e-8. Bounds are only trusted beyond this margin.
DISTANCE_TOLERANCE = 1e-6
NODES_PER_BATCH = 256


def chord_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """Node ``i`` covers ``points[starts[i] : stops[i]]``, all within ``radii[i]`` of the first point, its centre.

    Its ``n_children[i]`` children are numbered from ``first_child[i]``. The first child has the same centre, so levels
    are nested, and each child's radius is at most half the parent's scale. Node 0 is the root. A leaf holds a single
    point and is treated as its own only child.
    """

    points: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree from one or more unit vectors. Return the tree and the permutation applied to the points."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        nodes = []
        while len(nodes) < len(spans):
            start, stop = spans[len(nodes)]
            if stop - start == 1:
                nodes.append((start, stop, len(nodes), 1, 0.0))
                continue
            members = points[order[start:stop]]
            radius = float(chord_distance((members @ members[0]).min()))
            child_labels = _assign_to_balls(members, radius)
            order[start:stop] = order[start:stop][
                np.argsort(child_labels, kind="stable")
            ]
            child_offsets = (
                start + lengths_to_offsets(np.bincount(child_labels))
            ).tolist()
            nodes.append((start, stop, len(spans), len(child_offsets) - 1, radius))
            spans.extend(zip(child_offsets, child_offsets[1:]))
        return cls(points[order], *map(np.array, zip(*nodes))), order

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return ranges(self.first_child[nodes], self.n_children[nodes])


def _assign_to_balls(points: np.ndarray, radius: float) -> np.ndarray:
    """Return each point's ball index in a greedy cover whose scale is the largest power of two below ``radius``.

    Each uncovered point becomes the centre of a new ball, so centres are separated by more than that scale.
    """
    if radius < DISTANCE_TOLERANCE:
        return np.arange(len(points))
    scale = 2.0 ** math.floor(math.log2(radius - DISTANCE_TOLERANCE / 2))
    labels = np.empty(len(points), np.int64)
    uncovered = np.ones(len(points), bool)
    ball_id = 0
    for centre in range(len(points)):
        if uncovered[centre]:
            in_ball = uncovered[centre:] & (
                points[centre:] @ points[centre] >= 1 - scale**2 / 2
            )
            in_ball[0] = True
            labels[centre:][in_ball], uncovered[centre:][in_ball] = ball_id, False
            ball_id += 1
    return labels


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every pair of points has a cosine similarity of at least ``threshold``.

    Each matching pair of points is covered exactly once. A node pair is pruned if its balls are too far apart for any
    match, and emitted whole if even its farthest points match. Only the remaining pairs are expanded. Pairs of leaves
    are compared directly by cosine similarity.
    """
    max_distance = chord_distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > NODES_PER_BATCH:
            stack.append((left_nodes[NODES_PER_BATCH:], right_nodes))
            left_nodes = left_nodes[:NODES_PER_BATCH]
        cosines = (
            left.points[left.starts[left_nodes]]
            @ right.points[right.starts[right_nodes]].T
        )
        radius_sums = left.radii[left_nodes, None] + right.radii[right_nodes]
        rows, columns = np.nonzero(
            cosines >= 1 - (max_distance + DISTANCE_TOLERANCE + radius_sums) ** 2 / 2
        )
        left_nodes = left_nodes[rows]
        right_nodes = right_nodes[columns]
        cosines = cosines[rows, columns]
        radius_sums = radius_sums[rows, columns]

        both_leaves = (left.first_child[left_nodes] == left_nodes) & (
            right.first_child[right_nodes] == right_nodes
        )
        all_match = np.where(
            both_leaves,
            cosines >= threshold,
            chord_distance(cosines) + radius_sums <= max_distance - DISTANCE_TOLERANCE,
        )
        if all_match.any():
            yield left_nodes[all_match], right_nodes[all_match]
        to_expand = ~all_match & ~both_leaves
        nodes, group_starts = np.unique(left_nodes[to_expand], return_index=True)
        for node, candidates in zip(
            nodes[:, None], np.split(right_nodes[to_expand], group_starts[1:])
        ):
            stack.append((left.children(node), right.children(candidates)))
