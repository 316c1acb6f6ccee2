"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

The top levels of the tree are built as a DataFrame. Oversized cells are split iteratively around sampled pivots. Each
iteration expands the candidate cell pairs into pairs of child cells and prunes those ruled out by their covering
radii. A cover tree with halving radii is then built for each final cell, and tasks traverse the remaining tree pairs.
Pairs are grouped into square tiles so that each tree is shuffled once per tile rather than once per pair.

Pruning effectiveness depends on the data. No exact method can prune much when vectors are uniformly distributed in
many dimensions. The cost is then quadratic in the size of a scope, but is still distributed over tasks of bounded size.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.names import quote
from ledgercast.llm.arrays import to_contiguous, mix64, lengths_to_offsets, ranges
from ledgercast.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_linked_nodes,
)
from ledgercast.llm.frames import (
    Rows,
    make_split_count_joiner,
    map_batches,
    map_cogroups,
    map_groups,
    require,
)
from ledgercast.llm.graph import (
    LINK_SCHEMA,
    NODE_TYPE,
    LinkAccumulator,
    representative_node,
    summarize_links,
)
from ledgercast.llm.vectors import hash_columns, is_valid_vector, to_normalized_matrix
from ledgercast.operators.ordering import with_row_numbers
from ledgercast.runtime import broadcast_if_small, materialize

MAX_PIVOTS = 64

_NODE_FIELDS = (
    "starts: INT, stops: INT, first_child: INT, n_children: INT, radii: DOUBLE"
)


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    within: Sequence[str] = (),
    cell_rows: int = 2048,
    tile_trees: int = 8,
) -> DataFrame:
    """Link rows with equal ``within`` columns and an ``embedding`` cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id``
    (the minimum id in the row's connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Null, empty, zero and non-finite vectors are never linked, nor are vectors of different lengths or rows with a null
    in ``within``. A row with a null id has no links or component and is kept. Rows with duplicate ids are each
    evaluated on their own vector. The threshold is inclusive, other columns are ignored, and empty input returns no
    rows. ``cell_rows`` limits the vectors per tree and ``tile_trees`` limits the trees on each side of a tile; both
    affect performance only.
    """
    require(
        -1 < threshold < 1 and cell_rows >= 2,
        "threshold must be in (-1, 1), and cell_rows at least 2",
    )
    require(tile_trees >= 1, "tile_trees must be positive")
    scope_cols = [F.size("embedding"), *(F.col(quote(name)) for name in within)]
    is_comparable = reduce(
        lambda acc, column: acc & column.isNotNull(), scope_cols, is_valid_vector()
    )
    items = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_comparable, hash_columns(*scope_cols, "embedding")).alias("digest"),
        F.hex(hash_columns(*scope_cols)).alias("cell"),
        "embedding",
    )
    points = items.where("digest IS NOT NULL").groupBy("cell", "digest")
    points = points.agg(
        representative_node(),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    points = materialize(
        points.select("cell", F.struct("node", "copies", "embedding").alias("point"))
    )
    point_type = f"STRUCT<node: {NODE_TYPE}, copies: BIGINT, embedding: {dict(items.dtypes)['embedding']}>"

    points, pairs = _split_cells(
        points, point_type, float(chord_distance(threshold)), cell_rows
    )
    schema = (
        f"cell STRING, points ARRAY<{point_type}>, nodes ARRAY<STRUCT<{_NODE_FIELDS}>>"
    )
    trees = materialize(map_groups(points, ["cell"], _build_cell_tree, schema))
    find_links = partial(_find_tile_links, threshold=threshold)
    self_pairs = trees.withColumn("partners", F.array("cell"))
    links = map_batches(
        self_pairs,
        lambda batch: (find_links(batch.slice(i, 1)) for i in range(len(batch))),
        LINK_SCHEMA,
    )
    if not pairs.isEmpty():
        links = links.union(
            map_groups(
                _tiles(trees, pairs, tile_trees),
                ["line", "column"],
                find_links,
                LINK_SCHEMA,
            )
        )
    summary = summarize_links(items.select("id", "digest"), links)
    return summary.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _split_cells(
    points: DataFrame, point_type: str, reach: float, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points split into cells of at most ``cell_rows`` rows, and the candidate cell pairs ``a < b``."""
    root_ball_sql = "named_struct('cell', cell, 'centre', CAST(NULL AS ARRAY<DOUBLE>), 'radius', 2D)"
    pairs = (
        points.select("cell")
        .distinct()
        .selectExpr(f"{root_ball_sql} AS a", f"{root_ball_sql} AS b")
    )
    leaf_dfs = []
    while True:
        split_counts = materialize(
            points.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).alias("parts"))
        )
        if split_counts.where("parts > 1").count() == 0:
            pairs = pairs.selectExpr("a.cell AS a", "b.cell AS b").where("a < b")
            return (
                reduce(DataFrame.union, leaf_dfs, points.select("cell", "point")),
                pairs,
            )
        points = points.select("cell", "point").transform(
            make_split_count_joiner(split_counts, ["cell"])
        )
        leaf_dfs.append(points.where("parts = 1").drop("parts"))
        points = materialize(_assign_to_pivots(points.where("parts > 1"), point_type))
        ball = F.struct(
            "cell",
            F.first("centre", ignorenulls=True).alias("centre"),
            F.max("distance").alias("radius"),
        )
        bounding_balls = (
            points.groupBy("parent", "cell").agg(ball.alias("ball")).drop("cell")
        )
        for side in "ab":
            pairs = pairs.join(
                bounding_balls, F.col(f"{side}.cell") == F.col("parent"), "left"
            )
            pairs = pairs.withColumn(side, F.coalesce("ball", side)).select("a", "b")
        distance = F.expr(
            "sqrt(aggregate(zip_with(a.centre, b.centre, (x, y) -> x - y), 0D, (sum, d) -> sum + d * d))"
        )
        is_candidate = (
            F.zeroifnull(distance)
            <= F.col("a.radius") + F.col("b.radius") + reach + DISTANCE_TOLERANCE
        )
        pairs = materialize(pairs.where("a.cell <= b.cell").where(is_candidate))


def _assign_to_pivots(points: DataFrame, point_type: str) -> DataFrame:
    """Assign each point in an oversized cell to the child cell of its nearest pivot, one hash bucket at a time."""
    points = points.withColumn("draw", F.xxhash64("cell", "point.node"))
    ranked = points.withColumn(
        "number", F.row_number().over(Window.partitionBy("cell").orderBy("draw"))
    )
    pivots = ranked.where(F.col("number") <= MAX_PIVOTS).where("number <= parts + 1")
    pivots = pivots.selectExpr(
        "cell", "point", "draw", "explode(sequence(0L, parts - 1)) AS part"
    )
    members = points.selectExpr("cell", "point", "draw", "pmod(draw, parts) AS part")
    schema = f"parent STRING, cell STRING, point {point_type}, distance DOUBLE, centre ARRAY<DOUBLE>"
    return map_cogroups(members, pivots, ["cell", "part"], _find_nearest_pivots, schema)


def _find_nearest_pivots(members: pa.Table, pivots: pa.Table) -> Rows:
    if not members.num_rows:
        return {}
    pivots = pivots.sort_by("draw")
    vectors, centres = (
        to_normalized_matrix(to_contiguous(table["point"]).field("embedding"))
        for table in (members, pivots)
    )
    cosines = vectors @ centres.T
    pair_hashes = members["draw"].to_numpy()[:, None] ^ pivots["draw"].to_numpy()
    # Assign each pivot to its own cell and break ties by hash, so even vectors with the same direction are split.
    nearest = np.where(
        pair_hashes == 0, np.inf, cosines + 1e-12 * mix64(pair_hashes) / 2.0**64
    ).argmax(axis=1)
    nearest_idx = (np.arange(len(vectors)), nearest)
    parent = members["cell"][0].as_py()
    return {
        "parent": members["cell"],
        "cell": [f"{parent}/{pivot:02d}" for pivot in nearest],
        "point": members["point"],
        "distance": chord_distance(cosines[nearest_idx]),
        "centre": [
            vector if is_pivot else None
            for vector, is_pivot in zip(vectors, pair_hashes[nearest_idx] == 0)
        ],
    }


def _build_cell_tree(cell: pa.Table) -> Rows:
    points = to_contiguous(cell["point"])
    tree, order = CoverTree.build(to_normalized_matrix(points.field("embedding")))
    nodes = pa.StructArray.from_arrays(tree[1:], tree._fields[1:])
    return {
        "cell": cell["cell"][:1],
        "points": pa.ListArray.from_arrays([0, len(points)], points.take(order)),
        "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
    }


def _tiles(trees: DataFrame, pairs: DataFrame, tile_trees: int) -> DataFrame:
    """Replicate each tree to every tile (``line``, ``column``) that uses it, with the ``partners`` to compare it to.

    Cells are assigned to bands in name order, which keeps sibling cells adjacent.
    """
    cells = pairs.selectExpr("explode(array(a, b)) AS cell").distinct()
    numbered = with_row_numbers(
        cells.withColumn("scope", F.substring_index("cell", "/", 1)),
        ["cell"],
        ["scope"],
    )
    bands = numbered.selectExpr(
        "cell", f"scope || '/' || string((row_no - 1) DIV {tile_trees:d})"
    )
    tiled_pairs = pairs.join(bands.toDF("a", "line"), "a").join(
        bands.toDF("b", "column"), "b"
    )
    tile_cells = tiled_pairs.selectExpr(
        "line", "column", "stack(2, a, b, b, NULL) AS (cell, partner)"
    )
    tile_cells = materialize(
        tile_cells.groupBy("line", "column", "cell").agg(
            F.collect_list("partner").alias("partners")
        )
    )
    return trees.join(
        broadcast_if_small(tile_cells, tile_cells.count(), tile_trees), "cell"
    )


class _TileTree(NamedTuple):
    """A cover tree with prefix sums of its points' row counts (``rows``) and its offset in the tile (``shift``)."""

    tree: CoverTree
    rows: np.ndarray
    shift: int

    def rows_below(self, nodes: np.ndarray) -> np.ndarray:
        return self.rows[self.tree.stops[nodes]] - self.rows[self.tree.starts[nodes]]


def _find_tile_links(tile: pa.Table | pa.RecordBatch, threshold: float) -> Rows:
    """Find links between each tree in a tile and its ``partners``. Only two trees are deserialized at a time."""
    node_keys, copies, embeddings = zip(
        *(points.values.flatten() for points in tile["points"])
    )
    cells = tile["cell"].to_pylist()
    offsets = lengths_to_offsets([*map(len, node_keys)])
    acc = LinkAccumulator(pa.concat_arrays(node_keys))

    def load_tree(idx: int) -> _TileTree:
        nodes = (field.to_numpy() for field in tile["nodes"][idx].values.flatten())
        return _TileTree(
            CoverTree(to_normalized_matrix(embeddings[idx]), *nodes),
            lengths_to_offsets(copies[idx]),
            offsets[idx],
        )

    for left_idx, partners in enumerate(tile["partners"].to_pylist()):
        left = load_tree(left_idx)
        for right_idx in map(cells.index, partners):
            _count_tree_links(
                acc,
                left,
                left if right_idx == left_idx else load_tree(right_idx),
                threshold,
            )
    return acc.findings()


def _count_tree_links(
    acc: LinkAccumulator, left: _TileTree, right: _TileTree, threshold: float
) -> None:
    """Count the links between two trees, or within one, without expanding node pairs into point pairs."""
    left_links, right_links = (
        np.zeros(len(side.tree.starts), np.int64) for side in (left, right)
    )
    for a, b in find_linked_nodes(left.tree, right.tree, threshold):
        np.add.at(left_links, a, right.rows_below(b))
        np.add.at(right_links, b, left.rows_below(a))
        acc.connect(
            left.shift + left.tree.starts[a], right.shift + right.tree.starts[b]
        )
    _propagate_links_to_points(acc, left.tree, left_links, left.shift)
    if right is left:
        acc.links[left.shift : left.shift + len(left.tree.points)] -= np.diff(left.rows)
    else:
        _propagate_links_to_points(acc, right.tree, right_links, right.shift)


def _propagate_links_to_points(
    acc: LinkAccumulator, tree: CoverTree, links: np.ndarray, offset: int
) -> None:
    """Add each linked node's count to its points and merge their components, since any shared link connects them."""
    nodes = np.flatnonzero(links)
    centres = offset + tree.starts[nodes]
    sizes = tree.stops[nodes] - tree.starts[nodes]
    points = ranges(centres, sizes)
    np.add.at(acc.links, points, np.repeat(links[nodes], sizes))
    acc.connect(points, np.repeat(centres, sizes))
