"""Group linked near-duplicates into connected components without enumerating all pairs in a component.

Identical items share a 128-bit ``digest`` and form a single *node*, identified by that digest and their minimum id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.frames import Rows
from ledgercast.runtime import materialize

NODE_TYPE = "STRUCT<id: BIGINT, digest: BINARY>"

# Per-node result of one comparison: the number of linked items in other nodes, and a node in the same component.
LINK_SCHEMA = f"node {NODE_TYPE}, links BIGINT, reaches {NODE_TYPE}"


def representative_node() -> Column:
    """Return an aggregate expression that builds the node for rows grouped by ``digest``, using their minimum ``id``."""
    return F.struct(F.min("id").alias("id"), "digest").alias("node")


class LinkAccumulator:
    """Accumulates the links found by one task as per-node counts and a union-find forest."""

    def __init__(self, nodes: pa.StructArray) -> None:
        self.links = np.zeros(len(nodes), np.int64)
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self._roots
        while (disjoint := roots[left] != roots[right]).any():
            left = roots[left[disjoint]]
            right = roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents

    def findings(self) -> Rows:
        """Return each linked node with its link count and the lowest-id node in its local component."""
        id_order = np.argsort(self._nodes.field("id").to_numpy())
        roots, first_indices = np.unique(self._roots[id_order], return_index=True)
        linked = np.flatnonzero(self.links)
        min_nodes = id_order[first_indices[np.searchsorted(roots, self._roots[linked])]]
        return {
            "node": self._nodes.take(linked),
            "links": self.links[linked],
            "reaches": self._nodes.take(min_nodes),
        }


def summarize_links(items: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the minimum reachable id) to items with an ``id`` and a ``digest``.

    Items with a null digest have no links.
    """
    links = materialize(links)
    roots = connected_components(links.select("node", "reaches"))
    partial_stats = [
        items.where("digest IS NOT NULL").select(
            "digest", F.lit(1).alias("links"), F.col("id").alias("reached")
        ),
        links.select("node.digest", "links", F.col("reaches.id").alias("reached")),
        roots.select(
            "node.digest", F.lit(0).alias("links"), F.col("root.id").alias("reached")
        ),
    ]
    nodes = (
        partial_stats[0]
        .union(partial_stats[1])
        .union(partial_stats[2])
        .groupBy("digest")
    )
    nodes = materialize(
        nodes.agg(
            (F.sum("links") - 1).alias("n_links"),
            F.min("reached").alias("component_id"),
        )
    )
    singletons = items.where("digest IS NULL").withColumns(
        {"n_links": F.lit(0), "component_id": F.col("id")}
    )
    return items.join(nodes, "digest").unionByName(singletons).drop("digest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in an edge list to its ``root``, the minimum node in its connected component.

    Alternates large-star and small-star steps until only stars remain, which takes a logarithmic number of rounds in
    practice (Kiveris et al., 2014). Both steps use aggregations and joins, so no task holds all neighbours of a node.
    """
    edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    edges = edges.where("node != root")
    while True:
        edges = materialize(edges.distinct())
        # Materialize first: Spark can only split a large star's skewed join partition if both sides are reshuffled.
        inner_nodes = materialize(_find_inner_nodes(edges))
        if inner_nodes.count() == 0:
            return edges
        large_star = edges.join(inner_nodes.toDF("root", "least"), "root", "left")
        large_star = large_star.select(
            "node", F.coalesce("least", "root").alias("root")
        )
        small_star = large_star.join(
            large_star.groupBy("node").agg(F.min("root").alias("least")), "node"
        )
        edges = small_star.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star, each with its minimum neighbour."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, smaller)")
    nodes = endpoints.groupBy("node").agg(
        F.min("smaller").alias("least"), F.count("*").alias("neighbours")
    )
    return nodes.where("least IS NOT NULL AND neighbours > 1").drop("neighbours")
