"""Connected components: a distributed algorithm for edge tables and an in-memory union-find for a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.operators.groups import skew_safe_join
from newsrisk.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, neighbour)`` edges, map each non-root ``node`` to ``root``, the smallest node in its component.

    Edges are directed from the larger node to the smaller, and a node's parent is its smallest out-neighbour. Each
    iteration moves edges to their endpoints' parents and points nodes at their grandparents, until all point at their
    root. Path lengths roughly halve per iteration, the edge count never grows, and every iteration is materialized.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    parent = F.col("parent")
    directed = edges.select(
        F.greatest(node, neighbour).alias("node"),
        F.least(node, neighbour).alias("neighbour"),
    )
    edges = materialize(directed.filter(node != neighbour).distinct(), "links")
    while not _has_converged(edges):
        parents = edges.groupBy("node").agg(F.min(neighbour).alias("parent"))
        joined = skew_safe_join(
            edges.join(parents, "node"),
            parents.toDF("neighbour", "next_parent"),
            ["neighbour"],
            ["node"],
        )
        src = F.when(neighbour == parent, node).otherwise(parent)
        dst = F.coalesce("next_parent", neighbour)
        next_edges = (
            joined.filter(src != dst)
            .select(F.greatest(src, dst), F.least(src, dst))
            .toDF("node", "neighbour")
        )
        edges = materialize(next_edges.distinct(), "links")
    return edges.select("node", neighbour.alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).count() == 0


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given index pairs in place in ``labels``, a union-find forest whose parents have smaller indices.

    Paths are compressed, so the indices in ``left`` and ``right`` point directly at their roots afterwards.
    """
    while True:
        left_roots = _find_roots(labels, left)
        right_roots = _find_roots(labels, right)
        needs_merge = left_roots != right_roots
        if not needs_merge.any():
            return labels
        roots = np.stack([left_roots[needs_merge], right_roots[needs_merge]])
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))


def _find_roots(labels: np.ndarray, indices: np.ndarray) -> np.ndarray:
    roots = labels[indices]
    while ((parents := labels[roots]) != roots).any():
        labels[indices] = roots = parents
    return roots
