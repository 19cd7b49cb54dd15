"""Local and distributed connected components algorithms."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, least, when

from orderfeed.operators.skew import join_per_key
from orderfeed.scratch import materialize


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``num_nodes`` - 1 to the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, the smallest node connected to it.

    ``edges`` has two columns. In each iteration, every node picks its smallest neighbour as parent.
    The parent edge is redirected to the grandparent, and every other edge to the parents of its
    endpoints, until only stars remain. This never adds an edge and takes O(log^2 n) iterations in
    the worst case (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019).
    """
    edges = _canonicalize_edges(edges, *edges.columns)
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        updated_edges = join_per_key(edges, parents, ["high"], "inner")
        updated_edges = join_per_key(
            updated_edges, parents.toDF("low", "above"), ["low"], "left"
        )
        is_parent_edge = col("low") == col("parent")
        updated_edges = updated_edges.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("node"),
            coalesce("above", "low").alias("component"),
            (is_parent_edge & isnull("above")).alias("settled"),
        )
        updated_edges = materialize(updated_edges, "components")
        if updated_edges.filter(~col("settled")).isEmpty():
            return updated_edges.drop("settled")
        edges = _canonicalize_edges(updated_edges, "node", "component")


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.select(*endpoints).filter("high != low").distinct()
