"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.runtime import materialize


def connected_components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest id in its connected component.

    `edges` has two id columns. To update an earlier result incrementally, pass it as `known` with edges between its
    roots. Each iteration attaches every node to its smallest neighbour and contracts the resulting trees, converging
    in a logarithmic number of iterations. Only aggregations and joins that Spark can split are used, so no component
    has to fit in a single task.
    """
    while True:
        edges, metrics = materialize(_orient_edges(edges))
        if not metrics["rows"]:
            return edges if known is None else known
        roots = tree_roots(edges.groupBy("node").agg(F.min("root").alias("root")))
        known = (
            roots
            if known is None
            else materialize(
                with_root(known, "root", roots, "root").unionByName(roots)
            )[0]
        )
        edges = with_root(
            with_root(edges, "node", roots, "node"), "root", roots, "root"
        )


def tree_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node's root by pointer jumping. `parents` is a forest with each `node`'s parent in `root`."""
    parents, _ = materialize(parents)
    while True:
        grandparents = with_root(parents, "root", parents, "further")
        updated = grandparents.select(
            "node", F.col("further").alias("root"), F.expr("further < root AS moved")
        )
        parents, metrics = materialize(updated, moved=F.count_if("moved"))
        parents = parents.drop("moved")
        if not metrics["moved"]:
            return parents


def with_root(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to the root of `node_col`, defaulting to the node itself."""
    roots = components.select(
        F.col("node").alias("child"), F.col("root").alias("its_root")
    )
    joined = df.join(roots, F.col(node_col) == F.col("child"), "left")
    return joined.withColumn(output_col, F.coalesce("its_root", node_col)).drop(
        "child", "its_root"
    )


def local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to `num_nodes - 1`, treating edges as undirected."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return oriented.filter("node > root")
