"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.operators.grouping import with_group_measures
from fleetsignals.operators.measures import min_measure
from fleetsignals.session import register_pickle_by_value
from fleetsignals.sources.workspace import materialize


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add each row's component id: the smallest node reachable from ``node_col`` via ``edges``, including itself.

    ``edges`` must have two non-null columns of the node type. The algorithm alternates large-star and small-star
    steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until every component is a star. This
    takes a roughly logarithmic number of iterations regardless of graph diameter. Both steps are salted, so the
    neighbours of a high-degree node are spread across tasks.
    """
    register_pickle_by_value()
    oriented_edges = _orient_edges(edges)
    while True:
        # Sort so that the batches, and therefore the stars, are deterministic across task retries.
        stars = oriented_edges.sortWithinPartitions("child", "parent").mapInPandas(
            _collapse_batches, oriented_edges.schema
        )
        oriented_edges = materialize(stars.distinct())
        if _is_star_forest(oriented_edges):
            break
        oriented_edges = _small_star(materialize(_large_star(oriented_edges)))
    components = oriented_edges.toDF(node_col, output_col)
    return df.join(components, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run in-memory union-find on node pairs. ``roots`` and the result map each node to its tree's smallest node."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from ``child`` to a smaller ``parent``, dropping self-loops and duplicates."""
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("child"),
        F.least(*endpoint_cols).alias("parent"),
    )
    return oriented_edges.where(F.col("child") != F.col("parent")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to the minimum of that node and its parents."""
    neighbours = edges.union(edges.select("parent", "child")).toDF("node", "neighbour")
    with_min = with_group_measures(
        neighbours,
        "node",
        {"least": min_measure(F.least("node", "neighbour"))},
        "neighbour",
    )
    return _orient_edges(
        with_min.where(F.col("neighbour") > F.col("node")).select("neighbour", "least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min = with_group_measures(
        edges, "child", {"least": min_measure(F.col("parent"))}, "parent"
    )
    return _orient_edges(
        with_min.select(F.explode(F.array("child", "parent")).alias("node"), "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("links") > 1)).isEmpty()


def _collapse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Collapse the components within each Arrow batch into stars to reduce the number of iterations."""
    for batch in batches:
        nodes, endpoints = np.unique(batch.to_numpy(), return_inverse=True)
        children, parents = endpoints.reshape(-1, 2).T
        roots = merge_roots(np.arange(len(nodes)), children, parents)
        is_child = roots != np.arange(len(nodes))
        yield pd.DataFrame({"child": nodes[is_child], "parent": nodes[roots[is_child]]})
