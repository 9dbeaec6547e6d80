"""Connected components of a graph of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from tallyhouse.sources.scratch import materialize, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`'s smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a star
    forest, in practice about log n times for a component of n nodes. Each step computes a minimum
    per node and joins it back, which avoids collecting a high-degree node's adjacency list.
    """
    endpoints = [greatest("a", "b").alias("high"), least("a", "b").alias("low")]
    edges = materialize(
        input_edges.filter(col("a") != col("b")).select(endpoints).distinct()
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            min_neighbours = materialize(
                edges.groupBy("high").agg(F.min("low").alias("smallest"))
            )
            prev_edges = edges
            edges = materialize(step(edges, min_neighbours))
            release(prev_edges, min_neighbours)
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.union(roots).toDF("node", "component")


def local_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce one task's (n, 2) edge array to stars rooted at each component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.column_stack([nodes, nodes[root]])[nodes != nodes[root]]


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    edges_with_min = edges.join(smallest.toDF("low", "smallest"), "low", "left")
    return edges_with_min.select(
        "high", coalesce("smallest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = edges.join(smallest, "high").filter(col("low") != col("smallest"))
    return (
        smallest.union(neighbours.select("low", "smallest"))
        .distinct()
        .toDF("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_inner = (count_if(col("end") == "high") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
