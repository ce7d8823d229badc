"""Distributed and in-memory algorithms for the connected components of a graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.workspace import discard, stage


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list. The root is the component's smallest node.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al. 2014), which takes few
    iterations even for long chains. Minima are aggregated map-side, so no task collects all neighbours of a hub node.
    """
    left, right = pairs_df.columns
    directed_df = pairs_df.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    edges_df = stage(directed_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        for step in (_large_star, _small_star):
            previous_df, edges_df = edges_df, step(edges_df)
            discard(previous_df)
    return edges_df


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each (left, right) pair, labelling every index with the smallest in its component."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("root", "node"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("root").alias("smallest"), F.count("*").alias("degree"))
    )
    return node_stats_df.filter("smallest < node AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour_df = stage(
        edges_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("smallest")
        )
    )
    new_edges_df = stage(
        edges_df.join(min_neighbour_df, "root", "left").select(
            "node", F.coalesce("smallest", "root").alias("root")
        )
    )
    discard(min_neighbour_df)
    return new_edges_df


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = stage(
        edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    neighbours_df = (
        edges_df.join(min_neighbour_df, "node")
        .filter("root != smallest")
        .select("root", "smallest")
    )
    new_edges_df = stage(
        min_neighbour_df.union(neighbours_df).toDF("node", "root").distinct()
    )
    discard(min_neighbour_df)
    return new_edges_df
