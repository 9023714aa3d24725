"""Connected components of a graph of any size."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from riskloom.llm.tables import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the lowest id in its component.

    Roots have no row of their own. Each iteration sets every node's parent to its lowest neighbour,
    applies pointer jumping, and reconnects its other edges to the parents of their endpoints. Path
    lengths halve on each iteration, and no step collects a node's adjacency list.
    """
    edges = stored(_canonicalise_edges(input_edges), "links")
    while True:
        parents = stored(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        root_parents = parents.select(
            col("node").alias("root"), col("parent").alias("above")
        )
        is_parent = col("root") == col("parent")
        observation = Observation()
        updated_edges = (
            edges.join(parents, "node")
            .join(root_parents, "root", "left")
            .select(
                when(is_parent, col("node")).otherwise(col("parent")).alias("a"),
                coalesce("above", "root").alias("b"),
                (~is_parent | col("above").isNotNull()).alias("moved"),
            )
        )
        edges = _canonicalise_edges(updated_edges, F.max("moved").alias("moved"))
        edges = stored(
            edges.observe(observation, count_if("moved").alias("moves")), "links"
        )
        if not observation.get["moves"]:
            return edges.select("node", "root")


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges ``(a, b)`` within one task and label each node with its component's lowest id."""
    while (labels_differ := labels[a] != labels[b]).any():
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _canonicalise_edges(edges: DataFrame, *aggregates) -> DataFrame:
    """Drop self-loops, orient each edge from higher to lower id, and deduplicate."""
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    non_loop_edges = edges.filter(col("a") != col("b"))
    return (
        non_loop_edges.groupBy(*endpoints).agg(*aggregates)
        if aggregates
        else non_loop_edges.select(*endpoints).distinct()
    )
