"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and even long chains converge in few iterations.
"""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from uptake.llm.joins import compute_salt, sort_merge_join
from uptake.sources.storage import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Reduce ``(node, other)`` edges to ``(node, root)``; root is the component's minimum node.

    Roots and isolated nodes are omitted. Each iteration is written to the checkpoint directory.
    """
    edges = materialize(
        input_edges.filter(col("node") != col("other"))
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct(),
        "links",
    )
    while not edges.isEmpty():
        metrics = Observation()
        new_edges = _small_star(_large_star(edges)).observe(
            metrics, count_if("moved").alias("n")
        )
        edges = materialize(new_edges.drop("moved"), "links")
        if not metrics.get["n"]:
            break
    return edges.withColumnRenamed("other", "root")


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one edge from each non-root node to its component's minimum."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour, salting the join to avoid skew on high-degree nodes."""
    salted_edges = edges.withColumn("lane", compute_salt(edges, "other"))
    min_neighbours = salted_edges.groupBy("node").agg(
        F.min("other").alias("least"), collect_set("lane").alias("lanes")
    )
    salted_min_neighbours = min_neighbours.select(
        "node", "least", explode("lanes").alias("lane")
    )
    return sort_merge_join(salted_edges, salted_min_neighbours, ["node", "lane"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter(col("other") > col("node"))
        .select(
            col("other").alias("node"),
            least("node", "least").alias("other"),
            (col("least") < col("node")).alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    is_min_neighbour = col("other") == col("least")
    return (
        _with_min_neighbour(edges)
        .select(
            when(is_min_neighbour, col("node")).otherwise(col("other")).alias("node"),
            col("least").alias("other"),
            (col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy("node", "other")
        .agg(bool_or("moved").alias("moved"))
    )
