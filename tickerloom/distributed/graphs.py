"""Maximum spanning forests using Boruvka's algorithm.

Each iteration merges every component along its best edge, at least halving the component count. Iterations run as
Spark joins until no edges remain. Edges are rows of `ticker_a`, `ticker_b` and `correlation`, ranked by correlation
and then by ticker. `local_spanning_forest` runs the same algorithm within a task to prune one tile's edges beforehand.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by, struct

from tickerloom.distributed.components import connected_components
from tickerloom.distributed.joins import lookup_join
from tickerloom.workspace import materialize

EDGE_COLUMNS = ("ticker_a", "ticker_b", "correlation")
EDGE_SCHEMA = "ticker_a string, ticker_b string, correlation double"


def local_spanning_forest(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forest's edge indices and each node's component. Edges are node ID pairs, sorted best first."""
    component = np.arange(num_nodes)
    in_forest = np.zeros(len(left), dtype=bool)
    active_edges = np.flatnonzero(left != right)
    while len(active_edges):
        best_edges = np.full(num_nodes, len(left))
        np.minimum.at(best_edges, component[left[active_edges]], active_edges)
        np.minimum.at(best_edges, component[right[active_edges]], active_edges)
        active_components = np.flatnonzero(best_edges < len(left))
        edges = best_edges[active_components]
        in_forest[edges] = True
        node_ids = np.arange(num_nodes)
        parent = node_ids.copy()
        parent[active_components] = (
            component[left[edges]] + component[right[edges]] - active_components
        )
        parent = np.where(
            parent[parent] == node_ids, np.minimum(node_ids, parent), parent
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        component = parent[component]
        active_edges = active_edges[
            component[left[active_edges]] != component[right[active_edges]]
        ]
    return np.flatnonzero(in_forest), component


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of the maximum spanning forest."""
    sort_key = struct(-col("correlation"), "ticker_a", "ticker_b")
    # `left` and `right` hold the component IDs of an edge's endpoints.
    edges = materialize(
        edges.select(
            col("ticker_a").alias("left"), col("ticker_b").alias("right"), *EDGE_COLUMNS
        )
    )
    forest_parts = [edges.select(*EDGE_COLUMNS).limit(0)]
    while num_edges := edges.count():
        directed_edges = edges.selectExpr(
            "stack(2, left, right, right, left) AS (node, neighbour)", *EDGE_COLUMNS
        )
        best_edges = directed_edges.groupBy("node").agg(
            min_by(struct("neighbour", *EDGE_COLUMNS), sort_key).alias("best")
        )
        best_edges = materialize(best_edges.select("node", "best.*"))
        forest_parts.append(best_edges.select(*EDGE_COLUMNS))
        roots = connected_components(best_edges.select("node", "neighbour"))
        for endpoint, salt_column in (("left", "ticker_b"), ("right", "ticker_a")):
            edges = lookup_join(
                edges,
                roots.toDF(endpoint, "root"),
                endpoint,
                salt_column,
                "left",
                at_most=num_edges,
            )
            edges = edges.withColumn(endpoint, coalesce("root", endpoint)).drop("root")
        edges = materialize(
            edges.filter("left != right")
            .groupBy(
                least("left", "right").alias("left"),
                greatest("left", "right").alias("right"),
            )
            .agg(min_by(struct(*EDGE_COLUMNS), sort_key).alias("best"))
            .select("left", "right", "best.*")
        )
    return reduce(DataFrame.union, forest_parts).distinct()
