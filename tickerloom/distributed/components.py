"""Join-based connected components for graphs of any size.

Implements the connect, shortcut and alter algorithm of Liu and Tarjan (2019). Each iteration makes every node's
smallest neighbour its parent, halves the parent chains, and redirects the remaining edges to the parents. The
edge count never grows, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least, lit

from tickerloom.distributed.joins import lookup_join
from tickerloom.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two columns of the same orderable type. Self-loops, duplicates and edges with a null endpoint are ignored.
    """
    edges = materialize(
        _canonicalize_edges(edges.toDF("one", "other").withColumn("moved", lit(True)))
    )
    num_edges = edges.count()
    while edges.filter("moved").count():
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parents = lookup_join(edges, parents, "node", "root", at_most=num_edges)
        with_parents = lookup_join(
            with_parents,
            parents.toDF("root", "above"),
            "root",
            "node",
            "left",
            at_most=num_edges,
        )
        updated_edges = with_parents.selectExpr(
            "if(parent = root, node, parent) AS one",
            "coalesce(above, root) AS other",
            "parent != root OR above IS NOT NULL AS moved",
        )
        edges = materialize(_canonicalize_edges(updated_edges))
    return edges.drop("moved")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger endpoint, drop self-loops and deduplicate. `moved` is set if any duplicate has it."""
    endpoints = greatest("one", "other").alias("node"), least("one", "other").alias(
        "root"
    )
    return (
        edges.filter("one != other")
        .groupBy(*endpoints)
        .agg(bool_or("moved").alias("moved"))
    )
