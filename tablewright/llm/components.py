"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablewright.operators.joins import with_group_aggregates
from tablewright.runtime import materialize_table


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum id in its neighborhood, including itself."""
    neighbors = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], lowest=F.min("root")
    )
    return neighbors.filter("root > node").selectExpr(
        "root AS node", "least(node, lowest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum id among them."""
    neighbors = with_group_aggregates(edges, ["node"], lowest=F.min("root"))
    return neighbors.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("root").alias("lowest"))
    )
    return degrees.filter("lowest < node AND degree > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each non-root `node` with the minimum id in its component as `root`.

    The number of iterations is logarithmic in the longest path length. No iteration collects a node's neighbors in a
    single task, and each result is materialized to shared storage.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    edges = materialize_table(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_table(_small_star(_large_star(edges)))
    return edges
