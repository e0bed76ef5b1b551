"""Connected components, using the alternating algorithm of Kiveris et al. (2014), "Connected
Components in MapReduce and Beyond".

The large-star and small-star steps rewire edges while preserving connectivity, until each component
is a star rooted at its minimum node. A path of n nodes takes about log n iterations, and no step
collects a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.groups import hash_salt, with_group_aggregates
from viewledger.runtime import stage_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no row of their own.
    """
    edges = stage_as_parquet(
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    )
    while not _is_star_forest(edges):
        edges = stage_as_parquet(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_node = F.expr("least(node, min(neighbour)) AS least_nearby")
    return with_group_aggregates(edges, ["node"], hash_salt("neighbour"), min_node)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("neighbour > node")
        .selectExpr("neighbour AS node", "least_nearby AS neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node_sql = "IF(neighbour = least_nearby, node, neighbour) AS node"
    return (
        _with_min_neighbour(edges)
        .selectExpr(node_sql, "least_nearby AS neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND bool_or(neighbour < node) AS is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
