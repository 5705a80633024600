"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter, and the
edge count never increases. Edges are always directed from the larger node to the smaller one.
"""

from pyspark.sql import DataFrame

from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest neighbour, if it is smaller."""
    min_neighbours = aggregate_by(edges, ["node AS parent"], least="min(parent)")
    return join_groups(edges, min_neighbours, ["parent"]).selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_by(edges, ["node"], least="min(parent)")
    return (
        join_groups(edges, min_neighbours, ["node"])
        .selectExpr("IF(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (vertex, is_child)"
    )
    node_status = aggregate_by(
        endpoints, ["vertex"], unsettled="bool_or(is_child) AND count(*) > 1"
    )
    return node_status.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    Nodes may be of any orderable type. The smallest node of each component gets no row.
    """
    directed_edges = edges.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    current_edges = materialize(directed_edges.distinct(), "edges")
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "edges")
    return current_edges.withColumnRenamed("parent", "component")
