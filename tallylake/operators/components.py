"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and the edge count never increases.
Adjacency lists are never collected: each node's minimum neighbour is aggregated and attached with a salted join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallylake.operators.joins import salted_lookup_join
from tallylake.scratch import Materialiser, materialise


def connected_components(
    edge_list: DataFrame, materialiser: Materialiser = materialise
) -> DataFrame:
    """Return (node, component) for a two-column edge list, identifying each component by its minimum node.

    The result omits each component's minimum node, and nodes whose only edge is a self-loop.
    ``materialiser`` writes the edges of each iteration.
    """
    edges = materialiser(_orient_edges(edge_list))
    while True:
        nodes = _summarise_neighbours(
            edges.selectExpr(
                "stack(2, node, neighbour, neighbour, node) as (node, neighbour)"
            )
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        if nodes.where("least < node and count > 1").isEmpty():
            return edges.withColumnRenamed("neighbour", "component")
        edges = materialiser(_small_star(_large_star(edges, nodes)))


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``neighbour``, dropping duplicates and self-loops."""
    edges = edge_list.toDF("a", "b").where("a != b")
    return edges.selectExpr(
        "greatest(a, b) as node", "least(a, b) as neighbour"
    ).distinct()


def _summarise_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("neighbour").alias("least"), count("*").alias("count")
    )


def _with_min_neighbour(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return salted_lookup_join(
        edges, nodes, "node", "inner", salt="neighbour", counts=nodes
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("neighbour as node", "node as neighbour")
    return _orient_edges(
        _with_min_neighbour(reversed_edges, nodes).selectExpr(
            "neighbour", "least(least, node)"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = _with_min_neighbour(edges, _summarise_neighbours(edges))
    return _orient_edges(
        edges_with_min.selectExpr("if(neighbour = least, node, neighbour)", "least")
    )
