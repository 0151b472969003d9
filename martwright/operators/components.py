"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Long paths shrink geometrically, the edge count never grows, and no step collects a node's
adjacency list: each is a min aggregation per node followed by a lookup join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from martwright.operators.joins import lookup
from martwright.sources.scratch import ScratchDirectory


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its connected component.

    ``edges`` holds undirected edges in columns ``a`` and ``b``. Roots and isolated nodes get no
    row in the result.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    scratch = ScratchDirectory(edges.sparkSession)
    graph = scratch.keep(directed_edges.distinct())
    while not _is_star_forest(graph):
        previous_scratch = scratch
        scratch = ScratchDirectory(edges.sparkSession)
        graph = scratch.keep(_small_star(_large_star(graph)))
        previous_scratch.release()
    return graph.selectExpr("high AS node", "low AS root")


def _min_lower_neighbour(graph: DataFrame, node_alias: str) -> DataFrame:
    return graph.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(graph, _min_lower_neighbour(graph, "low"), ["low"])
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum lower neighbour."""
    joined_df = lookup(graph, _min_lower_neighbour(graph, "high"), ["high"])
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints_df = graph.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
    violates_star = expr("count(*) > 1 AND max(points_down) = 1 AS tangled")
    return endpoints_df.groupBy("node").agg(violates_star).filter("tangled").isEmpty()
