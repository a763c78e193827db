"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration roughly halves every path length and never increases the edge count. Neighbourhoods are
aggregated with `min` and joined back, so a high-degree node's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from dishledger.files import materialize
from dishledger.operators.lookups import prepare_for_skew_join


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, the smallest node in each node's connected component, and `component_size`.

    `nodes` must have a unique `node` column. `edges` holds undirected edges in columns `a` and `b`.
    """
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(expr("count(*) + 1 AS component_size"))
    labelled = nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    return labelled.join(prepare_for_skew_join(sizes), "component", "left").fillna(
        {"component_size": 1}
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. The smallest nodes themselves are omitted."""
    oriented_edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = edges.join(_get_min_neighbours(edges), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(has_lower) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
