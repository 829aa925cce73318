"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps preserve
connectivity and redirect edges to smaller ids, until each component is a star rooted at its minimum
id. Adjacency lists are never collected: each node's minimum neighbour is aggregated and joined back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from shelfcast.operators.joins import lookup
from shelfcast.sources.scratch import MaterialiseFn, materialize


def connected_components(
    edges_df: DataFrame, materialize_fn: MaterialiseFn = materialize
) -> DataFrame:
    """Return each non-root `node` with its `component`, the minimum id reachable from it.

    `edges_df` has two columns, the endpoints of each edge. Edge direction, duplicates, self-loops
    and edges with a null endpoint are ignored. Each iteration is written with `materialize_fn` to
    truncate the lineage.
    """
    endpoint_cols = edges_df.columns
    edges = edges_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = edges.filter("high > low")
    while True:
        edges = materialize_fn(_large_star(_small_star(edges)).distinct(), "edges")
        if _is_star_forest(edges):
            return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1").alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0
