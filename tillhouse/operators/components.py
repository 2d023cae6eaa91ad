"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of iterations is logarithmic in a component's diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_group_summary
from tillhouse.runtime.scratch import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two columns, the endpoints of an undirected edge. Duplicates and self-loops are ignored.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    current_edges = materialize(
        non_loop_edges.select(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        ).distinct()
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = materialize(_small_star(_large_star(current_edges)))
        release_materialized(previous_edges)
    return current_edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return join_group_summary(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_group_summary(edges, _lowest_neighbours(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
