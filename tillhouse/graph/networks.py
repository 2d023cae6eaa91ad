"""Wallet networks: the connected components of the undirected transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_group_summary
from tillhouse.runtime.scratch import materialize


def wallet_networks(edges: DataFrame) -> DataFrame:
    """Return each wallet with its component's id (the lowest wallet id), wallet count and transfer count."""
    endpoints = F.greatest("sender", "receiver").alias("node"), F.least(
        "sender", "receiver"
    ).alias("lower")
    undirected_edges = materialize(edges.groupBy(*endpoints).count())
    components = connected_components(undirected_edges.drop("count"))

    # Count each transfer at the endpoint with the higher wallet id, which is never a component root.
    transfer_counts = undirected_edges.groupBy("node").agg(
        F.sum("count").alias("transfers")
    )
    networks = (
        components.join(transfer_counts, "node", "left")
        .groupBy(F.col("root").alias("network_id"))
        .agg((F.count("*") + 1).alias("wallets"), F.sum("transfers").alias("transfers"))
    )
    members = join_group_summary(
        components.toDF("wallet_id", "network_id"), networks, ["network_id"]
    )
    return members.unionByName(networks.withColumn("wallet_id", F.col("network_id")))
