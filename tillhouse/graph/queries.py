"""Entry points for the graph analyses. `folder` is an export or warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.graph import communities, flow_rank, networks, rings, trails
from tillhouse.graph.edges import build_transfer_edges
from tillhouse.model import TRANSFERS, WALLETS
from tillhouse.sources.tables import read_table, read_tables


def _read_edges(spark: SparkSession, folder: str) -> DataFrame:
    return build_transfer_edges(read_table(spark, folder, TRANSFERS))


def wallet_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the person-to-person transfer graph."""
    return networks.wallet_networks(_read_edges(spark, folder))


def wallet_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score wallets by PageRank over person-to-person transfers."""
    return flow_rank.compute_flow_rank(_read_edges(spark, folder))


def trace_frozen_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the wallets that funds from frozen wallets could have reached, with the earliest arrival date."""
    transfers, wallets = read_tables(spark, folder, TRANSFERS, WALLETS)
    return trails.trace_funds(
        build_transfer_edges(transfers),
        wallets.filter(F.col("wallet_status") == "frozen"),
    )


def transfer_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find three-wallet cycles that return funds to the sender within a week."""
    return rings.round_trips(_read_edges(spark, folder))


def transfer_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the transfer graph into communities of at most 1,000 wallets, to be reviewed together."""
    return communities.detect_communities(_read_edges(spark, folder))
