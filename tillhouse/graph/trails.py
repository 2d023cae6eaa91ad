"""Fund tracing along time-ordered transfer paths from a set of source wallets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import explode_day_range, from_day_number
from tillhouse.operators.unions import union_all
from tillhouse.runtime.scratch import materialize, release_materialized


def trace_funds(
    edges: DataFrame, source_wallets: DataFrame, max_wait_days: int = 7
) -> DataFrame:
    """Return the other wallets reachable from `source_wallets`, with earliest arrival date and minimum hop count.

    Each transfer in a path must leave the previous receiver at most `max_wait_days` after the previous
    transfer. The next hop depends only on the wallet and arrival day, so this is a breadth-first
    search over (wallet, day) states, whose number is bounded by the number of transfers.
    """
    distinct_edges = materialize(edges.distinct())
    source_ids = source_wallets.select(F.col("wallet_id").alias("sender"))
    frontiers = [
        materialize(
            _get_arrivals(distinct_edges.join(source_ids, "sender", "left_semi"), 1)
        )
    ]
    while not frontiers[-1].isEmpty():
        eligible_sender_days = frontiers[-1].select(
            F.col("wallet_id").alias("sender"),
            explode_day_range("day", F.col("day") + max_wait_days).alias("day"),
        )
        next_arrivals = _get_arrivals(
            distinct_edges.join(eligible_sender_days, ["sender", "day"], "left_semi"),
            len(frontiers) + 1,
        )
        frontiers.append(
            materialize(
                next_arrivals.join(
                    union_all(frontiers), ["wallet_id", "day"], "left_anti"
                )
            )
        )
    reachable_wallets = materialize(
        union_all(frontiers)
        .groupBy("wallet_id")
        .agg(
            from_day_number(F.min("day")).alias("first_date_id"),
            F.min("hops").alias("min_hops"),
        )
        .join(source_wallets, "wallet_id", "left_anti")
    )
    release_materialized(distinct_edges, *frontiers)
    return reachable_wallets


def _get_arrivals(edges: DataFrame, hops: int) -> DataFrame:
    return edges.select(
        F.col("receiver").alias("wallet_id"), "day", F.lit(hops).alias("hops")
    ).distinct()
