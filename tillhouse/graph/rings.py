"""Detection of three-wallet cycles that return funds to the original sender."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, explode_structs, record
from tillhouse.functions.dates import from_day_number
from tillhouse.operators.joins import join_group_summary
from tillhouse.runtime.scratch import materialize


def round_trips(edges: DataFrame, within_days: int = 7) -> DataFrame:
    """Return each directed 3-cycle, lowest wallet id first, with its round-trip count and earliest start date.

    A round trip is one transfer per edge, in date order from any wallet, spanning at most `within_days`.

    Each cycle is enumerated only from its lowest-degree wallet, the pivot. This avoids joining a
    hub's senders with its receivers: with m edges, a wallet has at most sqrt(2m) higher-degree
    neighbours (Suri and Vassilvitskii, WWW 2011). Time buckets limit the joins to edges close in time.
    """
    oriented_edges = _orient_edges_by_degree(edges)
    incoming_edges = (
        oriented_edges.filter("not uphill")
        .drop("uphill")
        .toDF("payer", "pivot", "day_in", "count_in")
    )
    outgoing_edges = (
        oriented_edges.filter("uphill")
        .drop("uphill")
        .toDF("pivot", "payee", "day_out", "count_out")
    )
    closing_edges = oriented_edges.drop("uphill").toDF(
        "payee", "payer", "day_back", "count_back"
    )

    def to_time_bucket(day: Column) -> Column:
        return F.floor(day / (2 * within_days + 1))

    day_in, day_out, day_back = days = [
        F.col("day_in"),
        F.col("day_out"),
        F.col("day_back"),
    ]
    candidate_buckets = F.explode(
        F.sequence(
            to_time_bucket(day_in - within_days), to_time_bucket(day_in + within_days)
        )
    )
    is_chronological = any_of(
        (first <= second) & (second <= third)
        for first, second, third in _rotations(days)
    )
    canonical_cycle = F.least(
        *(
            record(wallet_a=a, wallet_b=b, wallet_c=c)
            for a, b, c in _rotations(["payer", "pivot", "payee"])
        )
    )
    return (
        incoming_edges.withColumn("period", candidate_buckets)
        .join(
            outgoing_edges.withColumn("period", to_time_bucket(day_out)),
            ["pivot", "period"],
        )
        .filter(
            (F.col("payer") != F.col("payee"))
            & (F.abs(day_out - day_in) <= within_days)
        )
        .withColumn("period", candidate_buckets)
        .join(
            closing_edges.withColumn("period", to_time_bucket(day_back)),
            ["payee", "payer", "period"],
        )
        .filter(is_chronological & (F.greatest(*days) - F.least(*days) <= within_days))
        .groupBy(canonical_cycle.alias("ring"))
        .agg(
            F.sum(F.col("count_in") * F.col("count_out") * F.col("count_back")).alias(
                "round_trips"
            ),
            from_day_number(F.min(F.least(*days))).alias("first_date_id"),
        )
        .select("ring.*", "round_trips", "first_date_id")
    )


def _rotations(items: list) -> list[list]:
    return [items[start:] + items[:start] for start in range(len(items))]


def _orient_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Count daily transfers per pair of wallets that both send and receive; `uphill` marks a higher-degree receiver."""
    daily_edges = edges.groupBy("sender", "receiver", "day").count()
    endpoints = explode_structs(
        record(wallet="sender", sends=F.lit(True)),
        record(wallet="receiver", sends=F.lit(False)),
    )
    degrees = (
        daily_edges.select(endpoints)
        .groupBy("wallet")
        .agg(
            F.count("*").alias("degree"),
            (F.min("sends") != F.max("sends")).alias("both_ways"),
        )
        .filter("both_ways")
        .drop("both_ways")
    )
    for endpoint in ("sender", "receiver"):
        daily_edges = join_group_summary(
            daily_edges,
            degrees.toDF(endpoint, f"{endpoint}_degree"),
            [endpoint],
            "inner",
        )
    receiver_ranks_higher = record(degree="sender_degree", wallet="sender") < record(
        degree="receiver_degree", wallet="receiver"
    )
    return materialize(
        daily_edges.select(
            "sender", "receiver", "day", "count", receiver_ranks_higher.alias("uphill")
        )
    )
