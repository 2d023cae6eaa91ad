"""PageRank over the transfer graph, to find the wallets where funds accumulate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import explode_structs, coalesce_zero, record
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.unions import union_all
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

SALTED_KEY = ["wallet_id", "piece"]


def compute_flow_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    piece_size: int = 50_000,
) -> DataFrame:
    """Compute each wallet's PageRank. A sender's score is split evenly across its transfers, and scores sum to 1.

    Edges are partitioned and cached once, so each iteration shuffles only scores. The edges of a
    sender with more than `piece_size` receivers are salted, and its score is replicated per salt.
    """
    weighted_edges = materialize(
        edges.groupBy(F.col("sender").alias("wallet_id"), "receiver").count()
    )
    endpoints = explode_structs(
        record(wallet_id="wallet_id", sent="count"),
        record(wallet_id="receiver", sent=F.lit(None)),
    )
    wallets, metrics = materialize_with_metrics(
        weighted_edges.select(endpoints)
        .groupBy("wallet_id")
        .agg(
            F.sum("sent").alias("sent"),
            F.ceil(F.count("sent") / piece_size).alias("pieces"),
        ),
        wallets=F.count("*"),
    )
    wallet_count = max(metrics["wallets"], 1)
    transitions = (
        join_group_summary(weighted_edges, wallets, ["wallet_id"])
        .withColumn("piece", F.pmod(F.xxhash64("receiver"), "pieces"))
        .select(
            *SALTED_KEY,
            "receiver",
            (damping * F.col("count") / F.col("sent")).alias("share"),
        )
        .repartition(*SALTED_KEY)
        .sortWithinPartitions(*SALTED_KEY)
        .persist()
    )
    propagated = None
    scores = wallets.select(
        "wallet_id", "pieces", F.lit(1 / wallet_count).alias("score")
    )
    try:
        for _ in range(iterations):
            previous, (propagated, residual_mass) = propagated, _propagate_scores(
                scores, transitions, damping
            )
            scores = propagated.withColumn(
                "score", F.col("score") + residual_mass / wallet_count
            )
            release_materialized(previous)
    finally:
        transitions.unpersist()
    if iterations:
        release_materialized(weighted_edges, wallets)
    return scores.select("wallet_id", "score")


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> tuple[DataFrame, float]:
    """Return each wallet's score from incoming edges, and the residual mass to distribute uniformly.

    The residual covers teleportation and the scores of dangling nodes (wallets with no outgoing edges).
    """
    senders = scores.filter(F.col("pieces") > 0)
    salted_scores = senders.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    contributions = transitions.join(salted_scores, SALTED_KEY).select(
        F.col("receiver").alias("wallet_id"),
        (F.col("score") * F.col("share")).alias("received"),
    )
    totals = (
        union_all([contributions, scores])
        .groupBy("wallet_id")
        .agg(
            F.max("pieces").alias("pieces"),
            coalesce_zero(F.sum("received")).alias("score"),
        )
    )
    propagated, total_sender_score = run_concurrently(
        scores.sparkSession,
        lambda: materialize(totals),
        lambda: senders.agg(coalesce_zero(F.sum("score"))).first()[0],
    )
    return propagated, 1 - damping * total_sender_score
