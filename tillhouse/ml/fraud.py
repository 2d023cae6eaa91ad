"""Payment fraud scoring for prioritizing a review queue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import explode_structs, record, array_of_matches
from tillhouse.functions.dates import day_number
from tillhouse.functions.statuses import is_p2p_transfer, is_declined
from tillhouse.ml.classifier import cross_fit
from tillhouse.ml.features import (
    PARTY_FEATURES,
    SIZE_FEATURES,
    log_payment_amount,
    with_party_features,
    with_size_features,
)
from tillhouse.operators.children import with_disputes
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.unions import union_all

BEHAVIOR_FEATURES = ("size_for_wallet", "burst", "quiet_spell", "new_merchant")
NETWORK_FEATURES = ("recent_transfers", "frozen_partner")
FEATURES = (*PARTY_FEATURES, *SIZE_FEATURES, *BEHAVIOR_FEATURES, *NETWORK_FEATURES)

NETWORK_DAYS = 30


def _fraud_signals() -> dict[str, Column]:
    """Return named rule-based flags that guide manual review. Size and count features are log-scaled."""
    return {
        "large_for_wallet": F.exp("size_for_wallet") >= 5,
        "large_for_merchant": F.exp("size_for_merchant") >= 5,
        "many_payments_that_day": F.round(F.exp("burst")) >= 5,
        "after_long_silence": F.round(F.exp("quiet_spell")) >= 90,
        "first_at_merchant": F.col("new_merchant"),
        "dealt_with_frozen_wallet": F.col("frozen_partner"),
        "unverified_customer": F.col("kyc_status") != "approved",
        "high_risk_merchant": F.col("risk_tier") == "high",
        "cross_border": F.col("cross_border"),
    }


def score_payment_fraud(
    payments: DataFrame,
    transfers: DataFrame,
    disputes: DataFrame,
    dimensions: Sequence[DataFrame],
) -> DataFrame:
    """Return each payment with its fraud probability, triggered `signals` and `known_fraud` label.

    Known fraud is a fraud claim or a decline for suspected fraud. Neither is used as a feature, and
    payments are scored out of fold with folds grouped by wallet, so known cases can be used to
    evaluate the score.
    """
    _, _, wallets = dimensions
    payments_with_claims = with_disputes(
        payments, disputes.filter(F.col("dispute_type") == "fraud_claim")
    )
    is_fraud_decline = is_declined() & F.col("decline_reason").eqNullSafe(
        "suspected_fraud"
    )
    labelled = payments_with_claims.withColumn(
        "label", (F.col("dispute_count") > 0) | is_fraud_decline
    )
    first_payment_dates = payments.groupBy("wallet_id", "merchant_id").agg(
        F.min("date_id").alias("first_visit")
    )
    enriched = join_group_summary(
        join_group_summary(labelled, first_payment_dates, ["wallet_id", "merchant_id"]),
        build_daily_wallet_features(payments, transfers, wallets),
        ["wallet_id", "date_id"],
    ).withColumns(
        {
            "size_for_wallet": log_payment_amount() - F.col("usual_size"),
            "new_merchant": F.col("date_id") == F.col("first_visit"),
        }
    )
    payment_cols = ["payment_id", "date_id", "wallet_id", "merchant_id", "amount"]
    examples = with_party_features(
        with_size_features(enriched, payments), *dimensions
    ).select(*payment_cols, "label", *FEATURES)
    signals = array_of_matches(
        (condition, F.lit(name)) for name, condition in _fraud_signals().items()
    )
    return cross_fit(examples, FEATURES, unit="wallet_id", folds=2).select(
        *payment_cols,
        F.col("label").alias("known_fraud"),
        "score",
        F.array_join(signals, ",").alias("signals")
    )


def build_daily_wallet_features(
    payments: DataFrame, transfers: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Build payment history and recent P2P transfer features for each wallet and day with a payment."""
    transfer_legs = explode_structs(
        record(wallet_id="from_wallet_id", partner="to_wallet_id"),
        record(wallet_id="to_wallet_id", partner="from_wallet_id"),
    )
    frozen_wallets = wallets.filter(F.col("wallet_status") == "frozen").select(
        F.col("wallet_id").alias("frozen")
    )
    p2p_activity = (
        transfers.filter(is_p2p_transfer())
        .select("date_id", transfer_legs)
        .join(frozen_wallets, F.col("partner") == F.col("frozen"), "left")
    )
    wallet_window = Window.partitionBy("wallet_id").orderBy("day")
    history_window = wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = wallet_window.rangeBetween(-NETWORK_DAYS, 0)
    last_payment_day = F.max(F.when(F.col("payments") > 0, F.col("day"))).over(
        history_window
    )
    return (
        union_all([payments, p2p_activity])
        .groupBy("wallet_id", "date_id")
        .agg(
            F.count("payment_id").alias("payments"),
            F.sum(log_payment_amount()).alias("sizes"),
            F.count("partner").alias("transfers"),
            F.count("frozen").alias("with_frozen"),
        )
        .withColumn("day", day_number("date_id"))
        .select(
            "wallet_id",
            "date_id",
            F.try_divide(
                F.sum("sizes").over(history_window),
                F.sum("payments").over(history_window),
            ).alias("usual_size"),
            F.log("payments").alias("burst"),
            F.log(F.col("day") - last_payment_day).alias("quiet_spell"),
            F.log1p(F.sum("transfers").over(recent_window)).alias("recent_transfers"),
            (F.sum("with_frozen").over(recent_window) > 0).alias("frozen_partner"),
        )
        .dropna(subset=["burst"])
    )
