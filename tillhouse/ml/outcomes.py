"""Decline and dispute prediction. Both models use a time-based train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.statuses import is_approved, is_declined, is_purchase
from tillhouse.ml.classifier import train_and_publish
from tillhouse.ml.features import (
    PARTY_FEATURES,
    SIZE_FEATURES,
    with_party_features,
    with_size_features,
)
from tillhouse.model import Table
from tillhouse.sources.warehouse import Warehouse

DECLINE_SCORES = Table("decline_scores", key=("payment_id",))
DISPUTE_SCORES = Table("dispute_scores", key=("payment_id",))

FEATURES = (*PARTY_FEATURES, *SIZE_FEATURES)


def predict_declines(
    warehouse: Warehouse,
    payments: DataFrame,
    dimensions: Sequence[DataFrame],
    scored_from: int,
) -> DataFrame:
    """Return the decline probability and actual outcome for each purchase on or after `scored_from`."""
    attempts = payments.filter(is_purchase()).withColumn("label", is_declined())
    examples = with_party_features(
        with_size_features(attempts, attempts.filter(F.col("date_id") < scored_from)),
        *dimensions
    )
    scored = train_and_publish(
        warehouse, DECLINE_SCORES, examples, FEATURES, scored_from
    )
    return scored.toDF("payment_id", "declined", "probability")


def predict_disputes(
    warehouse: Warehouse,
    payments: DataFrame,
    disputes: DataFrame,
    dimensions: Sequence[DataFrame],
    scored_from: int,
) -> DataFrame:
    """Return the dispute score and actual outcome for each approved purchase on or after `scored_from`.

    To avoid label leakage, training labels only count disputes opened before `scored_from`.
    """
    purchases = payments.filter(is_approved() & is_purchase())
    is_train = F.col("date_id") < scored_from
    first_opened = F.col("first_opened")
    first_disputes = disputes.groupBy("payment_id").agg(
        F.min("opened_date_id").alias("first_opened")
    )
    labelled = purchases.join(first_disputes, "payment_id", "left").withColumn(
        "label", first_opened.isNotNull() & (~is_train | (first_opened < scored_from))
    )
    examples = with_party_features(
        with_size_features(labelled, purchases.filter(is_train)), *dimensions
    )
    scored = train_and_publish(
        warehouse, DISPUTE_SCORES, examples, FEATURES, scored_from
    )
    return scored.toDF("payment_id", "disputed", "score")
