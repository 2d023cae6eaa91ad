"""Common point of purchase (CPP) analysis: find merchants that fraud victims paid shortly before the fraud."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_number
from tillhouse.functions.money import share
from tillhouse.functions.statuses import is_approved, is_purchase
from tillhouse.operators.joins import join_group_summary
from tillhouse.runtime.scratch import materialize, materialize_with_metrics


def common_points_of_purchase(
    payments: DataFrame,
    disputes: DataFrame,
    lookback_days: int = 30,
    min_victims: int = 3,
    max_false_positives: float = 1.0,
) -> DataFrame:
    """Find merchants with significantly more subsequent fraud victims than expected.

    Wallet details are rarely abused where they were compromised, so a victim counts toward the
    merchants it bought from in the `lookback_days` before its first payment disputed as fraud.

    `expected_victims` is the merchant's wallet count times the victim rate across all merchants, and
    `lift` is the ratio of observed to expected victims. `chance` is the Chernoff bound on the
    probability of an uncompromised merchant having at least that many. It is thresholded so that the
    expected number of false positives across all merchants is at most `max_false_positives`.
    """
    fraud_payment_ids = (
        disputes.filter(F.col("dispute_type") == "fraud_claim")
        .select("payment_id")
        .distinct()
    )
    victims = materialize(
        payments.join(fraud_payment_ids, "payment_id")
        .groupBy("wallet_id")
        .agg(F.min("date_id").alias("defrauded"))
    )
    in_lookback_window = (day_number("defrauded") - day_number("date_id")).between(
        1, lookback_days
    )
    purchase_days = (
        payments.filter(is_approved() & is_purchase())
        .select("merchant_id", "wallet_id", "date_id")
        .distinct()
    )
    merchant_counts, metrics = materialize_with_metrics(
        join_group_summary(purchase_days, victims, ["wallet_id"])
        .groupBy("merchant_id", "wallet_id")
        .agg(F.bool_or(in_lookback_window).alias("is_victim"))
        .groupBy("merchant_id")
        .agg(F.count("*").alias("wallets"), F.count_if("is_victim").alias("victims")),
        usual=share(F.sum("victims"), F.sum("wallets")),
        merchants=F.count("*"),
    )
    victims = F.col("victims")
    wallets = F.col("wallets")
    expected = F.col("expected_victims")
    p_value_bound = F.exp(
        -_log_likelihood_term(victims, expected)
        - _log_likelihood_term(wallets - victims, wallets - expected)
    )
    return (
        merchant_counts.withColumn(
            "expected_victims", wallets * (metrics["usual"] or 0.0)
        )
        .withColumns({"lift": share(victims, expected), "chance": p_value_bound})
        .filter(
            (victims >= min_victims)
            & (victims > expected)
            & (p_value_bound * metrics["merchants"] <= max_false_positives)
        )
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(share(observed, expected))).otherwise(
        0.0
    )
