"""Party and payment size features available at the time a payment is attempted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.operators.joins import join_group_summary
from tillhouse.runtime.scratch import materialize

CUSTOMER_FEATURES = ("customer_type", "kyc_level", "kyc_status")
MERCHANT_FEATURES = ("industry", "risk_tier", "onboarding_status")
PARTY_FEATURES = (
    *CUSTOMER_FEATURES,
    *MERCHANT_FEATURES,
    "wallet_status",
    "method",
    "cross_border",
)
SIZE_FEATURES = ("size_for_currency", "size_for_merchant")

# Pseudo-count for smoothing a merchant's mean log amount towards the currency mean.
PRIOR_PAYMENTS = 5


def log_payment_amount() -> Column:
    """Return the log-scaled payment amount, so that differences correspond to ratios."""
    return F.log1p(F.abs("amount"))


def with_party_features(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Add `PARTY_FEATURES`. Features are null where the dimension row is missing."""
    customers = customers.select(
        "customer_id", *CUSTOMER_FEATURES, F.col("country_id").alias("customer_country")
    )
    merchants = merchants.select(
        "merchant_id", *MERCHANT_FEATURES, F.col("country_id").alias("merchant_country")
    )
    return (
        payments.join(
            merchants.replace("med", "medium", "risk_tier"), "merchant_id", "left"
        )
        .join(wallets.select("wallet_id", "wallet_status"), "wallet_id", "left")
        .join(customers, "customer_id", "left")
        .withColumn("method", F.col("payment_method_id").cast("string"))
        .withColumn(
            "cross_border", F.col("customer_country") != F.col("merchant_country")
        )
    )


def with_size_features(payments: DataFrame, baseline_payments: DataFrame) -> DataFrame:
    """Add `SIZE_FEATURES`: the log amount relative to the currency and merchant means in `baseline_payments`."""
    group_keys = ["merchant_id", "currency_id"]
    merchant_totals = materialize(
        baseline_payments.groupBy(group_keys).agg(
            F.sum(log_payment_amount()).alias("sizes"), F.count("*").alias("count")
        )
    )
    currency_means = merchant_totals.groupBy("currency_id").agg(
        (F.sum("sizes") / F.sum("count")).alias("usual")
    )
    smoothed_merchant_mean = (
        coalesce_zero("sizes") + PRIOR_PAYMENTS * F.col("usual")
    ) / (coalesce_zero("count") + PRIOR_PAYMENTS)
    # currency_id is a smallint, which bounds the size of the broadcast table.
    return (
        join_group_summary(payments, merchant_totals, group_keys)
        .join(F.broadcast(currency_means), "currency_id", "left")
        .select(
            *payments.columns,
            (log_payment_amount() - F.col("usual")).alias("size_for_currency"),
            (log_payment_amount() - smoothed_merchant_mean).alias("size_for_merchant"),
        )
    )
