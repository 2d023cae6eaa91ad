"""Denormalized table with one row per payment, so analysts can query it without joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_id_to_date
from tillhouse.functions.money import as_total
from tillhouse.functions.statuses import is_approved, is_paid
from tillhouse.model import Table
from tillhouse.operators.children import with_disputes, with_fees
from tillhouse.operators.joins import with_earliest_from

PAYMENT_LIFECYCLE = Table("payment_lifecycle", key=("payment_id",))


def payment_lifecycle(
    payments: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    wallets: DataFrame,
    fees: DataFrame,
    disputes: DataFrame,
    settlements: DataFrame,
) -> DataFrame:
    """Enrich each payment with dimension attributes, fee and dispute totals, and its settlement date.

    Merchants are joined last to keep their long string columns out of the payment shuffles.
    """
    account_key = ["merchant_id", "currency_id"]
    payouts = settlements.filter(is_paid()).select(*account_key, "date_id").distinct()
    enriched = (
        with_disputes(
            with_fees(
                with_earliest_from(payments, payouts, account_key, "payout"), fees
            ),
            disputes,
        )
        .join(customers.select("customer_id", "kyc_level"), "customer_id", "left")
        .join(wallets.select("wallet_id", "wallet_status"), "wallet_id", "left")
        .join(
            merchants.select("merchant_id", "merchant_name", "risk_tier"),
            "merchant_id",
            "left",
        )
    )
    return enriched.select(
        "payment_id",
        date_id_to_date("date_id").alias("full_date"),
        "currency_id",
        "amount",
        "status",
        "merchant_name",
        "risk_tier",
        "kyc_level",
        "wallet_status",
        as_total("fee_total").alias("fee_total"),
        "dispute_count",
        as_total("disputed_amount").alias("disputed_amount"),
        F.when(is_approved(), F.col("payout.date_id")).alias("settled_date_id"),
    )
