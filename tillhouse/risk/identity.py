"""Outflow exposure for customers without an approved KYC status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_number
from tillhouse.functions.money import total
from tillhouse.ledger.movements import build_wallet_entries
from tillhouse.operators.joins import join_group_summary


def unverified_customer_exposure(
    customers: DataFrame,
    wallets: DataFrame,
    payments: DataFrame,
    transfers: DataFrame,
    window_days: int = 30,
) -> DataFrame:
    """Return total outflow and peak rolling outflow over `window_days` per unverified customer and wallet currency.

    Limits apply per customer, so outflow is summed across their wallets and transfers between those
    wallets are excluded. `peak_date_id` is the end date of the earliest window that reaches the peak.
    """
    group_keys = ["customer_id", "kyc_status", "currency_id"]
    unverified_wallets = wallets.join(
        customers.filter(F.col("kyc_status") != "approved"), "customer_id"
    )
    rolling_window = (
        Window.partitionBy(group_keys).orderBy("day").rangeBetween(1 - window_days, 0)
    )
    return (
        build_wallet_entries(
            payments, _exclude_same_owner_transfers(transfers, wallets)
        )
        .filter(F.col("delta") < 0)
        .groupBy("wallet_id", "date_id")
        .agg(F.sum("delta").alias("delta"))
        .join(unverified_wallets, "wallet_id")
        .groupBy(*group_keys, "date_id")
        .agg(total(-F.col("delta")).alias("outflow"))
        .withColumn("day", day_number("date_id"))
        .withColumn("recent", F.sum("outflow").over(rolling_window))
        .groupBy(group_keys)
        .agg(
            total("outflow").alias("outflow"),
            F.max("recent").alias("peak_outflow"),
            F.max_by("date_id", F.struct("recent", -F.col("day"))).alias(
                "peak_date_id"
            ),
        )
    )


def _exclude_same_owner_transfers(
    transfers: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Drop transfers between wallets of the same customer. Transfers with an unknown owner are kept."""
    for side in ("from", "to"):
        owners = wallets.select("wallet_id", "customer_id").toDF(
            f"{side}_wallet_id", f"{side}_owner"
        )
        transfers = join_group_summary(transfers, owners, [f"{side}_wallet_id"])
    return transfers.filter(
        ~(F.col("from_owner") == F.col("to_owner")).eqNullSafe(True)
    )
