"""Risk monitor entry points. `folder` is the path to an export or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import CUSTOMERS, DISPUTES, MERCHANTS, PAYMENTS, TRANSFERS, WALLETS
from tillhouse.risk import compromise, identity, lookalikes, mules, payments
from tillhouse.sources.tables import read_table, read_tables


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find approved purchases that duplicate an earlier one on wallet, merchant, currency, amount and date."""
    return payments.find_duplicate_charges(read_table(spark, folder, PAYMENTS))


def payment_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag payments far above their merchant's median amount."""
    return payments.find_amount_outliers(read_table(spark, folder, PAYMENTS))


def decline_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a payment method's decline rate is at least twice its baseline, with the top decline reason."""
    return payments.find_decline_spikes(read_table(spark, folder, PAYMENTS))


def pass_through_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Find potential money mule wallets that forward nearly all of an inbound transfer within two days."""
    return mules.pass_through_wallets(read_table(spark, folder, TRANSFERS))


def similar_merchant_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find merchants whose name is a fuzzy match for a rejected merchant's name."""
    return lookalikes.similar_merchant_names(read_table(spark, folder, MERCHANTS))


def unverified_customer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and peak rolling 30-day outflow for customers without an approved KYC status."""
    return identity.unverified_customer_exposure(
        *read_tables(spark, folder, CUSTOMERS, WALLETS, PAYMENTS, TRANSFERS)
    )


def fan_in_wallets(spark: SparkSession, folder: str, min_senders: int = 4) -> DataFrame:
    """Find wallets that receive transfers from at least `min_senders` distinct senders within a week."""
    return mules.fan_in_wallets(
        read_table(spark, folder, TRANSFERS), min_senders=min_senders
    )


def common_points_of_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Find merchants where an unusually high number of wallets made purchases shortly before being defrauded."""
    return compromise.common_points_of_purchase(
        *read_tables(spark, folder, PAYMENTS, DISPUTES)
    )
