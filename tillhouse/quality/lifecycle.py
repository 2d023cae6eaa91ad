"""Consistency checks within a row and against its parent. Rules that need the parent pass if it is missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import array_of_matches
from tillhouse.functions.dates import day_number
from tillhouse.functions.statuses import is_approved, is_not_deleted
from tillhouse.operators.constraints import find_key_violations
from tillhouse.operators.joins import join_group_summary


def _find_rule_violations(df: DataFrame, id_column: str, **rules: Column) -> DataFrame:
    violated_rules = array_of_matches(
        (condition, F.lit(name)) for name, condition in rules.items()
    )
    return df.select(
        F.explode(violated_rules).alias("rule"), F.col(id_column).alias("row_id")
    )


def _select_parent_columns(payments: DataFrame) -> DataFrame:
    return payments.select(
        "payment_id",
        F.col("date_id").alias("payment_date_id"),
        "amount",
        "status",
        "is_deleted",
    )


def find_inconsistent_payments(payments: DataFrame, wallets: DataFrame) -> DataFrame:
    """Find payments that predate their wallet or do not match its customer or currency."""
    return _find_rule_violations(
        payments.alias("payment").join(wallets.alias("wallet"), "wallet_id"),
        "payment_id",
        wallet_owner=F.col("payment.customer_id") != F.col("wallet.customer_id"),
        wallet_currency=F.col("payment.currency_id") != F.col("wallet.currency_id"),
        before_wallet_opened=F.col("date_id") < F.col("opened_date_id"),
    )


def find_inconsistent_fees(fees: DataFrame, payments: DataFrame) -> DataFrame:
    """Find fees booked before their payment date."""
    return _find_rule_violations(
        fees.join(_select_parent_columns(payments), "payment_id"),
        "fee_id",
        fee_before_payment=F.col("date_id") < F.col("payment_date_id"),
    )


def find_questionable_fees(
    fees: DataFrame, payments: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Find charges that a merchant could contest.

    A charge is flagged if its payment is unapproved or deleted, it exceeds the payment amount,
    it was booked late, or it is a duplicate.
    """
    dedup_key = ["payment_id", "fee_type", "fee_amount"]
    charges = fees.filter(F.col("fee_amount") > 0)
    duplicates = find_key_violations(
        charges, dedup_key, F.min("fee_id").alias("first_fee_id")
    )
    return _find_rule_violations(
        join_group_summary(charges, duplicates, dedup_key).join(
            _select_parent_columns(payments), "payment_id"
        ),
        "fee_id",
        no_sale=~is_approved() | ~is_not_deleted(),
        above_amount=F.col("fee_amount") > F.abs("amount"),
        booked_late=day_number("date_id") - day_number("payment_date_id")
        > late_after_days,
        booked_twice=F.col("fee_id") > F.col("first_fee_id"),
    ).withColumnRenamed("row_id", "fee_id")


def find_inconsistent_disputes(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """Find disputes whose dates are out of order or whose amount exceeds the payment amount."""
    return _find_rule_violations(
        disputes.join(_select_parent_columns(payments), "payment_id", "left"),
        "dispute_id",
        dispute_before_payment=F.col("opened_date_id") < F.col("payment_date_id"),
        closed_before_opened=F.col("closed_date_id") < F.col("opened_date_id"),
        dispute_over_amount=F.col("dispute_amount") > F.abs("amount"),
    )


def find_inconsistent_settlements(settlements: DataFrame) -> DataFrame:
    """Find settlements whose net amount does not equal the gross amount minus fees."""
    return _find_rule_violations(
        settlements,
        "settlement_id",
        net_mismatch=F.col("net_amount") != F.col("gross_amount") - F.col("total_fees"),
    )
