"""The four reports published on every refresh.

They include all payments, even refunds and soft-deleted rows, and sum amounts across
currencies; filter the input to change that. Merchants with the same name are combined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_id_to_date
from tillhouse.functions.money import as_total, rate, total
from tillhouse.functions.statuses import is_approved, is_declined
from tillhouse.operators.children import with_disputes, with_fees


def daily_approval_counts(payments: DataFrame) -> DataFrame:
    """Count approved and total payments per day."""
    counts = payments.groupBy("date_id").agg(
        F.count_if(is_approved()).alias("approved_cnt"), F.count("*").alias("total_cnt")
    )
    return counts.select(
        date_id_to_date("date_id").alias("full_date"), "approved_cnt", "total_cnt"
    )


def with_approval_rate(counts: DataFrame) -> DataFrame:
    """Add an `approval_rate` column to approval counts."""
    return counts.withColumn("approval_rate", rate("approved_cnt", "total_cnt"))


def approval_rate_by_day(payments: DataFrame) -> DataFrame:
    """Compute the daily approval rate. Days without payments are omitted."""
    return with_approval_rate(daily_approval_counts(payments)).orderBy("full_date")


def decline_reasons(payments: DataFrame) -> DataFrame:
    """Count declined payments by reason, most frequent first. Null reasons form their own group."""
    counts = (
        payments.filter(is_declined())
        .groupBy("decline_reason")
        .agg(F.count("*").alias("declined_count"))
    )
    return counts.orderBy(F.desc("declined_count"), "decline_reason")


def merchant_net_after_fees(
    payments: DataFrame, merchants: DataFrame, fees: DataFrame
) -> DataFrame:
    """Compute approved amount minus all fees per merchant name, using the legacy calculation.

    This counts a payment once per fee, which overstates the gross amount. It is kept for
    comparability with historical reports; use `merchant_net_per_payment` for the correct figure.
    """
    return _merchant_net(
        with_fees(payments, fees),
        merchants,
        F.col("amount") * F.greatest("fee_count", F.lit(1)),
    )


def merchant_net_per_payment(
    payments: DataFrame, merchants: DataFrame, fees: DataFrame
) -> DataFrame:
    """Compute approved amount minus all fees per merchant name, counting each payment once."""
    return _merchant_net(with_fees(payments, fees), merchants, F.col("amount"))


def dispute_rate_by_merchant(
    payments: DataFrame, merchants: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Compute disputes per payment for each merchant name, highest first. The rate can exceed 1."""
    counts = _sum_by_merchant_name(
        with_disputes(payments, disputes),
        merchants,
        disputes=F.sum("dispute_count"),
        payments=F.count("*"),
    )
    rates = counts.withColumn("dispute_rate", rate("disputes", "payments"))
    return rates.orderBy(F.desc("dispute_rate"), "merchant_name")


def _merchant_net(
    payments: DataFrame, merchants: DataFrame, gross_amount: Column
) -> DataFrame:
    totals = _sum_by_merchant_name(
        payments,
        merchants,
        gross_approved=total(gross_amount, is_approved()),
        total_fees=total("fee_total"),
    )
    net_amount = as_total(F.col("gross_approved") - F.col("total_fees"))
    return totals.withColumn("net_after_fees", net_amount).orderBy(
        F.desc("net_after_fees"), "merchant_name"
    )


def _sum_by_merchant_name(
    payments: DataFrame, merchants: DataFrame, /, **measures: Column
) -> DataFrame:
    """Sum measures by merchant name, pre-aggregating by merchant ID to avoid join skew from hot keys."""
    per_merchant = payments.groupBy("merchant_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    joined = per_merchant.join(merchants, "merchant_id")
    return joined.groupBy("merchant_name").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
