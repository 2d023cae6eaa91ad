"""Reports on payment approval rates, decline recovery and transfer completion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_number, month_of
from tillhouse.functions.money import rate, total
from tillhouse.functions.statuses import (
    is_approved,
    is_completed,
    is_declined,
    is_purchase,
)
from tillhouse.model import TRANSFER_STATUSES
from tillhouse.operators.joins import join_group_summary


def approval_cube(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute approval rates by payment method, KYC level and industry, with all subtotals.

    `rolled_up` is the grouping ID, a bitmask of rolled-up dimensions: method (4), KYC level (2), industry (1).
    """
    dimension_cols = ["payment_method_id", "kyc_level", "industry"]
    base_counts = (
        payments.join(
            merchants.select("merchant_id", "industry"), "merchant_id", "left"
        )
        .join(customers.select("customer_id", "kyc_level"), "customer_id", "left")
        .groupBy(dimension_cols)
        .agg(
            F.count_if(is_approved()).alias("approved"), F.count("*").alias("attempts")
        )
    )
    return (
        base_counts.cube(*dimension_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("approved").alias("approved_cnt"),
            F.sum("attempts").alias("total_cnt"),
        )
        .select("rolled_up", *dimension_cols, "approved_cnt", "total_cnt")
        .withColumn("approval_rate", rate("approved_cnt", "total_cnt"))
    )


def payment_method_mix(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Compute each method's monthly share of payments and approval rate. Unknown methods have a null name."""
    counts = payments.groupBy(
        month_of("date_id").alias("month_id"), "payment_method_id"
    ).agg(F.count("*").alias("payments"), F.count_if(is_approved()).alias("approved"))
    return counts.join(methods, "payment_method_id", "left").select(
        "month_id",
        "payment_method_id",
        "payment_method",
        "payments",
        rate("payments", F.sum("payments").over(Window.partitionBy("month_id"))).alias(
            "month_share"
        ),
        rate("approved", "payments").alias("approval_rate"),
    )


def decline_retry_recovery(payments: DataFrame, within_days: int = 7) -> DataFrame:
    """Compute the recovery rate and mean days to an approved retry for each decline reason.

    Retries match on wallet, merchant, currency and amount; within a day, a higher payment ID is
    later. To avoid a pairwise join of declines and approvals, attempts are aggregated to one row
    per purchase and day, holding that day's last approval ID and the gap to the next approval day.
    """
    purchase_key = ["wallet_id", "merchant_id", "currency_id", "amount"]
    attempts = payments.filter(
        is_purchase() & (is_approved() | is_declined())
    ).withColumn("day", day_number("date_id"))
    later_days_window = (
        Window.partitionBy(purchase_key)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_to_next_approval = F.min(
        F.when(F.col("last_approval").isNotNull(), F.col("day"))
    ).over(later_days_window) - F.col("day")
    recovery_candidates = (
        attempts.groupBy(*purchase_key, "day")
        .agg(
            F.max(F.when(is_approved(), F.col("payment_id"))).alias("last_approval"),
            F.bool_or(is_declined()).alias("has_decline"),
        )
        .withColumn(
            "wait", F.when(days_to_next_approval <= within_days, days_to_next_approval)
        )
        .filter("has_decline")
        .dropna(how="all", subset=["last_approval", "wait"])
    )
    days_to_recovery = F.when(
        F.col("last_approval") > F.col("payment_id"), 0
    ).otherwise(F.col("wait"))
    return (
        join_group_summary(
            attempts.filter(is_declined()), recovery_candidates, [*purchase_key, "day"]
        )
        .groupBy("decline_reason")
        .agg(
            F.count("*").alias("declined_count"),
            F.count(days_to_recovery).alias("recovered_count"),
            rate(F.count(days_to_recovery), F.count("*")).alias("recovery_rate"),
            F.avg(days_to_recovery).alias("mean_days"),
        )
    )


def transfer_completion_rates(transfers: DataFrame) -> DataFrame:
    """Compute transfer status counts, completed amount and completion rate by month, type and currency."""
    return (
        transfers.groupBy(
            month_of("date_id").alias("month_id"), "transfer_type", "currency_id"
        )
        .agg(
            F.count("*").alias("transfers"),
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_cnt")
                for status in TRANSFER_STATUSES
            ),
            total("amount", is_completed()).alias("completed_amount"),
        )
        .withColumn("completion_rate", rate("completed_cnt", "transfers"))
    )
