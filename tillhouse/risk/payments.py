"""Payment anomaly detection: duplicate charges, amount outliers and decline spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_number
from tillhouse.functions.money import COUNT_TYPE
from tillhouse.functions.statuses import is_approved, is_declined, is_purchase
from tillhouse.model import MONEY
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.runtime.scratch import materialize


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    """Find approved purchases that duplicate an earlier one on wallet, merchant, currency, amount and date."""
    charge_keys = ["wallet_id", "merchant_id", "currency_id", "amount", "date_id"]
    charges = payments.filter(is_approved() & is_purchase() & (F.col("amount") > 0))
    duplicate_groups = materialize(
        charges.groupBy(charge_keys)
        .agg(F.min("payment_id").alias("original_id"), F.count("*").alias("charges"))
        .filter(F.col("charges") > 1)
    )
    return (
        join_group_summary(charges, duplicate_groups, charge_keys, "inner")
        .filter(F.col("payment_id") != F.col("original_id"))
        .select(
            "payment_id",
            "original_id",
            "wallet_id",
            "merchant_id",
            "date_id",
            "amount",
            "charges",
        )
    )


def find_amount_outliers(
    payments: DataFrame, min_payments: int = 30, mad_threshold: int = 20
) -> DataFrame:
    """Find purchases more than `mad_threshold` median absolute deviations (MAD) above the merchant's median amount.

    Unlike the mean and standard deviation, the median and MAD are robust to outliers. Both are
    computed exactly from counts per distinct amount.
    """
    group_keys = ["merchant_id", "currency_id"]
    purchases = payments.filter(is_purchase() & (F.col("amount") > 0))
    amount_counts = OrderedGroups.of(
        materialize(purchases.groupBy(*group_keys, "amount").count()),
        group_keys,
        ["amount"],
    )
    medians = (
        amount_counts.median_rows("count")
        .filter(F.col("group_size") >= min_payments)
        .select(*group_keys, F.col("amount").alias("median_amount"))
    )
    signed_deviation = F.col("amount") - F.col("median_amount")
    deviations = join_group_summary(
        amount_counts.rows, medians, group_keys, "inner"
    ).withColumn("deviation", F.abs(signed_deviation))
    baseline_stats = (
        OrderedGroups.of(deviations, group_keys, ["deviation", "amount"])
        .median_rows("count")
        .filter(F.col("deviation") > 0)
        .select(
            *group_keys,
            "median_amount",
            F.col("deviation").cast(MONEY).alias("median_deviation")
        )
    )
    return (
        join_group_summary(purchases, baseline_stats, group_keys, "inner")
        .filter(signed_deviation > mad_threshold * F.col("median_deviation"))
        .select(
            "payment_id", *group_keys, "amount", "median_amount", "median_deviation"
        )
    )


def find_decline_spikes(
    payments: DataFrame,
    baseline_days: int = 28,
    spike_factor: int = 2,
    min_declines: int = 3,
) -> DataFrame:
    """Find days when a payment method's decline rate is at least `spike_factor` times its baseline.

    The baseline is the rate over the preceding `baseline_days`. Each row includes the day's top decline reason.
    """
    group_keys = ["payment_method_id", "date_id"]
    reason = F.col("reason")
    reason_sort_key = F.when(reason.isNotNull(), F.struct(-F.col("declines"), reason))
    baseline_window = (
        Window.partitionBy("payment_method_id")
        .orderBy("day")
        .rangeBetween(-baseline_days, -1)
    )
    # Compare the rates by cross-multiplying, using decimals wide enough to avoid overflow.
    daily_declines = F.col("declined_cnt").cast(COUNT_TYPE)
    baseline_declines = F.col("base_declined").cast(COUNT_TYPE)
    is_spike = (
        daily_declines * F.col("base_total")
        >= baseline_declines * F.col("total_cnt") * spike_factor
    )
    return (
        payments.groupBy(
            *group_keys, F.when(is_declined(), F.col("decline_reason")).alias("reason")
        )
        .agg(
            F.count("*").alias("attempts"), F.count_if(is_declined()).alias("declines")
        )
        .groupBy(group_keys)
        .agg(
            F.sum("attempts").alias("total_cnt"),
            F.sum("declines").alias("declined_cnt"),
            F.min_by(reason, reason_sort_key).alias("top_reason"),
        )
        .withColumn("day", day_number("date_id"))
        .withColumns(
            {
                "base_total": F.sum("total_cnt").over(baseline_window),
                "base_declined": F.sum("declined_cnt").over(baseline_window),
            }
        )
        .filter(
            (F.col("declined_cnt") >= min_declines)
            & (F.col("base_total") > 0)
            & is_spike
        )
        .select(
            *group_keys,
            "total_cnt",
            "declined_cnt",
            "base_total",
            "base_declined",
            "top_reason"
        )
    )
