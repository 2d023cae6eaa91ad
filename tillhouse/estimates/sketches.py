"""Approximate distinct counts, quantiles and heavy hitters, each computed in one pass with mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of
from tillhouse.functions.statuses import is_approved, is_purchase
from tillhouse.model import Table
from tillhouse.operators.unions import union_all

CUSTOMER_SKETCHES = Table("merchant_customer_sketches", key=("merchant_id", "month_id"))

# 2**12 HyperLogLog registers: at most 4 KB per sketch, and a standard error of 1.6 percent.
REGISTER_BITS = 12

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an estimated quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000

# With this many counters, a merchant's count error is under 0.2 percent of the month's payments, so
# a 0.75 percent threshold includes all merchants with at least 1 percent and none under 0.5 percent.
TRACKED_MERCHANTS = 1500
HEAVY_HITTER_MIN_SHARE = 0.0075


def build_customer_sketches(payments: DataFrame) -> DataFrame:
    """Count approved payments and build a HyperLogLog sketch of their customers per merchant and month."""
    return (
        payments.filter(is_approved())
        .groupBy("merchant_id", month_of("date_id").alias("month_id"))
        .agg(
            F.count("*").alias("payments"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per merchant, both monthly and overall (rows with a null `month_id`)."""
    overall_sketches = sketches.groupBy("merchant_id").agg(
        F.sum("payments").alias("payments"), F.hll_union_agg("sketch").alias("sketch")
    )
    customer_count = F.least(F.hll_sketch_estimate("sketch"), "payments").alias(
        "customers"
    )
    return union_all([sketches, overall_sketches]).select(
        "merchant_id", "month_id", "payments", customer_count
    )


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate quantiles of approved purchase amounts per currency and method, with exact count, min and max."""
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        payments.filter(is_approved() & is_purchase())
        .groupBy("currency_id", "payment_method_id")
        .agg(
            F.count("*").alias("payments"),
            F.min("amount").alias("min_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("amount").alias("max_amount"),
        )
    )


def find_heavy_hitter_merchants(payments: DataFrame) -> DataFrame:
    """Return merchants with about 1 percent or more of a month's payments, and their estimated payment counts."""
    top_merchants = F.expr(
        f"approx_top_k(merchant_id, {int(2 / HEAVY_HITTER_MIN_SHARE)}, {TRACKED_MERCHANTS})"
    )
    return (
        payments.groupBy(month_of("date_id").alias("month_id"))
        .agg(top_merchants.alias("merchants"), F.count("*").alias("month_payments"))
        .select(
            "month_id",
            F.inline("merchants").alias("merchant_id", "payments"),
            "month_payments",
        )
        .filter(F.col("payments") >= HEAVY_HITTER_MIN_SHARE * F.col("month_payments"))
    )
