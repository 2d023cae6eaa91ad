"""Match refunds to their original purchases, a link that the payment fact table does not store.

The number of purchases per wallet and merchant is unbounded, so a direct join could explode.
Refunds are joined to daily aggregates instead, which limits each refund to at most 91 matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import record
from tillhouse.functions.dates import day_number
from tillhouse.functions.statuses import is_approved, is_purchase
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.unions import union_all
from tillhouse.runtime.scratch import materialize

LOOKBACK_DAYS = 90

MATCH_KEYS = ["wallet_id", "merchant_id", "currency_id"]
# Refunds with the same values for these keys match the same purchase.
REFUND_KEYS = [*MATCH_KEYS, "amount", "day"]


def match_refunds(payments: DataFrame) -> DataFrame:
    """Match each approved refund to its most likely approved purchase, if any.

    Candidates share the refund's wallet, merchant and currency, have an equal or larger amount, and
    are dated 0 to 90 days before it. An equal amount is preferred, then the latest day, then the highest id.
    """
    approved = payments.filter(is_approved())
    day = day_number("date_id")
    refunds = materialize(
        approved.filter(~is_purchase()).select(
            "payment_id", *MATCH_KEYS, F.abs("amount").alias("amount"), day.alias("day")
        )
    )
    purchases = materialize(
        join_group_summary(
            approved.filter(is_purchase()),
            refunds.select(MATCH_KEYS).distinct(),
            MATCH_KEYS,
            "left_semi",
        )
        .groupBy(*MATCH_KEYS, "amount", day.alias("purchase_day"))
        .agg(F.max("payment_id").alias("purchase_id"))
    )
    distinct_refunds = refunds.select(REFUND_KEYS).distinct()
    exact_matches = materialize(
        _find_latest_equal_purchase(distinct_refunds, purchases)
    )
    partial_matches = _find_latest_larger_purchase(
        distinct_refunds.join(exact_matches, REFUND_KEYS, "left_anti"), purchases
    )
    return join_group_summary(
        refunds, exact_matches.unionByName(partial_matches), REFUND_KEYS
    ).select(
        F.col("payment_id").alias("refund_id"),
        F.col("amount").alias("refund_amount"),
        "purchase_id",
        "purchase_amount",
        (F.col("day") - F.col("purchase_day")).alias("days_between"),
    )


def _join_within_lookback(
    refunds: DataFrame, daily_purchases: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Range join refunds to an aggregate with one row per join key and day.

    Days are bucketed into periods of `LOOKBACK_DAYS`, so each lookback window spans two buckets.
    """
    period = F.floor(F.col("day") / LOOKBACK_DAYS)
    return (
        refunds.withColumn("period", F.explode(F.array(period - 1, period)))
        .join(
            daily_purchases.withColumn(
                "period", F.floor(F.col("purchase_day") / LOOKBACK_DAYS)
            ),
            [*join_keys, "period"],
        )
        .filter((F.col("day") - F.col("purchase_day")).between(0, LOOKBACK_DAYS))
    )


def _find_latest_equal_purchase(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    return (
        _join_within_lookback(refunds, purchases, [*MATCH_KEYS, "amount"])
        .groupBy(REFUND_KEYS)
        .agg(
            F.max("purchase_day").alias("purchase_day"),
            F.max_by("purchase_id", "purchase_day").alias("purchase_id"),
        )
        .withColumn("purchase_amount", F.col("amount"))
    )


def _find_latest_larger_purchase(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Find the latest day with a purchase that covers the refund, then that day's highest qualifying purchase id.

    The id is a running maximum over the day's purchases, sorted by descending amount.
    """
    daily_max_amounts = purchases.groupBy(*MATCH_KEYS, "purchase_day").agg(
        F.max("amount").alias("largest")
    )
    refunds_with_purchase_day = materialize(
        _join_within_lookback(refunds, daily_max_amounts, MATCH_KEYS)
        .filter(F.col("largest") >= F.col("amount"))
        .groupBy(REFUND_KEYS)
        .agg(F.max("purchase_day").alias("purchase_day"))
    )
    combined = union_all([purchases, refunds_with_purchase_day]).withColumn(
        "descending", -F.col("amount")
    )
    candidate = F.when(
        F.col("day").isNull(),
        record(purchase_id="purchase_id", purchase_amount="amount"),
    )
    with_best_match = OrderedGroups.of(
        combined, [*MATCH_KEYS, "purchase_day"], ["descending", "day"]
    ).running_max(best=candidate)
    return with_best_match.rows.dropna(subset=["day"]).select(
        *REFUND_KEYS, "purchase_day", "best.*"
    )
