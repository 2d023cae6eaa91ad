"""Enrich payments with fee and dispute aggregates.

A payment can have any number of fees and disputes. Pre-aggregating to one row per payment keeps the
join one-to-one, which avoids double counting and skew from payments with many child rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero


def with_fees(payments: DataFrame, fees: DataFrame) -> DataFrame:
    """Add `fee_count` and `fee_total` (0 if there are no fees) and `last_fee_date_id` (null if there are none)."""
    return _with_child_aggregates(
        payments,
        fees,
        {"fee_count": F.count("*"), "fee_total": F.sum("fee_amount")},
        F.max("date_id").alias("last_fee_date_id"),
    )


def with_disputes(payments: DataFrame, disputes: DataFrame) -> DataFrame:
    """Add `dispute_count` and `disputed_amount` (0 if there are no disputes)."""
    return _with_child_aggregates(
        payments,
        disputes,
        {"dispute_count": F.count("*"), "disputed_amount": F.sum("dispute_amount")},
    )


def _with_child_aggregates(
    payments: DataFrame,
    child_df: DataFrame,
    totals: dict[str, Column],
    *extra_aggs: Column
) -> DataFrame:
    summary = child_df.groupBy("payment_id").agg(
        *(expr.alias(name) for name, expr in totals.items()), *extra_aggs
    )
    return payments.join(summary, "payment_id", "left").withColumns(
        {name: coalesce_zero(name) for name in totals}
    )
