"""Match fee changes to payment changes that share a reference and are at most an hour apart.

Spark's stream-stream outer join emits an unmatched row only after the watermark rules out a match. This
job instead records a fee change as unmatched immediately and deletes that record if a match arrives later.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    epoch_seconds,
    month_of,
    seconds_between,
    to_date_id,
)
from tillhouse.functions.statuses import is_not_deleted
from tillhouse.model import FEE_CHANGES, FEEDS, Layout, Table
from tillhouse.operators.joins import join_in_blocks
from tillhouse.operators.unions import union_all
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import LandingZone
from tillhouse.streaming.runner import StreamJob

SEEN_CHANGES = Table(
    "fee_matching_seen", key=("is_fee", "change_id"), layout=Layout("date_id")
)
MATCHED_PAIRS = Table("fee_matching_pairs", key=("fee_change_id", "payment_change_id"))
UNMATCHED_FEES = Table("fee_matching_unmatched", key=("fee_change_id",))

MAX_LAG = timedelta(hours=1)


def _read_stream(spark: SparkSession, landing: LandingZone) -> DataFrame:
    changes = union_all(
        landing.changes(spark, feed).withColumn("is_fee", F.lit(feed == FEE_CHANGES))
        for feed in FEEDS
    )
    columns = [
        "is_fee",
        "change_id",
        "payment_reference",
        "last_updated",
        "fee_amount",
        "merchant_id",
    ]
    eligible_changes = (
        changes.filter(is_not_deleted())
        .dropna(subset=["payment_reference", "last_updated"])
        .select(columns)
    )
    return landing.first_arrivals(eligible_changes, "is_fee").select(
        *columns, to_date_id("last_updated").alias("date_id")
    )


def _select_fee_changes(changes: DataFrame) -> DataFrame:
    return changes.filter("is_fee").select(
        F.col("change_id").alias("fee_change_id"),
        "payment_reference",
        "fee_amount",
        "last_updated",
    )


def _select_payment_changes(changes: DataFrame) -> DataFrame:
    return changes.filter("not is_fee").select(
        F.col("change_id").alias("payment_change_id"),
        "payment_reference",
        "merchant_id",
        F.col("last_updated").alias("payment_time"),
    )


def _match_window_bounds() -> list[Column]:
    return [
        F.col("last_updated") - F.lit(MAX_LAG),
        F.col("last_updated") + F.lit(MAX_LAG),
    ]


def _time_bucket(time: Column) -> Column:
    return F.floor(epoch_seconds(time) / (2 * MAX_LAG.total_seconds()))


def _join_fees_to_payments(fees: DataFrame, payments: DataFrame) -> DataFrame:
    """Join on payment reference and time bucket, so only changes close in time are compared."""
    lag = seconds_between("payment_time", "last_updated").alias("lag_seconds")
    fees = fees.withColumn(
        "slot", F.explode(F.array(*map(_time_bucket, _match_window_bounds())))
    )
    payments = payments.withColumn("slot", _time_bucket(F.col("payment_time")))
    return (
        join_in_blocks(fees, payments, ["payment_reference", "slot"])
        .filter(F.col("payment_time").between(*_match_window_bounds()))
        .select(
            "fee_change_id",
            "payment_reference",
            "fee_amount",
            "payment_change_id",
            "merchant_id",
            lag,
        )
    )


def _apply_batch(warehouse: Warehouse, arrived: DataFrame) -> None:
    warehouse.ensure(SEEN_CHANGES, arrived.schema)
    warehouse.ensure(UNMATCHED_FEES, _select_fee_changes(arrived).schema)
    window_bounds = arrived.select(
        F.explode(F.array(*_match_window_bounds())).alias("time")
    )
    months = window_bounds.agg(F.collect_set(month_of(to_date_id("time")))).first()[0]
    seen_changes = warehouse.read(SEEN_CHANGES, months)
    new_fee_pairs = _join_fees_to_payments(
        _select_fee_changes(arrived),
        _select_payment_changes(seen_changes.unionByName(arrived)),
    )
    pairs = materialize(
        new_fee_pairs.unionByName(
            _join_fees_to_payments(
                _select_fee_changes(seen_changes), _select_payment_changes(arrived)
            )
        )
    )
    matched_fee_ids = pairs.select(
        "fee_change_id", F.lit(True).alias("matched")
    ).distinct()
    resolved_fees = warehouse.read(UNMATCHED_FEES).join(
        matched_fee_ids, "fee_change_id"
    )
    unmatched_updates = union_all(
        [
            resolved_fees,
            _select_fee_changes(arrived).join(
                matched_fee_ids, "fee_change_id", "left_anti"
            ),
        ]
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(SEEN_CHANGES, arrived),
        lambda: warehouse.append(MATCHED_PAIRS, pairs),
        lambda: warehouse.upsert(
            UNMATCHED_FEES, unmatched_updates, delete_if=F.col("matched").isNotNull()
        ),
    )


def read_current_matches(warehouse: Warehouse) -> DataFrame:
    """Return all matched pairs and the fee changes that are still unmatched."""
    return union_all(
        [
            warehouse.read(MATCHED_PAIRS),
            warehouse.read(UNMATCHED_FEES).drop("last_updated"),
        ]
    )


MATCH_FEES_JOB = StreamJob("match_fees", FEEDS, _read_stream, _apply_batch)
