"""Incrementally maintain the daily approval report by applying per-payment count deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import record, array_of_matches
from tillhouse.functions.dates import time_literal, date_id_to_date
from tillhouse.functions.statuses import (
    is_approved,
    is_not_deleted,
    status_after_change,
)
from tillhouse.model import PAYMENT_CHANGES, PAYMENTS, VERSION_COLUMNS, Layout, Table
from tillhouse.operators.merge import is_newer_than, latest_per_key
from tillhouse.operators.unions import union_all
from tillhouse.plans.watermarks import is_after, get_watermark_snapshot
from tillhouse.reports.published import daily_approval_counts, with_approval_rate
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feeds import PAYMENT_FEED, validate_changes, filter_valid_changes
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import LandingZone
from tillhouse.streaming.runner import StreamJob

LIVE_APPROVAL_RATE = Table("live_approval_rate", key=("full_date",))

# Tracks how each payment reference is counted. This job owns the table, so fact loads do not affect it.
LIVE_APPROVAL_PAYMENTS = Table(
    "live_approval_payments",
    key=PAYMENT_CHANGES.key,
    layout=Layout(cluster_by=PAYMENT_CHANGES.key),
)


def _read_stream(spark: SparkSession, landing: LandingZone) -> DataFrame:
    return landing.changes(spark, PAYMENT_CHANGES)


def _initialize_report(warehouse: Warehouse) -> DataFrame:
    """Seed the state table from the payment fact table and return the initial daily counts."""
    payments = warehouse.read(PAYMENTS)
    initial_state = {"is_stored": F.lit(True), "counts": F.lit(True)}
    initial_state |= {
        "last_updated": time_literal(None),
        "change_id": F.lit(None).cast("bigint"),
    }
    keyed_payments = payments.dropna(subset="reference").selectExpr(
        "reference AS payment_reference", "date_id", "status"
    )
    warehouse.replace(LIVE_APPROVAL_PAYMENTS, keyed_payments.withColumns(initial_state))
    return daily_approval_counts(payments)


def _apply_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    watermark = get_watermark_snapshot(warehouse, APPROVAL_RATE_JOB.name)[PAYMENT_FEED]
    report = (
        warehouse.read(LIVE_APPROVAL_RATE)
        if warehouse.has(LIVE_APPROVAL_RATE)
        else _initialize_report(warehouse)
    )
    valid_changes = filter_valid_changes(
        validate_changes(warehouse, PAYMENT_FEED, batch.filter(is_after(watermark))),
        PAYMENT_FEED,
    )
    changes = valid_changes.select(
        *LIVE_APPROVAL_PAYMENTS.key,
        *VERSION_COLUMNS,
        "date_id",
        status_after_change().alias("status"),
        "is_deleted"
    )
    latest_changes = materialize(
        latest_per_key(changes, LIVE_APPROVAL_PAYMENTS.key), warehouse.spark
    )
    previous_state = warehouse.read(LIVE_APPROVAL_PAYMENTS).join(
        latest_changes, "payment_reference", "left_semi"
    )
    # A tombstone is counted (as a reversed payment) only if the payment was seeded from the fact table.
    is_stored = F.col("previous.is_stored").eqNullSafe(True)
    updates = materialize(
        latest_changes.join(
            previous_state.select("payment_reference", F.struct("*").alias("previous")),
            "payment_reference",
            "left",
        )
        .filter(is_newer_than(F.col("previous")))
        .withColumns({"is_stored": is_stored, "counts": is_stored | is_not_deleted()})
    )
    updated_counts = (
        union_all([report, _compute_count_deltas(updates)])
        .groupBy("full_date")
        .agg(
            F.sum("approved_cnt").alias("approved_cnt"),
            F.sum("total_cnt").alias("total_cnt"),
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            LIVE_APPROVAL_RATE,
            with_approval_rate(updated_counts.filter(F.col("total_cnt") > 0)),
        ),
        lambda: warehouse.upsert(LIVE_APPROVAL_PAYMENTS, updates.drop("previous")),
    )


def _compute_count_deltas(updates: DataFrame) -> DataFrame:
    """Emit +1 for each new payment version and -1 for the one it replaces, skipping uncounted versions."""
    addition = record(date_id="date_id", status="status", total_cnt=F.lit(1))
    retraction = record(
        date_id="previous.date_id", status="previous.status", total_cnt=F.lit(-1)
    )
    return (
        updates.select(
            F.inline(
                array_of_matches(
                    [
                        (F.col("counts"), addition),
                        (F.col("previous.counts"), retraction),
                    ]
                )
            )
        )
        .withColumn("full_date", date_id_to_date("date_id"))
        .withColumn(
            "approved_cnt", F.when(is_approved(), F.col("total_cnt")).otherwise(0)
        )
    )


APPROVAL_RATE_JOB = StreamJob(
    "approval_rate", (PAYMENT_CHANGES,), _read_stream, _apply_batch, stateful=False
)
