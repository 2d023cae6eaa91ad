"""Backfill many batches at once, with the same result as loading them sequentially but at lower cost.

This is not equivalent to loading them as one combined batch. A change that arrives after a batch with newer
changes is skipped, a payment inserted by one batch and deleted by another is retained as reversed, and a
fee change applies only if its payment was live as of that batch.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero, record
from tillhouse.functions.dates import seconds_between, time_literal
from tillhouse.functions.statuses import is_not_deleted
from tillhouse.model import PAYMENTS
from tillhouse.operators.constraints import is_valid_row
from tillhouse.operators.merge import change_version, latest_per_key
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.unions import union_all
from tillhouse.plans.loads import keep_parentless, store_marks
from tillhouse.plans.merges import (
    MergeRules,
    fee_merge,
    get_referenced_payments,
    plan_payment_merge,
)
from tillhouse.plans.staging import get_rejected_changes, set_aside
from tillhouse.plans.watermarks import get_current_watermarks
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize, temporary_steps
from tillhouse.sources.feeds import (
    FEE_FEED,
    PAYMENT_FEED,
    Deliveries,
    Feed,
    validate_changes,
    filter_valid_changes,
)
from tillhouse.sources.warehouse import Warehouse


def with_batch_watermark(valid_changes: DataFrame, start: datetime) -> DataFrame:
    """Add `mark`, the watermark each change's batch would start from if batches were loaded sequentially.

    A load advances the watermark to its latest change timestamp, so it can be derived without running
    any loads: it is the maximum timestamp of all earlier batches, or `start` if that is later.
    """
    batch_max_times = valid_changes.groupBy("batch_no").agg(
        F.max("last_updated").alias("newest")
    )
    batch_watermarks = (
        OrderedGroups.of(batch_max_times, [], ["batch_no"])
        .max_before(mark="newest")
        .rows
    )
    return valid_changes.join(
        batch_watermarks.select(
            "batch_no", F.greatest("mark", time_literal(start)).alias("mark")
        ),
        "batch_no",
    )


def feed_lateness(watermarked_changes: DataFrame) -> DataFrame:
    """Return each batch's distinct change count, late count (at or before `mark`) and maximum lateness in seconds."""
    seconds_late = seconds_between("last_updated", "mark")
    return (
        watermarked_changes.select("batch_no", "change_id", "last_updated", "mark")
        .distinct()
        .groupBy("batch_no", "mark")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(seconds_late >= 0).alias("late_changes"),
            coalesce_zero(F.max(F.when(seconds_late >= 0, seconds_late))).alias(
                "max_seconds_late"
            ),
        )
    )


def replay_batches(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Backfill payments, and also fees if `deliveries` includes the fee feed."""
    watermarks = get_current_watermarks(warehouse)
    staging_jobs = (
        partial(_select_latest_per_batch, warehouse, feed, df, watermarks[feed])
        for feed, df in deliveries.items()
    )
    with temporary_steps(warehouse.spark):
        changes_by_feed = dict(
            zip(deliveries, run_concurrently(warehouse.spark, *staging_jobs))
        )
        payments_before = warehouse.read(PAYMENTS)
        final_changes = _get_final_changes(
            changes_by_feed[PAYMENT_FEED], PAYMENT_FEED
        ).drop("last_tombstone")
        plan_payment_merge(
            warehouse, final_changes, rules=MergeRules(insert_if=F.col("ever_live"))
        ).write()
        if FEE_FEED in changes_by_feed:
            classified_fees = materialize(
                _with_orphan_causes(
                    changes_by_feed[FEE_FEED],
                    changes_by_feed[PAYMENT_FEED],
                    payments_before,
                )
            )
            run_concurrently(
                warehouse.spark,
                partial(
                    _replay_fees,
                    warehouse,
                    classified_fees.filter("cause IS NULL").drop("cause"),
                ),
                partial(keep_parentless, warehouse, classified_fees),
            )
        store_marks(warehouse, changes_by_feed)
    # Publish atomically, because a retry must start from the original payments.
    warehouse.publish()


def _select_latest_per_batch(
    warehouse: Warehouse, feed: Feed, changes: DataFrame, start: datetime
) -> DataFrame:
    """Write invalid and late changes to the feed's side tables; return the latest remaining change per key and batch."""
    checked_changes = materialize(validate_changes(warehouse, feed, changes))
    watermarked_changes = with_batch_watermark(
        checked_changes.filter(is_valid_row()), start
    )
    is_on_time = F.col("last_updated") > F.col("mark")
    rejected_changes = get_rejected_changes(
        feed,
        union_all([checked_changes.filter(~is_valid_row()), watermarked_changes]),
        is_on_time,
    )
    on_time_changes = (
        filter_valid_changes(watermarked_changes, feed).filter(is_on_time).drop("mark")
    )
    latest_changes, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            latest_per_key(on_time_changes, [*feed.table.key, "batch_no"])
        ),
        lambda: set_aside(warehouse, rejected_changes),
    )
    return latest_changes


def _get_final_changes(batch_changes: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's latest change, whether it had any non-delete change, and its latest tombstone."""
    per_key = batch_changes.groupBy(*feed.table.key).agg(
        F.max_by(F.struct("*"), change_version()).alias("last"),
        F.bool_or(is_not_deleted()).alias("ever_live"),
        F.max_by(F.struct("*"), F.when(~is_not_deleted(), change_version())).alias(
            "last_tombstone"
        ),
    )
    return materialize(per_key.select("last.*", "ever_live", "last_tombstone"))


def _with_orphan_causes(
    fee_changes: DataFrame, payment_changes: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add `cause` to fee changes, set when the parent payment was missing or deleted as of the fee's batch."""
    existing_payments = materialize(get_referenced_payments(fee_changes, payments))
    payment_events = payment_changes.select(
        "payment_reference", "batch_no", "is_deleted"
    )
    # Nulls sort first, so the existing payment precedes all batches, and a batch's payment precedes its fees.
    events = union_all([existing_payments, payment_events, fee_changes])
    is_fee = F.col("fee_type").isNotNull()
    timeline = OrderedGroups.of(
        events, ["payment_reference"], ["batch_no", "fee_type"]
    ).running_max(
        payment=F.when(~is_fee, record(batch_no="batch_no", live=is_not_deleted())),
        has_payment=F.when(~is_fee, F.col("payment_id").isNotNull() | is_not_deleted()),
    )
    cause = F.when(F.col("has_payment"), "deleted_payment").otherwise("missing_payment")
    is_orphan = ~F.col("payment.live").eqNullSafe(True)
    return timeline.rows.filter(is_fee).select(
        *FEE_FEED.table.columns, F.when(is_orphan, cause).alias("cause")
    )


def _replay_fees(warehouse: Warehouse, counted: DataFrame) -> None:
    """Apply fee deletes from all batches, then upsert the latest changes, which may reinsert a deleted fee as a new row."""
    parents = warehouse.read(PAYMENTS).select(
        F.col("reference").alias("payment_reference"), "payment_id"
    )
    final_changes = materialize(
        _get_final_changes(counted, FEE_FEED).join(parents, "payment_reference")
    )
    fee_merge(
        warehouse,
        final_changes.filter("last_tombstone IS NOT NULL").select(
            "payment_id", "last_tombstone.*"
        ),
    ).write()
    fee_merge(
        warehouse, final_changes.filter(is_not_deleted()).drop("last_tombstone")
    ).write()
