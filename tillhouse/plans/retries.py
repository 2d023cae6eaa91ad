"""Retry changes that earlier loads quarantined or skipped as late-arriving.

Each held change is revalidated against the current dimensions and applied unless the warehouse has a
newer version. Rows never written by a change are treated as current as of the initial watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.statuses import is_not_deleted
from tillhouse.model import PAYMENTS
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.merge import change_version, is_newer_than, latest_per_key
from tillhouse.operators.unions import union_all
from tillhouse.plans.loads import load_fees
from tillhouse.plans.merges import MergeRules, read_existing_keys, plan_payment_merge
from tillhouse.plans.staging import get_rejected_changes
from tillhouse.plans.watermarks import FIRST, is_after, get_watermark_snapshot
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize, temporary_steps
from tillhouse.sources.feeds import (
    FEE_FEED,
    PAYMENT_FEED,
    Feed,
    validate_changes,
    filter_valid_changes,
)
from tillhouse.sources.warehouse import Warehouse

# Audit table of every payment change resolved by a retry, with its `outcome`.
RETRIED_PAYMENTS = PAYMENT_FEED.side_table("retried")


def retry_payments(warehouse: Warehouse) -> DataFrame:
    """Retry held payment changes without advancing the watermark. Return every change ever retried, with its `outcome`.

    The outcome is the first match among: 'unsound' (still invalid, so it stays in quarantine),
    'superseded' (an equal or newer version exists), 'stale' (older than the initially loaded payment),
    'ignored' (a tombstone with no matching payment), 'inserted' and 'updated'.
    """
    with temporary_steps(warehouse.spark):
        held_changes = _revalidate_held_changes(warehouse, PAYMENT_FEED)
        resolved_changes = materialize(
            _with_outcomes(warehouse, filter_valid_changes(held_changes, PAYMENT_FEED))
        )
        warehouse.ensure(RETRIED_PAYMENTS, resolved_changes.schema)
        newly_resolved = resolved_changes.join(
            warehouse.read(RETRIED_PAYMENTS), "change_id", "left_anti"
        )
        latest_changes = resolved_changes.filter(
            "outcome IN ('ignored', 'inserted', 'updated')"
        )
        run_concurrently(
            warehouse.spark,
            lambda: plan_payment_merge(warehouse, latest_changes).write(),
            lambda: warehouse.append(RETRIED_PAYMENTS, newly_resolved),
            lambda: _retain_invalid_changes(warehouse, PAYMENT_FEED, held_changes),
        )
    warehouse.publish()
    invalid_changes = warehouse.read(PAYMENT_FEED.side_table("quarantine")).withColumn(
        "outcome", F.lit("unsound")
    )
    return warehouse.read(RETRIED_PAYMENTS).unionByName(invalid_changes.drop("faults"))


def retry_fees(warehouse: Warehouse) -> DataFrame:
    """Retry held fee changes without advancing the watermark and return those that were applied.

    Changes that are still invalid stay in quarantine. Those with no active payment are recorded as orphans.
    """
    held_changes = _revalidate_held_changes(warehouse, FEE_FEED)
    latest_changes = materialize(
        latest_per_key(filter_valid_changes(held_changes, FEE_FEED), FEE_FEED.table.key)
    )
    applied_changes = load_fees(
        warehouse,
        latest_changes,
        rules=MergeRules(as_of=get_watermark_snapshot(warehouse, FIRST)[FEE_FEED]),
    )
    _retain_invalid_changes(warehouse, FEE_FEED, held_changes)
    warehouse.publish()
    return applied_changes


def _revalidate_held_changes(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Deduplicate skipped and quarantined changes by `change_id` and recompute their validation errors."""
    skipped_table = feed.side_table("skipped")
    quarantine_table = feed.side_table("quarantine")
    warehouse.ensure(skipped_table, StructType.fromDDL(feed.table.schema))
    warehouse.ensure(
        quarantine_table,
        StructType.fromDDL(f"{feed.table.schema}, faults array<string>"),
    )
    held_changes = warehouse.read(skipped_table).unionByName(
        warehouse.read(quarantine_table).drop("faults")
    )
    return materialize(
        validate_changes(warehouse, feed, held_changes.dropDuplicates(["change_id"]))
    )


def _retain_invalid_changes(
    warehouse: Warehouse, feed: Feed, held_changes: DataFrame
) -> None:
    rejected_changes = get_rejected_changes(feed, held_changes, in_time=F.lit(True))
    warehouse.append_each(rejected_changes, replacing=rejected_changes)


def _with_outcomes(warehouse: Warehouse, valid_changes: DataFrame) -> DataFrame:
    existing = read_existing_keys(warehouse, PAYMENTS).withColumnRenamed(
        "reference", "payment_reference"
    )
    is_stored = F.col("is_row").isNotNull()
    reference_summary = (
        union_all(
            [
                existing.join(
                    valid_changes.select("payment_reference").distinct(),
                    "payment_reference",
                    "left_semi",
                ),
                valid_changes,
            ]
        )
        .groupBy("payment_reference")
        .agg(
            F.max(F.when(is_stored, change_version())).alias("stored"),
            F.max(F.when(~is_stored, change_version())).alias("newest_held"),
            F.bool_or(F.col("is_row").eqNullSafe(True)).alias("has_payment"),
        )
    )
    is_unversioned_payment = F.col("has_payment") & F.col("stored.change_id").isNull()
    outcome = (
        F.when(
            (change_version() < F.col("newest_held")) | ~is_newer_than(F.col("stored")),
            "superseded",
        )
        .when(
            is_unversioned_payment
            & ~is_after(get_watermark_snapshot(warehouse, FIRST)[PAYMENT_FEED]),
            "stale",
        )
        .when(F.col("has_payment"), "updated")
        .when(is_not_deleted(), "inserted")
        .otherwise("ignored")
    )
    return join_group_summary(
        valid_changes, reference_summary, ["payment_reference"]
    ).select(*valid_changes.columns, outcome.alias("outcome"))
