"""Incremental load: stage changes, merge payments, merge fees, and only then advance the watermarks."""

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.statuses import is_not_deleted
from tillhouse.model import PAYMENTS, VERSION_COLUMNS, WATERMARKS
from tillhouse.operators.merge import first_per_key, split_matched
from tillhouse.operators.unions import union_all
from tillhouse.plans import watermarks
from tillhouse.plans.ids import append_with_ids
from tillhouse.plans.merges import (
    MergeRules,
    to_payment_rows,
    fee_merge,
    get_referenced_payments,
    plan_payment_merge,
    with_parent_payments,
)
from tillhouse.plans.staging import stage
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize, temporary_steps
from tillhouse.sources.feeds import FEE_FEED, PAYMENT_FEED, Deliveries
from tillhouse.sources.warehouse import Warehouse

# Orphan fees: the latest change per fee, if its parent payment was missing or deleted.
PARENTLESS_FEES = FEE_FEED.side_table("parentless")

LoadStep = Literal["payments", "fees"]


def load(
    warehouse: Warehouse,
    deliveries: Deliveries,
    stop_after: LoadStep | None = None,
    with_payments: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Load the delivered changes that are newer than their feed's watermark.

    Fact tables are published before the watermarks. The merges are idempotent, so a run that fails
    or ends at `stop_after` can safely be rerun. Nothing is dropped silently: see the feeds'
    `quarantine`, `skipped` and `parentless` tables. The `with_payments` callback receives the before
    and after images of the changed payments, and its writes are published together with them.
    """
    current_watermarks = watermarks.get_current_watermarks(warehouse)
    parents = None
    write_jobs = []
    staging_jobs = (
        partial(stage, warehouse, feed, changes, current_watermarks[feed])
        for feed, changes in deliveries.items()
    )
    with temporary_steps(warehouse.spark):
        run_concurrently(warehouse.spark, *staging_jobs)
        new_changes = {
            feed: warehouse.read(feed.table).filter(
                watermarks.is_after(current_watermarks[feed])
            )
            for feed in deliveries
        }
        if PAYMENT_FEED in new_changes:
            merge = plan_payment_merge(
                warehouse, new_changes[PAYMENT_FEED], new_changes.get(FEE_FEED)
            )
            write_jobs.append(
                (lambda: with_payments(merge.write(), merge.applied))
                if with_payments
                else merge.write
            )
            parents = merge.parents
        if FEE_FEED in new_changes and stop_after != "payments":
            write_jobs.append(
                partial(load_fees, warehouse, new_changes[FEE_FEED], parents)
            )
        run_concurrently(warehouse.spark, *write_jobs)
    warehouse.publish()
    if not stop_after:
        store_marks(warehouse, new_changes)
        warehouse.publish()


def reload_everything(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Reset both watermarks and reload, applying every delivered change unless a newer one is already loaded."""
    watermarks.get_current_watermarks(warehouse)
    warehouse.replace(WATERMARKS, watermarks.reset(warehouse.read(WATERMARKS)))
    warehouse.publish()
    load(warehouse, deliveries)


def store_marks(warehouse: Warehouse, processed_changes: Deliveries) -> None:
    """Advance each feed's watermark to its latest processed change, whether or not that change modified a row."""
    warehouse.replace(
        WATERMARKS, watermarks.advance(warehouse.read(WATERMARKS), processed_changes)
    )


def append_unseen_payments(warehouse: Warehouse, valid_changes: DataFrame) -> DataFrame:
    """Insert-only load: append the first non-delete change for each reference not yet in the fact table.

    Existing files are not rewritten and the watermark is ignored. Returns the appended payments.
    """
    incoming_payments = materialize(
        to_payment_rows(
            first_per_key(
                valid_changes.filter(is_not_deleted()), PAYMENT_FEED.table.key
            )
        )
    )
    _, new_payments = split_matched(
        warehouse.read(PAYMENTS).select("reference"), incoming_payments, ["reference"]
    )
    appended_payments = append_with_ids(
        warehouse, PAYMENTS, new_payments, ["change_id"]
    )
    warehouse.publish()
    return appended_payments


def recover_orphan_fees(warehouse: Warehouse) -> DataFrame:
    """Apply and return previously orphaned fee changes whose parent payment is now live."""
    warehouse.ensure(
        PARENTLESS_FEES, StructType.fromDDL(f"{FEE_FEED.table.schema}, cause string")
    )
    applied_changes = load_fees(
        warehouse, warehouse.read(PARENTLESS_FEES).drop("cause")
    )
    warehouse.publish()
    return applied_changes


def load_fees(
    warehouse: Warehouse,
    changes: DataFrame,
    parents: DataFrame | None = None,
    rules: MergeRules = MergeRules(),
) -> DataFrame:
    """Merge one change per fee with a live parent payment, store the rest as orphans, and return the applied changes."""
    parents = (
        get_referenced_payments(changes, warehouse.read(PAYMENTS))
        if parents is None
        else parents
    )
    classified_fees = materialize(with_parent_payments(changes, parents))
    merge, _ = run_concurrently(
        warehouse.spark,
        partial(
            fee_merge,
            warehouse,
            classified_fees.filter("cause IS NULL").drop("cause"),
            rules,
        ),
        partial(keep_parentless, warehouse, classified_fees.drop("payment_id")),
    )
    merge.write()
    return merge.applied


def keep_parentless(warehouse: Warehouse, judged: DataFrame) -> None:
    """Update the orphan fee table from classified changes, where a null `cause` means the parent payment is live."""
    warehouse.ensure(PARENTLESS_FEES, judged.schema)
    # Keep the latest change per fee. On ties, prefer incoming rows to stored ones, and matched rows to orphans.
    combined_df = union_all(
        [
            warehouse.read(PARENTLESS_FEES),
            judged.withColumn("is_placed", F.col("cause").isNull()),
        ]
    )
    latest_change = F.max_by(
        F.struct(judged.columns), F.struct(*VERSION_COLUMNS, "is_placed")
    ).alias("newest")
    orphan_fees = (
        combined_df.groupBy(*FEE_FEED.table.key)
        .agg(latest_change)
        .select("newest.*")
        .filter("cause IS NOT NULL")
    )
    warehouse.replace(PARENTLESS_FEES, orphan_fees)
