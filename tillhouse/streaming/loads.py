"""Streaming loads for the payment and fee fact tables.

A batch load skips changes older than its advancing watermark. Streaming loads filter on their
initial watermark instead, so late changes are still applied. The version stored with each fact row
prevents a late change from overwriting a newer one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import WATERMARKS, Table
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.unions import union_all
from tillhouse.plans.merges import (
    MergeRules,
    fee_merge,
    plan_payment_merge,
    with_parent_payments,
)
from tillhouse.plans.staging import get_rejected_changes
from tillhouse.plans.watermarks import (
    STREAM_START,
    advance,
    is_after,
    get_watermark_snapshot,
)
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feeds import (
    ALL_FEEDS,
    FEE_FEED,
    PAYMENT_FEED,
    Deliveries,
    Feed,
    validate_changes,
    filter_valid_changes,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import LandingZone
from tillhouse.streaming.runner import StreamJob

HELD_FEES = FEE_FEED.side_table("held")
ANY_ORDER_RULES = MergeRules(any_order=True)


def _union_feeds(changes_by_feed: Deliveries) -> DataFrame:
    return union_all(
        changes.withColumn("process", F.lit(feed.process))
        for feed, changes in changes_by_feed.items()
    )


def _select_feed(changes: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    return changes.filter(F.col("process") == feed.process).select(
        *feed.table.columns, *extra_columns
    )


def _read_stream(
    feeds: Sequence[Feed], spark: SparkSession, landing: LandingZone
) -> DataFrame:
    """Union the feeds into one stream so each micro-batch can apply payments before fees."""
    return _union_feeds({feed: landing.changes(spark, feed.table) for feed in feeds})


def _apply_batch(feeds: Sequence[Feed], warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge valid changes. Append invalid and stale rows as is to their side tables, without reading those tables."""
    watermarks = get_watermark_snapshot(warehouse, STREAM_START)
    validated_batch = materialize(
        _union_feeds(
            {
                feed: validate_changes(warehouse, feed, _select_feed(batch, feed))
                for feed in feeds
            }
        ),
        warehouse.spark,
    )
    rejected, accepted = {}, {}
    for feed in feeds:
        feed_changes = _select_feed(validated_batch, feed, "faults")
        is_after_watermark = is_after(watermarks[feed])
        rejected |= get_rejected_changes(feed, feed_changes, is_after_watermark)
        accepted[feed] = filter_valid_changes(feed_changes, feed).filter(
            is_after_watermark
        )
    overwrites = {WATERMARKS: advance(warehouse.read(WATERMARKS), accepted)}
    write_side_tables = partial(_write_side_tables, warehouse, rejected, overwrites)
    if FEE_FEED not in accepted:
        latest_changes = materialize(
            latest_per_key(accepted[PAYMENT_FEED], PAYMENT_FEED.table.key)
        )
        run_concurrently(
            warehouse.spark,
            lambda: plan_payment_merge(
                warehouse, latest_changes, rules=ANY_ORDER_RULES
            ).write(),
            write_side_tables,
        )
        return

    warehouse.ensure(HELD_FEES, accepted[FEE_FEED].schema)
    pending_fees = accepted[FEE_FEED].unionByName(warehouse.read(HELD_FEES))
    payment_merge = plan_payment_merge(
        warehouse, accepted[PAYMENT_FEED], pending_fees, ANY_ORDER_RULES
    )

    def apply_fees() -> None:
        """Merge new and held fee changes whose payment exists and is not deleted. Hold the rest for retry."""
        fees_with_parents = materialize(
            with_parent_payments(
                latest_per_key(pending_fees, FEE_FEED.table.key), payment_merge.parents
            )
        )
        ready_fees = fees_with_parents.filter("cause IS NULL")
        rules = replace(ANY_ORDER_RULES, many_keys=payment_merge.has_many_keys)
        overwrites[HELD_FEES] = fees_with_parents.filter("cause IS NOT NULL").select(
            pending_fees.columns
        )
        run_concurrently(
            warehouse.spark,
            lambda: fee_merge(warehouse, ready_fees, rules).write(),
            write_side_tables,
        )

    run_concurrently(warehouse.spark, payment_merge.write, apply_fees)


def _write_side_tables(
    warehouse: Warehouse,
    added: Mapping[Table, DataFrame],
    rewritten: Mapping[Table, DataFrame],
) -> None:
    warehouse.append_each({**added, **rewritten}, replacing=rewritten)


def _build_load_job(name: str, feeds: Sequence[Feed]) -> StreamJob:
    tables = tuple(feed.table for feed in feeds)
    return StreamJob(
        name,
        tables,
        partial(_read_stream, feeds),
        partial(_apply_batch, feeds),
        stateful=False,
    )


LOAD_PAYMENTS_JOB = _build_load_job("load_payments", [PAYMENT_FEED])
LOAD_PAYMENTS_AND_FEES_JOB = _build_load_job("loads", ALL_FEEDS)
