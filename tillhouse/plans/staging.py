"""Validate and deduplicate raw change feeds into staging tables with one valid row per key."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model import Table
from tillhouse.operators.constraints import NULL, TOO_LONG, UNKNOWN_KEY, is_valid_row
from tillhouse.operators.merge import latest_per_key
from tillhouse.plans.watermarks import is_after
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize, release_materialized
from tillhouse.sources.feeds import (
    Deliveries,
    Feed,
    validate_changes,
    filter_valid_changes,
)
from tillhouse.sources.warehouse import Warehouse


def get_rejected_changes(
    feed: Feed, validated: DataFrame, in_time: Column
) -> dict[Table, DataFrame]:
    """Map a feed's side tables to rejected changes: invalid ones with their violations, and valid but late ones."""
    return {
        feed.side_table("quarantine"): validated.filter(~is_valid_row()).select(
            *feed.table.columns, "faults"
        ),
        feed.side_table("skipped"): filter_valid_changes(validated, feed)
        .filter(~in_time)
        .select(feed.table.columns),
    }


def set_aside(warehouse: Warehouse, additions: Mapping[Table, DataFrame]) -> None:
    """Append changes to side tables, deduplicating on `change_id` so redeliveries and reruns are idempotent.

    The changes remain there until a retry processes them.
    """

    def filter_new_changes(table: Table, changes: DataFrame) -> DataFrame:
        deduped = changes.dropDuplicates(["change_id"])
        return (
            deduped.join(warehouse.read(table), "change_id", "left_anti")
            if warehouse.has(table)
            else deduped
        )

    warehouse.append_each(
        {
            table: filter_new_changes(table, changes)
            for table, changes in additions.items()
        }
    )


def stage(
    warehouse: Warehouse, feed: Feed, changes: DataFrame, mark: datetime | None = None
) -> None:
    """Overwrite a feed's staging table with the latest valid change per key, and quarantine invalid changes.

    If `mark`, the watermark of the upcoming load, is given, also record valid changes at or before it as skipped.
    """
    validated = materialize(validate_changes(warehouse, feed, changes))
    run_concurrently(
        warehouse.spark,
        partial(
            set_aside,
            warehouse,
            get_rejected_changes(
                feed, validated, is_after(mark) if mark else F.lit(True)
            ),
        ),
        partial(
            warehouse.replace,
            feed.table,
            latest_per_key(filter_valid_changes(validated, feed), feed.table.key),
        ),
    )
    release_materialized(validated)


def reload_staging(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Overwrite and publish the staging tables of the delivered feeds."""
    run_concurrently(
        warehouse.spark,
        *(
            partial(stage, warehouse, feed, changes)
            for feed, changes in deliveries.items()
        )
    )
    warehouse.publish()


def summarize_batch_validation(validated: DataFrame) -> DataFrame:
    """Count each batch's rows by violation type and flag batches with no violations as accepted."""
    counts = validated.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.array_contains("faults", NULL)).alias("null_rows"),
        F.count_if(F.array_contains("faults", TOO_LONG)).alias("long_rows"),
        F.count_if(F.array_contains("faults", UNKNOWN_KEY)).alias("unknown_key_rows"),
        F.count_if(~is_valid_row()).alias("unsound_rows"),
    )
    return counts.withColumn("accepted", F.col("unsound_rows") == 0)


def gate(warehouse: Warehouse, feed: Feed, changes: DataFrame) -> DataFrame:
    """Accept or reject each batch as a whole, like a database statement, and return the validation summary.

    Fully valid batches are written to the feed's `ready` table. The others are written in full to its
    `refused` table, where `faults` identifies the invalid rows.
    """
    validated = materialize(validate_changes(warehouse, feed, changes))
    batch_summary = materialize(summarize_batch_validation(validated))
    flagged = validated.join(batch_summary.select("batch_no", "accepted"), "batch_no")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            feed.side_table("ready"), flagged.filter("accepted").select(changes.columns)
        ),
        lambda: warehouse.replace(
            feed.side_table("refused"),
            flagged.filter("not accepted").select(validated.columns),
        ),
    )
    return batch_summary.select(F.lit(feed.table.name).alias("table_name"), "*")
