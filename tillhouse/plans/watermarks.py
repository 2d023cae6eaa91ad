"""Watermarks for incremental loads: the latest change timestamp that each load has processed."""

from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.dates import time_literal
from tillhouse.model import WATERMARKS
from tillhouse.operators.merge import upsert
from tillhouse.operators.unions import union_all
from tillhouse.sources.feeds import ALL_FEEDS, Deliveries, Feed
from tillhouse.sources.tables import create_literal_df
from tillhouse.sources.warehouse import Warehouse

# Default watermark for a load that has never run.
INITIAL_WATERMARK = datetime(1900, 1, 1)

# Names of the watermark snapshots taken before any load advances them and before the first streaming load.
FIRST, STREAM_START = "first", "stream"


def read_watermarks(watermarks: DataFrame) -> dict[Feed, datetime]:
    """Collect each feed's watermark. The two values are used as literals to enable predicate pushdown."""
    stored = dict(
        watermarks.filter(
            F.col("process_name").isin([feed.process for feed in ALL_FEEDS])
        ).collect()
    )
    return {feed: stored.get(feed.process) or INITIAL_WATERMARK for feed in ALL_FEEDS}


def get_watermark_snapshot(warehouse: Warehouse, snapshot: str) -> dict[Feed, datetime]:
    """Return the named snapshot, creating it from the current watermarks on first access."""
    if f"mark.{snapshot}.{ALL_FEEDS[0].process}" not in warehouse.counters:
        get_current_watermarks(warehouse, snapshot)
    return {
        feed: datetime.fromisoformat(
            warehouse.counters[f"mark.{snapshot}.{feed.process}"]
        )
        for feed in ALL_FEEDS
    }


def get_current_watermarks(
    warehouse: Warehouse, *snapshots: str
) -> dict[Feed, datetime]:
    """Return the current watermarks, saving them as `FIRST` and each named snapshot unless it already exists."""
    feed_watermarks = read_watermarks(warehouse.read(WATERMARKS))
    for snapshot, (feed, watermark) in product(
        [FIRST, *snapshots], feed_watermarks.items()
    ):
        warehouse.counters.setdefault(
            f"mark.{snapshot}.{feed.process}", watermark.isoformat()
        )
    return feed_watermarks


def clear_watermark_snapshots(warehouse: Warehouse) -> None:
    """Clear the `FIRST` and `STREAM_START` snapshots. Call when the watermark table is replaced from an export."""
    for snapshot, feed in product([FIRST, STREAM_START], ALL_FEEDS):
        warehouse.counters.pop(f"mark.{snapshot}.{feed.process}", None)


def stored_watermark(watermarks: DataFrame, feed: Feed) -> Column:
    """Return a feed's `last_run_at` as a scalar subquery, which is null if the feed has no watermark."""
    return (
        watermarks.filter(F.col("process_name") == feed.process)
        .select("last_run_at")
        .scalar()
    )


def is_after(watermark: datetime) -> Column:
    """Check whether a change is newer than the watermark. An equal timestamp counts as already loaded."""
    return F.col("last_updated") > time_literal(watermark)


def advance(watermarks: DataFrame, processed: Deliveries) -> DataFrame:
    """Return the watermark table advanced to each feed's latest processed change. Watermarks never decrease."""
    timestamps = (
        df.select(F.lit(feed.process), "last_updated").toDF(*WATERMARKS.columns)
        for feed, df in processed.items()
    )
    return (
        union_all([watermarks, *timestamps])
        .groupBy("process_name")
        .agg(F.max("last_run_at").alias("last_run_at"))
    )


def reset(watermarks: DataFrame) -> DataFrame:
    """Return the watermark table with both feeds' watermarks set to null, as if they had never been loaded."""
    null_watermarks = create_literal_df(
        watermarks.sparkSession,
        WATERMARKS,
        [(feed.process, None) for feed in ALL_FEEDS],
    )
    return upsert(watermarks, null_watermarks, WATERMARKS.key)


def summarize_progress(watermarks: DataFrame, valid_changes: Deliveries) -> DataFrame:
    """Return each process's old and advanced watermarks, with counts of distinct new and skipped changes."""
    feed_watermarks = read_watermarks(watermarks)
    counts = (
        changes.select("change_id", "last_updated")
        .distinct()
        .agg(
            F.lit(feed.process).alias("process_name"),
            F.max(F.when(is_after(feed_watermarks[feed]), F.col("last_updated"))).alias(
                "last_run_at"
            ),
            F.count_if(is_after(feed_watermarks[feed])).alias("new_changes"),
            F.count_if(~is_after(feed_watermarks[feed])).alias("skipped_changes"),
        )
        for feed, changes in valid_changes.items()
    )
    return (
        union_all([watermarks.withColumn("old_run_at", F.col("last_run_at")), *counts])
        .groupBy("process_name")
        .agg(
            F.max("old_run_at").alias("old_run_at"),
            F.max("last_run_at").alias("last_run_at"),
            coalesce_zero(F.max("new_changes")).alias("new_changes"),
            coalesce_zero(F.max("skipped_changes")).alias("skipped_changes"),
        )
    )
