"""Customer sessionization that lets arbitrarily late changes extend or merge sessions.

Spark's session windows emit a session only after the watermark closes it, and drop rows that arrive later.
This job instead stores sessions in a table and merges each micro-batch into those within `MAX_GAP` of its changes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import epoch_seconds, to_date_id
from tillhouse.functions.statuses import is_declined, is_not_deleted
from tillhouse.model import PAYMENT_CHANGES, Layout, Table
from tillhouse.operators.unions import union_all
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import LandingZone
from tillhouse.streaming.runner import StreamJob

SESSIONS = Table(
    "customer_sessions",
    key=("customer_id", "session_start"),
    layout=Layout("end_date_id"),
)

# An inactivity gap longer than this starts a new session.
MAX_GAP = timedelta(minutes=30)


def _read_stream(spark: SparkSession, landing: LandingZone) -> DataFrame:
    """Read deduplicated payment changes as single-event sessions."""
    changes = (
        landing.changes(spark, PAYMENT_CHANGES)
        .filter(is_not_deleted())
        .dropna(subset=["customer_id", "last_updated"])
    )
    return landing.first_arrivals(
        changes.select("change_id", "customer_id", "last_updated", "status")
    ).select(
        "customer_id",
        F.col("last_updated").alias("session_start"),
        F.col("last_updated").alias("session_end"),
        F.lit(1).cast("bigint").alias("changes"),
        is_declined().eqNullSafe(True).cast("bigint").alias("declined_cnt"),
        F.struct("last_updated", "change_id", "status").alias("last_change"),
        to_date_id("last_updated").alias("end_date_id"),
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.withColumn("group", group_key)
        .groupBy("customer_id", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("changes").alias("changes"),
            F.sum("declined_cnt").alias("declined_cnt"),
            F.max("last_change").alias("last_change"),
            F.max("end_date_id").alias("end_date_id"),
        )
        .drop("group")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each customer's sessions that are at most `MAX_GAP` apart.

    Sessions that start in the same `MAX_GAP`-sized time bucket always merge. Pre-aggregating them
    limits the window function's input to one row per bucket, even for high-volume customers.
    """
    bucketed_sessions = _aggregate_sessions(
        sessions, F.floor(epoch_seconds("session_start") / MAX_GAP.total_seconds())
    )
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_sessions = bucketed_sessions.withColumn(
        "after_pause", F.col("session_start") > max_previous_end + F.lit(MAX_GAP)
    )
    return _aggregate_sessions(
        flagged_sessions, F.count_if("after_pause").over(customer_window)
    )


def _apply_batch(warehouse: Warehouse, arrived: DataFrame) -> None:
    warehouse.ensure(SESSIONS, arrived.schema)
    merge_bounds = arrived.groupBy("customer_id").agg(
        (F.min("session_start") - F.lit(MAX_GAP)).alias("reach_from"),
        (F.max("session_end") + F.lit(MAX_GAP)).alias("reach_to"),
    )
    candidate_sessions = materialize(
        warehouse.read(SESSIONS)
        # This filter is pushed down to the scan to avoid reading older sessions.
        .filter(
            F.col("session_end")
            >= arrived.agg(F.min("session_start") - F.lit(MAX_GAP)).scalar()
        )
        .join(merge_bounds, "customer_id")
        .filter(
            (F.col("session_end") >= F.col("reach_from"))
            & (F.col("session_start") <= F.col("reach_to"))
        )
        .select(arrived.columns)
    )
    # A stored session whose key is missing from the merged result is now part of another session, so delete it.
    combined_sessions = union_all(
        [
            merge_sessions(candidate_sessions.unionByName(arrived)).withColumn(
                "current", F.lit(True)
            ),
            candidate_sessions,
        ]
    )
    updates = combined_sessions.groupBy(*SESSIONS.key).agg(
        F.max(F.struct("current", *arrived.columns)).alias("row")
    )
    warehouse.upsert(
        SESSIONS, updates.select("row.*"), delete_if=F.col("current").isNull()
    )


def read_current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including each customer's open session."""
    columns = ["customer_id", "session_start", "session_end", "changes", "declined_cnt"]
    return warehouse.read(SESSIONS).select(
        *columns, F.col("last_change.status").alias("last_status")
    )


CUSTOMER_SESSIONS_JOB = StreamJob(
    "customer_sessions", (PAYMENT_CHANGES,), _read_stream, _apply_batch
)
