"""Windowed counts over the payment feed. Spark holds the aggregation state, and updated counts are upserted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_date_id
from tillhouse.functions.money import rate
from tillhouse.functions.statuses import is_declined, is_not_deleted
from tillhouse.model import PAYMENT_CHANGES, Layout, Table
from tillhouse.operators.joins import join_group_summary
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import EVENT_TIME_COLUMN, LandingZone, window_start
from tillhouse.streaming.runner import StreamJob

HOURLY_METRICS = Table("hourly_declines", key=("hour_start", "payment_method_id"))
VELOCITY_ALERTS = Table(
    "wallet_velocity_alerts",
    key=("wallet_id", "window_start"),
    layout=Layout("date_id"),
)

VELOCITY_WINDOW = "10 minutes"
VELOCITY_SLIDE = "5 minutes"
VELOCITY_THRESHOLD = 5


def _compute_hourly_metrics(spark: SparkSession, landing: LandingZone) -> DataFrame:
    """Compute the change count, decline count and decline rate per clock hour and payment method."""
    changes = (
        landing.changes(spark, PAYMENT_CHANGES)
        .filter(is_not_deleted())
        .dropna(subset=["last_updated"])
    )
    return (
        landing.first_arrivals(
            changes.select("change_id", "last_updated", "payment_method_id", "status")
        )
        .groupBy(F.window(EVENT_TIME_COLUMN, "1 hour"), "payment_method_id")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(is_declined()).alias("declined_cnt"),
        )
        .select(
            window_start().alias("hour_start"),
            "payment_method_id",
            "changes",
            "declined_cnt",
            rate("declined_cnt", "changes").alias("decline_rate"),
        )
    )


def _compute_velocity_alerts(spark: SparkSession, landing: LandingZone) -> DataFrame:
    """Return the sliding windows in which a wallet has at least `VELOCITY_THRESHOLD` distinct payments.

    Streaming does not support distinct counts, so each payment is deduplicated to one row per window, plus
    a `declined` row if it has a decline in that window. This also spreads a hot wallet's state across partitions.
    """
    changes = landing.changes(spark, PAYMENT_CHANGES).filter(is_not_deleted())
    declined_flags = F.when(is_declined(), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return (
        landing.with_event_time(
            changes.dropna(subset=["wallet_id", "payment_reference", "last_updated"])
        )
        .withColumn("declined", F.explode(declined_flags))
        .select(
            "wallet_id",
            F.window(EVENT_TIME_COLUMN, VELOCITY_WINDOW, VELOCITY_SLIDE),
            "payment_reference",
            "declined",
        )
        .dropDuplicates()
        .groupBy("wallet_id", "window")
        .agg(
            F.count_if(~F.col("declined")).alias("payments"),
            F.count_if("declined").alias("declined_payments"),
        )
        .filter(F.col("payments") >= VELOCITY_THRESHOLD)
        .select(
            "wallet_id",
            window_start().alias("window_start"),
            "payments",
            "declined_payments",
            to_date_id(window_start()).alias("date_id"),
        )
    )


def _write_hourly_metrics(warehouse: Warehouse, revised: DataFrame) -> None:
    """Upsert by overwriting the table, which has only a few rows per hour. Key matching is null-safe."""
    warehouse.ensure(HOURLY_METRICS, revised.schema)
    unchanged = join_group_summary(
        warehouse.read(HOURLY_METRICS), revised, HOURLY_METRICS.key, "left_anti"
    )
    warehouse.replace(HOURLY_METRICS, unchanged.unionByName(revised))


def _upsert_velocity_alerts(warehouse: Warehouse, revised: DataFrame) -> None:
    warehouse.ensure(VELOCITY_ALERTS, revised.schema)
    warehouse.upsert(VELOCITY_ALERTS, revised)


HOURLY_DECLINES_JOB = StreamJob(
    "hourly_declines",
    (PAYMENT_CHANGES,),
    _compute_hourly_metrics,
    _write_hourly_metrics,
    "update",
)
WALLET_VELOCITY_JOB = StreamJob(
    "wallet_velocity",
    (PAYMENT_CHANGES,),
    _compute_velocity_alerts,
    _upsert_velocity_alerts,
    "update",
)
