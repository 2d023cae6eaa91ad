"""Entry points that replay an export's feeds through each streaming job and return its final result.

To run a job against a live landing zone instead, call its `start` method.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.statuses import is_not_deleted
from tillhouse.model import FEES, PAYMENT_STATE_COLUMNS, PAYMENTS
from tillhouse.plans.ids import stored_id
from tillhouse.sources.tables import read_table
from tillhouse.streaming import (
    approvals,
    arrivals,
    fee_matching,
    loads,
    monitors,
    sessions,
)
from tillhouse.streaming.replay import replay


def stream_load_payments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the payment feed into the fact table and return non-deleted payments. `stored_id` is null for new ones."""
    active_payments = (
        replay(loads.LOAD_PAYMENTS_JOB, spark, export_dir)
        .read(PAYMENTS)
        .filter(is_not_deleted())
    )
    return active_payments.select(
        stored_id(PAYMENTS, read_table(spark, export_dir, PAYMENTS)),
        "reference",
        *PAYMENT_STATE_COLUMNS
    )


def stream_loads(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load payments and fees, holding each fee until its payment arrives. Return the fees of non-deleted payments."""
    warehouse = replay(loads.LOAD_PAYMENTS_AND_FEES_JOB, spark, export_dir)
    active_payments = (
        warehouse.read(PAYMENTS)
        .filter(is_not_deleted())
        .select("payment_id", "reference", "status")
    )
    return active_payments.join(warehouse.read(FEES), "payment_id").select(
        stored_id(PAYMENTS, read_table(spark, export_dir, PAYMENTS)).alias(
            "stored_payment_id"
        ),
        "reference",
        "status",
        stored_id(FEES, read_table(spark, export_dir, FEES)).alias("stored_fee_id"),
        "fee_type",
        "date_id",
        "fee_amount",
    )


def stream_approval_rate(spark: SparkSession, export_dir: str) -> DataFrame:
    """Maintain the daily approval report as payments are inserted, updated, moved between dates or reversed."""
    return (
        replay(approvals.APPROVAL_RATE_JOB, spark, export_dir)
        .read(approvals.LIVE_APPROVAL_RATE)
        .orderBy("full_date")
    )


def stream_archive_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Archive every payment change, valid or not, exactly once despite duplicate deliveries."""
    archive = replay(arrivals.ARCHIVE_CHANGES_JOB, spark, export_dir).read(
        arrivals.ARCHIVE
    )
    return archive.select(
        "change_id",
        "batch_no",
        "payment_reference",
        "amount",
        "status",
        "last_updated",
        "is_deleted",
    )


def stream_restricted_payments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Alert on approvals for a blocked wallet, an unverified customer or a merchant that is not onboarded."""
    return replay(arrivals.RESTRICTED_PAYMENTS_JOB, spark, export_dir).read(
        arrivals.RESTRICTED_ALERTS
    )


def stream_hourly_declines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Maintain hourly counts and the decline rate for each payment method."""
    return replay(monitors.HOURLY_DECLINES_JOB, spark, export_dir).read(
        monitors.HOURLY_METRICS
    )


def stream_wallet_velocity(spark: SparkSession, export_dir: str) -> DataFrame:
    """Alert when a wallet makes five or more payments in a ten-minute window, a sign of card testing."""
    return (
        replay(monitors.WALLET_VELOCITY_JOB, spark, export_dir)
        .read(monitors.VELOCITY_ALERTS)
        .drop("date_id")
    )


def stream_customer_sessions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Group each customer's changes into sessions and report each session's last payment status."""
    return sessions.read_current_sessions(
        replay(sessions.CUSTOMER_SESSIONS_JOB, spark, export_dir)
    )


def stream_match_fees(spark: SparkSession, export_dir: str) -> DataFrame:
    """Match fee changes to payment changes within an hour, including unmatched fee changes in the result."""
    return fee_matching.read_current_matches(
        replay(fee_matching.MATCH_FEES_JOB, spark, export_dir)
    )
