"""Archiving and alerting jobs that process each payment change once, on first arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import record, array_of_matches
from tillhouse.functions.statuses import is_approved, is_not_deleted
from tillhouse.model import CUSTOMERS, MERCHANTS, PAYMENT_CHANGES, WALLETS, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import LandingZone
from tillhouse.streaming.runner import StreamJob

ARCHIVE = Table("payment_change_archive", PAYMENT_CHANGES.fields, key=("change_id",))
RESTRICTED_ALERTS = Table("restricted_payment_alerts", key=("change_id", "rule"))

# Rule name -> (dimension table, status column, status required to allow a payment).
RESTRICTION_RULES = {
    "wallet": (WALLETS, "wallet_status", "active"),
    "customer": (CUSTOMERS, "kyc_status", "approved"),
    "merchant": (MERCHANTS, "onboarding_status", "approved"),
}


def _read_deduplicated_changes(spark: SparkSession, landing: LandingZone) -> DataFrame:
    return landing.first_arrivals(landing.changes(spark, PAYMENT_CHANGES)).select(
        ARCHIVE.columns
    )


def _append_to_archive(warehouse: Warehouse, changes: DataFrame) -> None:
    warehouse.append(ARCHIVE, changes)


def _read_approvals(spark: SparkSession, landing: LandingZone) -> DataFrame:
    approvals = landing.first_arrivals(
        landing.changes(spark, PAYMENT_CHANGES).filter(is_approved() & is_not_deleted())
    )
    return approvals.select(
        "change_id",
        "payment_reference",
        "amount",
        "wallet_id",
        "customer_id",
        "merchant_id",
    )


def _write_alerts(warehouse: Warehouse, approvals: DataFrame) -> None:
    """Append an alert per rule violation, using the current dimensions. A null or unknown ID is also a violation."""
    for dimension, status_column, _ in RESTRICTION_RULES.values():
        approvals = approvals.join(
            warehouse.read(dimension).select(*dimension.key, status_column),
            list(dimension.key),
            "left",
        )
    violations = array_of_matches(
        (
            ~F.col(status_column).eqNullSafe(required_status),
            record(rule=F.lit(rule), found_status=status_column),
        )
        for rule, (_, status_column, required_status) in RESTRICTION_RULES.items()
    )
    warehouse.append(
        RESTRICTED_ALERTS,
        approvals.select(
            "change_id", F.inline(violations), "payment_reference", "amount"
        ),
    )


ARCHIVE_CHANGES_JOB = StreamJob(
    "archive_changes",
    (PAYMENT_CHANGES,),
    _read_deduplicated_changes,
    _append_to_archive,
)
RESTRICTED_PAYMENTS_JOB = StreamJob(
    "restricted_payments", (PAYMENT_CHANGES,), _read_approvals, _write_alerts
)
