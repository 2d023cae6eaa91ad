"""Business predicates shared across jobs. String comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_approved() -> Column:
    """Match approved payments."""
    return F.col("status") == "approved"


def is_declined() -> Column:
    """Match declined payments."""
    return F.col("status") == "declined"


def is_purchase() -> Column:
    """Match payments that are not refunds."""
    return ~F.col("is_refund")


def is_not_deleted() -> Column:
    """Match payments that are not soft-deleted, or change records that are not tombstones."""
    return ~F.col("is_deleted").eqNullSafe(True)


def is_completed() -> Column:
    """Match completed transfers."""
    return F.col("status") == "completed"


def is_p2p_transfer() -> Column:
    """Match completed person-to-person transfers between two different wallets."""
    return (
        is_completed()
        & (F.col("transfer_type") == "p2p")
        & (F.col("from_wallet_id") != F.col("to_wallet_id"))
    )


def is_paid() -> Column:
    """Match settlements that were paid to the merchant."""
    return F.col("settlement_status") == "paid"


def status_after_change() -> Column:
    """Return the payment status after applying a change record; a tombstone marks the payment as reversed."""
    return F.when(is_not_deleted(), F.col("status")).otherwise("reversed")
