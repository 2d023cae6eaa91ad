"""Wallet ledger entries derived from payments and transfers. Currencies are never converted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import explode_structs, record
from tillhouse.functions.money import as_total, total
from tillhouse.functions.statuses import is_approved, is_completed
from tillhouse.operators.ordered import OrderedGroups

# This order determines how a statement sorts entries within a day.
TRANSFER_IN, PAYMENT, TRANSFER_OUT = ENTRY_TYPES = [
    "transfer_in",
    "payment",
    "transfer_out",
]


def build_transfer_entries(transfers: DataFrame) -> DataFrame:
    """Explode each completed transfer into a credit to the receiver and a debit to the sender."""
    entry_legs = explode_structs(
        record(wallet_id="to_wallet_id", entry_type=F.lit(TRANSFER_IN), delta="amount"),
        record(
            wallet_id="from_wallet_id",
            entry_type=F.lit(TRANSFER_OUT),
            delta=-F.col("amount"),
        ),
    )
    return transfers.filter(is_completed()).select(
        "date_id", F.col("transfer_id").alias("source_id"), entry_legs
    )


def build_wallet_entries(payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union approved payments and completed transfers into wallet entries. `delta` is negative for outflows."""
    payment_entries = payments.filter(is_approved()).select(
        "date_id",
        F.col("payment_id").alias("source_id"),
        "wallet_id",
        F.lit(PAYMENT).alias("entry_type"),
        (-F.col("amount")).alias("delta"),
    )
    return payment_entries.unionByName(build_transfer_entries(transfers))


def wallet_transfer_flows(transfers: DataFrame) -> DataFrame:
    """Sum the inflow and outflow of completed transfers per wallet and day."""
    is_inflow = F.col("entry_type") == TRANSFER_IN
    return (
        build_transfer_entries(transfers)
        .groupBy("wallet_id", "date_id")
        .agg(
            total("delta", is_inflow).alias("inflow"),
            total(-F.col("delta"), ~is_inflow).alias("outflow"),
        )
    )


def build_wallet_statements(payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each wallet's entries with line numbers and a running total.

    Clearing wallets appear in every deposit and withdrawal, so the data is too skewed for a
    window partitioned by wallet.
    """
    entries = build_wallet_entries(payments, transfers).withColumn(
        "place", F.array_position(F.lit(ENTRY_TYPES), F.col("entry_type"))
    )
    ordered_entries = OrderedGroups.of(
        entries, ["wallet_id"], ["date_id", "place", "source_id"]
    )
    return ordered_entries.running_sum(line_no=F.lit(1), balance="delta").rows.select(
        "wallet_id",
        "line_no",
        "date_id",
        "entry_type",
        "source_id",
        "delta",
        as_total("balance").alias("running_total"),
    )
