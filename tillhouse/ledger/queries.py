"""Entry points for the ledger jobs. `folder` is an export or warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ledger import balances, books, movements, refunds, settlements
from tillhouse.model import (
    BALANCES,
    DISPUTES,
    FEES,
    PAYMENTS,
    REPORTING_DAY,
    SETTLEMENTS,
    TRANSFERS,
    WALLETS,
)
from tillhouse.plans.loads import load
from tillhouse.plans.setup import open_warehouse
from tillhouse.sources.feeds import read_deliveries
from tillhouse.sources.tables import (
    read_table,
    read_tables,
    publish_table,
    warehouse_at,
)

# Default for the last settled date; jobs can override it with `after`.
SETTLED_THROUGH = 20250531


def build_settlements(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str | None = None,
    after: int = SETTLED_THROUGH,
    cutoff: int = REPORTING_DAY,
) -> DataFrame:
    """Settle the open period: record the gross, fees and net owed to each merchant in each currency."""
    recorded = settlements.record_settlements(
        open_warehouse(spark, export_dir, warehouse_dir), after, cutoff
    )
    return recorded.drop("settlement_status", "settlement_reference")


def settle_late_payments(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str | None = None,
    after: int = SETTLED_THROUGH,
    cutoff: int = REPORTING_DAY,
) -> DataFrame:
    """Load late-arriving feed data into a settled period and record each merchant's corrections.

    A period that is still open is settled first.
    """
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    settlements.record_settlements(warehouse, after, cutoff)
    load(warehouse, read_deliveries(spark, export_dir))
    return settlements.record_corrections(warehouse, cutoff).drop(
        "settlement_status", "settlement_reference"
    )


def reconcile_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Return recorded payouts that do not match the payments and fees they cover."""
    return settlements.reconcile_settlements(
        *read_tables(spark, folder, SETTLEMENTS, PAYMENTS, FEES)
    )


def merchant_payable_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily ledger of the balance payable to each merchant, net of fees and payouts."""
    return settlements.merchant_payable_ledger(
        *read_tables(spark, folder, PAYMENTS, FEES, SETTLEMENTS)
    )


def unsettled_payment_aging(
    spark: SparkSession, folder: str, as_of: int = REPORTING_DAY
) -> DataFrame:
    """Sum each merchant's payments since its last payout by aging bucket, to identify overdue payouts."""
    return settlements.unsettled_payment_aging(
        *read_tables(spark, folder, PAYMENTS, SETTLEMENTS), as_of
    )


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trial balance per currency for bank, customer funds, merchant payables and fee revenue."""
    return books.trial_balance(
        *read_tables(spark, folder, PAYMENTS, FEES, DISPUTES, SETTLEMENTS, TRANSFERS)
    )


def wallet_transfer_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the inflow and outflow of completed transfers per wallet and day."""
    return movements.wallet_transfer_flows(read_table(spark, folder, TRANSFERS))


def wallet_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wallet's payments and transfers with line numbers and a running total."""
    return movements.build_wallet_statements(
        *read_tables(spark, folder, PAYMENTS, TRANSFERS)
    )


def build_daily_balances(
    spark: SparkSession,
    folder: str,
    warehouse_dir: str | None = None,
    through: int = REPORTING_DAY,
) -> DataFrame:
    """Publish each wallet's daily balances, rolled forward from its latest snapshot up to `through`."""
    daily_balances = balances.roll_forward(
        *read_tables(spark, folder, BALANCES, PAYMENTS, TRANSFERS), through
    )
    return publish_table(
        warehouse_at(spark, warehouse_dir), balances.ROLLED_BALANCES, daily_balances
    )


def reconcile_wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Find balance changes between consecutive snapshots that do not match the wallet's payments and transfers."""
    return balances.find_balance_discrepancies(
        *read_tables(spark, folder, BALANCES, PAYMENTS, TRANSFERS)
    )


def wallet_float_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total customer funds held per currency and day."""
    return balances.wallet_float_by_day(*read_tables(spark, folder, BALANCES, WALLETS))


def average_daily_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wallet's time-weighted average balance per month, the basis for interest and overdraft charges."""
    return balances.average_daily_balances(read_table(spark, folder, BALANCES))


def balance_before_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment with its wallet's latest prior available balance and whether funds were sufficient."""
    return balances.balance_before_payment(
        *read_tables(spark, folder, PAYMENTS, BALANCES)
    )


def dormant_wallets(
    spark: SparkSession, folder: str, as_of: int = REPORTING_DAY
) -> DataFrame:
    """Return active wallets with no transactions for at least 90 days, along with their remaining balance."""
    return balances.find_dormant_wallets(
        *read_tables(spark, folder, WALLETS, PAYMENTS, TRANSFERS, BALANCES), as_of
    )


def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund to its most likely original purchase."""
    return refunds.match_refunds(read_table(spark, folder, PAYMENTS))
