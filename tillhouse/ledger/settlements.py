"""Compute, record and reconcile merchant settlements and payables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of
from tillhouse.functions.dates import day_number
from tillhouse.functions.money import as_total, total
from tillhouse.functions.statuses import is_approved, is_paid
from tillhouse.model import FEES, PAYMENTS, SETTLEMENTS
from tillhouse.operators.children import with_fees
from tillhouse.operators.unions import union_all
from tillhouse.plans.ids import append_with_ids, last_id
from tillhouse.sources.warehouse import Warehouse

ACCOUNT_KEYS = ["merchant_id", "currency_id"]
AMOUNT_COLUMNS = ["gross_amount", "total_fees", "net_amount"]

# Reference prefixes that distinguish rows written by this module from those of the payout system.
SETTLED, CORRECTED = "SETTLED", "CORRECTED"
LAST_CUTOFF = f"{SETTLEMENTS.name}.last_cutoff"
PERIOD_AFTER = f"{SETTLEMENTS.name}.period_after"


def compute_settlements(
    payments: DataFrame, fees: DataFrame, after: int, cutoff: int
) -> DataFrame:
    """Sum gross, fees and net per merchant and currency for approved payments dated in (`after`, `cutoff`]."""
    due_payments = payments.filter(
        is_approved() & (F.col("date_id") > after) & (F.col("date_id") <= cutoff)
    )
    return (
        with_fees(due_payments, fees)
        .groupBy(F.lit(cutoff).alias("date_id"), *ACCOUNT_KEYS)
        .agg(
            total("amount").alias("gross_amount"),
            total("fee_total").alias("total_fees"),
            total(F.col("amount") - F.col("fee_total")).alias("net_amount"),
        )
    )


def record_settlements(warehouse: Warehouse, after: int, cutoff: int) -> DataFrame:
    """Append a period's settlements to the fact table as pending and return the stored rows.

    The period starts after the later of `after` and this job's last cutoff, so no payment is settled
    twice. Rerunning with a settled cutoff is a no-op; any other cutoff within a settled period raises
    ValueError. If a sum overflows its column type, the job fails and stores nothing.
    """
    after = max(after, warehouse.counters.get(LAST_CUTOFF, after))
    if cutoff > after:
        _append_pending(
            warehouse, _compute_amounts_due(warehouse, after, cutoff), SETTLED
        )
        warehouse.counters |= {LAST_CUTOFF: cutoff, f"{PERIOD_AFTER}.{cutoff}": after}
        warehouse.publish()
    elif (
        cutoff < after
        and _read_recorded_settlements(warehouse, cutoff, SETTLED).isEmpty()
    ):
        raise ValueError(
            f"payments up to {after} are settled already, so the cutoff cannot be {cutoff}"
        )
    return _read_recorded_settlements(warehouse, cutoff, SETTLED)


def record_corrections(warehouse: Warehouse, cutoff: int) -> DataFrame:
    """Append corrections for changes loaded into a settled period and return all its stored corrections.

    An account gets one pending row if the period's payments and fees now differ from its settlement
    plus earlier corrections; a negative amount is a clawback. The operation is append-only and
    idempotent. Raises ValueError if `cutoff` was not settled by `record_settlements`.
    """
    if (after := warehouse.counters.get(f"{PERIOD_AFTER}.{cutoff}")) is None:
        raise ValueError(f"no period has been settled with the cutoff {cutoff}")
    reversals = _read_recorded_settlements(
        warehouse, cutoff, SETTLED, CORRECTED
    ).withColumns({name: -F.col(name) for name in AMOUNT_COLUMNS})
    corrections = (
        union_all([_compute_amounts_due(warehouse, after, cutoff), reversals])
        .groupBy("date_id", *ACCOUNT_KEYS)
        .agg(*(total(name).alias(name) for name in AMOUNT_COLUMNS))
        .filter("gross_amount != 0 OR total_fees != 0")
    )
    # Include the last settlement id so successive corrections to an account get unique references.
    _append_pending(
        warehouse, corrections, f"{CORRECTED}/{last_id(warehouse, SETTLEMENTS)}"
    )
    warehouse.publish()
    return _read_recorded_settlements(warehouse, cutoff, CORRECTED)


def _compute_amounts_due(warehouse: Warehouse, after: int, cutoff: int) -> DataFrame:
    return compute_settlements(
        warehouse.read_days(PAYMENTS, after, cutoff),
        warehouse.read(FEES),
        after,
        cutoff,
    )


def _read_recorded_settlements(
    warehouse: Warehouse, cutoff: int, *prefixes: str
) -> DataFrame:
    has_prefix = any_of(
        F.col("settlement_reference").startswith(f"{prefix}/") for prefix in prefixes
    )
    return warehouse.read(SETTLEMENTS).filter((F.col("date_id") == cutoff) & has_prefix)


def _append_pending(warehouse: Warehouse, amounts: DataFrame, prefix: str) -> None:
    reference = F.concat_ws("/", F.lit(prefix), "date_id", *ACCOUNT_KEYS)
    pending_settlements = amounts.withColumns(
        {"settlement_status": F.lit("pending"), "settlement_reference": reference}
    )
    append_with_ids(warehouse, SETTLEMENTS, pending_settlements, ACCOUNT_KEYS)


def reconcile_settlements(
    settlements: DataFrame, payments: DataFrame, fees: DataFrame
) -> DataFrame:
    """Return payouts that do not match the approved payments and fees since the previous payout.

    Payouts and payments are netted per account and day first. Days are then assigned to payouts with
    a window that has at most one row per day in each partition, which avoids a range join.
    """
    payouts = settlements.filter(F.col("settlement_status") != "failed")
    amount = F.col("amount")
    fee_total = F.col("fee_total")
    negated_payments = with_fees(payments.filter(is_approved()), fees).withColumns(
        {
            "gross_amount": -amount,
            "total_fees": -fee_total,
            "net_amount": fee_total - amount,
        }
    )
    measures = {
        "settlement_rows": F.count("settlement_id"),
        "payments": F.count("payment_id"),
        "gross_diff": total("gross_amount"),
        "fees_diff": total("total_fees"),
        "net_diff": total("net_amount"),
    }
    lookahead_window = Window.partitionBy(ACCOUNT_KEYS).orderBy(F.desc("date_id"))
    next_payout_date = F.min(
        F.when(F.col("settlement_rows") > 0, F.col("date_id"))
    ).over(lookahead_window)
    return (
        union_all([payouts, negated_payments])
        .groupBy(*ACCOUNT_KEYS, "date_id")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .withColumn("date_id", next_payout_date)
        .dropna(subset=["date_id"])
        .groupBy(*ACCOUNT_KEYS, "date_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter("gross_diff != 0 or fees_diff != 0 or net_diff != 0")
    )


def merchant_payable_ledger(
    payments: DataFrame, fees: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Sum approved payments, fees and payouts per account and day, with the running payable balance in `owed`."""
    entries = [
        payments.filter(is_approved()),
        fees.join(payments.select("payment_id", *ACCOUNT_KEYS), "payment_id"),
        settlements.filter(is_paid()),
    ]
    running_window = Window.partitionBy(ACCOUNT_KEYS).orderBy("date_id")
    return (
        union_all(entries)
        .groupBy(*ACCOUNT_KEYS, "date_id")
        .agg(
            total("amount").alias("gross"),
            total("fee_amount").alias("fees"),
            total("net_amount").alias("paid_out"),
        )
        .withColumn(
            "owed",
            as_total(
                F.sum(F.col("gross") - F.col("fees") - F.col("paid_out")).over(
                    running_window
                )
            ),
        )
    )


def unsettled_payment_aging(
    payments: DataFrame, settlements: DataFrame, as_of: int
) -> DataFrame:
    """Sum each account's approved payments after its last paid payout and up to `as_of` by aging bucket."""
    as_of_filter = F.col("date_id") <= as_of
    last_payouts = (
        settlements.filter(is_paid() & as_of_filter)
        .groupBy(ACCOUNT_KEYS)
        .agg(F.max("date_id").alias("last_paid_date_id"))
    )
    age_days = day_number(F.lit(as_of)) - day_number("date_id")
    return (
        payments.filter(is_approved() & as_of_filter)
        .groupBy(*ACCOUNT_KEYS, "date_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
        .join(last_payouts, ACCOUNT_KEYS, "left")
        .filter(
            F.col("last_paid_date_id").isNull()
            | (F.col("date_id") > F.col("last_paid_date_id"))
        )
        .groupBy(*ACCOUNT_KEYS, "last_paid_date_id")
        .agg(
            F.sum("payments").alias("payments"),
            total("amount", age_days <= 7).alias("up_to_7_days"),
            total("amount", age_days.between(8, 31)).alias("up_to_31_days"),
            total("amount", age_days > 31).alias("older"),
            F.max(age_days).alias("oldest_days"),
        )
    )
