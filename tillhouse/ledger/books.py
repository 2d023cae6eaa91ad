"""The platform's double-entry general ledger, derived from the fact tables.

| event                      | debit            | credit           |
| -------------------------- | ---------------- | ---------------- |
| approved payment           | customer_funds   | merchant_payable |
| fee on a known payment     | merchant_payable | fee_revenue      |
| lost dispute, when closed  | merchant_payable | customer_funds   |
| paid settlement            | merchant_payable | bank             |
| completed deposit          | bank             | customer_funds   |
| completed withdrawal       | customer_funds   | bank             |

A negative amount, such as a refund, swaps the debit and credit accounts. Peer-to-peer transfers
stay within customer_funds and are not posted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import explode_structs, record
from tillhouse.functions.dates import month_of
from tillhouse.functions.money import total
from tillhouse.functions.statuses import is_approved, is_completed, is_paid
from tillhouse.operators.unions import union_all

BANK = "bank"
CUSTOMER_FUNDS = "customer_funds"
FEE_REVENUE = "fee_revenue"
MERCHANT_PAYABLE = "merchant_payable"


def trial_balance(
    payments: DataFrame,
    fees: DataFrame,
    disputes: DataFrame,
    settlements: DataFrame,
    transfers: DataFrame,
) -> DataFrame:
    """Return debits, credits and closing balance (cumulative debits minus credits) per account, currency and month."""
    payment_currencies = payments.select("payment_id", "currency_id")
    lost_disputes = disputes.filter(F.col("dispute_status") == "lost").dropna(
        subset=["closed_date_id"]
    )
    completed_transfers = transfers.filter(is_completed())
    postings = [
        _post_double_entry(
            payments.filter(is_approved()), "amount", CUSTOMER_FUNDS, MERCHANT_PAYABLE
        ),
        _post_double_entry(
            fees.join(payment_currencies, "payment_id"),
            "fee_amount",
            MERCHANT_PAYABLE,
            FEE_REVENUE,
        ),
        _post_double_entry(
            lost_disputes.join(payment_currencies, "payment_id"),
            "dispute_amount",
            MERCHANT_PAYABLE,
            CUSTOMER_FUNDS,
            "closed_date_id",
        ),
        _post_double_entry(
            settlements.filter(is_paid()), "net_amount", MERCHANT_PAYABLE, BANK
        ),
        _post_double_entry(
            completed_transfers.filter(F.col("transfer_type") == "deposit"),
            "amount",
            BANK,
            CUSTOMER_FUNDS,
        ),
        _post_double_entry(
            completed_transfers.filter(F.col("transfer_type") == "withdrawal"),
            "amount",
            CUSTOMER_FUNDS,
            BANK,
        ),
    ]
    running_window = Window.partitionBy("currency_id", "account").orderBy("month_id")
    return (
        union_all(postings)
        .groupBy("currency_id", "month_id", "account")
        .agg(total("debit").alias("debit"), total("credit").alias("credit"))
        .withColumn(
            "closing_balance",
            F.sum(F.col("debit") - F.col("credit")).over(running_window),
        )
    )


def _post_double_entry(
    events: DataFrame,
    amount_col: str,
    debit_account: str,
    credit_account: str,
    date_col: str = "date_id",
) -> DataFrame:
    amount = F.col(amount_col)
    monthly_totals = events.groupBy(
        "currency_id", month_of(date_col).alias("month_id")
    ).agg(
        total(amount, amount > 0).alias("forward"),
        total(-amount, amount < 0).alias("backward"),
    )
    entry_legs = explode_structs(
        record(account=F.lit(debit_account), debit="forward", credit="backward"),
        record(account=F.lit(credit_account), debit="backward", credit="forward"),
    )
    return monthly_totals.select("currency_id", "month_id", entry_legs)
