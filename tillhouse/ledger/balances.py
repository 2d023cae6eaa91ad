"""Wallet balances derived from and reconciled against snapshots.

A wallet has at most one snapshot per day, and entries are aggregated by day before windowing, so
each window partition has at most one row per calendar day regardless of wallet activity.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.dates import (
    day_number,
    explode_day_range,
    from_day_number,
    month_number,
    month_of,
    to_date_id,
    date_id_to_date,
)
from tillhouse.functions.money import as_total, total
from tillhouse.ledger.movements import PAYMENT, build_wallet_entries
from tillhouse.model import MONEY, Layout, Table
from tillhouse.operators.joins import with_latest_before
from tillhouse.operators.unions import union_all

ROLLED_BALANCES = Table(
    "wallet_balance_rolled",
    key=("wallet_id", "date_id"),
    layout=Layout(month_of="date_id"),
)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the `date_id` and `ending_balance` of each wallet's latest snapshot."""
    return snapshots.groupBy("wallet_id").agg(
        F.max("date_id").alias("date_id"),
        F.max_by("ending_balance", "date_id").alias("ending_balance"),
    )


def _forward_fill(df: DataFrame, window: WindowSpec, end_date_id: Column) -> DataFrame:
    """Forward-fill each row daily until the next row in its window, or through `end_date_id` for the last row."""
    end_day = F.coalesce(
        F.lead(day_number("date_id")).over(window) - 1, day_number(end_date_id)
    )
    filled = df.withColumn("until", end_day).withColumn(
        "day", explode_day_range(day_number("date_id"), "until")
    )
    return filled.withColumn("date_id", from_day_number("day")).drop("until", "day")


def roll_forward(
    snapshots: DataFrame, payments: DataFrame, transfers: DataFrame, end_date_id: int
) -> DataFrame:
    """Compute each wallet's daily balance after its latest snapshot, with and without transfers.

    Balances are computed only for days with entries. Inactive days are forward-filled afterwards,
    so most output rows are never shuffled.
    """
    opening_balances = get_latest_snapshots(snapshots).withColumnRenamed(
        "ending_balance", "opening"
    )
    entries = build_wallet_entries(payments, transfers).filter(
        F.col("date_id") > opening_balances.agg(F.min("date_id")).scalar()
    )
    wallet_window = Window.partitionBy("wallet_id").orderBy("date_id")
    balances = (
        union_all([opening_balances.withColumn("opened", F.col("date_id")), entries])
        .filter(F.col("date_id") <= end_date_id)
        .groupBy("wallet_id", "date_id")
        .agg(
            F.max("opened").alias("opened"),
            # Snapshots are taken at end of day, so they already include that day's entries.
            F.coalesce(
                F.max("opening"), total("delta", F.col("entry_type") == PAYMENT)
            ).alias("by_payments"),
            F.coalesce(F.max("opening"), total("delta")).alias("by_everything"),
        )
        .withColumn("opened", F.max("opened").over(wallet_window))
        .dropna(subset=["opened"])
        .select(
            "wallet_id",
            "date_id",
            "opened",
            F.sum("by_payments").over(wallet_window).alias("ending_balance"),
            F.sum("by_everything").over(wallet_window).alias("balance_with_transfers"),
        )
    )
    return (
        _forward_fill(balances, wallet_window, F.lit(end_date_id))
        .filter(F.col("date_id") > F.col("opened"))
        .withColumn("available_balance", F.col("ending_balance"))
        .select(
            "wallet_id",
            "date_id",
            "ending_balance",
            "available_balance",
            "balance_with_transfers",
        )
    )


def find_balance_discrepancies(
    snapshots: DataFrame, payments: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Find snapshots whose balance change since the previous snapshot does not match the entries between them."""
    wallet_window = Window.partitionBy("wallet_id").orderBy("date_id")

    def diff_from_previous(column: str) -> Column:
        return as_total(F.col(column) - F.lag(column).over(wallet_window))

    return (
        union_all([snapshots, build_wallet_entries(payments, transfers)])
        .groupBy("wallet_id", "date_id")
        .agg(
            F.max("ending_balance").alias("ending_balance"),
            total("delta").alias("moved"),
        )
        .withColumn("moved", F.sum("moved").over(wallet_window))
        .dropna(subset=["ending_balance"])
        .select(
            "wallet_id",
            "date_id",
            F.lag("date_id").over(wallet_window).alias("previous_date_id"),
            diff_from_previous("ending_balance").alias("recorded_change"),
            diff_from_previous("moved").alias("expected_change"),
        )
        .withColumn("unexplained", F.col("recorded_change") - F.col("expected_change"))
        .filter(F.col("unexplained") != 0)
    )


def wallet_float_by_day(snapshots: DataFrame, wallets: DataFrame) -> DataFrame:
    """Compute total customer funds per currency and day, using each wallet's last known balance.

    To avoid generating a row per wallet per day, each snapshot contributes its delta from the
    previous snapshot, and a running sum over the days reconstructs the totals.
    """
    measures = {
        "wallets": F.lit(1),
        "ending_total": as_total("ending_balance"),
        "available_total": as_total("available_balance"),
        "overdrawn_wallets": (F.col("ending_balance") < 0).cast("int"),
    }
    wallet_window = Window.partitionBy("wallet_id").orderBy("date_id")
    currency_window = Window.partitionBy("currency_id").orderBy("date_id")
    deltas = {
        name: value - coalesce_zero(F.lag(value).over(wallet_window))
        for name, value in measures.items()
    }
    totals = (
        snapshots.withColumns(deltas)
        .join(wallets.select("wallet_id", "currency_id"), "wallet_id", "left")
        .groupBy("currency_id", "date_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({name: F.sum(name).over(currency_window) for name in measures})
    )
    return _forward_fill(
        totals, currency_window, snapshots.agg(F.max("date_id")).scalar()
    )


def average_daily_balances(snapshots: DataFrame) -> DataFrame:
    """Compute days with a known balance, average and minimum balance, and overdrawn days per wallet and month.

    A snapshot is valid until the next one; a wallet's latest is valid through the table's last date.
    Each is weighted by the days it covers in a month instead of being exploded into daily rows.
    """
    start_date = date_id_to_date("date_id")
    month_start = F.col("month")
    next_snapshot_date = F.lead(start_date).over(
        Window.partitionBy("wallet_id").orderBy("date_id")
    )
    end_date = F.coalesce(
        next_snapshot_date - 1,
        snapshots.agg(date_id_to_date(F.max("date_id"))).scalar(),
    )
    months_spanned = month_number(month_of(to_date_id("end"))) - month_number(
        month_of("date_id")
    )
    days = F.col("days")
    balance = F.col("ending_balance")
    return (
        snapshots.withColumn("end", end_date)
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), months_spanned)))
        .withColumn("month", F.add_months(F.trunc(start_date, "month"), "months_on"))
        .withColumn(
            "days",
            F.datediff(
                F.least("end", F.last_day(month_start)),
                F.greatest(start_date, month_start),
            )
            + 1,
        )
        .groupBy("wallet_id", month_of(to_date_id(month_start)).alias("month_id"))
        .agg(
            F.sum(days).alias("days"),
            (F.sum(balance * days) / F.sum(days)).cast(MONEY).alias("average_balance"),
            F.min(balance).alias("lowest_balance"),
            F.sum(F.when(balance < 0, days).otherwise(0)).alias("overdrawn_days"),
        )
    )


def balance_before_payment(payments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each payment to its wallet's latest available balance from an earlier day, and flag sufficient funds."""
    return with_latest_before(
        payments, snapshots.drop("ending_balance"), ["wallet_id"], "snapshot"
    ).select(
        "payment_id",
        "amount",
        "status",
        F.col("snapshot.date_id").alias("snapshot_date_id"),
        "snapshot.available_balance",
        (F.col("snapshot.available_balance") >= F.col("amount")).alias("covered"),
    )


def find_dormant_wallets(
    wallets: DataFrame,
    payments: DataFrame,
    transfers: DataFrame,
    snapshots: DataFrame,
    as_of: int,
    min_idle_days: int = 90,
) -> DataFrame:
    """Return active wallets with no entries for at least `min_idle_days` on `as_of`, with their latest balance."""
    is_within_cutoff = F.col("date_id") <= as_of
    entries_by_wallet = (
        build_wallet_entries(payments, transfers)
        .filter(is_within_cutoff)
        .groupBy("wallet_id")
    )
    idle_days = day_number(F.lit(as_of)) - day_number(
        F.coalesce("last_activity_date_id", "opened_date_id")
    )
    return (
        wallets.filter(F.col("wallet_status") == "active")
        .join(
            entries_by_wallet.agg(F.max("date_id").alias("last_activity_date_id")),
            "wallet_id",
            "left",
        )
        .withColumn("idle_days", idle_days)
        .filter(F.col("idle_days") >= min_idle_days)
        .join(
            get_latest_snapshots(snapshots.filter(is_within_cutoff)),
            "wallet_id",
            "left",
        )
        .withColumnRenamed("ending_balance", "last_balance")
        .select(
            "wallet_id",
            "customer_id",
            "last_activity_date_id",
            "idle_days",
            "last_balance",
        )
    )
