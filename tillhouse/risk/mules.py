"""Money mule detection based on fan-in and rapid pass-through transfer patterns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import explode_structs, record
from tillhouse.functions.dates import day_number, from_day_number
from tillhouse.functions.money import total
from tillhouse.functions.statuses import is_p2p_transfer
from tillhouse.operators.ordered import OrderedGroups


def pass_through_wallets(
    transfers: DataFrame, within_days: int = 2, min_percent: int = 90
) -> DataFrame:
    """Count and sum the inbound transfers that were forwarded, per wallet and currency.

    A transfer counts as forwarded if, within `within_days`, the recipient sends `min_percent` to 100
    percent of its amount in one transfer to anyone other than the original sender.

    Joining a wallet's inbound and outbound transfers would be quadratic. Instead, both are sorted
    together by amount, and each inbound transfer is compared with the largest outbound transfer that
    does not exceed it. If that went back to the sender, the largest to another counterparty is used.
    """
    day = day_number("date_id")
    is_inbound = F.col("received")
    transfer_legs = explode_structs(
        record(
            wallet_id="to_wallet_id",
            partner="from_wallet_id",
            day=day,
            received=F.lit(True),
        ),
        *(
            record(
                wallet_id="from_wallet_id",
                partner="to_wallet_id",
                day=day - delay,
                received=F.lit(False),
            )
            for delay in range(within_days + 1)
        ),
    )
    entries = transfers.filter(is_p2p_transfer() & (F.col("amount") > 0)).select(
        "transfer_id", "currency_id", "amount", transfer_legs
    )
    counterparty_differs = F.col("last_sent.partner") != F.col("partner")
    ordered_entries = (
        OrderedGroups.of(
            entries,
            ["wallet_id", "currency_id", "day"],
            ["amount", "received", "partner", "transfer_id"],
        )
        .max_before(last_sent=F.when(~is_inbound, F.struct("amount", "partner")))
        .running_max(
            runner_up=F.when(
                ~is_inbound & counterparty_differs, F.col("last_sent.amount")
            )
        )
    )
    forwarded_amount = F.when(
        counterparty_differs, F.col("last_sent.amount")
    ).otherwise(F.col("runner_up"))
    is_forwarded = forwarded_amount * 100 >= F.col("amount") * min_percent
    return (
        ordered_entries.rows.filter(is_inbound)
        .groupBy("wallet_id", "currency_id")
        .agg(
            F.count("*").alias("received_cnt"),
            F.count_if(is_forwarded).alias("passed_cnt"),
            total("amount", is_forwarded).alias("passed_amount"),
        )
        .filter(F.col("passed_cnt") > 0)
    )


def fan_in_wallets(
    transfers: DataFrame, window_days: int = 7, min_senders: int = 4
) -> DataFrame:
    """Find wallets with at least `min_senders` distinct senders within `window_days`.

    The result has each wallet's peak sender count and the first date it was reached.

    The sliding distinct count is a running sum of +1/-1 events, which avoids collecting sets of senders.
    Each transfer opens an interval that closes after `window_days` or at the sender's next transfer
    to that wallet, whichever comes first.
    """
    day = F.col("day")
    next_transfer_day = F.lead("day").over(
        Window.partitionBy("wallet_id", "sender").orderBy("day")
    )
    return (
        transfers.filter(is_p2p_transfer())
        .select("to_wallet_id", "from_wallet_id", day_number("date_id"))
        .toDF("wallet_id", "sender", "day")
        .distinct()
        .withColumn("until", F.least(day + window_days, next_transfer_day))
        .select(
            "wallet_id",
            explode_structs(
                record(day=day, step=F.lit(1)), record(day="until", step=F.lit(-1))
            ),
        )
        .groupBy("wallet_id", "day")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "senders",
            F.sum("step").over(Window.partitionBy("wallet_id").orderBy("day")),
        )
        .groupBy("wallet_id")
        .agg(
            F.max("senders").alias("peak_senders"),
            from_day_number(F.max_by(day, F.struct("senders", -day))).alias(
                "peak_date_id"
            ),
        )
        .filter(F.col("peak_senders") >= min_senders)
    )
