"""Edge list for the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_number
from tillhouse.functions.statuses import is_p2p_transfer


def build_transfer_edges(transfers: DataFrame) -> DataFrame:
    """Return one edge (`sender`, `receiver`, `day` number) per completed P2P transfer between different wallets."""
    return transfers.filter(is_p2p_transfer()).select(
        F.col("from_wallet_id").alias("sender"),
        F.col("to_wallet_id").alias("receiver"),
        day_number("date_id").alias("day"),
    )
