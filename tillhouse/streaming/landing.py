"""Streaming readers for change feed files in the landing zone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import epoch_seconds, from_epoch_seconds
from tillhouse.model import Table

EVENT_TIME_COLUMN = "event_time"


@dataclass(frozen=True)
class LandingZone:
    """Directory that receives change feeds as Parquet files in `<folder>/stg_payment` and `<folder>/stg_fees`.

    Data can arrive arbitrarily late, so streams set no event-time watermark and still process late rows.
    `max_batch_bytes` splits a backlog into micro-batches.
    """

    folder: str
    max_batch_bytes: int = 256 * 2**30

    def path(self, table: Table) -> str:
        return f"{self.folder.rstrip('/')}/{table.name}"

    def changes(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a change feed as a stream using its declared schema."""
        reader = spark.readStream.schema(table.schema).option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        return reader.parquet(self.path(table))

    def with_event_time(self, changes: DataFrame) -> DataFrame:
        """Add an event-time column from `last_updated`, read as UTC so windows ignore the session time zone."""
        return changes.withColumn(
            EVENT_TIME_COLUMN, F.timestamp_seconds(epoch_seconds("last_updated"))
        )

    def first_arrivals(self, changes: DataFrame, *feed_columns: str) -> DataFrame:
        """Add event time and deduplicate by `change_id`. `feed_columns` identify the feed in a combined stream."""
        return self.with_event_time(changes).dropDuplicates(
            [*feed_columns, "change_id"]
        )


def window_start() -> Column:
    """Convert the start of an event-time `window` back to the timestamp type of `last_updated`."""
    return from_epoch_seconds(F.unix_seconds("window.start"))
