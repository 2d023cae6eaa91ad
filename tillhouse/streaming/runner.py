"""Run streaming jobs with exactly-once micro-batch writes to the warehouse."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import Table
from tillhouse.runtime import files
from tillhouse.runtime.scratch import materialize, temporary_steps
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import LandingZone


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's checkpoint is out of sync with the warehouse, which would skip or duplicate rows."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: `read` defines the stream over `feeds`, and `apply` writes each micro-batch to the warehouse.

    `stateful` indicates whether the query uses Spark's state store.
    """

    name: str
    feeds: tuple[Table, ...]
    read: Callable[[SparkSession, LandingZone], DataFrame]
    apply: Callable[[Warehouse, DataFrame], None]
    output_mode: str = "append"
    stateful: bool = True

    def start(
        self,
        spark: SparkSession,
        landing: LandingZone,
        warehouse_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Poll at `trigger_interval` if set, otherwise process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.read(spark, landing)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(partial(self._apply_once, spark, warehouse_dir))
            .option("checkpointLocation", self._checkpoint(warehouse_dir))
            .trigger(**trigger)
            .start()
        )

    def _checkpoint(self, warehouse_dir: str) -> str:
        return f"{warehouse_dir.rstrip('/')}/streams/{self.name}"

    def _apply_once(
        self, spark: SparkSession, warehouse_dir: str, batch: DataFrame, batch_id: int
    ) -> None:
        """Commit the batch ID together with the batch's writes, so a batch retried after a crash is skipped.

        Batch IDs restart at 0 with a new checkpoint, so the query ID must match as well.
        """
        warehouse = Warehouse(spark, warehouse_dir)
        batch_id_key = f"last_batch.{self.name}"
        query_id_key = f"query.{self.name}"
        query_id = json.loads(
            files.read_text(spark, f"{self._checkpoint(warehouse_dir)}/metadata")
        )["id"]
        last_batch_id = warehouse.counters.get(batch_id_key, -1)
        if warehouse.counters.setdefault(
            query_id_key, query_id
        ) != query_id or batch_id not in (last_batch_id, last_batch_id + 1):
            raise CheckpointMismatch(
                f"{warehouse.root} is at batch {last_batch_id} of query {warehouse.counters[query_id_key]}, "
                f"but its checkpoint offers batch {batch_id} of query {query_id}; restore the one that belongs to it"
            )
        with temporary_steps(spark):
            # Even a retried batch must be computed so Spark commits its state. It is read back in
            # the caller's session because stateful streams disable adaptive query execution.
            batch_df = materialize(batch, spark) if self.stateful else batch
            if batch_id > last_batch_id:
                self.apply(warehouse, batch_df)
                warehouse.counters[batch_id_key] = batch_id
                warehouse.publish()
