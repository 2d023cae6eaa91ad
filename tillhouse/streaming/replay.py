"""Replay exported change feeds through a streaming job for backfills or testing."""

from functools import partial
from itertools import pairwise

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.unions import union_all
from tillhouse.plans.setup import open_warehouse
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.tables import read_tables_as_dict
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.landing import LandingZone
from tillhouse.streaming.runner import StreamJob


def replay(
    job: StreamJob, spark: SparkSession, export_dir: str, num_deliveries: int = 3
) -> Warehouse:
    """Replay an export's complete, unmodified feeds in `batch_no` ranges and return the resulting warehouse.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    warehouse_dir = open_warehouse(spark, export_dir).root
    landing = LandingZone(new_scratch_path(spark, "landing"))
    feeds = read_tables_as_dict(spark, export_dir, job.feeds)
    batch_range = (
        union_all(feeds.values()).agg(F.min("batch_no"), F.max("batch_no")).first()
    )
    min_batch, max_batch = (bound or 0 for bound in batch_range)
    bounds = [
        min_batch + (max_batch + 1 - min_batch) * i // num_deliveries
        for i in range(num_deliveries + 1)
    ]
    for start, end in pairwise(bounds):
        in_delivery = F.col("batch_no").between(start, end - 1)
        writers = {
            landing.path(table): changes.filter(in_delivery).write.mode("append")
            for table, changes in feeds.items()
        }
        run_concurrently(
            spark, *(partial(writer.parquet, path) for path, writer in writers.items())
        )
        job.start(spark, landing, warehouse_dir).awaitTermination()
    return Warehouse(spark, warehouse_dir)
