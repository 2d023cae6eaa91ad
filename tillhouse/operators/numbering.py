"""Generate consecutive ids without the single-partition bottleneck of a global `row_number`."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize

RANGE, POSITION = "_range", "_position"


def assign_ids(
    df: DataFrame, order_by: Sequence[str], id_column: str, last_id: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at `last_id + 1`. The `order_by` columns must uniquely identify a row.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding partitions. The ids depend only on the row values, not on the input partitioning.
    """
    indexed_df = materialize(with_partition_positions(df, order_by))
    partition_sizes = dict(indexed_df.groupBy(RANGE).count().collect())
    return indexed_df.withColumn(
        id_column, id_from_position(partition_sizes, last_id)
    ).drop(RANGE, POSITION)


def with_partition_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's partition id (`RANGE`) and index within it (`POSITION`). An empty `order_by` skips the shuffle."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # `monotonically_increasing_id` stores the partition id in the upper bits and the row index in the lower 33.
    return df.withColumns(
        {
            RANGE: F.spark_partition_id(),
            POSITION: F.monotonically_increasing_id() % 2**33,
        }
    )


def id_from_position(partition_sizes: Mapping[int, int], last_id: int) -> Column:
    """Compute ids for the materialized output of `with_partition_positions`, given each partition's row count."""
    first_ids = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=last_id + 1,
    )
    return F.get(F.lit(list(first_ids)), RANGE) + F.col(POSITION)
