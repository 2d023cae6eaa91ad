"""Write data in a table's declared layout: monthly partitions, sorted files and Bloom filters."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_of
from tillhouse.model import Layout
from tillhouse.runtime import files

MONTH_PARTITION_COLUMN = "month_key"


def write_with_layout(
    df: DataFrame, path: str, layout: Layout, clustered: bool = False
) -> list[str]:
    """Write a DataFrame to a new directory and return the paths of the data files.

    Set `clustered` to skip the shuffle when the rows come directly from files already in this layout.
    """
    partition_cols = []
    if layout.month_of:
        df, partition_cols = df.withColumn(
            MONTH_PARTITION_COLUMN, month_of(layout.month_of)
        ), [MONTH_PARTITION_COLUMN]
    if layout.cluster_by:
        sort_cols = [*partition_cols, *layout.cluster_by]
        df = (
            df if clustered else df.repartitionByRange(*sort_cols)
        ).sortWithinPartitions(*sort_cols)
    options = {
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in layout.bloom_filters
    }
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    df.write.options(**options).partitionBy(*partition_cols).parquet(path)
    return files.glob_paths(
        df.sparkSession,
        "/".join([path, *(f"{name}=*" for name in partition_cols), "part-*"]),
    )


def may_contain_months(path: str, months: Collection[int] | None) -> bool:
    """Return whether a file may contain rows for any of `months`, based on its partition. None matches all months."""
    month_match = re.search(rf"/{MONTH_PARTITION_COLUMN}=(\d+)/[^/]+$", path)
    return months is None or not month_match or int(month_match[1]) in months
