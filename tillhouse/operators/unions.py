"""DataFrame union helpers."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation can replace several full outer joins with a single shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
