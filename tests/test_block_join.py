"""Tests for many-to-many joins that split hot keys into blocks to reduce skew."""

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tillhouse.operators.joins import join_in_blocks


def make_skewed_df(spark, size: int, value_col: str):
    """Build a DataFrame where half the rows have key 0, some have a null key, and every row appears twice."""
    key_expr = "CASE WHEN n % 2 = 0 THEN 0 WHEN n % 7 != 0 THEN n % 11 END AS key"
    return (
        spark.range(size, numPartitions=1)
        .selectExpr("id div 2 AS n")
        .selectExpr(key_expr, f"n AS {value_col}")
    )


@pytest.mark.parametrize(
    ("right_size", "block_rows"), [(60, 3), (60, 40), (60, 1000), (0, 3)]
)
def test_block_join_matches_inner_join(spark, right_size, block_rows):
    left = make_skewed_df(spark, 100, "one")
    right = make_skewed_df(spark, right_size, "other")
    assert collect_sorted_rows(
        join_in_blocks(left, right, ["key"], block_rows)
    ) == collect_sorted_rows(left.join(right, "key"))


def test_hot_key_output_is_spread_across_partitions(spark):
    joined_df = join_in_blocks(
        make_skewed_df(spark, 800, "one"),
        make_skewed_df(spark, 800, "other"),
        ["key"],
        block_rows=25,
    )
    partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
    partition_sizes = [
        count for _, count in partition_ids_df.groupBy("task").count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
