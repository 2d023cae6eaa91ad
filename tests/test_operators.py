from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import CLUSTER_LIKE_CONF, collect_sorted_rows, settings
from tillhouse.model import CUSTOMERS, PAYMENT_CHANGES
from tillhouse.operators.constraints import apply_defaults
from tillhouse.operators.joins import (
    join_group_summary,
    with_earliest_from,
    with_latest_before,
)
from tillhouse.operators.merge import upsert
from tillhouse.operators.numbering import assign_ids
from tillhouse.operators.ordered import RANGE, OrderedGroups


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )


@examples(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 1, 1, 2]), st.none() | st.integers(-9, 9)),
        min_size=25,
    )
)
def test_running_aggregates_span_range_boundaries_within_a_group(spark, pairs):
    rows = sorted(
        ((key, position, value) for position, (key, value) in enumerate(pairs)),
        key=lambda row: row[0] or 9,
    )
    expected = []
    for _, members in groupby(rows, key=lambda row: row[0]):
        group = list(members)
        for i, row in enumerate(group):
            preceding, through_current, following = (
                [value for _, _, value in frame if value is not None]
                for frame in (group[:i], group[: i + 1], group[i + 1 :])
            )
            aggregates = sum(through_current) if through_current else None, max(
                through_current, default=None
            )
            expected.append(
                (
                    *row,
                    *aggregates,
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )

    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    with settings(spark, CLUSTER_LIKE_CONF):
        groups = OrderedGroups.of(
            spark.createDataFrame(pa.table(columns, ["key", "place", "value"])),
            ["key"],
            ["place"],
        )
        running_rows = collect_sorted_rows(
            groups.running_sum(sum="value").running_max(max="value").rows
        )
        exclusive_rows = collect_sorted_rows(
            groups.max_before(before="value").min_after(after="value").rows
        )
    assert [
        left + right[3:] for left, right in zip(running_rows, exclusive_rows)
    ] == expected


def test_hot_key_is_split_into_even_ranges_and_most_other_keys_are_not_split(
    spark, skewed
):
    with settings(spark, CLUSTER_LIKE_CONF):
        range_sizes = dict(
            OrderedGroups.of(skewed, ["key"], ["id"])
            .ranged.groupBy(RANGE)
            .count()
            .collect()
        )
    assert 35_000 < range_sizes.pop(None) <= 40_000
    assert max(range_sizes.values()) < 5_000


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_consecutive_regardless_of_partitioning(spark, partitions):
    df = (
        spark.range(-50, 50)
        .select((F.col("id") * 2**40).alias("arrival"))
        .repartition(partitions)
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        rows_with_ids = collect_sorted_rows(
            assign_ids(df, ["arrival"], "id", last_id=2**33)
        )
    assert [row_id for _, row_id in rows_with_ids] == list(
        range(2**33 + 1, 2**33 + 101)
    )


def test_join_group_summary_allows_aqe_skew_join_optimization(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, CLUSTER_LIKE_CONF | skew_join_conf):
        joined_df = join_group_summary(skewed, skewed.groupBy("key").count(), ["key"])
        result_df = joined_df.agg(F.sum("count"), F.max("id"))
        assert result_df.collect() == [(20_000**2 + 40_000, 59_999)]
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("join", "expected"),
    [
        (with_latest_before, [None, None, 1, 1, 1, 2, 2]),
        (with_earliest_from, [1, 1, 2, 2, 2, None, None]),
    ],
)
def test_as_of_joins_match_across_month_and_year_boundaries(spark, join, expected):
    date_ids = [20200101, 20241130, 20241201, 20241201, 20250215, 20250216, 20261231]
    df = spark.range(1).select(
        F.lit(7).alias("key"), F.explode(F.lit(date_ids)).alias("date_id")
    )
    daily_df = spark.sql(
        "VALUES (7, 20241130, 1), (7, 20250215, 2), (8, 20241201, 3) AS daily (key, date_id, value)"
    )
    assert collect_sorted_rows(
        join(df, daily_df, ["key"], "match"), "date_id", "match.value"
    ) == list(zip(date_ids, expected))


def test_upsert_overwrites_with_nulls_inserts_and_deletes(spark):
    target_df = spark.sql("VALUES (1, 'a'), (2, 'b'), (3, 'c') AS stored (key, value)")
    changes_df = spark.sql(
        "VALUES (1, NULL, false), (2, 'x', true), (4, 'y', false), (5, 'z', true) AS changes (key, value, gone)"
    )
    assert collect_sorted_rows(
        upsert(target_df, changes_df, ["key"], F.col("gone"))
    ) == [(1, None), (3, "c"), (4, "y")]


def test_defaults_fill_missing_columns_and_nulls(spark):
    flags_df = spark.sql("VALUES (true), (NULL) AS sent (is_refund)")
    assert collect_sorted_rows(apply_defaults(flags_df, PAYMENT_CHANGES)) == [
        (False, False),
        (True, False),
    ]
    assert collect_sorted_rows(
        apply_defaults(spark.range(1), CUSTOMERS), "is_active"
    ) == [(True,)]
