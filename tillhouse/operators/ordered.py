"""Running aggregates and lag/lead lookups over ordered groups, with skew handling.

A window partitioned by a key sends all rows of that key to one task. Groups that are too large
for a task are therefore range-partitioned into consecutive ranges of roughly equal size. The window
runs within each range, and its result is combined with the aggregate of the group's preceding ranges.

There are no more ranges than shuffle partitions, and each boundary splits at most one group. This
bounds the size of every broadcast in this module, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName
from tillhouse.operators.joins import join_group_summary
from tillhouse.runtime.scratch import materialize

# A row's range partition id; null for groups that are not range-partitioned.
RANGE = "_range"
_GLOBAL_GROUP_KEY = "_everything"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`. Chain methods to add columns, then read the result from `rows`."""

    ranged: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    split_groups: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group `df` by `keys`, or as one global group if there are none. `order` must be unique within a group.

        The input is read more than once, so materialize it first if it is expensive to compute.
        """
        is_hot = _build_hot_key_condition(df, keys) if keys else F.lit(True)
        keys = tuple(keys) or (_GLOBAL_GROUP_KEY,)
        order = tuple(order)
        df = df.withColumns(
            {_GLOBAL_GROUP_KEY: F.lit(True), RANGE: F.lit(None).cast("int")}
        )
        if is_hot is None:
            return cls(df, keys, order, None)
        # Range boundaries are sampled, so materialize to keep them stable across later steps and retries.
        partitioned_df = df.filter(is_hot).repartitionByRange(*keys, *order)
        hot_df = materialize(partitioned_df.withColumn(RANGE, F.spark_partition_id()))
        # Only a range's last group can continue into the next range, and a single file implies a single range.
        last_groups = (
            hot_df.groupBy(RANGE)
            .agg(F.max(F.struct(*keys)).alias("last"))
            .select("last.*")
        )
        split_groups = last_groups if len(hot_df.inputFiles()) > 1 else None
        return cls(hot_df.unionByName(df.filter(~is_hot)), keys, order, split_groups)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(RANGE, _GLOBAL_GROUP_KEY)

    def filter(self, condition: Column) -> OrderedGroups:
        """Filter the rows passed to subsequent steps."""
        return replace(self, ranged=self.ranged.filter(condition))

    def running_sum(self, **values: ColumnOrName) -> OrderedGroups:
        """Add the cumulative sum of each value within the group, including the current row."""
        return self._scan(values, F.sum, _null_safe_add, include_row=True)

    def running_max(self, **values: ColumnOrName) -> OrderedGroups:
        """Add the cumulative maximum of each value within the group, including the current row."""
        return self._scan(values, F.max, F.greatest, include_row=True)

    def max_before(self, **values: ColumnOrName) -> OrderedGroups:
        """Add the maximum of each value over the group's preceding rows.

        For a struct that starts with the order columns, this is equivalent to `lag` ignoring nulls.
        """
        return self._scan(values, F.max, F.greatest, include_row=False)

    def min_after(self, **values: ColumnOrName) -> OrderedGroups:
        """Add the minimum of each value over the group's following rows. Equivalent to `lead` for the order column."""
        return self._scan(values, F.min, F.least, include_row=False, direction=F.desc)

    def median_rows(self, count_column: str) -> DataFrame:
        """Return the row containing each group's exact median, weighting rows by `count_column`.

        The median of n values is the one at position ceil(n/2). n is added as `group_size`.
        """
        group_size = F.sum(count_column).over(Window.partitionBy(*self.keys, RANGE))
        df = (
            replace(self, ranged=self.ranged.withColumn("group_size", group_size))
            .running_sum(_through=count_column)
            .rows
        )
        if self.split_groups is not None:
            split_group_sizes = (
                self._rows_of_split_groups()
                .groupBy(*self.keys)
                .agg(F.sum(count_column).alias("_size"))
            )
            df = join_group_summary(df, F.broadcast(split_group_sizes), self.keys)
            df = df.withColumn("group_size", F.coalesce("_size", "group_size"))
        running_count = F.col("_through")
        group_size = F.col("group_size")
        contains_median = (2 * running_count >= group_size) & (
            2 * (running_count - F.col(count_column)) < group_size
        )
        return materialize(df.filter(contains_median).drop("_through", "_size"))

    def _rows_of_split_groups(self) -> DataFrame:
        hot_df = self.ranged.filter(F.col(RANGE).isNotNull())
        return join_group_summary(
            hot_df, F.broadcast(self.split_groups), self.keys, "left_semi"
        )

    def _scan(
        self,
        values: dict[str, ColumnOrName],
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
        include_row: bool,
        direction: Callable[[str], Column] = F.asc,
    ) -> OrderedGroups:
        partition_keys = [*self.keys, RANGE]
        range_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, 0 if include_row else -1)
        )
        local_aggregates = {
            name: aggregate(value).over(range_window) for name, value in values.items()
        }
        if self.split_groups is None:
            return replace(self, ranged=self.ranged.withColumns(local_aggregates))

        carry_columns = {name: f"_carried_{name}" for name in values}
        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(RANGE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            self._rows_of_split_groups()
            .groupBy(*partition_keys)
            .agg(
                *(
                    aggregate(values[name]).alias(column)
                    for name, column in carry_columns.items()
                )
            )
            .select(
                *partition_keys,
                *(
                    aggregate(column).over(carry_window).alias(column)
                    for column in carry_columns.values()
                ),
            )
            .dropna(how="all", subset=list(carry_columns.values()))
        )
        result_columns = {
            name: combine(local_aggregates[name], F.col(column))
            for name, column in carry_columns.items()
        }
        result_df = join_group_summary(
            self.ranged, F.broadcast(carry_df), partition_keys
        ).withColumns(result_columns)
        return replace(self, ranged=result_df.drop(*carry_columns.values()))


def _build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching every group larger than an average task's input, or None if no bucket is hot.

    Rows are counted per key hash bucket, with four buckets per task, so the collected counts stay small
    regardless of key cardinality. Small groups that share a hot bucket are harmlessly treated as hot.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(4 * num_partitions))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    avg_partition_rows = sum(bucket_counts.values()) / num_partitions
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > avg_partition_rows
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
