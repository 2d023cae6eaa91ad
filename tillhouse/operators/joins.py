"""Join operators that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of
from tillhouse.functions.dates import month_number, month_of
from tillhouse.runtime.scratch import materialize, release_materialized

MAX_BROADCAST_ROWS = 200_000
MAX_LITERAL_KEYS = 200
BLOCK_ROWS = 2000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most `MAX_BROADCAST_ROWS` rows.

    Broadcasting avoids shuffling the other side of the join, which matters when that side has wide rows.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter `rows` by the values in the materialized `keys_df` ahead of a join.

    Literal predicates are pushed down to the Parquet reader, which skips row groups using statistics
    and bloom filters. This is a no-op if `keys_df` has more than `MAX_LITERAL_KEYS` rows.
    """
    key_rows = keys_df.select(*columns).take(MAX_LITERAL_KEYS + 1)
    if len(key_rows) > MAX_LITERAL_KEYS:
        return rows
    return rows.filter(
        all_of(
            F.col(column).isin({row[column] for row in key_rows}) for column in columns
        )
    )


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join each row to its group's aggregates. The join is null-safe, matching `groupBy` semantics.

    Use this instead of a plain join when `summary` was grouped by `keys`. A plain join would reuse
    the aggregation's partitioning, and adaptive query execution (AQE) only splits skewed partitions
    when both sides come directly from a shuffle. A null-safe join is planned on derived keys, which
    forces that shuffle, unless a side is itself the result of `join_group_summary` on the same keys;
    materialize that side first. `where` is an additional join condition.
    """
    key_aliases = {key: f"_attached_{key}" for key in keys}
    keys_match = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    condition = keys_match if where is None else keys_match & where
    return rows.join(summary.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run a many-to-many inner join on `keys`, salting hot keys across all tasks. Each side is read twice.

    AQE detects skew from a partition's input size, which stays small while the join output grows
    quadratically. Each side's rows for a key are therefore split into blocks of about `block_rows`,
    and every pair of blocks becomes a separate join key.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    side_filters = {
        "_left_block": F.col("_is_left"),
        "_right_block": ~F.col("_is_left"),
    }
    block_aggs = (
        F.ceil(F.count_if(is_side) / block_rows).alias(name)
        for name, is_side in side_filters.items()
    )
    hot_keys = materialize(
        tagged_keys.dropna()
        .groupBy(*keys)
        .agg(*block_aggs)
        .filter("_left_block * _right_block > 1")
    )
    if hot_keys.isEmpty():
        release_materialized(hot_keys)
        return left.join(right, list(keys))
    block_counts = broadcast_if_small(hot_keys)
    salted_keys = [*keys, *side_filters]
    # An explicit partition count prevents AQE from coalescing the blocks back together.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce(salt_col, F.lit(1))).alias(
            salt_col
        )
        other_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(other_salt_col, F.lit(1)) - 1)
        ).alias(other_salt_col)
        salted = join_group_summary(rows, block_counts, keys).select(
            *rows.columns, salt, other_salts
        )
        return salted.repartition(num_partitions, *salted_keys)

    return (
        add_salt(left, *side_filters)
        .join(add_salt(right, *reversed(side_filters)), salted_keys)
        .drop(*side_filters)
    )


def with_latest_before(
    rows: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    name: str,
    days_of: DataFrame | None = None,
) -> DataFrame:
    """Backward as-of join: add the latest `daily` row with the same key and a strictly earlier date as struct `name`.

    `daily` must have at most one row per key and `date_id`. Pass `days_of` to compute the date range
    of `rows` from a cheaper source.
    """
    dates_df = rows if days_of is None else days_of
    next_date = F.lead("date_id").over(Window.partitionBy(*keys).orderBy("date_id"))
    start = F.greatest(F.col("date_id") + 1, dates_df.agg(F.min("date_id")).scalar())
    return _join_date_ranges(
        rows,
        daily,
        keys,
        name,
        start,
        F.least(next_date, dates_df.agg(F.max("date_id")).scalar()),
    )


def with_earliest_from(
    rows: DataFrame, daily: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Forward as-of join: like `with_latest_before`, but add the earliest `daily` row on or after each row's date."""
    previous_date = F.lag("date_id").over(Window.partitionBy(*keys).orderBy("date_id"))
    start = F.greatest(previous_date + 1, rows.agg(F.min("date_id")).scalar())
    return _join_date_ranges(rows, daily, keys, name, start, F.col("date_id"))


def _join_date_ranges(
    rows: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    name: str,
    start: Column,
    end: Column,
) -> DataFrame:
    """Join each row to the `daily` row whose date range, `start` to `end` inclusive, contains its `date_id`.

    Ranges are exploded into monthly bins, turning the range join into an equi-join in which each row is
    compared with at most 31 ranges. `rows` is shuffled once, and skewed partitions can be split.
    """

    def to_month(date_col: str) -> Column:
        return month_number(month_of(date_col))

    date_ranges = (
        daily.select(
            *keys,
            F.struct(daily.drop(*keys).columns).alias(name),
            start.alias("_first"),
            end.alias("_last"),
        )
        .filter(F.col("_first") <= F.col("_last"))
        .withColumn(
            "_month", F.explode(F.sequence(to_month("_first"), to_month("_last")))
        )
    )
    in_range = (to_month("date_id") == F.col("_month")) & F.col("date_id").between(
        F.col("_first"), F.col("_last")
    )
    return join_group_summary(rows, date_ranges, keys, where=in_range).drop(
        "_first", "_last", "_month"
    )
