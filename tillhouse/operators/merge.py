"""Join-based MERGE for plain Parquet tables: deduplicate changes, match them to target rows and upsert."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.statuses import is_not_deleted
from tillhouse.model import VERSION_COLUMNS
from tillhouse.operators.numbering import with_partition_positions
from tillhouse.operators.unions import union_all
from tillhouse.runtime.scratch import materialize

# Column identifying the file that a target row was read from.
FILE_COLUMN = "_file"


class MergeAction:
    """The action a change applies to a target row, or to the tombstone of a key that has no live row."""

    KEEP = "keep"  # No-op: the change is not newer than the stored version.
    UPDATE = "update"
    INSERT = "insert"
    REMOVE = "remove"  # Replace the row with a tombstone.
    BURY = "bury"  # No live row exists; write a tombstone with the change's version.
    RESTORE = (
        "restore"  # Replace the tombstone with a live row, reusing its original id.
    )
    UNBURY = "unbury"  # Delete the tombstone and insert the change as a new row.
    CLASH = "clash"  # Error: multiple changes have the same key.


def change_version() -> Column:
    """Return a struct that orders the changes for a key by change timestamp, then arrival sequence number."""
    return F.struct(*VERSION_COLUMNS)


def is_newer_than(version: Column) -> Column:
    """Check whether a change is newer than the `version` struct. Always true if that version is null."""
    return version.last_updated.isNull() | (
        change_version()
        > F.struct(*(version[name].alias(name) for name in VERSION_COLUMNS))
    )


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(changes, keys, F.max_by, change_version())


def first_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first change for each key, by arrival order."""
    return _one_per_key(changes, keys, F.min_by, F.col("change_id"))


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: Column,
) -> DataFrame:
    payload = F.struct(*(column for column in df.columns if column not in keys))
    deduplicated = df.groupBy(*keys).agg(agg_func(payload, order_by).alias("picked"))
    return deduplicated.select(*keys, "picked.*").select(df.columns)


def split_matched(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `changes` (one per key) into matched changes, joined to their target rows, and unmatched changes.

    `target` is read once. An inner join lets a small batch of changes be the build side, which
    avoids shuffling the target table.
    """
    matched = materialize(target.join(changes, list(keys)))
    return matched, changes.join(
        matched.select(*keys).distinct(), list(keys), "left_anti"
    )


def decide(
    known: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    id_column: str,
    insert_if: Column,
    removes: bool,
    any_order: bool,
) -> DataFrame:
    """Return each change with its merge `action`, once per matching `known` row or tombstone, or once if unmatched.

    `known` holds the keys, id, version columns and `is_row`. It is read once, with an inner join, so a
    small batch of changes can be the build side and `known` is not shuffled. A change with a null
    `change_id` is only a key lookup. Delete events are hard deletes if `removes` is set and soft deletes
    (updates) otherwise. Inserts are numbered by `with_partition_positions`, in arrival order unless
    `any_order` is set.
    """
    target = known.withColumn("stored", change_version()).drop(*VERSION_COLUMNS)
    has_change = F.col("change_id").isNotNull()
    is_live_row = F.col("is_row")
    action = (
        F.when(~(has_change & is_newer_than(F.col("stored"))), MergeAction.KEEP)
        .when(is_live_row & F.lit(removes) & ~is_not_deleted(), MergeAction.REMOVE)
        .when(is_live_row, MergeAction.UPDATE)
        .when(~insert_if, MergeAction.BURY)
        .when(F.lit(any_order) & F.col(id_column).isNotNull(), MergeAction.RESTORE)
        .otherwise(MergeAction.UNBURY)
    )
    matched = materialize(
        target.join(changes, list(keys)).withColumn("action", action).drop("stored")
    )

    # Unlike an anti join, an aggregation reduces keys with many target rows before the shuffle.
    incoming = changes.filter(has_change).select(
        *keys, F.struct(changes.columns).alias("change")
    )
    resolved = matched.filter(F.col("action") != MergeAction.UNBURY).select(
        *keys, "action"
    )
    unmatched = (
        union_all([incoming, resolved])
        .groupBy(*keys)
        .agg(
            F.max("change").alias("change"),
            F.count("change").alias("changes"),
            F.count("action").alias("served"),
        )
        .filter("served = 0 OR changes > 1")
        .select("change.*", "changes")
    )
    is_insert = insert_if & (F.col("changes") == 1)
    inserts = with_partition_positions(
        unmatched.filter(is_insert), [] if any_order else ["change_id", *keys]
    )
    action = (
        F.when(is_insert, MergeAction.INSERT)
        .when(F.col("changes") > 1, MergeAction.CLASH)
        .otherwise(MergeAction.BURY)
    )
    unmatched_actions = (
        union_all([inserts, unmatched.filter(~is_insert)])
        .withColumn("action", action)
        .drop("changes")
    )
    return union_all([matched, unmatched_actions])


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    delete_if: Column | None = None,
) -> DataFrame:
    """Upsert `source` into `target` by primary key, replacing matched rows and inserting the rest.

    Source rows that satisfy `delete_if` delete their matching target rows and are not inserted.
    """
    upserts = source if delete_if is None else source.filter(~delete_if)
    return target.join(source.select(*keys), list(keys), "left_anti").unionByName(
        upserts.select(target.columns)
    )
