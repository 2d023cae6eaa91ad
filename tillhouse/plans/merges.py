"""Merge deduplicated changes into the payment and fee facts. Shared by batch loads, retries and streams.

| target row | change    | payment                               | fee, if its payment is active |
| ---------- | --------- | ------------------------------------- | ----------------------------- |
| exists     | upsert    | updated, and restored if deleted      | date and amount updated       |
| exists     | tombstone | updated, reversed and soft-deleted    | hard-deleted                  |
| absent     | upsert    | inserted with a new id                | inserted with a new id        |
| absent     | tombstone | no-op                                 | no-op                         |

Each row stores the version of the change that wrote it. When a tombstone leaves a key without a row,
the version is stored in the fact's tombstone table instead. Only newer changes are applied, so a stale
change never overwrites a newer one, regardless of which job loaded it, and merges are idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.dates import time_literal
from tillhouse.functions.statuses import is_not_deleted, status_after_change
from tillhouse.model import FEES, PAYMENTS, VERSION_COLUMNS, Table
from tillhouse.operators.constraints import ConstraintViolationError
from tillhouse.operators.joins import (
    MAX_LITERAL_KEYS,
    join_group_summary,
    prefilter_by_keys,
)
from tillhouse.operators.merge import FILE_COLUMN, MergeAction, decide, latest_per_key
from tillhouse.operators.numbering import POSITION, RANGE, id_from_position
from tillhouse.operators.sieve import BloomFilter
from tillhouse.operators.unions import union_all
from tillhouse.plans.ids import last_id, record_last_id
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

FEE_KEY = ("payment_id", "fee_type")
WRITING_A_ROW = (MergeAction.UPDATE, MergeAction.INSERT, MergeAction.RESTORE)

# Below this row count, Spark can broadcast the changes directly, so the Bloom filter is skipped.
MIN_SIFTED_CHANGES = 30_000

# Each tombstone table is keyed by its fact's merge key.
TOMBSTONES = {
    PAYMENTS: Table("fact_payment_tombstones", key=("reference",)),
    FEES: Table("fact_fees_tombstones", key=FEE_KEY),
}


@dataclass(frozen=True)
class MergeRules:
    """Caller-specific merge options.

    `insert_if`: condition for inserting unmatched changes. Defaults to those that are not deletes.
    `as_of`: the time up to which unversioned rows are current; older changes do not modify them.
    `any_order`: changes may arrive out of order. New ids are then assigned in arbitrary order, and a
    deleted row is restored with its original id, as if its tombstone had arrived after the newer change.
    `many_keys`: hint that there are too many keys to push down as literals into the fact table scan.
    """

    insert_if: Column | None = None
    as_of: datetime | None = None
    any_order: bool = False
    many_keys: bool = False


@dataclass(frozen=True)
class MergePlan:
    """A planned merge, executed by calling `write`.

    `decided` holds each change with its merge action. `summary` holds change counts and files per action.
    """

    warehouse: Warehouse
    fact: Table
    decided: DataFrame
    summary: list[Row]
    last_id: int

    @property
    def applied(self) -> DataFrame:
        """The changes that modify the fact table, with the id of each row they write or delete."""
        applied_changes = self.decided.filter(
            F.col("action").isin(*WRITING_A_ROW, MergeAction.REMOVE)
        )
        return applied_changes.drop("action", "is_row", "was_deleted", FILE_COLUMN)

    @property
    def parents(self) -> DataFrame:
        """The post-merge result of `get_referenced_payments` for all looked-up references. Payment merges only."""
        is_unchanged = F.col("is_row") & (F.col("action") == MergeAction.KEEP)
        return self.decided.filter(
            is_unchanged | F.col("action").isin(*WRITING_A_ROW)
        ).select(
            F.col("reference").alias("payment_reference"),
            "payment_id",
            F.when(is_unchanged, F.col("was_deleted"))
            .otherwise(F.col("is_deleted"))
            .alias("is_deleted"),
        )

    @property
    def has_many_keys(self) -> bool:
        """Whether the merge looked up too many keys for a literal filter to be worthwhile."""
        return sum(group.changes for group in self.summary) > MAX_LITERAL_KEYS

    def write(self) -> DataFrame:
        """Write the fact and tombstone tables without publishing, and return the replaced fact rows."""
        replaced_rows, _ = run_concurrently(
            self.warehouse.spark,
            partial(self._write, self.fact, WRITING_A_ROW, [MergeAction.REMOVE]),
            partial(
                self._write,
                TOMBSTONES[self.fact],
                [MergeAction.REMOVE, MergeAction.BURY],
                [MergeAction.RESTORE, MergeAction.UNBURY],
            ),
        )
        record_last_id(self.warehouse, self.fact, self.last_id)
        return replaced_rows

    def _write(
        self, table: Table, upsert_actions: Sequence[str], delete_actions: Sequence[str]
    ) -> DataFrame:
        action = F.col("action")
        pending_groups = [
            group
            for group in self.summary
            if group.action in (*upsert_actions, *delete_actions)
        ]
        if not pending_groups:
            return self.warehouse.read(table, months=()).limit(0)
        affected_files = {
            uri
            for group in pending_groups
            if group.is_row == (table == self.fact)
            for uri in group.files
        }
        rows = self.decided.filter(action.isin(*upsert_actions, *delete_actions))
        return self.warehouse.upsert(
            table, rows, action.isin(*delete_actions), affected_files
        )


def to_payment_rows(changes: DataFrame) -> DataFrame:
    """Convert payment changes to payment fact rows, without assigning ids."""
    return changes.withColumnRenamed("payment_reference", "reference").withColumn(
        "status", status_after_change()
    )


def plan_payment_merge(
    warehouse: Warehouse,
    changes: DataFrame,
    fee_changes: DataFrame | None = None,
    rules: MergeRules = MergeRules(),
) -> MergePlan:
    """Plan a merge into the payment fact. Expects one change per reference.

    Payments referenced by `fee_changes` are looked up in the same table scan and exposed as `parents`.
    """
    if fee_changes is not None:
        with_fee_references = union_all(
            [changes, fee_changes.select("payment_reference")]
        )
        changes = materialize(
            latest_per_key(with_fee_references, ["payment_reference"])
        )
    return _merge(warehouse, PAYMENTS, to_payment_rows(changes), rules, removes=False)


def fee_merge(
    warehouse: Warehouse, changes: DataFrame, rules: MergeRules = MergeRules()
) -> MergePlan:
    """Plan a fee merge. Expects one change per `payment_id` and fee type, which applies to all matching fees."""
    return _merge(warehouse, FEES, changes, rules, removes=True)


def read_existing_keys(warehouse: Warehouse, fact: Table) -> DataFrame:
    """Read the merge key, id, version, file, `is_row` and `was_deleted` of each fact row and tombstone."""
    tombstone_table = TOMBSTONES[fact]
    fact_rows = warehouse.read_stored(fact)
    shared_columns = [*tombstone_table.key, *fact.key, *VERSION_COLUMNS]
    warehouse.ensure(tombstone_table, fact_rows.select(shared_columns).schema)
    was_deleted = F.col("is_deleted") if "is_deleted" in fact.columns else F.lit(False)
    return fact_rows.select(
        *shared_columns,
        FILE_COLUMN,
        F.lit(True).alias("is_row"),
        was_deleted.alias("was_deleted"),
    ).union(
        warehouse.read_stored(tombstone_table).select(
            *shared_columns, FILE_COLUMN, F.lit(False), F.lit(True)
        )
    )


def _prefilter_existing_keys(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str], many_keys: bool
) -> DataFrame:
    """Drop most `existing` rows with no matching change, so the join does not have to shuffle and sort them."""
    if (
        not many_keys
        and (filtered := prefilter_by_keys(existing, changes, keys[:1])) is not existing
    ):
        return filtered
    return (
        existing
        if changes.count() < MIN_SIFTED_CHANGES
        else BloomFilter(changes, keys, existing).candidates(existing)
    )


def _merge(
    warehouse: Warehouse,
    fact: Table,
    changes: DataFrame,
    rules: MergeRules,
    removes: bool,
) -> MergePlan:
    (id_column,), keys = fact.key, TOMBSTONES[fact].key
    existing = _prefilter_existing_keys(
        read_existing_keys(warehouse, fact), changes, keys, rules.many_keys
    )
    if rules.as_of:
        default_version = {
            "last_updated": time_literal(rules.as_of),
            "change_id": F.lit(2**63 - 1),
        }
        existing = existing.withColumns(
            {name: F.coalesce(name, value) for name, value in default_version.items()}
        )
    insert_condition = is_not_deleted() if rules.insert_if is None else rules.insert_if
    planned_changes, max_id = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            decide(
                existing,
                changes,
                keys,
                id_column,
                insert_condition,
                removes,
                rules.any_order,
            )
        ),
        lambda: last_id(warehouse, fact),
    )
    aggregations = F.count("*").alias("changes"), F.collect_set(FILE_COLUMN).alias(
        "files"
    )
    summary = (
        planned_changes.groupBy("action", "is_row", RANGE).agg(*aggregations).collect()
    )
    if conflict_count := sum(
        group.changes for group in summary if group.action == MergeAction.CLASH
    ):
        raise ConstraintViolationError(
            f"{conflict_count} keys of {fact.name} have several changes, which would repeat ids or keys"
        )
    insert_counts = {
        group[RANGE]: group.changes
        for group in summary
        if group.action == MergeAction.INSERT
    }
    changes_with_ids = planned_changes.withColumn(
        id_column, F.coalesce(id_column, id_from_position(insert_counts, max_id))
    )
    return MergePlan(
        warehouse,
        fact,
        changes_with_ids.drop(RANGE, POSITION),
        summary,
        max_id + sum(insert_counts.values()),
    )


def get_referenced_payments(changes: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the `payment_reference`, id and deleted flag of each payment referenced by `changes`."""
    payment_lookup = payments.select(
        F.col("reference").alias("payment_reference"), "payment_id", "is_deleted"
    )
    return payment_lookup.join(
        changes.select("payment_reference").distinct(), "payment_reference", "left_semi"
    )


def with_parent_payments(fee_changes: DataFrame, parents: DataFrame) -> DataFrame:
    """Left join fee changes to their parent payment ids, setting `cause` if the payment is deleted or missing."""
    joined = fee_changes.join(
        parents.withColumnRenamed("is_deleted", "parent_is_deleted"),
        "payment_reference",
        "left",
    )
    cause = F.when(F.col("payment_id").isNull(), "missing_payment").when(
        F.col("parent_is_deleted"), "deleted_payment"
    )
    return joined.select(*fee_changes.columns, "payment_id", cause.alias("cause"))


def parentless(fee_changes: DataFrame, parents: DataFrame) -> DataFrame:
    """Return orphan fee changes, which have no active payment in `parents`, along with the `cause`."""
    parent_status = parents.groupBy("payment_reference").agg(
        F.bool_or(is_not_deleted()).alias("parent_is_live")
    )
    cause = F.when(F.col("parent_is_live").isNull(), "missing_payment").otherwise(
        "deleted_payment"
    )
    return (
        join_group_summary(fee_changes, parent_status, ["payment_reference"])
        .filter(~F.col("parent_is_live").eqNullSafe(True))
        .select(*fee_changes.columns, cause.alias("cause"))
    )
