"""Update the customer, merchant and wallet dimensions and their SCD Type 2 status histories from the change feed.

Reviews and valid changes are both stored as status entries per entity id. Entries that repeat a state
are kept, because a late-arriving entry between two identical ones turns the second into a state change.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import record
from tillhouse.model import CUSTOMER, CUSTOMERS, ENTITIES, TABLES, Entity, Layout, Table
from tillhouse.operators.constraints import (
    apply_defaults,
    is_valid_row,
    find_key_violations,
    require_no_violations,
    with_violations,
)
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.unions import union_all
from tillhouse.plans.ids import invalidate_last_ids
from tillhouse.plans.staging import set_aside
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize, temporary_steps
from tillhouse.sources.reviews import filter_complete_reviews
from tillhouse.sources.tables import read_parent_tables
from tillhouse.sources.warehouse import Warehouse

QUARANTINE = Table("stg_dimension_quarantine")
STATUS_ENTRIES = Table("status_entries", key=("entity", "entity_id", "valid_from"))
HISTORY_TABLES = {
    entity: Table(
        f"{entity.name}_status_history",
        layout=Layout(cluster_by=("entity_id", "version_no")),
    )
    for entity in ENTITIES
}
STATE_COLUMNS = ("status", "tier", "is_active")


def merge_changes(warehouse: Warehouse, changes: DataFrame, reviews: DataFrame) -> None:
    """Apply all valid changes, including late arrivals, and publish the three dimensions and their histories.

    A dimension row is upserted if the latest status entry for its id is a change.
    On equal timestamps, changes take precedence over reviews, then the higher change or history id wins.
    """
    with temporary_steps(warehouse.spark):
        valid_changes = _validate_changes(warehouse, changes)
        _store_entries(warehouse, valid_changes, reviews)
        entries = warehouse.read(STATUS_ENTRIES)
        versions = materialize(build_status_versions(entries))

        def write_entity(entity: Entity) -> None:
            matches_entity = F.col("entity") == entity.name
            _merge_dimension(
                warehouse, entity, valid_changes[entity], entries.filter(matches_entity)
            )
            warehouse.replace(HISTORY_TABLES[entity], versions.filter(matches_entity))

        run_concurrently(
            warehouse.spark, *(partial(write_entity, entity) for entity in ENTITIES)
        )
    invalidate_last_ids(warehouse)
    warehouse.publish()


def build_status_versions(entries: DataFrame) -> DataFrame:
    """Build a numbered version for each entry that changes its entity's state, valid until the next version."""
    state = F.struct(*STATE_COLUMNS)
    versions = (
        OrderedGroups.of(entries, ["entity", "entity_id"], ["valid_from"])
        .max_before(previous=record(time="valid_from", state=state))
        .filter(~F.col("previous.state").eqNullSafe(state))
        .running_sum(version_no=F.lit(1))
        .min_after(valid_to="valid_from")
    )
    return versions.rows.select(
        "entity",
        "entity_id",
        F.col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        *STATE_COLUMNS,
    )


def histories_with_current_rows(warehouse: Warehouse) -> DataFrame:
    """Join all history versions to their current dimension rows, exposing the dimension status as `current_status`."""

    def join_current_rows(entity: Entity) -> DataFrame:
        column_mapping = {entity.id: "entity_id", entity.status: "current_status"}
        current_df = (
            warehouse.read(entity.dimension)
            .drop("is_active")
            .withColumnsRenamed(column_mapping)
        )
        return warehouse.read(HISTORY_TABLES[entity]).join(
            current_df, "entity_id", "left"
        )

    return union_all(map(join_current_rows, ENTITIES))


def _validate_changes(
    warehouse: Warehouse, changes: DataFrame
) -> dict[Entity, DataFrame]:
    """Quarantine invalid changes and return the valid ones. A wallet may reference a customer added in the same feed."""
    valid_changes, invalid_dfs = {}, []
    for entity in ENTITIES:
        parents = read_parent_tables(warehouse, entity.feed)
        if CUSTOMERS in parents:
            parents[CUSTOMERS] = (
                union_all([parents[CUSTOMERS], valid_changes[CUSTOMER]])
                .select(CUSTOMER.id)
                .distinct()
            )
        checked_changes = materialize(
            with_violations(
                changes.filter(F.col("entity") == entity.name), entity.feed, parents
            )
        )
        valid_changes[entity] = apply_defaults(
            checked_changes.filter(is_valid_row()).select(entity.feed.columns),
            entity.feed,
        )
        invalid_dfs.append(checked_changes.filter(~is_valid_row()))
    set_aside(warehouse, {QUARANTINE: union_all(invalid_dfs)})
    return valid_changes


def _store_entries(
    warehouse: Warehouse, valid_changes: dict[Entity, DataFrame], reviews: DataFrame
) -> None:
    def to_entries(
        df: DataFrame, entity: Entity, time_column: str, sequence_column: str
    ) -> DataFrame:
        return df.select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.id).alias("entity_id"),
            F.col(time_column).alias("valid_from"),
            F.lit(sequence_column == "change_id").alias("is_change"),
            F.col(sequence_column).alias("number"),
            *(
                F.col(column).alias(name)
                for name, column in zip(STATE_COLUMNS, entity.reviewed)
            ),
        )

    entry_dfs = (
        [warehouse.read(STATUS_ENTRIES)] if warehouse.has(STATUS_ENTRIES) else []
    )
    for entity in ENTITIES:
        entry_dfs.append(
            to_entries(valid_changes[entity], entity, "last_updated", "change_id")
        )
        entry_dfs.append(
            to_entries(
                filter_complete_reviews(reviews, entity),
                entity,
                "valid_from",
                "history_id",
            )
        )
    deduplicated_entries = (
        union_all(entry_dfs)
        .groupBy(*STATUS_ENTRIES.key)
        .agg(F.max(F.struct("is_change", "number", *STATE_COLUMNS)).alias("winner"))
    )
    warehouse.replace(
        STATUS_ENTRIES, deduplicated_entries.select(*STATUS_ENTRIES.key, "winner.*")
    )


def _merge_dimension(
    warehouse: Warehouse, entity: Entity, valid_changes: DataFrame, entries: DataFrame
) -> None:
    latest_entries = entries.groupBy("entity_id").agg(
        F.max(F.struct("valid_from", "is_change", "number")).alias("last")
    )
    latest_change_ids = latest_entries.filter("last.is_change").select(
        F.col("last.number").alias("change_id")
    )
    upserts = latest_per_key(valid_changes, [entity.id]).join(
        latest_change_ids, "change_id", "left_semi"
    )
    for field in entity.feed.fields:
        if field.parent and field.name == (lookup := TABLES[field.parent]).unique:
            upserts = upserts.join(
                warehouse.read(lookup).select(*lookup.key, field.name), field.name
            )
    warehouse.upsert(entity.dimension, upserts)
    key_violations = find_key_violations(warehouse.read(entity.dimension), [entity.id])
    require_no_violations(
        key_violations, f"{entity.dimension.name} would have repeated ids"
    )
