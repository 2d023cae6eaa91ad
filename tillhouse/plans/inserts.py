"""Insert rows into any table while enforcing its constraints, like a database INSERT."""

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, coalesce_zero
from tillhouse.model import (
    BALANCES,
    CUSTOMERS,
    DISPUTES,
    FEES,
    LOOKUPS,
    MERCHANTS,
    PAYMENTS,
    SETTLEMENTS,
    TABLES,
    TRANSFERS,
    WALLETS,
    Table,
)
from tillhouse.operators.constraints import (
    apply_defaults,
    find_orphan_keys,
    is_valid_row,
    parent_tables,
    require_no_violations,
    with_violations,
)
from tillhouse.operators.joins import join_group_summary, broadcast_if_small
from tillhouse.operators.numbering import assign_ids
from tillhouse.operators.unions import union_all
from tillhouse.plans.ids import last_id, invalidate_last_ids
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize, materialize_result, temporary_steps
from tillhouse.sources.tables import read_parent_tables
from tillhouse.sources.warehouse import Warehouse

REPEATED_KEY = "repeated_key"
REPEATED_VALUE = "repeated_value"

# Rows with the same value in this column are accepted or rejected as one batch.
BATCH_KEYS = {
    CUSTOMERS: "customer_id",
    MERCHANTS: "merchant_id",
    WALLETS: "customer_id",
    PAYMENTS: "payment_id",
    FEES: "payment_id",
    DISPUTES: "payment_id",
    SETTLEMENTS: "merchant_id",
    TRANSFERS: "from_wallet_id",
    BALANCES: "wallet_id",
}


def insert_rows(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Append all of `rows` and return them as stored, or raise `ConstraintViolationError` and append none.

    Values are cast to their declared types. Omitted columns get their default or null. If the
    surrogate key is omitted, the next available ids are assigned in row order.
    """
    new_df = materialize(
        _conform_to_schema(rows, table).withColumn(
            "position", F.monotonically_increasing_id()
        )
    )
    if len(table.key) == 1 and table.key[0] not in rows.columns:
        new_df = assign_ids(
            new_df, ["position"], table.key[0], last_id(warehouse, table)
        )
    new_df = new_df.select(table.columns)
    with temporary_steps(warehouse.spark):
        require_no_violations(
            _validate_new_rows(warehouse, table, new_df).filter(~is_valid_row()),
            f"rows for {table.name} break its constraints",
        )
    warehouse.append(table, new_df)
    invalidate_last_ids(warehouse)
    warehouse.publish()
    return new_df


def rejected_rows_table(table: Table) -> Table:
    """Return the table that stores the rejected batches of `table`, with `faults` identifying the invalid rows."""
    return Table(f"{table.name}_refused")


def insert_batches(
    warehouse: Warehouse, sources: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Insert rows with explicit ids into several tables, parents first, rejecting any batch with an invalid row.

    Rejected rows cannot satisfy foreign keys. Returns a summary per table and `batch_key` with
    `row_count`, `bad_rows`, and `stored_rows`, the table's row count for that key after the insert.
    Each source is read several times, so `materialize` any that is expensive or non-deterministic.
    """
    sorter = TopologicalSorter(
        {table: sources.keys() & parent_tables(table) for table in sources}
    )
    sorter.prepare()
    summaries = {}
    while ready_tables := sorter.get_ready():
        inserts = (
            partial(_insert_batches, warehouse, table, sources[table])
            for table in ready_tables
        )
        jobs = (
            partial(materialize_result, warehouse.spark, insert) for insert in inserts
        )
        summaries |= zip(ready_tables, run_concurrently(warehouse.spark, *jobs))
        sorter.done(*ready_tables)
    invalidate_last_ids(warehouse)
    warehouse.publish()
    return {table: summaries[table] for table in sources}


def _insert_batches(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    warehouse.ensure(table)
    new_df = apply_defaults(rows, table)
    batch_key = F.col(BATCH_KEYS[table]).alias("batch_key")
    incoming_df = new_df.select("*", batch_key)
    checked_df = _validate_new_rows(warehouse, table, new_df).select("*", batch_key)
    rejected_batches = _materialize_for_join(
        checked_df.filter(~is_valid_row())
        .groupBy("batch_key")
        .agg(F.count("*").alias("bad_rows"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            table,
            join_group_summary(
                incoming_df, rejected_batches, ["batch_key"], "left_anti"
            ),
        ),
        lambda: warehouse.append(
            rejected_rows_table(table),
            join_group_summary(
                checked_df, rejected_batches, ["batch_key"], "left_semi"
            ),
        ),
    )
    stored_keys = (
        warehouse.read(table).select(batch_key, F.lit(True).alias("is_stored")).dropna()
    )
    return (
        union_all(
            [
                new_df.select(batch_key, F.lit(False).alias("is_stored")),
                stored_keys,
                rejected_batches,
            ]
        )
        .groupBy("batch_key")
        .agg(
            F.count_if(~F.col("is_stored")).alias("row_count"),
            coalesce_zero(F.sum("bad_rows")).alias("bad_rows"),
            F.count_if("is_stored").alias("stored_rows"),
        )
        .filter("row_count > 0")
    )


def _validate_new_rows(
    warehouse: Warehouse, table: Table, new_df: DataFrame
) -> DataFrame:
    """Add `faults` to new rows, including primary key and unique violations across new and existing rows.

    Violations are found from the key columns alone. Full rows are joined only to the violating keys
    and the lookup tables, so they are not shuffled unless there are too many such keys to broadcast.
    """
    parents, all_rows = read_parent_tables(warehouse, table), warehouse.read(
        table
    ).unionByName(new_df)
    parents |= {
        lookup: broadcast_if_small(parents[lookup])
        for lookup in parents.keys() & LOOKUPS
    }
    foreign_keys = [
        field
        for field in table.fields
        if field.parent and TABLES[field.parent] not in LOOKUPS
    ]
    constraint_columns = {
        REPEATED_KEY: table.key,
        REPEATED_VALUE: table.unique and (table.unique,),
    }
    unique_constraints = {
        violation: columns
        for violation, columns in constraint_columns.items()
        if columns
    }
    violation_queries = {
        field: find_orphan_keys(new_df, field, parents) for field in foreign_keys
    }
    for violation, columns in unique_constraints.items():
        violation_queries[violation] = (
            all_rows.dropna(subset=columns)
            .groupBy(*columns)
            .count()
            .filter("count > 1")
        )
    violating_keys = dict(
        zip(
            violation_queries,
            run_concurrently(
                warehouse.spark,
                *(
                    partial(_materialize_for_join, keys)
                    for keys in violation_queries.values()
                ),
            ),
        )
    )
    checked_df = with_violations(
        new_df, table, parents, {field: violating_keys[field] for field in foreign_keys}
    )
    for violation, columns in unique_constraints.items():
        violations = F.when(F.col("count").isNull(), F.col("faults")).otherwise(
            F.array_append("faults", violation)
        )
        checked_df = (
            join_group_summary(checked_df, violating_keys[violation], columns)
            .withColumn("faults", violations)
            .drop("count")
        )
    return checked_df


def _materialize_for_join(keys: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(keys))


def _conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    if unknown_columns := sorted(set(rows.columns) - set(table.columns)):
        raise ValueError(f"{table.name} has no columns {unknown_columns}")
    input_columns = {
        field: F.col(field.name) if field.name in rows.columns else F.lit(None)
        for field in table.fields
    }
    has_cast_error = any_of(
        value.isNotNull() & value.try_cast(field.type).isNull()
        for field, value in input_columns.items()
    )
    require_no_violations(
        rows.filter(has_cast_error),
        f"values do not fit the column types of {table.name}",
    )
    typed_df = rows.select(
        *(
            value.try_cast(field.type).alias(field.name)
            for field, value in input_columns.items()
        )
    )
    return apply_defaults(typed_df, table)
