"""Surrogate key allocation. Ids increase monotonically per table and are never reused."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model import FACTS, TABLES, Table
from tillhouse.operators.constraints import apply_defaults
from tillhouse.operators.numbering import assign_ids
from tillhouse.operators.unions import union_all
from tillhouse.sources.warehouse import Warehouse


def _last_id_key(table: Table) -> str:
    return f"last_id.{table.name}"


def _last_id_is_current_key(table: Table) -> str:
    return f"last_id_is_current.{table.name}"


def last_id(warehouse: Warehouse, table: Table) -> int:
    """Return the highest id ever used by a table, or 0 if there is none.

    Ids referenced by fact table foreign keys also count as used. Otherwise a new payment could
    reuse the id of a missing one and inherit its fees and disputes.
    """
    cached_id = warehouse.counters.get(_last_id_key(table))
    if warehouse.counters.get(_last_id_is_current_key(table)):
        return cached_id
    id_columns = [(table, table.key[0])]
    id_columns += [
        (fact, field.name)
        for fact in FACTS
        for field in fact.fields
        if field.parent == table.name
    ]
    ids = union_all(
        warehouse.read(source).select(name).toDF("id")
        for source, name in id_columns
        if warehouse.has(source)
    )
    # The filter lets the scan skip files whose ids are all at or below the cached id.
    max_id = (
        (ids if cached_id is None else ids.filter(F.col("id") > cached_id))
        .agg(F.max("id"))
        .first()[0]
    )
    return (cached_id or 0) if max_id is None else max_id


def record_last_id(warehouse: Warehouse, table: Table, max_id: int) -> None:
    """Cache the highest used id, which saves the next job a scan and prevents reuse if its row is deleted."""
    warehouse.counters |= {
        _last_id_key(table): max_id,
        _last_id_is_current_key(table): True,
    }


def invalidate_last_ids(warehouse: Warehouse) -> None:
    """Mark the cached ids as stale so `last_id` rescans the tables. Call after writing rows with explicit ids."""
    for table in TABLES.values():
        warehouse.counters.pop(_last_id_is_current_key(table), None)


def stored_id(table: Table, existing_df: DataFrame) -> Column:
    """Return a row's id if it is in `existing_df`, else null. New ids exceed all earlier ones, so no join is needed."""
    (id_column,) = table.key
    return F.when(
        F.col(id_column) <= existing_df.agg(F.max(id_column)).scalar(), F.col(id_column)
    ).alias("stored_id")


def append_with_ids(
    warehouse: Warehouse, table: Table, df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Apply column defaults, assign surrogate ids in `order`, then append and return the rows."""
    (id_column,) = table.key
    previous_max_id = last_id(warehouse, table)
    new_df = assign_ids(apply_defaults(df, table), order, id_column, previous_max_id)
    warehouse.append(table, new_df)
    record_last_id(warehouse, table, previous_max_id + new_df.count())
    return new_df
