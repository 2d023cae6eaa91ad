"""Create warehouse tables from an export and compute their control totals."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    month_of,
    to_date_id,
    date_id_to_date,
    year_of_month,
)
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.model import (
    COUNTRIES,
    CURRENCIES,
    DATES,
    DIMENSIONS,
    FEEDS,
    WAREHOUSE_TABLES,
    LOOKUPS,
    METHODS,
    MONEY,
    PAYMENT_METHODS,
    WATERMARKS,
    Table,
)
from tillhouse.operators.constraints import (
    find_key_violations,
    require_no_violations,
    find_unique_violations,
)
from tillhouse.operators.unions import union_all
from tillhouse.plans.ids import invalidate_last_ids
from tillhouse.plans.merges import TOMBSTONES
from tillhouse.plans.watermarks import clear_watermark_snapshots
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize, temporary_steps
from tillhouse.sources.tables import (
    get_export_path,
    list_exported_tables,
    create_literal_df,
    read_tables_as_dict,
    warehouse_at,
)
from tillhouse.sources.warehouse import Warehouse


def open_warehouse(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> Warehouse:
    """Open the warehouse, upsert the export's dimensions and create any missing tables from the export.

    If `warehouse_dir` is omitted, create a temporary warehouse in the shared scratch directory. It links
    to the export's files instead of copying them and never modifies them.
    """
    warehouse = warehouse_at(spark, warehouse_dir)
    exported_tables = [
        table
        for table in list_exported_tables(spark, export_dir)
        if table in WAREHOUSE_TABLES
    ]
    if warehouse_dir is None:
        for table in exported_tables:
            warehouse.link(table, get_export_path(export_dir, table))
        warehouse.publish()
        return warehouse
    sources = read_tables_as_dict(spark, export_dir, exported_tables)
    existing_dimensions = [
        table
        for table in exported_tables
        if table in (*LOOKUPS, *DIMENSIONS) and warehouse.has(table)
    ]
    with temporary_steps(spark):
        changed_flags = run_concurrently(
            spark,
            *(
                partial(_upsert_dimension, warehouse, table, sources[table])
                for table in existing_dimensions
            ),
        )
    missing_tables = {
        table: rows for table, rows in sources.items() if not warehouse.has(table)
    }
    if missing_tables or any(changed_flags):
        create_tables(warehouse, missing_tables)
    return warehouse


def _upsert_dimension(warehouse: Warehouse, table: Table, rows: DataFrame) -> bool:
    """Upsert new or changed dimension or lookup rows, except feed-managed ones. Return whether any were written."""
    row_struct = F.struct(table.columns)
    is_from_feed = F.col("change_id").isNotNull() if table.versioned else F.lit(False)
    existing = warehouse.read_stored(table).select(
        *table.key, row_struct.alias("stored"), is_from_feed.alias("from_feed")
    )
    needs_upsert = ~F.col("stored").eqNullSafe(row_struct) & ~F.col(
        "from_feed"
    ).eqNullSafe(True)
    changed_rows = materialize(
        rows.join(existing, list(table.key), "left")
        .filter(needs_upsert)
        .select(table.columns)
    )
    if changed_rows.isEmpty():
        return False
    warehouse.upsert(table, changed_rows)
    _validate_keys(table, warehouse.read(table) if table in LOOKUPS else changed_rows)
    return True


def build_lookup_sources(
    spark: SparkSession, export_dir: str, first_day: int, last_day: int
) -> dict[Table, DataFrame]:
    """Read the four lookup tables from an export, generating the calendar and payment methods if missing."""
    exported_tables = [
        table
        for table in list_exported_tables(spark, export_dir)
        if table in (DATES, METHODS)
    ]
    date_range = spark.range(1, numPartitions=1).select(
        F.sequence(date_id_to_date(F.lit(first_day)), date_id_to_date(F.lit(last_day)))
    )
    default_lookups = {
        DATES: _build_calendar(date_range),
        METHODS: create_literal_df(
            spark, METHODS, list(enumerate(PAYMENT_METHODS, start=1))
        ),
    }
    return default_lookups | read_tables_as_dict(
        spark, export_dir, [COUNTRIES, CURRENCIES, *exported_tables]
    )


def create_tables(warehouse: Warehouse, sources: Mapping[Table, DataFrame]) -> None:
    """Create or replace tables from their unmodified source rows, using each table's declared layout.

    The tables are published together. Nothing is published if any of them violates a key constraint.
    """
    key_checks = (
        partial(_validate_keys, table, rows)
        for table, rows in sources.items()
        if table not in FEEDS
    )
    run_concurrently(warehouse.spark, *key_checks)
    write_tables(warehouse, sources)


def write_tables(warehouse: Warehouse, sources: Mapping[Table, DataFrame]) -> None:
    """Overwrite the given tables concurrently and publish them together."""
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.replace, table, rows) for table, rows in sources.items()),
    )
    for fact in sources.keys() & TOMBSTONES.keys():
        warehouse.drop(TOMBSTONES[fact])
    if WATERMARKS in sources:
        clear_watermark_snapshots(warehouse)
    invalidate_last_ids(warehouse)
    warehouse.publish()


def _validate_keys(table: Table, rows: DataFrame) -> None:
    require_no_violations(
        find_key_violations(rows, table.key), f"{table.name} has null or repeated keys"
    )
    if table in LOOKUPS and table.unique:
        require_no_violations(
            find_unique_violations(rows, table.unique),
            f"{table.name} repeats a {table.unique}",
        )


def _first_column_or_null(columns: list[str], data_type: str) -> Column:
    return F.col(columns[0]) if columns else F.lit(None).cast(data_type)


def describe_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return control totals per table: row count, range of the first date key and sum of the first money column."""
    return union_all(
        rows.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(_first_column_or_null(table.date_keys, "int")).alias("first_date_id"),
            F.max(_first_column_or_null(table.date_keys, "int")).alias("last_date_id"),
            F.sum(_first_column_or_null(table.money_columns, MONEY))
            .cast(TOTAL_TYPE)
            .alias("money_total"),
        )
        for table, rows in tables.items()
    )


def describe_months(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return control totals per fact table and month: row count, id range and sum of the last money column."""
    fact_rows = union_all(
        rows.select(
            F.lit(table.name).alias("table_name"),
            month_of(table.date_keys[0]).alias("month_id"),
            F.col(table.key[0]).alias("id"),
            F.col(table.money_columns[-1]).alias("money"),
        )
        for table, rows in tables.items()
    )
    return fact_rows.groupBy("table_name", "month_id").agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("money").cast(TOTAL_TYPE).alias("money_total"),
    )


def date_dimension(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per day over the range of the tables' date keys, extended to full calendar years."""
    date_keys = union_all(
        rows.select(F.explode(F.array(*table.date_keys)).alias("key"))
        for table, rows in tables.items()
    )
    start_date = F.make_date(year_of_month(month_of(F.min("key"))), F.lit(1), F.lit(1))
    end_date = F.make_date(year_of_month(month_of(F.max("key"))), F.lit(12), F.lit(31))
    return _build_calendar(date_keys.agg(F.sequence(start_date, end_date)))


def _build_calendar(date_range: DataFrame) -> DataFrame:
    """Explode a single row containing an array of dates into date dimension rows."""
    return (
        date_range.toDF("days")
        .select(F.explode("days").alias("full_date"))
        .select(
            to_date_id("full_date").alias("date_id"),
            "full_date",
            F.dayofmonth("full_date").cast("tinyint").alias("day"),
            F.month("full_date").cast("tinyint").alias("month"),
            F.quarter("full_date").cast("tinyint").alias("quarter"),
            F.year("full_date").cast("smallint").alias("year"),
        )
    )
