"""Access tables by name in an export (a directory of `<table>.parquet`) or a warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import time_literal
from tillhouse.model import LOOKUPS, TABLES, Field, Table
from tillhouse.operators.constraints import parent_tables
from tillhouse.runtime import files
from tillhouse.runtime.scratch import new_scratch_path
from tillhouse.sources.warehouse import Warehouse


def get_export_path(export_dir: str, table: Table) -> str:
    """Return a table's path in an export, which may be a single Parquet file or a directory."""
    return f"{export_dir.rstrip('/')}/{table.name}.parquet"


def list_exported_tables(spark: SparkSession, export_dir: str) -> list[Table]:
    """List the declared tables present in an export."""
    file_names = {
        path.rpartition("/")[2]
        for path in files.glob_paths(spark, f"{export_dir.rstrip('/')}/*.parquet")
    }
    return [table for table in TABLES.values() if f"{table.name}.parquet" in file_names]


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas. Warehouse tables all come from the same published snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return [
        (
            warehouse.read(table)
            if warehouse.has(table)
            else spark.read.schema(table.schema).parquet(
                get_export_path(data_dir, table)
            )
        )
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table; see `read_tables`."""
    return read_tables(spark, data_dir, table)[0]


def read_tables_as_dict(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Read tables into a dict keyed by table definition, for metadata-driven jobs."""
    return dict(zip(tables, read_tables(spark, data_dir, *tables)))


def list_tables(spark: SparkSession, data_dir: str) -> list[Table]:
    """List all tables in an export or warehouse, including published reports."""
    warehouse_tables = (
        TABLES.get(name) or Table(name)
        for name in Warehouse(spark, data_dir).table_names
    )
    return [*list_exported_tables(spark, data_dir), *warehouse_tables]


def read_with_parents(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Read tables and the parent tables their foreign keys reference, skipping missing lookup tables."""
    missing_lookups = set(LOOKUPS) - set(list_tables(spark, data_dir))
    parents = (
        parent
        for table in tables
        for parent in parent_tables(table)
        if parent not in missing_lookups
    )
    return read_tables_as_dict(
        spark, data_dir, list(dict.fromkeys([*tables, *parents]))
    )


def read_parent_tables(warehouse: Warehouse, table: Table) -> dict[Table, DataFrame]:
    """Read the parent tables that a table's foreign keys reference, skipping any not in the warehouse."""
    return {
        parent: warehouse.read(parent)
        for parent in parent_tables(table)
        if warehouse.has(parent)
    }


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register every table in an export or warehouse as a Spark SQL temporary view."""
    for table, df in read_tables_as_dict(
        spark, data_dir, list_tables(spark, data_dir)
    ).items():
        df.createOrReplaceTempView(table.name)


def warehouse_at(spark: SparkSession, root: str | None) -> Warehouse:
    """Open the warehouse at `root`, or a new, empty one in the scratch directory if no root is given."""
    return Warehouse(spark, root or new_scratch_path(spark, "warehouse"))


def publish_table(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Publish a DataFrame as a table, overwriting any earlier version, and read it back."""
    warehouse.replace(table, df)
    warehouse.publish()
    return warehouse.read(table)


def create_literal_df(
    spark: SparkSession, table: Table, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame with the schema of `table` from literal rows, such as lookup values or control rows."""
    row_structs = (F.struct(*map(_typed_literal, row, table.fields)) for row in rows)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*row_structs)))


def _typed_literal(value, field: Field) -> Column:
    literal = time_literal(value) if isinstance(value, datetime) else F.lit(value)
    return literal.cast(field.type).alias(field.name)
