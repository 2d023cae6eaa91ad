"""Column profiling for monitoring data drift between exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import record
from tillhouse.model import Field, Table


def profile_columns(table: Table, rows: DataFrame) -> DataFrame:
    """Profile every column in a single pass.

    Each profile includes the null count. String columns also report their maximum length and the number
    of empty or space-padded values; other columns report their minimum and maximum.
    """
    profiles = rows.agg(
        F.count("*").alias("row_count"),
        F.array(*map(_profile_column, table.fields)).alias("profiles"),
    )
    return profiles.select(
        F.lit(table.name).alias("table_name"), "row_count", F.inline("profiles")
    )


def _profile_column(field: Field) -> Column:
    column, null = F.col(field.name), F.lit(None)
    is_string = field.type == "string"
    return record(
        column_name=F.lit(field.name),
        null_rows=F.count_if(column.isNull()),
        min_value=(null if is_string else F.min(column)).cast("string"),
        max_value=(null if is_string else F.max(column)).cast("string"),
        max_length=(F.max(F.length(column)) if is_string else null).cast("int"),
        untidy_rows=(
            F.count_if((column == "") | (column != F.trim(column)))
            if is_string
            else null
        ).cast("bigint"),
    )
