"""Checks for the constraints declared in the model. Each scans a table once, regardless of the number of rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import record, array_of_matches
from tillhouse.model import Field, Table
from tillhouse.operators import constraints
from tillhouse.operators.unions import union_all


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def missing_values(table: Table, changes: DataFrame) -> DataFrame:
    """Return one row per change and null required column, with the number of copies of the change."""
    null_columns = array_of_matches(
        (constraints.violates_not_null(field), F.lit(field.name))
        for field in table.fields
        if field.required
    )
    violations = changes.select(
        _table_name_column(table),
        "change_id",
        F.explode(null_columns).alias("column_name"),
        "batch_no",
    )
    return violations.groupBy(violations.columns).agg(F.count("*").alias("copies"))


def overlong_values(table: Table, changes: DataFrame) -> DataFrame:
    """Return one row per change and string column that exceeds its declared maximum length."""
    length_violations = array_of_matches(
        (
            constraints.is_too_long(field),
            record(
                column_name=F.lit(field.name),
                declared_length=F.lit(field.max_length),
                actual_length=F.length(field.name),
            ),
        )
        for field in table.fields
        if field.max_length
    )
    return changes.select(
        _table_name_column(table), "change_id", F.inline(length_violations)
    ).distinct()


def staging_key_faults(table: Table, changes: DataFrame) -> DataFrame:
    """Return keys that are null or duplicated within a batch, with the violation type."""
    key = ["batch_no", *table.key]
    violations = constraints.find_key_violations(
        changes, key, F.count_distinct("change_id").alias("changes")
    )
    violation_type = (
        F.when(constraints.has_null_key(key), "null_key")
        .when(F.col("changes") > 1, "several_versions")
        .otherwise("redelivered")
    )
    return violations.select(
        _table_name_column(table), "*", violation_type.alias("problem")
    )


def find_duplicate_references(table: Table, rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values of `column`, with the minimum and maximum row ID of each."""
    id_bounds = F.min(*table.key).alias("first_id"), F.max(*table.key).alias("last_id")
    duplicates = constraints.find_unique_violations(rows, column, *id_bounds)
    return duplicates.withColumnRenamed(column, "reference").select(
        _table_name_column(table), "*"
    )


def find_duplicate_merchant_names(
    merchants: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return duplicate merchant names, with the number of payments that grouping by name would combine."""
    payment_counts = payments.groupBy("merchant_id").agg(F.count("*").alias("volume"))
    duplicates = constraints.find_unique_violations(
        merchants.join(payment_counts, "merchant_id", "left"),
        "merchant_name",
        F.min("merchant_id").alias("first_merchant_id"),
        F.max("merchant_id").alias("last_merchant_id"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("payments"),
        F.count("volume").alias("paid_merchants"),
    )
    return duplicates.withColumnRenamed("row_count", "merchants")


def off_list_values(table: Table, rows: DataFrame) -> DataFrame:
    """Return values outside each column's allowed set, with their row counts. Nulls are ignored."""
    invalid_values = array_of_matches(
        (
            ~F.col(field.name).isin(*field.allowed),
            record(column_name=F.lit(field.name), bad_value=field.name),
        )
        for field in table.fields
        if field.allowed
    )
    violations = rows.select(_table_name_column(table), F.inline(invalid_values))
    return violations.groupBy(violations.columns).agg(F.count("*").alias("row_count"))


def find_foreign_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return foreign key values with no matching parent row, date or code, with their row counts. Nulls are ignored.

    Keys are aggregated by value first, so one anti join on distinct values checks all foreign keys, and a skewed
    key contributes only one row. Dates and codes whose lookup is not in `tables` are validated during the scan.
    """
    foreign_keys = [
        (table, field) for table in tables for field in table.fields if field.parent
    ]
    labels = [
        record(
            table_name=F.lit(table.name),
            column_name=F.lit(field.name),
            parent=F.lit(field.parent),
        )
        for table, field in foreign_keys
    ]
    parents = dict.fromkeys(
        parent for table in tables for parent in constraints.parent_tables(table)
    )
    parent_keys = union_all(
        tables[parent].select(
            F.lit(parent.name).alias("parent"),
            F.col(parent.key[0]).alias("missing_value"),
        )
        for parent in parents
        if parent in tables
    )
    return (
        union_all(
            _find_candidate_orphan_keys(table, tables, foreign_keys)
            for table in tables
            if constraints.parent_tables(table)
        )
        .groupBy("link", "missing_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("label", F.get(F.array(*labels), "link"))
        .select("label.*", "missing_value", "row_count")
        .join(parent_keys, ["missing_value", "parent"], "left_anti")
        .select("table_name", "column_name", "missing_value", "row_count")
    )


def _find_candidate_orphan_keys(
    table: Table,
    tables: Mapping[Table, DataFrame],
    foreign_keys: list[tuple[Table, Field]],
) -> DataFrame:
    """Return key values that the scan cannot confirm as valid, with their column's index in `foreign_keys`."""
    fields = [field for field in table.fields if field.parent]
    values = (
        (
            F.when(constraints.is_outside_default_lookup(field), F.col(field.name))
            if constraints.has_default_parent(field, tables)
            else field.name
        )
        for field in fields
    )
    candidates = tables[table].select(
        F.posexplode(F.array(*values).cast("array<bigint>")).alias(
            "link", "missing_value"
        )
    )
    return candidates.dropna().withColumn(
        "link", F.col("link") + foreign_keys.index((table, fields[0]))
    )
