"""Entry points for the data quality checks. `folder` is an export or warehouse directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import (
    DIMENSIONS,
    DISPUTES,
    EXPORTED_TABLES,
    FACTS,
    FEEDS,
    FEES,
    MERCHANTS,
    PAYMENTS,
    SETTLEMENTS,
    TRANSFERS,
    WALLETS,
    Table,
)
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.unions import union_all
from tillhouse.quality import checks, lifecycle, profiles, reconciliation
from tillhouse.sources.feeds import FEE_FEED, PAYMENT_FEED, read_valid_changes
from tillhouse.sources.tables import (
    read_tables_as_dict,
    read_table,
    read_tables,
    read_with_parents,
)

BUSINESS_REFERENCES = {
    PAYMENTS: "reference",
    TRANSFERS: "reference",
    SETTLEMENTS: "settlement_reference",
}

Check = Callable[[Table, DataFrame], DataFrame]


def _check_tables(
    spark: SparkSession, folder: str, tables: Sequence[Table], check: Check
) -> DataFrame:
    return union_all(
        check(table, df)
        for table, df in read_tables_as_dict(spark, folder, tables).items()
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find change records in either feed with a null in a required column."""
    return _check_tables(spark, folder, FEEDS, checks.missing_values)


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find strings in either feed that exceed their column's declared length."""
    return _check_tables(spark, folder, FEEDS, checks.overlong_values)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find staging keys that are null, redelivered or present in multiple versions within one batch."""
    return _check_tables(spark, folder, FEEDS, checks.staging_key_faults).select(
        "table_name",
        "batch_no",
        "payment_reference",
        "fee_type",
        "row_count",
        "changes",
        "problem",
    )


def check_unique_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate business references within payments, transfers or settlements."""
    tables = read_tables_as_dict(spark, folder, list(BUSINESS_REFERENCES))
    return union_all(
        checks.find_duplicate_references(table, df, BUSINESS_REFERENCES[table])
        for table, df in tables.items()
    )


def check_unique_merchant_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate merchant names. Reports grouped by name combine these merchants."""
    return checks.find_duplicate_merchant_names(
        *read_tables(spark, folder, MERCHANTS, PAYMENTS)
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the dimensions, facts and feeds."""
    return checks.find_foreign_key_violations(
        read_with_parents(spark, folder, [*DIMENSIONS, *FACTS, *FEEDS])
    )


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find types, levels, tiers and statuses outside their allowed values. Loads do not reject these."""
    constrained_tables = [
        table
        for table in EXPORTED_TABLES
        if any(field.allowed for field in table.fields)
    ]
    return _check_tables(spark, folder, constrained_tables, checks.off_list_values)


def check_lifecycle_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments, fees, disputes and settlements that are inconsistent internally or with their parent rows."""
    payments, wallets, fees, disputes, settlements = read_tables(
        spark, folder, PAYMENTS, WALLETS, FEES, DISPUTES, SETTLEMENTS
    )
    return union_all(
        [
            lifecycle.find_inconsistent_payments(payments, wallets),
            lifecycle.find_inconsistent_fees(fees, payments),
            lifecycle.find_inconsistent_disputes(disputes, payments),
            lifecycle.find_inconsistent_settlements(settlements),
        ]
    )


def check_questionable_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Find fees charged on unapproved or deleted payments, above the payment amount, over a week late, or twice."""
    return lifecycle.find_questionable_fees(*read_tables(spark, folder, FEES, PAYMENTS))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of every exported table to catch data drift before it breaks a report."""
    return _check_tables(spark, folder, EXPORTED_TABLES, profiles.profile_columns)


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Label each non-deleted payment reference as matched, mismatched or missing between the feed and fact table."""
    staged = latest_per_key(
        read_valid_changes(spark, folder, PAYMENT_FEED), PAYMENT_FEED.table.key
    )
    return (
        reconciliation.compare_payments(staged, read_table(spark, folder, PAYMENTS))
        .orderBy("validation_result", "payment_reference", "payment_id")
        .withColumns({"src_hash": F.hex("src_hash"), "tgt_hash": F.hex("tgt_hash")})
        .select("payment_reference", "src_hash", "tgt_hash", "validation_result")
    )


def reconcile_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Label each (reference, fee type) key as matched, mismatched or missing between the feed and fact table."""
    staged = latest_per_key(
        read_valid_changes(spark, folder, FEE_FEED), FEE_FEED.table.key
    )
    return reconciliation.compare_fees(
        staged, *read_tables(spark, folder, FEES, PAYMENTS)
    )
