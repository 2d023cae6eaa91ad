"""Scheduled end-to-end job that ingests an export and publishes reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import (
    BALANCES,
    DISPUTES,
    FEES,
    MERCHANTS,
    PAYMENT_CHANGES,
    PAYMENTS,
    TRANSFERS,
    Table,
)
from tillhouse.operators.unions import union_all
from tillhouse.plans.loads import load
from tillhouse.plans.setup import create_tables, open_warehouse, write_tables
from tillhouse.quality.reconciliation import compare_payments
from tillhouse.reports import published
from tillhouse.sources.feeds import read_deliveries
from tillhouse.sources.tables import (
    list_exported_tables,
    read_tables_as_dict,
    warehouse_at,
)
from tillhouse.sources.warehouse import Warehouse

RECONCILIATION = Table("payment_reconciliation")

# These fact tables have no incremental load, so each export overwrites them.
FULL_REFRESH_TABLES = (DISPUTES, TRANSFERS, BALANCES)

REPORTS = {
    Table("approval_rate_by_day"): (published.approval_rate_by_day, (PAYMENTS,)),
    Table("merchant_net_after_fees"): (
        published.merchant_net_after_fees,
        (PAYMENTS, MERCHANTS, FEES),
    ),
    Table("decline_reasons"): (published.decline_reasons, (PAYMENTS,)),
    Table("dispute_rate_by_merchant"): (
        published.dispute_rate_by_merchant,
        (PAYMENTS, MERCHANTS, DISPUTES),
    ),
}
MAX_MEASURES = 3


def refresh(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Ingest an export, load its feeds, and publish the reconciliation and the four reports."""
    warehouse_before = warehouse_at(spark, warehouse_dir)
    warehouse = open_warehouse(spark, export_dir, warehouse_before.root)
    if stale_tables := [
        table
        for table in list_exported_tables(spark, export_dir)
        if table in FULL_REFRESH_TABLES and warehouse_before.has(table)
    ]:
        create_tables(warehouse, read_tables_as_dict(spark, export_dir, stale_tables))
    load(warehouse, read_deliveries(spark, export_dir))
    reports = {
        table: build_report(*map(warehouse.read, input_tables))
        for table, (build_report, input_tables) in REPORTS.items()
    }
    write_tables(warehouse, {RECONCILIATION: reconcile_loaded(warehouse), **reports})
    return warehouse


def reconcile_loaded(warehouse: Warehouse) -> DataFrame:
    """Reconcile the payment fact against its staging table."""
    return compare_payments(warehouse.read(PAYMENT_CHANGES), warehouse.read(PAYMENTS))


def read_reports(warehouse: Warehouse) -> DataFrame:
    """Union the published reports into a common schema: `report`, the grouping key as `label`, and the measures."""
    return union_all(
        _to_report_listing(table.name, warehouse.read(table)) for table in REPORTS
    )


def _to_report_listing(report_name: str, report_df: DataFrame) -> DataFrame:
    label, *measures = map(F.col, report_df.columns)
    measures += [F.lit(None)] * (MAX_MEASURES - len(measures))
    value_columns = (
        measure.cast("decimal(38,4)").alias(f"value_{n}")
        for n, measure in enumerate(measures, start=1)
    )
    return report_df.select(
        F.lit(report_name).alias("report"),
        label.cast("string").alias("label"),
        *value_columns,
    )
