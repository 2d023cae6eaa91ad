"""Entry points for the setup and load jobs.

Each job takes an export directory and returns its output, read back from storage. Pass `warehouse_dir`
to use a persistent warehouse; otherwise the job creates a temporary one in the shared scratch directory.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import as_total, total
from tillhouse.model import (
    CUSTOMERS,
    DATES,
    DIMENSION_CHANGES,
    DISPUTES,
    EXPORTED_TABLES,
    FACTS,
    FEES,
    FIRST_CALENDAR_DAY,
    LAST_CALENDAR_DAY,
    LOOKUPS,
    PAYMENT_STATE_COLUMNS,
    PAYMENTS,
    REPORTING_DAY,
    SETTLEMENTS,
    STATUS_HISTORY,
    TRANSFERS,
    WALLETS,
    WATERMARKS,
    Table,
)
from tillhouse.operators.children import with_fees
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.unions import union_all
from tillhouse.plans import (
    backfill,
    dimensions,
    dry_run,
    history,
    inserts,
    loads,
    refresh,
    retries,
    setup,
    staging,
    watermarks,
)
from tillhouse.plans.ids import stored_id
from tillhouse.plans.setup import open_warehouse
from tillhouse.quality.reconciliation import summarize_outcomes, compute_restatements
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feeds import (
    ALL_FEEDS,
    FEE_FEED,
    PAYMENT_FEED,
    Feed,
    read_deliveries,
    read_changes_with_faults,
    read_valid_changes,
    validate_changes,
    filter_valid_changes,
)
from tillhouse.sources.tables import (
    list_exported_tables,
    read_tables_as_dict,
    read_table,
    read_tables,
    publish_table,
    warehouse_at,
)

RESTATEMENTS = Table("last_load_restatements")

PAYMENT_WITH_FEES = (
    "stored_id",
    "reference",
    "date_id",
    "amount",
    "status",
    "is_deleted",
    "fee_count",
    "fee_total",
)


def _payments_with_fees(
    payments: DataFrame, fees: DataFrame, before: DataFrame
) -> DataFrame:
    derived_columns = {
        "stored_id": stored_id(PAYMENTS, before),
        "fee_total": as_total("fee_total"),
    }
    return with_fees(payments, fees).withColumns(derived_columns)


def _read_latest_changes(
    spark: SparkSession, folder: str, feed: Feed, marks: dict[Feed, datetime]
) -> DataFrame:
    return latest_per_key(
        read_valid_changes(spark, folder, feed).filter(
            watermarks.is_after(marks[feed])
        ),
        feed.table.key,
    )


def create_warehouse(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create or replace the warehouse tables from an export and return control totals for non-lookup tables."""
    warehouse = warehouse_at(spark, warehouse_dir)
    lookups = [
        table for table in list_exported_tables(spark, export_dir) if table in LOOKUPS
    ]
    setup.create_tables(
        warehouse, read_tables_as_dict(spark, export_dir, [*EXPORTED_TABLES, *lookups])
    )
    return setup.describe_tables(
        read_tables_as_dict(spark, warehouse.root, EXPORTED_TABLES)
    )


def write_clustered(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact tables clustered for their common access patterns and return monthly control totals."""
    warehouse = warehouse_at(spark, warehouse_dir)
    facts = [PAYMENTS, FEES, SETTLEMENTS, DISPUTES, TRANSFERS]
    setup.write_tables(warehouse, read_tables_as_dict(spark, export_dir, facts))
    return setup.describe_months(read_tables_as_dict(spark, warehouse.root, facts))


def build_date_dimension(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a date dimension that covers every date key in the dimension and fact tables."""
    dates = setup.date_dimension(
        read_tables_as_dict(spark, folder, [CUSTOMERS, WALLETS, *FACTS])
    )
    return publish_table(warehouse_at(spark, warehouse_dir), DATES, dates)


def reload_staging(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload both staging tables with the latest valid change per key and return their union."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    staging.reload_staging(warehouse, read_deliveries(spark, export_dir))
    staged_changes = union_all(
        warehouse.read(feed.table)
        .withColumn("table_name", F.lit(feed.table.name))
        .withColumnRenamed("fee_amount", "amount")
        for feed in ALL_FEEDS
    )
    id_columns = ["table_name", "change_id", "payment_reference", "fee_type"]
    return staged_changes.select(
        *id_columns,
        "date_id",
        "amount",
        "status",
        "is_refund",
        "last_updated",
        "is_deleted"
    )


def gate_staged_batches(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Accept or reject each incoming batch as a whole and return its row counts by validation error."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    validation_tasks = (
        partial(staging.gate, warehouse, feed, changes)
        for feed, changes in read_deliveries(spark, export_dir).items()
    )
    batch_results = run_concurrently(spark, *validation_tasks)
    warehouse.publish()
    return union_all(batch_results)


def load_payments(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new payment changes into the fact table and return all payments. `stored_id` is null for new rows."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    payments_before = warehouse.read(PAYMENTS)
    loads.load(warehouse, read_deliveries(spark, export_dir, [PAYMENT_FEED]))
    columns = [
        "payment_id",
        stored_id(PAYMENTS, payments_before),
        "reference",
        *PAYMENT_STATE_COLUMNS,
        "is_deleted",
    ]
    return warehouse.read(PAYMENTS).select(columns)


def load_fees(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new fee changes for active payments and return all fees. `stored_id` is null for new rows."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    fees_before = warehouse.read(FEES)
    loads.load(warehouse, read_deliveries(spark, export_dir, [FEE_FEED]))
    return warehouse.read(FEES).select(
        "fee_id", stored_id(FEES, fees_before), *FEES.columns[1:]
    )


def run_loads(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load payments, then fees, then advance both watermarks. Return all payments with their fees."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    payments_before = warehouse.read(PAYMENTS)
    loads.load(warehouse, read_deliveries(spark, export_dir))
    loaded_payments = _payments_with_fees(
        warehouse.read(PAYMENTS), warehouse.read(FEES), payments_before
    )
    return loaded_payments.select(*PAYMENT_WITH_FEES, "last_fee_date_id")


def full_reload(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every valid change regardless of watermarks and return all payments with their fees."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    payments_before = warehouse.read(PAYMENTS)
    loads.reload_everything(warehouse, read_deliveries(spark, export_dir))
    return _payments_with_fees(
        warehouse.read(PAYMENTS), warehouse.read(FEES), payments_before
    ).select(*PAYMENT_WITH_FEES)


def resume_interrupted_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Simulate load recovery in a temporary warehouse: stop after payments, then after fees, then run to completion.

    Each attempt starts from the last published state. The control totals for both fact tables must
    match those of an uninterrupted load.
    """
    fact_by_feed = {PAYMENT_FEED: PAYMENTS, FEE_FEED: FEES}
    facts_before = read_tables_as_dict(spark, export_dir, [PAYMENTS, FEES])
    warehouse = open_warehouse(spark, export_dir)
    for stop_after in ("payments", "fees", None):
        warehouse = warehouse_at(spark, warehouse.root)
        loads.load(warehouse, read_deliveries(spark, export_dir), stop_after)
    return union_all(
        warehouse.read(fact)
        .select("*", stored_id(fact, facts_before[fact]))
        .agg(
            F.lit(feed.process).alias("process_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(*fact.key).alias("distinct_ids"),
            F.count_if(F.col("stored_id").isNull()).alias("new_rows"),
            total(*fact.money_columns).alias("money_total"),
        )
        .withColumn(
            "last_run_at", watermarks.stored_watermark(warehouse.read(WATERMARKS), feed)
        )
        for feed, fact in fact_by_feed.items()
    )


def replay_payment_batches(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the payment fact batch by batch and return all payments with their last applied `change_id`."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    payments_before = warehouse.read(PAYMENTS)
    backfill.replay_batches(
        warehouse, read_deliveries(spark, export_dir, [PAYMENT_FEED])
    )
    columns = [
        stored_id(PAYMENTS, payments_before),
        "reference",
        *PAYMENT_STATE_COLUMNS,
        "is_deleted",
        "change_id",
    ]
    return warehouse.read_stored(PAYMENTS).select(columns)


def replay_fee_batches(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill payments and fees batch by batch and return all fees with their payment reference."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    fees_before = warehouse.read(FEES)
    backfill.replay_batches(warehouse, read_deliveries(spark, export_dir))
    return (
        warehouse.read(FEES)
        .join(
            warehouse.read(PAYMENTS).select("payment_id", "reference"),
            "payment_id",
            "left",
        )
        .select(
            stored_id(FEES, fees_before),
            "reference",
            "fee_type",
            "date_id",
            "fee_amount",
        )
    )


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-batch count and delay of valid, late-arriving changes that a batch-by-batch load would skip."""
    lateness_by_table = {
        feed.table.name: backfill.feed_lateness(
            backfill.with_batch_watermark(
                read_valid_changes(spark, folder, feed), watermark
            )
        )
        for feed, watermark in watermarks.read_watermarks(
            read_table(spark, folder, WATERMARKS)
        ).items()
    }
    return union_all(
        batches.select(F.lit(name).alias("table_name"), "*")
        for name, batches in lateness_by_table.items()
    )


def append_new_payments(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append previously unseen payments to the fact table, assigning consecutive ids in arrival order."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    validated_changes = validate_changes(
        warehouse, PAYMENT_FEED, read_table(spark, export_dir, PAYMENT_FEED.table)
    )
    new_payments = loads.append_unseen_payments(
        warehouse, filter_valid_changes(validated_changes, PAYMENT_FEED)
    )
    return new_payments.select(
        "payment_id", "change_id", "reference", *PAYMENT_STATE_COLUMNS, "is_deleted"
    )


def load_and_reconcile(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the load, publish each reference's reconciliation result and return totals for the four outcomes."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    loads.load(warehouse, read_deliveries(spark, export_dir))
    return summarize_outcomes(
        publish_table(
            warehouse, refresh.RECONCILIATION, refresh.reconcile_loaded(warehouse)
        )
    )


def refresh_warehouse(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run setup, staging, load and reconciliation, then publish the four reports and return their union."""
    return refresh.read_reports(refresh.refresh(spark, export_dir, warehouse_dir))


def advance_watermarks(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Advance each watermark to its feed's latest valid change and count changes after and up to its old value."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    deliveries = read_deliveries(spark, export_dir)
    valid_changes = {
        feed: filter_valid_changes(validate_changes(warehouse, feed, changes), feed)
        for feed, changes in deliveries.items()
    }
    watermarks.get_current_watermarks(warehouse)
    progress = materialize(
        watermarks.summarize_progress(warehouse.read(WATERMARKS), valid_changes)
    )
    publish_table(warehouse, WATERMARKS, progress)
    return progress


def payment_change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the next load and return the outcome of each payment change."""
    payments, watermarks_df = read_tables(spark, folder, PAYMENTS, WATERMARKS)
    watermark = watermarks.read_watermarks(watermarks_df)[PAYMENT_FEED]
    return dry_run.payment_change_outcomes(
        read_changes_with_faults(spark, folder, PAYMENT_FEED), payments, watermark
    )


def fee_change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the next load of both feeds and return the outcome of each fee change."""
    payments, fees, watermarks_df = read_tables(
        spark, folder, PAYMENTS, FEES, WATERMARKS
    )
    feed_watermarks = watermarks.read_watermarks(watermarks_df)
    latest_payment_changes = _read_latest_changes(
        spark, folder, PAYMENT_FEED, feed_watermarks
    )
    return dry_run.fee_change_outcomes(
        read_changes_with_faults(spark, folder, FEE_FEED),
        latest_payment_changes,
        payments,
        fees,
        feed_watermarks[FEE_FEED],
    )


def parentless_fee_changes(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the orphan fee changes (no active payment) that the next load would drop, so they can be restaged."""
    payments, watermarks_df = read_tables(spark, folder, PAYMENTS, WATERMARKS)
    feed_watermarks = watermarks.read_watermarks(watermarks_df)
    latest_changes = (
        _read_latest_changes(spark, folder, feed, feed_watermarks)
        for feed in (FEE_FEED, PAYMENT_FEED)
    )
    orphan_fees = dry_run.find_orphan_fees_after_load(*latest_changes, payments)
    published_df = publish_table(
        warehouse_at(spark, warehouse_dir),
        FEE_FEED.side_table("to_restage"),
        orphan_fees,
    )
    return published_df.drop("batch_no", "date_id")


def load_restatements(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load payment changes and return the resulting restatements of approved payments by day and currency."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)

    def write_restatements(before: DataFrame, after: DataFrame) -> None:
        warehouse.replace(RESTATEMENTS, compute_restatements(before, after))

    loads.load(
        warehouse,
        read_deliveries(spark, export_dir, [PAYMENT_FEED]),
        with_payments=write_restatements,
    )
    return warehouse.read(RESTATEMENTS)


def payment_history(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every version of each staged payment with its validity interval (SCD Type 2)."""
    versions = history.build_payment_versions(
        read_valid_changes(spark, folder, PAYMENT_FEED)
    )
    published_df = publish_table(
        warehouse_at(spark, warehouse_dir), history.PAYMENT_HISTORY, versions
    )
    return published_df.select(
        "payment_reference",
        "version_no",
        "change_id",
        "valid_from",
        "valid_to",
        "amount",
        "status",
        "is_deleted",
    )


def merge_dimension_changes(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the dimension change feed into customers, merchants and wallets and return their status history."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    dimensions.merge_changes(
        warehouse, *read_tables(spark, export_dir, DIMENSION_CHANGES, STATUS_HISTORY)
    )
    history_columns = [
        "entity",
        "entity_id",
        "version_no",
        "valid_from",
        "valid_to",
        *dimensions.STATE_COLUMNS,
    ]
    current_columns = ["current_status", "merchant_name", "country_id", "currency_id"]
    return dimensions.histories_with_current_rows(warehouse).select(
        *history_columns, *current_columns
    )


def retry_held_fees(
    spark: SparkSession, export_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill both feeds, retry skipped or quarantined fee changes and return those that were applied."""
    warehouse = open_warehouse(spark, export_dir, warehouse_dir)
    backfill.replay_batches(warehouse, read_deliveries(spark, export_dir))
    change_columns = [
        "change_id",
        "payment_reference",
        "fee_type",
        "fee_amount",
        "is_deleted",
    ]
    return (
        retries.retry_fees(warehouse)
        .groupBy(change_columns)
        .agg(F.count("*").alias("fees"))
    )


def insert_with_constraints(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str | None = None,
    first_day: int = FIRST_CALENDAR_DAY,
    last_day: int = LAST_CALENDAR_DAY,
) -> DataFrame:
    """Insert exported dimensions and facts, rejecting any batch with an invalid row. Return row counts per batch.

    Missing lookup tables are created first, with a calendar from `first_day` to `last_day`.
    """
    warehouse = warehouse_at(spark, warehouse_dir)
    lookups = setup.build_lookup_sources(spark, export_dir, first_day, last_day)
    setup.create_tables(
        warehouse,
        {table: rows for table, rows in lookups.items() if not warehouse.has(table)},
    )
    batch_results = inserts.insert_batches(
        warehouse, read_tables_as_dict(spark, export_dir, list(inserts.BATCH_KEYS))
    )
    return union_all(
        batches.select(F.lit(table.name).alias("table_name"), "*")
        for table, batches in batch_results.items()
    )
