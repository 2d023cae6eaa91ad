"""Preview the outcome of a load without modifying the warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.statuses import is_not_deleted
from tillhouse.model import FEE_CHANGES, PAYMENT_CHANGES
from tillhouse.operators.constraints import is_valid_row
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.merge import change_version
from tillhouse.plans.merges import FEE_KEY, get_referenced_payments, parentless
from tillhouse.plans.watermarks import is_after
from tillhouse.runtime.scratch import materialize


def _classify_changes(
    checked_changes: DataFrame, keys: Sequence[str], watermark: datetime
) -> DataFrame:
    """Deduplicate changes, adding a `copies` count and a `dropped` reason (null if the change would be merged)."""
    flags = is_not_deleted().alias("live"), is_valid_row().alias("sound")
    changes = materialize(
        checked_changes.groupBy("change_id", *keys, "last_updated", *flags).agg(
            F.count("*").alias("copies")
        )
    )
    latest_versions = (
        changes.filter("sound")
        .groupBy(*keys)
        .agg(F.max(change_version()).alias("winner"))
    )
    drop_reason = (
        F.when(~F.col("sound"), "unsound")
        .when(~is_after(watermark), "stale")
        .when(F.col("change_id") != F.col("winner.change_id"), "superseded")
    )
    return materialize(
        join_group_summary(changes, latest_versions, keys).select(
            "change_id", *keys, "copies", "live", drop_reason.alias("dropped")
        )
    )


def payment_change_outcomes(
    checked_changes: DataFrame, payments: DataFrame, watermark: datetime
) -> DataFrame:
    """Return one row per payment change with its first applicable outcome and the referenced `payment_id`."""
    changes = _classify_changes(checked_changes, PAYMENT_CHANGES.key, watermark)
    existing_payments = (
        get_referenced_payments(changes, payments)
        .groupBy("payment_reference")
        .agg(
            F.min("payment_id").alias("payment_id"),
            F.min_by("is_deleted", "payment_id").alias("is_deleted"),
        )
    )
    merge_action = (
        F.when(
            F.col("payment_id").isNull(),
            F.when(F.col("live"), "insert").otherwise("ignored"),
        )
        .when(~F.col("live"), "soft_delete")
        .when(F.col("is_deleted"), "revive")
        .otherwise("update")
    )
    return join_group_summary(changes, existing_payments, ["payment_reference"]).select(
        "change_id",
        "payment_reference",
        "copies",
        F.coalesce("dropped", merge_action).alias("outcome"),
        "payment_id",
    )


def fee_change_outcomes(
    checked_changes: DataFrame,
    latest_payment_changes: DataFrame,
    payments: DataFrame,
    fees: DataFrame,
    watermark: datetime,
) -> DataFrame:
    """Return one row per fee change with its outcome after the payment merge and the existing fee count for its key."""
    keys = list(FEE_CHANGES.key)
    changes = _classify_changes(checked_changes, keys, watermark)
    live_parents = _parents_after_load(
        payments, latest_payment_changes, changes
    ).filter(is_not_deleted())
    existing_fee_counts = (
        changes.select(keys)
        .distinct()
        .join(live_parents, "payment_reference")
        .join(fees.groupBy(*FEE_KEY).count(), list(FEE_KEY), "left")
        .groupBy(keys)
        .agg(coalesce_zero(F.sum("count")).alias("stored_fees"))
    )
    merge_action = (
        F.when(F.col("stored_fees").isNull(), "parentless")
        .when(
            F.col("stored_fees") == 0,
            F.when(F.col("live"), "insert").otherwise("ignored"),
        )
        .when(F.col("live"), "update")
        .otherwise("delete")
    )
    return join_group_summary(changes, existing_fee_counts, keys).select(
        "change_id",
        *keys,
        "copies",
        F.coalesce("dropped", merge_action).alias("outcome"),
        "stored_fees"
    )


def find_orphan_fees_after_load(
    latest_fee_changes: DataFrame,
    latest_payment_changes: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Return the fee changes whose parent payment would be missing or deleted after the payment merge."""
    latest_fee_changes = materialize(latest_fee_changes)
    return parentless(
        latest_fee_changes,
        _parents_after_load(payments, latest_payment_changes, latest_fee_changes),
    )


def _parents_after_load(
    payments: DataFrame, latest_payment_changes: DataFrame, fee_changes: DataFrame
) -> DataFrame:
    """Return the expected post-load state of the fees' candidate parent payments. New payments have a null id."""
    delete_flags = latest_payment_changes.select(
        "payment_reference", F.col("is_deleted").alias("deleted_now")
    )
    return (
        get_referenced_payments(fee_changes, payments)
        .join(delete_flags, "payment_reference", "full")
        .filter(F.col("payment_id").isNotNull() | ~F.col("deleted_now"))
        .select(
            "payment_reference",
            "payment_id",
            F.coalesce("deleted_now", "is_deleted").alias("is_deleted"),
        )
    )
