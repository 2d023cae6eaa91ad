"""Reconcile staging data with the fact tables, and compare facts before and after a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.fingerprint import fingerprint
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.functions.statuses import is_approved, is_not_deleted
from tillhouse.model import FEE_CHANGES, PAYMENT_STATE_COLUMNS
from tillhouse.operators.unions import union_all

OK, MISMATCH, MISSING_IN_SOURCE, MISSING_IN_TARGET = OUTCOMES = (
    "OK",
    "MISMATCH",
    "MISSING_IN_SOURCE",
    "MISSING_IN_TARGET",
)


def _validation_result(source_col: str, target_col: str, is_match: Column) -> Column:
    return (
        F.when(F.col(source_col).isNull(), MISSING_IN_SOURCE)
        .when(F.col(target_col).isNull(), MISSING_IN_TARGET)
        .when(is_match, OK)
        .otherwise(MISMATCH)
        .alias("validation_result")
    )


def _null_key_salt(reference_col: str, id_col: str) -> Column:
    """Return a salt column that spreads null references across partitions.

    Null keys never match, but would all shuffle to one skewed partition, which a full outer join cannot split.
    Use this on both sides: compared with a constant, the salt would become a filter rather than a join key.
    """
    return (
        F.when(F.col(reference_col).isNull(), F.col(id_col)).otherwise(0).alias("salt")
    )


def payment_fingerprint(reference_col: str) -> Column:
    """Hash a payment's reference and state columns, treating a null decline reason as an empty string."""
    state = (
        F.coalesce(column, F.lit("")) if column == "decline_reason" else column
        for column in PAYMENT_STATE_COLUMNS
    )
    return fingerprint(reference_col, *state)


def compare_payments(staged: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer join staged rows to payments, excluding soft deletes, and add a validation result.

    `staged` must have one row per reference. Staging holds only recent changes, so every older
    payment is 'MISSING_IN_SOURCE'.
    """
    source = staged.filter(is_not_deleted()).select(
        "payment_reference",
        _null_key_salt("payment_reference", "change_id"),
        payment_fingerprint("payment_reference").alias("src_hash"),
        F.col("amount").alias("source_amount"),
    )
    target = payments.filter(is_not_deleted()).select(
        F.col("reference").alias("payment_reference"),
        _null_key_salt("reference", "payment_id"),
        "payment_id",
        payment_fingerprint("reference").alias("tgt_hash"),
        F.col("amount").alias("target_amount"),
    )
    joined = source.join(target, ["payment_reference", "salt"], "full").drop("salt")
    return joined.select(
        "*",
        _validation_result(
            "src_hash", "tgt_hash", F.col("src_hash") == F.col("tgt_hash")
        ),
    )


def summarize_outcomes(comparison: DataFrame) -> DataFrame:
    """Return row counts and amounts for all four `compare_payments` outcomes, including those with no rows."""
    all_outcomes = comparison.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(OUTCOMES))).alias("validation_result")
    )
    return (
        union_all([comparison.withColumn("counted", F.lit(True)), all_outcomes])
        .groupBy("validation_result")
        .agg(
            F.count("counted").alias("row_count"),
            total("source_amount").alias("source_amount"),
            total("target_amount").alias("target_amount"),
        )
    )


def compute_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return nonzero changes in approved totals between two payment snapshots, by day and currency.

    `amount_before` covers only the payments in `before`, not necessarily all payments for that day.
    """
    sign = F.col("sign")
    return (
        union_all(
            [before.withColumn("sign", F.lit(-1)), after.withColumn("sign", F.lit(1))]
        )
        .filter(is_approved())
        .groupBy("date_id", "currency_id")
        .agg(
            total("amount", sign < 0).alias("amount_before"),
            total(sign * F.col("amount")).alias("amount_change"),
            F.sum(sign).alias("count_change"),
        )
        .filter("amount_change != 0 or count_change != 0")
    )


def compare_fees(staged: DataFrame, fees: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare non-deleted staged fees, one per key, with the stored fees of non-deleted payments.

    A key can have multiple stored fees and is 'OK' if all match the staged date and amount.
    Checking the min and max of each column is equivalent to checking every row.
    """
    key_cols = list(FEE_CHANGES.key)
    source = staged.filter(is_not_deleted()).select(
        *key_cols, "date_id", F.col("fee_amount").alias("source_amount")
    )
    payment_refs = (
        payments.filter(is_not_deleted())
        .select("payment_id", F.col("reference").alias("payment_reference"))
        .dropna()
    )
    target = (
        fees.join(payment_refs, "payment_id")
        .groupBy(key_cols)
        .agg(
            F.sum("fee_amount").cast(TOTAL_TYPE).alias("target_amount"),
            F.count("*").alias("fees"),
            F.array(F.min("date_id"), F.max("date_id")).alias("date_span"),
            F.array(F.min("fee_amount"), F.max("fee_amount")).alias("amount_span"),
        )
    )
    same_date = F.col("date_span") == F.array("date_id", "date_id")
    same_amount = F.col("amount_span") == F.array("source_amount", "source_amount")
    return source.join(target, key_cols, "full").select(
        *key_cols,
        "source_amount",
        "target_amount",
        coalesce_zero("fees").alias("target_rows"),
        _validation_result("source_amount", "fees", same_date & same_amount),
    )
