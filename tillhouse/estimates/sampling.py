"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.runtime.scratch import materialize

STRATUM = ["currency_id", "status"]

# Bucket the 64-bit hashes by their top ten bits, giving 1,024 buckets per stratum.
SLICE_SHIFT = 54


def audit_sample(payments: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample one in `one_in` payments per currency and status, rounding each sample size up.

    Selects the payments with the lowest hash of seed and payment id, so the sample depends only
    on those inputs. A histogram of the hashes determines which buckets are needed to reach the
    sample size, and only those buckets are sorted.
    """
    hashed_payments = payments.withColumn(
        "ticket", F.xxhash64(F.lit(seed), "payment_id")
    )
    hash_bucket = F.shiftright("ticket", SLICE_SHIFT)
    stratum_window = Window.partitionBy(STRATUM)
    quotas = materialize(
        hashed_payments.groupBy(*STRATUM, hash_bucket.alias("slice"))
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("sample_size", F.ceil(F.col("stratum_size") / one_in))
        .withColumn(
            "enough",
            F.sum("count").over(stratum_window.orderBy("slice"))
            >= F.col("sample_size"),
        )
        .filter("enough")
        .groupBy(*STRATUM, "stratum_size", "sample_size")
        .agg(F.min("slice").alias("last_slice"))
    )
    output_columns = ["payment_id", *STRATUM, "amount", "stratum_size", "sample_size"]
    candidates = join_group_summary(hashed_payments, quotas, STRATUM, "inner").filter(
        hash_bucket <= F.col("last_slice")
    )
    ordered_candidates = OrderedGroups.of(
        materialize(candidates.select(*output_columns, "ticket")),
        STRATUM,
        ["ticket", "payment_id"],
    )
    return (
        ordered_candidates.running_sum(place=F.lit(1))
        .rows.filter(F.col("place") <= F.col("sample_size"))
        .select(output_columns)
    )
