"""Entry points for the approximate queries. `folder` is an export or warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.estimates import sampling, sketches
from tillhouse.model import PAYMENTS
from tillhouse.sources.tables import read_table, publish_table, warehouse_at


def approx_active_customers(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish monthly customer sketches per merchant and use them to estimate monthly and overall distinct counts."""
    monthly_sketches = sketches.build_customer_sketches(
        read_table(spark, folder, PAYMENTS)
    )
    return sketches.estimate_active_customers(
        publish_table(
            warehouse_at(spark, warehouse_dir),
            sketches.CUSTOMER_SKETCHES,
            monthly_sketches,
        )
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of approved amounts for each currency and payment method."""
    return sketches.estimate_amount_quantiles(read_table(spark, folder, PAYMENTS))


def approx_heavy_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Find merchants that account for at least one percent of a month's payments, a concentration risk."""
    return sketches.find_heavy_hitter_merchants(read_table(spark, folder, PAYMENTS))


def audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a deterministic one percent sample of payments, stratified by currency and status."""
    return sampling.audit_sample(read_table(spark, folder, PAYMENTS), seed=seed)
