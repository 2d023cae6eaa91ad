"""Entry points for the ML jobs. `folder` is the path to an export or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ml import forecast, fraud, merchant_risk, outcomes, segments
from tillhouse.model import (
    DIMENSIONS,
    DISPUTES,
    MERCHANTS,
    PAYMENTS,
    REPORTING_DAY,
    TRANSFERS,
)
from tillhouse.sources.tables import read_table, read_tables, warehouse_at

# Default holdout periods: the last quarter for the classifiers and the last four weeks for the forecast.
SCORED_FROM = 20250401
FORECAST_AFTER = 20250602


def predict_declines(
    spark: SparkSession,
    folder: str,
    warehouse_dir: str | None = None,
    scored_from: int = SCORED_FROM,
) -> DataFrame:
    """Train and save the decline classifier, then score the payments in the holdout period."""
    payments, *dimensions = read_tables(spark, folder, PAYMENTS, *DIMENSIONS)
    return outcomes.predict_declines(
        warehouse_at(spark, warehouse_dir), payments, dimensions, scored_from
    )


def predict_disputes(
    spark: SparkSession,
    folder: str,
    warehouse_dir: str | None = None,
    scored_from: int = SCORED_FROM,
) -> DataFrame:
    """Train and save the dispute classifier, then score the approved payments in the holdout period."""
    payments, disputes, *dimensions = read_tables(
        spark, folder, PAYMENTS, DISPUTES, *DIMENSIONS
    )
    return outcomes.predict_disputes(
        warehouse_at(spark, warehouse_dir), payments, disputes, dimensions, scored_from
    )


def score_merchant_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score how closely each merchant's payment activity resembles that of high-risk merchants."""
    return merchant_risk.score_merchant_risk(
        *read_tables(spark, folder, MERCHANTS, PAYMENTS, DISPUTES)
    )


def score_payment_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Score each payment for fraud using wallet behaviour, party attributes and related transfers."""
    payments, transfers, disputes, *dimensions = read_tables(
        spark, folder, PAYMENTS, TRANSFERS, DISPUTES, *DIMENSIONS
    )
    return fraud.score_payment_fraud(payments, transfers, disputes, dimensions)


def segment_customers(
    spark: SparkSession, folder: str, as_of: int = REPORTING_DAY
) -> DataFrame:
    """Cluster paying customers into five segments by recency, frequency and distinct merchant count."""
    return segments.segment_customers(read_table(spark, folder, PAYMENTS), as_of)


def forecast_daily_payments(
    spark: SparkSession, folder: str, trained_through: int = FORECAST_AFTER
) -> DataFrame:
    """Return a four-week forecast of daily payments for each merchant, along with the actuals."""
    return forecast.forecast_daily_payments(
        read_table(spark, folder, PAYMENTS), trained_through
    )
