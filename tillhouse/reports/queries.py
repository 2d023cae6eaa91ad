"""Report entry points. `folder` is the path to an export or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import (
    CUSTOMERS,
    DIMENSIONS,
    DISPUTES,
    FEES,
    MERCHANTS,
    METHODS,
    PAYMENT_METHODS,
    PAYMENTS,
    REPORTING_DAY,
    SETTLEMENTS,
    STATUS_HISTORY,
    TRANSFERS,
)
from tillhouse.reports import (
    approvals,
    customers,
    disputes,
    lifecycle,
    published,
    revenue,
    statuses,
)
from tillhouse.sources.tables import (
    create_literal_df,
    read_table,
    read_tables,
    publish_table,
    list_tables,
    warehouse_at,
)


def approval_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily payment approval rate."""
    return published.approval_rate_by_day(read_table(spark, folder, PAYMENTS))


def merchant_net_after_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Return approved amount net of fees by merchant name, counting a payment once per fee (legacy behavior)."""
    return published.merchant_net_after_fees(
        *read_tables(spark, folder, PAYMENTS, MERCHANTS, FEES)
    )


def merchant_net_per_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return approved amount net of fees by merchant name, corrected to count each payment once."""
    return published.merchant_net_per_payment(
        *read_tables(spark, folder, PAYMENTS, MERCHANTS, FEES)
    )


def decline_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count declined payments by reason, most frequent first."""
    return published.decline_reasons(read_table(spark, folder, PAYMENTS))


def dispute_rate_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Return disputes per payment by merchant name, in descending order."""
    return published.dispute_rate_by_merchant(
        *read_tables(spark, folder, PAYMENTS, MERCHANTS, DISPUTES)
    )


def payment_lifecycle(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one denormalized row per payment with its dimensions, fees, disputes and settlement date."""
    lifecycle_df = lifecycle.payment_lifecycle(
        *read_tables(spark, folder, PAYMENTS, *DIMENSIONS, FEES, DISPUTES, SETTLEMENTS)
    )
    return publish_table(
        warehouse_at(spark, warehouse_dir), lifecycle.PAYMENT_LIFECYCLE, lifecycle_df
    )


def fee_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return fee revenue by month, currency and fee type, with year-to-date totals."""
    return revenue.fee_revenue_by_month(*read_tables(spark, folder, FEES, PAYMENTS))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales, refunds, fees and take rate per currency at month, quarter, year and all-time grains."""
    return revenue.revenue_rollup(*read_tables(spark, folder, PAYMENTS, FEES))


def top_merchants_by_country(
    spark: SparkSession, folder: str, top: int = 10
) -> DataFrame:
    """Return the top merchants per country and currency, with their share of approved volume."""
    return revenue.top_merchants_by_country(
        *read_tables(spark, folder, PAYMENTS, MERCHANTS), top
    )


def merchant_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month growth in approved volume for each merchant."""
    return revenue.merchant_monthly_growth(read_table(spark, folder, PAYMENTS))


def approval_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approval rate by payment method, KYC level and industry, with all subtotals."""
    return approvals.approval_cube(
        *read_tables(spark, folder, PAYMENTS, CUSTOMERS, MERCHANTS)
    )


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment method's monthly share of payments and approval rate."""
    default_methods = create_literal_df(
        spark, METHODS, list(enumerate(PAYMENT_METHODS, start=1))
    )
    methods = (
        read_table(spark, folder, METHODS)
        if METHODS in list_tables(spark, folder)
        else default_methods
    )
    return approvals.payment_method_mix(read_table(spark, folder, PAYMENTS), methods)


def decline_retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of declined purchases approved on retry within a week, by decline reason."""
    return approvals.decline_retry_recovery(read_table(spark, folder, PAYMENTS))


def transfer_completion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed, pending and failed transfers by month and transfer type."""
    return approvals.transfer_completion_rates(read_table(spark, folder, TRANSFERS))


def cross_border_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Return cross-border payment counts and approved volume by wallet owner country and merchant country."""
    return customers.cross_border_corridors(
        *read_tables(spark, folder, PAYMENTS, *DIMENSIONS)
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return paying-customer retention by monthly sign-up cohort and months since sign-up."""
    return customers.customer_cohort_retention(
        *read_tables(spark, folder, CUSTOMERS, PAYMENTS)
    )


def customer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and churned paying customers by month."""
    return customers.customer_churn(read_table(spark, folder, PAYMENTS))


def dispute_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return dispute resolution times by dispute type and month opened."""
    return disputes.dispute_resolution_times(read_table(spark, folder, DISPUTES))


def open_disputes_by_day(
    spark: SparkSession, folder: str, through: int = REPORTING_DAY
) -> DataFrame:
    """Return end-of-day snapshots of the count, amount and age of open disputes."""
    return disputes.open_disputes_by_day(
        *read_tables(spark, folder, DISPUTES, PAYMENTS), through
    )


def merchant_rolling_dispute_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's rolling 30-day dispute rate."""
    return disputes.merchant_rolling_dispute_rate(
        *read_tables(spark, folder, PAYMENTS, DISPUTES)
    )


def dispute_vintages(
    spark: SparkSession, folder: str, as_of: int = REPORTING_DAY
) -> DataFrame:
    """Return cumulative dispute rates by sales month and age, so vintages can be compared at equal maturity."""
    return disputes.dispute_vintages(
        *read_tables(spark, folder, PAYMENTS, DISPUTES), as_of
    )


def risk_tier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return observed decline and dispute rates by merchant risk tier and onboarding status."""
    return disputes.risk_tier_performance(
        *read_tables(spark, folder, MERCHANTS, PAYMENTS, DISPUTES)
    )


def statuses_at_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare customer, merchant and wallet statuses as of each payment's date with their current statuses."""
    return statuses.statuses_at_payment(
        *read_tables(spark, folder, PAYMENTS, STATUS_HISTORY, *DIMENSIONS)
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transition counts and durations for KYC status, onboarding status, risk tier and wallet status."""
    return statuses.status_transitions(read_table(spark, folder, STATUS_HISTORY))
