"""Reports on cross-border payments, customer retention and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import explode_structs, record
from tillhouse.functions.dates import month_number, month_of, next_month
from tillhouse.functions.money import rate, total
from tillhouse.functions.statuses import is_approved, is_purchase


def cross_border_corridors(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Aggregate cross-border payments by payer country, merchant country and currency.

    The payer is the owner of the wallet, not the customer named on the payment.
    """
    payers = wallets.join(customers, "customer_id").select(
        "wallet_id", "customer_id", F.col("country_id").alias("payer_country_id")
    )
    merchant_countries = merchants.select(
        "merchant_id", F.col("country_id").alias("merchant_country_id")
    )
    payment_totals = payments.groupBy("wallet_id", "merchant_id", "currency_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(is_approved()).alias("approvals"),
        total("amount", is_approved()).alias("amount"),
    )
    return (
        payment_totals.join(merchant_countries, "merchant_id")
        .join(payers, "wallet_id")
        .filter(F.col("payer_country_id") != F.col("merchant_country_id"))
        .groupBy("payer_country_id", "merchant_country_id", "currency_id")
        .agg(
            F.sum("attempts").alias("payments"),
            F.count_distinct("customer_id").alias("payers"),
            F.count_distinct("merchant_id").alias("merchants"),
            F.sum("approvals").alias("approved_cnt"),
            total("amount").alias("approved_amount"),
        )
    )


def customer_cohort_retention(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the share of each monthly sign-up cohort with an approved purchase, by months since sign-up."""
    cohorts = customers.select(
        "customer_id", month_of("created_date_id").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = payments.filter(is_approved() & is_purchase()).select(
        "customer_id", month_of("date_id").alias("month")
    )
    return (
        active_months.distinct()
        .join(cohorts, "customer_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("paying_customers"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", rate("paying_customers", "cohort_size"))
    )


def customer_churn(payments: DataFrame) -> DataFrame:
    """Count new, retained, returned and lost customers per month, based on approved purchases.

    A customer is lost (churned) if they purchased in the previous month but not in the current one.
    """
    month = F.col("month")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    activity_status = (
        F.when(F.col("before").isNull(), "new")
        .when(next_month("before") == month, "retained")
        .otherwise("returned")
    )
    churn_status = F.when(~F.col("after").eqNullSafe(next_month(month)), "lost")
    statuses = ("new", "retained", "returned", "lost")
    return (
        payments.filter(is_approved() & is_purchase())
        .select("customer_id", month_of("date_id").alias("month"))
        .distinct()
        .withColumns(
            {
                "before": F.lag(month).over(customer_window),
                "after": F.lead(month).over(customer_window),
            }
        )
        .select(
            explode_structs(
                record(month_id=month, kind=activity_status),
                record(month_id=next_month(month), kind=churn_status),
            )
        )
        .filter(F.col("month_id") <= payments.agg(month_of(F.max("date_id"))).scalar())
        .groupBy("month_id")
        .agg(
            *(
                F.count_if(F.col("kind") == status).alias(f"{status}_customers")
                for status in statuses
            )
        )
    )
