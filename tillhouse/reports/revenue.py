"""Sales and fee revenue reports by period and merchant. Amounts are never summed across currencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import explode_structs, record
from tillhouse.functions.dates import (
    month_of,
    next_month,
    date_id_to_date,
    year_of_month,
)
from tillhouse.functions.money import TOTAL_TYPE, share, total
from tillhouse.functions.statuses import is_approved, is_purchase
from tillhouse.operators.children import with_fees


def fee_revenue_by_month(fees: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum fees by booking month, currency and type, with year-to-date totals. Orphan fees have a null currency."""
    monthly = (
        fees.join(payments.select("payment_id", "currency_id"), "payment_id", "left")
        .groupBy(month_of("date_id").alias("month_id"), "currency_id", "fee_type")
        .agg(F.count("*").alias("fee_count"), total("fee_amount").alias("revenue"))
    )
    ytd_window = Window.partitionBy(
        "currency_id", "fee_type", year_of_month("month_id")
    ).orderBy("month_id")
    return monthly.withColumn("year_to_date", F.sum("revenue").over(ytd_window))


def revenue_rollup(payments: DataFrame, fees: DataFrame) -> DataFrame:
    """Roll up approved sales, refunds, fees and take rate per currency at month, quarter, year and all-time grains."""
    daily = (
        with_fees(payments.filter(is_approved()), fees)
        .groupBy("currency_id", "date_id")
        .agg(
            F.count("*").alias("payments"),
            total("amount", is_purchase()).alias("purchases"),
            total(F.abs("amount"), ~is_purchase()).alias("refunds"),
            total("fee_total").alias("fees"),
        )
    )
    payment_date = date_id_to_date("date_id")
    measures = ["payments", "purchases", "refunds", "fees"]
    levels = ["currency_id", "year", "quarter", "month"]
    # Grouping sets replicate each input row once per grain, so roll up daily totals rather than raw payments.
    rollup = (
        daily.withColumns(
            {
                "year": F.year(payment_date),
                "quarter": F.quarter(payment_date),
                "month": F.month(payment_date),
            }
        )
        .groupingSets([levels[:depth] for depth in (4, 3, 2, 1)], *levels)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    grain_labels = (
        F.when(F.col(level).isNotNull(), level)
        for level in ("month", "quarter", "year")
    )
    grain = F.coalesce(*grain_labels, F.lit("all")).alias("grain")
    return rollup.select(
        "currency_id",
        grain,
        *levels[1:],
        *measures,
        share("fees", "purchases").alias("take_rate"),
    )


def top_merchants_by_country(
    payments: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` merchants by approved amount per country and currency, with their market share."""
    market_keys = ["country_id", "currency_id"]
    volumes = (
        payments.filter(is_approved())
        .groupBy("merchant_id", "currency_id")
        .agg(total("amount").alias("gross"))
        .join(merchants, "merchant_id")
    )
    # Keep the rank filter separate from the market totals so each task can prune to its top N before the shuffle.
    rank_window = Window.partitionBy(market_keys).orderBy(
        F.desc("gross"), "merchant_id"
    )
    top_merchants = volumes.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(F.col("rank_no") <= top_n)
    market_totals = volumes.groupBy(market_keys).agg(
        F.sum("gross").alias("market_gross")
    )
    return top_merchants.join(market_totals, market_keys).select(
        *market_keys,
        "rank_no",
        "merchant_id",
        "merchant_name",
        "gross",
        share("gross", "market_gross").alias("volume_share"),
    )


def merchant_monthly_growth(payments: DataFrame) -> DataFrame:
    """Return month-over-month growth in approved amount per merchant, including the month after activity stops."""
    group_keys = ["merchant_id", "currency_id"]
    monthly = (
        payments.filter(is_approved())
        .groupBy(*group_keys, month_of("date_id").alias("month"))
        .agg(total("amount").alias("amount"))
    )
    zero = F.lit(0).cast(TOTAL_TYPE)
    current_and_next_month = explode_structs(
        record(month_id="month", gross="amount", previous_gross=zero),
        record(month_id=next_month("month"), gross=zero, previous_gross="amount"),
    )
    gross = F.col("gross")
    previous_gross = F.col("previous_gross")
    return (
        monthly.select(*group_keys, current_and_next_month)
        .filter(F.col("month_id") <= payments.agg(month_of(F.max("date_id"))).scalar())
        .groupBy(*group_keys, "month_id")
        .agg(total(gross).alias("gross"), total(previous_gross).alias("previous_gross"))
        .withColumn(
            "growth",
            F.when(previous_gross > 0, share(gross - previous_gross, previous_gross)),
        )
    )
