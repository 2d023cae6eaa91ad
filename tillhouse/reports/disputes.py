"""Reports on dispute volumes, resolution times and merchant dispute rates.

All window functions run over daily aggregates, so partition size is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import explode_structs, coalesce_zero, record
from tillhouse.functions.dates import (
    day_number,
    explode_day_range,
    from_day_number,
    month_number,
    month_of,
)
from tillhouse.functions.money import rate, share, total
from tillhouse.functions.statuses import is_approved, is_declined, is_purchase
from tillhouse.operators.children import with_disputes
from tillhouse.operators.joins import join_group_summary
from tillhouse.operators.unions import union_all
from tillhouse.runtime.scratch import materialize

OVERDUE_AFTER_DAYS = 30
ROLLING_DAYS = 30


def dispute_resolution_times(disputes: DataFrame) -> DataFrame:
    """Compute open and misdated counts and exact median, p90 and mean days to close, by opening month and type."""
    group_cols = ["opened_month", "dispute_type"]
    days, case_count = F.col("days"), F.col("cases")
    histogram = disputes.groupBy(
        month_of("opened_date_id").alias("opened_month"),
        "dispute_type",
        (day_number("closed_date_id") - day_number("opened_date_id")).alias("days"),
    ).agg(F.count("*").alias("cases"))
    closed_count = F.when(days >= 0, case_count)
    cumulative = histogram.withColumns(
        {
            "closed_within": F.sum(closed_count).over(
                Window.partitionBy(group_cols).orderBy("days")
            ),
            "closed_ever": F.sum(closed_count).over(Window.partitionBy(group_cols)),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("closed_within") * 100 >= F.col("closed_ever") * percent, days)
        )

    return cumulative.groupBy(group_cols).agg(
        F.sum(case_count).alias("disputes"),
        coalesce_zero(F.sum(F.when(days.isNull(), case_count))).alias("open_cnt"),
        coalesce_zero(F.sum(F.when(days < 0, case_count))).alias("misdated_cnt"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        share(F.sum(closed_count * days), F.sum(closed_count)).alias("mean_days"),
    )


def open_disputes_by_day(
    disputes: DataFrame, payments: DataFrame, end_date_id: int
) -> DataFrame:
    """Compute the end-of-day backlog's count, amount, overdue count and max age per currency through `end_date_id`.

    To avoid exploding disputes into one row per day, emit deltas when they open, become overdue
    and close. A running sum of the deltas gives the daily totals.
    """
    intervals = materialize(_aggregate_open_intervals(disputes, payments, end_date_id))
    case_count = F.col("cases")
    amount = F.col("amount")
    zero = F.lit(0)
    overdue_day = F.least(F.col("opens") + OVERDUE_AFTER_DAYS + 1, "closes")
    deltas = intervals.select(
        "currency_id",
        explode_structs(
            record(
                day="opens", open_cnt=case_count, open_amount=amount, over_30_cnt=zero
            ),
            record(
                day=overdue_day, open_cnt=zero, open_amount=zero, over_30_cnt=case_count
            ),
            record(
                day="closes",
                open_cnt=-case_count,
                open_amount=-amount,
                over_30_cnt=-case_count,
            ),
        ),
    )
    measures = ["open_cnt", "open_amount", "over_30_cnt"]
    running_window = Window.partitionBy("currency_id").orderBy("day")
    return (
        union_all([deltas, _oldest_open_by_day(intervals)])
        .groupBy("currency_id", "day")
        .agg(
            *(F.sum(measure).alias(measure) for measure in measures),
            F.max("oldest_days").alias("oldest_days"),
        )
        .select(
            "currency_id",
            from_day_number("day").alias("date_id"),
            *(
                F.sum(measure).over(running_window).alias(measure)
                for measure in measures
            ),
            "oldest_days",
        )
        .filter(F.col("open_cnt") > 0)
    )


def _aggregate_open_intervals(
    disputes: DataFrame, payments: DataFrame, end_date_id: int
) -> DataFrame:
    """Aggregate disputes by currency and the half-open day interval [opens, closes)."""
    disputed_payments = payments.join(
        disputes.select("payment_id").distinct(), "payment_id", "left_semi"
    )
    return (
        join_group_summary(
            disputes,
            disputed_payments.select("payment_id", "currency_id"),
            ["payment_id"],
        )
        .groupBy(
            "currency_id",
            day_number("opened_date_id").alias("opens"),
            F.least(
                day_number("closed_date_id"), day_number(F.lit(end_date_id)) + 1
            ).alias("closes"),
        )
        .agg(F.count("*").alias("cases"), total("dispute_amount").alias("amount"))
        .filter(F.col("opens") < F.col("closes"))
    )


def _oldest_open_by_day(intervals: DataFrame) -> DataFrame:
    """Return the age of the oldest open dispute for each currency and day with a backlog.

    A dispute becomes the oldest once all disputes opened on earlier days have closed.
    """
    earlier_days_window = (
        Window.partitionBy("currency_id")
        .orderBy("opens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("currency_id", "opens")
        .agg(F.max("closes").alias("cleared"))
        .withColumn(
            "oldest_from",
            F.greatest("opens", F.max("cleared").over(earlier_days_window)),
        )
        .withColumn("day", explode_day_range("oldest_from", F.col("cleared") - 1))
        .select(
            "currency_id", "day", (F.col("day") - F.col("opens")).alias("oldest_days")
        )
    )


def merchant_rolling_dispute_rate(
    payments: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Compute each merchant's rolling 30-day disputes per payment, for each day with a payment or new dispute."""
    merchant_disputes = disputes.join(
        payments.select("payment_id", "merchant_id"), "payment_id"
    )
    events = [
        payments.select("merchant_id", "date_id", F.lit(False).alias("is_dispute")),
        merchant_disputes.select(
            "merchant_id",
            F.col("opened_date_id").alias("date_id"),
            F.lit(True).alias("is_dispute"),
        ),
    ]
    rolling_window = (
        Window.partitionBy("merchant_id")
        .orderBy("day")
        .rangeBetween(1 - ROLLING_DAYS, 0)
    )
    return (
        union_all(events)
        .groupBy("merchant_id", "date_id")
        .agg(
            F.count_if(~F.col("is_dispute")).alias("payments"),
            F.count_if("is_dispute").alias("disputes"),
        )
        .withColumn("day", day_number("date_id"))
        .select(
            "merchant_id",
            "date_id",
            F.sum("payments").over(rolling_window).alias("payments_30d"),
            F.sum("disputes").over(rolling_window).alias("disputes_30d"),
        )
        .withColumn("dispute_rate", rate("disputes_30d", "payments_30d"))
    )


def dispute_vintages(payments: DataFrame, disputes: DataFrame, as_of: int) -> DataFrame:
    """Compute the cumulative disputed share of each month's approved purchases by age in calendar months, to `as_of`.

    Disputes lag payments by months, so recent vintages are comparable with older ones only at the
    same age. A dispute dated before its payment counts from age 0.
    """
    known_disputes = disputes.filter(F.col("opened_date_id") <= as_of)
    first_disputes = known_disputes.groupBy("payment_id").agg(
        F.min("opened_date_id").alias("opened")
    )

    def months_since_purchase(date_id: Column) -> Column:
        return month_number(month_of(date_id)) - month_number("month_id")

    disputed_count = F.when(
        F.col("disputed_at") <= F.col("months_since"), F.col("count")
    )
    return (
        payments.filter(is_approved() & is_purchase() & (F.col("date_id") <= as_of))
        .withColumn("month_id", month_of("date_id"))
        .join(first_disputes, "payment_id", "left")
        .groupBy(
            "month_id", months_since_purchase(F.col("opened")).alias("disputed_at")
        )
        .count()
        .withColumn(
            "months_since",
            F.explode(F.sequence(F.lit(0), months_since_purchase(F.lit(as_of)))),
        )
        .groupBy("month_id", "months_since")
        .agg(
            F.sum("count").alias("payments"),
            coalesce_zero(F.sum(disputed_count)).alias("disputed_cnt"),
        )
        .withColumn("disputed_rate", rate("disputed_cnt", "payments"))
    )


def risk_tier_performance(
    merchants: DataFrame, payments: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Compute decline and dispute rates by manually assigned risk tier and onboarding status."""
    count_exprs = {
        "payments": F.count("*"),
        "declined_cnt": F.count_if(is_declined()),
        "disputed_cnt": F.count_if(F.col("dispute_count") > 0),
    }
    merchant_counts = (
        with_disputes(payments, disputes)
        .groupBy("merchant_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        merchants.replace("med", "medium", "risk_tier")
        .join(merchant_counts, "merchant_id", "left")
        .groupBy("risk_tier", "onboarding_status")
        .agg(
            F.count("*").alias("merchants"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in count_exprs),
        )
        .withColumn("decline_rate", rate("declined_cnt", "payments"))
        .withColumn("disputed_rate", rate("disputed_cnt", "payments"))
    )
