"""Daily payment count forecasts per merchant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.dates import day_number, from_day_number
from tillhouse.runtime.scratch import materialize_with_metrics

DAYS_PER_WEEK = 7

# Exponential decay factor per week, giving a half-life of about four weeks.
WEEKLY_DECAY = 0.85

# Pseudo-count for smoothing a merchant's weekday distribution towards the platform-wide one.
PRIOR_PAYMENTS = 500

# A new merchant's payments are averaged over at least this many weeks.
MIN_WEEKS = 2


def forecast_daily_payments(
    payments: DataFrame, trained_through: int, horizon_days: int = 28
) -> DataFrame:
    """Return daily `forecast` and `actual` counts over `horizon_days` for each merchant seen by `trained_through`.

    The forecast is the merchant's exponentially smoothed weekly volume times its share for that
    weekday. Both are weighted sums, so a single aggregation fits the models for all merchants.
    """
    last_day = day_number(F.lit(trained_through))
    weeks_ago = F.floor((last_day - day_number("date_id")) / DAYS_PER_WEEK)
    weight = F.pow(F.lit(WEEKLY_DECAY), weeks_ago)
    weekday_volumes = (
        F.sum(
            F.when(day_number("date_id") % DAYS_PER_WEEK == day, weight).otherwise(0.0)
        )
        for day in range(DAYS_PER_WEEK)
    )
    models, platform_metrics = materialize_with_metrics(
        payments.filter(F.col("date_id") <= trained_through)
        .groupBy("merchant_id")
        .agg(
            F.sum(weight).alias("volume"),
            F.array(*weekday_volumes).alias("by_weekday"),
            F.greatest(F.max(weeks_ago) + 1, F.lit(MIN_WEEKS)).alias("weeks"),
        ),
        shares=F.array(
            *(
                coalesce_zero(F.sum(F.col("by_weekday")[day]) / F.sum("volume"))
                for day in range(DAYS_PER_WEEK)
            )
        ),
    )
    weekday = F.col("day") % DAYS_PER_WEEK
    weekly_volume = (
        F.col("volume") * (1 - WEEKLY_DECAY) / (1 - F.pow(F.lit(WEEKLY_DECAY), "weeks"))
    )
    weekday_share = (
        F.get("by_weekday", weekday)
        + PRIOR_PAYMENTS * F.get(F.lit(platform_metrics["shares"]), weekday)
    ) / (F.col("volume") + PRIOR_PAYMENTS)
    forecasts = models.withColumn(
        "day", F.explode(F.sequence(last_day + 1, last_day + horizon_days))
    ).select(
        "merchant_id",
        from_day_number("day").alias("date_id"),
        (weekly_volume * weekday_share).alias("forecast"),
    )
    in_horizon = F.col("date_id").between(
        from_day_number(last_day + 1), from_day_number(last_day + horizon_days)
    )
    actuals = payments.filter(in_horizon).groupBy("merchant_id", "date_id").count()
    return forecasts.join(actuals, ["merchant_id", "date_id"], "left").select(
        "merchant_id", "date_id", coalesce_zero("count").alias("actual"), "forecast"
    )
