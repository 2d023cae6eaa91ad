from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import settings
from tillhouse.functions import dates
from tillhouse.functions.fingerprint import fingerprint
from tillhouse.functions.money import rate, share, total


def evaluate(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def test_rate_rounds_every_ratio_half_up(spark):
    denominators_df = spark.range(1).select(
        F.explode(F.lit([3, 7, 32, 800, 1600])).alias("whole")
    )
    ratios_df = denominators_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("whole") * 2))
    )
    for denominator, numerator, actual in ratios_df.withColumn(
        "rate", rate("part", "whole")
    ).collect():
        assert actual == (Decimal(numerator) / denominator).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )


def test_division_by_zero_is_null_and_empty_total_is_zero(spark):
    assert evaluate(spark, rate(F.lit(1), F.lit(0)), share(F.lit(1), F.lit(0))) == (
        None,
        None,
    )
    assert evaluate(spark, total("id", F.lit(False))) == (0,)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_valid_date_ids_match_supported_calendar(spark, ansi):
    keys_df = spark.range(20190000, 20280000).select(
        F.col("id").cast("int").alias("key")
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        valid_df = keys_df.filter(dates.is_valid_date_id("key"))
        actual = valid_df.select(
            dates.date_id_to_date("key"), dates.from_day_number(dates.day_number("key"))
        ).collect()
    calendar = [date(2020, 1, 1) + timedelta(days) for days in range(2557)]
    assert sorted(actual) == [(day, int(day.strftime("%Y%m%d"))) for day in calendar]


def test_next_month_handles_year_rollover(spark):
    assert evaluate(
        spark, dates.next_month(F.lit(202412)), dates.next_month(F.lit(202401))
    ) == (202501, 202402)


@pytest.mark.parametrize(
    ("time", "rounded"),
    [
        (datetime(2025, 1, 1, 0, 0, 0, 499_999), datetime(2025, 1, 1)),
        (datetime(2024, 12, 31, 23, 59, 59, 500_000), datetime(2025, 1, 1)),
        (
            datetime(1969, 12, 31, 23, 59, 58, 500_000),
            datetime(1969, 12, 31, 23, 59, 59),
        ),
        # This timestamp falls in a DST gap in the session time zone.
        (datetime(2025, 9, 28, 3, 0, 0, 700_000), datetime(2025, 9, 28, 3, 0, 1)),
    ],
)
def test_timestamps_round_half_up_and_round_trip_through_epoch_seconds(
    spark, time, rounded
):
    rounded_col = dates.round_to_second(dates.time_literal(time))
    assert evaluate(
        spark, rounded_col, dates.from_epoch_seconds(dates.epoch_seconds(rounded_col))
    ) == (rounded, rounded)


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("x", "~"),
        ("ab", "c"),
        ("a", "bc"),
        ("a|1:b", ""),
        ("a", "b|0:"),
    ]
    fingerprints = evaluate(
        spark, *(fingerprint(F.lit(left), F.lit(right)) for left, right in pairs)
    )
    assert len(set(fingerprints)) == len(pairs)


def test_rate_raises_on_decimal_overflow(spark):
    with pytest.raises(PySparkException, match="does not fit"):
        evaluate(spark, rate(F.lit(10**6), F.lit(1)))
