"""Arithmetic on date keys (yyyymmdd), month keys (yyyymm) and change timestamps.

Change timestamps are timezone-naive and never localized, so the session time zone has no effect.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.model import FIRST_CALENDAR_DAY, LAST_CALENDAR_DAY

EPOCH = datetime(1970, 1, 1)


def _drop_two_digits(key: Column) -> Column:
    return (key / 100).cast("int")


def month_of(date_id: ColumnOrName) -> Column:
    """Extract the month key from a date key."""
    return _drop_two_digits(as_column(date_id))


def year_of_month(month_id: ColumnOrName) -> Column:
    """Extract the year from a month key."""
    return _drop_two_digits(as_column(month_id))


def month_number(month_id: ColumnOrName) -> Column:
    """Convert a month key to a sequential month number, so that months can be subtracted."""
    return year_of_month(month_id) * 12 + as_column(month_id) % 100


def next_month(month_id: ColumnOrName) -> Column:
    """Return the month key of the next calendar month."""
    month = as_column(month_id)
    return F.when(month % 100 == 12, (year_of_month(month) + 1) * 100 + 1).otherwise(
        month + 1
    )


def _first_of_month(month_id: Column) -> Column:
    return F.make_date(year_of_month(month_id), month_id % 100, F.lit(1))


def date_id_to_date(date_id: ColumnOrName) -> Column:
    """Convert a date key to a date. The key must be valid; see `is_valid_date_id`."""
    month = month_of(date_id)
    return F.make_date(year_of_month(month), month % 100, as_column(date_id) % 100)


def to_date_id(date: ColumnOrName) -> Column:
    """Convert a date to a date key."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def is_valid_date_id(
    date_id: ColumnOrName,
    min_date_id: int = FIRST_CALENDAR_DAY,
    max_date_id: int = LAST_CALENDAR_DAY,
) -> Column:
    """Check whether an arbitrary integer is a valid date key within the inclusive bounds; false for null."""
    key, month = as_column(date_id), month_of(date_id)
    is_valid_month = key.between(min_date_id, max_date_id) & (month % 100).between(
        1, 12
    )
    days_in_month = F.dayofmonth(F.last_day(_first_of_month(month)))
    return F.when(is_valid_month, (key % 100).between(1, days_in_month)).otherwise(
        False
    )


def day_number(date_id: ColumnOrName) -> Column:
    """Convert a date key to days since the Unix epoch, for subtraction and window range frames."""
    return F.unix_date(date_id_to_date(date_id))


def from_day_number(day: ColumnOrName) -> Column:
    """Convert days since the Unix epoch to a date key; the inverse of `day_number`."""
    return to_date_id(F.date_from_unix_date(day))


def explode_day_range(start_day: ColumnOrName, end_day: ColumnOrName) -> Column:
    """Generate one row per day number from `start_day` through `end_day`, or none if `end_day` is earlier."""
    return F.explode(
        F.when(
            as_column(start_day) <= as_column(end_day), F.sequence(start_day, end_day)
        )
    )


def time_literal(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal; `F.lit` alone would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since the Unix epoch."""
    return seconds_between(time_literal(EPOCH), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since the Unix epoch to a timestamp; the inverse of `epoch_seconds`."""
    return time_literal(EPOCH) + F.make_dt_interval(secs=as_column(seconds))


def round_to_second(timestamp: ColumnOrName) -> Column:
    """Round a timestamp half up to whole seconds to match watermark precision."""
    seconds = F.extract(F.lit("second"), as_column(timestamp))
    return as_column(timestamp) + F.make_dt_interval(secs=F.round(seconds) - seconds)
