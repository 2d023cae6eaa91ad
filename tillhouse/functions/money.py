"""Exact decimal sums and rates. Monetary amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    ColumnOrName,
    as_column,
    checked_cast,
    coalesce_zero,
)

TOTAL_TYPE = "decimal(38,2)"
RATE_TYPE = "decimal(10,4)"
COUNT_TYPE = "decimal(19,0)"


def as_total(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for all published totals, replacing null with 0."""
    return coalesce_zero(amount).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts, optionally only for rows matching `where`; 0 if there are none."""
    return as_total(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def rate(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two counts as decimals, rounding half up to four places; null if `denominator` is 0.

    In floating point 57 / 800 would round to 0.0712; this returns 0.0713. A ratio of a million or
    more overflows `RATE_TYPE` and fails the job.
    """
    return checked_cast(
        F.try_divide(
            as_column(numerator).cast(COUNT_TYPE),
            as_column(denominator).cast(COUNT_TYPE),
        ),
        RATE_TYPE,
    )


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unrounded double; null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
