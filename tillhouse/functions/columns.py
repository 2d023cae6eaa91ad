"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Generate one row per struct, so a single scan can emit several rows per input row."""
    return F.inline(F.array(*structs))


def array_of_matches(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array of the values from the (condition, value) pairs whose condition is true."""
    return F.flatten(
        F.array(
            *(
                F.when(condition, F.array(value)).otherwise(F.array())
                for condition, value in cases
            )
        )
    )


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(column, F.lit(0))


def checked_cast(column: ColumnOrName, data_type: str) -> Column:
    """Cast to `data_type`, failing the job if a value does not fit, regardless of ANSI mode."""
    value = as_column(column)
    error_message = F.concat(
        value.cast("string"), F.lit(f" does not fit the type {data_type}")
    )
    return F.coalesce(
        value.try_cast(data_type),
        F.when(value.isNotNull(), F.raise_error(error_message)),
    )
