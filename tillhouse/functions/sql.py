"""Expressions shared by the packages' `sql` modules.

Those modules define each job's expected output as a DuckDB reference query, which is not designed
to scale. The tests compare every job with its reference query.
"""


def day(date_id: str) -> str:
    """Return SQL that parses a date key as a date, or null if it is invalid."""
    return f"try_strptime(({date_id})::VARCHAR, '%Y%m%d')::DATE"


def date_key(date: str) -> str:
    """Return SQL that converts a date to a date key."""
    return f"strftime({date}, '%Y%m%d')::INT"


def in_calendar(date_id: str) -> str:
    """Return SQL that checks whether a date key is a valid date within the calendar range."""
    return f"({date_id} BETWEEN 20200101 AND 20261231 AND {day(date_id)} IS NOT NULL)"


def rate(numerator: str, denominator: str) -> str:
    """Return SQL for a count ratio rounded half up to four places, using integers to avoid DuckDB's float division."""
    return f"(((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))::BIGINT * 0.0001)::DECIMAL(10,4)"


def total(amount: str, where: str = "true") -> str:
    """Return SQL that sums a monetary amount, defaulting to 0 for empty input."""
    return f"coalesce(sum({amount}) FILTER (WHERE {where}), 0)::DECIMAL(38,2)"
