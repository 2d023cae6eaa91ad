"""Validate declared table constraints with expressions and joins, since Parquet does not enforce them."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, array_of_matches
from tillhouse.functions.dates import is_valid_date_id
from tillhouse.model import CODE_LIST_SIZES, DATES, LOOKUPS, TABLES, Field, Table

NULL = "null"
TOO_LONG = "too_long"
UNKNOWN_KEY = "unknown_key"


class ConstraintViolationError(ValueError):
    """Raised when a job would publish rows that violate a constraint."""


def violates_not_null(field: Field) -> Column:
    """Check whether a required column is null."""
    return F.col(field.name).isNull()


def is_too_long(field: Field) -> Column:
    """Check whether a string exceeds `max_length` in code points, including trailing spaces."""
    return F.length(field.name) > field.max_length


def has_default_parent(field: Field, tables: Collection[Table]) -> bool:
    """Check whether a foreign key references a lookup missing from `tables`, so the default id range applies."""
    parent = TABLES.get(field.parent)
    return parent in LOOKUPS and parent not in tables and field.name != parent.unique


def is_outside_default_lookup(field: Field) -> Column:
    """Check whether a foreign key is outside the default calendar or lookup id range. Nulls are treated as valid."""
    key = F.col(field.name)
    is_valid = (
        is_valid_date_id(key)
        if field.parent == DATES.name
        else key.between(1, CODE_LIST_SIZES[field.parent])
    )
    return key.isNotNull() & ~is_valid


def parent_tables(table: Table) -> list[Table]:
    """Return the tables referenced by the foreign keys of `table`."""
    return [
        TABLES[name]
        for name in dict.fromkeys(
            field.parent for field in table.fields if field.parent
        )
    ]


def _parent_keys(field: Field, parents: Mapping[Table, DataFrame]) -> DataFrame:
    parent = TABLES[field.parent]
    if parent not in parents:
        raise LookupError(f"{parent.name} is needed to check {field.name}")
    return parents[parent].select(
        field.name if field.name == parent.unique else parent.key[0]
    )


def find_orphan_keys(
    df: DataFrame, field: Field, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the distinct foreign key values missing from the parent table. Only the key column is shuffled."""
    distinct_keys = df.select(field.name).dropna().distinct()
    return distinct_keys.join(
        _parent_keys(field, parents).toDF(field.name), field.name, "left_anti"
    )


def with_violations(
    df: DataFrame,
    table: Table,
    parents: Mapping[Table, DataFrame],
    orphan_keys: Mapping[Field, DataFrame] | None = None,
) -> DataFrame:
    """Add a `faults` array listing each row's violations: 'null', 'too_long' or 'unknown_key'.

    A foreign key references the parent's primary key, or its unique code column if the names match.
    Fields in `orphan_keys` (see `find_orphan_keys`) are joined to those keys instead of the full parent table.
    """
    columns, orphan_checks = df.columns, []
    for field in table.fields:
        match_col = f"_found_{field.name}"
        if has_default_parent(field, parents):
            orphan_checks.append(is_outside_default_lookup(field))
        elif orphan_keys and field in orphan_keys:
            df = df.join(
                orphan_keys[field].toDF(match_col),
                F.col(field.name) == F.col(match_col),
                "left",
            )
            orphan_checks.append(F.col(match_col).isNotNull())
        elif field.parent:
            df = df.join(
                _parent_keys(field, parents).toDF(match_col),
                F.col(field.name) == F.col(match_col),
                "left",
            )
            orphan_checks.append(
                F.col(field.name).isNotNull() & F.col(match_col).isNull()
            )
    checks = {
        NULL: any_of(
            violates_not_null(field) for field in table.fields if field.required
        ),
        TOO_LONG: any_of(
            is_too_long(field) for field in table.fields if field.max_length
        ),
        UNKNOWN_KEY: any_of(orphan_checks),
    }
    violations = array_of_matches(
        (condition, F.lit(name)) for name, condition in checks.items()
    )
    return df.select(*columns, violations.alias("faults"))


def is_valid_row() -> Column:
    """Check whether a row passed all the checks in `with_violations`."""
    return F.size("faults") == 0


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Fill null values and missing columns with their declared defaults."""
    return df.withColumns(
        {
            field.name: (
                F.coalesce(field.name, F.lit(field.default))
                if field.name in df.columns
                else F.lit(field.default)
            )
            for field in table.fields
            if field.default is not None
        }
    )


def has_null_key(keys: Sequence[str]) -> Column:
    """Check whether any key column is null."""
    return any_of(F.col(column).isNull() for column in keys)


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return key values that are duplicated or contain a null, with `row_count` and any `extra_aggs`."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"), *extra_aggs)
    return key_counts.filter((F.col("row_count") > 1) | has_null_key(keys))


def find_unique_violations(
    df: DataFrame, column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the duplicate values of `column`, like `find_key_violations` but ignoring nulls."""
    return find_key_violations(df.dropna(subset=[column]), [column], *extra_aggs)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintViolationError` with a few sample rows if `violations` is not empty."""
    if examples := violations.take(3):
        raise ConstraintViolationError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
