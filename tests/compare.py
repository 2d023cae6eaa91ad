"""Helpers for comparing job output with reference SQL run in DuckDB."""

import importlib
import importlib.util
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import JOBS
from tillhouse.runtime import files


def _get_reference_sql(job_name: str) -> str | None:
    module = JOBS[job_name].__module__.replace(".queries", ".sql")
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), f"{job_name.upper()}_SQL", None)


REFERENCE_QUERIES = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_matches_sql(actual: pa.Table, sql: str, folder: Path | str) -> None:
    """Assert that `actual` has the same schema and rows as the SQL result, ignoring row order."""
    expected = run_sql(sql, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns, as sorted tuples with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Disable automatic broadcast joins and partition coalescing so small tables behave like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def list_intermediate_tables(spark) -> set[str]:
    """Return the paths of intermediate tables in the session's checkpoint directory."""
    return set(
        files.glob_paths(spark, f"{spark.conf.get('spark.checkpoint.dir')}/*/step-*")
    )
