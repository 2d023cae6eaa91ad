import shutil
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import write_export
from tests.compare import (
    CLUSTER_LIKE_CONF,
    REFERENCE_QUERIES,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
)
from tillhouse.catalog import JOBS
from tillhouse.model import EXPORTED_TABLES, PAYMENTS, Layout, Table
from tillhouse.operators.constraints import ConstraintViolationError
from tillhouse.runtime.scratch import materialize, release_materialized, temporary_steps
from tillhouse.sources.tables import read_table, publish_table
from tillhouse.sources.warehouse import POINTER_FILE, Warehouse, WriteConflict

DAYS = Table("days", layout=Layout("date_id"))
EVENTS = Table("events", key=("id",), layout=Layout("date_id"))


def days(spark, *date_ids):
    return spark.range(1).select(F.explode(F.lit(list(date_ids))).alias("date_id"))


def get_input_files(df) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_write_is_visible_to_readers_only_after_publish(spark, warehouse):
    first_snapshot_df = publish_table(warehouse, DAYS, days(spark, 20250101))
    warehouse.replace(DAYS, days(spark, 20250102))
    assert collect_sorted_rows(read_table(spark, warehouse.root, DAYS)) == [(20250101,)]
    warehouse.publish()
    assert collect_sorted_rows(read_table(spark, warehouse.root, DAYS)) == [(20250102,)]
    assert collect_sorted_rows(first_snapshot_df) == [(20250101,)]


def test_second_concurrent_writer_raises_conflict_and_changes_nothing(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    publish_table(warehouse, DAYS, days(spark, 20250101))
    with pytest.raises(WriteConflict):
        publish_table(concurrent_writer, DAYS, days(spark, 20250102))
    assert collect_sorted_rows(read_table(spark, warehouse.root, DAYS)) == [(20250101,)]


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "50% of a wärehouse"))
    events_df = spark.sql(
        "VALUES (0L, 20250101), (1L, 20250201), (2L, 20250301) AS events (id, date_id)"
    )
    files_before = get_input_files(publish_table(warehouse, EVENTS, events_df))
    for changes in [
        "(1L, 20250501, false), (3L, 20250501, false)",
        "(1L, 20250401, false), (3L, 20250501, true)",
    ]:
        warehouse.upsert(
            EVENTS,
            spark.sql(f"VALUES {changes} AS changes (id, date_id, gone)"),
            F.col("gone"),
        )
        warehouse.publish()
    assert [
        path.parent.name
        for path in files_before - get_input_files(warehouse.read(EVENTS))
    ] == ["month_key=202502"]
    assert len(get_input_files(warehouse.read_days(EVENTS, 20250301, 20250430))) == 2
    assert {Path(path).parent.name[-2:] for path in warehouse.unused_files()} == {
        "02",
        "05",
    }

    copied_df = read_table(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "copy")), EVENTS
    )
    assert collect_sorted_rows(copied_df) == [
        (0, 20250101),
        (1, 20250401),
        (2, 20250301),
    ]
    assert all(
        path.is_relative_to(tmp_path / "copy") for path in get_input_files(copied_df)
    )


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr("tillhouse.sources.warehouse.MIN_SIFTED_BYTES", 1)
    monkeypatch.setattr("tillhouse.sources.warehouse.MIN_CARRIED_BYTES", 1)
    monkeypatch.setattr("tillhouse.plans.merges.MIN_SIFTED_CHANGES", 1)
    monkeypatch.setattr("tillhouse.operators.joins.MAX_LITERAL_KEYS", 0)


def test_upsert_preserves_file_layout_of_unchanged_rows_in_large_files(
    spark, warehouse, as_if_large
):
    table = Table("clustered", key=("id",), layout=Layout("date_id", ("id",)))

    def read_ids_by_file() -> list[list[int]]:
        return sorted(
            duckdb.read_parquet(str(path)).df()["id"].tolist()
            for path in get_input_files(warehouse.read(table))
        )

    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "20"}):
        publish_table(
            warehouse, table, spark.range(400).withColumn("date_id", F.lit(20250101))
        )
    unchanged_ids_by_file = [
        [row_id for row_id in ids if row_id % 10] for ids in read_ids_by_file()
    ]
    warehouse.upsert(
        table,
        spark.range(0, 420, 10).withColumn("date_id", F.lit(20250201)),
        F.col("id") == 50,
    )
    assert collect_sorted_rows(warehouse.read(table)) == [
        (row_id, 20250101 if row_id % 10 else 20250201)
        for row_id in [*range(401), 410]
        if row_id != 50
    ]
    ids_by_file = read_ids_by_file()
    # Bloom filter false positives also move unchanged rows out of their files.
    assert sum(ids in ids_by_file for ids in unchanged_ids_by_file) >= 15 and all(
        ids == sorted(ids) for ids in ids_by_file
    )


def test_streaming_loads_into_large_files_match_reference_query(
    spark, awkward_export, as_if_large
):
    result = JOBS["stream_loads"](spark, awkward_export).toArrow()
    assert_matches_sql(result, REFERENCE_QUERIES["stream_loads"], awkward_export)


def test_pointer_file_size_stays_constant_across_commits(spark, warehouse):
    pointer_sizes = set()
    for date_id in range(20250101, 20250106):
        warehouse.append(DAYS, days(spark, date_id))
        warehouse.publish()
        pointer_sizes.add(Path(warehouse.root, POINTER_FILE).stat().st_size)
    assert (
        len(pointer_sizes) == 1 and read_table(spark, warehouse.root, DAYS).count() == 5
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_append_casts_to_table_schema_and_fails_on_overflow(spark, warehouse, ansi):
    table = Table("numbers")
    warehouse.append(table, spark.sql("SELECT 1 AS n"))
    warehouse.append(table, spark.sql("SELECT 2L AS n"))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="does not fit"
    ):
        warehouse.append(table, spark.sql("SELECT 3000000000L AS n"))
    assert warehouse.read(table).dtypes == [("n", "int")] and collect_sorted_rows(
        warehouse.read(table)
    ) == [(1,), (2,)]


def test_create_warehouse_loads_each_source_row_once_even_after_a_rerun(
    spark, awkward_export, warehouse
):
    for _ in range(2):
        JOBS["create_warehouse"](spark, awkward_export, warehouse.root)
    for table in EXPORTED_TABLES:
        assert collect_sorted_rows(
            read_table(spark, warehouse.root, table)
        ) == collect_sorted_rows(read_table(spark, awkward_export, table))


@pytest.mark.parametrize(
    "broken",
    [
        {"fact_fees": [{"fee_id": 1}, {"fee_id": 1}]},
        {"fact_wallet_balance_daily": [{"date_id": None}]},
        {"dim_currency": [{"currency_code": "USD"}, {"currency_code": "USD"}]},
    ],
)
def test_key_constraint_violation_aborts_creation_of_all_tables(
    spark, tmp_path, warehouse, broken
):
    with pytest.raises(ConstraintViolationError, match=next(iter(broken))):
        JOBS["create_warehouse"](
            spark, write_export(tmp_path, **broken), warehouse.root
        )
    assert Warehouse(spark, warehouse.root).table_names == []


def test_payments_are_partitioned_by_month_and_clustered_by_merchant_with_bloom_filters(
    spark, sample_export, warehouse
):
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "30"}):
        payments_df = publish_table(
            warehouse, PAYMENTS, read_table(spark, sample_export, PAYMENTS)
        )
    footers = duckdb.sql(
        f"FROM parquet_metadata({list(map(str, get_input_files(payments_df)))})"
    ).df()
    date_metadata = footers[footers.path_in_schema == "date_id"]
    assert (date_metadata.stats_min.str[:6] == date_metadata.stats_max.str[:6]).all()
    merchant_metadata = footers[
        (footers.path_in_schema == "merchant_id")
        & footers.file_name.str.contains("=202412/")
    ]
    merchant_ranges = sorted(
        zip(
            merchant_metadata.stats_min.astype(int),
            merchant_metadata.stats_max.astype(int),
        )
    )
    assert len(merchant_ranges) > 1 and all(
        left[1] <= right[0] for left, right in pairwise(merchant_ranges)
    )
    customer_metadata = footers[footers.path_in_schema == "customer_id"]
    # Parquet omits the Bloom filter when a column chunk is fully dictionary-encoded.
    assert (
        customer_metadata.bloom_filter_offset.notna()
        | customer_metadata.encodings.str.contains("DICTIONARY")
    ).all()


def test_materialize_writes_to_checkpoint_dir_and_scope_deletes_only_its_own_files(
    spark,
):
    retained_files = get_input_files(materialize(spark.range(3)))
    with temporary_steps(spark):
        temp_files = get_input_files(materialize(spark.range(3)))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in retained_files | temp_files
    )
    release_materialized(spark.read.parquet(*map(str, retained_files)))
    assert all(path.exists() for path in retained_files)
    assert not any(path.exists() for path in temp_files)
