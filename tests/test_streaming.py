"""Test streaming jobs with out-of-order arrivals, duplicates across restarts, and crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import at, write_export, write_table
from tests.compare import (
    REFERENCE_QUERIES,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
)
from tillhouse.catalog import JOBS
from tillhouse.model import FEES, PAYMENTS, WATERMARKS
from tillhouse.plans.setup import open_warehouse
from tillhouse.runtime.session import DEFAULT_SPARK_CONF, STATE_STORE_PROVIDER_KEY
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import (
    arrivals,
    fee_matching,
    loads,
    monitors,
    queries,
    sessions,
)
from tillhouse.streaming.landing import LandingZone
from tillhouse.streaming.runner import StreamJob

STREAM_QUERIES = [name for name in JOBS if name.startswith("stream_")]


class StreamHarness:
    """A warehouse and landing zone for feeding test rows to streaming jobs."""

    def __init__(self, spark, folder: Path, export: str):
        self.spark = spark
        self.root = open_warehouse(spark, export).root
        self.landing = LandingZone(str(folder / "landing"))
        self.deliveries = 0

    def deliver(self, job: StreamJob, **feeds: list[dict]) -> Warehouse:
        """Write rows to the landing zone, run the job on all available data, and return the updated warehouse."""
        self.deliveries += 1
        for table in job.feeds:
            write_table(
                Path(self.landing.path(table), f"{self.deliveries}.parquet"),
                table,
                feeds.get(table.name, []),
            )
        self.query = job.start(self.spark, self.landing, self.root)
        self.query.awaitTermination()
        return Warehouse(self.spark, self.root)


def change(change_id: int, minutes: float = 1, **columns) -> dict:
    return {
        "change_id": change_id,
        "payment_reference": "R",
        "last_updated": at(minutes),
        **columns,
    }


@pytest.fixture(scope="module", autouse=True)
def recommended_state_store(spark):
    with settings(
        spark,
        {
            STATE_STORE_PROVIDER_KEY: DEFAULT_SPARK_CONF[STATE_STORE_PROVIDER_KEY],
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        yield


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(
        spark,
        tmp_path,
        write_export(tmp_path, fact_payment=[{"reference": "R"}], fact_fees=[{}, {}]),
    )


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    """Run each stream on rows split randomly into three batches; return the export path and result futures."""
    folder = tmp_path_factory.mktemp("shuffled")
    tables = generate_edge_case_tables(seed=2)
    export = write_export(folder, **tables)
    feeds = {
        name: random.Random(name).sample(tables[name], len(tables[name]))
        for name in ("stg_payment", "stg_fees")
    }

    def replay_shuffled(job, *_):
        harness = StreamHarness(spark, folder / job.name, export)
        return [
            harness.deliver(
                job, **{name: rows[batch::3] for name, rows in feeds.items()}
            )
            for batch in range(3)
        ][-1]

    with mock.patch.object(queries, "replay", replay_shuffled), ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        return export, {
            name: pool.submit(JOBS[name], spark, export) for name in STREAM_QUERIES
        }


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_results_are_unaffected_by_arrival_order_and_duplicates(shuffled, name):
    export, futures = shuffled
    assert_matches_sql(
        futures[name].result().toArrow(), REFERENCE_QUERIES[name], export
    )


def test_early_fee_is_buffered_and_restored_fee_keeps_its_id(rig):
    early_fee = change(1, payment_reference="later", fee_amount=3)
    fee_delete = change(2, is_deleted=True)
    warehouse = rig.deliver(
        loads.LOAD_PAYMENTS_AND_FEES_JOB, stg_fees=[early_fee, fee_delete]
    )
    assert warehouse.read(FEES).isEmpty()
    assert collect_sorted_rows(
        warehouse.read(loads.HELD_FEES), "change_id", "payment_reference"
    ) == [(1, "later")]
    warehouse = rig.deliver(
        loads.LOAD_PAYMENTS_AND_FEES_JOB,
        stg_payment=[change(1, 7, payment_reference="later")],
        stg_fees=[change(3, 5, fee_amount=2), fee_delete],
    )
    assert collect_sorted_rows(
        warehouse.read(FEES), "fee_id", "payment_id", "fee_amount"
    ) == [(1, 1, 2), (2, 1, 2), (3, 2, 3)]
    assert warehouse.read(loads.HELD_FEES).isEmpty()
    assert collect_sorted_rows(warehouse.read(WATERMARKS)) == [
        ("fees_etl", at(5)),
        ("payment_etl", at(7)),
    ]


def test_fee_change_stays_pending_until_applied_to_all_payments_with_its_reference(
    spark, tmp_path
):
    duplicate_payments = [{"reference": "R"}, {"reference": "R", "is_deleted": True}]
    harness = StreamHarness(
        spark, tmp_path, write_export(tmp_path, fact_payment=duplicate_payments)
    )
    harness.deliver(loads.LOAD_PAYMENTS_AND_FEES_JOB, stg_fees=[change(1)])
    warehouse = harness.deliver(
        loads.LOAD_PAYMENTS_AND_FEES_JOB, stg_payment=[change(1)]
    )
    assert collect_sorted_rows(warehouse.read(FEES), "payment_id") == [(1,), (2,)]


def test_late_change_merges_two_sessions_across_a_month_boundary(rig):
    warehouse = rig.deliver(
        sessions.CUSTOMER_SESSIONS_JOB,
        stg_payment=[change(1, 20), change(2, 80, status=None)],
    )
    assert sessions.read_current_sessions(warehouse).count() == 2
    warehouse = rig.deliver(
        sessions.CUSTOMER_SESSIONS_JOB, stg_payment=[change(3, 50, status="declined")]
    )
    assert collect_sorted_rows(sessions.read_current_sessions(warehouse)) == [
        (1, at(20), at(80), 3, 1, None)
    ]


def test_unmatched_fee_row_is_retracted_when_its_payment_arrives(rig):
    warehouse = rig.deliver(fee_matching.MATCH_FEES_JOB, stg_fees=[change(1, 30)])
    assert collect_sorted_rows(
        fee_matching.read_current_matches(warehouse), "fee_change_id", "lag_seconds"
    ) == [(1, None)]
    warehouse = rig.deliver(
        fee_matching.MATCH_FEES_JOB, stg_payment=[change(1, 90), change(2, 90 + 1 / 60)]
    )
    assert collect_sorted_rows(
        fee_matching.read_current_matches(warehouse), "fee_change_id", "lag_seconds"
    ) == [(1, -3600)]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_publish(
    rig, published
):
    def apply_and_crash(warehouse, batch_df):
        def publish_and_crash():
            if published:
                Warehouse.publish(warehouse)
            raise ConnectionError

        arrivals.ARCHIVE_CHANGES_JOB.apply(warehouse, batch_df)
        warehouse.publish = publish_and_crash

    with pytest.raises(StreamingQueryException):
        rig.deliver(
            replace(arrivals.ARCHIVE_CHANGES_JOB, apply=apply_and_crash),
            stg_payment=[change(1)],
        )
    warehouse = rig.deliver(
        arrivals.ARCHIVE_CHANGES_JOB, stg_payment=[change(1), change(2)]
    )
    assert collect_sorted_rows(warehouse.read(arrivals.ARCHIVE), "change_id") == [
        (1,),
        (2,),
    ]


def test_change_arriving_years_late_is_not_dropped(rig):
    rig.deliver(
        monitors.HOURLY_DECLINES_JOB, stg_payment=[change(1), change(2, 2_000_000)]
    )
    warehouse = rig.deliver(
        monitors.HOURLY_DECLINES_JOB, stg_payment=[change(1), change(3)]
    )
    assert collect_sorted_rows(warehouse.read(monitors.HOURLY_METRICS), "changes") == [
        (1,),
        (2,),
    ]


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(rig, tmp_path):
    rig.deliver(arrivals.ARCHIVE_CHANGES_JOB, stg_payment=[change(1)])
    with mock.patch.object(
        StreamJob, "_checkpoint", return_value=str(tmp_path / "empty")
    ):
        with pytest.raises(StreamingQueryException, match="CheckpointMismatch"):
            rig.deliver(arrivals.ARCHIVE_CHANGES_JOB, stg_payment=[change(2)])
    warehouse = rig.deliver(arrivals.ARCHIVE_CHANGES_JOB, stg_payment=[change(3)])
    assert collect_sorted_rows(warehouse.read(arrivals.ARCHIVE), "change_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_stale_streamed_change_does_not_overwrite_newer_batch_load(
    spark, rig, tmp_path
):
    def build_feeds(version: int, deleted: bool = False) -> dict:
        extra_change = change(10 + version, version, is_deleted=deleted)
        return {
            "stg_payment": [
                change(version, version, amount=version),
                *[extra_change | {"payment_reference": "G"}] * (version > 1),
            ],
            "stg_fees": [
                change(version, version, fee_amount=version),
                extra_change | {"fee_type": "scheme"},
            ],
        }

    rig.deliver(loads.LOAD_PAYMENTS_AND_FEES_JOB, **build_feeds(1))
    JOBS["run_loads"](
        spark,
        write_export(tmp_path / "batch", **build_feeds(3, deleted=True)),
        rig.root,
    )
    warehouse = rig.deliver(loads.LOAD_PAYMENTS_AND_FEES_JOB, **build_feeds(2))
    assert collect_sorted_rows(warehouse.read(PAYMENTS), "reference", "amount") == [
        ("R", 3)
    ]
    assert collect_sorted_rows(warehouse.read(FEES), "fee_id", "fee_amount") == [
        (1, 3),
        (2, 3),
    ]
