"""Check that every job that writes to a warehouse is idempotent."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import BASE_WATERMARK, write_export
from tests.compare import collect_sorted_rows, settings
from tillhouse.catalog import JOBS
from tillhouse.model import Table
from tillhouse.plans.setup import open_warehouse
from tillhouse.sources.warehouse import Warehouse

WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse_dir" in inspect.signature(job).parameters
]

# Audit tables may change on a rerun: they record what each run did, such as skipping already loaded changes.
AUDIT_TABLE_SUFFIXES = (
    "_skipped",
    "_retried",
    "_refused",
    "_restatements",
    "model_quality",
)


@pytest.fixture(scope="module")
def reruns(spark, tmp_path_factory):
    """Map each job to a future listing the non-audit tables its second run changed. Jobs run concurrently."""
    feed = [{"payment_reference": reference} for reference in ("stored", "new", None)]
    export = write_export(
        tmp_path_factory.mktemp("reruns"),
        fact_payment=[
            {"reference": "stored"},
            {"date_id": 20250110, "status": "declined"},
        ],
        fact_fees=[{}],
        fact_wallet_balance_daily=[{}],
        stg_payment=[
            *feed,
            {"payment_reference": "late", "last_updated": BASE_WATERMARK},
        ],
        stg_fees=[*feed, {"payment_reference": "absent"}],
        stg_dimension=[{"kyc_status": "rejected"}],
    )

    def find_tables_changed_by_rerun(name: str) -> list[str]:
        root = open_warehouse(spark, export).root
        snapshots = []
        for _ in range(2):
            JOBS[name](spark, export, root)
            snapshots.append(Warehouse(spark, root))
        data_tables = [
            table
            for table in snapshots[1].table_names
            if not table.endswith(AUDIT_TABLE_SUFFIXES)
        ]
        dfs_by_table = {
            table: [snapshot.read(Table(table)) for snapshot in snapshots]
            for table in data_tables
        }
        return [
            table
            for table, (first_df, second_df) in dfs_by_table.items()
            if set(first_df.inputFiles()) != set(second_df.inputFiles())
            and collect_sorted_rows(first_df) != collect_sorted_rows(second_df)
        ]

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}), ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        return {
            name: pool.submit(find_tables_changed_by_rerun, name)
            for name in WRITING_JOBS
        }


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_job_is_idempotent(reruns, name):
    assert reruns[name].result() == []
