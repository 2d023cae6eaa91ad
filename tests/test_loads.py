"""Tests for warehouse state after a load, beyond the rows returned by the job entry points."""

import pytest
from pyspark.sql import functions as F

from tests.builders import BASE_WATERMARK, at, write_export
from tests.compare import CLUSTER_LIKE_CONF, collect_sorted_rows, settings
from tillhouse.catalog import JOBS
from tillhouse.model import FEES, MERCHANTS, PAYMENTS, WATERMARKS
from tillhouse.operators.constraints import ConstraintViolationError
from tillhouse.plans import loads
from tillhouse.plans.merges import plan_payment_merge
from tillhouse.plans.setup import open_warehouse
from tillhouse.sources.feeds import FEE_FEED, PAYMENT_FEED, read_deliveries
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse


def change(reference: str, **columns) -> dict:
    return {"payment_reference": reference, **columns}


def state(spark, root: str) -> list[list[tuple]]:
    return [
        collect_sorted_rows(read_table(spark, root, table))
        for table in (PAYMENTS, FEES, WATERMARKS)
    ]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Write an export with one change per branch of the payment and fee merges. Payment 7 is missing but has a fee."""
    return write_export(
        tmp_path_factory.mktemp("export"),
        fact_payment=[
            {
                "reference": "updated",
                "date_id": 20250110,
                "status": "declined",
                "decline_reason": "low",
            },
            {"reference": "deleted"},
            {"reference": "revived", "status": "reversed", "is_deleted": True},
            {"reference": "stale"},
            {"reference": None, "date_id": 20250310},
        ],
        fact_fees=[
            {"payment_id": 1},
            {"payment_id": 1},
            {"payment_id": 2},
            {"payment_id": 7},
            {"payment_id": 1, "fee_type": "scheme"},
        ],
        stg_payment=[
            change("updated", amount=11),
            change("updated", amount=12),
            change("updated", amount=13, last_updated=at(30)),
            change("deleted", amount=14, is_deleted=True),
            change("revived", is_deleted=None, is_refund=None),
            change("stale", amount=15, last_updated=BASE_WATERMARK),
            change("new"),
            change("never seen", is_deleted=True, last_updated=at(90)),
            change("unsound", amount=None, merchant_id=9, last_updated=at(999)),
        ],
        stg_fees=[
            change("updated", fee_amount=2),
            change("updated", fee_type="scheme", is_deleted=True),
            change("deleted", is_deleted=True),
            change("never seen", last_updated=at(120)),
            change("stale", last_updated=BASE_WATERMARK),
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, export, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    JOBS["run_loads"](spark, export, root)
    return Warehouse(spark, root)


def test_payment_merge_handles_all_change_types(loaded):
    columns = [
        "payment_id",
        "reference",
        "date_id",
        "amount",
        "status",
        "decline_reason",
        "is_deleted",
    ]
    assert collect_sorted_rows(loaded.read(PAYMENTS), *columns) == [
        (1, "updated", 20250610, 12, "approved", None, False),
        (2, "deleted", 20250610, 14, "reversed", None, True),
        (3, "revived", 20250610, 10, "approved", None, False),
        (4, "stale", 20250610, 10, "approved", None, False),
        (5, None, 20250310, 10, "approved", None, False),
        (8, "new", 20250610, 10, "approved", None, False),
    ]


def test_fee_change_applies_to_all_matching_fees_unless_payment_is_deleted(loaded):
    assert collect_sorted_rows(
        loaded.read(FEES), "fee_id", "payment_id", "fee_amount"
    ) == [(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, 7, 1)]


def test_watermarks_advance_for_ignored_changes_but_not_invalid_changes(loaded):
    assert collect_sorted_rows(loaded.read(WATERMARKS)) == [
        ("fees_etl", at(120)),
        ("payment_etl", at(90)),
    ]


def test_invalid_stale_and_orphan_changes_are_written_to_side_tables(loaded):
    def collect_side_table(feed, purpose, *columns):
        return collect_sorted_rows(
            loaded.read(feed.side_table(purpose)), "payment_reference", *columns
        )

    assert collect_side_table(PAYMENT_FEED, "quarantine", "faults") == [
        ("unsound", ["null", "unknown_key"])
    ]
    assert (
        collect_side_table(PAYMENT_FEED, "skipped")
        == collect_side_table(FEE_FEED, "skipped")
        == [("stale",)]
    )
    assert collect_side_table(FEE_FEED, "parentless", "cause") == [
        ("deleted", "deleted_payment"),
        ("never seen", "missing_payment"),
    ]


def test_load_recovers_from_failure_and_is_idempotent(
    spark, export, loaded, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(loads, "store_marks", raise_connection_error)
        JOBS["run_loads"](spark, export, str(tmp_path))
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), WATERMARKS), "last_run_at"
    ) == [(BASE_WATERMARK,), (BASE_WATERMARK,)]
    for _ in range(2):
        JOBS["run_loads"](spark, export, str(tmp_path))
        assert state(spark, str(tmp_path)) == state(spark, loaded.root)
    for table in (
        PAYMENT_FEED.side_table("quarantine"),
        FEE_FEED.side_table("parentless"),
    ):
        assert collect_sorted_rows(
            read_table(spark, str(tmp_path), table)
        ) == collect_sorted_rows(loaded.read(table))


def test_deleted_fee_id_is_not_reused(spark, export, tmp_path):
    root = str(tmp_path / "warehouse")
    JOBS["load_fees"](spark, export, root)
    second_export = write_export(
        tmp_path, stg_fees=[change("updated", fee_type="scheme", last_updated=at(500))]
    )
    fees_df = JOBS["load_fees"](spark, second_export, root)
    assert collect_sorted_rows(fees_df.filter("fee_type = 'scheme'"), "fee_id") == [
        (6,)
    ]


def test_orphan_fees_are_recovered_unless_superseded(spark, tmp_path):
    early_fees = [change("late"), change("late", fee_type="scheme"), change("absent")]
    warehouse = open_warehouse(
        spark, write_export(tmp_path / "first", stg_fees=early_fees)
    )
    loads.load(warehouse, read_deliveries(spark, str(tmp_path / "first"), [FEE_FEED]))
    newer_change = change(
        "late", change_id=4, fee_type="scheme", fee_amount=2, last_updated=at(99)
    )
    second_export = write_export(
        tmp_path / "second", stg_payment=[change("late")], stg_fees=[newer_change]
    )
    loads.load(warehouse, read_deliveries(spark, second_export))
    assert collect_sorted_rows(loads.recover_orphan_fees(warehouse), "change_id") == [
        (1,)
    ]
    assert collect_sorted_rows(warehouse.read(FEES), "fee_type", "fee_amount") == [
        ("processing", 1),
        ("scheme", 2),
    ]
    assert collect_sorted_rows(
        warehouse.read(loads.PARENTLESS_FEES), "payment_reference"
    ) == [("absent",)]


def test_payment_backfill_matches_incremental_loads(spark, tmp_path):
    export = write_export(
        tmp_path,
        fact_payment=[{"reference": "stored"}],
        stg_payment=[
            change("inserted, then deleted", batch_no=1, last_updated=at(10)),
            change(
                "inserted, then deleted",
                batch_no=2,
                last_updated=at(21),
                is_deleted=True,
                amount=2,
            ),
            change("deleted within its batch", batch_no=1, last_updated=at(10)),
            change(
                "deleted within its batch",
                batch_no=1,
                last_updated=at(20),
                is_deleted=True,
            ),
            change("stored", batch_no=1, last_updated=at(5), amount=3),
            change("stored", batch_no=2, last_updated=at(20), amount=4),
            change("too late", batch_no=3, last_updated=at(21)),
        ],
    )
    incremental_warehouse = open_warehouse(spark, export)
    for batch_no in (1, 2, 3):
        batch_df = read_deliveries(spark, export)[PAYMENT_FEED].filter(
            F.col("batch_no") == batch_no
        )
        loads.load(incremental_warehouse, {PAYMENT_FEED: batch_df})
    root = str(tmp_path / "warehouse")
    backfill_df = JOBS["replay_payment_batches"](spark, export, root)
    assert state(spark, root) == state(spark, incremental_warehouse.root)
    assert collect_sorted_rows(backfill_df, "amount", "status") == [
        (2, "reversed"),
        (3, "approved"),
    ]
    assert collect_sorted_rows(
        read_table(spark, root, PAYMENT_FEED.side_table("skipped")),
        "change_id",
        "batch_no",
    ) == [(6, 2), (7, 3)]


def test_fee_backfill_matches_incremental_loads(spark, tmp_path):
    def make_batch_change(batch_no, reference, **columns):
        return change(
            reference, batch_no=batch_no, last_updated=at(batch_no), **columns
        )

    export = write_export(
        tmp_path,
        fact_payment=[{"reference": "stays"}, {"reference": "goes"}],
        fact_fees=[{}, {}, {"payment_id": 2}],
        stg_payment=[
            make_batch_change(2, "goes", is_deleted=True),
            make_batch_change(2, "comes"),
        ],
        stg_fees=[
            make_batch_change(1, "stays", is_deleted=True),
            make_batch_change(2, "stays", fee_amount=2),
            make_batch_change(1, "goes", fee_amount=3),
            make_batch_change(2, "goes", fee_amount=4),
            make_batch_change(1, "comes", fee_type="scheme", fee_amount=5),
            make_batch_change(2, "comes", fee_amount=6),
        ],
    )
    incremental_warehouse = open_warehouse(spark, export)
    backfill_warehouse = open_warehouse(spark, export)
    for batch_no in (1, 2):
        feeds = read_deliveries(spark, export).items()
        loads.load(
            incremental_warehouse,
            {feed: df.filter(F.col("batch_no") == batch_no) for feed, df in feeds},
        )
    fees_df = JOBS["replay_fee_batches"](spark, export, backfill_warehouse.root)
    assert state(spark, backfill_warehouse.root) == state(
        spark, incremental_warehouse.root
    )
    assert collect_sorted_rows(fees_df, "fee_amount", "stored_id") == [
        (2, None),
        (3, 3),
        (6, None),
    ]


def test_refresh_loads_new_dimensions_and_preserves_facts_and_watermarks(
    spark, tmp_path
):
    root = str(tmp_path / "warehouse")
    JOBS["refresh_warehouse"](
        spark, write_export(tmp_path / "first", stg_payment=[change("first")]), root
    )
    second_export = write_export(
        tmp_path / "second",
        dim_merchant=[{}, {}],
        stg_payment=[
            change("second", merchant_id=2, last_updated=at(61)),
            change("before the kept mark"),
        ],
    )
    JOBS["refresh_warehouse"](spark, second_export, root)
    assert collect_sorted_rows(
        read_table(spark, root, PAYMENTS), "payment_id", "reference"
    ) == [(1, "first"), (2, "second")]


def test_staging_validation_accepts_or_rejects_entire_batches(spark, tmp_path):
    changes = [
        change("a"),
        change("a"),
        change("b", batch_no=2),
        change("c", batch_no=2, status="x" * 21),
    ]
    root = str(tmp_path / "warehouse")
    JOBS["gate_staged_batches"](
        spark, write_export(tmp_path, stg_payment=changes), root
    )
    assert collect_sorted_rows(
        read_table(spark, root, PAYMENT_FEED.side_table("ready")), "change_id"
    ) == [(1,), (2,)]
    rejected_df = read_table(spark, root, PAYMENT_FEED.side_table("refused"))
    assert collect_sorted_rows(rejected_df, "change_id", "faults") == [
        (3, []),
        (4, ["too_long"]),
    ]


def test_append_is_idempotent_and_preserves_existing_files(spark, export):
    root = open_warehouse(spark, export).root
    assert collect_sorted_rows(
        JOBS["append_new_payments"](spark, export, root), "payment_id", "reference"
    ) == [(8, "new")]
    assert JOBS["append_new_payments"](spark, export, root).isEmpty()
    payments_df = read_table(spark, root, PAYMENTS)
    assert payments_df.count() == 6
    assert set(read_table(spark, export, PAYMENTS).inputFiles()) < set(
        payments_df.inputFiles()
    )


@pytest.mark.parametrize("reference", ["updated", "new"])
def test_merge_raises_on_duplicate_source_references(spark, export, reference):
    warehouse = open_warehouse(spark, export)
    changes_df = read_deliveries(spark, export)[PAYMENT_FEED].filter(
        F.col("payment_reference") == reference
    )
    with pytest.raises(ConstraintViolationError, match="several changes"):
        plan_payment_merge(warehouse, changes_df.union(changes_df))
    assert warehouse.read(PAYMENTS).count() == 5


def test_loaded_fact_reads_as_plain_scan_and_load_rewrites_only_affected_partitions(
    spark, export, tmp_path
):
    root = str(tmp_path / "warehouse")
    JOBS["run_loads"](spark, export, root)
    files_before = set(read_table(spark, root, PAYMENTS).inputFiles())
    JOBS["run_loads"](
        spark,
        write_export(
            tmp_path, stg_payment=[change("new", amount=2, last_updated=at(500))]
        ),
        root,
    )
    files_after = set(read_table(spark, root, PAYMENTS).inputFiles())
    assert files_before & files_after and all(
        "month_key=202506" in path for path in files_before ^ files_after
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = (
            JOBS["approval_rate_by_day"](spark, root)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "Join" not in plan and "Union" not in plan


def test_dates_and_codes_are_validated_against_lookup_tables_when_present(
    spark, tmp_path
):
    changes = [
        change("next year", date_id=20270104),
        change("seventh", currency_id=7),
        change("sixth", currency_id=6),
    ]
    without_lookups = write_export(
        tmp_path / "without", stg_payment=changes, dim_currency=None
    )
    with_lookups = write_export(
        tmp_path / "with",
        stg_payment=changes,
        dim_date=[{"date_id": day} for day in (20240101, 20250610, 20270104)],
        dim_currency=[{}, {"currency_id": 7, "currency_code": "NEW"}],
    )
    for export_dir, valid_references, missing_keys in (
        (without_lookups, ["sixth"], [7, 20270104]),
        (with_lookups, ["next year", "seventh"], [6]),
    ):
        assert collect_sorted_rows(
            JOBS["load_payments"](spark, export_dir), "reference"
        ) == [*zip(valid_references)]
        assert collect_sorted_rows(
            JOBS["check_foreign_keys"](spark, export_dir), "missing_value"
        ) == [*zip(missing_keys)]


def test_load_refreshes_dimensions_from_export(spark, export, tmp_path):
    root = open_warehouse(spark, export).root
    merchants = [{"merchant_name": "Renamed"}, {}]
    JOBS["load_payments"](
        spark,
        write_export(
            tmp_path, dim_merchant=merchants, stg_payment=[change("x", merchant_id=2)]
        ),
        root,
    )
    assert collect_sorted_rows(
        read_table(spark, root, PAYMENTS).filter("merchant_id = 2"), "reference"
    ) == [("x",)]
    assert collect_sorted_rows(
        read_table(spark, root, MERCHANTS), "merchant_id", "merchant_name"
    ) == [(1, "Renamed"), (2, "Corner Shop")]


def test_backfill_retains_orphan_fee_changes(spark, tmp_path):
    export = write_export(
        tmp_path,
        fact_payment=[{"reference": "deleted"}],
        stg_payment=[
            change("deleted", is_deleted=True),
            change("unseen", is_deleted=True),
            change("late", batch_no=2, last_updated=at(90)),
        ],
        stg_fees=[
            *map(change, ["deleted", "unseen", "late"]),
            change("late", batch_no=2, last_updated=at(90)),
        ],
    )
    root = open_warehouse(spark, export).root
    JOBS["replay_fee_batches"](spark, export, root)
    assert collect_sorted_rows(
        read_table(spark, root, loads.PARENTLESS_FEES), "payment_reference", "cause"
    ) == [
        ("deleted", "deleted_payment"),
        ("unseen", "missing_payment"),
    ]
