import pytest
from pyspark.errors import PySparkException

from tests.builders import write_export
from tests.compare import collect_sorted_rows
from tillhouse.ledger.queries import build_settlements, settle_late_payments
from tillhouse.ledger.settlements import AMOUNT_COLUMNS, record_corrections
from tillhouse.model import FEES, SETTLEMENTS
from tillhouse.plans.inserts import insert_rows
from tillhouse.plans.setup import open_warehouse
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse


def test_successive_cutoffs_settle_each_payment_once_with_interleaved_inserts(
    spark, tmp_path
):
    export = write_export(
        tmp_path,
        fact_payment=[{"amount": 100}, {"date_id": 20250705}],
        fact_settlement=[{}],
    )
    root = open_warehouse(spark, export).root
    first_run_rows = collect_sorted_rows(build_settlements(spark, export, root))
    insert_rows(
        Warehouse(spark, root),
        SETTLEMENTS,
        read_table(spark, export, SETTLEMENTS).drop("settlement_id"),
    )
    build_settlements(spark, export, root, cutoff=20250731)
    assert collect_sorted_rows(build_settlements(spark, export, root)) == first_run_rows
    with pytest.raises(ValueError, match="settled already"):
        build_settlements(spark, export, root, cutoff=20250715)
    assert collect_sorted_rows(
        read_table(spark, root, SETTLEMENTS), "settlement_id", "date_id", "gross_amount"
    ) == [(1, 20250610, 1), (2, 20250630, 100), (3, 20250610, 1), (4, 20250731, 10)]


def test_changes_to_a_settled_period_are_corrected_exactly_once(spark, tmp_path):
    payments = [
        {"reference": ref, "merchant_id": n, "amount": 100}
        for ref, n in (("raised", 1), ("reversed", 2))
    ]
    export = write_export(
        tmp_path,
        dim_merchant=[{}, {}],
        fact_payment=payments,
        fact_fees=[
            {"payment_id": 1, "fee_amount": 2},
            {"payment_id": 2, "fee_amount": 3},
        ],
        stg_payment=[
            {"payment_reference": "raised", "date_id": 20250610, "amount": 120},
            {
                "payment_reference": "reversed",
                "date_id": 20250610,
                "merchant_id": 2,
                "is_deleted": True,
            },
            {"payment_reference": "late", "date_id": 20250630, "amount": 5},
            {"payment_reference": "next period", "date_id": 20250701, "amount": 1000},
        ],
        stg_fees=[{"payment_reference": "late", "fee_amount": 1}],
    )
    root = open_warehouse(spark, export).root
    expected = [(1, 25, 1, 24), (2, -100, -3, -97)]
    assert (
        collect_sorted_rows(
            settle_late_payments(spark, export, root), "merchant_id", *AMOUNT_COLUMNS
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            record_corrections(Warehouse(spark, root), 20250630),
            "merchant_id",
            *AMOUNT_COLUMNS
        )
        == expected
    )

    insert_rows(
        Warehouse(spark, root),
        FEES,
        read_table(spark, export, FEES).filter("payment_id = 1").drop("fee_id"),
    )
    corrections_df = record_corrections(Warehouse(spark, root), 20250630)
    assert collect_sorted_rows(corrections_df, "merchant_id", *AMOUNT_COLUMNS) == [
        (1, 0, 2, -2),
        *expected,
    ]
    assert len(set(collect_sorted_rows(corrections_df, "settlement_reference"))) == 3
    with pytest.raises(ValueError, match="no period"):
        record_corrections(Warehouse(spark, root), 20250731)


def test_decimal_overflow_fails_the_job_and_writes_nothing(spark, tmp_path):
    export = write_export(
        tmp_path,
        fact_payment=[{"merchant_id": 2}, *[{"amount": "999999999999.99"}] * 2],
    )
    root = open_warehouse(spark, export).root
    with pytest.raises(PySparkException, match="does not fit"):
        build_settlements(spark, export, root)
    assert read_table(spark, root, SETTLEMENTS).isEmpty()
