"""The worked example of FIXTURES.md §3: three payments and one staged batch, small enough to check by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import write_export
from tests.compare import collect_sorted_rows
from tillhouse.catalog import JOBS
from tillhouse.model import FEES, PAYMENTS, WATERMARKS
from tillhouse.plans.refresh import RECONCILIATION
from tillhouse.sources.warehouse import Warehouse

CHANGE_TIMESTAMP = datetime(2026, 2, 23, 10)
PURCHASES = [
    {"date_id": 20260222, "amount": "45.50"},
    {
        "date_id": 20260222,
        "amount": "60.00",
        "customer_id": 2,
        "wallet_id": 2,
        "status": "declined",
        "decline_reason": "insufficient_funds",
    },
    {"date_id": 20260223, "amount": "120.00", "merchant_id": 2},
]
FEE_ROWS = [
    (0, {"date_id": 20260222, "fee_type": "platform", "fee_amount": "1.25"}),
    (0, {"date_id": 20260222, "fee_type": "interchange", "fee_amount": "0.85"}),
    (2, {"date_id": 20260223, "fee_type": "platform", "fee_amount": "2.40"}),
]


def to_decimals(*values: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, values))


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("example"),
        dim_customer=[{}, {}],
        dim_wallet=[{}, {"customer_id": 2}],
        dim_merchant=[{"merchant_name": "QuickEats"}, {"merchant_name": "TechMart"}],
        fact_payment=[
            {**row, "reference": f"PAY-00{n + 1}"} for n, row in enumerate(PURCHASES)
        ],
        fact_fees=[{**row, "payment_id": n + 1} for n, row in FEE_ROWS],
        fact_dispute=[{"opened_date_id": 20260223, "dispute_amount": "45.50"}],
        fact_transfer=[{"date_id": 20260222, "to_wallet_id": 2, "amount": "25.00"}],
        fact_wallet_balance_daily=[
            {"date_id": 20260221, "ending_balance": 200},
            {"date_id": 20260222, "ending_balance": 10},
        ],
        stg_payment=[
            {**row, "payment_reference": f"PAY-10{n}", "last_updated": CHANGE_TIMESTAMP}
            for n, row in enumerate(PURCHASES)
        ],
        stg_fees=[
            {**row, "payment_reference": f"PAY-10{n}", "last_updated": CHANGE_TIMESTAMP}
            for n, row in FEE_ROWS
        ],
        etl_watermark=[
            {"process_name": name, "last_run_at": None}
            for name in ("payment_etl", "fees_etl")
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, export, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    JOBS["refresh_warehouse"](spark, export, root)
    return Warehouse(spark, root)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            "approval_rate_by_day",
            [(date(2026, 2, 22), 2, 4, Decimal("0.5")), (date(2026, 2, 23), 2, 2, 1)],
        ),
        (
            "merchant_net_after_fees",
            [
                ("TechMart", *to_decimals("240", "4.80", "235.20")),
                ("QuickEats", *to_decimals("182", "4.20", "177.80")),
            ],
        ),
        (
            "merchant_net_per_payment",
            [
                ("TechMart", *to_decimals("240", "4.80", "235.20")),
                ("QuickEats", *to_decimals("91", "4.20", "86.80")),
            ],
        ),
        ("decline_reasons", [("insufficient_funds", 2)]),
        (
            "dispute_rate_by_merchant",
            [("QuickEats", 1, 4, Decimal("0.25")), ("TechMart", 0, 2, 0)],
        ),
    ],
)
def test_reports_return_expected_rows_in_order(spark, loaded, report, expected):
    assert JOBS[report](spark, loaded.root).collect() == expected


def test_load_continues_id_sequences_and_advances_both_watermarks(loaded):
    assert collect_sorted_rows(loaded.read(PAYMENTS), "payment_id", "reference")[
        3:
    ] == [(4, "PAY-100"), (5, "PAY-101"), (6, "PAY-102")]
    assert collect_sorted_rows(loaded.read(FEES), "fee_id", "payment_id")[3:] == [
        (4, 4),
        (5, 4),
        (6, 6),
    ]
    assert collect_sorted_rows(loaded.read(WATERMARKS)) == [
        ("fees_etl", CHANGE_TIMESTAMP),
        ("payment_etl", CHANGE_TIMESTAMP),
    ]


def test_only_the_loaded_payments_reconcile(loaded):
    labels = collect_sorted_rows(
        loaded.read(RECONCILIATION), "payment_reference", "validation_result"
    )
    assert [label for _, label in labels] == ["MISSING_IN_SOURCE"] * 3 + ["OK"] * 3


def test_settlements(spark, export):
    settlements_df = JOBS["build_settlements"](
        spark, export, after=20260221, cutoff=20260223
    )
    assert collect_sorted_rows(
        settlements_df, "merchant_id", "gross_amount", "total_fees", "net_amount"
    ) == [
        (1, *to_decimals("45.50", "2.10", "43.40")),
        (2, *to_decimals("120", "2.40", "117.60")),
    ]


def test_balances(spark, export):
    balances_df = JOBS["build_daily_balances"](spark, export, through=20260223)
    assert collect_sorted_rows(
        balances_df, "wallet_id", "date_id", "ending_balance", "balance_with_transfers"
    ) == [
        (1, 20260222, *to_decimals("154.50", "129.50")),
        (1, 20260223, *to_decimals("34.50", "9.50")),
        (2, 20260223, 10, 10),
    ]
