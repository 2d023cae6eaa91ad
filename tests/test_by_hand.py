"""Check jobs against hand-computed results on small synthetic inputs. No expected rows are derived from SQL."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.builders import BASE_WATERMARK, at, day_id, write_export
from tests.compare import collect_sorted_rows
from tillhouse.catalog import JOBS


class JobCase(NamedTuple):
    """A job's input tables, the output columns to compare, and the expected rows in sorted order."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [dict(zip(columns.split(), row), **common_fields) for row in values]


def transfers(*values: tuple) -> list[dict]:
    return rows("from_wallet_id to_wallet_id amount date_id", *values)


def build_compromised_merchant_tables() -> dict[str, list[dict]]:
    """Build tables where all 400 wallets pay merchant 1, and the 10 fraud victims and 10 others also pay merchant 2."""
    fraud_payments = [
        {"wallet_id": wallet_id, "merchant_id": 3, "date_id": day_id(20)}
        for wallet_id in range(10)
    ]
    prior_payments = [
        {"wallet_id": wallet_id, "merchant_id": merchant_id, "date_id": day_id(0)}
        for merchant_id, wallet_count in ((1, 400), (2, 20))
        for wallet_id in range(wallet_count)
    ]
    fraud_claims = [
        {"payment_id": payment_id, "dispute_type": "fraud_claim"}
        for payment_id in range(1, 11)
    ]
    return {
        "fact_payment": fraud_payments + prior_payments,
        "fact_dispute": fraud_claims,
    }


CASES = {
    "common_points_of_purchase": JobCase(
        build_compromised_merchant_tables(), "merchant_id victims", [(2, 10)]
    ),
    "unverified_customer_exposure": JobCase(
        {
            "dim_customer": [{"kyc_status": "pending"}, {}],
            "dim_wallet": [{}, {}, {"customer_id": 2}],
            "fact_payment": [{"amount": 7, "date_id": day_id(0)}],
            "fact_transfer": transfers(
                (1, 2, 500),
                (1, 1, 500),
                (3, 1, 500),
                (2, 3, 20, day_id(29)),
                (1, 9, 1, day_id(30)),
            ),
        },
        "customer_id outflow peak_outflow peak_date_id",
        [(1, 28, 27, day_id(29))],
    ),
    "fan_in_wallets": JobCase(
        {
            "fact_transfer": transfers(
                *(
                    (sender, 10, 1, day_id(day))
                    for sender, day in [(1, 0), (1, 1), (2, 2), (3, 3), (4, 7)]
                ),
                *(
                    (sender, 11, 1, day_id(day))
                    for sender, day in [(1, 0), (2, 1), (2, 2), (3, 3), (4, 7)]
                ),
            )
        },
        "wallet_id peak_senders peak_date_id",
        [(10, 4, day_id(7))],
    ),
    "pass_through_wallets": JobCase(
        {
            "fact_transfer": transfers(
                *((1, mule, 100, day_id(0)) for mule in (2, 3, 4, 5)),
                (2, 9, 90, day_id(2)),
                (3, 9, "89.99", day_id(2)),
                (4, 9, 100, day_id(3)),
                (5, 1, 100, day_id(1)),
            )
        },
        "wallet_id passed_cnt passed_amount",
        [(2, 1, 100)],
    ),
    "fee_change_outcomes": JobCase(
        {
            "fact_payment": [{"reference": "R"}],
            "fact_fees": [{}, {}, {"fee_type": "b"}],
            "stg_payment": [{"payment_reference": "N"}],
            "stg_fees": rows(
                "payment_reference fee_type is_deleted last_updated",
                *[
                    ("R",),
                    ("R",),
                    ("R", "b", True),
                    ("R", "c", True),
                    ("N",),
                    ("X",),
                    ("R", "d", False, BASE_WATERMARK),
                    (None,),
                ],
            ),
        },
        "change_id outcome",
        [
            *enumerate(
                "superseded update delete ignored insert parentless stale unsound".split(),
                start=1,
            )
        ],
    ),
    "load_restatements": JobCase(
        {
            "fact_payment": [
                {"reference": "moved"},
                {"reference": "untouched", "amount": 500},
            ],
            "stg_payment": rows(
                "payment_reference amount", ("moved", 12), ("new", 3), date_id=20250611
            ),
        },
        "date_id amount_before amount_change count_change",
        [(20250610, 10, -10, -1), (20250611, 0, 15, 2)],
    ),
    "feed_lateness": JobCase(
        {
            "stg_fees": rows(
                "batch_no last_updated",
                (1, at(10)),
                (2, at(10)),
                (2, at(8)),
                (2, at(11)),
                payment_reference="R",
            )
        },
        "batch_no mark changes late_changes max_seconds_late",
        [(1, BASE_WATERMARK, 1, 0, 0), (2, at(10), 3, 2, 120)],
    ),
    "payment_history": JobCase(
        {
            "stg_payment": rows(
                "last_updated amount",
                (at(3), 2),
                (at(1), 9),
                (at(1), 1),
                (at(2), 1),
                payment_reference="R",
            )
        },
        "version_no change_id valid_from valid_to amount",
        [(1, 3, at(1), at(3), 1), (2, 1, at(3), None, 2)],
    ),
    "payment_method_mix": JobCase(
        {
            "fact_payment": [
                {},
                {"status": "declined"},
                {"payment_method_id": 4},
                {"payment_method_id": 5},
            ]
        },
        "payment_method month_share approval_rate",
        [("ach", 0.25, 1), ("card", 0.5, 0.5), (None, 0.25, 1)],
    ),
    "dispute_vintages": JobCase(
        {
            "fact_payment": [{"date_id": 20250430}] * 4,
            "fact_dispute": rows(
                "payment_id opened_date_id",
                (1, 20250501),
                (1, 20250601),
                (2, 20250630),
                (3, 20250701),
            ),
        },
        "months_since disputed_cnt disputed_rate",
        [(0, 0, 0), (1, 1, 0.25), (2, 2, 0.5)],
    ),
    "customer_churn": JobCase(
        {
            "fact_payment": rows(
                "customer_id date_id",
                (1, 20241231),
                (1, 20250101),
                (2, 20241201),
                (2, 20250228),
            )
        },
        "month_id new_customers retained_customers returned_customers lost_customers",
        [(202412, 2, 0, 0, 0), (202501, 0, 1, 0, 1), (202502, 0, 0, 1, 1)],
    ),
    "unsettled_payment_aging": JobCase(
        {
            "fact_payment": rows(
                "date_id amount",
                (20250501, 1),
                (20250529, 2),
                (20250530, 4),
                (20250623, 8),
            ),
            "fact_settlement": [
                {"date_id": 20250501},
                {"date_id": 20250531, "settlement_status": "failed"},
            ],
        },
        "payments up_to_7_days up_to_31_days older oldest_days",
        [(3, 8, 4, 2, 32)],
    ),
    "trial_balance": JobCase(
        {
            "fact_transfer": [{"transfer_type": "deposit", "amount": 100}],
            "fact_payment": [{"amount": 40}, {"amount": -5, "is_refund": True}],
            "fact_fees": [{"fee_amount": 2}],
            "fact_settlement": [{"net_amount": 30}],
        },
        "account debit credit closing_balance",
        [
            ("bank", 100, 30, 70),
            ("customer_funds", 40, 105, -65),
            ("fee_revenue", 0, 2, -2),
            ("merchant_payable", 37, 40, -3),
        ],
    ),
    "average_daily_balances": JobCase(
        {
            "fact_wallet_balance_daily": rows(
                "date_id ending_balance",
                (20250128, 10),
                (20250131, -1),
                (20250202, 5),
                wallet_id=1,
            )
        },
        "month_id days average_balance lowest_balance overdrawn_days",
        [(202501, 4, Decimal("7.25"), -1, 1), (202502, 2, 2, -1, 1)],
    ),
    "match_refunds": JobCase(
        {
            "fact_payment": [
                *rows("amount date_id", (10, day_id(0)), (50, day_id(5))),
                *rows(
                    "amount date_id",
                    (-10, day_id(90)),
                    (-10, day_id(91)),
                    (-51, day_id(6)),
                    is_refund=True,
                ),
            ]
        },
        "refund_id purchase_id days_between",
        [(3, 1, 90), (4, 2, 86), (5, None, None)],
    ),
    "reconcile_settlements": JobCase(
        {
            "fact_payment": rows(
                "date_id", (20250107,), (20250108,), (20250114,), (20250115,)
            ),
            "fact_fees": [{}],
            "fact_settlement": rows(
                "date_id gross_amount total_fees net_amount",
                (20250107, 10, 1, 9),
                (20250114, 10, 0, 10),
            ),
        },
        "date_id payments gross_diff fees_diff net_diff",
        [(20250114, 2, -10, 0, -10)],
    ),
    "profile_columns": JobCase(
        {
            "dim_merchant": [
                {"industry": "travel "},
                {"industry": ""},
                {"merchant_id": 10},
            ]
        },
        "column_name null_rows max_value max_length untidy_rows",
        [("industry", 1, None, 7, 2), ("merchant_id", 0, "10", None, None)],
        where="table_name = 'dim_merchant' AND column_name IN ('industry', 'merchant_id')",
    ),
    "check_questionable_fees": JobCase(
        {
            "fact_payment": [{}, {"status": "declined"}],
            "fact_fees": rows(
                "payment_id fee_amount date_id",
                (1, 1),
                (1, 1, 20250617),
                (1, 11),
                (1, 2, 20250618),
                (2, 1),
                (2, -1),
            ),
        },
        "fee_id rule",
        [(2, "booked_twice"), (3, "above_amount"), (4, "booked_late"), (5, "no_sale")],
    ),
    "check_not_null": JobCase(
        {
            "stg_payment": [
                {
                    "change_id": 5,
                    "payment_reference": None,
                    "amount": None,
                    "is_deleted": None,
                }
            ]
            * 2
        },
        "change_id column_name copies",
        [(5, "amount", 2), (5, "payment_reference", 2)],
    ),
    "check_type_bounds": JobCase(
        {
            "stg_fees": rows(
                "fee_type", ("é" * 30,), ("x" * 30 + " ",), payment_reference="R"
            )
        },
        "change_id column_name declared_length actual_length",
        [(2, "fee_type", 30, 31)],
    ),
    "check_primary_keys": JobCase(
        {
            "stg_payment": rows(
                "change_id payment_reference batch_no",
                (1, "a"),
                (1, "a"),
                (2, "b"),
                (3, "b"),
                (4, None),
                (5, "a", 2),
            )
        },
        "payment_reference row_count problem",
        [("a", 2, "redelivered"), ("b", 2, "several_versions"), (None, 1, "null_key")],
    ),
    "check_unique_references": JobCase(
        {"fact_transfer": rows("reference", ("T",), ("t",), ("T",), (None,), (None,))},
        "table_name reference first_id last_id",
        [("fact_transfer", "T", 1, 3)],
    ),
    "check_unique_merchant_names": JobCase(
        {
            "dim_merchant": [{}, {"merchant_name": "corner shop"}, {}],
            "fact_payment": [{}, {}, {"merchant_id": 2}],
        },
        "merchant_name merchants payments paid_merchants",
        [("Corner Shop", 2, 2, 1)],
    ),
    "check_foreign_keys": JobCase(
        {
            "fact_transfer": transfers((1, 5), (5, 5)),
            "stg_fees": rows("date_id", (20250229,), (None,), payment_reference="R"),
        },
        "column_name missing_value row_count",
        [("date_id", 20250229, 1), ("from_wallet_id", 5, 1), ("to_wallet_id", 5, 2)],
    ),
    "check_domains": JobCase(
        {
            "dim_merchant": rows("risk_tier", ("med",), ("medium",), ("High",)),
            "fact_payment": [{"status": "approved "}] * 2,
        },
        "column_name bad_value row_count",
        [("risk_tier", "High", 1), ("status", "approved ", 2)],
    ),
    "check_lifecycle_consistency": JobCase(
        {
            "fact_payment": [{}, {"currency_id": 2}],
            "fact_fees": [
                {"date_id": 20250609},
                {"payment_id": 9, "date_id": 20200101},
            ],
            "fact_dispute": [{"opened_date_id": 20250610, "dispute_amount": 11}],
            "fact_settlement": [{"net_amount": 0}, {}],
        },
        "rule row_id",
        [
            ("dispute_over_amount", 1),
            ("fee_before_payment", 1),
            ("net_mismatch", 2),
            ("wallet_currency", 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases concurrently, since each leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("by_hand")

    def run_case(name: str, case: JobCase) -> list[tuple]:
        result = JOBS[name](spark, write_export(base_dir / name, **case.tables))
        return collect_sorted_rows(result.filter(case.where), *case.columns.split())

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_case, name, case) for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(results, name):
    assert results[name].result() == CASES[name].expected
