"""Tests for dimension merges, status history and point-in-time lookups, using hand-computed expected results."""

from datetime import datetime

from tests.builders import at, write_export
from tests.compare import collect_sorted_rows, settings
from tillhouse.catalog import JOBS
from tillhouse.model import CUSTOMERS, MERCHANTS, WALLETS
from tillhouse.plans.dimensions import QUARANTINE
from tillhouse.plans.setup import open_warehouse
from tillhouse.sources.tables import read_table


def test_merge_upserts_changes_unless_superseded_by_later_review(spark, tmp_path):
    export = write_export(
        tmp_path,
        dim_merchant=[{"industry": "travel"}],
        status_history=[
            {"valid_from": at(99)},
            {"entity": "merchant", "valid_from": at(60), "risk_tier": "high"},
        ],
        stg_dimension=[
            {"kyc_status": "rejected"},
            {"customer_id": 2, "is_active": None, "country_code": "CB"},
            {"entity": "merchant", "industry": None},
            {
                "entity": "wallet",
                "wallet_id": 2,
                "customer_id": 2,
                "currency_code": "CU6",
            },
            {"entity": "wallet", "wallet_id": 3, "customer_id": 3},
            {"customer_id": 3, "country_code": "cb"},
        ],
    )
    root = open_warehouse(spark, export).root
    for _ in range(2):
        versions_df = JOBS["merge_dimension_changes"](spark, export, root)
        columns = (
            "entity",
            "entity_id",
            "version_no",
            "valid_to",
            "status",
            "tier",
            "current_status",
        )
        assert collect_sorted_rows(versions_df, *columns) == [
            ("customer", 1, 1, at(99), "rejected", "full", "approved"),
            ("customer", 1, 2, None, "approved", "full", "approved"),
            ("customer", 2, 1, None, "approved", "full", "approved"),
            ("merchant", 1, 1, None, "approved", "low", "approved"),
            ("wallet", 2, 1, None, "active", None, "active"),
        ]
        assert collect_sorted_rows(
            read_table(spark, root, CUSTOMERS), "is_active", "country_id"
        ) == [(True, 1), (True, 2)]
        assert collect_sorted_rows(read_table(spark, root, MERCHANTS), "industry") == [
            (None,)
        ]
        assert collect_sorted_rows(
            read_table(spark, root, WALLETS), "customer_id", "currency_id"
        ) == [(1, 1), (2, 6)]
        assert collect_sorted_rows(
            read_table(spark, root, QUARANTINE), "change_id"
        ) == [(5,), (6,)]


def test_late_arriving_change_between_identical_changes_creates_three_versions(
    spark, tmp_path
):
    first_export = write_export(
        tmp_path / "first",
        stg_dimension=[{"last_updated": at(1)}, {"last_updated": at(3)}],
    )
    second_export = write_export(
        tmp_path / "second",
        stg_dimension=[{"change_id": 3, "last_updated": at(2), "kyc_level": "none"}],
    )
    root = open_warehouse(spark, first_export).root
    assert JOBS["merge_dimension_changes"](spark, first_export, root).count() == 1
    versions_df = JOBS["merge_dimension_changes"](spark, second_export, root)
    assert collect_sorted_rows(versions_df, "valid_from", "tier") == [
        (at(1), "full"),
        (at(2), "none"),
        (at(3), "full"),
    ]
    assert collect_sorted_rows(read_table(spark, root, CUSTOMERS), "kyc_level") == [
        ("full",)
    ]


def test_payment_uses_statuses_as_of_start_of_day(spark, tmp_path):
    midnight = datetime(2025, 6, 10)
    export = write_export(
        tmp_path,
        fact_payment=[
            {"date_id": day} for day in (20231231, 20250609, 20250610, 20250611)
        ],
        status_history=[
            *({"entity": entity} for entity in ("customer", "merchant", "wallet")),
            {"entity": "wallet", "valid_from": midnight, "wallet_status": "closed"},
            {"entity": "wallet", "valid_from": midnight, "wallet_status": "frozen"},
            {"entity": "wallet", "valid_from": midnight, "wallet_status": None},
            {"entity": "wallet", "valid_from": midnight.replace(second=1)},
        ],
    )
    assert collect_sorted_rows(
        JOBS["statuses_at_payment"](spark, export),
        "payment_id",
        "wallet_status",
        "cleared_then",
    ) == [
        (1, None, False),
        (2, "active", True),
        (3, "frozen", False),
        (4, "active", True),
    ]


def test_status_durations_span_repeated_reviews_and_have_exact_percentiles(
    spark, tmp_path
):
    reviews = [
        {
            "entity": "merchant",
            "merchant_id": n,
            "valid_from": at(minutes),
            "risk_tier": tier,
        }
        for n in range(1, 11)
        for minutes, tier in ((0, "med"), (0.5, "medium"), (n, "high"))
    ]
    assert collect_sorted_rows(
        JOBS["status_transitions"](
            spark, write_export(tmp_path, status_history=reviews)
        )
    ) == [
        ("onboarding_status", 202506, "approved", None, 10, None, None),
        ("risk_tier", 202506, "high", None, 10, None, None),
        ("risk_tier", 202506, "medium", "high", 10, 300, 540),
    ]
