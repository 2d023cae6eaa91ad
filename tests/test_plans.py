"""Check physical plan properties that results on small tables cannot reveal."""

import re

import pytest

from tests.compare import CLUSTER_LIKE_CONF, settings
from tillhouse.catalog import JOBS

# Maximum shuffles allowed per job with broadcast joins disabled, including final sorts.
MAX_SHUFFLES = {
    "approval_rate_by_day": 2,
    "decline_reasons": 2,
    "merchant_net_after_fees": 6,
    "dispute_rate_by_merchant": 6,
    "check_foreign_keys": 3,
    "wallet_transfer_flows": 1,
    "reconcile_wallet_balances": 2,
    "reconcile_settlements": 4,
    "merchant_payable_ledger": 4,
    "merchant_rolling_dispute_rate": 4,
    "wallet_float_by_day": 4,
    "balance_before_payment": 3,
    "decline_retry_recovery": 5,
    "approx_heavy_merchants": 1,
}


@pytest.fixture
def plan_of(spark, sample_export):
    def get_physical_plan(name: str) -> str:
        with settings(
            spark, CLUSTER_LIKE_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            return (
                JOBS[name](spark, sample_export)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return get_physical_plan


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_jobs_stay_within_shuffle_limit_with_only_equi_joins_and_no_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert (
        len(re.findall("Exchange (hash|range)partitioning", plan)) <= MAX_SHUFFLES[name]
    )
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("decline_reasons")
    assert "EqualTo(status,declined)" in plan
    assert "ReadSchema: struct<status:string,decline_reason:string>" in plan


def test_rankings_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_merchants_by_country"))
