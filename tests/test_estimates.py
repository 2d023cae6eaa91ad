"""Tests that compare approximate aggregations and samples with exact results."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import CLUSTER_LIKE_CONF, collect_sorted_rows, settings
from tillhouse.catalog import JOBS
from tillhouse.estimates.sampling import audit_sample
from tillhouse.model import PAYMENTS
from tillhouse.sources.tables import read_table


@pytest.fixture(scope="module", params=["large", "awkward"])
def folder(request, data_dir, awkward_export):
    return str(data_dir / "sf0.1") if request.param == "large" else awkward_export


@pytest.fixture(scope="module")
def payments(folder):
    payments_pdf = pd.read_parquet(f"{folder}/fact_payment.parquet")
    return payments_pdf.assign(month_id=payments_pdf.date_id // 100)


def test_approx_active_customers_within_tolerance(spark, folder, payments):
    approved = payments[payments.status == "approved"]
    both_grains = pd.concat([approved, approved.assign(month_id=0)])
    exact = both_grains.groupby(["merchant_id", "month_id"]).customer_id.agg(
        ["size", "nunique"]
    )
    estimates = (
        JOBS["approx_active_customers"](spark, folder)
        .fillna(0)
        .toPandas()
        .sort_values(["merchant_id", "month_id"])
    )
    assert list(zip(estimates.merchant_id, estimates.month_id)) == list(exact.index)
    assert list(estimates.payments) == list(exact["size"])
    error = (exact["nunique"] - estimates.customers.values).abs()
    assert (error <= (0.05 * exact["nunique"]).clip(lower=1)).all()


def test_approx_amount_quantiles_within_tolerance(spark, folder, payments):
    sales = payments[(payments.status == "approved") & ~payments.is_refund].groupby(
        ["currency_id", "payment_method_id"]
    )
    estimates = JOBS["approx_amount_quantiles"](spark, folder).collect()
    assert len(estimates) == sales.ngroups
    for row in estimates:
        amounts = sales.get_group((row.currency_id, row.payment_method_id)).amount
        assert (row.payments, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts.min(),
            amounts.max(),
        )
        for value, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert (amounts == value).any()
            assert (amounts < value).sum() <= (quantile + 0.001) * len(amounts) + 1
            assert (amounts <= value).sum() >= (quantile - 0.001) * len(amounts) - 1


def test_approx_heavy_merchants_within_tolerance(spark, folder, payments):
    monthly_counts = payments.month_id.value_counts()
    exact = payments.groupby(["month_id", "merchant_id"]).size()
    estimates = {
        (row.month_id, row.merchant_id): row
        for row in JOBS["approx_heavy_merchants"](spark, folder).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * monthly_counts[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.month_payments == monthly_counts[row.month_id]
        assert (
            exact[key] >= 0.005 * row.month_payments >= abs(row.payments - exact[key])
        )


def test_audit_sample_has_exact_sizes_and_no_bias(spark, folder, payments):
    sample = (
        JOBS["audit_sample"](spark, folder)
        .toPandas()
        .groupby(["currency_id", "status"])
    )
    for key, stratum in payments.groupby(["currency_id", "status"]):
        stratum_sample = sample.get_group(key)
        expected_size = math.ceil(len(stratum) / 100)
        assert (
            len(stratum_sample)
            == stratum.payment_id.isin(stratum_sample.payment_id).sum()
            == expected_size
        )
        assert set(zip(stratum_sample.stratum_size, stratum_sample.sample_size)) == {
            (len(stratum), expected_size)
        }
        for sort_columns in (["payment_id"], ["amount", "payment_id"]):
            lower_half = stratum.sort_values(sort_columns).payment_id.iloc[
                : len(stratum) // 2
            ]
            assert abs(
                stratum_sample.payment_id.isin(lower_half).mean() - 0.5
            ) <= 2.5 / math.sqrt(expected_size)


def test_audit_sample_depends_on_seed_not_partitioning(spark, sample_export):
    payments_df = read_table(spark, sample_export, PAYMENTS)
    baseline_sample = collect_sorted_rows(audit_sample(payments_df))
    with settings(spark, CLUSTER_LIKE_CONF):
        assert (
            collect_sorted_rows(
                audit_sample(
                    payments_df.repartition(5).sortWithinPartitions(F.desc("amount"))
                )
            )
            == baseline_sample
        )
    assert collect_sorted_rows(audit_sample(payments_df, seed=1)) != baseline_sample
