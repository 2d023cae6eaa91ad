"""Tests for model quality on held-out data and for data leakage."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.builders import day_id, write_export
from tillhouse.catalog import JOBS
from tillhouse.ml import forecast, merchant_risk, outcomes
from tillhouse.ml.classifier import MODEL_QUALITY, fit, score
from tillhouse.ml.convergence import ConvergenceError
from tillhouse.ml.queries import FORECAST_AFTER, SCORED_FROM
from tillhouse.model import DIMENSIONS, DISPUTES, MERCHANTS, PAYMENTS
from tillhouse.sources.tables import read_table, read_tables, warehouse_at


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def to_indexed_pandas(df, *key_columns: str) -> pd.DataFrame:
    return (
        df.toPandas().set_index(list(key_columns), verify_integrity=True).sort_index()
    )


@pytest.fixture(scope="module")
def payments(sample_export):
    return (
        pd.read_parquet(f"{sample_export}/fact_payment.parquet")
        .set_index("payment_id")
        .sort_index()
    )


def test_predicts_declines_without_leaking_future_outcomes(
    spark, sample_export, payments, tmp_path
):
    scored = to_indexed_pandas(
        JOBS["predict_declines"](spark, sample_export, str(tmp_path)), "payment_id"
    )
    attempts = payments[~payments.is_refund]
    is_declined = attempts.status == "declined"
    is_holdout = attempts.date_id >= SCORED_FROM
    assert scored.declined.equals(is_declined[is_holdout])
    assert auc(scored.declined, scored.probability) >= 0.66
    assert log_loss(scored.declined, scored.probability) < log_loss(
        scored.declined, is_declined[~is_holdout].mean()
    )

    (metrics,) = read_table(spark, str(tmp_path), MODEL_QUALITY).collect()
    assert metrics.auc == pytest.approx(auc(scored.declined, scored.probability))
    assert metrics.log_loss == pytest.approx(
        log_loss(scored.declined, scored.probability)
    )
    assert (
        PipelineModel.load(metrics.model_path).stages[-1].coefficients.numNonzeros() > 0
    )

    payments_df, *dimension_dfs = read_tables(
        spark, sample_export, PAYMENTS, *DIMENSIONS
    )
    masked_df = payments_df.withColumn(
        "status",
        F.when(F.col("date_id") < SCORED_FROM, F.col("status")).otherwise("unknown"),
    )
    rescored = to_indexed_pandas(
        outcomes.predict_declines(
            warehouse_at(spark, None), masked_df, dimension_dfs, SCORED_FROM
        ),
        "payment_id",
    )
    assert rescored.probability.equals(scored.probability)


def test_predicts_disputes_without_leaking_future_disputes(
    spark, sample_export, payments
):
    scored = to_indexed_pandas(
        JOBS["predict_disputes"](spark, sample_export), "payment_id"
    )
    sales = payments[
        (payments.status == "approved")
        & ~payments.is_refund
        & (payments.date_id >= SCORED_FROM)
    ]
    assert scored.index.equals(sales.index)
    assert list(scored.disputed) == list(
        sales.index.isin(
            pd.read_parquet(f"{sample_export}/fact_dispute.parquet").payment_id
        )
    )
    assert auc(scored.disputed, scored.score) >= 0.66

    payments_df, disputes_df, *dimension_dfs = read_tables(
        spark, sample_export, PAYMENTS, DISPUTES, *DIMENSIONS
    )
    past_disputes_df = disputes_df.filter(F.col("opened_date_id") < SCORED_FROM)
    rescored_df = outcomes.predict_disputes(
        warehouse_at(spark, None),
        payments_df,
        past_disputes_df,
        dimension_dfs,
        SCORED_FROM,
    )
    assert to_indexed_pandas(rescored_df, "payment_id").score.equals(scored.score)


def test_scores_merchant_risk_without_leaking_own_tier(spark, sample_export, payments):
    scored = to_indexed_pandas(
        JOBS["score_merchant_risk"](spark, sample_export), "merchant_id"
    )
    assert (
        scored.payments.to_dict()
        == payments.merchant_id.value_counts()[scored.index].to_dict()
    )
    assert auc(scored.high_risk, scored.score) >= 0.75

    merchants_df, *fact_dfs = read_tables(
        spark, sample_export, MERCHANTS, PAYMENTS, DISPUTES
    )
    high_risk_id = int(scored.index[scored.high_risk][0])
    relabelled_df = merchants_df.withColumn(
        "risk_tier",
        F.when(F.col("merchant_id") == high_risk_id, "low").otherwise(
            F.col("risk_tier")
        ),
    )
    rescored = to_indexed_pandas(
        merchant_risk.score_merchant_risk(relabelled_df, *fact_dfs), "merchant_id"
    )
    assert rescored.score[high_risk_id] == scored.score[high_risk_id]
    assert not rescored.score.equals(scored.score)


def test_fraud_scores_rank_known_fraud_for_held_out_wallets(
    spark, sample_export, payments
):
    scored = to_indexed_pandas(
        JOBS["score_payment_fraud"](spark, sample_export), "payment_id"
    )
    assert scored.index.equals(payments.index)
    assert auc(scored.known_fraud, scored.score) >= 0.66
    wallet_daily_counts = payments.groupby(["wallet_id", "date_id"]).date_id.transform(
        "size"
    )
    assert scored.signals.str.contains("many_payments_that_day").equals(
        wallet_daily_counts >= 5
    )


def test_segments_are_compact_and_ordered_by_frequency(spark, sample_export, payments):
    segments = to_indexed_pandas(
        JOBS["segment_customers"](spark, sample_export), "customer_id"
    )
    sales_by_customer = payments[
        (payments.status == "approved") & ~payments.is_refund
    ].groupby("customer_id")
    last_payment_date = pd.to_datetime(sales_by_customer.date_id.max().astype(str))
    assert (
        segments.recency_days.to_dict()
        == (pd.Timestamp("2025-06-30") - last_payment_date).dt.days.to_dict()
    )
    assert segments.payments.equals(
        sales_by_customer.size()
    ) and segments.merchants.equals(sales_by_customer.merchant_id.nunique())

    features = np.log1p(segments.drop(columns="segment"))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.payments.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(segments)), segments.segment].sum()
        <= 0.4 * (features.values**2).sum()
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_export, payments
):
    forecasts = to_indexed_pandas(
        JOBS["forecast_daily_payments"](spark, sample_export), "merchant_id", "date_id"
    )
    counts = pd.crosstab(payments.merchant_id, payments.date_id)
    counts = counts[counts.loc[:, :FORECAST_AFTER].any(axis=1)]
    history = counts.loc[:, :FORECAST_AFTER].values
    actual = counts.loc[:, FORECAST_AFTER + 1 :].values
    assert (
        forecasts.actual.unstack().index.equals(counts.index)
        and (forecasts.actual.unstack().values == actual).all()
    )

    def compute_scaled_error(predicted) -> float:
        return (
            ((predicted - actual) ** 2).sum(axis=1)
            / (1 + history[:, -28:].mean(axis=1))
        ).sum()

    assert compute_scaled_error(
        forecasts.forecast.unstack().values
    ) <= 0.8 * compute_scaled_error(np.tile(history[:, -7:], 4))
    assert forecasts.forecast.sum() == pytest.approx(actual.sum(), rel=0.2)

    history_df = read_table(spark, sample_export, PAYMENTS).filter(
        F.col("date_id") <= FORECAST_AFTER
    )
    history_only_forecasts = to_indexed_pandas(
        forecast.forecast_daily_payments(history_df, FORECAST_AFTER),
        "merchant_id",
        "date_id",
    )
    assert history_only_forecasts.forecast.values == pytest.approx(
        forecasts.forecast.values
    )


@pytest.mark.parametrize(
    ("name", "column", "highest"),
    [
        ("predict_declines", "probability", 1),
        ("predict_disputes", "score", 1),
        ("score_merchant_risk", "score", 1),
        ("score_payment_fraud", "score", 1),
        ("segment_customers", "segment", 4),
        ("forecast_daily_payments", "forecast", 900),
    ],
)
def test_predictions_are_in_range_for_edge_case_rows(
    spark, awkward_export, name, column, highest
):
    values = JOBS[name](spark, awkward_export).toPandas()[column]
    assert len(values) > 0 and values.between(0, highest).all()


@pytest.fixture(scope="module")
def planted_export(tmp_path_factory):
    """Write an export with a synthetic signal for 40 merchants active before and after the train/test split.

    The last 20 are gaming merchants, with half of their payments declined and half of the rest disputed.
    """
    merchants = [{"industry": "health"}] * 20 + [
        {"industry": "gaming", "risk_tier": "high"}
    ] * 20
    payments, disputes = [], []
    for merchant_id, date_id, attempt in product(
        range(1, 41), [20250301, 20250501], range(8)
    ):
        payments.append(
            {"merchant_id": merchant_id, "date_id": date_id, "wallet_id": len(payments)}
        )
        if merchant_id > 20 and attempt < 4:
            payments[-1] |= {"status": "declined", "decline_reason": "suspected_fraud"}
        elif merchant_id > 20 and attempt < 6:
            disputes.append({"payment_id": len(payments), "opened_date_id": date_id})
    cold_start_payment = {
        "merchant_id": 99,
        "customer_id": 99,
        "currency_id": 6,
        "payment_method_id": 9,
        "amount": 0,
    }
    export_dir = tmp_path_factory.mktemp("planted")
    return write_export(
        export_dir,
        dim_merchant=merchants,
        fact_payment=[*payments, cold_start_payment],
        fact_dispute=disputes,
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("predict_declines", "probability"),
        ("predict_disputes", "score"),
        ("score_payment_fraud", "score"),
    ],
)
def test_learns_synthetic_signal_and_scores_cold_start_payment(
    spark, planted_export, name, column
):
    scores = to_indexed_pandas(JOBS[name](spark, planted_export), "payment_id")[column]
    assert scores.loc[:320].max() < 0.25 < scores.loc[321:640].min()
    assert 0 < scores[641] < 1


def test_high_risk_merchants_score_above_all_others(spark, planted_export):
    scored = to_indexed_pandas(
        JOBS["score_merchant_risk"](spark, planted_export), "merchant_id"
    )
    assert list(scored.index) == list(range(1, 41))
    assert auc(scored.high_risk, scored.score) == 1


def test_forecast_is_exact_for_pure_weekly_seasonality(spark, tmp_path):
    friday_payments = [{"date_id": day_id(2 + 7 * week)} for week in range(26)] * 3
    new_merchant_payment = {"merchant_id": 2, "date_id": 20250610}
    forecasts = JOBS["forecast_daily_payments"](
        spark,
        write_export(tmp_path, fact_payment=[*friday_payments, new_merchant_payment]),
    ).toPandas()
    assert (len(forecasts), forecasts.actual.sum()) == (28, 12)
    assert forecasts.forecast.values == pytest.approx(forecasts.actual.values)


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    counts = [1, 3, 9, 27, 81] * 2
    payments = [
        {"customer_id": customer_id}
        for customer_id, count in enumerate(counts)
        for _ in range(count)
    ]
    segments = to_indexed_pandas(
        JOBS["segment_customers"](spark, write_export(tmp_path, fact_payment=payments)),
        "customer_id",
    )
    assert list(segments.segment) == [0, 1, 2, 3, 4] * 2


def test_merchant_risk_meets_auc_threshold_on_large_export(spark, data_dir):
    scored = JOBS["score_merchant_risk"](spark, str(data_dir / "sf0.1")).toPandas()
    assert auc(scored.high_risk, scored.score) >= 0.8


def test_scoring_uses_training_bins_and_fit_raises_on_non_convergence(spark):
    train_df = spark.range(400).selectExpr(
        "id", "id / 100D AS size", "id * 7 % 400 < id AS label"
    )
    scores = to_indexed_pandas(score(fit(train_df, ["size"]), train_df), "id").score
    assert scores[80] == scores[120] < scores[130]
    with pytest.raises(ConvergenceError):
        fit(train_df, ["size"], max_iterations=1)
