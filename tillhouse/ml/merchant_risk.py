"""Merchant risk scoring based on similarity to merchants manually labelled as high risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.statuses import is_declined
from tillhouse.ml.classifier import cross_fit
from tillhouse.operators.children import with_disputes
from tillhouse.runtime.scratch import materialize_with_metrics

# Pseudocount that smooths each merchant's event rates towards the platform-wide rates.
PRIOR_EVENTS = 3

# Typical magnitude of a log rate ratio. Dividing by it scales the features to match the prior.
RATIO_SCALE = 0.2


def score_merchant_risk(
    merchants: DataFrame, payments: DataFrame, disputes: DataFrame
) -> DataFrame:
    """Return the out-of-fold probability of being high risk for each merchant with payments.

    A high score with a low risk tier, or the reverse, suggests that the tier should be reviewed.
    """
    event_flags = {
        "declines": is_declined(),
        "disputes": F.col("dispute_count") > 0,
        "refunds": F.col("is_refund"),
    }
    merchant_counts, platform_rates = materialize_with_metrics(
        with_disputes(payments, disputes)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("payments"),
            *(F.count_if(flag).alias(name) for name, flag in event_flags.items()),
        ),
        **{
            name: coalesce_zero(F.sum(name) / F.sum("payments")) for name in event_flags
        },
    )
    log_rate_ratios = {
        name: F.log(
            (F.col(name) + PRIOR_EVENTS)
            / (F.col("payments") * platform_rates[name] + PRIOR_EVENTS)
        )
        / RATIO_SCALE
        for name in event_flags
    }
    examples = merchant_counts.join(merchants, "merchant_id").withColumns(
        {
            **log_rate_ratios,
            "country": F.col("country_id").cast("string"),
            "label": F.col("risk_tier") == "high",
        }
    )
    features = [*event_flags, "industry", "country"]
    scored = cross_fit(
        examples.select("merchant_id", "payments", "label", *features),
        features,
        unit="merchant_id",
    )
    return scored.select(
        "merchant_id", "payments", F.col("label").alias("high_risk"), "score"
    )
