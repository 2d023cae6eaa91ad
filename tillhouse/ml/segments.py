"""Customer segmentation by recency, frequency and distinct merchant count."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_number
from tillhouse.functions.statuses import is_approved, is_purchase
from tillhouse.ml.convergence import MAX_ITERATIONS, require_convergence
from tillhouse.runtime.scratch import materialize_with_metrics

SEGMENT_FEATURES = ("recency_days", "payments", "merchants")


def build_customer_features(payments: DataFrame, as_of: int) -> DataFrame:
    """Compute each customer's recency, frequency and merchant count from approved purchases up to `as_of`."""
    return (
        payments.filter(is_approved() & is_purchase() & (F.col("date_id") <= as_of))
        .groupBy("customer_id")
        .agg(
            (day_number(F.lit(as_of)) - day_number(F.max("date_id"))).alias(
                "recency_days"
            ),
            F.count("*").alias("payments"),
            F.count_distinct("merchant_id").alias("merchants"),
        )
    )


def segment_customers(
    payments: DataFrame, as_of: int, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each paying customer's features and `segment`, using k-means on standardized log features.

    Segments are numbered from 0 in ascending order of payment frequency.
    """
    features_df, metrics = materialize_with_metrics(
        build_customer_features(payments, as_of), customers=F.count("*")
    )
    if not metrics["customers"]:
        return features_df.withColumn("segment", F.lit(0))
    log_features = {f"log_{feature}": F.log1p(feature) for feature in SEGMENT_FEATURES}
    training_df = features_df.withColumns(log_features)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(log_features), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.01),
        ]
    ).fit(training_df)
    require_convergence("k-means", model.stages[-1].summary.numIter, MAX_ITERATIONS)
    frequencies = [
        centroid[SEGMENT_FEATURES.index("payments")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    sorted_cluster_ids = sorted(range(len(frequencies)), key=frequencies.__getitem__)
    segment = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")) - 1
    return model.transform(training_df).select(
        *features_df.columns, segment.cast("int").alias("segment")
    )
