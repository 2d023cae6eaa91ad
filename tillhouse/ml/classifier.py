"""Shared logistic regression classifier: training, cross-fitting, evaluation and persistence."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import share
from tillhouse.ml.convergence import MAX_ITERATIONS, require_convergence
from tillhouse.model import Table
from tillhouse.operators.unions import union_all
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import materialize, materialize_with_metrics
from tillhouse.sources.warehouse import Warehouse

MODEL_QUALITY = Table("model_quality", key=("model_path",))

NUM_HASHED_FEATURES = 2**12

# Numeric features are all log-scaled with a spread of about 1, so this quantization step adds little noise.
GRID_STEP = 0.5

# Precision of the Gaussian prior on each weight (L2 regularization). Its effect shrinks as the training set grows.
PRIOR_PRECISION = 8.0

# Scores are rounded because their last digits depend on task completion order.
SCORE_DIGITS = 6
MIN_SCORE = 10.0**-SCORE_DIGITS


def fit(
    examples: DataFrame, features: Sequence[str], max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit a model of the boolean `label`. String and boolean features are categorical; others are numeric.

    Doubles are quantized and identical examples are aggregated into weighted rows, which bounds the
    size of the table the solver iterates over. The same quantization is applied at scoring time.
    Feature hashing handles null and unseen values. One all-null example is added per class, so a
    model can always be fitted.
    """
    input_exprs = {
        f"input_{name}": (
            f"rint({name} / {GRID_STEP}D) * {GRID_STEP}D" if dtype == "double" else name
        )
        for name, dtype in examples.select(*features).dtypes
    }
    select_exprs = [f"{expr} AS {name}" for name, expr in input_exprs.items()]
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("boolean").alias("label")
    )
    training, metrics = materialize_with_metrics(
        union_all([examples, dummy_examples])
        .groupBy(*map(F.expr, select_exprs), F.col("label").cast("int"))
        .count(),
        examples=F.sum("count"),
    )
    hasher = FeatureHasher(
        inputCols=list(input_exprs),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regularization = {
        "regParam": PRIOR_PRECISION / metrics["examples"],
        "standardization": False,
    }
    estimator = LogisticRegression(
        weightCol="count", maxIter=max_iterations, tol=1e-4, **regularization
    )
    lr_model = estimator.fit(hasher.transform(training))
    require_convergence(
        "logistic regression", lr_model.summary.totalIterations, max_iterations
    )
    quantizer = SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )
    return PipelineModel([quantizer, hasher, lr_model])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's `score`, a probability strictly between 0 and 1."""
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DIGITS)
    clipped = F.least(F.greatest(probability, F.lit(MIN_SCORE)), F.lit(1 - MIN_SCORE))
    return model.transform(df).select(*df.columns, clipped.alias("score"))


def cross_fit(
    examples: DataFrame, features: Sequence[str], unit: str, folds: int = 3
) -> DataFrame:
    """Compute out-of-fold scores, grouping folds by `unit` (e.g. merchant or wallet) to prevent label leakage."""
    examples = materialize(examples)
    holdout_filters = [
        F.pmod(F.xxhash64(unit), F.lit(folds)) == fold for fold in range(folds)
    ]
    models = run_concurrently(
        examples.sparkSession,
        *(
            partial(fit, examples.filter(~in_fold), features)
            for in_fold in holdout_filters
        ),
    )
    return union_all(
        score(model, examples.filter(in_fold))
        for model, in_fold in zip(models, holdout_filters)
    )


def evaluate_scores(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute the example count, positive count, ROC AUC and log loss for each value of `group_col`.

    Metrics are exact for the rounded scores, which have at most a million distinct values.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(group_col).orderBy("score"))
        - negatives / 2
    )
    log_loss = -positives * F.log("score") - negatives * F.log1p(-F.col("score"))
    return (
        scored.groupBy(group_col, "score")
        .agg(
            F.count_if("label").alias("positives"),
            F.count_if(~F.col("label")).alias("negatives"),
        )
        .withColumn("beaten", negatives_below)
        .groupBy(group_col)
        .agg(
            F.sum(positives + negatives).alias("examples"),
            F.sum(positives).alias("positives"),
            share(
                share(F.sum(positives * F.col("beaten")), F.sum(positives)),
                F.sum(negatives),
            ).alias("auc"),
            share(F.sum(log_loss), F.sum(positives + negatives)).alias("log_loss"),
        )
    )


def train_and_publish(
    warehouse: Warehouse,
    scores_table: Table,
    examples: DataFrame,
    features: Sequence[str],
    split_date_id: int,
) -> DataFrame:
    """Train on payments before `split_date_id`, then publish and return scores for the remaining payments.

    The model is saved under the warehouse root, and its path and metrics are appended to `model_quality`.
    """
    is_holdout = F.col("date_id") >= split_date_id
    model = fit(examples.filter(~is_holdout), features)
    path = f"{warehouse.root}/models/{scores_table.name}/{uuid.uuid4().hex}"

    def write_scores() -> None:
        warehouse.replace(
            scores_table,
            score(model, examples.filter(is_holdout)).select(
                "payment_id", "label", "score"
            ),
        )
        warehouse.append(
            MODEL_QUALITY,
            evaluate_scores(
                warehouse.read(scores_table).withColumn("model_path", F.lit(path)),
                "model_path",
            ),
        )

    run_concurrently(warehouse.spark, lambda: model.save(path), write_scores)
    warehouse.publish()
    return warehouse.read(scores_table)
