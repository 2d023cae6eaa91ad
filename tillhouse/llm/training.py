"""Shared training utilities: bounded deterministic sampling and an optimizer."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def hash_to_unit_interval(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most `size` rows by key hash, so the result is independent of partitioning.

    Rows are pre-filtered; otherwise every partition would send `size` rows to the final merge.
    """
    fraction = (2 * size + 50) / max(df.count(), 1)
    return (
        df.filter(hash_to_unit_interval(*keys) < fraction)
        .orderBy(hash_to_unit_interval(*keys), *keys)
        .limit(size)
    )


def top_k_by_weight(
    materialized_df: DataFrame, weight: Column, size: int, *keys: str
) -> DataFrame:
    """Return at most `size` rows of a materialized DataFrame with the largest positive weights, descending.

    A histogram of log weights sets the cutoff, so only about `size` rows leave their partitions.
    Rows in the cutoff bucket, whose weights are within 10% of each other, are sampled by key hash.
    """
    bucket = F.floor(8 * F.log2(weight))
    remaining = size
    is_selected = F.lit(True)
    for bucket_id, count in sorted(
        materialized_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if count > remaining:
            is_selected = (bucket > bucket_id) | (
                (bucket == bucket_id)
                & (hash_to_unit_interval(*keys) < remaining / count)
            )
            break
        remaining -= count
    return materialized_df.filter(is_selected).orderBy(weight.desc(), *keys).limit(size)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with gradient norm clipping. Updates weights in place."""

    def __init__(self, weights: Weights, max_norm: float = 1.0):
        self.weights = weights
        self.max_norm = max_norm
        self.steps = 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, rate: float) -> None:
        """Apply one optimization step with learning rate `rate`."""
        self.steps += 1
        norm = (
            sum(float(np.vdot(gradient, gradient)) for gradient in gradients.values())
            ** 0.5
        )
        clip_factor = self.max_norm / max(norm, self.max_norm)
        rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            update = np.multiply(gradient, 0.1 * clip_factor, dtype=first_moment.dtype)
            # A small epsilon keeps the moments of unused weights from decaying into slow subnormal floats.
            update += 1e-16
            first_moment *= 0.9
            first_moment += update
            second_moment *= 0.99
            second_moment += update * update
            self.weights[name] -= rate * first_moment / (np.sqrt(second_moment) + 1e-7)
