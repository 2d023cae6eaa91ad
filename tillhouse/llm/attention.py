"""A small causal self-attention language model over subword ids, implemented in NumPy.

The model is a single transformer block (Vaswani et al., 2017): embeddings, a masked attention head
with a learned relative position bias, a residual connection and a feed-forward layer. With one head,
the query and key projections are fused into one matrix, as are the value and output projections.

The output is a class-factored softmax (Goodman, 2001). The network predicts the subword class, and
corpus counts give the distribution within each class. The result is exactly normalised over the
whole vocabulary, and an untrained network is equivalent to the unigram model.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm import ragged
from tillhouse.llm.training import Adam, Weights

# Avoid a power of two, which would map all array rows to the same CPU cache sets and cause conflict misses.
TOKENS_AT_ONCE = 3856
MAX_EXPONENT = 40
LOG2_E = math.log2(math.e)


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. The defaults are sized for scoring a full corpus on CPUs.

    Scoring windows hold `context` tokens and overlap by `overlap`. The `embedded` most frequent
    subwords each have their own embedding; the rest share one embedding per class.
    """

    context: int = 16
    overlap: int = 4
    width: int = 8
    hidden: int = 16
    classes: int = 32
    embedded: int = 768


class WindowBatch(NamedTuple):
    """Input ids, next-token targets and loss mask, each shaped [window, position], plus each window's text index."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    texts: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Model weights and lookup tables from subword id to embedding row, class and smoothed unigram log probability."""

    shape: ModelConfig
    weights: Weights
    row_of: np.ndarray
    class_of: np.ndarray
    log_unigram: np.ndarray
    class_shares: np.ndarray

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text. Each text's ids must end with the EOS token."""
        log_probs = ragged.segment_sum(self.log_unigram[ids], offsets)
        for batch in iter_window_batches(
            ids, offsets, self.shape.context, self.shape.overlap
        ):
            log_ratios = (
                self.forward(batch)["gain"].reshape(batch.counted.shape) * batch.counted
            )
            np.add.at(
                log_probs,
                batch.texts,
                log_ratios.astype(np.float64) @ np.ones(self.shape.context),
            )
        return log_probs

    def learn(
        self, optimizer: Adam, ids: np.ndarray, offsets: np.ndarray, rate: float
    ) -> None:
        """Train for one epoch over shuffled windows, with inverse square root learning rate decay."""
        for batch in iter_window_batches(
            ids, offsets, self.shape.context, 0, np.random.default_rng(optimizer.steps)
        ):
            optimizer.step(
                self.gradients(batch), rate / (1 + optimizer.steps / 100) ** 0.5
            )

    def forward(self, batch: WindowBatch) -> dict[str, np.ndarray]:
        """Return the activations and `gain`, each target's log-likelihood ratio against the unigram model.

        Embeddings are shaped [token, feature], attention [window, key, query], and other activations [feature, token].
        """
        weights = self.weights
        context = batch.inputs.shape[1]
        rows = self.row_of[batch.inputs].ravel()
        classes = self.class_of[batch.targets].ravel()
        embeddings = weights["embedding"].take(rows, axis=0, mode="clip")
        keys = embeddings.reshape(-1, context, embeddings.shape[1])
        queries = (weights["query"] * LOG2_E) @ embeddings.T
        attention = _clipped_exp2(keys @ _reshape_by_window(queries, context))
        attention *= np.exp(weights["distance"])[
            _relative_distances(context)
        ] * _causal_mask(context)
        attended = np.empty_like(queries)
        np.matmul(keys.mT, attention, out=_reshape_by_window(attended, context))
        inv_attention_sum = 1 / (np.ones(context, embeddings.dtype) @ attention).ravel()
        attended *= inv_attention_sum
        hidden = (weights["inner"] @ weights["value"]) @ attended
        hidden += weights["inner"] @ embeddings.T
        np.tanh(hidden, out=hidden)
        exp_logits = _clipped_exp2((weights["outer"] * LOG2_E) @ hidden)
        target_indices = classes * len(rows) + np.arange(len(rows))
        normalizer = self.class_shares @ exp_logits
        return dict(
            gain=np.log(exp_logits.take(target_indices) / normalizer),
            rows=rows,
            classes=classes,
            keys=keys,
            attention=attention,
            spread=inv_attention_sum,
            attended=attended,
            hidden=hidden,
            odds=exp_logits,
            targets=target_indices,
            total=normalizer,
        )

    def gradients(self, batch: WindowBatch) -> Weights:
        """Compute the gradients of the mean negative log-likelihood over unmasked tokens."""
        weights = self.weights
        activations = self.forward(batch)
        keys, attention, attended, hidden, exp_logits = map(
            activations.get, ("keys", "attention", "attended", "hidden", "odds")
        )
        embeddings = keys.reshape(-1, keys.shape[2])
        context = keys.shape[1]
        class_priors = self.class_shares[:, None]
        # The softmax gradient is exp_logits * class_priors / normalizer, minus 1 at the target.
        # Its scale factors are folded into the matrix products below.
        exp_logits.ravel()[activations["targets"]] -= (
            activations["total"] / self.class_shares[activations["classes"]]
        )
        scale = batch.counted.ravel() / activations["total"] / int(batch.counted.sum())
        scaled_hidden = hidden * scale
        d_hidden = (weights["outer"] * class_priors).T @ exp_logits
        d_hidden *= scale - scaled_hidden * hidden
        d_fused_value = d_hidden @ attended.T
        d_attended = (weights["inner"] @ weights["value"]).T @ d_hidden
        d_attended *= activations["spread"]
        d_scores = keys @ _reshape_by_window(d_attended, context)
        d_scores -= np.einsum("ft,ft->t", d_attended, attended).reshape(-1, 1, context)
        d_scores *= attention
        d_queries = (d_scores.mT @ keys).reshape(embeddings.shape)
        d_embeddings = d_scores @ (embeddings @ weights["query"].T.copy()).reshape(
            keys.shape
        )
        d_embeddings += attention @ d_attended.T.copy().reshape(keys.shape)
        d_embeddings += (
            d_queries @ weights["query"] + d_hidden.T @ weights["inner"]
        ).reshape(keys.shape)
        flat_indices = np.arange(weights["embedding"].size).reshape(
            weights["embedding"].shape
        )
        d_embedding_table = np.bincount(
            flat_indices.take(activations["rows"], axis=0).ravel(),
            d_embeddings.ravel(),
            flat_indices.size,
        )
        return {
            "embedding": d_embedding_table.astype(embeddings.dtype).reshape(
                flat_indices.shape
            ),
            "query": d_queries.T @ embeddings,
            "distance": np.bincount(
                _relative_distances(context).ravel(), d_scores.sum(axis=0).ravel()
            ),
            "value": weights["inner"].T @ d_fused_value,
            "inner": d_hidden @ embeddings + d_fused_value @ weights["value"].T,
            "outer": exp_logits @ scaled_hidden.T * class_priors,
        }


def init_model(
    counts: np.ndarray, vocab: Sequence[bytes], config: ModelConfig, seed: int = 0
) -> AttentionModel:
    """Initialize a trainable model that matches the unigram distribution of the subword counts.

    Classes are contiguous ranges of the sorted vocabulary with roughly equal probability mass, so a
    class encodes whether a subword starts a new word and which letters it begins with.
    """
    unigram = (counts + 0.1) / (counts + 0.1).sum()
    order = np.array(sorted(range(len(counts)), key=vocab.__getitem__))
    class_ids = np.empty(len(counts), np.intp)
    class_ids[order] = (np.cumsum(unigram[order]) - unigram[order] / 2) * config.classes
    frequent_ids = np.argsort(-counts, kind="stable")[
        : min(config.embedded, np.count_nonzero(counts))
    ]
    embedding_rows = class_ids.copy()
    embedding_rows[frequent_ids] = config.classes + np.arange(len(frequent_ids))
    rng = np.random.default_rng(seed)
    width = config.width
    weights = {
        "embedding": rng.normal(0, 0.3, (config.classes + len(frequent_ids), width)),
        "query": rng.normal(0, 1 / width, (width, width)),
        "distance": -0.5 * np.arange(config.context),
        "value": rng.normal(0, width**-0.5, (width, width)),
        "inner": rng.normal(0, width**-0.5, (config.hidden, width)),
        "outer": np.zeros((config.classes, config.hidden)),
    }
    weights = {name: value.astype(np.float32) for name, value in weights.items()}
    class_priors = np.bincount(class_ids, unigram, config.classes).astype(np.float32)
    return AttentionModel(
        config, weights, embedding_rows, class_ids, np.log(unigram), class_priors
    )


def iter_window_batches(
    ids: np.ndarray,
    offsets: np.ndarray,
    context: int,
    overlap: int,
    shuffle_rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows, masked so that each token is scored exactly once.

    A text's first window is scored in full; in later windows the first `overlap` tokens are context only.
    Every text ends with the EOS token, which also serves as the BOS token of the next text.
    """
    stride = context - overlap
    windows_per_text = np.maximum(-(-(np.diff(offsets) - overlap) // stride), 1)
    text_indices, window_indices = np.repeat(
        np.arange(len(windows_per_text)), windows_per_text
    ), ragged.concat_ranges(np.zeros_like(windows_per_text), windows_per_text)
    order = shuffle_rng.permutation(len(text_indices)) if shuffle_rng else slice(None)
    text_indices, window_indices, positions = (
        text_indices[order],
        window_indices[order],
        np.arange(context),
    )
    starts = offsets[text_indices] + window_indices * stride
    windows = sliding_window_view(
        np.concatenate([ids[-1:], ids, np.zeros(context, ids.dtype)]), context + 1
    )[starts]
    loss_mask = (positions < (offsets[text_indices + 1] - starts)[:, None]) & (
        (positions >= overlap) | (window_indices[:, None] == 0)
    )
    batch_size = max(TOKENS_AT_ONCE // context, 1)
    for batch_slice in (
        slice(start, start + batch_size)
        for start in range(0, len(text_indices), batch_size)
    ):
        batch_windows = windows[batch_slice].astype(np.intp)
        yield WindowBatch(
            batch_windows[:, :-1],
            batch_windows[:, 1:],
            loss_mask[batch_slice],
            text_indices[batch_slice],
        )


@cache
def _relative_distances(context: int) -> np.ndarray:
    return np.abs(np.arange(context)[:, None] - np.arange(context))


@cache
def _causal_mask(context: int) -> np.ndarray:
    """Return a [key, query] mask that is true where the query may attend to the key."""
    return np.arange(context)[:, None] <= np.arange(context)


def _reshape_by_window(values: np.ndarray, context: int) -> np.ndarray:
    """View [feature, token] as [window, feature, position]."""
    return values.reshape(len(values), -1, context).swapaxes(0, 1)


def _clipped_exp2(values: np.ndarray) -> np.ndarray:
    """Compute exp2 in place, clipping the exponents so that downstream sums and quotients cannot overflow."""
    if max(values.max(), -values.min()) > MAX_EXPONENT:
        values.clip(-MAX_EXPONENT, MAX_EXPONENT, out=values)
    return np.exp2(values, out=values)
