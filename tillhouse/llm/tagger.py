"""A character-level bidirectional LSTM with a linear-chain CRF (Lample et al., 2016), in NumPy.

Each text is split into overlapping windows, which run through the network in batches. A character
takes its emission scores from the window whose core contains it. The best path is then decoded over
the whole text, so spans are not split at window boundaries. Label 0 means "outside any span".

Arrays are laid out as [time, direction, feature, window], so every operation is vectorized over long rows.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm import ragged
from tillhouse.llm.text import NUM_CODE_POINTS, SPACE, to_code_points
from tillhouse.llm.training import Adam, Weights

CORE, MARGIN = 272, 24
WINDOWS_PER_BATCH = 768
TRAINING_LENGTH, TRAINING_WINDOWS = 64, 64
# Each ASCII character has its own symbol; all other characters map to shared symbols.
OTHER_LETTER = 128
OTHER_DIGIT = 129
OTHER_SIGN = 130
SYMBOLS = 131


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A training example: a text and all of its labeled spans."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class Tagger:
    """A trained span tagger. Label i (from 1) corresponds to `kinds[i - 1]`."""

    kinds: Sequence[str]
    weights: Weights

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict each text's spans. A run of labeled characters forms one span, its kind chosen by majority vote."""
        symbols, bounds = _encode_and_pad(texts)
        positions, scores = self._open_places(symbols)
        transitions = self.weights["transitions"]
        run_bounds = ragged.find_run_bounds(positions - np.arange(len(positions)))
        scores[run_bounds[:-1]] += transitions[0]
        scores[run_bounds[1:] - 1] += transitions[:, 0]
        labels = ragged.viterbi(scores, run_bounds, transitions)

        positions = positions[labels > 0]
        labels = labels[labels > 0]
        spans = [[] for _ in texts]
        run_bounds = ragged.find_run_bounds(positions - np.arange(len(positions)))
        for run_start, run_end, text_idx in zip(
            run_bounds[:-1],
            run_bounds[1:],
            np.searchsorted(bounds, positions[run_bounds[:-1]], side="right") - 1,
        ):
            start = int(positions[run_start] - bounds[text_idx])
            kind = self.kinds[np.bincount(labels[run_start:run_end]).argmax() - 1]
            spans[text_idx].append(Span(kind, start, start + int(run_end - run_start)))
        return spans

    def _open_places(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate positions that need CRF decoding, and their emission scores.

        Any span on the best path scores at least as well as labeling it "outside". A position is therefore
        outside unless some span covering it could improve the score, assuming the best label and transition
        at every step. The path is fixed at these pruned positions, so decoding only between them is exact.
        """
        windows = sliding_window_view(
            np.pad(symbols, MARGIN, constant_values=SYMBOLS), CORE + 2 * MARGIN
        )[::CORE]
        emission_gains = np.concatenate(
            [
                (batch[:, 1:].max(axis=1) - batch[:, 0]).T
                for batch in self._scores(windows)
            ]
        ).ravel()
        transition_gains = (
            self.weights["transitions"] - self.weights["transitions"][0, 0]
        )
        inside_gain = transition_gains[1:, 1:].max()
        boundary_gain = transition_gains[0, 1:].max() + transition_gains[1:, 0].max()
        prefix_sums = np.cumulative_sum(
            emission_gains + inside_gain, dtype=np.float64, include_initial=True
        )
        max_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        positions = np.flatnonzero(
            (max_gains >= inside_gain - boundary_gain) & (symbols != SYMBOLS)
        )
        # Recomputing these few windows is cheaper than storing the scores of every window.
        candidate_windows, window_indices = np.unique(
            positions // CORE, return_inverse=True
        )
        scores = np.concatenate(
            [
                np.zeros((CORE, len(transition_gains), 0)),
                *self._scores(windows[candidate_windows]),
            ],
            axis=2,
        )
        return positions, scores[positions % CORE, :, window_indices]

    def _scores(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield emission scores [time, label, window] for each batch of windows, with the margins trimmed."""
        for batch in (
            np.array_split(windows, -(-len(windows) // WINDOWS_PER_BATCH))
            if len(windows)
            else ()
        ):
            yield compute_emissions(
                self.weights, np.where(batch == SYMBOLS, SPACE, batch).T
            )[MARGIN:-MARGIN]


def train_tagger(
    examples: Sequence[Example],
    steps: int = 500,
    embedding_dim: int = 7,
    hidden_size: int = 12,
    seed: int = 0,
) -> Tagger:
    """Train a tagger by maximizing the CRF likelihood on `steps` batches of windows sampled from the examples."""
    kinds = sorted({span.kind for example in examples for span in example.spans})
    if not kinds:
        raise ValueError("the examples have no span to learn from")
    code_points, bounds = to_code_points(
        [*(example.text for example in examples), " " * TRAINING_LENGTH]
    )
    symbols = _build_symbol_table()[code_points]
    labels = np.zeros(len(code_points), np.int64)
    for offset, example in zip(bounds, examples):
        for kind, start, end in example.spans:
            labels[offset : offset + len(example.text)][start:end] = (
                kinds.index(kind) + 1
            )

    rng = np.random.default_rng(seed)
    optimizer = Adam(init_weights(rng, len(kinds) + 1, embedding_dim, hidden_size))
    for step in range(steps):
        starts = rng.integers(len(symbols) - TRAINING_LENGTH, size=TRAINING_WINDOWS)
        positions = np.arange(TRAINING_LENGTH)[:, None] + starts
        _, gradients = compute_loss_and_gradients(
            optimizer.weights, symbols[positions], labels[positions]
        )
        optimizer.step(gradients, rate=0.03 * min(1, 2 * (1 - step / steps)))
    return Tagger(kinds, optimizer.weights)


def init_weights(
    rng: np.random.Generator, num_labels: int, embedding_dim: int, hidden_size: int
) -> Weights:
    """Initialize random weights, with similar embeddings per character class and a positive forget gate bias."""
    embeddings = rng.normal(size=(SYMBOLS, embedding_dim))
    lowercase = [*string.ascii_lowercase.encode(), OTHER_LETTER]
    digits = [*string.digits.encode(), OTHER_DIGIT]
    for char_class in (
        lowercase,
        digits,
        [*string.ascii_uppercase.encode()],
        [*range(SPACE + 1)],
    ):
        embeddings[char_class] = (
            embeddings[char_class[0]] + 0.2 * embeddings[char_class]
        )
    gate_weights = (
        rng.normal(size=(2, 4 * hidden_size, embedding_dim + hidden_size + 1))
        * 0.5
        / (embedding_dim + hidden_size) ** 0.5
    )
    gate_weights[:, 2 * hidden_size : 3 * hidden_size, -1] = 0.7
    weights = {
        "embedding": embeddings.T,
        "gates": gate_weights,
        "emission": rng.normal(size=(2, num_labels, hidden_size + 1)) * 0.1,
        "transitions": 4 * np.eye(num_labels),
    }
    return {
        name: np.ascontiguousarray(value, np.float32) for name, value in weights.items()
    }


def compute_emissions(
    weights: Weights, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Compute emission scores [time, label, window] for symbols [time, window].

    If `tape` is given, the activations needed for backpropagation are appended to it.
    """
    embeddings = weights["embedding"]
    hidden_size = weights["gates"].shape[1] // 4
    (seq_len, num_windows), embedding_dim = symbols.shape, len(embeddings)
    # One buffer holds the embedding, the hidden state and a constant 1 for the bias, so the gates need a single matmul.
    inputs = np.zeros(
        (2, embedding_dim + hidden_size + 1, num_windows), embeddings.dtype
    )
    inputs[:, -1] = 1
    cell = np.zeros((2, hidden_size, num_windows), embeddings.dtype)
    scores = np.zeros(
        (seq_len, len(weights["transitions"]), num_windows), embeddings.dtype
    )
    symbols = np.ascontiguousarray(symbols, np.intp)
    for step in range(seq_len):
        embeddings.take(
            symbols[step], axis=1, out=inputs[0, :embedding_dim], mode="wrap"
        )
        embeddings.take(
            symbols[~step], axis=1, out=inputs[1, :embedding_dim], mode="wrap"
        )
        gates = weights["gates"] @ inputs
        np.tanh(gates, out=gates)
        # (1 + tanh(z)) / 2 equals sigmoid(2z).
        sigmoid_gates = gates[:, hidden_size:]
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        previous_state = (inputs.copy(), cell) if tape is not None else ()
        cell = gates[:, 2 * hidden_size : 3 * hidden_size] * cell
        cell += gates[:, hidden_size : 2 * hidden_size] * gates[:, :hidden_size]
        tanh_cell = np.tanh(cell)
        np.multiply(
            gates[:, 3 * hidden_size :], tanh_cell, out=inputs[:, embedding_dim:-1]
        )
        forward, backward = weights["emission"] @ inputs[:, embedding_dim:]
        scores[step] += forward
        scores[~step] += backward
        if tape is not None:
            tape.append(
                (*previous_state, gates, tanh_cell, inputs[:, embedding_dim:].copy())
            )
    return scores


def compute_loss_and_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of labels [time, window], averaged over windows, and its gradients."""
    tape = []
    embedding_dim = len(weights["embedding"])
    loss, d_scores, d_transitions = _crf_forward_backward(
        compute_emissions(weights, symbols, tape), labels, weights["transitions"]
    )
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(
        weights["gates"].dtype
    )
    d_vectors = np.empty((embedding_dim, len(tape), 2, symbols.shape[1]))
    d_gate_weights = d_emission = d_hidden = d_cell = 0
    for step in reversed(range(len(tape))):
        inputs, previous_cell, gates, tanh_cell, outputs = tape[step]
        hidden_size = tanh_cell.shape[1]
        candidate, input_gate, forget_gate, output_gate = (
            gates[:, start : start + hidden_size]
            for start in range(0, 4 * hidden_size, hidden_size)
        )
        d_emission = d_emission + d_scores[step] @ outputs.mT
        d_hidden = d_hidden + weights["emission"][:, :, :-1].mT @ d_scores[step]
        d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
        d_candidate = d_cell * input_gate * (1 - candidate**2)
        d_gates = np.concatenate(
            [
                d_candidate,
                d_cell * candidate,
                d_cell * previous_cell,
                d_hidden * tanh_cell,
            ],
            axis=1,
        )
        d_gates[:, hidden_size:] *= (
            2 * gates[:, hidden_size:] * (1 - gates[:, hidden_size:])
        )
        d_gate_weights = d_gate_weights + d_gates @ inputs.mT
        d_inputs = weights["gates"].mT @ d_gates
        d_vectors[:, step], d_hidden, d_cell = (
            d_inputs[:, :embedding_dim].swapaxes(0, 1),
            d_inputs[:, embedding_dim:-1],
            d_cell * forget_gate,
        )
    input_symbols = np.stack([symbols, symbols[::-1]], axis=1).ravel()
    d_embedding = np.stack(
        [np.bincount(input_symbols, feature.ravel(), SYMBOLS) for feature in d_vectors]
    )
    return loss, dict(
        embedding=d_embedding,
        gates=d_gate_weights,
        emission=d_emission,
        transitions=d_transitions,
    )


def _crf_forward_backward(
    scores: np.ndarray, labels: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run scaled forward-backward and return the loss and its gradients (expected minus observed counts)."""
    seq_len, num_labels, num_windows = scores.shape
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    scales = np.empty((seq_len, 1, num_windows))
    for step in range(seq_len):
        unscaled_alpha = exp_scores[step] * (
            exp_transitions.T @ alpha[step - 1] if step else 1
        )
        scales[step] = unscaled_alpha.sum(axis=0)
        alpha[step] = unscaled_alpha / scales[step]
    exp_scores /= scales
    for step in range(seq_len - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (exp_scores[step] * beta[step])
    observed = (labels[:, None] == np.arange(num_labels)[:, None]).astype(np.float64)
    observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        alpha[:-1] @ (exp_scores * beta)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * observed).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        loss / num_windows,
        (alpha * beta - observed) / num_windows,
        (expected_transitions - observed_transitions) / num_windows,
    )


@cache
def _build_symbol_table() -> np.ndarray:
    characters = np.arange(NUM_CODE_POINTS, dtype="<u4").view("<U1")
    table = np.full(NUM_CODE_POINTS, OTHER_SIGN, np.uint8)
    table[np.strings.isalpha(characters)] = OTHER_LETTER
    table[np.strings.isdecimal(characters)] = OTHER_DIGIT
    table[np.strings.isspace(characters)] = SPACE
    table[:128] = np.arange(128)
    return table


def _encode_and_pad(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as symbols, padding each with `SYMBOLS` to whole windows so that no window overlaps two texts."""
    code_points, bounds = to_code_points(texts)
    symbols = np.take(_build_symbol_table(), code_points)
    lengths = np.diff(bounds) - 1
    padded_bounds = ragged.lengths_to_bounds(-(-(lengths + MARGIN) // CORE) * CORE)
    padded = np.full(max(padded_bounds[-1], CORE), SYMBOLS, np.uint8)
    for source, target, length in zip(
        bounds.tolist(), padded_bounds.tolist(), lengths.tolist()
    ):
        padded[target : target + length] = symbols[source : source + length]
    return padded, padded_bounds
