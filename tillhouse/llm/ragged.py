"""Ragged array utilities. Sequences share one flat array, with sequence i at `bounds[i]:bounds[i + 1]`."""

from collections.abc import Sequence

import numpy as np


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive sequences with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sum(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to zero."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=dtype
    )
    return totals


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label path of each sequence, breaking ties by lowest label.

    A path's score is the sum of its `scores[step, label]` and `transitions[label, next label]`. Each step
    is vectorized across sequences, so the Python loops only run for the length of the longest sequence.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths)
    starts = bounds[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    path_scores = scores.astype(np.float64)
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        path_scores[positions] += (
            path_scores[positions - 1, :, None] + transitions
        ).max(axis=1)
    labels = path_scores.argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        labels[positions - 1] = (
            path_scores[positions - 1] + transitions.T[labels[positions]]
        ).argmax(axis=1)
    return labels


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to one per non-root node, pointing to its component's lowest node. Preserves connectivity."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]
