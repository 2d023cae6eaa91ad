import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm import ragged, text
from tillhouse.llm.batches import iter_slices


@settings(deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aZ9 \t\n.-_é😀\x00\x1c"))))
def test_split_words_matches_regex(texts):
    raw_texts = text.as_bytes(pa.array(texts, pa.string()))
    for translation, pattern in (
        (text.WHITESPACE_TRANSLATION, rb"[^\x20\x09-\x0D]+"),
        (text.PUNCTUATION_TRANSLATION, rb"[a-z0-9\x80-\xff]+"),
    ):
        words, bounds = text.split_words(raw_texts, translation)
        assert [words[a:b].to_pylist() for a, b in pairwise(bounds)] == [
            re.findall(pattern, raw.lower()) for raw in raw_texts
        ]


def test_slices_cover_every_value_exactly_once():
    values = pa.array(["a" * 50, None, "", "b" * 500, "c", "d" * 99])
    assert [
        value
        for batch_slice in iter_slices(values, 100)
        for value in values[batch_slice].to_pylist()
    ] == values.to_pylist()
    assert len(list(iter_slices(values, 100))) == 3 and not list(
        iter_slices(values[:0])
    )


def test_segment_sum_is_zero_for_empty_segments():
    assert ragged.segment_sum(
        np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 3, 0]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    bounds = ragged.lengths_to_bounds([4, 0, 1, 6, 2])
    transitions = rng.normal(size=(3, 3))
    scores = rng.normal(size=(bounds[-1], 3))
    labels = ragged.viterbi(scores, bounds, transitions)
    for start, end in pairwise(bounds):
        path_scores = {
            path: scores[range(start, end), list(path)].sum()
            + sum(transitions[edge] for edge in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_spanning_forest_maps_shuffled_chain_to_single_root():
    chain = np.random.default_rng(0).permutation(500) - 250
    nodes, roots = ragged.build_spanning_forest(
        np.append(chain[1:], [900, 7]), np.append(chain[:-1], [901, 7])
    )
    assert dict(zip(nodes, roots)) == {
        **dict.fromkeys(range(-249, 250), -250),
        901: 900,
    }
