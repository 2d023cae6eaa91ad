import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.plain import tokenize_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm import attention, ragged
from tillhouse.llm.corpus import SUBWORD_RANKS, resolve_tokenizer_path
from tillhouse.llm.lm_scoring import SubwordVocabulary, score_documents
from tillhouse.llm.training import Adam

SIZE, END = 12, 11
SHAPE = attention.ModelConfig(
    context=6, overlap=2, width=4, hidden=5, classes=4, embedded=8
)


@pytest.fixture
def model():
    untrained = attention.init_model(
        np.arange(SIZE), [bytes([n]) for n in range(SIZE)], SHAPE
    )
    weights = {
        name: np.random.default_rng(len(name)).normal(size=w.shape)
        for name, w in untrained.weights.items()
    }
    return replace(untrained, weights=weights)


@pytest.fixture(scope="module")
def subwords():
    return SubwordVocabulary(resolve_tokenizer_path(SUBWORD_RANKS))


def next_token_probabilities(model, context_ids):
    """Compute the next-token distribution from the preceding tokens only, as an unbatched reference."""
    weights = model.weights
    embeddings = weights["embedding"][model.row_of[context_ids]]
    attn = np.exp(
        embeddings @ weights["query"] @ embeddings[-1]
        + weights["distance"][: len(context_ids)][::-1]
    )
    hidden = np.tanh(
        weights["inner"]
        @ (embeddings[-1] + weights["value"] @ (attn @ embeddings / attn.sum()))
    )
    exp_logits = np.exp((weights["outer"] @ hidden)[model.class_of] + model.log_unigram)
    return exp_logits / exp_logits.sum()


def test_batched_windows_score_each_token_once_from_preceding_context(
    model, monkeypatch
):
    monkeypatch.setattr(attention, "TOKENS_AT_ONCE", 18)
    texts = [
        [*np.random.default_rng(length).integers(END, size=length), END]
        for length in (0, 1, 5, 6, 9, 10, 33)
    ]
    expected = []
    for text in texts:
        starts = [max(pos - 2, 0) // 4 * 4 for pos in range(len(text))]
        token_probs = [
            next_token_probabilities(model, [END, *text][start : i + 1])[text[i]]
            for i, start in enumerate(starts)
        ]
        expected.append(np.log(token_probs).sum())
    actual = model.log_probabilities(
        np.concatenate(texts), ragged.lengths_to_bounds([*map(len, texts)])
    )
    assert actual == pytest.approx(expected, rel=1e-6)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    (batch,) = attention.iter_window_batches(
        rng.integers(SIZE, size=20), np.array([0, 9, 20]), SHAPE.context, SHAPE.overlap
    )

    def compute_loss(weights):
        return (
            -replace(model, weights=weights)
            .forward(batch)["gain"][batch.counted.ravel()]
            .mean()
        )

    for name, gradient in model.gradients(batch).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_change = compute_loss(
            {**model.weights, name: model.weights[name] + delta}
        ) - compute_loss(model.weights)
        assert loss_change == pytest.approx(np.vdot(gradient, delta), rel=1e-3)


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[token, 5, 6, token, END] for token in rng.integers(4, size=3000)]
    )
    bounds = np.arange(0, len(ids) + 1, 5)
    config = replace(SHAPE, width=8, hidden=16, classes=32)
    model = attention.init_model(
        np.bincount(ids), [bytes([n]) for n in range(SIZE)], config
    )
    optimizer = Adam(model.weights)
    for _ in range(60):
        model.learn(optimizer, ids, bounds, rate=0.03)
    p_correct, p_wrong = np.exp(
        model.log_probabilities(
            np.array([2, 5, 6, 2, END, 2, 5, 6, 3, END]), np.array([0, 5, 10])
        )
    )
    assert p_correct > 0.2 and p_wrong < 0.01


@pytest.mark.parametrize("common_words", [0, 60, 10**6])
def test_base_scores_match_brute_force_for_any_broadcast_size(
    spark, subwords, common_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 80).title() for n in range(20)),
        generate_text(0, 80),
        generate_text(0, 80),
        generate_text(99, 30_000, "de"),
    ]
    held_out_flags = [[False, False, True, None][n % 4] for n in range(len(texts))]
    docs = add_conflicting_columns(
        documents(spark, texts, held_out=held_out_flags), "score", "row", "ids"
    )
    tokenized = [[*tokenize_words(text, r"[^\x20\x09-\x0D]+"), None] for text in texts]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized, held_out_flags)
        if held_out is False
        for token in tokens
    )
    total = counts.total()
    for row, tokens in zip(
        collect_sorted_rows(score_documents(docs, subwords, common_words=common_words)),
        tokenized,
        strict=True,
    ):
        assert row[2:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        assert row[5] == pytest.approx(
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            )
        )
        assert -math.inf < row[6] < 0


def test_held_out_texts_score_higher_than_shuffled_versions(spark, subwords):
    rng = random.Random(0)
    phrases = ["the cat sat on a mat", "we like green tea", "dogs bark at night"]
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(600)]
    shuffled_texts = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in texts[-5:]
    ]
    docs = documents(
        spark, texts + shuffled_texts, held_out=[False] * 595 + [True] * 10
    )
    *_, base_scores, scores = zip(
        *collect_sorted_rows(
            score_documents(docs, subwords), "doc_id", "base_score", "score"
        )[-10:]
    )
    assert base_scores[:5] == pytest.approx(base_scores[5:])
    assert all(
        original > shuffled + 50 for original, shuffled in zip(scores[:5], scores[5:])
    )


def test_handles_empty_training_set_and_empty_input(spark, subwords):
    docs = documents(spark, ["the"] * 2, doc_id=[None, None], held_out=[True, True])
    uniform_score = pytest.approx(-2 * math.log10(len(subwords.spellings)))
    assert [
        row[:7] for row in collect_sorted_rows(score_documents(docs, subwords))
    ] == [(None, True, 2, 0, 0, 0, uniform_score)] * 2
    assert score_documents(docs.limit(0), subwords).isEmpty()
