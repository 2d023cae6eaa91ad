"""All addresses, numbers and credentials in these tests are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.plain import personal_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm import pii, ragged, tagger
from tillhouse.llm.pii_examples import (
    PLAIN_PROSE,
    inject_synthetic_values,
    sample_examples,
    generate_weak_examples,
)
from tillhouse.llm.pii_patterns import find_pattern_spans
from tillhouse.llm.tagger import Example, Span


def examples(seeds, size):
    passages = [
        PLAIN_PROSE,
        *(
            generate_text(seed, 40, ["en", "de", "es"][seed % 3]).capitalize()
            for seed in seeds
        ),
    ]
    return inject_synthetic_values(passages, size, random.Random(size))


@pytest.fixture(scope="module")
def model():
    return tagger.train_tagger(examples(range(60), 2000))


def test_pattern_spans_match_reference_implementation():
    rng, kinds = random.Random(0), set()
    fragments = [
        "0",
        "1",
        "25",
        "255",
        "256",
        "0007",
        "4111",
        "1.1",
        ".",
        ".",
        " ",
        "-",
        "+",
        "@",
        "a",
        "b.c",
        "_",
        "(",
        "é",
        "٣",
    ]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=40))
        assert find_pattern_spans(text) == personal_spans(text)
        kinds |= {span.kind for span in find_pattern_spans(text)}
    assert len(kinds) == 4


def test_long_runs_of_letters_and_digits_take_linear_time():
    assert find_pattern_spans("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float)
        for name, value in tagger.init_weights(rng, 3, 2, 3).items()
    }
    symbols = rng.integers(40, 60, (6, 4))
    labels = rng.integers(3, size=(6, 4))
    loss, gradients = tagger.compute_loss_and_gradients(weights, symbols, labels)
    for name, value in weights.items():
        delta = 1e-6 * rng.normal(size=value.shape)
        perturbed_loss, _ = tagger.compute_loss_and_gradients(
            {**weights, name: value + delta}, symbols, labels
        )
        assert perturbed_loss - loss == pytest.approx(
            np.vdot(gradients[name], delta), rel=1e-3
        )


def test_exact_span_precision_and_recall_on_held_out_examples(model):
    held_out = examples(range(100, 140), 300)
    predicted = [
        set(spans) for spans in model.tag([example.text for example in held_out])
    ]
    n_correct = sum(
        len(spans & set(example.spans)) for spans, example in zip(predicted, held_out)
    )
    assert n_correct > 0.92 * sum(map(len, predicted)) and n_correct > 0.92 * sum(
        len(example.spans) for example in held_out
    )


def test_decoding_matches_full_sequence_viterbi(model):
    text = "\n".join(example.text for example in examples(range(200, 210), 10))
    symbols, _ = tagger._encode_and_pad([text])
    padded = np.pad(symbols, tagger.MARGIN, constant_values=tagger.SYMBOLS)
    windows = np.lib.stride_tricks.sliding_window_view(
        padded, tagger.CORE + 2 * tagger.MARGIN
    )[:: tagger.CORE]
    scores = (
        next(model._scores(windows))
        .transpose(2, 0, 1)
        .reshape(len(symbols), -1)[: len(text)]
    )
    outside_tag_scores = np.eye(scores.shape[1])[:1] * 1e6
    path = ragged.viterbi(
        np.vstack([outside_tag_scores, scores, outside_tag_scores]),
        np.array([0, len(text) + 2]),
        model.weights["transitions"],
    )
    assert [
        pos for _, start, end in model.tag([text])[0] for pos in range(start, end)
    ] == list(np.flatnonzero(path[1:-1]))


def test_spans_are_not_split_at_window_boundaries(model):
    offsets = range(tagger.CORE - 20, tagger.CORE + 3)
    predicted = model.tag(
        [
            f"{generate_text(0, 99)[:offset].strip():x<{offset}} (415) 555-0134 {generate_text(1, 9)}"
            for offset in offsets
        ]
    )
    assert predicted == [[Span("phone", offset + 1, offset + 15)] for offset in offsets]


def test_redacts_pattern_and_tagged_spans_and_preserves_clean_texts(spark, model):
    long_text = generate_text(0, 30_000)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Apache License, Version 2.0 of 2004 costs $120.50",
        long_text,
    ]
    pii_text = "😀 jo@mail.example.org or 415-555-0134 and password=9f8a7b6c5d4e3f2a1b and +4111 1111 1117 sh"
    docs = add_conflicting_columns(
        documents(spark, [*clean_texts, pii_text, pii_text, f"{long_text} 10.0.0.1"]),
        "spans",
    )
    redacted = "😀 [EMAIL] or [PHONE] and password=[SECRET] and [PHONE] sh"
    assert column(pii.redact_personal_data(docs, model), "text") == [
        *clean_texts,
        redacted,
        redacted,
        f"{long_text} [IP]",
    ]
    spans = column(pii.find_personal_data(docs, model), "spans")[len(clean_texts)]
    assert [(span["kind"], span["tagged"]) for span in spans] == [
        ("email", False),
        ("phone", True),
        ("secret", True),
        ("phone", False),
        ("card", False),
    ]


def test_converts_custom_labels_to_examples(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    labelled_df = spark.createDataFrame(
        [("Ann Lee", [("name", 0, 7), None, ("name", None, 3)]), (None, None)], schema
    )
    assert sorted(sample_examples(labelled_df)) == [
        Example("", []),
        Example("Ann Lee", [Span("name", 0, 7)]),
    ]


def test_empty_input_yields_weak_examples_and_no_detections(spark, model):
    assert all(
        example.spans
        for example in generate_weak_examples(documents(spark, []), size=5)
    )
    assert pii.find_personal_data(documents(spark, []), model).isEmpty()
