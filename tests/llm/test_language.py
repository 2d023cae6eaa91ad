import numpy as np
import pytest

from tests.llm.samples import (
    SYLLABLES,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm import language, ragged


@pytest.fixture(scope="module")
def model(spark):
    langs = ["en", *SYLLABLES] * 8
    texts = [generate_text(seed, 150, lang) for seed, lang in enumerate(langs)]
    return language.train_language_model(
        documents(spark, [*texts, None, "unlabelled"], lang=[*langs, "en", None])
    )


def run_language_id(spark, model, texts):
    return column(
        language.identify_languages(
            add_conflicting_columns(documents(spark, texts), "language"), model
        ),
        "language",
    )


def test_identifies_language_of_short_and_long_unseen_texts(spark, model):
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (4, 4, 40, 50_000)
    ]
    predictions = run_language_id(
        spark,
        model,
        [
            generate_text(1000 + num_words, num_words, lang).title()
            for lang, num_words in cases
        ],
    )
    assert [row["lang"] for row in predictions] == [lang for lang, _ in cases]
    assert all(0.9 < row["score"] <= 1 for row in predictions)


def test_creates_span_for_quoted_sentence_but_not_short_loanword(spark, model):
    parts = [
        f"{generate_text(1, 20)} os {generate_text(2, 20)}",
        generate_text(3, 8, "de"),
        "ы",
        generate_text(4, 10),
    ]
    text = f"😀 {parts[0]}: «{parts[1]}» {parts[2]}{parts[3]}."
    (prediction,) = run_language_id(spark, model, [text])
    spans = [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ]
    assert spans == list(zip(["en", "de", "ru", "en"], parts))
    assert prediction["lang"] == "en" and 0.5 < prediction["score"] < 0.95


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    predictions = run_language_id(spark, model, [None, "", "12 ½ 😀 !", "́", "漢字"])
    assert [(row["lang"], row["score"]) for row in predictions] == [("und", 0)] * 4 + [
        ("en", 0)
    ]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = language.train_language_model(documents(spark, []))
    assert [
        (row["lang"], row["score"])
        for row in run_language_id(spark, untrained_model, ["words"])
    ] == [("und", 0)]
    assert run_language_id(spark, untrained_model, []) == []


@pytest.mark.parametrize("seed", range(5))
def test_collapsing_unambiguous_runs_matches_full_viterbi(seed):
    rng = np.random.default_rng(seed)
    bounds = ragged.lengths_to_bounds([300, 0, 1, 699])
    scores = rng.normal(size=(1000, 4)) + 3 * np.repeat(
        np.eye(4)[rng.integers(4, size=125)], 8, axis=0
    )
    expected = ragged.viterbi(scores, bounds, 2 * (np.eye(4) - 1))
    assert language.label_words(scores, bounds, 2).tolist() == expected.tolist()
