"""The insults and their obfuscated variants in these tests are synthetic."""

import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

LEXICON = Lexicon(
    {"idiot*": 1, "idiots": 1.5, "loser": 1, "scum": 1, "trash": 1, "shut up": 1},
    ["trash can"],
)


def evidence_and_terms(text):
    ((_, evidence, _, terms),) = LEXICON.score(pa.array([text]))
    return evidence, terms


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!!", ["idiot*"]),
        ("1d10tic 1os3r", ["idiot*", "loser"]),
        ("id!ot, $cum and tr@sh$$$", ["idiot*", "scum", "trash"]),
        ("іdіοt and ＬＯＳＥＲ", ["idiot*", "loser"]),
        ("sc​um, shut\n\n up", ["scum", "shut up"]),
        ("closer to scumble", []),
        ("the Trash-Can", []),
        ("trash in a trash can", ["trash"]),
        ("trash candy", ["trash"]),
        ("idiots", ["idiots"]),
    ],
)
def test_matching_handles_obfuscation_word_boundaries_and_allowlist(text, terms):
    assert evidence_and_terms(text)[1] == terms


def test_weights_are_summed_and_normalised_by_length():
    assert evidence_and_terms(f"scum scum {generate_text(0, 73)}")[0] == pytest.approx(
        2 / 10
    )
    assert evidence_and_terms(f"{generate_text(0, 39_974)} idiots")[0] == pytest.approx(
        1.5 / 200
    )


def test_edge_case_texts_score_zero_and_duplicates_score_equally(spark):
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "you moron", "you moron"]), "toxicity"
    )
    *edge_case_scores, toxic_score, duplicate_score = (
        row["score"] for row in column(score_toxicity(docs), "toxicity")
    )
    assert set(edge_case_scores) == {0} and 0.5 < toxic_score == duplicate_score < 1


def test_learned_lexicon_generalises_by_stem_and_ignores_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 60)} zorblax{'abcdefghij'[n % 10] * (1 + n // 10)} {generate_text(-n, 9)}"
        for n in range(1, 31)
    ]
    duplicates = [f"{toxic_texts[0]} harmless"] * 30
    clean_texts = [generate_text(n, 70) for n in range(100, 300)]
    docs = add_conflicting_columns(
        documents(spark, [*toxic_texts, *duplicates, *clean_texts, None, "unlabelled"]),
        "toxic",
        "sketch",
    )
    labels = pa.table(
        {"doc_id": [*range(262), None, 0], "toxic": [1] * 60 + [0] * 201 + [None, 1, 0]}
    )
    lexicon = learn_lexicon(docs, spark.createDataFrame(labels), Lexicon({}, []))
    held_out_df = documents(
        spark,
        [
            f"{generate_text(500, 60)} Z0rblaxish",
            f"{generate_text(501, 60)} harmless zorbing",
        ],
    )
    assert [
        row["score"] >= 0.5
        for row in column(score_toxicity(held_out_df, lexicon), "toxicity")
    ] == [True, False]


def test_empty_input_returns_default_lexicon_and_no_scores(spark):
    docs = documents(spark, [])
    assert learn_lexicon(docs, docs.selectExpr("doc_id", "1 AS toxic")) == Lexicon()
    assert score_toxicity(docs).isEmpty()
