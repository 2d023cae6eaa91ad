import random

from tests.llm.plain import tokenize_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm.license_templates import MENTIONS, TEMPLATES, Template
from tillhouse.llm.licenses import scan_licenses

MIT_GRANT = next(
    template.wording
    for template in TEMPLATES
    if template.label == "mit" and template.key_phrases
)


def run_license_scan(spark, texts, templates=TEMPLATES):
    return column(
        scan_licenses(
            add_conflicting_columns(documents(spark, texts), "licenses", "word"),
            templates,
        ),
        "licenses",
    )


def test_matches_every_template_at_correct_offset_including_long_texts(spark):
    offsets = [40_000, *range(len(TEMPLATES) - 1)]
    actual = run_license_scan(
        spark,
        [
            f"{generate_text(1, offset)}\n# {template.wording.upper()}"
            for offset, template in zip(offsets, TEMPLATES)
        ],
    )
    for index, (offset, template, row) in enumerate(zip(offsets, TEMPLATES, actual)):
        assert {
            "first_word": offset,
            "template": index,
            "label": template.label,
            "coverage": 1,
        } in row["matches"]


def test_fuzzy_match_requires_key_phrases_and_most_words_in_order(spark):
    # These variants of the license notice are synthetic.
    reworded = MIT_GRANT.replace("any person", "any natural or legal person").replace(
        "sublicense", "lend"
    )
    restricted = MIT_GRANT.replace("without restriction", "with restriction")
    key_phrases_only = "Permission is hereby granted without restriction " + " ".join(
        sorted(MIT_GRANT.split())
    )
    actual = [
        row["matches"]
        for row in run_license_scan(spark, [reworded, restricted, key_phrases_only])
    ]
    assert [[match["label"] for match in matches] for matches in actual] == [
        ["mit"],
        [],
        [],
    ]
    assert 0.9 < actual[0][0]["coverage"] < 1


def test_exact_phrase_search_matches_brute_force(spark):
    rng = random.Random(0)
    templates = [*MENTIONS, Template("twice", "cc cc")]
    vocabulary = "GNU general public license License apache cc by mit é".split() + [
        "gnu general public"
    ]
    random_texts = [
        "-".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(80)
    ]
    texts = [*EDGE_CASE_TEXTS, "mit", "license", *random_texts, random_texts[0]]
    for text, row in zip(texts, run_license_scan(spark, texts, templates)):
        words, phrases = tokenize_words(text), [
            tokenize_words(template.wording) for template in templates
        ]
        expected = [
            (start, n)
            for start in range(len(words))
            for n, phrase in enumerate(phrases)
            if words[start:][: len(phrase)] == phrase
        ]
        assert [
            (match["first_word"], match["template"]) for match in row["matches"]
        ] == expected
        assert row["n_words"] == len(words)


def test_empty_input_returns_no_matches(spark):
    assert run_license_scan(spark, []) == []
