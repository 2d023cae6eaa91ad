"""Check query entry points on the sample corpus against SQL, reference implementations and held-out labels."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_matches_sql
from tests.llm import plain
from tillhouse.llm import queries, sql
from tillhouse.llm.corpus import WORD_TOKENIZER, resolve_tokenizer_path


@pytest.fixture(scope="module")
def docs(sample_export):
    return (
        pd.read_parquet(f"{sample_export}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def run(spark, sample_export, docs):
    def run_query(query):
        result = (
            query(spark, sample_export)
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .sort_index()
        )
        assert result.index.equals(docs.index)
        return result

    return run_query


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_personal_data(run, docs):
    result = run(queries.personal_data)
    expected = docs.text.map(plain.personal_spans)
    serialized_spans = [
        [f"{kind}:{start}:{end}" for kind, start, end in spans] for spans in expected
    ]
    assert list(result.base_sha256) == [
        sha256(",".join(spans)) for spans in serialized_spans
    ]
    assert list(result.n_card) == [
        sum(kind == "card" for kind, *_ in spans) for spans in expected
    ]
    assert all(
        set(base_spans) <= set(spans.split(","))
        for base_spans, spans in zip(serialized_spans, result.spans)
    )
    assert (result.spans[~docs.text.str.contains("[0-9@]|AKIA")] == "").all()


def test_benchmark_contamination(spark, sample_export):
    result = queries.benchmark_contamination(spark, sample_export).toArrow()
    assert_matches_sql(result, sql.BENCHMARK_CONTAMINATION_SQL, sample_export)
    assert any(result["contaminated"].to_pylist())


def test_archive_round_trip(spark, sample_export):
    result = queries.archive_round_trip(spark, sample_export).toArrow()
    assert_matches_sql(result, sql.ARCHIVE_ROUND_TRIP_SQL, sample_export)


def test_toxicity_scores(run, sample_export):
    labels = pd.read_parquet(f"{sample_export}/labels.parquet").set_index("doc_id")
    held_out = run(queries.toxicity_scores).query("held_out").join(labels, how="inner")
    assert (
        held_out.predicted[held_out.toxic == 1].mean() >= 0.5
        and held_out.predicted[held_out.toxic == 0].mean() < 0.03
    )


def test_document_languages(run, docs):
    result = run(queries.document_languages)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.index
    ]
    assert (result.lang_pred == docs.lang)[
        result.held_out
    ].mean() > 0.98 and result.score.between(0, 1).all()


def test_simhash_groups(run, docs):
    result = run(queries.simhash_groups)
    expected = [plain.simhash(text) for text in docs.text]
    assert list(result.fingerprint) == [
        f"{fingerprint:016x}" for fingerprint in expected
    ]
    assert list(result.component_id) == list(
        docs.index[plain.find_component_ids(plain.build_hamming_adjacency(expected, 3))]
    )


def test_token_digests(run, docs):
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    token_ids = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            list(docs.text), add_special_tokens=False
        )
    ]
    expected = [
        [
            len(ids),
            sha256(np.array(ids, "<u4")),
            sha256(reference_tokenizer.decode(ids, False)),
        ]
        for ids in token_ids
    ]
    assert run(queries.token_digests).values.tolist() == expected


def test_license_mentions(run, docs):
    result = run(queries.license_mentions)
    normalized = docs.text.map(lambda text: f" {' '.join(plain.tokenize_words(text))} ")
    pattern = " (?=gnu general public license |apache license |cc by |mit license )"
    assert result.n_base.equals(
        normalized.str.count(pattern)
    ) and result.first_word.isna().equals(result.n_base == 0)
    assert result.labels.str.contains("apache-2.0").equals(
        normalized.str.contains(" apache license version 2 0 ")
    )


def test_language_model_scores(run, docs):
    result = run(queries.language_model_scores)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs.index
    ]
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert result.perplexity[result.held_out].median() < 150
