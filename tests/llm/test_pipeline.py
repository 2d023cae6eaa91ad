"""The email address in these tests is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.samples import documents, generate_text, add_conflicting_columns
from tillhouse.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tillhouse.runtime.scratch import materialize

BENCHMARK_ITEM = generate_text(77, 30)


def write_corpus(corpus_dir, docs):
    pq.write_table(docs.toArrow(), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [*(generate_text(n, 300) for n in range(9)), generate_text(9, 30_000)]
    pii_text = f"{generate_text(20, 50)} jo@mail.example.org {generate_text(21, 50)}"
    texts = [
        *clean_texts,
        pii_text,
        f"{generate_text(22, 100)} {BENCHMARK_ITEM}",
        clean_texts[0].upper(),
        f"{clean_texts[9]} more",
        None,
        "",
        "12 34",
        "漢字",
    ]
    docs = documents(
        spark,
        [*texts, clean_texts[1]],
        doc_id=[*range(18), 1],
        lang=[None, *["en"] * 18],
    )
    corpus_dir = write_corpus(tmp_path, docs)
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_COLUMNS)
        assert docs.filter("n_chars != length(text)").isEmpty()
        docs = materialize(
            stage(
                spark,
                add_conflicting_columns(
                    docs, "language", "contamination", "tokens", "row"
                ),
                corpus_dir,
            )
        )
        doc_ids_by_stage.append(
            [doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        sorted([1, *range(14)]),
        [*range(12)],
        [*range(11)],
        [*range(11)],
        [*range(11)],
    ]

    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    expected = reference_tokenizer.encode_batch(
        [*clean_texts, pii_text.replace("jo@mail.example.org", "[EMAIL]")],
        add_special_tokens=False,
    )
    assert [ids for _, ids in collect_sorted_rows(docs, "doc_id", "token_ids")] == [
        encoding.ids for encoding in expected
    ]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["words", "123", None], lang=[None] * 3)
    assert collect_sorted_rows(
        corpus_pipeline.keep_identified_languages(spark, docs, ""), "doc_id"
    ) == [(0,)]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents(spark, []))
    ).isEmpty()
