"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, PII redaction, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except
the last return the `documents` schema and drop any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, decontamination, language, pii, simhash
from tillhouse.llm.codec import Codec
from tillhouse.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_TOKENIZER,
    held_out,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from tillhouse.llm.pii_examples import generate_weak_examples
from tillhouse.llm.tagger import train_tagger
from tillhouse.runtime.scratch import materialize, release_materialized

MIN_LANGUAGE_SCORE = 0.25


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least 25% of their text in one of the corpus's labelled languages.

    Drops null texts, texts without letters, and texts in other scripts. A missing label alone never drops
    a document. If the corpus has no labels to train on, only texts without letters are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = language.train_language_model(docs.filter(~held_out()))
    if not model.written_in.any():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = language.identify_languages(docs, model)
    return identified_df.filter(F.col("language.score") >= MIN_LANGUAGE_SCORE).drop(
        "language"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping the lowest `doc_id` per cluster."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_length=3, radius=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from `benchmark`."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    scanned_df = decontamination.find_contamination(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )
    return scanned_df.filter(~F.col("contamination.contaminated")).drop("contamination")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No documents are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    redacted_df = pii.redact_personal_data(
        docs, train_tagger(generate_weak_examples(docs))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    encoded_df = bpe.encode_and_decode(
        docs.select(*DOCUMENT_COLUMNS), Codec(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    return encoded_df.select("doc_id", "lang", "source", "tokens.*")


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_df)
    return docs
