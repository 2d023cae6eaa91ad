"""Queries that run each operator over a full table and summarize its output as one flat row per input row.

Every query takes a SparkSession and a folder containing `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    lm_scoring,
    pii,
    simhash,
    toxicity,
    warc,
)
from tillhouse.llm.codec import Codec
from tillhouse.llm.corpus import (
    SUBWORD_RANKS,
    WORD_TOKENIZER,
    held_out,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from tillhouse.llm.embedding_dedup import group_embeddings
from tillhouse.llm.license_templates import MENTIONS
from tillhouse.llm.pii_examples import generate_weak_examples
from tillhouse.llm.pii_patterns import PATTERNS
from tillhouse.llm.tagger import train_tagger
from tillhouse.runtime.scratch import (
    materialize,
    materialize_result,
    release_materialized,
    new_scratch_path,
)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its group, and whether it is the one to keep."""
    return group_embeddings(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.9
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, their digest, and all spans including the tagger's."""
    docs = read_documents(spark, folder)
    pattern_spans = F.filter("spans", lambda span: ~span.tagged)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_personal_data(
        docs, train_tagger(generate_weak_examples(docs))
    ).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(_format_spans(pattern_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write `pages` to WARC files, read the captures back, and report each page's payload and record type."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, folder, "pages"), archive_path)
    records = materialize(warc.read_records(spark, archive_path, payloads=False))
    captures = materialize_result(spark, lambda: warc.assemble_captures(records))
    release_materialized(records)
    return warc.resolve_revisits(captures).select(
        warc.metadata_field(F.col("metadata"), "page-id").cast("long").alias("page_id"),
        F.coalesce("original.response.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.response.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        F.col("response.type").alias("record_type"),
        warc.metadata_field(F.col("original.metadata"), "page-id")
        .cast("long")
        .alias("refers_to"),
        F.size("requests.type").alias("n_requests"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap `benchmark` passages, and which items they match."""
    docs = read_documents(spark, folder)
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.item_ids", ","), 256).alias("items_sha256"),
        "contamination.contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a lexicon learned from `labels`, holding out one fifth of the labels."""
    docs = read_documents(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    lexicon = toxicity.learn_lexicon(docs, labels.filter(~held_out()))
    predicted = (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out(), "toxicity.score", predicted
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on `lang`, holding out one fifth of the documents."""
    docs = read_documents(spark, folder)
    model = language.train_language_model(docs.filter(~held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id",
        held_out(),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        _format_spans(F.col("language.spans"), "lang").alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at Hamming distance <= 3."""
    groups = simhash.group_near_duplicates(
        read_documents(spark, folder), shingle_length=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and the digests of both results."""
    docs = read_documents(spark, folder)
    codec = Codec(resolve_tokenizer_path(WORD_TOKENIZER, tokenizers))
    return bpe.encode_and_decode(docs, codec, keep_ids=False).select(
        "doc_id", "tokens.*"
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document mentions a license family, all detected licenses, and the best match's coverage."""
    matches = F.col("licenses.matches")
    mentions = F.filter(matches, lambda match: match.template < len(MENTIONS))

    def format_labels(license_matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(license_matches.label)), ",")

    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "licenses.n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions.first_word).alias("first_word"),
        F.array_max(mentions.first_word).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches.coverage), F.lit(0.0)).alias("score"),
    )


def language_model_scores(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Score every document with language models trained on the corpus, holding out one seventh of the documents."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", held_out(folds=7, fold=2)
    )
    return lm_scoring.score_documents(
        docs,
        lm_scoring.SubwordVocabulary(resolve_tokenizer_path(SUBWORD_RANKS, tokenizers)),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated list of `label:start:end`."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label_field], span.start, span["end"]),
        ),
        ",",
    )
