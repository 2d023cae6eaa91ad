"""Corpus table readers, tokenizer path resolution and the train/holdout split."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOCUMENTS_PER_TASK = 20_000
WORD_TOKENIZER = "word_bpe_49k.json"
SUBWORD_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning for parallelism if it is small and has fewer files than cores."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(files.get_input_files(docs)) < cores
        and docs.count() < cores * DOCUMENTS_PER_TASK
    )
    return docs.repartition(cores, "doc_id") if needs_repartition else docs


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag rows in the holdout fold, assigned by the CRC-32 of `doc_id` as a string. Null IDs are always held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % folds == fold, F.lit(True)).alias("held_out")
