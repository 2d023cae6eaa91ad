"""Helpers for building small test DataFrames. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !!!",
    "x",
    "É é İ ß 😀 \x00 a b c",
    "a" * 5000,
]

SYLLABLES = {
    "en": ["th", "ing", "ed", "sh", "wh", "ly", "ea", "ou"],
    "de": ["sch", "ung", "keit", "ü", "ß", "pf", "ein", "tz"],
    "es": ["ción", "ñ", "rr", "ado", "que", "ja", "í", "os"],
    "ru": ["ст", "ов", "жи", "ы", "ща", "ня", "пр", "до"],
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the syllables of one language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame, with ids starting at 0 unless `doc_id` is given."""
    base_columns = {
        "doc_id": pa.array(columns.pop("doc_id", range(len(texts))), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(columns.pop("lang", ["en"] * len(texts)), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(base_columns | columns)).coalesce(2)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def column(df: DataFrame, name: str, key: str = "doc_id") -> list:
    """Collect one column's values, sorted by `key`."""
    return (
        df.select(key, df[name].alias("value"))
        .toArrow()
        .sort_by(key)["value"]
        .to_pylist()
    )
