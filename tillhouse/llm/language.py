"""Language identification for texts that may mix languages.

A word is a run of letters in one script, and its candidate languages are those written in that
script. Naive Bayes over character n-grams scores the word for each candidate. Viterbi decoding
then labels the words with a fixed penalty per language switch, so that a quoted sentence gets
its own span while a single loanword does not.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import ragged
from tillhouse.llm.batches import (
    make_batch_udf,
    iter_slices,
    to_list_array,
    map_batches,
)
from tillhouse.llm.text import (
    NUM_CODE_POINTS,
    decode_texts,
    to_binary_array,
    to_code_points,
    flatten_binary_array,
)
from tillhouse.llm.training import hash_to_unit_interval

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
MAX_NGRAM_LENGTH = 4
MIN_SCRIPT_SHARE = 0.05
EXCLUDED_LOG_PROB = -1000.0
LANGUAGE_SCHEMA = "lang string, score double, spans array<struct<lang: string, start: long, end: long>>"

# Inclusive Unicode ranges of the widely used scripts. All other letters map to OTHER_SCRIPT.
SCRIPTS = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_SCRIPT, OTHER_SCRIPT = 0, len(SCRIPTS) + 1
NUM_FEATURES = BUCKETS + OTHER_SCRIPT + 1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding each language's n-gram bucket log probabilities and scripts."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray
    switch_penalty: float

    def identify(self, texts: pa.Array) -> dict:
        """Return the dominant language, its score and the language spans for each text."""
        words = _tokenize(texts)
        scores = self._word_scores(words.distinct, words.scripts)[words.numbers]
        text_indices = ragged.bounds_to_segment_ids(words.bounds)
        labels = label_words(scores, words.bounds, self.switch_penalty)
        span_bounds = ragged.find_run_bounds(text_indices, labels)
        span_starts = span_bounds[:-1]
        language_names = np.array([*self.languages, UNDETERMINED])

        # Weight each span by its letter count in known scripts times the posterior of its language.
        word_lengths = words.ends - words.starts
        known_letters = ragged.segment_sum(
            word_lengths * self.written_in.any(axis=1)[words.scripts][words.numbers],
            span_bounds,
        )
        span_scores = ragged.segment_sum(scores, span_bounds)
        posterior = 1 / np.exp(
            span_scores - span_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        weights = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weights,
            (text_indices[span_starts], labels[span_starts]),
            known_letters * posterior,
        )
        span_fields = {
            "lang": language_names[
                np.where(known_letters > 0, labels[span_starts], -1)
            ],
            "start": words.starts[span_starts],
            "end": words.ends[span_bounds[1:] - 1],
        }
        return {
            "lang": language_names[
                np.where(words.has_letter, weights.argmax(axis=1), -1)
            ],
            "score": words.has_letter
            * weights.max(axis=1)
            / np.maximum(ragged.segment_sum(word_lengths, words.bounds), 1),
            "spans": to_list_array(
                np.searchsorted(span_starts, words.bounds), span_fields
            ),
        }

    def _word_scores(self, distinct_words: pa.Array, scripts: np.ndarray) -> np.ndarray:
        ngrams, bounds = _hash_ngrams(distinct_words)
        # Each letter appears in several n-grams, so average their log likelihoods to avoid overcounting.
        letter_scores = sum(
            np.take(self.log_probabilities, buckets, axis=0) for buckets in ngrams
        )
        scores = (
            ragged.segment_sum(letter_scores, bounds, np.float32) / MAX_NGRAM_LENGTH
        )
        is_candidate = self.written_in[scripts]
        return np.where(
            is_candidate, scores, scores.min(axis=1, keepdims=True) + EXCLUDED_LOG_PROB
        )


def train_language_model(
    labelled_df: DataFrame,
    docs_per_language: int = 5000,
    switch_penalty: float = 8.0,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a model on n-gram and script counts from the full text of about `docs_per_language` rows per label.

    Rows are sampled by text hash, and unlabelled rows are ignored. The model has a fixed size per
    language, and more than `MAX_LANGUAGES` labels raise `ValueError`. With no labels, it predicts `und`
    for every text. Languages are ordered by descending frequency, then by name; this order breaks all ties.
    """
    train_df = labelled_df.select(
        F.col(label).cast("string").alias("lang"), F.col(text).alias("text")
    ).dropna(subset="lang")
    doc_counts = dict(
        train_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    counts = np.zeros((NUM_FEATURES, max(len(doc_counts), 1)))
    if doc_counts:
        lang_index = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
        )
        sampled_df = train_df.filter(
            hash_to_unit_interval("text")
            * F.get(F.lit(list(doc_counts.values())), lang_index)
            < docs_per_language
        )
        partial_counts = map_batches(
            sampled_df.select(lang_index.alias("lang"), "text"),
            _count_features,
            "feature int, lang int, n double",
        )
        totals = partial_counts.groupBy("feature", "lang").sum("n").toArrow()
        feature, language, total = (column.to_numpy() for column in totals.columns)
        counts[feature, language] = total

    ngram_counts = counts[:BUCKETS]
    script_counts = counts[BUCKETS:]
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    # Smooth towards the mean across languages to limit any one n-gram's influence and make unseen n-grams neutral.
    smoothed = (
        0.99 * frequencies + 0.01 * frequencies.mean(axis=1, keepdims=True) + 1e-7
    )
    log_probabilities = np.vstack([np.log(smoothed), np.zeros(counts.shape[1])]).astype(
        np.float32
    )
    script_mask = script_counts > MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return LanguageModel(
        list(doc_counts) or [UNDETERMINED],
        log_probabilities,
        script_mask,
        switch_penalty,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language"
) -> DataFrame:
    """Add an `output` struct with `lang`, `score` and `spans` (half-open code point ranges).

    `lang` is the language with the most letters, and `score` is the expected fraction of letters in
    that language. Null texts and texts without letters get `und` with score 0. Texts written entirely
    in scripts unknown to the model get the most frequent training language, also with score 0.
    """
    return docs.withColumn(
        output, make_batch_udf(docs.sparkSession, model.identify, LANGUAGE_SCHEMA)(text)
    )


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Assign a language to each word by Viterbi decoding, with a cost of `penalty` per language switch.

    If consecutive words all favour one language by a total margin above two switch penalties, the best
    path assigns them all that language. Such a run is therefore collapsed into a single Viterbi step.
    """
    text_indices = ragged.bounds_to_segment_ids(bounds)
    top_labels = scores.argmax(axis=1)
    runs = ragged.find_run_bounds(text_indices, top_labels)
    best = second_best = np.full(len(scores), -np.inf, scores.dtype)
    for column in scores.T:
        best, second_best = np.maximum(best, column), np.maximum(
            second_best, np.minimum(best, column)
        )
    is_step = np.append(
        np.repeat(
            ragged.segment_sum(best - second_best, runs) <= 2 * penalty, np.diff(runs)
        ),
        True,
    )
    is_step[runs] = True
    steps = np.flatnonzero(is_step)
    transitions = penalty * (np.eye(scores.shape[1]) - 1)
    labels = ragged.viterbi(
        ragged.segment_sum(scores, steps), np.searchsorted(steps, bounds), transitions
    )
    return np.repeat(labels, np.diff(steps))


class _TokenizedTexts(NamedTuple):
    """A tokenized batch of texts: the distinct words, their scripts and the position of each occurrence."""

    distinct: pa.Array
    scripts: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookup tables for the letter flag, script (letters and marks only) and lowercase form."""
    lowercase = np.arange(NUM_CODE_POINTS, dtype="<u4")
    is_letter = np.strings.isalpha(lowercase.view("<U1"))
    bmp_chars = [chr(code) for code in range(0x10000)]
    lowercase[: len(bmp_chars)] = [ord(character.lower()[0]) for character in bmp_chars]
    is_word_char = is_letter.copy()
    is_word_char[: len(bmp_chars)] |= [
        unicodedata.category(character) in ("Mn", "Mc") for character in bmp_chars
    ]
    scripts = np.full(NUM_CODE_POINTS, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), start=1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return is_letter, scripts * is_word_char, lowercase


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    is_letter, script_table, lowercase = _build_character_tables()
    code_points, text_bounds = to_code_points(decode_texts(texts))
    scripts = np.take(script_table, code_points)
    runs = ragged.find_run_bounds(scripts)
    word_run_indices = np.flatnonzero(scripts[runs[:-1]] != NO_SCRIPT)
    starts = runs[word_run_indices]
    ends = runs[word_run_indices + 1]
    letters = np.take(lowercase, np.compress(scripts != NO_SCRIPT, code_points))
    encoded = to_binary_array(
        letters, ragged.lengths_to_bounds(ends - starts) * letters.itemsize
    ).dictionary_encode()
    vocab_chars, vocab_bounds = flatten_binary_array(encoded.dictionary, "<u4")
    word_ids = encoded.indices.to_numpy()
    bounds = np.searchsorted(starts, text_bounds)
    has_letter = ragged.segment_sum(
        ragged.segment_sum(is_letter[vocab_chars], vocab_bounds, bool)[word_ids],
        bounds,
        bool,
    )
    text_starts = np.repeat(text_bounds[:-1], np.diff(bounds))
    word_scripts = script_table[vocab_chars[vocab_bounds[:-1]]]
    return _TokenizedTexts(
        encoded.dictionary,
        word_scripts,
        word_ids,
        starts - text_starts,
        ends - text_starts,
        bounds,
        has_letter,
    )


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams of each length ending at each letter or word end into buckets; `BUCKETS` means no n-gram."""
    letters, bounds = flatten_binary_array(words, "<u4")
    terminated = np.insert(letters, bounds[1:], 0)
    bounds = bounds + np.arange(len(bounds))
    position = ragged.concat_ranges(np.zeros(len(words), np.int64), np.diff(bounds))
    hashes = np.zeros(len(terminated), np.uint32)
    ngrams = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (np.roll(hashes, 1) + terminated + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
        ngrams.append(
            np.where(position >= length - 2, hashes >> (32 - BUCKET_BITS), BUCKETS)
        )
    return ngrams, bounds


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield n-gram bucket counts and per-script letter counts for each batch and language."""
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(NUM_FEATURES)
            for row_slice in iter_slices(texts):
                words = _tokenize(texts[row_slice])
                ngrams, bounds = _hash_ngrams(words.distinct)
                word_counts = np.bincount(words.numbers, minlength=len(words.distinct))
                lengths = np.diff(bounds)
                for buckets in ngrams:
                    counts[:BUCKETS] += np.bincount(
                        buckets, np.repeat(word_counts, lengths), BUCKETS
                    )[:BUCKETS]
                counts[BUCKETS:] += np.bincount(
                    words.scripts, word_counts * (lengths - 1), OTHER_SCRIPT + 1
                )
            feature_ids = np.flatnonzero(counts)
            yield {
                "feature": feature_ids,
                "lang": np.full(len(feature_ids), language),
                "n": counts[feature_ids],
            }
