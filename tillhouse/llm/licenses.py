"""Detect licence notices using a positional inverted index of their rarest words.

The first pass computes the corpus-wide inverse document frequency (IDF) of every template word.
Each template is then indexed by its highest-IDF words and their positions. More words are indexed
than a match is allowed to omit, so pruning the index reduces work without losing matches.

In the second pass, each indexed word in a document votes for the start offsets of its templates.
Candidates with enough votes are verified by checking key phrases and aligning the template text.
"""

import math
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import ragged
from tillhouse.llm.batches import make_batch_udf, iter_slices, map_batches
from tillhouse.llm.license_templates import TEMPLATES, Template
from tillhouse.llm.text import PUNCTUATION_TRANSLATION, as_bytes, split_words

MIN_MATCHING_POSTINGS = 3
SCAN_SCHEMA = "n_words long, matches array<struct<first_word: long, template: int, label: string, coverage: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    max_drift: int = 8,
    text_col: str = "text",
    output_col: str = "licenses",
) -> DataFrame:
    """Add the struct column `output_col` with `n_words` and the licence `matches`, sorted by position.

    Text is split on ASCII punctuation, whitespace and control characters, with A-Z lowercased.
    Each match has a zero-based `first_word` offset, the `template` index, the template's `label`, and
    `coverage`, the fraction of template words matched in order. A match must contain all key phrases
    and reach `min_coverage`, with words shifted relative to each other by at most `max_drift`.
    Templates without key phrases are reported at every exact occurrence, including overlapping ones.
    Null or empty text yields no words and no matches.
    """
    wordings = [
        wording
        for template in templates
        for wording in (template.wording, *template.key_phrases)
    ]
    vocabulary = sorted({word for wording in wordings for word in _words(wording)})
    index = _InvertedIndex(
        templates,
        vocabulary,
        _compute_idf(docs.select(text_col), vocabulary),
        min_coverage,
        max_drift,
    )
    return docs.withColumn(
        output_col, make_batch_udf(docs.sparkSession, index.scan, SCAN_SCHEMA)(text_col)
    )


def _words(wording: str) -> list[bytes]:
    return wording.encode().translate(PUNCTUATION_TRANSLATION).split()


def _to_word_ids(
    texts: pa.Array, vocabulary: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word IDs and document boundaries. Out-of-vocabulary words get the ID `len(vocabulary)`."""
    words, bounds = split_words(as_bytes(texts), PUNCTUATION_TRANSLATION)
    return (
        pc.index_in(words, pa.array(vocabulary, words.type))
        .fill_null(len(vocabulary))
        .to_numpy(),
        bounds,
    )


def _compute_idf(texts: DataFrame, vocabulary: Sequence[bytes]) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each vocabulary word."""
    partial_counts = map_batches(
        texts,
        partial(_count_documents, vocabulary=vocabulary),
        "word int, documents long",
    )
    counts = np.zeros(len(vocabulary) + 1)
    for word_id, doc_count in (
        partial_counts.groupBy("word").agg(F.sum("documents")).collect()
    ):
        counts[word_id] = doc_count
    return np.log((counts[-1] + 1) / (counts[:-1] + 1))


def _count_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Sequence[bytes]
) -> Iterator[dict]:
    """Count the documents containing each word. An extra final entry holds the total document count."""
    size = len(vocabulary) + 1
    counts = np.zeros(size, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for row_slice in iter_slices(batch[0]):
            word_ids, bounds = _to_word_ids(batch[0][row_slice], vocabulary)
            doc_word_keys = (ragged.bounds_to_segment_ids(bounds) * size + word_ids)[
                word_ids < len(vocabulary)
            ]
            counts += np.bincount(np.unique(doc_word_keys) % size, minlength=size)
    yield {"word": np.arange(size), "documents": counts}


def _word_ids_to_string(word_ids: Sequence[int] | np.ndarray) -> str:
    """Encode each word ID as one character so that phrases can be matched by substring search."""
    return "".join(map(chr, word_ids))


class _InvertedIndex:
    """Positional index mapping each template's rarest words to (template, position) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: list[bytes],
        idf: np.ndarray,
        min_coverage: float,
        max_drift: int,
    ):
        word_to_id = {word: position for position, word in enumerate(vocabulary)}
        self.vocabulary = vocabulary
        self.labels = [template.label for template in templates]
        self.wordings = []
        self.key_phrases = []
        self.min_words = []
        postings = []
        quorums = []
        for template_id, template in enumerate(templates):
            word_ids = [word_to_id[word] for word in _words(template.wording)]
            min_words = (
                math.ceil(min_coverage * len(word_ids))
                if template.key_phrases
                else len(word_ids)
            )
            quorum = min(MIN_MATCHING_POSTINGS, (min_words + 1) // 2)
            rarest_positions = np.argsort(-idf[word_ids], kind="stable")[
                : len(word_ids) - min_words + quorum
            ]
            postings += [
                (word_ids[position], template_id, position)
                for position in rarest_positions
            ]
            quorums.append(quorum)
            self.min_words.append(min_words)
            self.wordings.append(_word_ids_to_string(word_ids))
            self.key_phrases.append(
                [
                    _word_ids_to_string([*map(word_to_id.get, _words(phrase))])
                    for phrase in template.key_phrases
                ]
            )
        word_ids, self.posting_templates, self.posting_positions = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        self.posting_bounds = np.searchsorted(word_ids, np.arange(len(vocabulary) + 2))
        self.quorums = np.array(quorums, np.int64)
        self.drifts = np.array(
            [max_drift if template.key_phrases else 0 for template in templates],
            np.int64,
        )

    def scan(self, texts: pa.Array) -> dict:
        """Return the word count and verified matches for each document."""
        word_ids, bounds = _to_word_ids(texts, self.vocabulary)
        best_coverage = [{} for _ in range(len(texts))]
        for doc_idx, template_id, start in self._candidates(word_ids, bounds).tolist():
            if match := self._verify(
                word_ids[bounds[doc_idx] : bounds[doc_idx + 1]], template_id, start
            ):
                first_word, coverage = match
                best_coverage[doc_idx][first_word, template_id] = max(
                    coverage, best_coverage[doc_idx].get((first_word, template_id), 0)
                )
        matches = [
            [
                (*key, self.labels[key[1]], score)
                for key, score in sorted(doc_matches.items())
            ]
            for doc_matches in best_coverage
        ]
        return {"n_words": np.diff(bounds), "matches": matches}

    def _candidates(self, word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return (document, template, start) rows that have a quorum of votes in [start, start + drift]."""
        posting_counts = np.diff(self.posting_bounds)[word_ids]
        positions = np.flatnonzero(posting_counts)
        postings = ragged.concat_ranges(
            self.posting_bounds[word_ids[positions]], posting_counts[positions]
        )
        positions = np.repeat(positions, posting_counts[positions])
        doc_indices = np.searchsorted(bounds, positions, side="right") - 1
        starts = positions - bounds[doc_indices] - self.posting_positions[postings]
        votes = np.stack(
            [doc_indices, self.posting_templates[postings], starts], axis=1
        )
        votes = votes[np.lexsort(votes.T[::-1])]

        window_ends = np.arange(len(votes)) + self.quorums[votes[:, 1]] - 1
        deltas = np.take(votes, window_ends, axis=0, mode="clip") - votes
        has_quorum = (
            (window_ends < len(votes))
            & ~deltas[:, :2].any(axis=1)
            & (deltas[:, 2] <= self.drifts[votes[:, 1]])
        )
        return np.unique(votes[has_quorum], axis=0)

    def _verify(
        self, word_ids: np.ndarray, template_id: int, start: int
    ) -> tuple[int, float] | None:
        """Return the first word offset and coverage if the template matches near `start`, otherwise None."""
        wording = self.wordings[template_id]
        max_drift = self.drifts[template_id]
        passage_start = max(start - max_drift, 0)
        passage = _word_ids_to_string(
            word_ids[passage_start : start + len(wording) + max_drift].tolist()
        )
        if not self.key_phrases[template_id]:
            return (start, 1.0) if passage == wording else None
        if not all(phrase in passage for phrase in self.key_phrases[template_id]):
            return None
        blocks = SequenceMatcher(
            None, passage, wording, autojunk=False
        ).get_matching_blocks()
        n_matched = sum(block.size for block in blocks)
        return (
            (passage_start + blocks[0].a, n_matched / len(wording))
            if n_matched >= self.min_words[template_id]
            else None
        )
