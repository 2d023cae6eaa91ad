"""Lexicon-based toxicity scoring using Aho-Corasick matching on normalized text.

Normalization handles common obfuscations: case, compatibility forms, Cyrillic and Greek homoglyphs,
invisible characters, and leetspeak digits or symbols. A lexicon entry is a word, a phrase, or a stem
ending in `*`. Matches inside an exception phrase are ignored, and when several entries start at the
same word only the highest-weighted one counts. The total weight is divided by the square root of
the text length, so a single insult scores lower in a long document than in a short comment.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import ragged
from tillhouse.llm.batches import make_batch_udf, iter_slices, map_batches
from tillhouse.llm.simhash import hash_shingles
from tillhouse.llm.text import (
    NUM_CODE_POINTS,
    SPACE,
    as_bytes,
    decode_texts,
    to_code_points,
)
from tillhouse.llm.training import bounded_sample
from tillhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

TOXICITY_SCHEMA = "score double, evidence double, n_words long, terms array<string>"
LENGTH_SMOOTHING = 25
STEM_LENGTHS = (4, 5, 6, 7, 8)
MAX_TERM_LENGTH = 40

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
HOMOGLYPHS = {
    **dict(
        zip("АВЕКМНОРСТУХІЈЅаеорсухіјѕԁ", "abekmhopctyxijsaeopcyxijsd", strict=True)
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυ", "abezhikmnoptyxaikvoptu", strict=True)),
}
# Leetspeak digits. "1" can mean "i" or "l", so both letters normalize to "i".
DIGIT_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "l": "i",
}
# Leetspeak symbols, substituted only when followed by a letter.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

# Weights for common English insults, and benign phrases that contain one.
INSULT_WEIGHTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "cretin*": 1.0,
    "dumbass*": 1.0,
    "fuck*": 0.8,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "kill yourself": 2.0,
    "loser": 0.7,
    "losers": 0.7,
    "moron*": 1.0,
    "piece of shit": 1.5,
    "scum": 0.8,
    "scumbag*": 1.0,
    "shut up": 0.5,
    "stupid": 0.7,
    "trash": 0.4,
    "worthless": 0.5,
}
EXCEPTION_PHRASES = (
    "bastard file",
    "bastard sword",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "winner and loser",
)


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, and the evidence cutoff that maps to a score of 0.5."""

    weights: Mapping[str, float] = field(default_factory=INSULT_WEIGHTS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    cutoff: float = 0.1

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each normalized pattern to (length, weight, term). Exceptions have weight None."""
        automaton = ahocorasick.Automaton()
        entries_by_weight = sorted(self.weights.items(), key=lambda entry: entry[::-1])
        for term, weight in [
            *entries_by_weight,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            normalized = normalize_texts([term])[0]
            pattern = normalized.rstrip() if term.endswith("*") else normalized
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), weight, term))
        automaton.make_automaton()
        return automaton

    def score(self, texts: pa.Array) -> list[tuple]:
        """Return the score, evidence, word count and matched terms for each text."""
        results = []
        for normalized in normalize_texts(decode_texts(texts)):
            matches, n_words = self._matches(normalized), normalized.count(" ") - 1
            evidence = (
                sum(weight for weight, _ in matches)
                / (n_words + LENGTH_SMOOTHING) ** 0.5
            )
            score = evidence**2 / (evidence**2 + self.cutoff**2)
            results.append(
                (score, evidence, n_words, sorted({term for _, term in matches}))
            )
        return results

    def _matches(self, normalized: str) -> list[tuple[float, str]]:
        matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        by_start = sorted(
            (end - size, weight is not None, end, weight, term)
            for end, (size, weight, term) in matches
        )
        best_matches, exception_end = {}, -1
        for start, has_weight, end, weight, term in by_start:
            if not has_weight:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                best_matches[start] = max(best_matches.get(start, ()), (weight, term))
        return list(best_matches.values())


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon | None = None,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a struct column `output` with `score` (0 to 1), `evidence`, `n_words` and the matched `terms`.

    A score of 0.5 or more means toxic. Null, empty and unmatched texts score 0.
    """
    return docs.withColumn(
        output,
        make_batch_udf(
            docs.sparkSession, (lexicon or Lexicon()).score, TOXICITY_SCHEMA
        )(text),
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon | None = None,
    max_examples: int = 40_000,
    max_terms: int = 20_000,
    min_precision: float = 0.8,
    min_log_likelihood_ratio: float = 10.0,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> Lexicon:
    """Extend a lexicon with words and stems that predict toxicity, and fit its cutoff.

    Samples at most `max_examples` labelled documents, without truncation, and drops near-duplicates.
    A term is selected if at least `min_precision` of the examples containing it are toxic and it passes
    the log-likelihood ratio test. Null keys and labels are ignored, and a key with conflicting labels
    is treated as toxic. The lexicon is unchanged unless both classes are present.
    """
    base_lexicon = base_lexicon or Lexicon()
    valid_labels = labels.select(
        F.col(key).alias("id"), (F.col(label).cast("int") != 0).alias("toxic")
    ).dropna()
    sampled_labels = (
        bounded_sample(valid_labels, max_examples, "id")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    minhash_udf = make_batch_udf(docs.sparkSession, _compute_minhashes, "long")
    examples = materialize(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .withColumn("sketch", minhash_udf("text"))
        .groupBy("sketch", "toxic")
        .agg(F.min("text").alias("text"))
    )
    learned_weights = _select_toxic_terms(
        examples, max_terms, min_precision, min_log_likelihood_ratio
    )
    lexicon = replace(base_lexicon, weights={**base_lexicon.weights, **learned_weights})
    scored = (
        score_toxicity(examples, lexicon).select("toxicity.evidence", "toxic").toArrow()
    )
    release_materialized(examples)
    return replace(
        lexicon,
        cutoff=_find_best_cutoff(*(column.to_numpy() for column in scored.columns))
        or base_lexicon.cutoff,
    )


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to single-space-separated words, with a leading and a trailing space."""
    code_points, bounds = to_code_points([f" {text}" for text in texts])
    normalized = np.take(_build_normalization_table(), code_points)
    for symbol, letter in SYMBOL_SUBSTITUTIONS.items():
        positions = np.flatnonzero(code_points == ord(symbol))
        normalized[positions[normalized[positions + 1] > SPACE]] = ord(letter)
    normalized[bounds[1:] - 1] = ord("\n")
    normalized = normalized if normalized.all() else normalized[normalized != 0]
    is_extra_space = normalized == SPACE
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    is_extra_space[:1] = False
    lines = (
        np.compress(~is_extra_space, normalized)
        .tobytes()
        .decode("utf-32-le")
        .split("\n")[:-1]
    )
    return [line if line.endswith(" ") else f"{line} " for line in lines]


@cache
def _build_normalization_table() -> np.ndarray:
    """Map each code point to its normalized letter, a space if it is a separator, or zero if it is invisible."""
    table = np.arange(NUM_CODE_POINTS, dtype="<u4")
    table[~np.strings.isalnum(table.view("<U1"))] = SPACE
    for code in range(0x20000):
        character = chr(code)
        category = unicodedata.category(chr(code))
        if category in ("Cf", "Mn"):
            table[code] = 0
        elif category == "Mc":
            table[code] = code
        elif category[0] in "LN" or category == "So":
            nfkc = unicodedata.normalize("NFKC", character)
            if len(nfkc) == 1 and nfkc.isalnum():
                lower = nfkc.lower()[0]
                letter = (
                    HOMOGLYPHS.get(nfkc)
                    or HOMOGLYPHS.get(nfkc.upper())
                    or HOMOGLYPHS.get(lower, lower)
                )
                table[code] = ord(DIGIT_SUBSTITUTIONS.get(letter, letter))
    return table


def _compute_minhashes(texts: pa.Array) -> list[int]:
    """Compute a single MinHash value per text. Near-duplicates usually share the same value."""
    return [
        int(hash_shingles(text, 5).min(initial=2**63 - 1)) for text in as_bytes(texts)
    ]


def _select_toxic_terms(
    examples: DataFrame, max_terms: int, min_precision: float, min_llr: float
) -> dict[str, float]:
    """Select terms that predict toxicity, each weighted by a conservative estimate of its precision."""
    partial_counts = map_batches(
        examples.select("text", "toxic"),
        _count_terms,
        "term string, toxic long, docs long",
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")
        ),
        chance=F.try_divide(F.sum("toxic"), F.sum("docs")),
    )

    def llr_component(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / F.col("docs") / expected_rate)
        ).otherwise(0)

    top_terms, base_rate, toxic_count = [], metrics["chance"] or 0, F.col("toxic")
    if 0 < base_rate < 1:
        llr = llr_component(toxic_count, base_rate) + llr_component(
            F.col("docs") - toxic_count, 1 - base_rate
        )
        candidates = counts.filter(
            (toxic_count >= max(min_precision, base_rate) * F.col("docs"))
            & (llr >= min_llr)
        )
        top_terms = candidates.orderBy(llr.desc(), "term").take(max_terms)
    release_materialized(counts)
    # Drop a stem when one longer term covers nearly all its toxic examples: it would only add false positives.
    stem_coverage = {
        stem: n_toxic
        for term, n_toxic, _ in sorted(top_terms, key=lambda row: row.toxic)
        for length in STEM_LENGTHS
        if (stem := f"{term[:length]}*") != term
    }
    return {
        term: n_toxic / (n_docs + 2)
        for term, n_toxic, n_docs in top_terms
        if stem_coverage.get(term, 0) < 0.9 * n_toxic
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the total and toxic document frequency of each word and stem, per slice of examples."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 2 << 20):
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)
            tokens = pc.split_pattern(
                pa.array(
                    normalize_texts(decode_texts(batch["text"][row_slice])), pa.string()
                ),
                " ",
            )
            words = tokens.flatten().dictionary_encode()
            token_doc_ids = pc.list_parent_indices(tokens).to_numpy()
            for length in (*STEM_LENGTHS, MAX_TERM_LENGTH + 1):
                terms = pc.utf8_slice_codeunits(
                    words.dictionary, 0, length
                ).dictionary_encode()
                term_doc_keys = np.sort(
                    terms.indices.take(words.indices).to_numpy().astype(np.int64)
                    * len(is_toxic)
                    + token_doc_ids
                )
                term_ids, doc_ids = np.divmod(
                    term_doc_keys[ragged.find_run_bounds(term_doc_keys)[:-1]],
                    len(is_toxic),
                )
                term_lengths = pc.utf8_length(terms.dictionary).to_numpy()
                is_stem = length in STEM_LENGTHS
                is_valid = (
                    term_lengths == length
                    if is_stem
                    else (term_lengths > 0) & (term_lengths < length)
                )
                yield {
                    "term": pc.binary_join_element_wise(
                        terms.dictionary.filter(is_valid), "*" * is_stem, ""
                    ),
                    "toxic": np.bincount(
                        term_ids[is_toxic[doc_ids]], minlength=len(is_valid)
                    )[is_valid],
                    "docs": np.bincount(term_ids, minlength=len(is_valid))[is_valid],
                }


def _find_best_cutoff(evidence: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the lowest midpoint between adjacent evidence values that minimizes misclassifications."""
    unique_values, value_indices = np.unique(
        np.append(evidence, 0), return_inverse=True
    )
    if len(unique_values) < 2 or is_toxic.all() or not is_toxic.any():
        return None
    added_errors = np.cumsum(
        np.bincount(value_indices[:-1], np.where(is_toxic, 1, -1), len(unique_values))
    )
    best_index = added_errors[:-1].argmin()
    return float(unique_values[best_index : best_index + 2].mean())
