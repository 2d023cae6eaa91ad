"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. A *window* is `window` consecutive words of an item,
or the whole item if shorter. A document word is *matched* if it falls within an occurrence of a window.

The automaton stores each item once, split into *anchors* half a window long, so that every window
contains a full anchor. This makes it `window` times smaller than an automaton of all windows.
Each text is scanned once, candidate windows around each anchor match are verified exactly, and
matched words are mapped back to offsets in the original text. Documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import make_batch_udf
from tillhouse.llm.text import PUNCTUATION_TRANSLATION, SPACE, as_bytes
from tillhouse.runtime.scratch import materialize, release_materialized

MAX_AUTOMATON_BYTES = 4 << 20
PASSAGES_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
FINDINGS_SCHEMA = f"n_words long, item_ids array<string>, passages {PASSAGES_SCHEMA}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    item_texts: Sequence[str] = ("text",),
    text: str = "text",
    output: str = "contamination",
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add an `output` struct with `n_words`, `item_ids`, `passages`, `n_hit` and `contaminated`.

    `benchmark` must have `item_id` and the `item_texts` columns, such as a question and its answer;
    windows never span columns. `item_ids` are sorted as strings. `passages` are runs of matched words,
    given as half-open ranges of word indices and of code points in the original text. A document is
    contaminated if at least one word, and at least `min_percent` percent of its words, are matched.

    Null and empty texts have no words in either input. Items with the same ID count as one, and items
    with a null ID match words but are not listed. A benchmark larger than `max_automaton_bytes` is
    split into shards of about that size, each broadcast and scanned in a separate pass.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*item_texts)).alias("text")
    ).distinct()
    num_shards = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / max_automaton_bytes
    )
    findings_df = docs.select(F.struct("*").alias("doc")) if num_shards > 1 else docs
    for shard in range(num_shards):
        shard_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).collect()
        scan_udf = make_batch_udf(
            docs.sparkSession,
            _BenchmarkScanner([*map(tuple, shard_items)], window).scan,
            FINDINGS_SCHEMA,
        )
        if num_shards == 1:
            return _flag_contaminated(
                docs.withColumn(output, scan_udf(text)), output, min_percent
            )
        previous_df = findings_df
        findings_df = findings_df.withColumn("new", scan_udf(F.col("doc")[text]))
        merged = (
            _merge_findings(F.col("so_far"), F.col("new")) if shard else F.col("new")
        )
        findings_df = materialize(findings_df.select("doc", merged.alias("so_far")))
        release_materialized(previous_df)
    doc_columns = (F.col("doc")[name].alias(name) for name in docs.drop(output).columns)
    return _flag_contaminated(
        findings_df.select(*doc_columns, F.col("so_far").alias(output)),
        output,
        min_percent,
    )


def _flag_contaminated(docs: DataFrame, output: str, min_percent: int) -> DataFrame:
    findings = F.col(output)
    n_hit = F.aggregate(
        findings.passages,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * findings.n_words)
    return docs.withColumn(
        output,
        findings.withField("n_hit", n_hit).withField("contaminated", is_contaminated),
    )


def _merge_findings(left: Column, right: Column) -> Column:
    """Combine the findings of two passes, merging adjacent or overlapping passages."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        merged = merged.withField("end", F.greatest(last["end"], span["end"]))
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        return F.when(span.first_word <= last.end_word, merged_spans).otherwise(
            F.array_append(acc, span)
        )

    passages = F.aggregate(
        F.array_sort(F.concat(left.passages, right.passages)),
        F.array().cast(PASSAGES_SCHEMA),
        merge_span,
    )
    item_ids = F.array_sort(F.array_union(left.item_ids, right.item_ids))
    return left.withField("passages", passages).withField("item_ids", item_ids)


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join words with spaces and pad both ends, decoding as Latin-1 so that each byte is one character."""
    return f" {b' '.join(words).decode('latin-1')} "


@dataclass
class _BenchmarkScanner:
    """Scanner for broadcast benchmark items. Each worker builds the automaton once."""

    items: list[tuple[str | None, str | None]]
    window: int

    @cached_property
    def _index(self) -> tuple[ahocorasick.Automaton, dict[str, set[str | None]]]:
        """The automaton mapping anchors to candidate window positions, and the item IDs for each window."""
        ids_by_window = defaultdict(set)
        windows_by_anchor = defaultdict(set)
        for item_id, text in self.items:
            words = (text or "").encode().translate(PUNCTUATION_TRANSLATION).split()
            length = min(self.window, len(words))
            anchor = (length + 1) // 2 if len(words) > length else length
            for start in range(len(words) - length + 1 if words else 0):
                offset = -start % anchor
                ids_by_window[_join_padded_words(words[start : start + length])].add(
                    item_id
                )
                windows_by_anchor[
                    _join_padded_words(words[start + offset : start + offset + anchor])
                ].add((offset + anchor, length))
        automaton = ahocorasick.Automaton()
        for anchor, windows in windows_by_anchor.items():
            automaton.add_word(anchor, tuple(windows))
        automaton.make_automaton()
        return automaton, dict(ids_by_window)

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return the word count, matching item IDs and matched passages for each text."""
        findings = []
        for text in as_bytes(texts):
            normalised = text.translate(PUNCTUATION_TRANSLATION)
            words = normalised.split()
            match_mask = np.zeros(len(words), bool)
            item_ids = set()
            for start, end, matched_ids in self._occurrences(_join_padded_words(words)):
                match_mask[start:end] = True
                item_ids |= matched_ids
            findings.append(
                (
                    len(words),
                    sorted(item_ids - {None}),
                    _extract_passages(normalised, match_mask) if item_ids else [],
                )
            )
        return findings

    def _occurrences(
        self, normalised: str
    ) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the start and end word indices and the item IDs of each window found in a normalised text."""
        automaton, ids_by_window = self._index
        matches = list(automaton.iter(normalised)) if ids_by_window else []
        if not matches:
            return
        spaces = np.flatnonzero(
            np.frombuffer(normalised.encode("latin-1"), np.uint8) == SPACE
        )
        for anchor_end, (_, windows) in zip(
            np.searchsorted(spaces, [pos for pos, _ in matches]).tolist(), matches
        ):
            for lookback, length in windows:
                start = anchor_end - lookback
                end = anchor_end - lookback + length
                if start >= 0 and end < len(spaces):
                    if item_ids := ids_by_window.get(
                        normalised[spaces[start] : spaces[end] + 1]
                    ):
                        yield start, end, item_ids


def _find_run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the start indices and exclusive end indices of the runs of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _extract_passages(
    normalised: bytes, match_mask: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Return runs of matched words with their code point offsets. Relies on `normalised` preserving byte offsets."""
    content = np.frombuffer(normalised, np.uint8)
    (starts, ends), (first_words, end_words) = _find_run_boundaries(
        content != SPACE
    ), _find_run_boundaries(match_mask)
    offsets = np.stack([starts[first_words], ends[end_words - 1]])
    offsets -= np.searchsorted(np.flatnonzero(content & 0xC0 == 0x80), offsets)
    return list(zip(first_words.tolist(), end_words.tolist(), *offsets.tolist()))
