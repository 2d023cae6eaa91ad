"""Detect and redact personal data (PII) using regex patterns and a character-level tagger.

The tagger processes every character of every document. It detects PII that the patterns miss:
national phone and ID numbers, obfuscated email addresses, IPv6 addresses and credentials. Pattern
matches are always kept and take precedence over overlapping tagger spans.
"""

import re
from bisect import bisect_left
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import make_batch_udf
from tillhouse.llm.pii_patterns import find_pattern_spans
from tillhouse.llm.tagger import Span, Tagger
from tillhouse.llm.text import decode_texts

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, tagged: boolean>>"
MIN_SPAN_LENGTH = 7
# Tagger spans of these kinds are accepted only if they contain the corresponding pattern.
REQUIRED_PATTERNS = {
    "email": re.compile(r"\w ?(@|[(\[]at[)\]]) ?\w"),
    "ip": re.compile(r"[0-9a-fA-F]([.:]+[0-9a-fA-F]+){3}"),
    "card": re.compile(r"(\d[ -]?){12}"),
    "phone": re.compile(r"(\d[ ().-]{0,2}){9}"),
    "national_id": re.compile(r"(\d[ -]?){9}"),
    "secret": re.compile(r"\d[A-Za-z]|[A-Za-z]\d|AKIA"),
}
_WORD_REST = re.compile("[A-Za-z0-9]{0,64}")


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text", output_col: str = "spans"
) -> DataFrame:
    """Add `output_col`, an array of PII spans (`kind`, `start`, `end`, `tagged`) sorted by start offset.

    `tagged` is true for spans detected by the tagger. Offsets are in code points and `end` is exclusive.
    Pattern spans of different kinds may overlap; ties on `start` are ordered email, ip, card, phone.
    Null or empty text yields no spans.
    """
    return docs.withColumn(
        output_col,
        make_batch_udf(
            docs.sparkSession, partial(_find_spans, tagger=tagger), SPANS_SCHEMA
        )(text),
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Replace each PII span in the `text` column with a placeholder such as `[EMAIL]`, preserving nulls.

    Overlapping spans are merged into one placeholder, which uses the first span's kind.
    """
    return docs.withColumn(
        text,
        make_batch_udf(docs.sparkSession, partial(_redact, tagger=tagger), "string")(
            text
        ),
    )


def reconcile(text: str, tagged: Sequence[Span]) -> list[tuple[str, int, int, bool]]:
    """Merge pattern matches with the tagger spans that pass validation and overlap no accepted span."""
    pattern_spans = find_pattern_spans(text)
    starts = [span.start for span in pattern_spans]
    running_max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
    spans = [(*span, False) for span in pattern_spans]
    last_tagged_end = 0
    for kind, start, end in (_snap_to_word_boundaries(text, span) for span in tagged):
        is_disjoint = start >= max(
            last_tagged_end, running_max_ends[bisect_left(starts, end)]
        )
        if is_disjoint and start < end and _is_plausible(kind, text[start:end]):
            spans.append((kind, start, end, True))
            last_tagged_end = end
    return sorted(spans, key=lambda span: span[1])


def _is_plausible(kind: str, span_text: str) -> bool:
    return kind not in REQUIRED_PATTERNS or (
        len(span_text) >= MIN_SPAN_LENGTH
        and bool(REQUIRED_PATTERNS[kind].search(span_text))
    )


def _snap_to_word_boundaries(text: str, span: Span) -> Span:
    """Trim whitespace and trailing punctuation from a span, then expand it to word boundaries."""
    span_text = text[span.start : span.end]
    start = span.end - len(span_text.lstrip())
    end = span.start + len(span_text.rstrip(" \t\r\n.,;:!?\"'"))
    if start < end and text[start].isalnum():
        start -= _WORD_REST.match(text[max(start - 64, 0) : start][::-1]).end()
    if start < end and text[end - 1].isalnum():
        end = _WORD_REST.match(text, end).end()
    return Span(span.kind, start, end)


def _find_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    decoded_texts = decode_texts(texts)
    return list(map(reconcile, decoded_texts, tagger.tag(decoded_texts)))


def _redact(texts: pa.Array, tagger: Tagger) -> list[str | None]:
    redacted = []
    for text, spans, is_null in zip(
        decode_texts(texts), _find_spans(texts, tagger), texts.is_null().to_pylist()
    ):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        redacted.append(None if is_null else "".join([*parts, text[cursor:]]))
    return redacted
