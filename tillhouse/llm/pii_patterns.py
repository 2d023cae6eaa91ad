"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers."""

import re

import regex

from tillhouse.llm.tagger import Span

_DIGIT = re.compile("[0-9]")


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for valid card numbers."""
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT.findall(found)) <= 15


# Maps each PII kind to (pattern, validator). The leading assertions in the first two patterns do not
# change the matches; they avoid retrying at every offset in a long run of letters or digits.
PATTERNS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9]+)+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, sorted by start and then `PATTERNS` order.

    A match that fails validation is discarded entirely, and its substrings are not retried.
    """
    has_at = "@" in text
    has_digit = _DIGIT.search(text)
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if (has_at if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
