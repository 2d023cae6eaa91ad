"""Naive reference implementations of the operators."""

import re
from collections.abc import Sequence

import numpy as np
import xxhash


def tokenize_words(
    text: str | None, word_pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    return re.findall(
        word_pattern, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def simhash(text: str | None) -> int:
    words = tokenize_words(text, r"[^\x20\x09-\x0D]+")
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(votes)] for votes in zip(*bits)),
        2,
    )


def build_hamming_adjacency(fingerprints: Sequence[int], radius: int) -> np.ndarray:
    return np.array(
        [
            [((left ^ right) % 2**64).bit_count() <= radius for left in fingerprints]
            for right in fingerprints
        ]
    )


def find_component_ids(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])
