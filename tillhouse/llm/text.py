"""Convert batches of texts to bytes, code points or words. Null texts are treated as empty."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillhouse.llm.ragged import lengths_to_bounds

SPACE = ord(" ")
NUM_CODE_POINTS = 0x110000


def _build_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Tables for `bytes.translate` that lowercase A-Z and replace word separators with spaces.
# The separators are ASCII whitespace and all non-alphanumeric ASCII characters, respectively.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode the texts to strings, substituting the replacement character for invalid UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each followed by a newline, and each text's bounds."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_bounds(
        [len(text) + 1 for text in texts]
    )


def to_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View consecutive byte ranges of a buffer as an Arrow array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_binary_array(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat `dtype` view of binary values and each value's bounds. The values must not be null."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flattened = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flattened, (bounds - bounds[0]) // flattened.itemsize


def split_words(
    texts: Sequence[bytes], translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Normalize and tokenize the texts, returning a flat array of words and each text's bounds within it."""
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != SPACE
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    words = to_binary_array(
        joined.translate(None, b" "), lengths_to_bounds(ends - starts)
    )
    return words, np.searchsorted(
        starts, lengths_to_bounds([len(text) + 1 for text in texts])
    )
