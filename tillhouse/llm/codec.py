"""Worker-side BPE tokenizer wrapper that encodes through a word cache and decodes token IDs to text."""

import os
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm import ragged
from tillhouse.llm.batches import to_list_array
from tillhouse.llm.text import decode_texts, split_words

CACHED_WORDS = 800_000
WORDS_PER_CALL = 4096
WHITE_SPACE = b" \t\n\r\x0b\x0c"
TO_SPACES = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
# Byte-level tokenizers attach whitespace to the following word. No token spans the boundary between
# a visible ASCII character and whitespace, even if the text contains other kinds of whitespace.
BEFORE_WHITE_SPACE = re.compile(rb"(?<=[!-~])(?=\s)")
PROBE = b"It's  two\twords,\n 42 and.\n\nmore "


class Codec:
    """Wrapper for a `tokenizers` definition. Rejects tokenizers that do not encode words independently.

    The tokenizer either drops whitespace or, like byte-level BPE, attaches it to the next word (`keeps_space`).
    Truncation and padding are disabled, and no special tokens are added.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        tokenizer = self._load()

        def encode_parts(*parts: bytes) -> list[int]:
            return [
                token
                for part in parts
                for token in tokenizer.encode(
                    part.decode(), add_special_tokens=False
                ).ids
            ]

        self.keeps_space = encode_parts(PROBE) != encode_parts(*PROBE.split())
        if self.keeps_space:
            strips_whitespace = any(
                token.rstrip for token in tokenizer.get_added_tokens_decoder().values()
            )
            if strips_whitespace or encode_parts(PROBE) != encode_parts(
                *BEFORE_WHITE_SPACE.split(PROBE)
            ):
                raise ValueError(
                    f"{path} does not encode words independently of each other"
                )
        self.id_type = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs for each text."""
        words, bounds = (
            _split_words_with_leading_space(texts)
            if self.keeps_space
            else split_words(texts, TO_SPACES)
        )
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._cache.ids_of(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return np.split(
            ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[bounds[1:]]
        )[:-1]

    def margins(self, text: bytes) -> tuple[bytes, bytes]:
        """Return the text before the first word break and after the last. With no break, both are the whole text."""
        if self.keeps_space:
            words = BEFORE_WHITE_SPACE.split(text)
            return words[0], words[-1]
        normalised = text.translate(TO_SPACES)
        return normalised.partition(b" ")[0], normalised.rpartition(b" ")[2]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each ID list, including special tokens. Null lists are treated as empty and unknown IDs are skipped."""
        values = ids.flatten().fill_null(-1).to_numpy()
        bounds = ragged.lengths_to_bounds(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        unknown_positions = np.flatnonzero((values < 0) | (values >= len(self._tokens)))
        values = np.delete(values, unknown_positions)
        bounds = bounds - np.searchsorted(unknown_positions, bounds)
        if self._tokenizer.decoder is None:
            return pc.binary_join(to_list_array(bounds, self._tokens.take(values)), " ")
        return pa.array(
            self._tokenizer.decode_batch(
                to_list_array(bounds, values).to_pylist(), skip_special_tokens=False
            )
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            [
                self._tokenizer.id_to_token(token_id)
                for token_id in range(self._tokenizer.get_vocab_size())
            ]
        )

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache(self._tokenizer)


def _split_words_with_leading_space(
    texts: Sequence[bytes],
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, each with its leading whitespace, and each text's offsets into it."""
    words = pa.array(
        [BEFORE_WHITE_SPACE.split(text) for text in texts], pa.list_(pa.large_binary())
    )
    return words.values, words.offsets.to_numpy()


class _WordCache:
    """Per-worker LRU cache mapping words to token IDs."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.clock = 0
        self.last_used = np.zeros(0, np.int32)
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each distinct word, encoding and caching any misses."""
        if len(self.words) > CACHED_WORDS:
            recent = np.argsort(self.last_used)[-CACHED_WORDS * 3 // 4 :]
            self.words, self.ids, self.last_used = (
                self.words.take(recent),
                self.ids.take(recent),
                self.last_used[recent],
            )
        # Hash the few requested words and probe with the larger cache. The extra slot absorbs unmatched probes.
        slots = np.full(len(distinct_words) + 1, -1)
        slots[pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()] = (
            np.arange(len(self.words))
        )
        slots = slots[:-1]
        uncached = distinct_words.filter(slots < 0)
        slots[slots < 0] = len(self.words) + np.arange(len(uncached))
        batches = (
            uncached[start : start + WORDS_PER_CALL]
            for start in range(0, len(uncached), WORDS_PER_CALL)
        )
        self.ids = pa.concat_arrays([self.ids, *map(self._merge, batches)])
        self.words = pa.concat_arrays([self.words, uncached])
        self.clock += 1
        self.last_used = np.pad(self.last_used, (0, len(uncached)))
        self.last_used[slots] = self.clock
        return self.ids.take(slots)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            decode_texts(words), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self.ids.type)
