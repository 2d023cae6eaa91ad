"""BPE encoding and decoding, with a cache for chunks that repeat across documents.

1. Split each text into content-defined chunks with a rolling hash, so duplicate passages split alike at any offset.
2. Count chunk digests across the corpus. This shuffles only digests, never texts.
3. Encode the repeated chunks with the largest savings once, up to a byte budget, and broadcast them as a cache.
4. Assemble each text's token IDs from cached chunks and from uncached segments, which are encoded locally.

A chunk boundary may fall inside a word, so every boundary is repaired by re-encoding its margins,
both separately and concatenated. If the separate encodings exactly match the IDs of the two segments,
the concatenated encoding replaces them. Otherwise the segments are merged and re-encoded until all
boundaries match. The result therefore equals encoding the whole text, regardless of what was cached.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh32_intdigest

from tillhouse.llm import ragged
from tillhouse.llm.batches import (
    SLICE_SIZE,
    make_batch_udf,
    to_list_array,
    set_default_arrow_batch_size,
)
from tillhouse.llm.codec import Codec
from tillhouse.llm.text import as_bytes, flatten_binary_array
from tillhouse.llm.training import top_k_by_weight
from tillhouse.runtime.scratch import materialize, release_materialized

MEAN_CHUNK_BYTES = 256
MIN_CHUNK_BYTES = 32
MAX_SHARED_CHUNK_BYTES = 4096
MAX_SHARED_BYTES = 24 << 20
ENCODING_SLICE_SIZE = 2 * SLICE_SIZE
DIGESTS_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"

_BYTE_HASHES = np.array(
    [xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)


def encode_documents(
    docs: DataFrame,
    codec: Codec,
    max_shared_bytes: int = MAX_SHARED_BYTES,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add an `output` column of token IDs. Null, empty and blank texts produce no tokens."""
    encoder = ChunkEncoder(
        codec, build_chunk_cache(docs.select(text), codec, max_shared_bytes)
    )
    encode_udf = make_batch_udf(
        docs.sparkSession, encoder.encode, "array<int>", ENCODING_SLICE_SIZE
    )
    return docs.withColumn(output, encode_udf(text))


def decode_documents(
    encoded_df: DataFrame, codec: Codec, ids: str = "token_ids", output: str = "decoded"
) -> DataFrame:
    """Add an `output` column of text decoded from token IDs. A null list decodes to an empty string."""
    return encoded_df.withColumn(
        output, make_batch_udf(encoded_df.sparkSession, codec.decode, "string")(ids)
    )


def encode_and_decode(
    docs: DataFrame,
    codec: Codec,
    keep_ids: bool = True,
    text: str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Encode and decode in one pass, adding an `output` struct of `DIGESTS_SCHEMA` plus `token_ids` if `keep_ids`.

    The digests are the hex SHA-256 of the IDs as little-endian 32-bit integers and of the decoded
    text in UTF-8. Downstream readers can use them to verify that their IDs and tokenizer match.
    """
    encoder = ChunkEncoder(codec, build_chunk_cache(docs.select(text), codec))
    schema = f"{DIGESTS_SCHEMA}, token_ids array<int>" if keep_ids else DIGESTS_SCHEMA
    round_trip_udf = make_batch_udf(
        docs.sparkSession, encoder.round_trip, schema, ENCODING_SLICE_SIZE
    )
    return docs.withColumn(output, round_trip_udf(text))


def build_chunk_cache(
    texts: DataFrame, codec: Codec, max_bytes: int = MAX_SHARED_BYTES
) -> dict[bytes, bytes]:
    """Map digests to packed token IDs for the repeated chunks with the largest savings, up to `max_bytes` of text."""
    spark = texts.sparkSession
    texts = texts.toDF("text")
    set_default_arrow_batch_size(spark)
    digest_udf = make_batch_udf(
        spark, _get_chunk_digests_and_sizes, "array<struct<digest: binary, size: int>>"
    )
    repeated_df = materialize(
        texts.select(F.inline(digest_udf("text")))
        .groupBy("digest", "size")
        .count()
        .filter("count > 1")
    )
    bytes_saved = F.col("size") * (F.col("count") - 1)
    top_chunks = (
        top_k_by_weight(
            repeated_df, bytes_saved, max_bytes // MEAN_CHUNK_BYTES, "digest"
        )
        .toArrow()
        .to_pydict()
    )
    release_materialized(repeated_df)
    chosen = frozenset(
        digest
        for digest, total in zip(top_chunks["digest"], accumulate(top_chunks["size"]))
        if total <= max_bytes
    )
    if not chosen:
        return {}
    select_udf = make_batch_udf(
        spark, partial(_select_chunks, chosen=chosen), "array<binary>"
    )
    encode_udf = make_batch_udf(
        spark, partial(_encode_chunks, codec=codec), "digest binary, ids binary"
    )
    chunks_df = texts.select(F.explode(select_udf("text")).alias("chunk")).distinct()
    encoded = (
        chunks_df.select(encode_udf("chunk").alias("chunk")).select("chunk.*").toArrow()
    )
    return dict(zip(*encoded.to_pydict().values()))


def split_content_defined_chunks(texts: Sequence[bytes]) -> list[list[bytes]]:
    """Split each text at UTF-8 character boundaries where the 16-byte rolling hash falls below a threshold."""
    joined = b"".join(texts)
    bounds = ragged.lengths_to_bounds([len(text) for text in texts])
    content = np.frombuffer(joined, np.uint8)
    hashes = np.take(_BYTE_HASHES, content)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] * np.uint16(pow(40503, width, 1 << 16))
    candidates = np.flatnonzero(hashes < (1 << 16) // MEAN_CHUNK_BYTES)
    candidates = np.union1d(candidates[content[candidates] & 0xC0 != 0x80], bounds)
    cut_points = np.union1d(
        candidates[1:][np.diff(candidates) >= MIN_CHUNK_BYTES], bounds
    )
    chunks = [joined[start:end] for start, end in pairwise(cut_points.tolist())]
    return [
        chunks[first:end]
        for first, end in pairwise(np.searchsorted(cut_points, bounds).tolist())
    ]


@dataclass
class _Segment:
    """A text segment with its token IDs (None until encoded) and its `head` and `tail` margins."""

    codec: Codec
    text: bytes
    ids: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.head, self.tail = self.codec.margins(self.text)
        self.has_break = len(self.head) < len(self.text)


@dataclass(frozen=True)
class ChunkEncoder:
    """A codec paired with a cache of pre-encoded chunks."""

    codec: Codec
    shared: Mapping[bytes, bytes]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        pending = dict(
            enumerate(map(self._pieces, split_content_defined_chunks(as_bytes(texts))))
        )
        completed = {}
        while pending:
            unencoded = [
                segment
                for segments in pending.values()
                for segment in segments
                if segment.ids is None
            ]
            boundaries = [
                (left.tail, right.head)
                for segments in pending.values()
                for left, right in pairwise(segments)
            ]
            margins = [
                margin
                for tail, head in boundaries
                for margin in (tail, head, tail + head)
            ]
            encoded = iter(
                self.codec.encode([segment.text for segment in unencoded] + margins)
            )
            for segment in unencoded:
                segment.ids = next(encoded)
            for text_index, segments in list(pending.items()):
                id_parts, pending[text_index] = _repair_boundaries(segments, encoded)
                if len(pending[text_index]) == len(segments):
                    completed[text_index] = np.concatenate(
                        id_parts, dtype=np.int32, casting="unsafe"
                    )
                    del pending[text_index]
        ids = [completed[text_index] for text_index in range(len(texts))]
        return to_list_array(
            ragged.lengths_to_bounds([len(text_ids) for text_ids in ids]),
            np.concatenate(ids),
        )

    def round_trip(self, texts: pa.Array) -> dict:
        """Return each text's token IDs, token count, and digests of the IDs and the decoded text."""
        ids = self.encode(texts)
        bounds = ids.offsets.to_numpy()
        return {
            "token_ids": ids,
            "n_tokens": np.diff(bounds),
            "ids_sha256": _compute_digests(ids.values.to_numpy().astype("<u4"), bounds),
            "decoded_sha256": _compute_digests(
                *flatten_binary_array(self.codec.decode(ids), "u1")
            ),
        }

    def _pieces(self, chunks: Sequence[bytes]) -> list[_Segment]:
        """Build one encoded segment per cached chunk and one unencoded segment per run of cache misses."""
        segments = []
        lookups = ((chunk, self.shared.get(xxh3_128_digest(chunk))) for chunk in chunks)
        for is_cache_miss, run in groupby(lookups, lambda entry: entry[1] is None):
            if is_cache_miss:
                segments.append(
                    _Segment(self.codec, b"".join(chunk for chunk, _ in run))
                )
            else:
                segments += [
                    _Segment(self.codec, chunk, np.frombuffer(ids, self.codec.id_type))
                    for chunk, ids in run
                ]
        return segments or [_Segment(self.codec, b"")]


def _repair_boundaries(
    segments: Sequence[_Segment], margin_ids: Iterator[np.ndarray]
) -> tuple[list[np.ndarray], list[_Segment]]:
    """Return the repaired token ID arrays and the segments, merged wherever a boundary could not be repaired."""
    id_parts = [segments[0].ids]
    runs = [[segments[0]]]
    for left, right in pairwise(segments):
        tail, head, joined = islice(margin_ids, 3)
        boundary_ids = (
            left.ids[len(left.ids) - len(tail) :].tolist(),
            right.ids[: len(head)].tolist(),
        )
        if (
            left.has_break
            and right.has_break
            and boundary_ids == (tail.tolist(), head.tolist())
        ):
            id_parts[-1:] = (
                id_parts[-1][: len(id_parts[-1]) - len(tail)],
                joined,
                right.ids[len(head) :],
            )
            runs.append([])
        runs[-1].append(right)
    return id_parts, list(map(_merge_segments, runs))


def _merge_segments(run: Sequence[_Segment]) -> _Segment:
    return (
        run[0]
        if len(run) == 1
        else _Segment(run[0].codec, b"".join(segment.text for segment in run))
    )


def _compute_digests(values: np.ndarray, bounds: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(bounds.tolist())
    ]


def _get_chunk_digests_and_sizes(texts: pa.Array) -> list[list[tuple[bytes, int]]]:
    size_range = range(MIN_CHUNK_BYTES, MAX_SHARED_CHUNK_BYTES + 1)
    chunks_by_text = split_content_defined_chunks(as_bytes(texts))
    return [
        [
            (xxh3_128_digest(chunk), len(chunk))
            for chunk in chunks
            if len(chunk) in size_range
        ]
        for chunks in chunks_by_text
    ]


def _select_chunks(texts: pa.Array, chosen: frozenset[bytes]) -> list[list[bytes]]:
    chunks_by_text = split_content_defined_chunks(as_bytes(texts))
    return [
        [chunk for chunk in chunks if xxh3_128_digest(chunk) in chosen]
        for chunks in chunks_by_text
    ]


def _encode_chunks(chunks: pa.Array, codec: Codec) -> list[tuple[bytes, bytes]]:
    texts = as_bytes(chunks)
    packed_ids = (ids.astype(codec.id_type).tobytes() for ids in codec.encode(texts))
    return list(zip(map(xxh3_128_digest, texts), packed_ids))
