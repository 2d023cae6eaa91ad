import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh3_128_digest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm import bpe, codec
from tillhouse.llm.corpus import WORD_TOKENIZER, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'",
    "ll",
    "é",
    "́",
    "İ",
    "ΟΣ",
    "가",
    " ",
    "\x1c",
    "😀",
    "42",
]
BYTE_TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def definition(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_file(str(definition))


@pytest.fixture
def words(definition):
    return codec.Codec(definition)


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_content_defined_chunking_is_shift_resistant():
    passage = generate_text(0, 3000, "de").encode()
    standalone_chunks, embedded_chunks = bpe.split_content_defined_chunks(
        [passage, b"before " * 9 + passage + b" after"]
    )
    assert b"".join(standalone_chunks) == passage and all(
        chunk.decode() for chunk in standalone_chunks
    )
    assert (
        len(standalone_chunks) > 30
        and len(set(standalone_chunks) - set(embedded_chunks)) <= 3
    )


@pytest.mark.parametrize("spaces", [0.0005, 0.02, 0.3])
def test_chunk_boundaries_encode_correctly_with_partial_cache(
    library, words, monkeypatch, spaces
):
    monkeypatch.setattr(codec, "CACHED_WORDS", 50)
    rng = random.Random(spaces)
    fragments = [*EDGE_CASE_FRAGMENTS, *"abcdefgh.,"]
    texts = [
        "".join(
            rng.choice(" \n" if rng.random() < spaces else fragments)
            for _ in range(3000)
        )
        for _ in range(12)
    ]
    chunks = [
        chunk
        for doc_chunks in bpe.split_content_defined_chunks(
            [text.encode() for text in texts]
        )
        for chunk in doc_chunks
    ]
    cached_chunks = rng.sample(chunks, len(chunks) * 2 // 3)
    chunk_cache = {
        xxh3_128_digest(chunk): ids.astype(words.id_type).tobytes()
        for chunk, ids in zip(cached_chunks, words.encode(cached_chunks))
    }
    assert bpe.ChunkEncoder(words, chunk_cache).encode(
        pa.array(texts)
    ).to_pylist() == expected_ids(library, texts)


def test_caches_only_repeated_chunks_and_skips_reencoding(spark, words, monkeypatch):
    passage = generate_text(0, 2000)
    unique_text = generate_text(1, 2000)
    texts_df = documents(spark, [passage, f"and {passage}", unique_text]).select("text")
    chunk_cache = bpe.build_chunk_cache(texts_df, words)
    assert not chunk_cache.keys() & map(
        xxh3_128_digest, bpe.split_content_defined_chunks([unique_text.encode()])[0]
    )
    assert (
        0
        < len(bpe.build_chunk_cache(texts_df, words, max_bytes=4000))
        < len(chunk_cache)
    )

    encode_inputs, original_encode = [], words.encode
    monkeypatch.setattr(
        words,
        "encode",
        lambda parts: encode_inputs.extend(parts) or original_encode(parts),
    )
    bpe.ChunkEncoder(words, chunk_cache).encode(pa.array([passage]))
    assert sum(map(len, encode_inputs)) < len(passage) / 4


def test_encode_and_decode_match_reference_tokenizer(spark, library, words):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(EDGE_CASE_FRAGMENTS),
        generate_text(0, 900),
        generate_text(0, 900),
        f"Lead {generate_text(0, 700)}",
        generate_text(1, 40_000, "es"),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "token_ids", "decoded", "digest", "chunk"
    )
    result_df = bpe.decode_documents(bpe.encode_documents(docs, words), words)
    ids = expected_ids(library, texts)
    assert column(result_df, "token_ids") == ids
    assert column(result_df, "decoded") == library.decode_batch(
        ids, skip_special_tokens=False
    )


def test_decode_ignores_nulls_and_unknown_ids(library, words):
    ids = pa.array(
        [None, [], [library.token_to_id("<|endoftext|>"), None, -1, 99999]],
        pa.list_(pa.int32()),
    )
    assert words.decode(ids).to_pylist() == ["", "", "<|endoftext|>"]


def test_empty_input_returns_no_tokens(spark, words):
    assert bpe.encode_and_decode(documents(spark, []), words).isEmpty()


def test_rejects_position_dependent_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="independently"):
        codec.Codec(tmp_path / "prefixing.json")
