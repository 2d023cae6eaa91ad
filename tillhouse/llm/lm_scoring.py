"""Score documents with a self-attention language model and a word unigram baseline, both trained on the corpus.

Both models share the same preprocessing: lowercase A-Z, split on ASCII whitespace, and append an
end-of-sequence (EOS) token. Both train on every token of every training document.

The word count table grows with the corpus, so only the most frequent words are broadcast. This
removes the hot keys that would skew the join used to look up the remaining words.

The attention model is warm-started on a small sample so that all tasks begin with useful weights.
Each task then trains a replica on its own partition, and the replicas' weights are averaged
(McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

import base64
import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import ragged
from tillhouse.llm.attention import AttentionModel, ModelConfig, init_model
from tillhouse.llm.batches import (
    SLICE_SIZE,
    make_batch_udf,
    iter_slices,
    to_list_array,
    map_batches,
)
from tillhouse.llm.text import (
    WHITESPACE_TRANSLATION,
    as_bytes,
    to_binary_array,
    flatten_binary_array,
    split_words,
)
from tillhouse.llm.training import Adam, bounded_sample
from tillhouse.runtime.scratch import materialize, release_materialized

ID_TYPE = "<u2"
COMMON_WORDS = 300_000
MAX_COMMON_WORD_LENGTH = 64
WARM_START_DOCS, WARM_START_TOKENS = 2000, 500
ENCODED_SCHEMA = (
    "ids binary, n_words long, n_common long, common_score double, rare array<binary>"
)


class SubwordVocabulary:
    """A byte-level BPE vocabulary loaded from a `.tiktoken` file, with EOS appended as the last token ID."""

    def __init__(self, path: str | Path):
        entries = sorted(
            (int(rank), token)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        )
        self.spellings = [*(base64.b64decode(token) for _, token in entries), b""]
        self.end = len(entries)
        if self.end > np.iinfo(ID_TYPE).max:
            raise ValueError(f"{path} has more subwords than 16 bits can number")

    def of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, prefixed with a space, as a list of subword IDs."""
        joined_text = b" ".join([b"", *as_bytes(words)]).decode(errors="replace")
        ids = self._encoding.encode_to_numpy(joined_text, disallowed_special=()).astype(
            ID_TYPE
        )
        return to_list_array(
            np.append(np.flatnonzero(self._starts_word[ids]), len(ids)), ids
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.spellings[:-1])}
        return tiktoken.Encoding(
            "words", pat_str=" ?[^ ]{1,64}", mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _starts_word(self) -> np.ndarray:
        return np.array([token.startswith(b" ") for token in self.spellings])


def score_documents(
    docs: DataFrame,
    subwords: SubwordVocabulary,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
    common_words: int = COMMON_WORDS,
    key_col: str = "doc_id",
    text_col: str = "text",
    held_out_col: str = "held_out",
) -> DataFrame:
    """Train on the rows where `held_out_col` is false, then score all rows.

    Return one row per input row with `key_col`, `held_out_col`, `n_tokens` (words plus EOS), `n_known`
    (tokens seen in training), `train_tokens`, `base_score` (log10 probability under the word unigram
    model with add-one smoothing), `score` (log10 probability under the attention model), `n_subwords`
    and per-subword `perplexity`.

    Null or empty text is encoded as EOS only. A null `held_out_col` is treated as true. Null and duplicate
    keys are preserved, and training rows are not deduplicated. With no training rows, the base score
    is 0 and all subwords are equally likely. Other input columns are ignored. The averaged weights, and
    therefore `score` and `perplexity`, vary slightly with partitioning; the other columns do not.
    """
    spark = docs.sparkSession
    is_held_out = F.coalesce(docs[held_out_col], F.lit(True))
    docs = docs.select(docs[key_col], is_held_out, docs[text_col]).toDF(
        "id", "held_out", "text"
    )
    word_counts = compute_word_counts(docs.filter("NOT held_out").select("text"))
    common_lookup, rare_counts, total_words, vocab_size = _split_counts(
        word_counts, common_words
    )

    encode_udf = make_batch_udf(
        spark, _Encoder(subwords, *common_lookup).encode, ENCODED_SCHEMA, 4 * SLICE_SIZE
    )
    with_row_ids = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        "held_out",
        encode_udf("text").alias("text"),
    )
    encoded = materialize(with_row_ids.select("row", "id", "held_out", "text.*"))
    rare_scores = materialize(
        encoded.select("row", F.explode("rare").alias("word"))
        .join(rare_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_score"),
        )
    )
    release_materialized(word_counts)

    train_docs = encoded.filter("NOT held_out")
    n_eos = train_docs.count()
    model = train_attention_model(
        train_docs.select("id", "ids"), subwords, config, epochs
    )
    score_udf = make_batch_udf(
        spark, partial(_log10_probabilities, model=model), "double"
    )
    n_subwords = (F.octet_length("ids") / np.dtype(ID_TYPE).itemsize).cast("long")
    scored = encoded.withColumns(
        {"score": score_udf("ids"), "n_subwords": n_subwords}
    ).join(rare_scores, "row", "left")
    n_tokens = F.col("n_words") + 1
    denominator = total_words + n_eos + vocab_size + min(n_eos, 1) + 1
    log_numerator = (
        F.col("common_score") + F.zeroifnull("rare_score") + math.log10(n_eos + 1)
    )
    return scored.select(
        F.col("id").alias(key_col),
        F.col("held_out").alias(held_out_col),
        n_tokens.alias("n_tokens"),
        (F.col("n_common") + F.zeroifnull("n_rare") + min(n_eos, 1)).alias("n_known"),
        F.lit(total_words + n_eos).cast("long").alias("train_tokens"),
        (log_numerator - n_tokens * math.log10(denominator)).alias("base_score"),
        "score",
        "n_subwords",
        F.pow(10, -F.col("score") / F.col("n_subwords")).alias("perplexity"),
    )


def compute_word_counts(texts: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each UTF-8 encoded `word` and its occurrence count `n`."""
    partial_counts = map_batches(texts, _count_words, "word binary, n long")
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def train_attention_model(
    train_docs: DataFrame,
    subwords: SubwordVocabulary,
    config: ModelConfig,
    epochs: int = 1,
) -> AttentionModel:
    """Train on rows of `id` and packed `ids`: warm-start on a bounded sample, then run `epochs` full passes."""
    counts = np.zeros(len(subwords.spellings))
    partial_counts = map_batches(
        train_docs.select("ids"),
        partial(_count_subwords, size=len(counts)),
        "id int, n long",
    )
    totals = partial_counts.groupBy("id").sum("n").toArrow()
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    model = init_model(counts, subwords.spellings, config)
    if not counts.any():
        return model

    prefixes = train_docs.select(
        "id", F.substring("ids", 1, WARM_START_TOKENS * np.dtype(ID_TYPE).itemsize)
    )
    sample = (
        bounded_sample(prefixes, WARM_START_DOCS, "id").toArrow()[1].combine_chunks()
    )
    model.learn(Adam(model.weights), *flatten_binary_array(sample, ID_TYPE), rate=0.03)
    for _ in range(epochs):
        replica_weights = map_batches(
            train_docs.select("ids"),
            partial(_train_local_replica, model=model),
            "at int, value double, n long",
        )
        mean_weights = (
            replica_weights.groupBy("at")
            .agg(F.sum(F.col("value") * F.col("n")) / F.sum("n"))
            .toArrow()
            .sort_by("at")
        )
        chunks = np.split(
            mean_weights[1].to_numpy().astype(np.float32),
            [*accumulate(w.size for w in model.weights.values())],
        )
        weights = {
            name: chunk.reshape(old_weight.shape)
            for (name, old_weight), chunk in zip(model.weights.items(), chunks)
        }
        model = replace(model, weights=weights)
    return model


def _split_counts(
    word_counts: DataFrame, limit: int
) -> tuple[tuple[pa.Array, np.ndarray], DataFrame, int, int]:
    """Return up to `limit` common words with counts, the rare-word table, and the total and distinct word counts."""
    freq_bucket = F.when(
        F.length("word") <= MAX_COMMON_WORD_LENGTH, F.floor(8 * F.log2("n"))
    ).otherwise(-1)
    histogram = sorted(
        word_counts.groupBy(freq_bucket).agg(F.count("*"), F.sum("n")).collect(),
        reverse=True,
    )
    top_buckets = [
        row[0]
        for row, size in zip(histogram, accumulate(row[1] for row in histogram))
        if size <= limit
    ]
    is_common = freq_bucket >= max(min(top_buckets), 0) if top_buckets else F.lit(False)
    common_counts = word_counts.filter(is_common).toArrow()
    common_lookup = (
        common_counts["word"].combine_chunks().cast(pa.large_binary()),
        common_counts["n"].to_numpy(),
    )
    return (
        common_lookup,
        word_counts.filter(~is_common),
        sum(row[2] for row in histogram),
        sum(row[1] for row in histogram),
    )


@dataclass(frozen=True)
class _Encoder:
    subwords: SubwordVocabulary
    common_words: pa.Array
    common_counts: np.ndarray

    def encode(self, texts: pa.Array) -> dict:
        """Return each document's packed subword IDs, word counts, common-word part of the base score, and rare words."""
        words, bounds = split_words(as_bytes(texts), WHITESPACE_TRANSLATION)
        dict_encoded = words.dictionary_encode()
        word_ids = dict_encoded.indices.to_numpy()
        # Hash the smaller set of distinct words and probe it with the common words. Misses go to the extra slot.
        slots = np.full(len(dict_encoded.dictionary) + 1, -1)
        n_common = len(self.common_words)
        slots[
            pc.index_in(self.common_words, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        ] = np.arange(n_common)
        slots, is_rare = slots[:-1], slots[:-1] < 0
        scores = np.log10(np.append(self.common_counts, 0)[slots] + 1)[word_ids]

        slots[is_rare] = n_common + np.arange(is_rare.sum())
        subword_lookup = pa.concat_arrays(
            [
                self._common_ids,
                self.subwords.of_words(dict_encoded.dictionary.filter(is_rare)),
            ]
        )
        ids_by_word = subword_lookup.take(slots).take(word_ids)
        id_bounds = ids_by_word.offsets.to_numpy()[bounds]
        ids = np.insert(ids_by_word.values.to_numpy(), id_bounds[1:], self.subwords.end)
        rare_positions = np.flatnonzero(scores == 0)
        rare_bounds = np.searchsorted(rare_positions, bounds)
        return {
            "ids": to_binary_array(
                ids, (id_bounds + np.arange(len(bounds))) * ids.itemsize
            ),
            "n_words": np.diff(bounds),
            "n_common": np.diff(bounds - rare_bounds),
            "common_score": ragged.segment_sum(scores, bounds),
            "rare": to_list_array(rare_bounds, words.take(rare_positions)),
        }

    @cached_property
    def _common_ids(self) -> pa.ListArray:
        return self.subwords.of_words(self.common_words)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        word_chunks = (
            split_words(as_bytes(batch[0][row_slice]), WHITESPACE_TRANSLATION)[0]
            for row_slice in iter_slices(batch[0], 2 * SLICE_SIZE)
        )
        partial_counts = pa.Table.from_struct_array(
            pa.chunked_array([words.value_counts() for words in word_chunks])
        )
        totals = partial_counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield {
            "word": totals["values"].combine_chunks(),
            "n": totals["counts_sum"].combine_chunks(),
        }


def _count_subwords(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[dict]:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch[0]):
            counts += np.bincount(
                flatten_binary_array(batch[0][row_slice], ID_TYPE)[0], minlength=size
            )
    yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}


def _train_local_replica(
    batches: Iterator[pa.RecordBatch], model: AttentionModel
) -> Iterator[dict]:
    """Train a model replica on one partition and yield its flattened weights with the training token count."""
    replica = replace(model, weights=copy.deepcopy(model.weights))
    n_tokens = 0
    optimizer = Adam(replica.weights)
    for batch in batches:
        for row_slice in iter_slices(batch[0], 8 * SLICE_SIZE):
            ids, bounds = flatten_binary_array(batch[0][row_slice], ID_TYPE)
            replica.learn(optimizer, ids, bounds, rate=0.005)
            n_tokens += len(ids)
    if n_tokens:
        flat_weights = np.concatenate(
            [weight.ravel() for weight in replica.weights.values()]
        )
        yield {
            "at": np.arange(len(flat_weights)),
            "value": flat_weights,
            "n": np.full(len(flat_weights), n_tokens),
        }


def _log10_probabilities(packed: pa.Array, model: AttentionModel) -> np.ndarray:
    return model.log_probabilities(*flatten_binary_array(packed, ID_TYPE)) / math.log(
        10
    )
