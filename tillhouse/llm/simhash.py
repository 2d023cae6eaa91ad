"""Near-duplicate text detection with SimHash (Charikar, 2002), using exact tiled comparison.

Fingerprints at Hamming distance r have popcounts that differ by at most r. Distinct fingerprints
are therefore grouped into cells by popcount and packed into tiles. Tile pairs whose popcounts differ
by more than the radius are pruned, and the rest are compared exhaustively with XOR and popcount.
The bound also holds when summed over disjoint parts of a fingerprint, so larger corpora key their
tiles by the popcounts of more parts. This prunes more pairs without changing the result.

Popcount pruning alone leaves a fixed fraction of all pairs, so with many millions of fingerprints the
tiles are also split into *buckets* (the `shelf` column). Two matching fingerprints agree in at least k
of r + k bit blocks, and a bucket holds the fingerprints that agree in one choice of k blocks. Tiles in
different buckets are not compared, which also loses no matches. k grows with the corpus to keep the
work per fingerprint bounded.

Exact duplicates share a fingerprint and are compared once. Each task returns a spanning forest of the
edges it finds rather than every pair in a group.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import make_batch_udf, map_batches
from tillhouse.llm.ragged import build_spanning_forest
from tillhouse.llm.text import as_bytes
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_group_summary, broadcast_if_small
from tillhouse.runtime.scratch import materialize, materialize_result

SEED = 42
TILE_SIZE = 8192
MIN_CELL_SIZE = 256
MAX_NEIGHBOUR_CELLS = 1000
MIN_BUCKET_GAIN = 16
COUNT_BITS = 7
COMPARISON_BATCH_SIZE = 1 << 16


def hash_shingles(text: bytes, shingle_length: int) -> np.ndarray:
    """Hash each word shingle with XXH64 after lowercasing A-Z. A text with too few words forms a single shingle."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_length, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")


def fingerprints(texts: pa.Array, shingle_length: int) -> np.ndarray:
    """Compute each text's SimHash: the bits that are set in more than half of its shingle hashes."""
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(fingerprint_bits, as_bytes(texts)):
        hashes = hash_shingles(text, shingle_length)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[:] = bit_counts > len(hashes) // 2
    return np.packbits(fingerprint_bits).view("<i8")


def group_near_duplicates(
    docs: DataFrame,
    shingle_length: int = 3,
    radius: int = 3,
    key_col: str = "doc_id",
    text_col: str = "text",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each input row's key, 64-bit `fingerprint` and `component_id`, the lowest key in its connected component.

    Fingerprints match at Hamming distance <= `radius`. A null or blank text has fingerprint zero,
    which matches like any other. Rows with null keys also match but never supply the component ID, so
    a group with only null keys has a null `component_id`. Other columns are ignored.
    """
    grouped = _with_groups(docs, shingle_length, radius, key_col, text_col, tile_size)
    return grouped.select(
        F.col("row.id").alias(key_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_length: int = 3,
    radius: int = 3,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping all columns of the row with the lowest key.

    Null keys sort last and ties are broken by text hash. If both are equal, an arbitrary row is kept.
    The texts are not shuffled as long as the set of rows to drop is small enough to broadcast.
    """
    rows_to_drop = materialize_result(
        docs.sparkSession,
        lambda: _find_rows_to_drop(
            _with_groups(docs, shingle_length, radius, key_col, text_col, TILE_SIZE)
        ),
    )
    row_key = _build_row_key(docs[key_col], docs[text_col])
    deduplicated = docs.join(
        broadcast_if_small(rows_to_drop), row_key == rows_to_drop["row"], "left_anti"
    )
    tied_keys = rows_to_drop.filter("wins")
    if tied_keys.isEmpty():
        return deduplicated
    tied_rows = docs.join(
        broadcast_if_small(tied_keys), row_key == tied_keys["row"], "left_semi"
    )
    return deduplicated.union(
        tied_rows.groupBy(row_key)
        .agg(F.first(F.struct("*")).alias("one"))
        .select("one.*")
    )


def link_fingerprints(
    distinct_df: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    num_parts: int = 0,
    num_equal_blocks: int | None = None,
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connectivity as all pairs within Hamming distance `radius`.

    `distinct_df` must be unique on `fingerprint`. Unless given, `num_parts` (popcounts per cell) and
    `num_equal_blocks` (bit blocks per bucket key) are derived from the number of fingerprints.
    """
    num_fingerprints = distinct_df.count()
    fingerprint = F.col("fingerprint")
    masks = _build_bucket_masks(
        (
            _choose_num_equal_blocks(num_fingerprints, radius)
            if num_equal_blocks is None
            else num_equal_blocks
        ),
        radius,
    )
    num_parts = num_parts or _choose_num_parts(
        num_fingerprints >> masks[0].bit_count(), radius
    )
    # Hash collisions are harmless: they only merge two buckets.
    bucket_ids = (
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask))
        for mask in np.uint64(masks).view("i8").tolist()
    )
    bucketed = distinct_df.select(
        fingerprint,
        _compute_cell_id(fingerprint, num_parts).alias("cell"),
        F.explode(F.array(*bucket_ids)).alias("shelf"),
    )
    tile_counts = bucketed.groupBy("shelf", "cell").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = materialize(
        join_group_summary(bucketed, tile_counts, ["shelf", "cell"])
        .groupBy(
            F.struct(
                "shelf",
                "cell",
                F.pmod(F.xxhash64(fingerprint), "tiles").alias("number"),
            ).alias("tile")
        )
        .agg(F.collect_list(fingerprint).alias("members"))
    )
    cell_offsets = F.lit(
        [
            offset
            for offset in _get_neighbour_cell_offsets(num_parts, radius)
            if offset >= 0
        ]
    )
    tile_pairs = (
        tiles.select(F.col("tile").alias("low"), F.explode(cell_offsets).alias("step"))
        .join(
            tiles.selectExpr("tile AS high"),
            F.expr("low.shelf = high.shelf AND low.cell + step = high.cell"),
        )
        .filter("low <= high")
        .join(tiles.toDF("low", "left"), "low")
        .join(tiles.toDF("high", "right"), "high")
    )
    return map_batches(
        tile_pairs.select("left", "right"),
        partial(_compare_tiles, radius=radius),
        "one long, other long",
    )


def _build_row_key(key: Column, text: Column) -> Column:
    """Build a struct that identifies a row without its full text and sorts in deduplication priority order."""
    return F.struct(
        key.isNull().alias("unnamed"),
        key.alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )


def _with_groups(
    docs: DataFrame,
    shingle_length: int,
    radius: int,
    key_col: str,
    text_col: str,
    tile_size: int,
) -> DataFrame:
    """Return each document's row key (`row`), `fingerprint`, and group representative's row key (`first`)."""
    fingerprint_udf = make_batch_udf(
        docs.sparkSession, partial(fingerprints, shingle_length=shingle_length), "long"
    )
    rows = materialize(
        docs.select(
            _build_row_key(docs[key_col], docs[text_col]), fingerprint_udf(text_col)
        ).toDF("row", "fingerprint")
    )
    representatives = materialize_result(
        docs.sparkSession, partial(_find_group_representatives, rows, radius, tile_size)
    )
    return join_group_summary(rows, representatives, ["fingerprint"])


def _find_group_representatives(
    rows: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Map each distinct `fingerprint` to the row key of its group representative (`first`)."""
    distinct_df = materialize(
        rows.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    components = connected_components(
        link_fingerprints(distinct_df, radius, tile_size)
    ).toDF("fingerprint", "root")
    with_roots = distinct_df.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return join_group_summary(with_roots.drop("first"), representatives, ["root"]).drop(
        "root"
    )


def _find_rows_to_drop(grouped: DataFrame) -> DataFrame:
    """Return the row keys to drop. `wins` flags a group representative's key that is shared by several rows."""
    is_representative = (F.col("row") == F.col("first")).alias("wins")
    return (
        grouped.groupBy("row", is_representative)
        .count()
        .filter("count > 1 OR NOT wins")
    )


def _compute_cell_id(fingerprint: Column, num_parts: int) -> Column:
    """Pack the popcounts of a fingerprint's parts into a single integer."""
    cell_id = F.lit(0).cast("long")
    for low, high in pairwise(64 * part // num_parts for part in range(num_parts + 1)):
        bits = F.shiftrightunsigned(
            F.shiftleft(fingerprint, 64 - high), 64 - high + low
        )
        cell_id = F.shiftleft(cell_id, COUNT_BITS) + F.bit_count(bits)
    return cell_id


def _get_neighbour_cell_offsets(num_parts: int, radius: int) -> list[int]:
    """Return the cell ID offsets to all cells whose popcounts are within L1 distance `radius`."""
    if not num_parts:
        return [0]
    deltas = range(-radius, radius + 1)
    return sorted(
        {
            (prefix << COUNT_BITS) + delta
            for delta in deltas
            for prefix in _get_neighbour_cell_offsets(
                num_parts - 1, radius - abs(delta)
            )
        }
    )


def _choose_num_parts(num_fingerprints: int, radius: int) -> int:
    """Choose the largest number of parts allowed by `MIN_CELL_SIZE` and `MAX_NEIGHBOUR_CELLS`."""
    for num_parts in range(2, 9):
        # Two random b-bit parts have equal popcounts with probability about 1 / sqrt(pi * b).
        estimated_cells = (math.pi * 64 / num_parts) ** (num_parts / 2)
        if (
            num_fingerprints < estimated_cells * MIN_CELL_SIZE
            or len(_get_neighbour_cell_offsets(num_parts, radius)) > MAX_NEIGHBOUR_CELLS
        ):
            return num_parts - 1
    return 8


def _build_bucket_masks(num_equal_blocks: int, radius: int) -> list[int]:
    """Build bitmasks such that any `radius` bit flips miss at least one mask. Zero blocks give a single empty mask."""
    num_blocks = max(radius + num_equal_blocks, 1)
    block_masks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(
            64 * block // num_blocks for block in range(num_blocks + 1)
        )
    ]
    return [sum(selected) for selected in combinations(block_masks, num_equal_blocks)]


def _choose_num_equal_blocks(num_fingerprints: int, radius: int) -> int:
    """Increase the block count while buckets stay large enough and comparisons drop by `MIN_BUCKET_GAIN` times."""
    num_equal_blocks, compared_fraction = 0, 1.0
    while True:
        bucket_fractions = [
            0.5 ** mask.bit_count()
            for mask in _build_bucket_masks(num_equal_blocks + 1, radius)
        ]
        if (
            num_fingerprints * max(bucket_fractions) < MIN_CELL_SIZE
            or sum(bucket_fractions) * MIN_BUCKET_GAIN > compared_fraction
        ):
            return num_equal_blocks
        num_equal_blocks, compared_fraction = num_equal_blocks + 1, sum(
            bucket_fractions
        )


def _compare_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[dict]:
    edge_buffer, num_buffered = [], 0
    for batch in batches:
        for left, right in zip(
            _iter_tile_members(batch["left"]), _iter_tile_members(batch["right"])
        ):
            for edges in _find_pairs_within_radius(left, right, radius):
                edge_buffer.append(edges)
                num_buffered += edges.shape[1]
                if num_buffered > 8 * COMPARISON_BATCH_SIZE:
                    yield _reduce_to_spanning_forest(edge_buffer)
                    edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield _reduce_to_spanning_forest(edge_buffer)


def _iter_tile_members(tiles: pa.ListArray) -> Iterator[np.ndarray]:
    values = tiles.values.to_numpy()
    return (
        values[start:end] for start, end in pairwise(tiles.offsets.to_numpy().tolist())
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the matching pairs of two tiles, comparing them in chunks that fit the CPU cache."""
    chunk_size = max(COMPARISON_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            yield np.stack([chunk[rows], right[columns]])


def _reduce_to_spanning_forest(edge_batches: list[np.ndarray]) -> dict:
    return dict(zip(("one", "other"), build_spanning_forest(*np.hstack(edge_batches))))
