"""Group near-duplicate embeddings using the NN-descent graph links that meet a cosine similarity threshold.

Identical vectors are deduplicated before the search. When a vector has too many near-duplicates for a
neighbour list, its links are counted exactly without enumerating them: all vectors within half the threshold
angle of a common centre link with each other, and the rest of their group is compared with them in tiles.

The search is approximate, so recall is estimated by comparing a sample with all vectors by brute
force. If recall is too low, the search is retried with more trees.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tillhouse.llm.batches import make_batch_udf, iter_slices, map_batches
from tillhouse.llm.nn_descent import NNDescent
from tillhouse.llm.training import bounded_sample
from tillhouse.llm.vectors import VectorSpace
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_group_summary
from tillhouse.runtime.scratch import (
    materialize,
    materialize_result,
    release_materialized,
)

MAX_SEARCHES = 5
TILE_SIZE = 512
CORE, RIM, SPARSE = 0, 1, 2


class RecallTooLowError(RuntimeError):
    """Raised when estimated recall is still below the minimum after the last search attempt."""


def group_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    min_recall: float = 0.97,
    audit_size: int = 2048,
    trees: int | None = None,
    key: str = "vec_id",
    embedding: str = "embedding",
    **search_settings: int,
) -> DataFrame:
    """Return the key, `n_links`, `component_id`, `kept` and `audited_recall` for each input row.

    Two rows link if their double-precision cosine similarity is at least `threshold`, which must be
    positive. `component_id` is the minimum key in the row's connected component, and `kept` marks rows
    with that key. `audited_recall` is the mean recall over a sample of `audit_size` distinct vectors,
    excluding those with no true links. `search_settings` are passed to `NNDescent`.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of
    different dimensions never link. Duplicate rows link with each other. A row with a null key can
    link, but never supplies a component ID and is not kept. Other columns are ignored.
    """
    is_float32 = vectors.schema[embedding].dataType.elementType == FloatType()
    space = VectorSpace("<f4" if is_float32 else "<f8", threshold)
    descent = NNDescent(space, **search_settings)
    pack_udf = make_batch_udf(vectors.sparkSession, space.pack, "binary")
    packed_df = materialize(
        vectors.select(vectors[key], pack_udf(embedding)).toDF("id", "vector")
    )
    valid_df = packed_df.dropna(subset="vector")
    distinct_df = valid_df.groupBy("vector").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    nodes = materialize(distinct_df.withColumn("node", F.monotonically_increasing_id()))

    trees = trees or descent.trees_for(nodes.count())
    for attempt in range(MAX_SEARCHES):
        grouped_df = materialize_result(
            vectors.sparkSession,
            partial(_search_and_group, nodes, descent, trees << attempt),
        )
        if (recall := _estimate_recall(grouped_df, space, audit_size)) >= min_recall:
            break
        release_materialized(grouped_df)
    else:
        raise RecallTooLowError(
            f"{recall:.3f} of the audited links were found, and {min_recall} are needed"
        )
    release_materialized(nodes)

    linked_df = valid_df.join(grouped_df, "vector").select(
        "id", "n_links", "component_id"
    )
    invalid_df = packed_df.filter("vector IS NULL").select("id", F.lit(0), "id")
    is_canonical = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return (
        linked_df.union(invalid_df)
        .withColumns({"kept": is_canonical, "audited_recall": F.lit(recall)})
        .withColumnRenamed("id", key)
    )


def _search_and_group(nodes: DataFrame, descent: NNDescent, trees: int) -> DataFrame:
    """Run one search and return each distinct `vector` with its `copies`, `n_links` and `component_id`."""
    (neighbours, bridges), space = descent.search(nodes, trees), descent.space
    links = neighbours.filter(F.col("cosine") >= space.threshold)
    roots = connected_components(links.select("node", "neighbour").union(bridges))
    dense_nodes = (
        neighbours.filter("crowded")
        .groupBy("node")
        .agg(F.min("cosine").alias("density"))
    )
    clustered_df = materialize(
        nodes.join(roots, "node", "left")
        .join(dense_nodes, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    sparse_nodes = clustered_df.filter("density IS NULL").select(
        F.col("node").alias("neighbour"), "copies"
    )
    sparse_counts = (
        links.filter("NOT crowded")
        .join(sparse_nodes, "neighbour")
        .select("node", F.col("copies").alias("links"))
    )
    partial_counts = (
        sparse_counts
        if dense_nodes.isEmpty()
        else sparse_counts.union(_count_dense_links(clustered_df, space))
    )
    component_ids = clustered_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    totals = partial_counts.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    labelled_df = join_group_summary(
        clustered_df.join(totals, "node", "left"), component_ids, ["root"]
    )
    return labelled_df.select("vector", "copies", n_links, "component_id")


def _count_dense_links(clustered_df: DataFrame, space: VectorSpace) -> DataFrame:
    """Return partial counts (`node`, `links`) for all links with at least one dense (`crowded`) endpoint."""
    centres = (
        clustered_df.dropna(subset="density")
        .groupBy("root")
        .agg(F.max_by("vector", "density").alias("centre"))
    )
    members = materialize(
        map_batches(
            join_group_summary(clustered_df.drop("first"), centres, ["root"], "inner"),
            partial(_classify_members, space=space),
            "root long, zone int, node long, copies long, vector binary",
        )
    )
    zone_stats = members.groupBy("root", "zone").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("tiles"),
        F.sum("copies").alias("all_copies"),
    )
    members = join_group_summary(members, zone_stats, ["root", "zone"])
    tile_key = F.struct(
        "root", "zone", F.pmod(F.xxhash64("node"), "tiles").alias("number")
    ).alias("tile")
    tiles = materialize(
        members.groupBy(tile_key).agg(
            F.collect_list(F.struct("node", "copies", "vector")).alias("rows")
        )
    )
    tile_pairs = (
        tiles.select(F.col("tile").alias("low"))
        .filter(F.col("low.zone") != SPARSE)
        .join(
            tiles.select(F.col("tile").alias("high")),
            F.col("low.root") == F.col("high.root"),
        )
        .filter((F.col("high.zone") != CORE) & (F.col("low") <= F.col("high")))
        .join(tiles.toDF("high", "right"), "high")
        .join(tiles.toDF("low", "left"), "low")
    )
    partial_counts = map_batches(
        tile_pairs.select("left", "right"),
        partial(_count_links, space=space),
        "node long, links long",
    )
    return partial_counts.union(
        members.filter(F.col("zone") == CORE).select(
            "node", F.col("all_copies") - F.col("copies")
        )
    )


def _classify_members(
    batches: Iterator[pa.RecordBatch], space: VectorSpace
) -> Iterator[dict]:
    """Classify each vector as `CORE` (dense and near its group's centre), `RIM` (other dense vectors) or `SPARSE`."""
    for batch in batches:
        zones = np.empty(len(batch), np.int32)
        for positions, unit_vectors in space.units_by_length(batch["vector"]):
            cosines = np.vecdot(
                unit_vectors, space.units(batch["centre"].take(positions))
            )
            zones[positions] = np.where(
                cosines > math.cos(space.angle / 2) + 1e-9, CORE, RIM
            )
        zones[batch["density"].is_null().to_numpy(zero_copy_only=False)] = SPARSE
        yield {**dict(zip(batch.column_names, batch.columns)), "zone": zones}


def _count_links(
    batches: Iterator[pa.RecordBatch], space: VectorSpace
) -> Iterator[dict]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            left_nodes, left_copies, left_vectors = left.values.flatten()
            right_nodes, right_copies, right_vectors = right.values.flatten()
            adjacency = (
                space.units(left_vectors) @ space.units(right_vectors).T
                >= space.threshold
            )
            if left_nodes.equals(right_nodes):
                np.fill_diagonal(adjacency, False)
            else:
                yield {"node": right_nodes, "links": left_copies.to_numpy() @ adjacency}
            yield {"node": left_nodes, "links": adjacency @ right_copies.to_numpy()}


def _estimate_recall(grouped_df: DataFrame, space: VectorSpace, size: int) -> float:
    """Estimate mean link recall on a sample, ignoring exact duplicates. Return 1 if the sample has no true links."""
    sample = bounded_sample(
        grouped_df.select("vector", "copies", "n_links"), size, "vector"
    ).toArrow()
    count_links = partial(
        _count_true_links, queries=sample["vector"].combine_chunks(), space=space
    )
    partial_counts = map_batches(
        grouped_df.select("vector", "copies"), count_links, "query long, links double"
    )
    match_counts = (
        partial_counts.groupBy("query")
        .sum("links")
        .toArrow()
        .sort_by("query")[1]
        .to_numpy()
    )
    copies = sample["copies"].to_numpy()
    found = sample["n_links"].to_numpy() + 1 - copies
    expected = match_counts - copies
    return (
        float(np.minimum(found[expected > 0] / expected[expected > 0], 1).mean())
        if (expected > 0).any()
        else 1.0
    )


def _count_true_links(
    batches: Iterator[pa.RecordBatch], queries: pa.Array, space: VectorSpace
) -> Iterator[dict]:
    queries_by_dimension = list(space.units_by_length(queries))
    counts = np.zeros(len(queries))
    for batch in batches:
        for block in (
            batch[row_slice] for row_slice in iter_slices(batch["vector"], 1 << 16)
        ):
            for positions, unit_vectors in space.units_by_length(block["vector"]):
                copies = block["copies"].to_numpy()[positions].astype(np.float64)
                for query_indices, query_vectors in queries_by_dimension:
                    if query_vectors.shape[1] == unit_vectors.shape[1]:
                        counts[query_indices] += (
                            query_vectors @ unit_vectors.T >= space.threshold
                        ) @ copies
    yield {"query": np.arange(len(queries)), "links": counts}
