import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import CLUSTER_LIKE_CONF, collect_sorted_rows, settings
from tests.llm.plain import find_component_ids
from tests.llm.samples import add_conflicting_columns
from tillhouse.llm import embedding_dedup
from tillhouse.llm.embedding_dedup import group_embeddings
from tillhouse.llm.nn_descent import NNDescent
from tillhouse.llm.vectors import VectorSpace


def table(spark, vectors, ids=None, element_type=pa.float32()):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {
                "vec_id": ids,
                "embedding": pa.array(list(vectors), pa.list_(element_type)),
            }
        )
    ).coalesce(2)


def generate_clusters(seed, *sizes_and_spreads):
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=32) + spread * rng.normal(size=(size, 32))
        for size, spread in sizes_and_spreads
    ]
    return rng.permutation(np.vstack(clusters)).astype(np.float32)


def group_embeddings_brute_force(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    return [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in enumerate(find_component_ids(adjacency))
    ]


def test_grouping_matches_brute_force_across_cluster_sizes_and_spreads(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIZE", 40)
    vectors = generate_clusters(
        0,
        (300, 0.05),
        (150, 0.3),
        (120, 0.22),
        (40, 0),
        (20, 0.1),
        *[(2, 0.2)] * 30,
        (200, 9)
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = group_embeddings(
            add_conflicting_columns(table(spark, vectors), "n_links", "vector", "node"),
            trees=9,
        )
        assert collect_sorted_rows(
            result_df, "vec_id", "n_links", "component_id", "kept"
        ) == group_embeddings_brute_force(vectors)


def test_nn_descent_expands_incomplete_initial_neighbor_lists(spark):
    space = VectorSpace("<f4", 0.9)
    vectors = generate_clusters(1, *[(12, 0.2)] * 10)
    packed = space.pack(pa.array(list(vectors), pa.list_(pa.float32())))
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(len(vectors)), "vector": packed.cast(pa.binary())})
    ).coalesce(1)
    neighbors_df, _ = NNDescent(space, width=2, max_width=16, leaf_size=4).search(
        nodes_df, trees=3
    )
    # Three trees with leaf size 4 can seed at most 9 of a vector's 11 neighbors.
    assert neighbors_df.filter("cosine >= 0.9").count() > 0.95 * sum(
        n_links for _, n_links, *_ in group_embeddings_brute_force(vectors)
    )


def test_recall_audit_detects_missed_links_and_retries_with_more_trees(
    spark, monkeypatch
):
    vectors = generate_clusters(2, *[(2, 0.2)] * 100)
    actual = collect_sorted_rows(
        group_embeddings(
            table(spark, vectors), min_recall=0.9, trees=2, leaf_size=4, width=1
        )
    )
    assert actual[0][-1] >= 0.9 and sum(row[1] for row in actual) >= 0.9 * sum(
        row[1] for row in group_embeddings_brute_force(vectors)
    )
    monkeypatch.setattr(embedding_dedup, "MAX_SEARCHES", 1)
    with pytest.raises(embedding_dedup.RecallTooLowError):
        group_embeddings(table(spark, vectors), trees=1, leaf_size=2)


def test_invalid_vectors_have_no_links_and_null_or_duplicate_keys_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
    ] * 2
    vectors = [
        *invalid_vectors,
        [1e-300, 0],
        [1e300, 1e299],
        [1, 0],
        [1, 0],
        [1, 0, 0],
        [0, 1],
    ]
    result_df = group_embeddings(
        table(spark, vectors, [*range(12), None, 20, 21, 21, 22, None], pa.float64())
    )
    assert collect_sorted_rows(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == [
        *((n, 0, n, True) for n in range(12)),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (22, 0, 22, True),
        (None, 0, None, False),
        (None, 3, 20, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_embeddings(table(spark, [])).isEmpty()
