import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import CLUSTER_LIKE_CONF, collect_sorted_rows, settings
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tillhouse.llm import simhash


def test_groups_match_brute_force_on_duplicates_and_edge_cases(spark):
    words = generate_text(0, 600).split()
    near_duplicates = [
        " ".join([*words[:pos], "EDITED", *words[pos + 1 :]])
        for pos in range(0, 600, 20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "TWO\nWords",
        *near_duplicates,
        *[generate_text(1, 50)] * 20,
        generate_text(2, 30_000),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id", "row"
    )
    actual = collect_sorted_rows(simhash.group_near_duplicates(docs, tile_size=2))
    expected = [plain.simhash(text) for text in texts]
    assert [fingerprint % 2**64 for _, fingerprint, _ in actual] == expected
    assert [component_id for *_, component_id in actual] == plain.find_component_ids(
        plain.build_hamming_adjacency(expected, 3)
    )


@pytest.mark.parametrize(
    ("parts", "radius", "equal_blocks"),
    [(1, 3, 0), (3, 3, 0), (8, 3, 0), (2, 0, 0), (2, 6, 0), (1, 3, 1), (2, 3, 3)],
)
def test_tile_pruning_preserves_connected_components(
    spark, parts, radius, equal_blocks
):
    rng = random.Random(parts)
    fingerprints = [0, 2**64 - 1, 2**63, 0x0123456789ABCDEF]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for src, dst in simhash.link_fingerprints(
        fingerprints_df, radius, 5, parts, equal_blocks
    ).collect():
        adjacency[fingerprints.index(src), fingerprints.index(dst)] = True
    assert plain.find_component_ids(
        adjacency | adjacency.T
    ) == plain.find_component_ids(plain.build_hamming_adjacency(fingerprints, radius))


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**10, 10**12])
@pytest.mark.parametrize("radius", [0, 1, 3])
def test_fingerprints_within_radius_share_a_bucket_at_any_scale(count, radius):
    masks = simhash._build_bucket_masks(
        simhash._choose_num_equal_blocks(count, radius), radius
    )
    bit_flips = np.uint64(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)]
    )
    assert (bit_flips[:, None] & np.uint64(masks) == 0).any(axis=1).all()
    assert len(masks) <= 20 and sum(count >> mask.bit_count() for mask in masks) <= (
        10**7 if radius == 3 else count
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    ids = [5, 3, 7, 7, None, 9, None, None, 3]
    seeds = [1, 1, 2, 2, 3, 3, 4, 4, 5]
    docs = add_conflicting_columns(
        documents(spark, [generate_text(seed, 40) for seed in seeds], doc_id=ids),
        "row",
        "wins",
        "count",
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        deduplicated_df = simhash.drop_near_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        expected = {(3, 1), (7, 2), (9, 3), (None, 4), (3, 5)}
        actual = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert len(actual) == 5 and set(actual) == {
        (doc_id, generate_text(seed, 40)) for doc_id, seed in expected
    }


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).isEmpty()
