from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from tests.compare import REFERENCE_QUERIES, collect_sorted_rows, run_sql
from tillhouse.graph.communities import detect_communities
from tillhouse.graph.edges import build_transfer_edges
from tillhouse.graph.flow_rank import compute_flow_rank
from tillhouse.graph.networks import wallet_networks
from tillhouse.graph.rings import round_trips
from tillhouse.graph.trails import trace_funds
from tillhouse.model import TRANSFERS
from tillhouse.sources.tables import read_table


def make_edges_df(spark, edges):
    """Build an edge DataFrame from (sender, receiver) or (sender, receiver, day) tuples; day 0 is 1970-01-01."""
    senders, receivers, days = zip(*((*edge, 0)[:3] for edge in edges))
    return spark.createDataFrame(
        pa.table(
            {
                "sender": senders,
                "receiver": receivers,
                "day": pa.array(days, pa.int32()),
            }
        )
    )


def test_long_chain_with_permuted_ids_is_one_connected_component(spark):
    chain = [(n * 37) % 301 - 150 for n in range(301)]
    networks_df = wallet_networks(
        make_edges_df(spark, [*pairwise(chain), (900, 901), (901, 900)])
    )
    assert Counter(
        collect_sorted_rows(networks_df, "network_id", "wallets", "transfers")
    ) == {(-150, 301, 300): 301, (900, 2, 2): 2}


def test_flow_rank_is_unchanged_by_salting_skewed_sender(spark):
    edges = [(0, n) for n in range(1, 12)] + [(0, 1), (1, 2), (2, 0)]
    out_degrees = Counter(sender for sender, _ in edges)
    expected = [1 / 12] * 12
    for _ in range(7):
        dangling_mass = sum(
            score for wallet, score in enumerate(expected) if wallet not in out_degrees
        )
        contributions = [
            sum(expected[src] / out_degrees[src] for src, dst in edges if dst == wallet)
            for wallet in range(12)
        ]
        expected = [
            0.15 / 12 + 0.85 * (contribution + dangling_mass / 12)
            for contribution in contributions
        ]
    ranks = collect_sorted_rows(
        compute_flow_rank(make_edges_df(spark, edges), iterations=7, piece_size=3)
    )
    assert [score for _, score in ranks] == pytest.approx(expected, rel=1e-12)


def test_trace_funds_follows_time_order_and_can_revisit_wallets(spark):
    edges = [
        (1, 2, 10),
        (2, 3, 17),
        (2, 4, 9),
        (3, 2, 20),
        (2, 5, 27),
        (2, 6, 28),
        (3, 7, 17),
        (1, 7, 30),
        (7, 1, 30),
    ]
    traced_df = trace_funds(
        make_edges_df(spark, edges), spark.range(1, 2).toDF("wallet_id")
    )
    assert collect_sorted_rows(traced_df) == [
        (2, 19700111, 1),
        (3, 19700118, 2),
        (5, 19700128, 4),
        (7, 19700118, 1),
    ]


def test_round_trips_avoids_join_explosion_on_hub_wallet(spark):
    spokes = range(1, 50_001)
    edges = [*((0, n) for n in spokes), *((n, 0) for n in spokes), (7, 5, 7), (8, 9, 8)]
    assert collect_sorted_rows(round_trips(make_edges_df(spark, edges))) == [
        (0, 7, 5, 1, 19700101)
    ]


def test_communities_are_deterministic_and_connected_with_high_modularity(
    spark, sample_export
):
    edges_df = build_transfer_edges(read_table(spark, sample_export, TRANSFERS))
    assignments = collect_sorted_rows(detect_communities(edges_df))
    assert (
        collect_sorted_rows(detect_communities(edges_df.repartition(5))) == assignments
    )

    community_by_wallet = dict(assignments)
    edges = collect_sorted_rows(edges_df, "sender", "receiver")
    networks = run_sql(REFERENCE_QUERIES["wallet_networks"], sample_export).to_pydict()
    network_by_wallet = dict(zip(networks["wallet_id"], networks["network_id"]))
    assert [wallet for wallet, _ in assignments] == sorted(network_by_wallet)
    assert all(
        label <= wallet
        and community_by_wallet[label] == label
        and network_by_wallet[label] == network_by_wallet[wallet]
        for wallet, label in assignments
    )

    internal_edge_fraction = sum(
        community_by_wallet[a] == community_by_wallet[b] for a, b in edges
    ) / len(edges)
    volumes = Counter(community_by_wallet[wallet] for edge in edges for wallet in edge)
    assert (
        internal_edge_fraction
        - sum((volume / (2 * len(edges))) ** 2 for volume in volumes.values())
        > 0.8
    )
    cut_weights = Counter(
        frozenset((community_by_wallet[a], community_by_wallet[b]))
        for a, b in edges
        if community_by_wallet[a] != community_by_wallet[b]
    )
    assert all(
        2 * len(edges) * weight <= volumes[a] * volumes[b]
        for (a, b), weight in cut_weights.items()
    )


def test_communities_separate_cliques_and_respect_max_size(spark):
    cliques = [*combinations(range(5), 2), *combinations(range(10, 15), 2)] * 3 + [
        (4, 10)
    ]
    star = [(500, n) for n in range(100, 130)]
    community_by_wallet = dict(
        collect_sorted_rows(
            detect_communities(make_edges_df(spark, cliques + star), max_size=8)
        )
    )
    assert [community_by_wallet[wallet] for wallet in [*range(5), *range(10, 15)]] == [
        0
    ] * 5 + [10] * 5
    assert max(Counter(community_by_wallet.values()).values()) == 8
    assert all(
        community_by_wallet[leaf] in (leaf, community_by_wallet[500])
        for _, leaf in star
    )


@pytest.mark.parametrize(
    "iterate",
    [
        lambda edges_df: compute_flow_rank(edges_df, iterations=3),
        lambda edges_df: trace_funds(
            edges_df, edges_df.sparkSession.range(1).toDF("wallet_id")
        ),
    ],
)
def test_iterative_algorithms_clean_up_intermediate_checkpoints(spark, iterate):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/step-*"))

    checkpoints_before = list_checkpoints()
    assert iterate(make_edges_df(spark, pairwise(range(4)))).count() >= 3
    assert len(list_checkpoints() - checkpoints_before) == 1
