"""Build an approximate nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialized from the leaves of random-projection trees. Each iteration runs a
local join over the forward and reverse neighbours of every node whose list improved (a `host`).
A link is a pair whose cosine similarity meets the threshold. A list that fills up with links doubles
in width. If it is still saturated at the maximum width, it is flagged `crowded`: its links may be
truncated, so the caller must count them separately.

Each comparison group has a fixed maximum size, regardless of how the vectors cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import ragged
from tillhouse.llm.batches import (
    make_batch_udf,
    iter_slices,
    to_list_array,
    map_batches,
)
from tillhouse.llm.vectors import VectorSpace
from tillhouse.runtime.scratch import materialize, release_materialized

SEED_RECALL = 0.98
NUM_CANDIDATES = 3
CANDIDATE_SCHEMA = "node long, neighbour long, cosine double"


@dataclass(frozen=True)
class NNDescent:
    """NN-descent search, configured by the initial and maximum neighbour list widths and the tree leaf size."""

    space: VectorSpace
    width: int = 8
    max_width: int = 32
    leaf_size: int = 1024

    def trees_for(self, n_vectors: int) -> int:
        """Return the number of trees needed for a pair at the threshold to share a leaf with probability `SEED_RECALL`."""
        depth = max(math.log2(2 * max(n_vectors, 1) / self.leaf_size), 2)
        collision_prob = min((1 - self.space.angle / math.pi) ** depth, 0.9)
        return math.ceil(math.log(1 - SEED_RECALL) / math.log1p(-collision_prob))

    def search(self, nodes: DataFrame, trees: int) -> tuple[DataFrame, DataFrame]:
        """Return materialized neighbour lists and spanning edges for rows of `node` and packed `vector`.

        Neighbour lists have the columns `node`, `neighbour`, `cosine` and `crowded`. Spanning edges preserve
        connectivity when links do not fit in the lists. The first iteration refines all lists. The search
        stops when no list gains a neighbour within twice the threshold angle, the range of a local join.
        """
        candidates = self._seeds(nodes, trees)
        neighbours = None
        spanning_edges = None
        min_cosine = -1.0
        while True:
            to_release = (
                neighbours,
                spanning_edges,
                (candidates := materialize(candidates)),
            )
            scored_pairs = candidates.filter("NOT isnan(cosine)").withColumn(
                "is_new", F.lit(True)
            )
            spanning_pairs = candidates.filter("isnan(cosine)").drop("cosine")
            if neighbours is not None:
                scored_pairs = scored_pairs.unionByName(
                    neighbours.drop("crowded").withColumn("is_new", F.lit(False))
                )
                spanning_pairs = spanning_pairs.union(spanning_edges)
            neighbours = materialize(self._shortlists(scored_pairs))
            spanning_edges = materialize(spanning_pairs.distinct())
            release_materialized(*to_release)
            active_nodes = neighbours.filter(
                F.col("is_new") & ~F.col("crowded") & (F.col("cosine") >= min_cosine)
            ).select("node")
            if active_nodes.isEmpty():
                return neighbours, spanning_edges
            candidates = self._introductions(nodes, neighbours, active_nodes)
            min_cosine = math.cos(2 * self.space.angle)

    def _seeds(self, nodes: DataFrame, trees: int) -> DataFrame:
        """Generate initial candidates within leaves. Leaves are slices of path-sorted vectors, so their size is bounded."""
        paths_udf = make_batch_udf(
            nodes.sparkSession, partial(self._paths, trees=trees), "array<long>"
        )
        node_paths = nodes.select(
            "node", "vector", F.posexplode(paths_udf("vector")).alias("tree", "path")
        )
        sort_keys = "tree", F.length("vector"), "path", F.xxhash64("tree", "vector")
        leaves = node_paths.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return map_batches(
            leaves.select("tree", "node", "vector"),
            self._compare_leaves,
            CANDIDATE_SCHEMA,
        )

    def _shortlists(self, scored_pairs: DataFrame) -> DataFrame:
        """Keep each node's top-k neighbours, doubling k from `width` until it exceeds the link count, up to `max_width`."""
        node_window = Window.partitionBy("node")
        link_count = F.count_if(F.col("cosine") >= self.space.threshold).over(
            node_window
        )
        doublings = (
            F.floor(F.log2(F.greatest(F.col("links") / self.width, F.lit(0.75))) + 1e-9)
            + 1
        )
        return (
            scored_pairs.groupBy("node", "neighbour")
            .agg(F.max("cosine").alias("cosine"), F.bool_and("is_new").alias("is_new"))
            .withColumn(
                "rank",
                F.row_number().over(node_window.orderBy(F.desc("cosine"), "neighbour")),
            )
            .filter(F.col("rank") <= self.max_width)
            .withColumn("links", link_count)
            .filter(F.col("rank") <= self.width * F.pow(2, doublings))
            .select(
                "node",
                "neighbour",
                "cosine",
                "is_new",
                (F.col("links") == self.max_width).alias("crowded"),
            )
        )

    def _introductions(
        self, nodes: DataFrame, neighbours: DataFrame, active_nodes: DataFrame
    ) -> DataFrame:
        """Run the local join: compare each active node, its neighbours and its nearest reverse neighbours pairwise."""
        reverse_rank = F.row_number().over(
            Window.partitionBy("neighbour").orderBy(F.desc("cosine"), "node")
        )
        reverse_neighbours = (
            neighbours.withColumn("rank", reverse_rank)
            .filter(F.col("rank") <= self.max_width)
            .select("neighbour", "node")
        )
        members = (
            neighbours.select("node", "neighbour")
            .union(reverse_neighbours)
            .union(active_nodes.select("node", "node"))
        )
        neighbourhoods = (
            members.join(active_nodes, "node", "left_semi")
            .toDF("host", "node")
            .distinct()
            .join(nodes, "node")
            .select("host", "node", "vector")
            .repartition("host")
            .sortWithinPartitions("host")
        )
        return map_batches(neighbourhoods, self._compare_parties, CANDIDATE_SCHEMA)

    def _paths(self, packed: pa.Array, trees: int) -> pa.ListArray:
        """Compute each vector's path in each tree as the sign bits of its projections against 64 random hyperplanes."""
        paths = np.empty((len(packed), trees), np.int64)
        for positions, unit_vectors in self.space.units_by_length(packed):
            for tree in range(trees):
                hyperplanes = np.random.default_rng(tree).normal(
                    size=(unit_vectors.shape[1], 64)
                )
                paths[positions, tree] = np.packbits(
                    unit_vectors @ hyperplanes > 0
                ).view(">i8")
        return to_list_array(np.arange(len(packed) + 1) * trees, paths.ravel())

    def _compare_leaves(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for tree_start, tree_end in pairwise(
                ragged.find_run_bounds(batch["tree"].to_numpy())
            ):
                for start in range(tree_start, tree_end, self.leaf_size):
                    leaf = batch[start : min(start + self.leaf_size, tree_end)]
                    nodes, by_dimension = leaf[
                        "node"
                    ].to_numpy(), self.space.units_by_length(leaf["vector"])
                    yield _concat_candidates(
                        [
                            self._compare(nodes[positions], unit_vectors)
                            for positions, unit_vectors in by_dimension
                        ]
                    )

    def _compare_parties(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _rebatch_by_host(batches):
            hosts, nodes, candidates = (
                batch["host"].to_numpy(),
                batch["node"].to_numpy(),
                [],
            )
            for positions, unit_vectors in self.space.units_by_length(batch["vector"]):
                bounds = pairwise(ragged.find_run_bounds(hosts[positions]))
                candidates += [
                    self._compare(nodes[positions[start:end]], unit_vectors[start:end])
                    for start, end in bounds
                ]
            yield _concat_candidates(candidates)

    def _compare(
        self, nodes: np.ndarray, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's nearest candidates and links, up to `max_width`, plus spanning edges marked by a NaN cosine."""
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        adjacency = cosines >= self.space.threshold
        max_degree = adjacency.sum(axis=1).max()
        k = min(max(NUM_CANDIDATES, max_degree), self.max_width, len(nodes) - 1)
        top_indices = np.argpartition(-cosines, k, axis=1)[:, :k]
        top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
        ranks = np.argsort(np.argsort(-top_cosines, axis=1), axis=1)
        rows, cols = np.nonzero(
            (ranks < NUM_CANDIDATES) | (top_cosines >= self.space.threshold)
        )
        candidates = (
            nodes[rows],
            nodes[top_indices[rows, cols]],
            top_cosines[rows, cols],
        )
        if not max_degree:
            return candidates
        src, dst = ragged.build_spanning_forest(*np.nonzero(np.tril(adjacency)))
        spanning_edges = nodes[src], nodes[dst], np.full(len(src), np.nan)
        return tuple(map(np.concatenate, zip(candidates, spanning_edges)))


def _concat_candidates(candidates: list[tuple[np.ndarray, ...]]) -> dict:
    return dict(
        zip(("node", "neighbour", "cosine"), map(np.concatenate, zip(*candidates)))
    )


def _rebatch_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `host` so that no host's rows are split across batches."""
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch["vector"]):
            rows = pa.concat_batches([*pending, batch[row_slice]])
            last_group_start = ragged.find_run_bounds(rows["host"].to_numpy())[-2]
            pending = [rows[last_group_start:]]
            if last_group_start:
                yield rows[:last_group_start]
    yield from pending
