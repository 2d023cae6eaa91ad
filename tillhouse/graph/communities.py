"""Tight groups of wallets, by agglomerative modularity clustering with a cap on their size.

Every wallet starts as a group. At each level every group picks the neighbour that it would gain
most modularity by joining. Two groups that pick each other merge, and take in the groups that
picked either of them, while there is room. The network is then contracted, so it shrinks quickly.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import explode_structs, coalesce_zero, record
from tillhouse.functions.money import COUNT_TYPE
from tillhouse.operators.joins import join_group_summary
from tillhouse.runtime.concurrency import run_concurrently
from tillhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)


@dataclass(frozen=True)
class _Level:
    """Groups with their `size` and `volume` of link ends, and the `weight` of the links between them."""

    groups: DataFrame
    links: DataFrame
    volume: int
    modularity: Fraction


def detect_communities(edges: DataFrame, max_size: int = 1000) -> DataFrame:
    """Each wallet with its community, named by its lowest wallet. The same transfers give the same communities.

    Merging ends only when no two groups that fit together would add to the modularity.
    """
    wallets = edges.select(
        F.explode(F.array("sender", "receiver")).alias("group")
    ).groupBy("group")
    level = _materialize_level(
        wallets.agg(F.lit(1).alias("size"), F.count("*").alias("volume")),
        edges.select(
            F.col("sender").alias("left"),
            F.col("receiver").alias("right"),
            F.lit(1).alias("weight"),
        ),
    )
    members = level.groups.select(
        F.col("group").alias("wallet_id"), F.col("group").alias("community_id")
    )
    while (
        level.volume
        and not (favourites := _find_best_partners(level, max_size)).isEmpty()
    ):
        # Followers that each gain may lose together. Mutual favourites alone always gain.
        for most_groups in (max_size, 2):
            merges = _select_merges(favourites, max_size, most_groups)
            merged, moved = run_concurrently(
                edges.sparkSession,
                partial(_contract, level, merges),
                partial(materialize, _remap_group_ids(members, "community_id", merges)),
            )
            release_materialized(merges)
            if merged.modularity > level.modularity or most_groups == 2:
                break
            release_materialized(merged.groups, merged.links, moved)
        release_materialized(favourites, level.groups, level.links, members)
        level, members = merged, moved
    return members


def _materialize_level(groups: DataFrame, links: DataFrame) -> _Level:
    """Materialize a level. Its modularity is exact, so that no rounding decides when to stop."""
    between = (
        links.filter(F.col("left") != F.col("right"))
        .groupBy(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    squares = F.sum(F.col("volume").cast(COUNT_TYPE) * F.col("volume"))
    (groups, sums), (links, cut) = run_concurrently(
        groups.sparkSession,
        lambda: materialize_with_metrics(
            groups,
            volume=coalesce_zero(F.sum("volume")),
            squares=coalesce_zero(squares),
        ),
        lambda: materialize_with_metrics(
            between, weight=coalesce_zero(F.sum("weight"))
        ),
    )
    volume = max(sums["volume"], 1)
    modularity = (
        1
        - Fraction(2 * cut["weight"], volume)
        - Fraction(int(sums["squares"]), volume**2)
    )
    return _Level(groups, links, sums["volume"], modularity)


def _find_best_partners(level: _Level, max_size: int) -> DataFrame:
    """Each group's most gainful `partner`. Ties fall by a hash of the link, which both ends see alike."""
    links = level.links
    for end in ("left", "right"):
        links = join_group_summary(
            links, level.groups.toDF(end, f"{end}_size", f"{end}_volume"), [end]
        )
    gain = F.col("weight") - F.col("left_volume") / level.volume * F.col("right_volume")
    both_ends = explode_structs(
        record(group="left", size="left_size", partner="right"),
        record(group="right", size="right_size", partner="left"),
    )
    return materialize(
        links.filter(
            (gain > 0) & (F.col("left_size") + F.col("right_size") <= max_size)
        )
        .select(gain.alias("gain"), F.xxhash64("left", "right").alias("lot"), both_ends)
        .groupBy("group", "size")
        .agg(F.max(F.struct("gain", "lot", "partner")).alias("best"))
        .select("group", "size", "best.gain", "best.partner")
    )


def _select_merges(favourites: DataFrame, max_size: int, most_groups: int) -> DataFrame:
    """The groups that merge at this level, each with the lowest id of those it merges with as `into`."""
    answers = favourites.select(
        F.col("partner").alias("group"), F.col("group").alias("partner")
    )
    cores = favourites.join(answers, ["group", "partner"]).select(
        "partner",
        F.col("group").alias("mate"),
        F.least("group", "partner").alias("core"),
    )
    core = Window.partitionBy("core")
    queue = core.orderBy(
        F.desc(F.col("group") == F.col("mate")), F.desc("gain"), "group"
    )
    return materialize(
        join_group_summary(favourites, cores, ["partner"], "inner")
        # This rank filter is applied before the shuffle too.
        .withColumn("place", F.row_number().over(queue))
        .filter(F.col("place") <= most_groups)
        .withColumn("filled", F.sum("size").over(core.orderBy("place")))
        .filter(F.col("filled") <= max_size)
        .select("group", F.min("group").over(core).alias("into"))
    )


def _contract(level: _Level, merges: DataFrame) -> _Level:
    groups = _remap_group_ids(level.groups, "group", merges).groupBy("group")
    links = _remap_group_ids(
        _remap_group_ids(level.links, "left", merges), "right", merges
    )
    return _materialize_level(
        groups.agg(F.sum("size").alias("size"), F.sum("volume").alias("volume")), links
    )


def _remap_group_ids(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    moved = join_group_summary(
        rows, merges.withColumnRenamed("group", column), [column]
    )
    return moved.withColumn(column, F.coalesce("into", column)).drop("into")
