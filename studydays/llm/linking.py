"""Find connected components from candidate buckets without comparing every pair in a bucket.

Members are first compared with one pivot per bucket, which connects a cluster of near-duplicates in linear time.
After that, only pairs in different components can change the result, and all of those are compared in a tiled join.
The components are therefore identical to those from an all-pairs comparison within every bucket.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydays.llm.scratch import Scratch
from studydays.operators.frames import join_lookup

_TILE_SIZE = 512
# Retry with new pivots while the remaining comparisons per member exceed the tile size and the last round
# eliminated at least a third of the comparisons.
_PROGRESS_RATIO = 2 / 3


@dataclass(frozen=True)
class LinkStrategy:
    """Callbacks and settings that determine which candidate pairs are linked.

    Attributes:
        find_roots: Maps each node of the edges ``a``, ``b`` to the lowest node id in its component.
        may_link: A cheap prefilter with no false negatives. Takes two members as structs of the postings columns.
        confirm: Filters candidate pairs ``a``, ``b`` to the true links.
        eccentricity: Scores a member. The member with the lowest score is its bucket's first pivot.
        sketches: Per-``node`` columns that are too large for the postings and are attached only for the tiled join.
            Each node must then be in few buckets, because it carries its bucket list to deduplicate pairs.
        may_match: A prefilter like ``may_link``, applied to two members with their sketches attached.
        join_crowds: Finds the exact links among the ``node`` ids of each ``bucket``. Replaces the tiled join for
            buckets that still span multiple components and have more than ``max_crowd`` members.
    """

    find_roots: Callable[[DataFrame], DataFrame]
    may_link: Callable[[Column, Column], Column] = lambda left, right: F.lit(True)
    confirm: Callable[[DataFrame], DataFrame] = lambda pairs: pairs
    eccentricity: Callable[[Column], Column] = lambda member: F.lit(0)
    sketches: DataFrame | None = None
    may_match: Callable[[Column, Column], Column] | None = None
    join_crowds: Callable[[DataFrame], DataFrame] | None = None
    max_crowd: int = 16 * _TILE_SIZE


def connect_buckets(
    postings: DataFrame, strategy: LinkStrategy, scratch: Scratch
) -> DataFrame:
    """Link ``postings`` within each ``bucket`` and map each ``node`` to ``root``, the lowest id in its component.

    Root nodes are omitted. The result is stored in ``scratch``.
    """
    member_columns = [name for name in postings.columns if name != "bucket"]
    member = F.struct(*member_columns, "root")

    def merge_components(links: DataFrame, roots: DataFrame | None) -> DataFrame:
        edges = scratch.save(links, "links")
        return scratch.save(
            strategy.find_roots(edges if roots is None else edges.union(roots)), "roots"
        )

    members, roots, previous_comparisons = (
        postings.withColumn("root", F.col("node")),
        None,
        math.inf,
    )
    for attempt in count():
        order = (
            F.xxhash64("node", F.lit(attempt))
            if attempt
            else F.struct(strategy.eccentricity(member), "node")
        )
        pivots = members.groupBy("bucket").agg(F.min_by(member, order).alias("right"))
        pairs = join_lookup(
            members.select("bucket", member.alias("left")), pivots, ["bucket"]
        )
        roots = merge_components(_find_new_links(pairs, strategy), roots)

        labelled = members.select("bucket", *member_columns).join(roots, "node", "left")
        members = scratch.save(
            _find_multi_component_buckets(
                labelled.withColumn("root", F.coalesce("root", "node"))
            ),
            "members",
        )
        n_members, comparisons = members.agg(
            F.count("*"), F.sum(F.col("crowd") * F.col("is_outside").cast("double"))
        ).first()
        if not n_members:
            return roots
        if (
            comparisons <= _TILE_SIZE * n_members
            or comparisons > _PROGRESS_RATIO * previous_comparisons
        ):
            return merge_components(_find_remaining_links(members, strategy), roots)
        previous_comparisons = comparisons


def tiled_bucket_join(probes: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Join on ``bucket``, salting large buckets into tiles by the members' ``key`` to reduce skew.

    Both inputs must provide the bucket size in the ``crowd`` column.
    """
    n_tiles = F.ceil(F.col("crowd") / _TILE_SIZE)
    salted_members = members.withColumn("tile", F.pmod(F.xxhash64(key), n_tiles)).drop(
        "crowd"
    )
    replicated_probes = probes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).drop("crowd")
    return replicated_probes.join(salted_members, ["bucket", "tile"])


def _find_new_links(pairs: DataFrame, strategy: LinkStrategy) -> DataFrame:
    """Return verified links for pairs whose ``left`` and ``right`` members are in different components."""
    left, right = F.col("left"), F.col("right")
    candidates = pairs.where(
        (left["root"] != right["root"]) & strategy.may_link(left, right)
    )
    endpoints = F.least(left["node"], right["node"]).alias("a"), F.greatest(
        left["node"], right["node"]
    ).alias("b")
    return strategy.confirm(candidates.select(*endpoints).distinct()).select("a", "b")


def _find_remaining_links(members: DataFrame, strategy: LinkStrategy) -> DataFrame:
    """Return all links between a bucket's components. Each has an endpoint outside the largest component."""
    is_large_bucket = F.col("crowd") > strategy.max_crowd
    if strategy.join_crowds and not members.where(is_large_bucket).isEmpty():
        large_bucket_links = strategy.join_crowds(
            members.where(is_large_bucket).select("bucket", "node")
        )
        return _find_remaining_links(members.where(~is_large_bucket), strategy).union(
            large_bucket_links
        )
    # Pairs with both members outside the largest component appear in both orders, so keep only one.
    pair_filter = ~F.col("is_outside") | (F.col("left.node") < F.col("right.node"))
    if strategy.sketches is not None:
        node_buckets = F.collect_list("bucket").over(Window.partitionBy("node"))
        members = members.withColumn("buckets", node_buckets).join(
            strategy.sketches, "node"
        )
        is_first_shared_bucket = F.array_min(
            F.array_intersect("left.buckets", "right.buckets")
        ) == F.col("bucket")
        pair_filter &= F.when(
            strategy.may_match(F.col("left"), F.col("right")), is_first_shared_bucket
        )

    # The join compares flat columns several times faster than struct fields. Catalyst optimizes away the structs
    # built after the join.
    fields = [
        name
        for name in members.columns
        if name not in ("bucket", "crowd", "is_outside")
    ]
    left, right = (
        {name: f"{side}_{name}" for name in fields} for side in ("left", "right")
    )
    probes = members.where("is_outside").drop("is_outside").withColumnsRenamed(left)
    pairs = tiled_bucket_join(probes, members.withColumnsRenamed(right), "right_node")
    structs = {
        side: F.struct(*(F.col(f"{side}_{name}").alias(name) for name in fields))
        for side in ("left", "right")
    }
    return _find_new_links(pairs.withColumns(structs).where(pair_filter), strategy)


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, flagging those outside their bucket's largest component."""
    component_sizes = members.groupBy("bucket", "root").count()
    largest = F.max(F.struct("count", "root"))
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("crowd"), largest.alias("largest")
    )
    joined = join_lookup(
        members, buckets.where(F.col("largest.count") < F.col("crowd")), ["bucket"]
    )
    return joined.withColumn("is_outside", F.col("root") != F.col("largest.root")).drop(
        "largest"
    )
