"""Connected components by distributed union-find.

Each task runs union-find on a bounded partition of the edges. Every node is then labeled with its lowest-ranked root
across partitions, and the edges between different roots form a contracted graph for the next iteration. Roots are
ranked by a hash reseeded on each iteration, so the graph shrinks by a constant factor regardless of its topology
(Łącki et al., "Connected Components at Scale via Local Contractions", 2018).
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.llm import arrays
from studydays.llm.scratch import Scratch
from studydays.operators.frames import join_lookup


def union_find(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = 250_000
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to ``root``, the smallest node in its component.

    Roots themselves are omitted. ``edges`` should be cheap to read twice. The result depends on tables in ``scratch``.
    """
    labels = None
    for seed in count():
        num_partitions = max(1, -(-edges.count() // edges_per_task))
        if num_partitions == 1 and labels is None:
            return (
                _build_local_forests(edges, num_partitions, None)
                .where("node != root")
                .drop("rank")
            )
        forest = scratch.save(
            _build_local_forests(edges, num_partitions, seed), "forest"
        )
        roots = (
            forest
            if num_partitions == 1
            else forest.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        labels = (
            roots
            if labels is None
            else scratch.save(_relabel(labels, "root", roots), "labels")
        )
        if num_partitions == 1:
            break
        contracted = _relabel(_relabel(forest, "root", roots), "node", roots).where(
            F.col("node") != F.col("root")
        )
        endpoints = F.least("node", "root").alias("a"), F.greatest(
            "node", "root"
        ).alias("b")
        edges = scratch.save(contracted.select(*endpoints).distinct(), "edges")

    min_nodes = labels.groupBy("root").agg(F.min("node").alias("lowest"))
    components = join_lookup(labels, min_nodes, ["root"]).select(
        "node", F.col("lowest").alias("root")
    )
    return components.where(F.col("node") != F.col("root"))


def _build_local_forests(
    edges: DataFrame, num_partitions: int, seed: int | None
) -> DataFrame:
    def build_forest(partition: pa.Table) -> pa.Table:
        return _union_edges(partition, seed)

    partitioned = edges.select(
        "a",
        "b",
        F.pmod(F.xxhash64("a", "b", F.lit(seed)), F.lit(num_partitions)).alias("share"),
    )
    return partitioned.groupBy("share").applyInArrow(
        build_forest, "node long, root long, rank long"
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("label"))
    return (
        join_lookup(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("label", column))
        .drop("label")
    )


def _union_edges(edges: pa.Table, seed: int | None) -> pa.Table:
    """Run vectorized union-find with full path compression until no edge connects two different trees.

    Each tree's root is the node with the smallest hash under ``seed``, or the smallest node if ``seed`` is None.
    """
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = (
        endpoints
        if seed is None
        else arrays.mix64(arrays.mix64(endpoints) + np.uint64(seed)).view(np.int64)
    )
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    a, b = inverse.reshape(2, -1)
    parent = np.arange(len(ranks))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return pa.table(
        {
            "node": endpoints[first_indices],
            "root": endpoints[first_indices[parent]],
            "rank": ranks[parent],
        }
    )
