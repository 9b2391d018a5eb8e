"""Tests that connected components are exact and large buckets are linked without all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from studydays.llm.linking import LinkStrategy, connect_buckets
from studydays.llm.scratch import Scratch
from studydays.llm.union_find import union_find
from tests.llm import corpus


def expected_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = corpus.reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_union_find_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    edges = [
        *pairwise(range(300)),
        *((-1, -leaf) for leaf in range(1, 200)),
        (7, 7),
        (5, 4),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    with Scratch(spark) as scratch:
        roots = union_find(
            spark.createDataFrame(edges, "a long, b long"), scratch, edges_per_task
        )
        assert sorted(map(tuple, roots.collect())) == sorted(
            expected_roots(edges).items()
        )


def test_finds_edges_between_non_pivot_nodes(spark):
    nodes = [node for node in range(700) if node % 50]
    postings = spark.createDataFrame(
        [(0, node) for node in nodes], "bucket long, node long"
    )
    with Scratch(spark) as scratch:
        strategy = LinkStrategy(
            lambda edges: union_find(edges, scratch),
            lambda a, b: F.abs(a["node"] - b["node"]) == 1,
        )
        actual = dict(
            map(tuple, connect_buckets(postings, strategy, scratch).collect())
        )
    assert actual == expected_roots(
        [(a, b) for a, b in combinations(nodes, 2) if b - a == 1]
    )


def test_large_bucket_comparisons_stay_linear_when_first_pivot_has_no_matches(spark):
    comparison_counts = []

    def verify_pairs(pairs):
        comparison_counts.append(pairs.count())
        return pairs.where("a != 0")

    postings = spark.range(5000).select(
        F.explode(F.lit([1, 2, 3])).alias("bucket"), F.col("id").alias("node")
    )
    with Scratch(spark) as scratch:
        roots = connect_buckets(
            postings,
            LinkStrategy(
                lambda edges: union_find(edges, scratch), confirm=verify_pairs
            ),
            scratch,
        )
        assert dict(map(tuple, roots.collect())) == dict.fromkeys(range(2, 5000), 1)
    assert sum(comparison_counts) < 3 * 5000


def test_scratch_deletes_only_its_own_tables(spark):
    with Scratch(spark) as outer:
        outer_df = outer.save(spark.range(3), "kept")
        with Scratch(spark) as inner:
            inner_df = inner.save(outer_df, "gone")
            inner.release(outer_df)
        assert outer_df.count() == 3
        with pytest.raises(Exception, match="FILE_NOT_EXIST"):
            inner_df.collect()
