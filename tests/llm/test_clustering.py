"""Test that k-means with simplex-bound pruning matches a brute-force reference."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studydays.llm import clustering, jobs
from studydays.llm.clustering import Simplex, cluster_vectors, distance_bounds
from studydays.sql_specs import load_sql_spec
from tests.llm import vectors
from tests.support import assert_same_rows, run_sql, tuples


def reference_clusters(
    rows: list[tuple], k: int, scale: int = 1024
) -> tuple[list[tuple], list[list[int]]]:
    points = {vec_id: vectors.integers(vector, scale) for vec_id, vector, _ in rows}
    shuffled_ids = sorted(
        points, key=lambda vec_id: hashlib.sha256(f"0:{vec_id}".encode()).hexdigest()
    )
    centroids = [points[vec_id] for vec_id in shuffled_ids[:k]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    for _ in range(10):
        cluster_by_vec_id = {
            vec_id: find_nearest_centroid(point)[1] for vec_id, point in points.items()
        }
        for cluster_id in set(cluster_by_vec_id.values()):
            members = [
                points[vec_id]
                for vec_id in points
                if cluster_by_vec_id[vec_id] == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return [
        (vec_id, *find_nearest_centroid(point)[::-1])
        for vec_id, point in points.items()
    ], centroids


def assert_matches_reference(
    result: clustering.ClusteringResult, rows: list[tuple], k: int, scale: int = 1024
) -> None:
    assignments, centroids = reference_clusters(rows, k, scale)
    assert_same_rows(result.assignments.drop("n_compared"), assignments)
    distances_by_cluster = [
        [row[2] for row in assignments if row[1] == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    expected = [
        (cluster_id, centroids[cluster_id], len(distances), sum(distances))
        for cluster_id, distances in enumerate(distances_by_cluster)
    ]
    assert_same_rows(result.clusters.drop("centroid_sha256"), expected)
    assert result.inertia == sum(map(sum, distances_by_cluster))


def test_sample_embeddings_match_sql_spec(spark, sample_dir):
    actual_df = jobs.embedding_clusters(spark, sample_dir)
    expected = run_sql(sample_dir, load_sql_spec("embedding_clusters"))
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def test_bounds_prune_most_centroids_for_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_BOUNDS_AT_ONCE", 1000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 32))[rng.integers(20, size=600)] + rng.normal(
        0, 0.1, (600, 32)
    )
    rows = [(index - 300, point, None) for index, point in enumerate(points.tolist())]
    result = cluster_vectors(vectors.make_embeddings_df(spark, rows), 20, 32)
    assert_matches_reference(result, rows, 20)
    assert np.mean(tuples(result.assignments.select("n_compared"))) < 4


@pytest.mark.parametrize("n_pivots", [1, 16])
def test_handles_ties_duplicates_and_edge_cases_on_small_grid(spark, n_pivots):
    points = (
        np.random.default_rng(1).integers(-2, 2, (200, 3)).tolist() + [[0, 0, 0]] * 400
    )
    rows = [(index * 10**16, point, None) for index, point in enumerate(points)]
    wrong_dim_rows = [(-1, [], None), (-2, [1.0], None), (-3, [1.0] * 100_000, None)]
    result = cluster_vectors(
        vectors.with_edge_case_rows(spark, rows + wrong_dim_rows),
        8,
        3,
        scale=1,
        n_pivots=n_pivots,
    )
    assert_matches_reference(result, rows, 8, scale=1)


def test_handles_fewer_vectors_than_clusters_with_many_null_rows(spark):
    rows = [(1, [0.5, -0.5], None), (2, [0.5, -0.5], None), (3, [9e5, 1.0], None)]
    result = cluster_vectors(
        vectors.make_embeddings_df(
            spark, rows + [(vec_id, None, 0) for vec_id in range(4, 3000)]
        ),
        8,
        2,
    )
    assert_matches_reference(result, rows, 8)
    assert sorted(tuples(result.clusters.select("size"))) == [(0,), (1,), (2,)]


def test_empty_input_returns_no_clusters(spark):
    result = cluster_vectors(vectors.make_embeddings_df(spark, []), 8, 2)
    assert (
        result.assignments.isEmpty()
        and result.clusters.isEmpty()
        and result.inertia == 0
    )


def test_rejects_vector_that_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(
            vectors.make_embeddings_df(spark, [(1, [1e30, 0.0], None)]), 1, 2
        )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 1 << 30),
    st.integers(1, 12),
    st.integers(1, 16),
    st.sampled_from([2, 1000, 10**7]),
)
def test_bounds_hold_for_degenerate_small_and_distant_simplexes(
    seed, rank, n_pivots, spread
):
    rng = np.random.default_rng(seed)
    low_rank_points = rng.integers(-spread, spread, (32, rank)) @ rng.integers(
        -1, 2, (rank, 12)
    )
    candidates = low_rank_points + rng.integers(0, 2, low_rank_points.shape)
    points = np.vstack(
        [candidates, candidates + 1, rng.integers(-(10**8), 10**8, (8, 12))]
    )
    apexes = Simplex.spanning(candidates, n_pivots).apexes(points)
    lower, upper = distance_bounds(apexes, apexes)
    exact_distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()
