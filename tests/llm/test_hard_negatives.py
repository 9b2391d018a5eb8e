"""Test that hard negative mining with a vertical (dimension-wise) scan matches brute-force scoring."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studydays.llm import hard_negatives
from studydays.llm.embeddings import read_embeddings
from studydays.llm.hard_negatives import Tile, mine_hard_negatives, scan_tile
from tests.llm import vectors
from tests.support import assert_same_rows, tuples


def reference_negatives(
    rows: list[tuple], anchor_modulus: int, scale: int
) -> list[tuple]:
    points = [
        (vec_id, vectors.integers(vector, scale), label)
        for vec_id, vector, label in rows
        if label is not None
    ]
    results = []
    for anchor_id, query, anchor_label in (
        point for point in points if point[0] % anchor_modulus == 0
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id, label)
            for vec_id, vector, label in points
        )
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ][:5]:
            in_range = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            results += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(in_range[:10], 1)
            ]
    return results


def test_sample_embeddings_match_reference(spark, sample_dir):
    rows = tuples(pq.read_table(f"{sample_dir}/embeddings.parquet"))
    negatives_df = mine_hard_negatives(
        read_embeddings(spark, sample_dir), F.col("vec_id") % 20 == 0
    )
    assert_same_rows(negatives_df, reference_negatives(rows, 20, 256))


def test_handles_ties_duplicates_mixed_dimensions_and_edge_cases_across_tiles_and_blocks(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(hard_negatives, "TILE_COMPONENTS", 500)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = np.random.default_rng(0)
    points = [
        rng.integers(-2, 3, rng.choice([0, 3, 20, 20, 20, 21])).tolist()
        for _ in range(300)
    ]
    points += [[1] * 20] * 150 + [[0] * 20] * 12 + [[2] * 50_000]
    labels = rng.choice([0, 0, 1, -7, None], len(points) + 1).tolist()
    rows = list(zip(range(-200, 1000), [[1] * 20, *points], labels))
    embeddings_df = vectors.with_edge_case_rows(spark, rows)
    negatives_df = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 7 == 0, scale=1, anchors_per_block=25
    )
    assert_same_rows(negatives_df, reference_negatives(rows, 7, 1))


def test_score_range_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    positives = [(1, [100], 0), (2, [0], 0), (3, [-10], 0)]
    negatives = [(100 + score, [score], 1) for score in (-9, -3, 0, 29, 30, 90, 91)]
    embeddings_df = vectors.make_embeddings_df(
        spark, [(0, [1], 0), *positives, *negatives]
    )
    negatives_df = mine_hard_negatives(embeddings_df, F.expr("vec_id = 0"), scale=1)
    assert_same_rows(
        negatives_df,
        [(0, 1, 1, 190, 100, 90), (0, 1, 2, 130, 100, 30), (0, 2, 1, 100, 0, 0)],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1], 0)], [(1, [1], 0), (2, [1], 0)], [(1, None, 0), (2, [1], None)]],
)
def test_input_without_negatives_returns_empty_result(spark, rows):
    negatives_df = mine_hard_negatives(
        vectors.make_embeddings_df(spark, rows), F.lit(True)
    )
    assert negatives_df.isEmpty() and len(negatives_df.columns) == 6


def test_scan_skips_most_components_when_few_dimensions_dominate():
    rng = np.random.default_rng(0)
    tile = Tile.of(np.arange(5000), np.zeros(5000), rng.integers(-100, 100, (5000, 64)))
    query = rng.permutation(1000 * (-0.7) ** np.arange(64)).astype(np.int64) + 1
    steps = list(
        scan_tile(
            tile,
            query,
            np.ones(5000, bool),
            np.array([50_000]),
            np.array([150_000]),
            10,
        )
    )
    assert (
        len(steps) == 9
        and sum(len(rows) for rows, _ in steps[:-1]) < 0.2 * 8 * 5000
        and len(steps[-1][0]) == 10
    )


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 1 << 30),
    st.integers(0, 40),
    st.sampled_from([1, 128, 10**7]),
    st.integers(1, 6),
)
def test_scan_retains_top_k_per_score_range_with_exact_scores(seed, n_dims, spread, k):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-spread, spread + 1, (150, n_dims))
    eligible = rng.random(150) < 0.8
    query = (rng.normal(size=n_dims) ** 3 * 5).astype(np.int64)
    exact_scores = matrix @ query
    lower_bounds, upper_bounds = np.sort(rng.choice(exact_scores, (2, 3)), axis=0)
    *_, (rows, scores) = scan_tile(
        Tile.of(np.arange(150), np.zeros(150), matrix),
        query,
        eligible,
        lower_bounds,
        upper_bounds,
        k,
    )
    assert (scores == exact_scores[rows]).all() and eligible[rows].all()
    for lower, upper in zip(lower_bounds, upper_bounds):
        in_range = np.flatnonzero(
            eligible & (lower <= exact_scores) & (exact_scores <= upper)
        )
        assert set(
            in_range[
                np.isin(exact_scores[in_range], np.sort(exact_scores[in_range])[-k:])
            ]
        ) <= set(rows)
