"""Test that the Jaccard similarity join finds the same connected components as an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studydays.llm import jaccard_join, jobs
from studydays.sql_specs import load_sql_spec
from tests.llm import corpus
from tests.support import run_sql, tuples


def expected_groups(texts: dict, threshold_pct: int = 75, width: int = 5) -> dict:
    shingle_sets = {
        doc_id: set(map(hash, corpus.word_shingles(text, width)))
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in corpus.reference_similarity_components(
            shingle_sets, threshold_pct
        ).items()
    }


def test_sample_corpus_matches_reference_and_sql_spec(spark, sample_dir):
    actual = corpus.collect_by_id(
        jobs.near_duplicate_groups(spark, sample_dir), "n_shingles", "component_id"
    )
    assert actual == expected_groups(corpus.read_texts(sample_dir))
    assert actual == {
        row[0]: row[1:]
        for row in tuples(run_sql(sample_dir, load_sql_spec("near_duplicate_groups")))
    }


@pytest.mark.parametrize(
    "percent, width, class_limits", [(75, 5, (4, 16)), (50, 2, (2, 8, 32))]
)
def test_handles_dense_clusters_transitive_chains_and_edge_cases(
    spark, percent, width, class_limits
):
    near_duplicates = [
        corpus.apply_random_edits(corpus.generate_text(size, size), seed, seed % 9)
        for size in (9, 68, 130)
        for seed in range(60)
    ]
    words = corpus.generate_text(1, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    boilerplate = [
        f"{corpus.generate_text(seed, seed % 40)} {corpus.generate_text(0, 80)}"
        for seed in range(200, 260)
    ]
    texts = corpus.assign_random_ids(
        [
            *near_duplicates,
            *chain,
            *boilerplate,
            *corpus.EDGE_CASE_TEXTS,
            *corpus.EDGE_CASE_TEXTS,
        ]
    )
    components_df = jaccard_join.similarity_components(
        corpus.make_documents_df(spark, texts), percent / 100, width, class_limits
    )
    assert corpus.collect_by_id(
        components_df, "n_shingles", "component_id"
    ) == expected_groups(texts, percent, width)


def test_matches_at_similarity_threshold_but_not_below(spark):
    def make_sequential_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{index}" for index in range(n_shingles + 4))

    texts = {
        1: make_sequential_text("a", 400),
        2: make_sequential_text("a", 300),
        3: make_sequential_text("b", 400),
        4: make_sequential_text("b", 299),
    }
    components_df = jaccard_join.similarity_components(
        corpus.make_documents_df(spark, texts)
    )
    assert corpus.collect_by_id(components_df, "component_id") == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 300),
    st.sampled_from([30, 50, 75, 90, 100]),
    st.booleans(),
    st.randoms(use_true_random=True),
)
def test_sets_at_threshold_share_signature_within_size_bound(
    overlap, threshold_pct, unshared_first, rng
):
    n_unshared = overlap * 100 // threshold_pct - overlap
    split_index = rng.randint(0, n_unshared)
    tokens = [
        rng.choice([2, 12, 30]) << 56 | rank
        for rank in rng.sample(range(1 << 30), overlap + n_unshared)
    ]
    tokens = sorted(tokens) if unshared_first else tokens
    token_sets = [
        sorted(tokens[:split_index] + tokens[n_unshared:]),
        sorted(tokens[split_index:]),
    ]
    sizes = np.array([len(token_set) for token_set in token_sets])
    signatures = jaccard_join.prefix_signatures(
        np.concatenate(token_sets),
        sizes,
        sizes,
        Fraction(threshold_pct, 100),
        (16, 1024),
    )
    left, right = (
        {
            key
            for row, key, max_match_size in zip(*signatures)
            if row == side and max_match_size >= sizes[1 - side]
        }
        for side in (0, 1)
    )
    assert left & right


def test_signature_count_is_linear_for_long_text_of_frequent_tokens():
    tokens = np.sort(
        30 << 56 | np.array(random.Random(0).sample(range(1 << 30), 200_000))
    )
    size = np.array([len(tokens)])
    assert len(
        jaccard_join.prefix_signatures(tokens, size, size, Fraction(3, 4), (16, 1024))[
            0
        ]
    ) < 4 * len(tokens)
