"""Tests that line deduplication matches a brute-force, all-pairs reference implementation."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studydays.llm import jobs
from studydays.llm.line_dedup import LshConfig, dedup_lines, shingle_overlaps
from tests.llm import corpus


def column(lines) -> pa.ChunkedArray:
    return pa.chunked_array([list(lines)])


def reference_line_dedup(texts: dict, width: int) -> dict:
    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    nonblank_lines = {
        (doc_id, line_no): line
        for doc_id in lines
        for line_no, line in enumerate(lines[doc_id])
        if corpus.WORD_PATTERN.search(line)
    }
    roots = corpus.reference_similarity_components(
        {
            line_id: corpus.shingles(line, width)
            for line_id, line in nonblank_lines.items()
        },
        80,
    )
    results = {}
    for doc_id, doc_lines in lines.items():
        retained_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if roots.get((doc_id, line_no), (doc_id, line_no)) == (doc_id, line_no)
        ]
        results[doc_id] = (
            "\n".join(retained_lines),
            sum(line_id[0] == doc_id for line_id in nonblank_lines),
            len(doc_lines) - len(retained_lines),
        )
    return results


def test_matches_reference_on_exact_near_and_transitive_duplicates_and_edge_cases(
    spark,
):
    rng = random.Random(0)
    words = corpus.generate_text(9, 120, "de").split()
    lines = [
        corpus.apply_random_edits(
            corpus.generate_text(seed % 12, 4 + 3 * (seed % 12)), seed, seed % 5
        )
        for seed in range(300)
    ]
    lines += [" ".join(words[start : start + 40]) for start in range(0, 80, 2)]
    lines += ["", " ", "\r", "ab", "ab", "ab\0"] * 3
    rng.shuffle(lines)
    texts = corpus.assign_random_ids(
        [
            *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
            *corpus.EDGE_CASE_TEXTS * 2,
        ]
    )
    result = dedup_lines(corpus.make_documents_df(spark, texts))
    assert corpus.collect_by_id(
        result, "text", "n_lines", "n_removed"
    ) == reference_line_dedup(texts, LshConfig.shingle_chars)


@pytest.mark.parametrize("max_crowd", [20, 10_000])
def test_matches_reference_on_large_bucket_of_mostly_false_positives(spark, max_crowd):
    lines = [
        f"{corpus.generate_text(seed % 90, seed % 30)} {corpus.generate_text(0, 60)} {seed % 4}"
        for seed in range(200)
    ]
    texts = corpus.assign_random_ids(lines)
    result = dedup_lines(corpus.make_documents_df(spark, texts), max_crowd=max_crowd)
    assert corpus.collect_by_id(
        result, "text", "n_lines", "n_removed"
    ) == reference_line_dedup(texts, LshConfig.shingle_chars)


def test_matches_require_a_shared_band_key_regardless_of_bucket_size(spark):
    lsh_config = LshConfig(bands=2, rows=6)
    lines = [
        f"{corpus.generate_text(0, 30)} {corpus.generate_text(1 + seed % 20, 4)} {seed}"
        for seed in range(200)
    ]
    band_keys = lsh_config.keys(column(lines))
    shingle_sets = [corpus.shingles(line, lsh_config.shingle_chars) for line in lines]
    similar_pairs = [
        (a, b)
        for a in range(200)
        for b in range(a)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = corpus.reference_connected_components(
        range(200),
        [(a, b) for a, b in similar_pairs if (band_keys[a] == band_keys[b]).any()],
    )
    assert roots != corpus.reference_connected_components(range(200), similar_pairs)
    for max_bucket_size in (2, 10_000):
        result = dedup_lines(
            corpus.make_documents_df(spark, dict(enumerate(lines))),
            banding=lsh_config,
            max_crowd=max_bucket_size,
        )
        assert corpus.collect_by_id(result, "n_removed") == {
            doc_id: int(doc_id != root) for doc_id, root in roots.items()
        }


def test_removes_duplicates_and_retains_most_distinct_lines_in_sample_corpus(
    spark, sample_dir
):
    def get_nonblank_lines(texts: dict) -> list[str]:
        return [
            line for text in texts.values() for line in text.split("\n") if line.strip()
        ]

    before = set(get_nonblank_lines(corpus.read_texts(sample_dir)))
    after = get_nonblank_lines(
        corpus.collect_by_id(
            jobs.texts_without_repeated_lines(spark, sample_dir), "text"
        )
    )
    assert len(after) == len(set(after)) > 0.9 * len(before) and set(after) < before


def test_lsh_recall_just_above_similarity_threshold():
    originals = [corpus.generate_text(seed, 40) for seed in range(6000)]
    near_duplicates = [
        corpus.apply_random_edits(line, seed, 4) for seed, line in enumerate(originals)
    ]
    intersection_sizes, union_sizes = shingle_overlaps(
        column(originals), column(near_duplicates), LshConfig.shingle_chars
    )
    is_near_threshold = (intersection_sizes >= 0.8 * union_sizes) & (
        intersection_sizes < 0.83 * union_sizes
    )
    is_candidate = (
        LshConfig().keys(column(originals)) == LshConfig().keys(column(near_duplicates))
    ).any(axis=1)
    assert (
        is_near_threshold.sum() > 500 and is_candidate[is_near_threshold].mean() > 0.99
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.text("ab\0", min_size=1) | st.text(min_size=1)] * 2), min_size=1
    ),
    st.integers(1, 16),
)
def test_shingle_overlaps_are_exact_for_any_alphabet(pairs, width):
    intersection_sizes, union_sizes = shingle_overlaps(*map(column, zip(*pairs)), width)
    shingle_sets = [
        (corpus.shingles(left, width), corpus.shingles(right, width))
        for left, right in pairs
    ]
    assert list(zip(intersection_sizes, union_sizes)) == [
        (len(left & right), len(left | right)) for left, right in shingle_sets
    ]
