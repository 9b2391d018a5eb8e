"""Tests that substring deduplication matches a reference implementation that tracks every window in a set."""

import hashlib
import random

import pytest

from studydays.llm import exchange, jobs
from studydays.llm.suffix_dedup import remove_repeats
from tests.llm import corpus


def assert_matches_reference(spark, texts: dict, min_length: int, **options) -> None:
    result = remove_repeats(
        corpus.make_documents_df(spark, texts), min_length, **options
    )
    rows = corpus.collect_by_id(result, "kept", "spans")
    actual = {
        doc_id: (bytes(retained_bytes), list(map(tuple, spans)))
        for doc_id, (retained_bytes, spans) in rows.items()
    }
    assert actual == corpus.remove_repeated_spans(texts, min_length)


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = corpus.read_texts(sample_dir)
    expected = {}
    for doc_id, (retained_bytes, spans) in corpus.remove_repeated_spans(
        texts, 100
    ).items():
        n_bytes = len(texts[doc_id].encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
    report = jobs.repeated_passage_report(spark, sample_dir)
    assert (
        corpus.collect_by_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_matches_reference_on_boundaries_overlaps_and_edge_cases(spark):
    passage = corpus.generate_text(1, 60)
    long_text = corpus.generate_text(2, 30_000, "fr")
    texts = [
        *(
            f"{'<' * (length % 7)}{passage[:length]}>{length}"
            for length in range(97, 104)
        ),
        *(passage[200:260], passage[260:320], passage[200:320]),
        *(
            f"{corpus.generate_text(seed, seed % 30)}{passage}{corpus.generate_text(seed + 1, 5)}"
            for seed in range(100, 180)
        ),
        *(
            "é" * 80 + "à",
            "é" * 80 + "è",
            "short",
            "short",
            "\0" * 150,
            "\0" * 99 + "\1",
        ),
        *(long_text, corpus.apply_random_edits(long_text, 3, 40)),
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    assert_matches_reference(
        spark, corpus.assign_random_ids(texts), 100, block_bytes=20_000
    )


@pytest.mark.parametrize("length", [1, 11, 12, 13, 36, 110])
def test_matches_reference_on_binary_alphabet_at_each_recursion_depth(spark, length):
    rng = random.Random(length)
    phrases = [
        "".join(rng.choices("\0a", k=rng.randint(1, length + 3))) for _ in range(6)
    ]
    texts = ["".join(rng.choices(phrases, k=rng.randrange(12))) for _ in range(60)]
    assert_matches_reference(
        spark, corpus.assign_random_ids(texts), length, block_bytes=8 * length + 100
    )


def test_matches_reference_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    texts = corpus.assign_random_ids(
        corpus.apply_random_edits(corpus.generate_text(seed % 5, 80), seed, 3)
        for seed in range(40)
    )
    assert_matches_reference(spark, texts, 40, block_bytes=1000)
