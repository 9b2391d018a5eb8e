"""Tests that secret scanning matches regex and brute-force window entropy references. All credentials are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from studydays.llm import jobs, secrets
from tests.llm import corpus

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"


def random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def assert_matches_reference(spark, data_dir: str) -> None:
    actual = corpus.collect_by_id(
        jobs.secret_report(spark, data_dir),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    texts = corpus.read_texts(data_dir)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        labels = [span[2] for span in spans]
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert actual[doc_id][:4] == (
            *counts,
            hashlib.sha256(",".join(labels).encode()).hexdigest(),
        )
        assert [
            label
            for label in actual[doc_id][4].split(",")
            if label.partition(":")[0] in RULES
        ] == labels


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    assert_matches_reference(spark, sample_dir)


def test_matches_reference_on_length_boundaries_overlaps_and_edge_cases(
    spark, tmp_path
):
    texts = [
        f"\N{GRINNING FACE}é PassWord' : \"{'x' * 12}\" passwd={'x' * 11} APIKEY:{'0a' * 8}",
        f"token=secret: {'y' * 20} \N{LATIN SMALL LETTER LONG S}ecret={'y' * 20} secret\t={'y' * 20}",
        f"AKIA{'Q' * 13} AKIA{'Q' * 14} AKIAAKIA{'1' * 16}\n{'f' * 15} {'f' * 16}",
        f"{'b' * 16} " * 20_000,
        *corpus.EDGE_CASE_TEXTS,
    ]
    corpus.make_documents_df(spark, dict(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_matches_reference(spark, str(tmp_path))


def test_sliding_window_entropy_matches_brute_force(spark):
    texts = {
        seed: random_string(seed, BASE64_ALPHABET[: 1 + seed], 20 + 3 * seed)
        for seed in range(64)
    }
    entropy_df = corpus.make_documents_df(spark, texts).withColumn(
        "peak", secrets.peak_entropy(F.col("text"), BASE64_ALPHABET, 20)
    )
    expected = {
        doc_id: max(map(corpus.entropy, corpus.shingles(text, 20)))
        for doc_id, text in texts.items()
    }
    assert corpus.collect_by_id(entropy_df, "peak") == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    "each", secrets.CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_detects_random_keys_inside_low_entropy_strings(spark, each):
    padding_char = "A" if "A" in each.alphabet else "a"
    texts = {
        seed: f"é {padding_char * 200}{random_string(seed, each.alphabet, 40)} z"
        for seed in range(200)
    }
    findings = secrets.find_secrets(corpus.make_documents_df(spark, texts)).where(
        F.col("kind") == each.kind
    )
    spans = corpus.collect_by_id(findings, "start", "end")
    assert len(spans) >= 196 and set(spans.values()) == {(2, 242)}


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        BASE64_ALPHABET,
    ],
    ids=["base36", "base32", "base64"],
)
def test_detects_short_random_keys(spark, alphabet):
    lengths = (20, 24, 32, 40)
    # Generate 300 fake keys of each length.
    texts = {
        seed: f"é {random_string(seed, alphabet, lengths[seed % 4])} z"
        for seed in range(1200)
    }
    findings = (
        secrets.find_secrets(corpus.make_documents_df(spark, texts)).dropna().collect()
    )
    full_match_ids = {
        row.doc_id
        for row in findings
        if (row.start, row.end) == (2, 2 + lengths[row.doc_id % 4])
    }
    recall = {
        length: sum(lengths[seed % 4] == length for seed in full_match_ids) / 300
        for length in lengths
    }
    assert min(recall.values()) >= 0.95, recall


def test_allow_list_suppresses_false_positives(spark):
    non_secrets = [
        "QuickBrownFoxJumpsOverLazyDog",
        "src/main/java/QuickZebraFactory_2024",
        "9f3c1d7e-5b2a-4c68-8e01-a4d6f7b39c25",
        "73920184650918273645081927",
        "convertUtf8ToBase64String",
        "x86_64-linux-gnu/libssl3",
        BASE64_ALPHABET,
        f"{random_string(1, BASE64_ALPHABET, 30)}EXAMPLE",
    ]
    docs = corpus.make_documents_df(spark, dict(enumerate(non_secrets)))
    assert secrets.find_secrets(docs).dropna().isEmpty()
    assert (
        secrets.find_secrets(docs, allow_list=())
        .dropna()
        .select("doc_id")
        .distinct()
        .count()
        >= 4
    )


def test_allow_listed_substring_does_not_suppress_adjacent_key(spark):
    templates = [
        "/example/{}",
        "EXAMPLE_CORP_{}",
        "hooks/{}/9f3c1d7e-5b2a-4c68-8e01-a4d6f7b39c25",
        "0123456789{}",
    ]
    texts = {
        seed: templates[seed % 4].format(random_string(seed, BASE64_ALPHABET, 40))
        for seed in range(200)
    }
    findings = secrets.find_secrets(corpus.make_documents_df(spark, texts)).where(
        "kind = 'entropy_base64'"
    )
    assert corpus.collect_by_id(findings, "start", "end") == {
        doc_id: (0, len(text)) for doc_id, text in texts.items()
    }
