"""Tests that the quality classifier follows the published FTRL updates and separates unseen synthetic spam from prose."""

import math
import random
import re
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from studydays.llm import jobs, quality_classifier
from studydays.llm.documents import read_labels
from studydays.llm.quality_classifier import (
    FtrlOptimizer,
    QualityModel,
    ngram_features,
    score_quality,
    train_quality_model,
)
from tests.llm import corpus

# Transformations that turn clean text into low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: [f"{word.upper()}!?" for word in words],
    lambda words: [word for word in words[:6] for _ in range(12)],
    lambda words: [f"{len(word)}{word}~" for word in words],
]


def make_ratings_df(spark, quality_by_id: dict[int, int | None]):
    return spark.createDataFrame(
        list(quality_by_id.items()), "doc_id long, quality int"
    )


def reference_feature_values(text: str) -> list[float]:
    words = [word.encode() for word in corpus.WORD_PATTERN.findall(text)]
    normalized_words = [
        re.sub(rb"[^A-Za-z0-9\x80-\xff]", b"", word).lower() for word in words
    ]
    word_shapes = [
        (
            bytes(sorted(re.sub(rb"[A-Za-z0-9\x80-\xff]", b"", word))),
            *(
                bool(re.search(pattern, word))
                for pattern in (b"[a-z]", b"[A-Z]", b"[0-9]")
            ),
            i > 0 and normalized_words[i] == normalized_words[i - 1],
        )
        for i, word in enumerate(words)
    ]
    ngrams = [
        (*tokens[i : i + n],)
        for tokens in (normalized_words, word_shapes)
        for n in (1, 2)
        for i in range(len(words) - n + 1)
    ]
    return sorted(
        [1, *(math.sqrt(count / len(words)) for count in Counter(ngrams).values())]
    )


def test_ngram_features_match_reference_over_full_text():
    texts = [
        *filter(None, corpus.EDGE_CASE_TEXTS),
        "",
        "A a, a. a1 ,a ... !",
        corpus.generate_text(0, 3000, "de"),
        "ab ba",
    ]
    offsets, buckets, values = ngram_features(pa.chunked_array([texts]), 1 << 32, 2)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert buckets[start] == 0 and sorted(values[start:end]) == pytest.approx(
            reference_feature_values(text)
        )
        assert (
            ngram_features(pa.chunked_array([[text]]), 1 << 32, 2).buckets
            == buckets[start:end]
        ).all()


def test_ftrl_updates_match_per_coordinate_reference():
    rng = random.Random(0)
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.8, l2=0.3)
    state = np.zeros((2, 30))
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.8
            else -(z[i] - math.copysign(0.8, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.3)
        )

    for _ in range(300):
        example = {i: rng.random() for i in rng.sample(range(30), 5)}
        label = int(min(example) < 4)
        optimizer.learn(
            state, np.array(list(example)), np.array(list(example.values())), label
        )
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += (error * x) ** 2
    expected = [compute_weight(i) for i in range(30)]
    assert optimizer.weights(*state) == pytest.approx(expected) and 0 in expected


def test_held_out_accuracy_on_sample_corpus_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = jobs.predicted_quality(spark, sample_dir)
    labels = read_labels(spark, sample_dir)
    held_out_rows = predictions.where("held_out").join(labels, "doc_id").collect()
    assert (
        len(held_out_rows) > 100
        and np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.98
    )

    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_labels = labels.join(predictions, "doc_id").withColumn(
        "quality", F.expr("if(held_out, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = corpus.collect_by_id(predictions, "score")
    assert (
        corpus.collect_by_id(jobs.predicted_quality(spark, str(tmp_path)), "score")
        == scores
    )
    assert scores.keys() == corpus.read_texts(sample_dir).keys()


def test_sharded_training_generalizes_across_languages(spark, monkeypatch, tmp_path):
    def generate_examples(lang: str, doc_ids: range) -> dict[int, str]:
        words = {
            doc_id: corpus.generate_text(doc_id, 60, lang).split() for doc_id in doc_ids
        }
        return {
            doc_id: " ".join(
                words[doc_id]
                if doc_id % 2
                else TEXT_CORRUPTIONS[doc_id % 3](words[doc_id])
            )
            for doc_id in doc_ids
        }

    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_SHARD", 40)
    docs = corpus.make_documents_df(spark, generate_examples("en", range(150)))
    labels = make_ratings_df(spark, {doc_id: doc_id % 2 for doc_id in range(150)})
    model = train_quality_model(docs, labels)
    assert (
        train_quality_model(docs.repartition(7), labels.repartition(2)).weights
        == model.weights
    ).all()

    model.write(spark, f"{tmp_path}/model")
    held_out_texts = generate_examples("fr", range(200, 260)) | {
        0: f"{corpus.generate_text(1, 3000)} {'SPAM!? ' * 300_000}"
    }
    loaded_model = QualityModel.read(spark, f"{tmp_path}/model")
    scores = corpus.collect_by_id(
        score_quality(corpus.make_documents_df(spark, held_out_texts), loaded_model),
        "score",
    )
    assert {doc_id: round(score) for doc_id, score in scores.items()} == {
        doc_id: doc_id % 2 for doc_id in held_out_texts
    }


def test_intercept_corrects_for_downsampling(spark):
    docs = corpus.make_documents_df(
        spark, {doc_id: [None, "", " \n"][doc_id % 3] for doc_id in range(1000)}
    )
    labels = make_ratings_df(
        spark, {doc_id: int(doc_id >= 100) for doc_id in range(1000)}
    )
    model = train_quality_model(
        docs, labels, max_examples=100, learner=FtrlOptimizer(alpha=0.1)
    )
    (score,) = set(corpus.collect_by_id(score_quality(docs, model), "score").values())
    assert score == pytest.approx(0.9, abs=0.01)


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = corpus.make_documents_df(spark, dict(enumerate(corpus.EDGE_CASE_TEXTS)))
    model = train_quality_model(
        docs, make_ratings_df(spark, {0: None, 1: 7, None: 1, 999: 0})
    )
    assert set(corpus.collect_by_id(score_quality(docs, model), "score").values()) == {
        0.5
    }
