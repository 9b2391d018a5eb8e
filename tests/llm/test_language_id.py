"""Tests that language identification is accurate on held-out documents and depends only on their text."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from studydays.llm import jobs, language_id
from studydays.llm.documents import read_documents
from tests.llm import corpus

LANGUAGES = sorted(corpus.SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        doc_id: corpus.generate_text(doc_id, 60, LANGUAGES[doc_id % 4])
        for doc_id in range(200)
    }
    return language_id.train_language_model(
        corpus.make_documents_df(
            spark, texts, lang=lambda doc_id: LANGUAGES[doc_id % 4]
        )
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    rows = (
        jobs.predicted_languages(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99


def test_one_vs_one_pairs_compare_families_before_languages(model):
    assert language_id.one_vs_one_pairs(model.families) == [
        (("de", "en"), ("es", "fr")),
        (("de",), ("en",)),
        (("es",), ("fr",)),
    ]


def test_prediction_uses_full_text_and_ignores_metadata(spark, model):
    mostly_spanish = (
        f"{corpus.generate_text(1, 3000, 'de')} {corpus.generate_text(2, 60_000, 'es')}"
    )
    texts = {
        1: mostly_spanish,
        2: mostly_spanish,
        3: corpus.generate_text(3, 30, "fr").upper(),
    }
    docs = corpus.make_documents_df(
        spark, texts, lang=lambda doc_id: LANGUAGES[doc_id], source=str
    )
    actual = corpus.collect_by_id(
        language_id.identify_languages(docs, model), "lang_pred", "score"
    )
    assert actual[1] == actual[2] and (actual[1][0], actual[3][0]) == ("es", "fr")


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = dict(
        enumerate(
            [
                *corpus.EDGE_CASE_TEXTS,
                "中",
                "\N{SUPERSCRIPT TWO}_\N{COMBINING ACUTE ACCENT}",
            ]
        )
    )
    actual = corpus.collect_by_id(
        language_id.identify_languages(corpus.make_documents_df(spark, texts), model),
        "lang_pred",
        "score",
    )
    for doc_id, text in texts.items():
        assert (
            actual[doc_id][0] in LANGUAGES
            if any(map(str.isalpha, text or ""))
            else actual[doc_id] == ("und", 0.0)
        )


def test_classifies_similar_dialects_and_languages_without_a_family(spark):
    def generate_dialect_text(doc_id: int) -> str:
        return corpus.generate_text(
            doc_id, 80, "fr" if doc_id % 4 == 3 else "en"
        ).replace("wh", ("wh", "hv", "kv", "")[doc_id % 4])

    docs = corpus.make_documents_df(
        spark,
        {doc_id: generate_dialect_text(doc_id) for doc_id in range(600)},
        lang=lambda doc_id: "abcd"[doc_id % 4],
    )
    dialect_model = language_id.train_language_model(
        docs.where("doc_id < 400"), {"close": "abc"}, max_examples=60
    )
    predictions = language_id.identify_languages(
        docs.where("doc_id >= 400"), dialect_model, keep=["lang"]
    )
    assert dialect_model.families == [("a", "b", "c"), ("d",)]
    assert predictions.where(F.col("lang") != F.col("lang_pred")).count() <= 2


@pytest.mark.parametrize("label, expected", [(None, "und"), ("en", "en")])
def test_training_with_fewer_than_two_languages(spark, label, expected):
    docs = corpus.make_documents_df(spark, {1: "some words"}, lang=lambda doc_id: label)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs)
    )
    assert corpus.collect_by_id(predictions, "lang_pred") == {1: expected}


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    predictions = jobs.predicted_languages(spark, sample_dir)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").join(
        predictions.select("doc_id", "held_out"), "doc_id"
    )
    docs.selectExpr("doc_id", "text", "if(held_out, 'xx', lang) AS lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_predictions = jobs.predicted_languages(spark, str(tmp_path))
    assert corpus.collect_by_id(rerun_predictions, "lang_pred") == corpus.collect_by_id(
        predictions, "lang_pred"
    )
    assert corpus.collect_by_id(rerun_predictions, "score") == pytest.approx(
        corpus.collect_by_id(predictions, "score")
    )
