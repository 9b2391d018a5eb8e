"""Tests that each pipeline stage correctly processes the output of the previous stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from studydays.llm.documents import read_documents, read_labels, deterministic_uniform
from studydays.llm.scratch import save
from tests.llm import corpus


def test_stage_outputs_on_sample_corpus(spark, sample_dir):
    stage_dfs = [read_documents(spark, sample_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(save(stage(spark, stage_dfs[-1], sample_dir), name))
    for df in stage_dfs[1:-1]:
        assert (
            df.dtypes == stage_dfs[0].dtypes
            and df.where("n_chars != length(text)").isEmpty()
        )
    raw, language_filtered, line_deduped, doc_deduped, sampled = (
        corpus.collect_by_id(df, "text") for df in stage_dfs[:-1]
    )

    high_quality = corpus.collect_by_id(
        read_labels(spark, sample_dir).where("quality = 1"), "quality"
    )
    assert (
        high_quality.keys() <= language_filtered.keys()
        and language_filtered.items() <= raw.items()
    )
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines)) and all(map(str.strip, line_deduped.values()))
    shingle_sets = {
        doc_id: set(map(hash, corpus.word_shingles(text)))
        for doc_id, text in line_deduped.items()
    }
    roots = corpus.reference_similarity_components(shingle_sets, 75)
    assert doc_deduped == {doc_id: line_deduped[doc_id] for doc_id in roots.values()}
    assert sampled.items() < doc_deduped.items()
    english_fractions = [
        df.where("lang = 'en'").count() / df.count() for df in stage_dfs[3:5]
    ]
    assert english_fractions[0] > 0.55 and english_fractions[1] < 0.5
    assert {row.doc_id for row in stage_dfs[-1].collect()} == sampled.keys()


def test_drops_near_duplicate_documents_with_different_lines(spark, sample_dir):
    text = corpus.generate_text(0, 200)
    docs = corpus.make_documents_df(
        spark,
        {
            5: text.replace(" ", "\n"),
            9: corpus.apply_random_edits(text, 1, 2).upper(),
            7: "other",
        },
    )
    assert corpus.collect_by_id(
        corpus_pipeline.drop_near_duplicates(spark, docs, sample_dir), "text"
    ).keys() == {5, 7}


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_end_to_end_on_dirty_and_empty_input(spark, tmp_path, n_rows):
    texts = dict(
        enumerate(
            [
                *corpus.EDGE_CASE_TEXTS,
                *(
                    corpus.generate_text(seed, 80, ("en", "fr")[seed % 2])
                    for seed in range(40)
                ),
            ]
        )
    )
    docs = corpus.make_documents_df(
        spark,
        texts,
        lang=lambda doc_id: ("en", "fr")[doc_id % 2] if doc_id > 15 else None,
    )
    dirty_df = (
        docs.union(docs)
        .union(docs.withColumn("doc_id", F.lit(None)))
        .withColumn("score", F.lit("noise"))
    )
    dirty_df.limit(n_rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = dirty_df.selectExpr(
        "doc_id", "nullif(1, doc_id % 5) AS quality", "int(NULL) AS toxic"
    )
    labels.limit(n_rows).write.parquet(f"{tmp_path}/labels.parquet")
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert (len(packed_doc_ids) > 20) == bool(n_rows) and all(
        any(map(str.isalpha, texts[doc_id])) for doc_id in packed_doc_ids
    )


def test_language_filter_retains_alphabetic_texts_in_unlabeled_corpus(
    spark, sample_dir
):
    texts = {1: corpus.generate_text(1, 50), 2: "123", 3: None}
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, corpus.make_documents_df(spark, texts), sample_dir
    )
    assert corpus.collect_by_id(filtered_df, "text", "lang") == {1: (texts[1], "und")}


@pytest.mark.parametrize(
    "name, gone",
    [
        ("language_id", {0, 1}),
        ("line_dedup", {0, 1, 4}),
        ("near_duplicates", {4}),
        ("mixing", None),
        ("packing", ()),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_texts(
    spark, tmp_path, name, gone
):
    texts = dict(
        enumerate(
            [
                None,
                "",
                corpus.generate_text(0, 200_000),
                *[corpus.generate_text(1, 80)] * 2,
                corpus.generate_text(2, 80, "fr"),
            ]
        )
    )
    docs = corpus.make_documents_df(
        spark, texts, lang=lambda doc_id: "fr" if doc_id == 5 else "en"
    )
    dirty_df = (
        docs.union(docs)
        .union(docs.withColumn("doc_id", F.lit(None)))
        .withColumn("score", F.lit("noise"))
    )
    docs.selectExpr("doc_id", "int(NULL) AS quality", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    if gone is None:
        gone = {
            row.doc_id
            for row in docs.where(
                deterministic_uniform(0) + corpus_pipeline.MIX_CORPUS_FRACTION < 1
            ).collect()
        }
    rows = dict(corpus_pipeline.STAGES)[name](
        spark, save(dirty_df, "messy"), str(tmp_path)
    ).collect()
    assert {row.doc_id for row in rows} == texts.keys() - set(gone)
    assert name == "packing" or sorted((row.doc_id, row.text) for row in rows) == [
        (doc_id, text) for doc_id, text in texts.items() if doc_id not in gone
    ]
