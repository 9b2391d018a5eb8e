"""Tests that every operator handles duplicate rows, null IDs, extra columns and empty input consistently."""

import pytest
from pyspark.sql import functions as F

from studydays.llm import fingerprints, jobs, language_id, mixing
from studydays.llm.jaccard_join import similarity_components
from studydays.llm.line_dedup import dedup_lines
from studydays.llm.packing import pack_documents
from studydays.llm.quality import evaluate_quality
from studydays.llm.quality_classifier import score_quality, train_quality_model
from studydays.llm.scratch import save
from studydays.llm.secrets import find_secrets
from studydays.llm.suffix_dedup import remove_repeats
from studydays.llm.token_counts import TokenLedger
from studydays.llm.tokenizing import Vocabulary
from studydays.workspace import new_folder_path
from tests.llm import corpus

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "bucket node root count rows row start end length line line_no kept score lang_pred words word hash tokens digest "
    "rate copies domain pick trusted kind match pos col term weight fingerprint spans n_tokens tokenizer rank ids "
    "quality shard"
).split()


def token_totals(docs):
    spark = docs.sparkSession
    ledger = TokenLedger(
        spark,
        new_folder_path(spark, "ledger"),
        [Vocabulary(spark, jobs.VOCABULARY_FILE)],
    )
    ledger.commit(docs, 0)
    return ledger.totals()


def mixed(docs):
    posteriors = mixing.predict_domains(
        docs, docs.select("doc_id", F.col("lang").alias("domain"))
    )
    return mixing.sample_documents(docs, mixing.fit_rates(posteriors, {}, max_steps=4))


def quality_scores(docs):
    labels = docs.select("doc_id", (F.col("lang") == "en").cast("int").alias("quality"))
    return score_quality(docs, train_quality_model(docs, labels))


OPERATORS = {
    "jaccard join": similarity_components,
    "language id": lambda docs: language_id.identify_languages(
        docs, language_id.train_language_model(docs)
    ),
    "suffix dedup": remove_repeats,
    "fingerprints": lambda docs: fingerprints.cluster_fingerprints(
        save(fingerprints.simhash(docs), "fingerprints")
    ),
    "packing": lambda docs: pack_documents(
        docs, Vocabulary(docs.sparkSession, jobs.VOCABULARY_FILE)
    ),
    "mixing": mixed,
    "quality": lambda docs: evaluate_quality(docs, docs.where("lang = 'en'")),
    "token counts": token_totals,
    "line dedup": dedup_lines,
    "secrets": find_secrets,
    "quality classifier": quality_scores,
}


@pytest.fixture(scope="module")
def tidy(spark):
    texts = dict(
        enumerate(
            [
                *corpus.EDGE_CASE_TEXTS,
                *(corpus.generate_text(seed % 3, 70) for seed in range(6)),
            ]
        )
    )
    docs = corpus.make_documents_df(
        spark, texts, lang=lambda doc_id: ("en", "de", None)[doc_id % 3]
    )
    # Deliberately corrupt one document with invalid UTF-8 bytes.
    corrupted_text = F.when(
        F.col("doc_id") == 6, F.lit(b"cut \xc3 off \xff").cast("string")
    ).otherwise(F.col("text"))
    return save(docs.withColumn("text", corrupted_text), "tidy")


@pytest.mark.parametrize("operator", OPERATORS)
def test_ignores_duplicate_rows_null_ids_and_extra_columns(tidy, operator):
    null_id_df = tidy.withColumn("doc_id", F.lit(None))
    truncated_df = tidy.withColumn("text", F.left("text", F.lit(3)))
    dirty_df = (
        tidy.union(tidy)
        .union(null_id_df)
        .union(truncated_df)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("noise")))
    )
    actual, expected = (
        sorted(map(repr, OPERATORS[operator](docs).collect()))
        for docs in (dirty_df, tidy)
    )
    assert expected and actual == expected


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_result(tidy, operator):
    assert OPERATORS[operator](save(tidy.limit(0), "empty")).collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize("n_words", [None, 300_000], ids=["all null", "very long"])
def test_single_document_is_not_dropped(spark, operator, n_words):
    # The digits act as a fake secret.
    text = n_words and f"{corpus.generate_text(0, n_words)} {'1' * 16}"
    result = OPERATORS[operator](
        save(corpus.make_documents_df(spark, {1: text}), "single")
    )
    assert bool(result.collect()) == (operator != "secrets" or text is not None)


def test_rejects_passthrough_columns_that_collide_with_output_columns(tidy):
    with pytest.raises(ValueError, match="n_lines"):
        dedup_lines(tidy.withColumn("n_lines", F.lit(1)), keep=["n_lines"])
    with pytest.raises(ValueError, match="Score"):
        language_id.identify_languages(
            tidy, language_id.train_language_model(tidy.limit(0)), keep=["Score"]
        )
