"""Five-stage pipeline from raw documents to packed training sequences, with a Parquet table between stages.

Every stage ignores rows with a null ``doc_id`` and columns outside the ``documents`` schema, resolves duplicate ids by
taking the maximum text, processes texts of any length without truncation, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.llm import jobs, language_id, mixing
from studydays.llm.documents import (
    FIELDS,
    deduplicate_by_key,
    read_documents,
    read_labels,
)
from studydays.llm.jaccard_join import similarity_components
from studydays.llm.line_dedup import dedup_lines
from studydays.llm.packing import pack_documents
from studydays.llm.scratch import Scratch, save
from studydays.llm.tokenizing import Vocabulary

MIN_LANGUAGE_SCORE = 0.5
# Fraction of tokens to retain. Without oversampling, the target weights can only be approached by downsampling.
MIX_CORPUS_FRACTION = 2 / 3


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language, breaking exact ties alphabetically.

    Drops documents with null text, no letters or a low-confidence prediction. If there are no language labels to
    train on, all documents containing a letter are kept and labelled ``und``.
    """
    model = language_id.train_language_model(docs)
    predictions = language_id.identify_languages(docs, model, keep=FIELDS)
    should_keep = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.families
        else F.col("text").rlike(r"\p{L}")
    )
    filtered_docs = predictions.where(should_keep)
    return filtered_docs.withColumn("lang", F.col("lang_pred")).select(
        "doc_id", *FIELDS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence by document id and then by position.

    Drops documents that are null, blank or have no lines left.
    """
    deduped_docs = dedup_lines(docs, keep=("lang", "source")).where(
        F.col("n_removed") < F.col("n_lines")
    )
    return deduped_docs.withColumn("n_chars", F.length("text").cast("long")).select(
        "doc_id", *FIELDS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of near-duplicates.

    The Jaccard similarity threshold is 0.75 on five-word shingles. Null and blank texts never match and are kept.
    """
    representatives = similarity_components(docs).where(
        F.col("doc_id") == F.col("component_id")
    )
    return deduplicate_by_key(docs).join(representatives, "doc_id", "left_semi")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to ``MIX_CORPUS_FRACTION`` of the tokens to approximate the target domain weights.

    Sampling rates are capped at 1 to avoid reintroducing duplicates, and a domain too small for its weight is kept in
    full. Identical texts are sampled independently with the same probability; null or empty texts use the probability
    of an average document. Null ratings are ignored in training.
    """
    memberships = mixing.predict_domains(
        docs, jobs.derive_domain_labels(docs, read_labels(spark, sf_dir))
    )
    mixture = mixing.fit_rates(
        memberships,
        {},
        corpus_share=MIX_CORPUS_FRACTION,
        ceilings=jobs.DOMAIN_CEILINGS,
        max_rate=1.0,
    )
    return mixing.sample_documents(docs, mixture).drop("copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents into 1024-token sequences. A null text yields only its end token."""
    return pack_documents(docs, Vocabulary(spark, jobs.VOCABULARY_FILE))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each intermediate table once the next stage has written its output."""
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (final_name, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for name, stage in intermediate_stages:
            previous_docs, docs = docs, scratch.save(stage(spark, docs, sf_dir), name)
            scratch.release(previous_docs)
        return save(final_stage(spark, docs, sf_dir), final_name)
