"""Jobs that run the corpus operators on a directory with the ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.llm import (
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    packing,
    quality,
    secrets,
    suffix_dedup,
)
from studydays.llm.clustering import cluster_vectors
from studydays.llm.documents import deduplicate_by_key, read_documents, read_labels
from studydays.llm.embeddings import read_embeddings
from studydays.llm.quality_classifier import score_quality, train_quality_model
from studydays.llm.tokenizing import Vocabulary

VOCABULARY_FILE = "byte_bpe_50k.json"

LOW_QUALITY = "low_quality"
# Cap low-quality text at this share of the mix; the remainder is split among the languages.
DOMAIN_CEILINGS = {LOW_QUALITY: 0.05}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard_join.similarity_components(read_documents(spark, data_dir))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte corpus spans, with a digest of the remaining text."""
    deduplicated = suffix_dedup.remove_repeats(read_documents(spark, data_dir))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.dedup_lines(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the quarter marked ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and a checksum of its token ids."""
    packed = packing.pack_documents(
        read_documents(spark, data_dir),
        Vocabulary(spark, VOCABULARY_FILE, tokenizer_dir),
    )
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source, domain posteriors, sampling rate and sampled copies for a corpus-sized mix."""
    docs = read_documents(spark, data_dir)
    memberships = mixing.predict_domains(
        docs, derive_domain_labels(docs, read_labels(spark, data_dir)), keep=["source"]
    )
    return mixing.fit_rates(memberships, {}, ceilings=DOMAIN_CEILINGS).rates


def derive_domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's ``domain``: its language if it is high quality, otherwise ``low_quality``."""
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    return (
        docs.select("doc_id", "lang")
        .join(labels, "doc_id")
        .select("doc_id", domain.alias("domain"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each document, using those labelled high quality and not toxic as the trusted set."""
    trusted = read_labels(spark, data_dir).where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return quality.evaluate_quality(read_documents(spark, data_dir), trusted)


def predicted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, excluding the labels of the third marked ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(
        docs, train_quality_model(docs, read_labels(spark, data_dir).where(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of eight clusters after ten iterations, with per-cluster and total inertia."""
    result = cluster_vectors(
        read_embeddings(spark, data_dir),
        k=8,
        dimensions=64,
        iterations=10,
        scale=1024,
        seed=3,
    )
    inertia = F.lit(result.inertia).cast("long").alias("inertia")
    assignments = result.assignments.join(F.broadcast(result.clusters), "cluster")
    return assignments.select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected secrets as ``kind:start:end``, with counts and a digest of fixed-pattern matches."""
    docs = read_documents(spark, data_dir)
    kinds = [
        *secrets.PATTERNS,
        *(char_class.kind for char_class in secrets.CHARACTER_CLASSES),
    ]
    kind_order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    span = F.struct(
        "start", kind_order, F.concat_ws(":", "kind", "start", "end").alias("label")
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    findings = (
        deduplicate_by_key(docs)
        .select("doc_id")
        .join(secrets.find_secrets(docs), "doc_id", "left")
    )
    return findings.groupBy("doc_id").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ),
        F.sha2(
            format_spans(F.when(F.col("kind").isin(*secrets.PATTERNS), span)), 256
        ).alias("base_sha256"),
        format_spans(F.when(F.col("kind").isNotNull(), span)).alias("spans"),
    )
