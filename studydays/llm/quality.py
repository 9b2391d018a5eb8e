"""Quality filtering with per-document heuristics and a likelihood ratio between trusted documents and the corpus.

The ratio is the importance weight from Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), normalised by text length and thresholded instead of being used for sampling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.llm.documents import NOT_SPACE, let, select_document_texts, split_words
from studydays.llm.scratch import Scratch, save

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"

# Above this many trusted ids, fall back to a shuffle join. The result is the same.
MAX_BROADCAST_IDS = 1_000_000

# Sum log ratios as fixed-point integers so that filtering does not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def evaluate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.1,
    num_stddevs: float = 3.5,
    n_buckets: int = 1 << 16,
) -> DataFrame:
    """Return the ``compute_quality_heuristics`` columns, ``log_ratio`` and a ``kept`` flag for each document.

    A document is kept if it passes the heuristics and its ratio is at or above ``threshold``. Ratios have high
    variance when the trusted set is small, so the threshold is capped at ``num_stddevs`` standard deviations below
    the trusted mean. Null and empty texts fail the heuristics. With no trusted documents every ratio is 0.
    Duplicate and null ids, extra columns and empty tables follow the package conventions.
    """
    texts = select_document_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        ratios = save(
            _compute_log_ratios(texts, trusted, n_buckets, scratch), "log-ratios"
        )
    lower_bound = F.round(F.avg("log_ratio") - num_stddevs * F.stddev("log_ratio"), 3)
    threshold = (
        ratios.where("trusted").agg(F.least(lower_bound, F.lit(threshold))).first()[0]
    )

    stats = compute_quality_heuristics(texts)
    log_ratio = F.coalesce("log_ratio", F.lit(0.0))
    is_kept = ~F.col("base_failed") & (log_ratio >= threshold)
    return stats.join(ratios, "doc_id", "left").select(
        *stats.columns, is_kept.alias("kept"), log_ratio.alias("log_ratio")
    )


def compute_quality_heuristics(texts: DataFrame) -> DataFrame:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams.

    ``base_failed`` flags texts that are too short or too repetitive.
    """
    tokenized = texts.select("doc_id", "text", split_words("text").alias("words"))
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_trigram_words(F.col("words")),
    }
    stats = tokenized.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""
    n_trigrams = F.size(tokens) - 2
    shifted_tokens = [
        F.slice(tokens, shift + 1, n_trigrams).alias(name)
        for shift, name in enumerate("abc")
    ]
    sorted_trigrams = F.sort_array(
        F.arrays_zip(*shifted_tokens, F.sequence(F.lit(1), n_trigrams).alias("at"))
    )

    def count_covered_words(trigrams: Column) -> Column:
        def equals(left: Column, right: Column) -> Column:
            return (
                (left["c"] == right["c"])
                & (left["b"] == right["b"])
                & (left["a"] == right["a"])
            )

        repeated = F.filter(
            trigrams,
            lambda x, i: equals(x, F.get(trigrams, i - 1))
            | equals(x, F.get(trigrams, i + 1)),
        )
        positions = F.transform(
            repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return F.when(n_trigrams > 1, let(sorted_trigrams, count_covered_words)).otherwise(
        0
    )


def _compute_log_ratios(
    texts: DataFrame, trusted: DataFrame, n_buckets: int, scratch: Scratch
) -> DataFrame:
    """Compute the mean log(p_trusted / p_corpus) over the hashed unigrams and bigrams of each text that has words.

    The corpus multinomial is estimated from all documents, the trusted one from those whose id is in ``trusted``.
    The table of ``n_buckets`` weights is broadcast. So are the trusted ids, up to ``MAX_BROADCAST_IDS``; above that,
    the texts are shuffled once.
    """
    ids = scratch.save(
        trusted.select("doc_id").dropna().distinct().withColumn("trusted", F.lit(True)),
        "trusted-ids",
    )
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)

    def flag_trusted(df: DataFrame) -> DataFrame:
        return df.join(ids, "doc_id", "left").fillna({"trusted": False})

    ngrams = _explode_hashed_ngrams(flag_trusted(texts), "trusted", n_buckets)
    counts = ngrams.groupBy("bucket").agg(
        F.count("*").alias("in_corpus"), F.count_if("trusted").alias("in_trusted")
    )
    counts = scratch.save(counts, "gram-counts")
    trusted_share = (
        counts.agg(F.try_divide(F.sum("in_trusted"), F.sum("in_corpus"))).first()[0]
        or 0.0
    )

    # Leave-one-out counts exclude the occurrence being scored, and add-one smoothing makes rare n-grams neutral.
    def log_weight(self_count: int) -> Column:
        observed = F.greatest(F.col("in_trusted") - self_count, F.lit(0))
        return F.round(
            _FIXED_POINT_SCALE
            * F.log((observed + 1) / (trusted_share * (F.col("in_corpus") - 1) + 1))
        ).cast("long")

    weights = counts.select(
        "bucket", log_weight(1).alias("if_trusted"), log_weight(0).alias("if_other")
    )
    weight_sum = F.when(F.col("trusted"), F.col("if_trusted")).otherwise(
        F.col("if_other")
    )
    by_doc = (
        _explode_hashed_ngrams(texts, "doc_id", n_buckets)
        .join(F.broadcast(weights), "bucket")
        .groupBy("doc_id")
    )
    sums = by_doc.agg(
        *(F.sum(name).alias(name) for name in ("if_trusted", "if_other")),
        F.count("*").alias("n_grams"),
    )
    return flag_trusted(sums).select(
        "doc_id",
        "trusted",
        (weight_sum / F.col("n_grams") / _FIXED_POINT_SCALE).alias("log_ratio"),
    )


def _explode_hashed_ngrams(
    texts: DataFrame, passthrough_col: str, n_buckets: int
) -> DataFrame:
    """Return one row per hashed unigram and bigram. The last word is paired with an end-of-text marker."""
    tokenized = texts.select(passthrough_col, split_words("text").alias("word"))
    next_words = F.slice("word", 2, F.size("word")).alias("following")
    bigrams = tokenized.select(
        passthrough_col, F.inline(F.arrays_zip("word", next_words))
    )
    hashes = F.array(
        F.xxhash64("word"), F.xxhash64("word", F.coalesce("following", F.lit(" ")))
    )
    ngrams = bigrams.select(passthrough_col, F.explode(hashes).alias("hash"))
    return ngrams.select(
        passthrough_col, F.pmod("hash", F.lit(n_buckets)).alias("bucket")
    )
