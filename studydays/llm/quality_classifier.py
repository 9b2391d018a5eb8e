"""Quality classifier: logistic regression on hashed word n-grams, trained with Follow the Regularised Leader (FTRL).

Each word yields two features. The normalised token captures the topic. The word shape (case, punctuation and whether
it repeats the previous word) generalises to words not seen in the training data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.llm import arrays
from studydays.llm.documents import (
    count_rows_per_class,
    deduplicate_by_key,
    sample_per_class,
    select_document_texts,
    deterministic_uniform,
)
from studydays.llm.scratch import Scratch, save, thrifty

EXAMPLES_PER_SHARD = 2500

_BLOCK_BYTES = 1 << 19
# State deltas are encoded as multiples of 1 / _FIXED_POINT_SCALE so that their sum does not depend on task order.
_FIXED_POINT_SCALE = 1 << 30
_STATE_DELTA_SCHEMA = "bucket long, lead long, square long"


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, linear: np.ndarray, sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss in ``linear`` plus the penalties."""
        soft_thresholded = linear - np.clip(linear, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one example, whose buckets must be distinct.

        The two rows of ``state`` hold the linear terms and the sums of squared gradients.
        """
        linear, sq_sum = state.take(buckets, axis=1)
        weights = self.weights(linear, sq_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sq_sum = sq_sum + gradient**2
        state[0, buckets] = (
            linear
            + gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(sq_sum)) / self.alpha * weights
        )
        state[1, buckets] = new_sq_sum


@dataclass(frozen=True)
class QualityModel:
    """One weight per hash bucket, for n-grams of up to ``max_words`` words. Bucket 0 is reserved for the intercept."""

    weights: np.ndarray
    max_words: int

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new single-row Parquet table."""
        table = pa.table({"weights": [self.weights], "max_words": [self.max_words]})
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "QualityModel":
        row = spark.read.parquet(path).first()
        return cls(np.array(row.weights), row.max_words)


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format: row i is the slice ``offsets[i]:offsets[i + 1]`` of ``buckets`` and ``values``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    n_buckets: int = 1 << 18,
    max_words: int = 2,
    epochs: int = 3,
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a classifier for ``labels.quality`` (0 or 1) on up to ``max_examples`` full documents per class.

    Examples are split into shards. In each epoch, every shard is trained from the same starting state and the
    resulting deltas are averaged. The intercept is then corrected for any difference in class sampling rates. The
    model does not depend on the order or partitioning of the input.

    Null or invalid labels and labels without a matching document are ignored. If a document has several labels, the
    maximum is used. With no usable labels, all weights are 0. Duplicate and null ids and extra columns follow the
    package conventions.
    """
    if min(max_examples, n_buckets - 1, max_words, epochs) < 1:
        raise ValueError(
            "max_examples, max_words and epochs must be at least 1, and n_buckets at least 2."
        )
    texts = select_document_texts(docs)
    state = np.zeros((2, n_buckets))
    labelled = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("quality")
    )
    with Scratch(docs.sparkSession) as scratch:
        labelled = deduplicate_by_key(
            scratch.save(labelled.join(texts, "doc_id", "left_semi"), "ratings"),
            ["quality"],
        )
        class_sizes = count_rows_per_class(labelled, "quality")
        sample_sizes = {
            label: min(size, max_examples) for label, size in class_sizes.items()
        }
        if n_shards := math.ceil(sum(sample_sizes.values()) / EXAMPLES_PER_SHARD):
            sample = sample_per_class(labelled, "quality", class_sizes, max_examples)
            shard_assignments = sample.select(
                "doc_id", "quality", (F.col("pick") % n_shards).alias("shard")
            )
            examples = scratch.save(
                texts.join(F.broadcast(shard_assignments), "doc_id"), "examples"
            )
            for epoch in range(epochs):
                state = (
                    state
                    + _sum_state_deltas(
                        examples, n_shards, epoch, state, learner, max_words
                    )
                    / n_shards
                )
    weights = learner.weights(*state)
    if len(class_sizes) == 2:
        weights[0] += math.log(class_sizes[1] / sample_sizes[1]) - math.log(
            class_sizes[0] / sample_sizes[0]
        )
    return QualityModel(weights, max_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return a ``score`` per ``doc_id``: the probability that its full text has quality 1. Texts are not shuffled.

    Identical texts get identical scores. Texts that are null, empty or have no words are scored by the intercept
    alone. Duplicate and null ids, extra columns and empty tables follow the package conventions.
    """
    return save(
        select_document_texts(docs).mapInArrow(
            partial(_score_batches, model), "doc_id long, score double"
        ),
        "quality-scores",
    )


def ngram_features(
    texts: pa.ChunkedArray, n_buckets: int, max_words: int
) -> SparseRows:
    """Extract hashed token and word-shape n-grams from each text, weighted by sqrt(count / number of words).

    This makes the vector norm nearly independent of text length. Every row starts with bucket 0, set to 1.
    """
    word_features, word_counts = _hash_word_features(texts)
    keys = [np.arange(len(texts)) * n_buckets]
    for ngram_size in range(1, min(max_words, word_counts.max()) + 1):
        starts = arrays.window_starts(word_counts, ngram_size)
        key_offsets = np.repeat(
            keys[0] + 1, arrays.window_counts(word_counts, ngram_size)
        )
        for word_hashes in word_features:
            hashes = arrays.window_hashes(word_hashes, ngram_size)[starts] >> np.uint64(
                32
            )
            keys.append(
                key_offsets
                + (hashes * np.uint64(n_buckets - 1) >> np.uint64(32)).astype(np.int64)
            )
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts, counts = arrays.run_starts_and_lengths(
        arrays.run_start_mask(sorted_keys)
    )
    row_ids, buckets = np.divmod(sorted_keys[run_starts], n_buckets)
    values = np.sqrt(counts / np.where(buckets > 0, word_counts[row_ids], 1))
    return SparseRows(
        np.append(np.flatnonzero(buckets == 0), len(buckets)), buckets, values
    )


def _hash_word_features(
    texts: pa.ChunkedArray,
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return the token hash and shape hash of each word, and the word count of each text.

    Words are split on ASCII whitespace. Tokens are normalised by removing ASCII punctuation and lowercasing A-Z.
    """
    data, lengths = arrays.utf8_bytes(texts)
    in_word = (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    is_word_start = in_word & arrays.run_start_mask(in_word)
    text_starts = arrays.segment_offsets(lengths)[lengths > 0]
    is_word_start[text_starts] = in_word[text_starts]
    word_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_word_start), np.cumsum(lengths)), prepend=0
    )
    chars, (starts, word_lengths) = data[in_word], arrays.run_starts_and_lengths(
        is_word_start[in_word]
    )

    is_upper = _in_char_range(chars, "A", "Z")
    is_digit = _in_char_range(chars, "0", "9")
    is_lower = _in_char_range(chars, "a", "z")
    is_token_char = is_upper | is_lower | is_digit | (chars > 127)
    token_char_cumsum = np.cumsum(is_token_char, dtype=np.int32)
    positions = token_char_cumsum - np.repeat(
        token_char_cumsum[starts] - is_token_char[starts], word_lengths
    )
    multipliers = arrays.mix64(
        np.arange(max(positions.max(initial=0) + 1, 256))
    ) | np.uint64(1)
    lowercased = (chars + is_upper * np.uint8(32)) * is_token_char
    token_hashes = arrays.mix64(
        np.add.reduceat(multipliers[positions] * lowercased, starts)
    )

    punctuation_hashes = np.add.reduceat(multipliers[chars] * ~is_token_char, starts)
    char_flags = np.bitwise_or.reduceat(
        is_lower * np.uint8(2) + is_upper * np.uint8(4) + is_digit * np.uint8(8), starts
    )
    is_repeat = ~arrays.run_start_mask(token_hashes, arrays.segment_ids(word_counts))
    return (
        token_hashes,
        arrays.mix64(arrays.mix64(punctuation_hashes) + char_flags + is_repeat),
    ), word_counts


def _in_char_range(chars: np.ndarray, first: str, last: str) -> np.ndarray:
    return chars - np.uint8(ord(first)) <= ord(last) - ord(first)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sum_state_deltas(
    examples: DataFrame,
    n_shards: int,
    epoch: int,
    state: np.ndarray,
    learner: FtrlOptimizer,
    max_words: int,
) -> np.ndarray:
    """Train on each shard once, in an order seeded by ``epoch``, and return the sum of the state deltas."""
    shards = examples.repartition(4 * n_shards, "shard").sortWithinPartitions(
        "shard", deterministic_uniform(epoch), "doc_id"
    )
    deltas = shards.mapInArrow(
        partial(_train_shards, state, learner, max_words), _STATE_DELTA_SCHEMA
    )
    with thrifty(examples.sparkSession):
        buckets, *sums = (
            column.to_numpy()
            for column in deltas.groupBy("bucket").sum("lead", "square").toArrow()
        )
    total_delta = np.zeros_like(state)
    total_delta[:, buckets] = sums
    return total_delta / _FIXED_POINT_SCALE


def _train_shards(
    start: np.ndarray,
    learner: FtrlOptimizer,
    max_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_examples() -> Iterator[tuple]:
        for block in arrays.rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            offsets, buckets, values = ngram_features(
                block["text"], start.shape[1], max_words
            )
            for shard, label, span in zip(
                block["shard"].to_pylist(),
                block["quality"].to_pylist(),
                pairwise(offsets),
            ):
                yield shard, buckets[slice(*span)], values[slice(*span)], label

    for _, shard_examples in groupby(iter_examples(), key=lambda example: example[0]):
        state = start.copy()
        for _, *example in shard_examples:
            learner.learn(state, *example)
        delta = np.rint((state - start) * _FIXED_POINT_SCALE).astype(np.int64)
        updated_buckets = np.flatnonzero(delta.any(axis=0))
        yield pa.record_batch(
            [updated_buckets, *delta[:, updated_buckets]], ["bucket", "lead", "square"]
        )


def _score_batches(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        offsets, buckets, values = ngram_features(
            block["text"], len(model.weights), model.max_words
        )
        logits = np.add.reduceat(model.weights[buckets] * values, offsets[:-1])
        yield pa.record_batch(
            [block["doc_id"].combine_chunks(), _sigmoid(logits)], ["doc_id", "score"]
        )
