"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) on hashed character n-grams. A
classifier for two related languages is trained on only those two, so its weights focus on what distinguishes them.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.llm import arrays
from studydays.llm.documents import (
    validate_passthrough_columns,
    count_rows_per_class,
    sample_per_class,
    select_document_texts,
)

UNDETERMINED = "und"

# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

_NGRAM_LENGTHS = (1, 2, 3, 4)
_BLOCK_BYTES = 1 << 17
_SVM_COST = 10.0
_MAX_EPOCHS = 30
# A text on an SVM's margin boundary gets a confidence of 0.98.
_CONFIDENCE_SCALE = 4.0

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, with one row of ``weights`` per pair in ``one_vs_one_pairs``."""

    families: Sequence[tuple[str, ...]]
    weights: np.ndarray
    feature_bits: int


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 1500,
    feature_bits: int = 12,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null or ``und`` label and texts without letters.

    Each class of a binary classifier uses at most ``max_examples`` whole documents, or one per language if that is
    more. Classifiers are fitted in parallel on the executors. A warning is logged for any that does not converge.
    """
    labelled = select_document_texts(docs, "lang").where(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    class_counts = count_rows_per_class(labelled, "lang")
    family_by_language = {
        language: members for members in families.values() for language in members
    }
    observed_families = sorted(
        {
            tuple(
                other
                for other in class_counts
                if other in family_by_language.get(name, [name])
            )
            for name in class_counts
        }
    )
    class_pairs = one_vs_one_pairs(observed_families)
    weights = np.zeros((len(class_pairs), (1 << feature_bits) + 1), np.float32)
    if not class_pairs:
        return LanguageModel(observed_families, weights, feature_bits)

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowercase_table = _build_lowercase_table()
        for block in arrays.rebatch_by_bytes(
            batches, "text", _BLOCK_BYTES, per_row=256
        ):
            vectors = pa.array(
                [
                    row.tobytes()
                    for row in _extract_features(
                        block["text"], lowercase_table, feature_bits
                    )[0]
                ]
            )
            languages, sample_ranks = (
                np.array(block["lang"].to_pylist(), object),
                block["pick"].to_numpy(),
            )
            entries = [
                (classifier_id, sign, row)
                for classifier_id, pair in enumerate(class_pairs)
                for sign, side in zip((1, -1), pair)
                for row in np.flatnonzero(
                    np.isin(languages, side)
                    & (sample_ranks <= max(1, max_examples // len(side)))
                )
            ]
            classifier_id, sign, row = np.array(entries, np.int64).reshape(-1, 3).T
            columns = {
                "machine": classifier_id,
                "sign": sign,
                "doc_id": block["doc_id"].take(row),
                "x": vectors.take(row),
            }
            yield from pa.table(columns).to_batches()

    def fit_classifier(examples: pa.Table) -> pa.Table:
        vectors = [
            np.frombuffer(vector.as_buffer(), np.float32) for vector in examples["x"]
        ]
        order = np.argsort(examples["doc_id"].to_numpy())
        fitted_weights, converged = fit_svm(
            [vectors[index] for index in order],
            examples["sign"].to_numpy()[order].tolist(),
        )
        return pa.table(
            {
                "machine": examples["machine"][:1],
                "weights": [fitted_weights.tobytes()],
                "converged": [converged],
            }
        )

    sample = sample_per_class(labelled, "lang", class_counts, max_examples).repartition(
        "doc_id"
    )
    examples = sample.mapInArrow(
        build_examples, "machine long, sign long, doc_id long, x binary"
    )
    classifiers = examples.groupBy("machine").applyInArrow(
        fit_classifier, "machine long, weights binary, converged boolean"
    )
    for classifier_id, fitted_weights, converged in classifiers.collect():
        weights[classifier_id] = np.frombuffer(fitted_weights, np.float32)
        if not converged:
            _log.warning(
                "Telling %s from %s had not converged after %d epochs.",
                *class_pairs[classifier_id],
                _MAX_EPOCHS
            )
    return LanguageModel(observed_families, weights, feature_bits)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``lang_pred``, a ``score`` from 0 to 1 and the passthrough columns in ``keep`` for each document.

    Predictions use only the document's full text. The score is the predicted family's lowest pairwise confidence
    times that of the predicted language within the family. Ties are broken by margin, then alphabetically. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate and null ids, extra columns and empty tables are handled according to the package conventions.
    Names in ``keep`` that collide with an output column are rejected.
    """
    validate_passthrough_columns(keep, "doc_id", "lang_pred", "score")
    texts = select_document_texts(docs, *(name for name in keep if name != "text"))
    passthrough_columns = ["doc_id", *keep]
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.families, model.weights)
    )
    feature_bits = model.feature_bits

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (families, weights), lowercase_table = (
            broadcast_model.value,
            _build_lowercase_table(),
        )
        for block in arrays.rebatch_by_bytes(
            batches, "text", _BLOCK_BYTES, per_row=256
        ):
            vectors, has_letter = _extract_features(
                block["text"], lowercase_table, feature_bits
            )
            languages, scores = _predict_from_margins(
                vectors.astype(np.float64) @ weights.T, families
            )
            labelled = block.select(passthrough_columns).append_column(
                "lang_pred",
                pa.array(np.where(has_letter, languages, UNDETERMINED), pa.string()),
            )
            yield from labelled.append_column(
                "score", pa.array((scores * has_letter).round(9))
            ).to_batches()

    schema = texts.select(
        *passthrough_columns, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")
    ).schema
    return texts.mapInArrow(predict, schema.toNullable())


def one_vs_one_pairs(
    families: Sequence[tuple[str, ...]],
) -> list[tuple[tuple[str, ...], tuple[str, ...]]]:
    """Return each classifier's two classes: all family pairs, then all language pairs within each family."""
    language_pairs = [
        ((left,), (right,))
        for family in families
        for left, right in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def fit_svm(
    vectors: Sequence[np.ndarray], signs: Sequence[int]
) -> tuple[np.ndarray, bool]:
    """Minimise the regularised hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Return the weights and whether the solver converged.
    """
    weights = np.zeros_like(vectors[0])
    duals = [0.0] * len(signs)
    squared_norms = [float(vector @ vector) for vector in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_delta = 0.0
        for index in rng.permutation(len(signs)).tolist():
            slack = 1 - signs[index] * float(weights @ vectors[index])
            delta = (
                min(max(duals[index] + slack / squared_norms[index], 0.0), _SVM_COST)
                - duals[index]
            )
            if delta:
                duals[index] += delta
                weights += delta * signs[index] * vectors[index]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 0.01:
            return weights, True
    return weights, False


def _predict_from_margins(
    margins: np.ndarray, families: Sequence[tuple[str, ...]]
) -> tuple[np.ndarray, np.ndarray]:
    languages = np.full(len(margins), UNDETERMINED, object)
    if not families:
        return languages, np.zeros(len(margins))
    classifier_margins = iter(margins.T)
    family_indices, scores = _vote(classifier_margins, len(families), len(margins))
    for index, members in enumerate(families):
        member_indices, confidence = _vote(
            classifier_margins, len(members), len(margins)
        )
        in_family = family_indices == index
        languages[in_family] = np.array(members, object)[member_indices[in_family]]
        scores[in_family] *= confidence[in_family]
    return languages, scores


def _vote(
    classifier_margins: Iterator[np.ndarray], n_classes: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Consume one margin array per class pair. Return each row's predicted class and its lowest pairwise confidence."""
    votes = np.zeros((n_classes, n_rows))
    min_confidence = np.ones((n_classes, n_rows))
    for pair in combinations(range(n_classes), 2):
        first_confidence = 0.5 + 0.5 * np.tanh(
            0.5 * _CONFIDENCE_SCALE * next(classifier_margins)
        )
        for class_index, confidence in zip(
            pair, (first_confidence, 1 - first_confidence)
        ):
            votes[class_index] += confidence > 0.5
            min_confidence[class_index] = np.minimum(
                min_confidence[class_index], confidence
            )
    predictions = np.argmax(votes + 0.5 * min_confidence, axis=0)
    return predictions, min_confidence[predictions, np.arange(n_rows)]


def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.zeros(0x110000, np.uint32)
    codes = np.flatnonzero(
        np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))
    ).astype("<u4")
    lowered = pc.utf8_lower(pa.chunked_array([[codes.tobytes().decode("utf-32-le")]]))
    table[codes] = arrays.code_points(lowered)[0]
    return table


def _extract_features(
    texts: pa.ChunkedArray, lowercase_table: np.ndarray, feature_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's features (square roots of n-gram frequencies, then a bias term) and whether it has a letter."""
    code_points, lengths = arrays.code_points(texts)
    padding = max(_NGRAM_LENGTHS) - 1
    padded = np.insert(
        lowercase_table[code_points],
        np.repeat(np.append(0, np.cumsum(lengths)), padding),
        0,
    )
    doc_index = arrays.segment_ids(lengths + padding)
    counts = np.zeros(len(lengths) << feature_bits, np.int64)
    for start in range(0, len(doc_index), 2 * _BLOCK_BYTES):
        row_offsets = (
            doc_index[start : start + 2 * _BLOCK_BYTES].astype(np.int64) << feature_bits
        )
        for width in _NGRAM_LENGTHS:
            hashes = arrays.window_hashes(
                padded[start : start + len(row_offsets) + width - 1], width
            )
            counts += np.bincount(
                row_offsets + (hashes >> np.uint64(64 - feature_bits)).view(np.int64),
                minlength=len(counts),
            )
    counts = counts.reshape(len(lengths), -1).astype(np.float32)
    # N-grams without any letter hash to 0.
    counts[:, 0] = 0
    totals = counts.sum(axis=1, keepdims=True)
    vectors = np.hstack(
        [np.sqrt(counts / np.maximum(totals, 1)), np.full_like(totals, 0.1)]
    )
    return vectors, totals[:, 0] > 0
