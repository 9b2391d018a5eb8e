"""Exact hard negative mining for contrastive training, using branch and bound on vectors stored by dimension (BOND).

Each task converts its rows into tiles with one column per dimension. For each anchor, it scans the columns in
descending order of the anchor's component magnitudes. The min and max of the remaining columns bound their
contribution to a score, so rows are pruned as soon as they cannot reach the top k of any requested score window.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydays.llm.embeddings import as_matrix, quantize_embeddings
from studydays.llm.scratch import Scratch, save_parts, thrifty

TILE_COMPONENTS = 1 << 20

_DIMENSIONS_PER_STEP = 8
# Exceeds any possible score between vectors that ``as_matrix`` accepts.
_SCORE_BOUND = 1 << 60

_HIT_COLUMNS = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
_NEGATIVES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Tile:
    """Equal-length vectors stored as ``columns[dimension, row]``, with the per-dimension min and max in ``extremes``."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    extremes: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> "Tile":
        min_dtype = np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
        columns = np.ascontiguousarray(vectors.T, min_dtype)
        return cls(
            ids, labels, columns, np.array([vectors.min(axis=0), vectors.max(axis=0)])
        )


@dataclass(frozen=True)
class _AnchorQuery:
    """An anchor and its score ``windows``, each a row of (lower bound, upper bound, positive id, positive score)."""

    vec_id: int
    label: int
    vector: np.ndarray
    windows: np.ndarray


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    anchors_per_block: int = 2048,
) -> DataFrame:
    """Return the top-scoring rows with a different label, within a score range, for each anchor-positive pair.

    ``is_anchor`` is a predicate on ``vec_id`` and the integer ``label``. A score is the inner product with the anchor,
    with components quantized as floor(scale * x). Rows are ranked by descending score, with ties broken by lowest id.
    An anchor's positives are the top ``n_positives`` other rows with its label. A positive's negatives are the top
    ``n_negatives`` rows with a different label whose score is within ``percent_range`` (inclusive) of the positive's,
    so a positive that scores below 0 has none. The output has one row per negative, with columns ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or embedding, or a null or non-finite component, are dropped. Vectors may have any
    length, including zero; missing components are treated as 0. Duplicate ids resolve to the row with the greatest
    vector, then the greatest label. Extra columns are ignored, and empty input produces an empty result.

    Every anchor is compared with every row. At most ``anchors_per_block`` anchors at a time are sent to the existing
    partitions, so only each task's top rows are shuffled, regardless of how many duplicates a vector has.
    """
    if (
        min(n_positives, n_negatives, anchors_per_block) < 1
        or not 0 <= percent_range[0] < percent_range[1] <= 100
    ):
        raise ValueError(
            "Counts must be at least 1, and percent_range must rise within 0 to 100."
        )
    spark = embeddings.sparkSession
    labelled = embeddings.withColumn("label", F.col("label").cast("long")).dropna(
        subset="label"
    )
    with Scratch(spark) as scratch:
        vectors = scratch.save(quantize_embeddings(labelled, scale, "label"), "vectors")

        def mine_batch(anchors: pa.RecordBatch) -> DataFrame:
            unbounded_windows = dict.fromkeys(
                anchors["vec_id"].to_pylist(), [(-_SCORE_BOUND, _SCORE_BOUND, 0, 0)]
            )
            with thrifty(spark):
                positives = _search_top_k(
                    vectors,
                    _build_anchor_queries(anchors, unbounded_windows),
                    n_positives,
                    same_label=True,
                ).collect()
            windows = {}
            for positive in positives:
                low = -(-percent_range[0] * positive.score // 100)
                high = percent_range[1] * positive.score // 100
                if low <= high:
                    windows.setdefault(positive.anchor_id, []).append(
                        (low, high, positive.vec_id, positive.score)
                    )
            negatives = _search_top_k(
                vectors,
                _build_anchor_queries(anchors, windows),
                n_negatives,
                same_label=False,
            )
            return negatives.withColumnsRenamed(
                {"vec_id": "negative_id", "score": "negative_score"}
            )

        anchor_batches = _iter_anchor_batches(
            scratch.save(vectors.where(is_anchor), "anchors"), anchors_per_block
        )
        return save_parts(
            spark, map(mine_batch, anchor_batches), _NEGATIVES_SCHEMA, "hard-negatives"
        )


def scan_tile(
    tile: Tile,
    query: np.ndarray,
    eligible: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate rows and their partial scores, initially and after each block of dimensions.

    The final scores are exact. Among the rows in the ``eligible`` mask, the final candidates include the top ``k``
    of each score window from ``lows`` to ``highs``, plus any ties.
    """
    query = query[: len(tile.columns)]
    order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
    min_terms, max_terms = np.sort(
        query[order] * tile.extremes[:, order], axis=0
    ).tolist()
    remaining_min = sum(min_terms)
    remaining_max = sum(max_terms)
    rows = np.flatnonzero(eligible)
    lows = lows[:, None].copy()
    highs = highs[:, None]
    scores = np.zeros(len(rows), np.int64)
    yield rows, scores
    for start in range(0, len(order), _DIMENSIONS_PER_STEP):
        if not len(rows):
            return
        step = slice(start, start + _DIMENSIONS_PER_STEP)
        scores = scores + np.einsum(
            "i,ij->j",
            query[order[step]],
            _read_submatrix(tile.columns, order[step], rows),
        )
        remaining_min = remaining_min - sum(min_terms[step])
        remaining_max = remaining_max - sum(max_terms[step])
        if remaining_max - remaining_min <= (highs - lows).max():
            # Once k rows are guaranteed to fall in a window, raise its lower bound to prune rows that must score lower.
            is_guaranteed = (scores >= lows - remaining_min) & (
                scores <= highs - remaining_max
            )
            for window in np.flatnonzero(np.count_nonzero(is_guaranteed, axis=1) >= k):
                lows[window] = (
                    np.partition(scores[is_guaranteed[window]], -k)[-k] + remaining_min
                )
        is_candidate = (
            (scores >= lows - remaining_max) & (scores <= highs - remaining_min)
        ).any(axis=0)
        if not is_candidate.all():
            rows = rows[is_candidate]
            scores = scores[is_candidate]
        yield rows, scores


def _read_submatrix(
    columns: np.ndarray, dimensions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Select the given dimensions and rows. With many rows, copying whole columns is faster than indexing cells."""
    if 16 * len(rows) > columns.shape[1]:
        return columns[dimensions].take(rows, axis=1)
    return columns[dimensions[:, None], rows]


class _TopKTracker:
    """Track the top ``k`` rows per score window of a query. A full window's lower bound rises to its k-th score."""

    def __init__(self, query: _AnchorQuery, k: int):
        self._probe, self._k = query, k
        self._lows = query.windows[:, 0]
        self._highs = query.windows[:, 1]
        self._ids = self._scores = np.zeros(0, np.int64)

    def meet(self, tile: Tile, same_label: bool) -> None:
        query = self._probe
        eligible = ((tile.labels == query.label) == same_label) & (
            tile.ids != query.vec_id
        )
        *_, (rows, scores) = scan_tile(
            tile, query.vector, eligible, self._lows, self._highs, self._k
        )
        if len(rows):
            ids = np.append(self._ids, tile.ids[rows])
            scores = np.append(self._scores, scores)
            order = np.lexsort((ids, -scores))
            is_top_k = self._leading(scores[order])
            min_scores = np.where(is_top_k, scores[order], _SCORE_BOUND).min(axis=1)
            self._lows = np.where(
                is_top_k.sum(axis=1) == self._k, min_scores, self._lows
            )
            top_indices = order[is_top_k.any(axis=0)]
            self._ids, self._scores = ids[top_indices], scores[top_indices]

    def hits(self) -> np.ndarray:
        """Return an array with one row per field in ``_HIT_COLUMNS`` and one column per top-k hit of each window."""
        window, row = np.nonzero(self._leading(self._scores))
        anchor_ids = np.full(len(row), self._probe.vec_id)
        return np.vstack(
            [
                anchor_ids,
                self._probe.windows[window, 2:].T,
                self._ids[row],
                self._scores[row],
            ]
        )

    def _leading(self, scores: np.ndarray) -> np.ndarray:
        in_window = (self._lows[:, None] <= scores) & (scores <= self._highs[:, None])
        return in_window & (in_window.cumsum(axis=1) <= self._k)


def _iter_anchor_batches(anchors: DataFrame, size: int) -> Iterator[pa.RecordBatch]:
    """Yield all anchors in batches of at most ``size``, collecting hash buckets of a slightly smaller expected size."""
    n_buckets = math.ceil(1.1 * anchors.count() / size)
    for bucket in range(n_buckets):
        table = anchors.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)) == bucket
        ).toArrow()
        yield from table.combine_chunks().to_batches(size)


def _build_anchor_queries(
    anchors: pa.RecordBatch, windows: dict[int, list[tuple[int, ...]]]
) -> list[_AnchorQuery]:
    return [
        _AnchorQuery(
            row["vec_id"],
            row["label"],
            np.array(row["vector"], np.int64),
            np.array(windows[row["vec_id"]]),
        )
        for row in anchors.to_pylist()
        if row["vec_id"] in windows
    ]


def _search_top_k(
    vectors: DataFrame, queries: Sequence[_AnchorQuery], k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` rows in each score window of each query, with their ``rank``."""
    hits = vectors.mapInArrow(
        partial(_search_partition, queries, k, same_label),
        " long, ".join(_HIT_COLUMNS) + " long",
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "vec_id"
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _search_partition(
    queries: Sequence[_AnchorQuery],
    k: int,
    same_label: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trackers = [_TopKTracker(query, k) for query in queries]
    for tile in _iter_tiles(batches):
        for tracker in trackers:
            tracker.meet(tile, same_label)
    if trackers:
        yield pa.record_batch(
            list(np.hstack([tracker.hits() for tracker in trackers])), _HIT_COLUMNS
        )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    """Yield tiles of about ``TILE_COMPONENTS``, split by vector length so one long vector does not pad the others."""

    def split_by_length(buffer: list[pa.RecordBatch]) -> Iterator[Tile]:
        table = pa.Table.from_batches(buffer)
        lengths = pc.list_value_length(table["vector"])
        for rows in (
            table.filter(pc.equal(lengths, length)) for length in pc.unique(lengths)
        ):
            yield Tile.of(
                rows["vec_id"].to_numpy(),
                rows["label"].to_numpy(),
                as_matrix(rows["vector"]),
            )

    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(pc.list_flatten(batch["vector"]))
        if size >= TILE_COMPONENTS:
            yield from split_by_length(buffer)
            buffer, size = [], 0
    if buffer:
        yield from split_by_length(buffer)
