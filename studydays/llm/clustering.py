"""Exact k-means on integer vectors, using an n-simplex projection to prune distant centroids.

A small set of pivots spans a simplex. A vector's distances to the pivots determine its apex: a point above the
simplex with one coordinate per pivot. The distance between two apexes is a lower bound on the distance between their
vectors, and reflecting one apex across the base gives an upper bound. Vector apexes are computed once, and each
iteration computes exact distances only for the centroids that these bounds cannot prune.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.llm import arrays
from studydays.llm.embeddings import as_matrix, quantize_embeddings
from studydays.llm.scratch import Scratch, save, thrifty

# A higher condition number would amplify rounding errors beyond the bound tolerance, which is relative to apex norms.
_MAX_CONDITION = 1e3
_BOUND_TOLERANCE = 1e-4
_BOUNDS_AT_ONCE = 1 << 21

_PROJECTED_SCHEMA = "vec_id long, vector array<long>, apex array<double>"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long, n_compared int"


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    Attributes:
        assignments: One row per ``vec_id`` with its ``cluster``, its squared ``distance`` to that centroid, and
            ``n_compared``, the number of centroids that were not pruned.
        clusters: One row per ``cluster`` (at most k) with its ``centroid``, ``centroid_sha256`` (the hash of the
            comma-joined components), ``size``, and ``cluster_inertia`` (the sum of squared distances).
        inertia: The sum of squared distances over all vectors.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int


@dataclass(frozen=True)
class Simplex:
    """A simplex with the first of the ``pivots`` at the origin and the rest at the rows of the triangular ``base``."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def spanning(cls, candidates: np.ndarray, n_pivots: int) -> "Simplex":
        """Select pivots greedily, skipping candidates that lie in or near the span of those already selected."""
        simplex = cls(candidates[:1], np.zeros((0, 0)))
        for candidate in candidates[1:]:
            if len(simplex.pivots) == n_pivots:
                break
            base = np.vstack(
                [
                    np.pad(simplex.base, ((0, 0), (0, 1))),
                    simplex.apexes(candidate[None]),
                ]
            )
            if base[-1, -1] > 0 and np.linalg.cond(base) <= _MAX_CONDITION:
                simplex = cls(np.vstack([simplex.pivots, candidate]), base)
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors to apexes, preserving their distances to the pivots. The last coordinate is the height."""
        sq_distances = np.column_stack(
            [squared_distances(vectors, pivot) for pivot in self.pivots]
        )
        dot_products = (
            sq_distances[:, :1]
            - sq_distances[:, 1:]
            + squared_distances(self.pivots[1:], self.pivots[0])
        ) / 2
        base_coords = np.linalg.solve(self.base, dot_products.T).T
        return np.column_stack(
            [
                base_coords,
                _safe_sqrt(sq_distances[:, 0] - np.square(base_coords).sum(axis=1)),
            ]
        )


def cluster_vectors(
    embeddings: DataFrame,
    k: int,
    dimensions: int,
    iterations: int = 10,
    scale: int = 1024,
    seed: int = 0,
    n_pivots: int = 16,
) -> ClusteringResult:
    """Run k-means on the embeddings that have ``dimensions`` finite components, quantized as floor(scale * x).

    Centroids are initialized to the ``k`` vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, or to all vectors
    if there are fewer. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster
    id, and updates each centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final
    assignment pass follows. The result matches brute-force k-means regardless of ``n_pivots`` and partitioning.

    Rows with a null id or a null, empty or wrong-length embedding are dropped. Duplicate ids keep the greatest
    vector, while identical vectors with different ids are all kept. Extra columns are ignored, and empty input
    produces no clusters. Iterations shuffle only each task's partial sums per centroid, never the vectors.
    """
    if min(k, dimensions, n_pivots) < 1:
        raise ValueError("k, dimensions and n_pivots must be at least 1.")
    spark = embeddings.sparkSession
    vectors = quantize_embeddings(
        embeddings.where(
            F.size(F.col("embedding").cast("array<double>")) == dimensions
        ),
        scale,
    )
    sample = _sample_vectors_by_hash(
        vectors, max(k, 2 * n_pivots), seed, embeddings.count()
    )
    if not len(sample):
        return _build_clustering_result(
            spark.createDataFrame([], _ASSIGNMENT_SCHEMA),
            np.zeros((0, dimensions), np.int64),
        )

    candidates = as_matrix(sample)
    simplex = Simplex.spanning(candidates, n_pivots)
    centroids = candidates[:k]
    with Scratch(spark) as scratch:
        projected = scratch.save(
            vectors.mapInArrow(partial(_project, simplex), _PROJECTED_SCHEMA), "apexes"
        )
        for _ in range(iterations):
            previous, centroids = centroids, _update_centroids(
                projected, simplex, centroids
            )
            if np.array_equal(previous, centroids):
                break
        assignments = save(
            projected.mapInArrow(
                partial(_assign_clusters, simplex, centroids), _ASSIGNMENT_SCHEMA
            ),
            "assignments",
        )
    return _build_clustering_result(assignments, centroids)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)


def distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise distances between two sets of vectors, given their apexes."""
    norms = np.linalg.norm(apexes, axis=1)[:, None]
    other_norms = np.linalg.norm(other_apexes, axis=1)
    sq_lower = norms**2 + other_norms**2 - 2 * apexes @ other_apexes.T
    sq_upper = sq_lower + 4 * np.outer(apexes[:, -1], other_apexes[:, -1])
    tolerance = _BOUND_TOLERANCE * (norms + other_norms)
    return _safe_sqrt(sq_lower) - tolerance, _safe_sqrt(sq_upper) + tolerance


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid, the exact squared distance, and the number of centroids compared."""
    initial_clusters = (lower + upper).argmin(axis=1)
    nearest = initial_clusters.astype(np.int32)
    distances = squared_distances(vectors, centroids[initial_clusters])
    is_candidate = lower <= np.minimum(upper.min(axis=1), np.sqrt(distances))[:, None]
    is_candidate[np.arange(len(vectors)), initial_clusters] = False
    for cluster_id in np.flatnonzero(is_candidate.any(axis=0)):
        rows = np.flatnonzero(is_candidate[:, cluster_id])
        exact_distances = squared_distances(vectors[rows], centroids[cluster_id])
        is_better = (exact_distances < distances[rows]) | (
            (exact_distances == distances[rows]) & (cluster_id < nearest[rows])
        )
        nearest[rows[is_better]], distances[rows[is_better]] = (
            cluster_id,
            exact_distances[is_better],
        )
    return nearest, distances, 1 + is_candidate.sum(axis=1, dtype=np.int32)


def _safe_sqrt(values: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(values, 0))


def _sample_vectors_by_hash(
    vectors: DataFrame, count: int, seed: int, n_rows: int
) -> pa.ChunkedArray:
    """Return the ``count`` vectors with the lowest hashes, in hash order, from a table of at most ``n_rows`` rows.

    Rows are pre-filtered by a hash threshold so that the final sort does not grow with the number of tasks.
    """
    hashed = vectors.withColumn(
        "hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    )
    fraction = 8 * count / max(n_rows, 1)
    while True:
        filtered = (
            hashed
            if fraction >= 1
            else hashed.where(F.col("hash") < f"{int(fraction * 16**16):016x}")
        )
        sample = filtered.orderBy("hash").limit(count).toArrow()["vector"]
        if fraction >= 1 or len(sample) == count:
            return sample
        fraction *= 64


def _project(
    simplex: Simplex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        apexes = simplex.apexes(as_matrix(batch["vector"]))
        yield batch.append_column(
            "apex",
            arrays.list_array(apexes.ravel(), np.full(len(batch), apexes.shape[1])),
        )


def _iter_assigned_slices(
    simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield rows, vectors and ``nearest_centroids`` results in slices small enough for the bounds to fit in memory."""
    centroid_apexes = simplex.apexes(centroids)
    slice_size = max(1, _BOUNDS_AT_ONCE // len(centroids))
    for batch in batches:
        for rows in (
            batch.slice(start, slice_size) for start in range(0, len(batch), slice_size)
        ):
            vectors = as_matrix(rows["vector"])
            apexes = pc.list_flatten(rows["apex"]).to_numpy().reshape(len(rows), -1)
            yield rows, vectors, nearest_centroids(
                vectors, centroids, *distance_bounds(apexes, centroid_apexes)
            )


def _assign_clusters(
    simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, _, assignments in _iter_assigned_slices(simplex, centroids, batches):
        yield pa.record_batch(
            [rows["vec_id"], *assignments],
            ["vec_id", "cluster", "distance", "n_compared"],
        )


def _partial_cluster_sums(
    simplex: Simplex, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids), np.int64)
    for _, vectors, (nearest, _, _) in _iter_assigned_slices(
        simplex, centroids, batches
    ):
        order = np.argsort(nearest)
        starts, counts = arrays.run_starts_and_lengths(
            arrays.run_start_mask(nearest[order])
        )
        clusters = nearest[order[starts]]
        sums[clusters] += np.add.reduceat(vectors[order], starts)
        sizes[clusters] += counts
    non_empty = np.flatnonzero(sizes)
    totals = arrays.list_array(
        sums[non_empty].ravel(), np.full(len(non_empty), centroids.shape[1])
    )
    yield pa.record_batch(
        [non_empty, sizes[non_empty], totals], ["cluster", "size", "sums"]
    )


def _update_centroids(
    projected: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> np.ndarray:
    sum_partition = partial(_partial_cluster_sums, simplex, centroids)
    partial_sums = projected.drop("vec_id").mapInArrow(
        sum_partition, "cluster long, size long, sums array<long>"
    )
    exploded = partial_sums.select(
        "cluster", "size", F.posexplode("sums").alias("dimension", "total")
    )
    with thrifty(projected.sparkSession):
        totals = exploded.groupBy("cluster", "dimension").sum("total", "size").toArrow()
    cluster, dimension, total, size = (column.to_numpy() for column in totals.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, dimension] = total // size
    return new_centroids


def _build_clustering_result(
    assignments: DataFrame, centroids: np.ndarray
) -> ClusteringResult:
    totals = {
        row[0]: row[1:]
        for row in assignments.groupBy("cluster")
        .agg(F.count("*"), F.sum("distance"))
        .collect()
    }
    rows = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        rows.append((cluster_id, centroid, digest, *totals.get(cluster_id, (0, 0))))
    schema = "cluster int, centroid array<long>, centroid_sha256 string, size long, cluster_inertia long"
    return ClusteringResult(
        assignments,
        assignments.sparkSession.createDataFrame(rows, schema),
        sum(row[-1] for row in rows),
    )
