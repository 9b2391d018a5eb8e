"""Read embeddings and quantize them to integer vectors, so that distances and ties are exact."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.functions.numbers import finite_or_null
from studydays.llm.documents import deduplicate_by_key


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def quantize_embeddings(
    embeddings: DataFrame, scale: int, *extra_columns: str
) -> DataFrame:
    """Return one row per ``vec_id``, with each embedding component x quantized to floor(scale * x) in ``vector``.

    Rows with a null id or embedding, or with a null, NaN or infinite component, are dropped. The remaining rows
    are deduplicated by id, keeping the greatest vector.
    """
    embedding = F.col("embedding").cast("array<double>")
    valid_embeddings = embeddings.where(
        F.forall(embedding, lambda x: finite_or_null(x).isNotNull())
    )
    vector = F.transform(embedding, lambda x: F.floor(x * scale))
    quantized = valid_embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vector.alias("vector"),
        *extra_columns,
    )
    return deduplicate_by_key(quantized, ("vector", *extra_columns), key=("vec_id",))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as rows. Raise ``ValueError`` if 64-bit arithmetic could overflow."""
    components = pc.list_flatten(vectors).to_numpy()
    matrix = components.reshape(len(vectors), len(components) // len(vectors))
    max_squared_norm = np.square(matrix, dtype=float).sum(axis=1).max()
    if max_squared_norm * max(8, 2 * math.sqrt(matrix.shape[1])) >= 2.0**63:
        raise ValueError(
            "A vector is too large for exact 64-bit arithmetic. Choose a smaller scale."
        )
    return matrix
