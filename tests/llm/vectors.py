"""Small synthetic embedding DataFrames for tests."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "vector apex cluster distance hash size sums row rows score rank anchor_id positive_id".split()


def make_embeddings_df(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions, "vec_id")


def with_edge_case_rows(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with each row duplicated, plus extra columns and rows that must be ignored."""
    next_id = max(row[0] for row in rows) + 1
    vector_tail = rows[0][1][1:]
    invalid_vectors = [
        None,
        *([value, *vector_tail] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    invalid_rows = [
        (next_id + offset, vector, 0) for offset, vector in enumerate(invalid_vectors)
    ] + [(None, rows[0][1], 0)]
    superseded_rows = [
        (vec_id, [vector[0] - 1, *vector[1:]], label)
        for vec_id, vector, label in rows
        if vector
    ]
    return make_embeddings_df(
        spark, [*rows, *invalid_rows, *superseded_rows, *rows], 5
    ).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("noise")))


def integers(vector: list[float], scale: int) -> list[int]:
    return [math.floor(scale * x) for x in vector]
