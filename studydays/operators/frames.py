"""DataFrame helpers for unions, joins and query plan tuning."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def single_row(spark: SparkSession, **values: object) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregated lookup table with one row per key.

    Spark broadcasts the lookup table if it is below the size threshold. Otherwise it shuffles and splits skewed
    partitions, but only if both sides come directly from a shuffle. An aggregate on the join key would reuse
    its existing partitioning, so it is rebalanced first to enable skew join optimization.
    """
    return df.join(lookup_df.hint("rebalance"), list(on), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a left or semi join using null-safe equality on the join keys."""
    key_aliases = {name: f"_other_{name}" for name in on}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Catalyst's predicate pushdown inlines a projected expression wherever the filter references it,
    so a timestamp would be parsed several times per row. A generator blocks the pushdown, and a
    single-element generator still supports whole-stage code generation.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
