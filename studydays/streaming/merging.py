"""Idempotent operations for merging a batch into a stored table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from studydays.operators.summaries import Measures, summarize
from studydays.sinks.stored_table import VersionedTable


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for one batch, then unpersist it. Unlike a written table, this leaves no files to accumulate."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def date_pruning_filter(df: DataFrame, date_col: str) -> Column:
    """Build a predicate matching the dates in a batch, so that scans can skip files for other dates.

    The number of collected dates is bounded by the date range, not by the batch size.
    """
    literals = [
        f"DATE '{date_str}'"
        for (date_str,) in df.select(F.col(date_col).cast("string"))
        .distinct()
        .collect()
    ]
    return (
        F.expr(f"{date_col} IN ({', '.join(literals)})") if literals else F.lit(False)
    )


def insert_new(
    table: VersionedTable, df: DataFrame, batch_id: int, pruning_filter: Column
) -> DataFrame:
    """Append and return the rows of ``df`` that are not yet in the table, using null-safe equality.

    ``df`` must already be deduplicated. Only stored rows matching ``pruning_filter`` are compared.
    """
    existing = table.read(where=pruning_filter)
    if existing is not None:
        join_condition = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in df.columns
        ]
        df = df.alias("new").join(existing.alias("old"), join_condition, "left_anti")
    table.write(df, batch_id)
    return table.read_load(batch_id)


def merge_partial_aggregates(
    table: VersionedTable,
    partials: DataFrame,
    merge_measures: Measures,
    batch_id: int,
    pruning_filter: Column,
) -> None:
    """Merge partial aggregates into the stored rows with matching keys, leaving other rows unchanged."""
    existing = table.read(only=partials, where=pruning_filter)
    if existing is not None:
        partials = partials.unionByName(existing, allowMissingColumns=True)
    table.write(summarize(partials, table.key, merge_measures), batch_id)


def upsert_updates(
    aggregated_df: DataFrame,
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Apply ``transform`` to the aggregate rows updated by each micro-batch and upsert them into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_load(batch_id):
            # A replayed batch is already written, but must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(transform(batch_df).hint("rebalance"), batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
