"""Interval overlap detection and point-in-interval joins, with cost proportional to the output size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studydays.functions.clock import SECONDS_PER_HOUR, epoch_bin
from studydays.operators.ordered import with_running_totals
from studydays.workspace import materialize


def find_cross_owner_overlaps(
    intervals: DataFrame, resource_col: str, owner_cols: Sequence[str]
) -> DataFrame:
    """Find pairs of intervals on the same resource that overlap or touch and have different owners.

    ``intervals`` must contain distinct rows with ``start`` and ``end`` timestamps. The result has
    ``resource_col`` and the remaining columns of both rows as structs ``earlier`` and ``later``.

    When ranked by start, an interval overlaps exactly the subsequent ranks up to the last one that starts by
    its end. Consecutive ranks with the same owner form a run, which that owner's intervals skip as a whole.
    This avoids generating and discarding pairs for a heavily used resource or many copies of one interval.
    """
    ranked = materialize(
        _rank_endpoints(intervals, resource_col, owner_cols), "ranked-intervals"
    )
    runs = ranked.groupBy(resource_col, "run", F.col("owner").alias("run_owner")).agg(
        F.min("rank").alias("run_from"), F.max("rank").alias("run_to")
    )
    overlapping_runs = ranked.where(F.col("last_run") > F.col("run")).withColumn(
        "run", F.explode(F.sequence(F.col("run") + 1, "last_run"))
    )
    cross_owner_runs = overlapping_runs.join(runs, [resource_col, "run"]).where(
        F.col("owner") != F.col("run_owner")
    )
    overlapping_ranks = cross_owner_runs.select(
        resource_col,
        F.col("interval").alias("earlier"),
        F.explode(F.sequence("run_from", F.least("run_to", "last_rank"))).alias("rank"),
    )
    later = ranked.select(resource_col, "rank", F.col("interval").alias("later"))
    return overlapping_ranks.join(later, [resource_col, "rank"]).drop("rank")


def join_events_to_intervals(
    events: DataFrame,
    intervals: DataFrame,
    series_keys: Sequence[str],
    start_col: str,
    end_col: str,
    bucket_seconds: int,
) -> DataFrame:
    """Range join each event to the intervals of its series where ``start_col < ts < end_col``.

    Each interval is exploded into the time buckets it overlaps and joined on the bucket, which distributes a skewed
    series across tasks. Set ``bucket_seconds`` to about the shortest interval length. Intervals with a null bound never match.
    """
    buckets = F.sequence(
        *(epoch_bin(F.col(bound), bucket_seconds) for bound in (start_col, end_col))
    )
    bucketed = intervals.where(F.col(start_col) < F.col(end_col)).withColumn(
        "_span", F.explode(buckets)
    )
    candidates = events.withColumn(
        "_span", epoch_bin(F.col("ts"), bucket_seconds)
    ).join(bucketed, [*series_keys, "_span"])
    return candidates.where(
        (F.col(start_col) < F.col("ts")) & (F.col("ts") < F.col(end_col))
    ).drop("_span")


def _rank_endpoints(
    intervals: DataFrame, resource_col: str, owner_cols: Sequence[str]
) -> DataFrame:
    """Use a sweep line to compute the current rank and run at each interval's start and end."""
    endpoint_structs = F.array(
        F.struct(F.col("start").alias("at"), F.lit(False).alias("is_end")),
        F.struct(F.col("end").alias("at"), F.lit(True).alias("is_end")),
    )
    fields = [name for name in intervals.columns if name != resource_col]
    endpoints = intervals.select(
        resource_col,
        F.struct(*owner_cols).alias("owner"),
        F.struct(*fields).alias("interval"),
        F.inline(endpoint_structs),
    ).withColumn("hour", epoch_bin(F.col("at"), SECONDS_PER_HOUR))

    order_cols = ["at", "is_end", "owner", "interval"]
    is_start = ~F.col("is_end")
    preceding_window = (
        Window.partitionBy(resource_col, "hour")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_owner = F.last(F.when(is_start, F.col("owner")), ignorenulls=True).over(
        preceding_window
    )
    endpoints = endpoints.withColumn(
        "begins_run", is_start & ~previous_owner.eqNullSafe(F.col("owner"))
    )

    counters = {"rank": is_start.cast("long"), "run": F.col("begins_run").cast("long")}
    ranked = with_running_totals(
        materialize(endpoints, "interval-edges"),
        [resource_col],
        "hour",
        order_cols,
        counters,
    )
    return ranked.groupBy(resource_col, "owner", "interval").agg(
        F.min("rank").alias("rank"),
        F.min("run").alias("run"),
        F.max("rank").alias("last_rank"),
        F.max("run").alias("last_run"),
    )
