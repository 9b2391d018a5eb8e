"""Time-ordered window operators that avoid processing an entire series in a single task.

Each operator works within short time buckets first, then combines only one or two rows per bucket across
the series. The largest window partition is therefore bounded by the date range, not by a subject's row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydays.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_bin,
    micros_between,
)


def with_next_value(
    df: DataFrame,
    series_keys: Sequence[str],
    order_col: str,
    bucket: Column,
    value: Column,
) -> DataFrame:
    """Add a ``next`` column with ``value`` from the following row of the series, or null for the last row.

    ``order_col`` must be unique within a series, and ``bucket`` must be non-decreasing in ``order_col``.
    """
    bucket_window = Window.partitionBy(*series_keys, "_span").orderBy(order_col)
    flagged = df.withColumn("_span", bucket).withColumns(
        {
            "next": F.lead(value).over(bucket_window),
            "_first": F.lag(order_col).over(bucket_window).isNull(),
            "_last": F.lead(order_col).over(bucket_window).isNull(),
        }
    )
    # The first and last rows of all buckets share one window partition; the rest stay partitioned by bucket.
    boundary_window = Window.partitionBy(
        *series_keys, F.when(~(F.col("_first") | F.col("_last")), F.col("_span"))
    )
    next_value = F.when(
        F.col("_last"), F.lead(value).over(boundary_window.orderBy(order_col))
    ).otherwise(F.col("next"))
    return flagged.withColumn("next", next_value).drop("_span", "_first", "_last")


def with_running_totals(
    df: DataFrame,
    series_keys: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add running totals of ``values`` within each series, ordered by ``bucket_col`` and then ``order_cols``.

    ``df`` is scanned twice, so it should be materialized.
    """
    bucket_keys = [*series_keys, bucket_col]
    values_df = df.withColumns(dict(values))
    bucket_totals = values_df.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    series_window = Window.partitionBy(*series_keys).orderBy(bucket_col)
    bucket_offsets = bucket_totals.select(
        *bucket_keys,
        *(
            (F.sum(name).over(series_window) - F.col(name)).alias(f"_before_{name}")
            for name in values
        ),
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(name).over(bucket_window) + F.col(f"_before_{name}")
        for name in values
    }
    return (
        values_df.join(bucket_offsets, bucket_keys)
        .withColumns(running_totals)
        .drop(*(f"_before_{name}" for name in values))
    )


def find_bursts(
    events: DataFrame, series_keys: Sequence[str], pause_seconds: int
) -> DataFrame:
    """Sessionize each series into bursts, splitting at gaps in ``ts`` longer than ``pause_seconds`` (minimum 1).

    Each burst has ``burst_start``, ``burst_end``, ``n_instants`` (distinct timestamps) and ``n_rows``.
    """
    if pause_seconds < 1:
        raise ValueError("pause_seconds must be at least 1")
    # Pre-aggregate per second: a burst cannot split within one, and it has at most a million distinct timestamps.
    per_second = events.groupBy(*series_keys, F.unix_seconds("ts")).agg(
        F.min("ts").alias("burst_start"),
        F.max("ts").alias("burst_end"),
        F.size(F.collect_set("ts")).alias("n_instants"),
        F.count("*").alias("n_rows"),
    )
    hour = epoch_bin(F.col("burst_start"), SECONDS_PER_HOUR)
    hourly_bursts = _merge_partial_bursts(per_second, series_keys, hour, pause_seconds)
    is_start_final = (
        F.unix_seconds("burst_start") - hour * SECONDS_PER_HOUR > pause_seconds
    )
    is_end_final = (hour + 1) * SECONDS_PER_HOUR - F.unix_seconds(
        "burst_end"
    ) > pause_seconds + 1
    # Bursts far enough from both hour boundaries are complete. The rest are merged in one group per series.
    return _merge_partial_bursts(
        hourly_bursts,
        series_keys,
        F.when(is_start_final & is_end_final, hour),
        pause_seconds,
    )


def _merge_partial_bursts(
    bursts: DataFrame, series_keys: Sequence[str], group_key: Column, pause_seconds: int
) -> DataFrame:
    window = Window.partitionBy(*series_keys, "_group").orderBy("burst_start")
    gap_micros = micros_between(F.lag("burst_end").over(window), "burst_start")
    flagged = bursts.withColumn("_group", group_key).withColumn(
        "_begins", gap_micros > pause_seconds * MICROS_PER_SECOND
    )
    with_burst_ids = flagged.withColumn("_burst", F.count_if("_begins").over(window))
    merged = with_burst_ids.groupBy(*series_keys, "_group", "_burst").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("n_instants").alias("n_instants"),
        F.sum("n_rows").alias("n_rows"),
    )
    return merged.drop("_group", "_burst")


def find_gaps(
    events: DataFrame, series_keys: Sequence[str], threshold_seconds: int
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive ``ts`` values in each series.

    Each gap has ``gap_start`` and ``gap_end``. Every series also gets a trailing gap with a null end. A qualifying
    gap cannot fit within a bucket of ``threshold_seconds``, so only each bucket's min and max timestamps are sorted.
    """
    buckets = events.groupBy(
        *series_keys, epoch_bin(F.col("ts"), threshold_seconds)
    ).agg(F.min("ts").alias("first"), F.max("ts").alias("gap_start"))
    next_ts = F.lead("first").over(Window.partitionBy(*series_keys).orderBy("first"))
    gaps = buckets.select(*series_keys, "gap_start", next_ts.alias("gap_end"))
    exceeds_threshold = (
        micros_between("gap_start", "gap_end") > threshold_seconds * MICROS_PER_SECOND
    )
    return gaps.where(exceeds_threshold | F.col("gap_end").isNull())
