"""Approximate aggregations using sketches whose size is bounded regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE, NEW_YORK
from studydays.keys import SUBJECT
from studydays.operators.summaries import Measures, alias_measures, summarize

# A theta sketch keeps the 2^13 lowest hashes: exact up to that cardinality, with about 1.1% error above it. Unlike
# the usual HLL estimator, its estimate is unaffected by row order or duplicates.
_SKETCH_LOG_SIZE = 13

_SALT_BUCKETS = 256

# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4_000


def estimate_distinct_radios(scans: DataFrame, timezone: str = NEW_YORK) -> DataFrame:
    """Count sightings and estimate distinct radios per study and stream, by month and overall (``all``)."""
    month = F.trunc(clock.local_date(F.col("ts"), timezone), "month").alias("month")
    partial_aggs = {
        "sightings": F.count("*"),
        "sketch": F.theta_sketch_agg("hashed_mac", _SKETCH_LOG_SIZE),
    }
    partials = _aggregate_with_salt(
        scans.where(F.col("hashed_mac") != ""), ["study", "stream", month], partial_aggs
    )
    month_label = F.substring(F.col("month").cast("string"), 1, len("2024-03"))
    periods = partials.withColumn(
        "period", F.explode(F.array(month_label, F.lit("all")))
    )
    final_aggs = {"sightings": F.sum("sightings"), "radios": _merged_estimate()}
    return summarize(periods, ["study", "stream", "period"], final_aggs)


def estimate_missingness(
    events: DataFrame, series_key: Sequence[str] = SUBJECT
) -> DataFrame:
    """Estimate the percentage of empty second and minute bins between the first and last event of each series."""

    def build_sketch_struct(frequency: str) -> Column:
        sketch = F.theta_sketch_agg(frequency, _SKETCH_LOG_SIZE)
        fields = {
            "frequency": F.lit(frequency),
            "first": F.min(frequency),
            "last": F.max(frequency),
            "sketch": sketch,
        }
        return F.struct(*alias_measures(fields))

    bin_ids = {
        "seconds": F.unix_seconds("ts"),
        "minutes": clock.epoch_bin(F.col("ts"), SECONDS_PER_MINUTE),
    }
    partials = _aggregate_with_salt(
        events.withColumns(bin_ids),
        series_key,
        {"entries": F.array(*map(build_sketch_struct, bin_ids))},
    )
    span_bins = F.max("last") - F.min("first") + 1
    final_aggs = {
        "span_bins": span_bins,
        "occupied_bins": F.least(_merged_estimate(), span_bins),
    }
    bin_counts = summarize(
        partials.select(*series_key, F.inline("entries")),
        [*series_key, "frequency"],
        final_aggs,
    )
    return bin_counts.withColumn(
        "missing_percent", 100 * (1 - F.col("occupied_bins") / F.col("span_bins"))
    )


def estimate_upload_delays(
    events: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return approximate percentiles and the exact maximum of the delay from event time to arrival, in seconds."""
    delays = events.withColumn(
        "delay", clock.micros_between("ts", "received_at") / MICROS_PER_SECOND
    )
    sketch = F.kll_sketch_agg_double("delay", _QUANTILE_SKETCH_SIZE)
    partials = _aggregate_with_salt(
        delays,
        group_cols,
        {"n_rows": F.count("*"), "delay_max": F.max("delay"), "sketch": sketch},
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    max_delay = F.max("delay_max")
    estimates = {
        f"delay_p{percent}": F.when(
            max_delay.isNotNull(),
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(percent / 100)),
        )
        for percent in percentiles
    }
    return summarize(
        partials,
        group_cols,
        {"n_rows": F.sum("n_rows"), **estimates, "delay_max": max_delay},
    )


def _aggregate_with_salt(
    df: DataFrame, group_cols: Sequence[str | Column], measures: Measures
) -> DataFrame:
    """Compute salted partial aggregates, so no single task merges a skewed group's sketches from all input tasks."""
    return summarize(
        df.withColumn("lane", F.spark_partition_id() % _SALT_BUCKETS),
        [*group_cols, "lane"],
        measures,
    )


def _merged_estimate() -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_LOG_SIZE))
