"""Daily and per-second aggregations for any event table.

A summary is defined by its *measures*: a mapping from output column name to aggregate expression.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import NEW_YORK, UTC
from studydays.functions.numbers import finite_or_null, sample_variance
from studydays.keys import DAILY, PER_SECOND_KEY
from studydays.operators.calendar import (
    fill_missing_days,
    label_slots,
    localize,
    with_study_day,
    with_study_calendar,
    study_day,
)
from studydays.operators.frames import compute_once

Measures = Mapping[str, Column]

DAY_COLUMNS = ["day", "weekday", "UTC_offset"]
SECOND_COLUMNS = ["day", "weekday", "timeofday", "UTC_offset"]


def row_count(name: str) -> Measures:
    return {name: F.count("*")}


def label_counts(label: Column, output_cols: Mapping[str, str]) -> Measures:
    """Build one count measure per label, 0 if absent. ``output_cols`` maps each label to its output column."""
    return {name: F.count_if(label == value) for value, name in output_cols.items()}


def distinct_per_second(
    events: DataFrame,
    group_keys: Sequence[str],
    many: Sequence[str],
    few: Sequence[str] = (),
) -> DataFrame:
    """Sum the per-second distinct counts of the given columns for each group. A null or blank counts as a value.

    Low-cardinality integer columns (``few``) are collected into small sets per second. High-cardinality columns
    (``many``) instead collect the set of seconds for each value, which is bounded by the length of a day and
    distributes a skewed second across tasks. Both are partially aggregated before the shuffle. ``n_values`` is the
    group's distinct count for the first column in ``many``.
    """
    col_index = F.col("_view")
    second = F.col("second_of_day")
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in many] + [
        F.lit(None)
    ] * bool(few)
    unpivoted = events.select(
        "*", F.posexplode(F.array(*values)).alias("_view", "_value")
    )
    is_high_cardinality = col_index < len(many)
    int_values = {
        name: F.when(
            ~is_high_cardinality, F.coalesce(F.col(name).cast("long"), F.lit(-(2**63)))
        )
        for name in few
    }
    distinct_counts = {
        name: F.size(F.collect_set(expr))
        for name, expr in {
            "_n": F.when(is_high_cardinality, second),
            **int_values,
        }.items()
    }
    partial_counts = summarize(
        unpivoted,
        [*group_keys, col_index, "_value", F.when(~is_high_cardinality, second)],
        distinct_counts,
    )
    sums = {
        name: F.sum(F.when(col_index == index, F.col("_n")))
        for index, name in enumerate(many)
    }
    return summarize(
        partial_counts,
        group_keys,
        {
            **sums,
            **{name: F.sum(name) for name in few},
            "n_values": F.count_if(col_index == 0),
        },
    )


def statistics(value: Column) -> Measures:
    """Build measures for the count, min, max, sum, mean and sample variance of the finite values."""
    value = finite_or_null(value)
    return {
        "n": F.count(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "sum_value": F.sum(value),
        "mean_value": F.avg(value),
        "variance": sample_variance(value),
    }


def alias_measures(measures: Measures) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]


def summarize(
    events: DataFrame, group_keys: Sequence[str | Column], measures: Measures
) -> DataFrame:
    return events.groupBy(*group_keys).agg(*alias_measures(measures))


def measure_stats(
    events: DataFrame, group_keys: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Compute ``statistics`` for several columns in one pass, with one row per group and ``measure`` that has finite values."""
    entries = [
        F.struct(F.lit(name).alias("measure"), *alias_measures(statistics(F.col(name))))
        for name in values
    ]
    grouped = (
        events.withColumns(dict(values))
        .groupBy(*group_keys)
        .agg(F.array(*entries).alias("entries"))
    )
    return grouped.select(*group_keys, F.inline("entries")).where(F.col("n") > 0)


def daily_series(
    events: DataFrame,
    consents: DataFrame,
    series_keys: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Build the standard daily summary: aggregate localized events per study day and fill missing days."""
    daily = with_study_calendar(
        summarize(events, [*series_keys, *DAILY], measures), consents
    )
    return fill_missing_days(
        daily.select(*series_keys, *DAY_COLUMNS, *measures), series_keys
    )


def per_study_day(
    events: DataFrame,
    consents: DataFrame,
    series_keys: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Aggregate consented subjects' events over each whole study day with data, keeping the date columns."""
    return with_study_day(
        summarize(localize(events), [*series_keys, "local_date"], measures), consents
    )


def seconds_series(
    events: DataFrame,
    consents: DataFrame,
    series_keys: Sequence[str],
    measures: Measures,
    whole_day: Measures | None = None,
) -> DataFrame:
    """Aggregate events per non-empty second of the study calendar, optionally adding the ``whole_day`` measures."""
    per_second = summarize(events, [*series_keys, *PER_SECOND_KEY], measures)
    if whole_day:
        per_second = attach_daily_stats(per_second, events, series_keys, whole_day)
    return with_study_calendar(per_second, consents).select(
        *series_keys, *SECOND_COLUMNS, *measures, *(whole_day or ())
    )


def attach_daily_stats(
    df: DataFrame, events: DataFrame, series_keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate ``events`` per series and local date, and join the result to ``df``."""
    join_keys = [*series_keys, "local_date"]
    return df.join(summarize(events, join_keys, measures), join_keys)


def daily_rollup(
    per_second: DataFrame, series_keys: Sequence[str], measures: Measures | None = None
) -> DataFrame:
    """Roll up a ``seconds_series`` into gap-filled days. By default every measure is summed."""
    if measures is None:
        measures = {
            name: F.sum(name)
            for name in per_second.columns
            if name not in (*series_keys, *SECOND_COLUMNS)
        }
    return fill_missing_days(
        summarize(per_second, [*series_keys, *DAY_COLUMNS], measures), series_keys
    )


def summarize_stream(
    events: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    measures: Measures,
    first_date: datetime.date,
    input_tz: str = UTC,
    output_tz: str = NEW_YORK,
) -> DataFrame:
    """Summarise a custom event table like a built-in stream, with ``first_date`` as day 1.

    ``time_col`` is a timestamp column, or a ``timestamp_ntz`` column interpreted in ``input_tz``. Rows with a
    null in ``time_col`` or ``series_keys`` are dropped.
    """
    timestamp = F.col(time_col)
    if dict(events.dtypes)[time_col] == "timestamp_ntz":
        since_epoch = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
        timestamp = clock.local_to_utc(
            F.timestamp_seconds(since_epoch.cast("decimal(18,6)")), input_tz
        )
    timestamped = compute_once(
        events.dropna(subset=[*series_keys, time_col]), "ts", timestamp
    )
    daily = summarize(
        localize(timestamped, output_tz), [*series_keys, *DAILY], measures
    )
    study_days = label_slots(daily).withColumn("day", study_day(F.lit(first_date)))
    return fill_missing_days(
        study_days.select(*series_keys, *DAY_COLUMNS, *measures), series_keys
    )
