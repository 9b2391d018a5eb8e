"""Per-subject coverage metrics. Rows are aggregated by day before any window function is applied.

``hourly_counts`` holds event counts per hour, as returned by ``sources.tables.count_by_time_bucket``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydays.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_bin,
    micros_between,
)
from studydays.keys import STREAM_KEY, SUBJECT
from studydays.operators.calendar import (
    find_missing_day_ranges,
    fill_missing_days,
    localize,
)
from studydays.operators.frames import union_sources
from studydays.operators.ordered import find_gaps
from studydays.operators.summaries import per_study_day, summarize

DAYS_PER_WEEK = 7


def compute_daily_coverage(
    hourly_counts: DataFrame, consents: DataFrame, source_columns: Mapping[str, str]
) -> DataFrame:
    """Count rows per study day and source, with 0 on empty days. ``source_columns`` maps sources to output columns."""
    count_columns = list(source_columns.values())
    aggregations = {
        name: F.sum(F.when(F.col("source") == source, F.col("n")))
        for source, name in source_columns.items()
    }
    daily_counts = per_study_day(hourly_counts, consents, SUBJECT, aggregations)
    filled = fill_missing_days(daily_counts, [*SUBJECT, "consent_date"]).fillna(
        0, count_columns
    )
    return filled.select(
        *SUBJECT,
        "day",
        F.date_add("consent_date", F.col("day") - 1).alias("local_date"),
        *count_columns,
        sum((F.col(name) > 0).cast("int") for name in count_columns).alias("n_sources"),
    )


def gaps(
    hourly_counts: DataFrame,
    consents: DataFrame,
    series_key: Sequence[str] = STREAM_KEY,
) -> DataFrame:
    """Find missing day ranges per series, flagging any that starts on day 1 and the longest (earliest on ties)."""
    missing_ranges = find_missing_day_ranges(
        per_study_day(hourly_counts, consents, series_key, {"n": F.sum("n")}),
        series_key,
    )
    gap_length = F.col("last_day") - F.col("first_day") + 1
    length_window = Window.partitionBy(*series_key).orderBy(
        gap_length.desc(), "first_day"
    )
    return missing_ranges.withColumns(
        {
            "n_days": gap_length,
            "is_leading": F.col("first_day") == 1,
            "is_longest": F.row_number().over(length_window) == 1,
        }
    )


def covered_hours_bitmask(condition: Column | None = None) -> Column:
    """Aggregate a day's events into an integer bitmask with one bit set per clock hour that has an event."""
    hour_bit = F.expr(f"shiftleft(1, int(second_of_day / {SECONDS_PER_HOUR}))")
    return F.bit_or(
        hour_bit if condition is None else F.when(condition, hour_bit).otherwise(0)
    )


def compute_rolling_week_coverage(
    hourly_counts: DataFrame, consents: DataFrame
) -> DataFrame:
    """Compute daily and rolling 7-day covered hours, flagging totals below half of the previous week's."""
    daily_coverage = per_study_day(
        hourly_counts,
        consents,
        SUBJECT,
        {"covered_hours": F.bit_count(covered_hours_bitmask())},
    )
    enrolled_days = daily_coverage.where(F.col("day") >= 1).select(
        *SUBJECT, "day", "covered_hours"
    )
    day_window = Window.partitionBy(*SUBJECT).orderBy("day")
    current_week = day_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
    previous_week = day_window.rowsBetween(1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    rolling_coverage = (
        fill_missing_days(enrolled_days, SUBJECT)
        .fillna(0, "covered_hours")
        .withColumns(
            {
                "hours_7d": F.sum("covered_hours").over(current_week).cast("int"),
                "days_7d": F.count_if(F.col("covered_hours") > 0)
                .over(current_week)
                .cast("int"),
                "previous_hours_7d": F.when(
                    F.col("day") >= 2 * DAYS_PER_WEEK,
                    F.sum("covered_hours").over(previous_week),
                ).cast("int"),
            }
        )
    )
    return rolling_coverage.withColumn(
        "dropped",
        F.coalesce(2 * F.col("hours_7d") < F.col("previous_hours_7d"), F.lit(False)),
    )


def compute_hourly_overlap(
    phone: DataFrame, wrist: DataFrame, consents: DataFrame
) -> DataFrame:
    """Count the clock hours per study day covered by both sources, by phone only and by wrist only."""
    events = union_sources(
        [
            phone.withColumn("is_phone", F.lit(True)),
            wrist.withColumn("is_phone", F.lit(False)),
        ]
    )
    phone_mask = covered_hours_bitmask(F.col("is_phone"))
    wrist_mask = covered_hours_bitmask(~F.col("is_phone"))
    overlap_hours = F.bit_count(phone_mask.bitwiseAND(wrist_mask))
    aggregations = {
        "hours_both": overlap_hours,
        "hours_phone_only": F.bit_count(phone_mask) - overlap_hours,
        "hours_wrist_only": F.bit_count(wrist_mask) - overlap_hours,
    }
    return per_study_day(events, consents, SUBJECT, aggregations).select(
        *SUBJECT, "day", *aggregations
    )


def find_stale_streams(
    events: DataFrame, threshold_hours: int = DAYS_PER_WEEK * 24
) -> DataFrame:
    """Find streams whose last event is more than ``threshold_hours`` before the subject's last event in any stream."""
    daily_last_seen = summarize(
        localize(events, keep_repeated_hour=True),
        [*STREAM_KEY, "local_date"],
        {"last_seen": F.max("ts")},
    )
    recency_window = Window.partitionBy(*SUBJECT).orderBy(F.desc("local_date"))
    ranked = daily_last_seen.withColumns(
        {
            "later_dates": F.dense_rank().over(recency_window) - 1,
            "subject_last_seen": F.max("last_seen").over(recency_window),
        }
    )
    streams = ranked.groupBy(*STREAM_KEY, "subject_last_seen").agg(
        F.max("last_seen").alias("last_seen"),
        F.min("later_dates").cast("long").alias("active_dates_since"),
    )
    inactive_micros = micros_between("last_seen", "subject_last_seen")
    inactive_hours = (
        F.floor(
            inactive_micros.cast("decimal(19,0)")
            / (SECONDS_PER_HOUR * MICROS_PER_SECOND)
        )
        .cast("long")
        .alias("silent_hours")
    )
    stale_streams = streams.where(
        inactive_micros > threshold_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    return stale_streams.select(
        *STREAM_KEY,
        "last_seen",
        "subject_last_seen",
        inactive_hours,
        "active_dates_since",
    )


def explain_gaps(
    samples: DataFrame,
    battery_log: DataFrame,
    gap_seconds: int = SECONDS_PER_DAY,
    lookback_seconds: int = 12 * SECONDS_PER_HOUR,
    low_battery_threshold: float = 0.1,
) -> DataFrame:
    """Return each long gap in ``samples`` with the latest battery level in the lookback window before it.

    The range join uses time bins as wide as the lookback window. Each gap probes two bins, and gaps start
    far apart, so a reading is compared with very few gaps regardless of how many a subject has.
    """
    long_gaps = find_gaps(samples, SUBJECT, gap_seconds).dropna(subset="gap_end")
    gap_start_bin = epoch_bin(F.col("gap_start"), lookback_seconds)
    binned_gaps = long_gaps.withColumn(
        "span", F.explode(F.array(gap_start_bin - 1, gap_start_bin))
    )
    battery_levels = (
        battery_log.where(F.col("battery").between(0, 1))
        .groupBy(*SUBJECT, "ts")
        .agg(F.min("battery").alias("battery"))
    )
    binned_readings = battery_levels.withColumn(
        "span", epoch_bin(F.col("ts"), lookback_seconds)
    )

    ts_in_lookback = F.when(
        micros_between("ts", "gap_start").between(
            0, lookback_seconds * MICROS_PER_SECOND
        ),
        F.col("ts"),
    )
    gaps_with_battery = summarize(
        binned_gaps.join(binned_readings, [*SUBJECT, "span"], "left"),
        [*SUBJECT, "gap_start", "gap_end"],
        {
            "battery": F.max_by("battery", ts_in_lookback),
            "battery_at": F.max(ts_in_lookback),
        },
    )
    cause = F.when(F.col("battery") <= low_battery_threshold, "low_battery").when(
        F.col("battery") > low_battery_threshold, "other"
    )
    return gaps_with_battery.withColumn("cause", cause.otherwise("unknown"))
