"""Data quality audits for motion samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, NEW_YORK
from studydays.functions.numbers import finite_or_null
from studydays.keys import DAILY, STREAM_KEY, SUBJECT
from studydays.operators.calendar import label_slots, localize, with_study_day
from studydays.operators.ordered import find_bursts
from studydays.operators.summaries import per_study_day, summarize


def summarize_clock_changes(
    hourly_counts: DataFrame, consents: DataFrame, tz: str = NEW_YORK
) -> DataFrame:
    """Aggregate hourly counts on DST transition dates and count the repeated-hour samples that summaries drop."""
    start, end = (
        clock.start_of_day(F.date_add("local_date", days), tz) for days in (0, 1)
    )
    day_hours = (
        clock.micros_between(start, end) / (SECONDS_PER_HOUR * MICROS_PER_SECOND)
    ).cast("int")
    transition_rows = localize(hourly_counts, tz, keep_repeated_hour=True).where(
        day_hours != 24
    )
    dropped_count = F.when(
        clock.is_ambiguous_local_time(F.col("ts"), tz), F.col("n")
    ).otherwise(0)
    measures = {
        "day_hours": day_hours,
        "data_points": F.sum("n"),
        "repeated_hour_points": F.sum(dropped_count),
    }
    daily_counts = label_slots(
        with_study_day(
            summarize(transition_rows, [*STREAM_KEY, *DAILY], measures), consents
        )
    )
    return daily_counts.select(
        *STREAM_KEY, "local_date", "UTC_offset", "day", *measures
    )


def count_duplicate_samples(events: DataFrame, consents: DataFrame) -> DataFrame:
    """Return daily counts of rows, distinct samples and samples in multiple uploads, plus rows per sample."""
    sample_key = [
        *STREAM_KEY,
        "device_id",
        "ts",
        *(finite_or_null(axis) for axis in "xyz"),
    ]
    sample_measures = {
        "copies": F.count("*"),
        "is_resent": F.min("upload_id") != F.max("upload_id"),
    }
    daily_measures = {
        "n_rows": F.sum("copies"),
        "n_samples": F.count("*"),
        "n_resent": F.count_if("is_resent"),
        "inflation": F.sum("copies") / F.count("*"),
    }
    return per_study_day(
        summarize(events, sample_key, sample_measures),
        consents,
        STREAM_KEY,
        daily_measures,
    ).select(*STREAM_KEY, "day", *daily_measures)


def recording_bursts(events: DataFrame, gap_seconds: int = 5) -> DataFrame:
    """Return each phone's recording bursts with their effective sampling rate."""
    duration_seconds = (
        clock.micros_between("burst_start", "burst_end") / MICROS_PER_SECOND
    )
    bursts = find_bursts(events, [*SUBJECT, "device_id", "stream"], gap_seconds)
    return bursts.withColumn(
        "rate_hz", F.try_divide(F.col("n_instants") - 1, duration_seconds)
    )
