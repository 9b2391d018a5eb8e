"""Data quality jobs that read from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.consent.register import read_consents
from studydays.keys import STREAM_KEY
from studydays.operators.frames import union_sources
from studydays.operators.summaries import per_study_day
from studydays.quality import devices, samples
from studydays.quality.outliers import flag_outliers
from studydays.sources.tables import read_events, read_hourly_counts, read_table


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how DST transitions split daily motion counts and how many samples the repeated hour drops."""
    return samples.summarize_clock_changes(
        read_hourly_counts(spark, data_dir, "phone_motion"),
        read_consents(spark, data_dir),
    )


def repeated_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows and re-uploaded files inflate each daily motion count."""
    return samples.count_duplicate_samples(
        read_events(spark, data_dir, "phone_motion"), read_consents(spark, data_dir)
    )


def motion_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recording bursts for each phone and motion stream."""
    return samples.recording_bursts(read_events(spark, data_dir, "phone_motion"))


def device_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each subject changed phones and whether their usage periods overlapped."""
    return devices.build_device_timeline(read_events(spark, data_dir, "phone_motion"))


def linked_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects by shared phones, within or across studies, to find duplicate enrolments or misattributed data."""
    tables = [
        read_table(spark, data_dir, name) for name in ("phone_motion", "phone_events")
    ]
    return devices.group_subjects_by_shared_phone(union_sources(tables))


def daily_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily motion counts and flag the outliers within each series."""
    hourly_counts = read_hourly_counts(spark, data_dir, "phone_motion")
    daily_counts = per_study_day(
        hourly_counts,
        read_consents(spark, data_dir),
        STREAM_KEY,
        {"data_points": F.sum("n")},
    )
    return flag_outliers(daily_counts, STREAM_KEY, "data_points")
