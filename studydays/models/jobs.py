"""Jobs that run the models on a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from studydays.consent.register import read_consents
from studydays.models import dropout, empty_days, habits, wear
from studydays.sources.tables import read_events, read_hourly_counts
from studydays.workspace import new_folder_path


def predict_empty_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = datetime.date(2024, 7, 1),
) -> DataFrame:
    """Predict the probability that each day from ``cutoff`` onward has no motion data, training on earlier days."""
    motion = read_hourly_counts(spark, data_dir, "phone_motion")
    consents = read_consents(spark, data_dir)
    return empty_days.forecast_empty_days(
        motion,
        consents,
        cutoff,
        output_dir or new_folder_path(spark, "empty-day-model"),
    )


def predict_dropout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    consented_before: datetime.date = datetime.date(2024, 11, 1),
) -> DataFrame:
    """Return the cross-validated probability that each subject's motion data ends within six weeks."""
    motion = read_hourly_counts(spark, data_dir, "phone_motion")
    phone_events = read_hourly_counts(spark, data_dir, "phone_events")
    output_dir = output_dir or new_folder_path(spark, "dropout-model")
    return dropout.cross_validate_dropout(
        motion,
        phone_events,
        read_consents(spark, data_dir),
        consented_before,
        output_dir,
    )


def cluster_collection_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster subjects by the hours in which their phones log data, to distinguish routine inactivity from faults."""
    profiles = habits.build_hourly_profiles(
        read_hourly_counts(spark, data_dir, "phone_events")
    )
    return habits.cluster_profiles(
        profiles, output_dir or new_folder_path(spark, "hour-clusters")
    )


def wrist_wear_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded minute of wrist data as worn or not worn."""
    samples = read_events(spark, data_dir, "wrist_samples")
    return wear.detect_wear(
        wear.recorded_minutes(samples, read_consents(spark, data_dir))
    )


def wrist_wear_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count worn minutes per study day. A day with no wear time is missing, even if the watch recorded data."""
    return wear.summarize_wear_time(wrist_wear_detection(spark, data_dir))
