"""Coverage jobs that read their input tables from a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.consent.register import read_consents
from studydays.coverage import estimates, studies, subjects
from studydays.functions.numbers import finite_or_null
from studydays.keys import STREAM_KEY
from studydays.operators.binning import FREQUENCIES, BinSpec, bin_counts, resample
from studydays.operators.summaries import label_counts, row_count, summarize_stream
from studydays.sources.tables import (
    DEVICE_TABLES,
    union_events,
    union_hourly_counts,
    read_events,
    read_hourly_counts,
    read_table,
)

HOURS_TO_YEARS = BinSpec(FREQUENCIES[FREQUENCIES.index("hours") :])

_SOURCE_COUNTS = {
    "phone_motion": "n_motion",
    "phone_events": "n_events",
    "phone_scans": "n_scans",
    "phone_calls": "n_calls",
    "phone_texts": "n_texts",
    "wrist_samples": "n_wrist",
}


def time_bins(
    spark: SparkSession, data_dir: str, bin_spec: BinSpec = BinSpec()
) -> DataFrame:
    """Count motion samples and their non-missing values per non-empty time bin, at each frequency."""
    return bin_counts(
        read_events(spark, data_dir, "phone_motion"),
        STREAM_KEY,
        ["accuracy", "x", "y", "z"],
        bin_spec,
    )


def closing_day_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phone events per week, month, quarter and year, assigning each period's first day to the previous bin."""
    bin_spec = BinSpec(("weeks", "months", "quarters", "years"), anchor="previous")
    return bin_counts(
        read_events(spark, data_dir, "phone_events"), STREAM_KEY, bins=bin_spec
    )


def resample_bins(
    spark: SparkSession, data_dir: str, bin_spec: BinSpec = HOURS_TO_YEARS
) -> DataFrame:
    """Resample radio scans into dense, regular time series of counts."""
    return resample(read_events(spark, data_dir, "phone_scans"), STREAM_KEY, bin_spec)


def custom_stream_daily(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date = datetime.date(2024, 1, 1),
) -> DataFrame:
    """Summarise a table of app events like a built-in stream. Use this as a template for custom streams."""
    value = finite_or_null("value")
    count_aliases = {
        event_type: f"n_{event_type}"
        for event_type in ("view", "click", "purchase", "signup", "error")
    }
    measures = {
        **row_count("n_events"),
        **label_counts(F.col("event_type"), count_aliases),
        "unique_props": F.count_distinct("props"),
        "value_min": F.min(value),
        "value_max": F.max(value),
        "value_mean": F.avg(value),
    }
    return summarize_stream(
        read_table(spark, data_dir, "events"), ["user_id"], "ts", measures, start_date
    )


def subject_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each device table per subject and study day."""
    hourly_counts = union_hourly_counts(spark, data_dir, DEVICE_TABLES)
    return subjects.compute_daily_coverage(
        hourly_counts, read_consents(spark, data_dir), _SOURCE_COUNTS
    )


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days without data in each motion stream."""
    return subjects.gaps(
        read_hourly_counts(spark, data_dir, "phone_motion"),
        read_consents(spark, data_dir),
    )


def rolling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accelerometer coverage over a rolling seven-day window and flag sharp drops."""
    hourly_counts = read_hourly_counts(spark, data_dir, "phone_motion", "accelerometer")
    return subjects.compute_rolling_week_coverage(
        hourly_counts, read_consents(spark, data_dir)
    )


def phone_wrist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per day with motion data from both phone and watch, or from only one of them."""
    phone_counts = read_hourly_counts(spark, data_dir, "phone_motion", "accelerometer")
    wrist_counts = union_hourly_counts(spark, data_dir, ["wrist_samples"])
    return subjects.compute_hourly_overlap(
        phone_counts, wrist_counts, read_consents(spark, data_dir)
    )


def silent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale phone streams that stopped more than a week before the subject's other streams."""
    return subjects.find_stale_streams(
        union_events(spark, data_dir, ["phone_motion", "phone_events", "phone_scans"])
    )


def battery_before_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accelerometer gaps longer than a day and report whether a depleted battery explains them."""
    samples = read_events(spark, data_dir, "phone_motion", "accelerometer")
    return subjects.explain_gaps(
        samples, read_events(spark, data_dir, "phone_events", "ios_log")
    )


def study_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly subject retention for each study, based on phone data."""
    hourly_counts = union_hourly_counts(
        spark, data_dir, ["phone_motion", "phone_events"]
    )
    return studies.compute_retention(hourly_counts, read_consents(spark, data_dir))


def lowest_coverage_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten subjects per study with the lowest coverage in their first thirty days, for follow-up."""
    hourly_counts = union_hourly_counts(
        spark, data_dir, ["phone_motion", "phone_events", "wrist_samples"]
    )
    return studies.find_least_covered_subjects(
        hourly_counts, read_consents(spark, data_dir)
    )


def study_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which few or none of a study's subjects sent motion data."""
    return studies.detect_outages(read_hourly_counts(spark, data_dir, "phone_motion"))


def approx_distinct_radios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct radios seen in each study, per month and overall."""
    return estimates.estimate_distinct_radios(
        read_events(spark, data_dir, "phone_scans")
    )


def approx_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subject's missingness across all devices, at second and minute granularity."""
    return estimates.estimate_missingness(union_events(spark, data_dir, DEVICE_TABLES))


def approx_upload_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upload delay of motion samples, which indicates when daily counts can be considered final."""
    return estimates.estimate_upload_delays(
        read_events(spark, data_dir, "phone_motion"), ["study", "stream"]
    )
