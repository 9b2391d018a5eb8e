"""Phone jobs that read from a directory of tables. Daily results cover consented subjects and include empty days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.consent.register import read_consents
from studydays.functions.text import lookup
from studydays.keys import DAILY, PER_SECOND_KEY, STREAM_KEY, SUBJECT
from studydays.operators.calendar import (
    truncate_to_seconds,
    append_empty_days,
    fill_missing_days,
    localize,
    with_study_calendar,
)
from studydays.operators.pivot import pivot_labels
from studydays.operators.summaries import (
    DAY_COLUMNS,
    SECOND_COLUMNS,
    attach_daily_stats,
    daily_series,
    row_count,
    seconds_series,
    summarize,
)
from studydays.phone import measures, summaries, uploads
from studydays.phone.streams import LABELLED_STREAMS, FILENAME_ONLY_STREAMS
from studydays.sources.rejects import filter_valid_rows
from studydays.sources.tables import (
    read_events,
    read_files,
    read_hourly_counts,
    read_table,
)
from studydays.workspace import materialize, new_folder_path, save_table


def phone_stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the streams in the archive for each subject."""
    return uploads.build_stream_catalog(read_table(spark, data_dir, "archive_files"))


def phone_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid lines of the archive's phone uploads into one typed event table."""
    files = uploads.phone_files(read_table(spark, data_dir, "archive_files"))
    return filter_valid_rows(uploads.scan_uploads(files)).select(*uploads.EVENT_COLUMNS)


def phone_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation status of each phone upload and quarantine invalid files and lines in ``output_dir``."""
    archive = read_table(spark, data_dir, "archive_files")
    return uploads.validate_uploads(
        archive, output_dir or new_folder_path(spark, "quarantine")
    )


def phone_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all device identifier records with study calendar columns."""
    files = uploads.phone_files(read_files(spark, data_dir, "phone", "identifiers"))
    records = localize(
        filter_valid_rows(uploads.scan_uploads(files, fields=uploads.IDENTIFIER_FIELDS))
    )
    with_calendar = with_study_calendar(records, read_consents(spark, data_dir))
    columns = [*SUBJECT, *SECOND_COLUMNS, "device_id", *uploads.IDENTIFIER_FIELDS]
    return append_empty_days(
        materialize(with_calendar.select(*columns), "identifiers"), SUBJECT
    )


def phone_file_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GPS, device-motion, audio and survey-answer files per day, using only their filenames."""
    files = uploads.get_metadata_only_files(
        uploads.phone_files(read_table(spark, data_dir, "archive_files"))
    )
    events = localize(filter_valid_rows(files)).withColumn(
        "measure", lookup("stream", FILENAME_ONLY_STREAMS)
    )
    return daily_series(
        events, read_consents(spark, data_dir), [*STREAM_KEY, "measure"], row_count("n")
    )


def study_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate phone event timestamps to the second and add study calendar columns."""
    events = localize(truncate_to_seconds(read_events(spark, data_dir, "phone_events")))
    return with_study_calendar(events, read_consents(spark, data_dir)).select(
        "upload_id", *STREAM_KEY, "ts", *SECOND_COLUMNS
    )


def phone_motion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accelerometer, gyro and magnetometer samples per day."""
    return summaries.motion_daily(
        read_hourly_counts(spark, data_dir, "phone_motion"),
        read_consents(spark, data_dir),
    )


def phone_app_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count app log lines per day."""
    hourly_counts = localize(
        read_hourly_counts(spark, data_dir, "phone_events", "app_log")
    )
    return daily_series(
        hourly_counts, read_consents(spark, data_dir), SUBJECT, {"events": F.sum("n")}
    )


def phone_survey_timings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surveys shown and submitted per day."""
    events = localize(read_events(spark, data_dir, "phone_events", "survey_timings"))
    return daily_series(
        events, read_consents(spark, data_dir), SUBJECT, measures.survey_counts()
    )


def phone_power_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count screen, charging and idle events per day."""
    events = localize(read_events(spark, data_dir, "phone_events", "power_state"))
    return daily_series(
        events, read_consents(spark, data_dir), SUBJECT, measures.power_counts()
    )


def phone_radio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bluetooth and Wi-Fi detections and distinct hashed MAC addresses per day."""
    counts = summaries.radio_counts(
        localize(read_events(spark, data_dir, "phone_scans")), [*STREAM_KEY, *DAILY]
    )
    columns = [
        *DAY_COLUMNS,
        *measures.RADIO_COUNT_COLUMNS.values(),
        F.col("n_values").alias("day_unique_hashed_MAC"),
    ]
    return fill_missing_days(
        with_study_calendar(counts, read_consents(spark, data_dir)).select(
            *STREAM_KEY, *columns
        ),
        STREAM_KEY,
    )


def phone_radio_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hashed MAC addresses, RSSI values and frequencies for each second with a scan."""
    counts = summaries.radio_counts(
        localize(read_events(spark, data_dir, "phone_scans")),
        [*STREAM_KEY, *PER_SECOND_KEY],
    )
    with_calendar = with_study_calendar(counts, read_consents(spark, data_dir))
    return with_calendar.select(
        *STREAM_KEY, *SECOND_COLUMNS, *measures.RADIO_COUNT_COLUMNS.values()
    )


def phone_calls_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts, durations and distinct phone number counts for incoming, outgoing and missed calls."""
    events = localize(read_events(spark, data_dir, "phone_calls"))
    call_measures = {**measures.call_counts(), **measures.call_statistics()}
    return daily_series(events, read_consents(spark, data_dir), SUBJECT, call_measures)


def phone_calls_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per second and attach daily duration statistics and distinct phone number counts."""
    events = localize(read_events(spark, data_dir, "phone_calls"))
    consents = read_consents(spark, data_dir)
    return seconds_series(
        events,
        consents,
        SUBJECT,
        measures.call_counts(),
        whole_day=measures.call_statistics(),
    )


def phone_texts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts, distinct phone number counts and length statistics for sent and received messages."""
    events = localize(read_events(spark, data_dir, "phone_texts"))
    return daily_series(
        events, read_consents(spark, data_dir), SUBJECT, measures.text_measures()
    )


def phone_texts_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``phone_texts_daily`` measures for each second with a message."""
    events = localize(read_events(spark, data_dir, "phone_texts"))
    return seconds_series(
        events, read_consents(spark, data_dir), SUBJECT, measures.text_measures()
    )


def phone_ios_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily min, max and variance of battery level and memory usage."""
    events = localize(read_events(spark, data_dir, "phone_events", "ios_log"))
    return daily_series(
        events, read_consents(spark, data_dir), SUBJECT, measures.device_statistics()
    )


def phone_ios_log_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count iOS log events per second and attach daily battery and memory statistics."""
    events = localize(read_events(spark, data_dir, "phone_events", "ios_log"))
    statistics = measures.device_statistics()
    counts = summarize(
        events.where(F.col("event") != ""),
        [*SUBJECT, *PER_SECOND_KEY, "event"],
        row_count("n"),
    )
    with_calendar = with_study_calendar(
        attach_daily_stats(counts, events, SUBJECT, statistics),
        read_consents(spark, data_dir),
    )
    return with_calendar.select(*SUBJECT, *SECOND_COLUMNS, "event", "n", *statistics)


def phone_label_pivot_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count proximity, reachability and iOS log events per day and label, and save one pivoted table per stream."""
    output_dir = output_dir or new_folder_path(spark, "label-tables")
    streams = ("proximity", "reachability", "ios_log")
    events = read_events(spark, data_dir, "phone_events", *streams)
    counts = summaries.daily_label_counts(events, read_consents(spark, data_dir))
    for stream in streams:
        pivoted = pivot_labels(
            counts.where(F.col("stream") == stream),
            [*SUBJECT, *DAY_COLUMNS],
            LABELLED_STREAMS[stream],
        )
        save_table(pivoted, f"{output_dir}/{stream}")
    return summaries.fill_missing_labels(counts)


def survey_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match survey prompts to submissions and compute response latency."""
    return summaries.match_survey_responses(
        read_events(spark, data_dir, "phone_events", "survey_timings")
    )
