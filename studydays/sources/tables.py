"""Schemas and readers for the study's Parquet tables, each stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import NEW_YORK, UTC
from studydays.keys import STREAM_KEY, SUBJECT
from studydays.operators.frames import compute_once, union_sources
from studydays.sources.archive import Archive, filter_files

_UPLOAD_FIELDS = "upload_id bigint, study string, subject string, received_at timestamp"
_PHONE_FIELDS = f"{_UPLOAD_FIELDS}, device_id string, stream string, utc_time string"
# Optional columns that the chunk table may have in addition to its schema.
_CHUNK_METADATA_FIELDS = {"size_bytes": "bigint", "modified_at": "timestamp"}

SCHEMAS = {
    "consent_rows": "study string, line_no bigint, subject string, consent string",
    "archive_files": "path string, size_bytes bigint, modified_at timestamp, content binary",
    "archive_file_pieces": "path string, piece_no bigint, content binary",
    "archive_folders": "path string, created_at timestamp",
    "phone_motion": f"{_PHONE_FIELDS}, accuracy string, x double, y double, z double",
    "phone_events": f"{_PHONE_FIELDS}, event string, battery double, memory double, survey_id string, question_id string",
    "phone_scans": f"{_PHONE_FIELDS}, hashed_mac string, rssi int, frequency int",
    "phone_calls": f"{_PHONE_FIELDS}, hashed_phone_number string, call_type string, duration_in_seconds bigint",
    "phone_texts": f"{_PHONE_FIELDS}, hashed_phone_number string, sent_vs_received string, message_length string",
    "wrist_samples": (
        f"{_UPLOAD_FIELDS}, serial_no string, local_time string, "
        "x double, y double, z double, lux double, button int, temperature double"
    ),
    "mri_headers": (
        "path string, study string, subject string, session_dir string, received_at timestamp, "
        "study_date string, study_time string, accession_number string, patient_id string, "
        "patient_name string, patient_age string, series_description string, protocol_name string, "
        "software_versions string, manufacturer string, manufacturer_model_name string, "
        "device_serial_number string, series_number int, instance_number int, image_rows int, "
        "repetition_time double, echo_time double, slice_thickness double, flip_angle double, "
        "patient_weight double, magnetic_field_strength double, pixel_spacing array<double>"
    ),
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
}

DEVICE_TABLES = (
    "phone_motion",
    "phone_events",
    "phone_scans",
    "phone_calls",
    "phone_texts",
    "wrist_samples",
)

# Length of the timestamp string prefix that identifies the hour, minute or second.
_TIMESTAMP_PREFIX_LENGTHS = {"hour": 13, "minute": 16, "second": 19}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_archive_tree(spark: SparkSession, data_dir: str) -> Archive:
    """Read the full archive: whole files, chunked files, and folders, including empty ones."""
    files, folders = (
        read_table(spark, data_dir, name)
        for name in ("archive_files", "archive_folders")
    )
    path = f"{data_dir}/archive_file_pieces.parquet"
    metadata_fields = [
        f"{name} {_CHUNK_METADATA_FIELDS[name]}"
        for name in spark.read.parquet(path).columns
        if name in _CHUNK_METADATA_FIELDS
    ]
    chunks = spark.read.schema(
        ", ".join([SCHEMAS["archive_file_pieces"], *metadata_fields])
    ).parquet(path)
    return Archive.tree(files, chunks, folders)


def read_files(
    spark: SparkSession, data_dir: str, data_type: str, stream: str | None = None
) -> DataFrame:
    """Read the ``archive_files`` rows under the folders of one data type or stream, pruning the rest."""
    is_selected = (
        F.col("stream") == stream if stream else F.col("data_type") == data_type
    )
    return filter_files(read_table(spark, data_dir, "archive_files"), is_selected)


def with_event_time(
    df: DataFrame, input_tz: str = UTC, site_tz: str = NEW_YORK
) -> DataFrame:
    """Parse a device table's event time into the timestamp ``ts``, dropping rows where it is invalid.

    Phones write ``utc_time`` in ``input_tz``; watches record local time in ``site_tz``.
    """
    if "local_time" in df.columns:
        event_time = clock.local_to_utc(
            clock.parse_wrist_time(F.col("local_time")), site_tz
        )
    else:
        event_time = clock.local_to_utc(
            clock.parse_phone_time(F.col("utc_time")), input_tz
        )
    return compute_once(df, "ts", event_time).where(F.col("ts").isNotNull())


def count_by_time_bucket(
    df: DataFrame, by: Sequence[str], granularity: str = "hour"
) -> DataFrame:
    """Count a device table's rows with valid timestamps as ``n``, per group and hour or minute bucket ``ts``.

    This is a fast path for jobs that only need counts. Rows are grouped by the hour or minute prefix of the
    timestamp string, so parsing and time zone conversion run once per group. Use hours for output time zones
    with whole-hour UTC offsets, and minutes for all others.
    """
    if "local_time" in df.columns:
        time_col = "local_time"
        suffix_pattern = clock.WRIST_TIME_SUFFIX_PATTERN
        padding = ":00:00:0"
    else:
        time_col = "utc_time"
        suffix_pattern = clock.PHONE_TIME_SUFFIX_PATTERN
        padding = ":00:00"
    time_str = F.col(time_col)
    hour_length = _TIMESTAMP_PREFIX_LENGTHS["hour"]
    candidates = df.where(
        clock.matches_pattern(
            F.substr(time_str, F.lit(hour_length + 1)), suffix_pattern
        )
    )
    # Before time zones were standardized, local midnight could fall on any second.
    prefix_length = F.when(
        time_str < "1973", _TIMESTAMP_PREFIX_LENGTHS["second"]
    ).otherwise(_TIMESTAMP_PREFIX_LENGTHS[granularity])
    counts = candidates.groupBy(
        *by, F.substring(time_str, 1, prefix_length).alias(time_col)
    ).agg(F.count("*").alias("n"))
    bucket_start = F.concat(
        time_str, F.substr(F.lit(padding), F.length(time_str) - hour_length + 1)
    )
    return with_event_time(counts.withColumn(time_col, bucket_start))


def read_events(
    spark: SparkSession, data_dir: str, name: str, *streams: str
) -> DataFrame:
    """Read a device table's rows with valid timestamps, optionally filtered to the given streams."""
    return with_event_time(_filter_streams(read_table(spark, data_dir, name), streams))


def read_hourly_counts(
    spark: SparkSession, data_dir: str, name: str, *streams: str
) -> DataFrame:
    """Read a phone table and count its rows as ``n`` per subject, stream and hour ``ts``."""
    return count_by_time_bucket(
        _filter_streams(read_table(spark, data_dir, name), streams), STREAM_KEY
    )


def union_events(spark: SparkSession, data_dir: str, names: Sequence[str]) -> DataFrame:
    """Union the rows with valid timestamps from several device tables."""
    return union_sources(read_events(spark, data_dir, name) for name in names)


def union_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    by: Sequence[str] = SUBJECT,
) -> DataFrame:
    """Union the hourly counts of several device tables, with the table name as ``source``."""
    return union_sources(
        count_by_time_bucket(read_table(spark, data_dir, name), by).withColumn(
            "source", F.lit(name)
        )
        for name in names
    )


def _filter_streams(df: DataFrame, streams: Sequence[str]) -> DataFrame:
    return df.where(F.col("stream").isin(*streams)) if streams else df
