"""Read and validate the files under ``phone/raw/<device_id>/<stream>/``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import UTC
from studydays.functions.numbers import parse_as
from studydays.keys import STREAM_KEY, SUBJECT
from studydays.operators.frames import compute_once, union_sources
from studydays.phone.streams import (
    DEFAULT_STREAMS,
    EXTENSIONS,
    FILENAME_ONLY_STREAMS,
    ROW_STREAMS,
    SUPPORTED_STREAMS,
)
from studydays.sources.manifest import select_data_files
from studydays.sources.rejects import filter_valid_rows, rejected, pre_aggregate
from studydays.sources.text_files import read_csv_with_header
from studydays.workspace import materialize, save_table

TIME_HEADER = "UTC time"

# Fields of uploaded CSV files, as column name -> (CSV header, data type).
EVENT_FIELDS = {
    "x": ("x", "double"),
    "y": ("y", "double"),
    "z": ("z", "double"),
    "event": ("event", "string"),
    "question_id": ("question id", "string"),
    "battery": ("battery", "double"),
    "memory": ("memory", "double"),
    "hashed_mac": ("hashed MAC", "string"),
    "rssi": ("RSSI", "int"),
    "frequency": ("frequency", "int"),
    "hashed_phone_number": ("hashed phone number", "string"),
    "call_type": ("call type", "string"),
    "duration_in_seconds": ("duration in seconds", "bigint"),
    "sent_vs_received": ("sent vs received", "string"),
    "message_length": ("message length", "string"),
}
IDENTIFIER_FIELDS = {
    name: (name, "string")
    for name in ("device_os", "os_version", "model", "app_version")
}

ORIGIN_COLUMNS = ["path", *SUBJECT, "device_id", "stream"]
EVENT_COLUMNS = [*ORIGIN_COLUMNS, "ts", *EVENT_FIELDS]

_FILENAME_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d_\d\d_\d\d\."
_TIMESTAMP_LENGTH = len("2024-03-08 10_00_00")


def phone_files(archive: DataFrame, input_tz: str = UTC) -> DataFrame:
    """List all phone files, with the filename timestamp as ``ts`` and a reject ``reason`` for invalid names."""
    files = select_data_files(archive, "phone").where(F.col("stream").isNotNull())
    return compute_once(files, "reason", filename_reject_reason()).withColumn(
        "ts", clock.local_to_utc(_parse_filename_timestamp(), input_tz)
    )


def filename_reject_reason() -> Column:
    """Return the reject reason for a phone file's stream or filename, or null if both are valid."""
    stream = F.col("stream")
    file_name = F.col("file_name")
    valid_file_types = [
        stream_name + extension
        for stream_name, extensions in EXTENSIONS.items()
        for extension in extensions
    ]
    return (
        F.when(~stream.isin(SUPPORTED_STREAMS), "unknown_stream")
        .when(~file_name.rlike(_FILENAME_TIMESTAMP_PATTERN), "bad_name")
        .when(
            ~F.concat(stream, F.substr(file_name, F.lit(_TIMESTAMP_LENGTH + 1))).isin(
                valid_file_types
            ),
            "bad_extension",
        )
        .when(
            stream.isin(*FILENAME_ONLY_STREAMS) & _parse_filename_timestamp().isNull(),
            "bad_date",
        )
    )


def _parse_filename_timestamp() -> Column:
    return clock.parse_filename_timestamp(
        F.substring("file_name", 1, _TIMESTAMP_LENGTH), "_"
    )


def get_metadata_only_files(files: DataFrame) -> DataFrame:
    """Return the ``phone_files`` that need not be read: filename-only streams and rejected files (with null ``ts``)."""
    is_rejected = F.col("reason").isNotNull()
    metadata_only = files.where(
        is_rejected | F.col("stream").isin(*FILENAME_ONLY_STREAMS)
    )
    return compute_once(metadata_only, "ts", F.when(~is_rejected, F.col("ts"))).select(
        "zone", *ORIGIN_COLUMNS, "ts", "reason"
    )


def scan_uploads(
    files: DataFrame,
    input_tz: str = UTC,
    fields: dict[str, tuple[str, str]] = EVENT_FIELDS,
) -> DataFrame:
    """Parse the validly named ``phone_files`` of row streams into typed, timestamped rows.

    A line without a valid timestamp has the ``reason`` ``bad_time``. A file rejected as ``unreadable`` or
    ``no_time_column`` yields a single row with that reason and a null ``line``.
    """
    return _read_validated_lines(files, input_tz, fields).where(
        F.col("ts").isNotNull() | F.col("reason").isNotNull()
    )


def _read_validated_lines(
    files: DataFrame, input_tz: str, fields: dict[str, tuple[str, str]]
) -> DataFrame:
    """Return the ``scan_uploads`` rows, plus placeholders with null ``ts`` and ``reason`` to retain files without lines."""
    uploads = filter_valid_rows(files).where(F.col("stream").isin(ROW_STREAMS))
    lines = read_csv_with_header(
        uploads,
        ["zone", *ORIGIN_COLUMNS],
        get_header_mapping(fields),
        required=[TIME_HEADER],
    )
    return validate_lines(
        lines, clock.local_to_utc(clock.parse_phone_time(F.col("ts")), input_tz), fields
    )


def get_header_mapping(fields: dict[str, tuple[str, str]]) -> dict[str, str]:
    return {"ts": TIME_HEADER, **{name: header for name, (header, _) in fields.items()}}


def validate_lines(
    lines: DataFrame, timestamp: Column, fields: dict[str, tuple[str, str]]
) -> DataFrame:
    """Set ``ts`` to ``timestamp``, cast ``fields`` to their types and add a reject ``reason`` to invalid rows.

    ``lines`` must have the columns defined by ``get_header_mapping(fields)``.
    """
    timestamped = compute_once(lines, "ts", timestamp)
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(~F.col("usable"), "no_time_column")
        .when(F.col("line").isNotNull() & F.col("ts").isNull(), "bad_time")
    )
    typed_columns = {
        name: parse_as(F.col(name), data_type)
        for name, (_, data_type) in fields.items()
    }
    return timestamped.withColumns({**typed_columns, "reason": reason})


def validate_uploads(archive: DataFrame, quarantine_dir: str) -> DataFrame:
    """Return the ``status`` and line counts of every phone file, reading each file only once.

    Rejected records are saved to the ``files`` and ``lines`` tables under ``quarantine_dir``.
    """
    files = phone_files(archive)
    lines = _read_validated_lines(files, UTC, {}).withColumns(
        {"file": F.col("path"), "is_event": F.col("ts").isNotNull()}
    )
    line_counts = (
        pre_aggregate(lines, ["file", *STREAM_KEY, "is_event"])
        .drop("path")
        .withColumnRenamed("file", "path")
    )
    results = materialize(
        union_sources(
            [
                line_counts,
                get_metadata_only_files(files).select("path", *STREAM_KEY, "reason"),
            ]
        ),
        "phone-files",
    )
    is_line = F.col("line").isNotNull()
    save_table(
        rejected(results).where(~is_line).drop("line_no", "line"),
        f"{quarantine_dir}/files",
    )
    save_table(rejected(results).where(is_line), f"{quarantine_dir}/lines")

    file_reject_reason = F.max(F.when(~is_line, F.col("reason")))
    return results.groupBy("path", "stream").agg(
        F.coalesce(file_reject_reason, F.lit("ok")).alias("status"),
        F.when(
            file_reject_reason.isNull(),
            F.sum(F.col("n") * F.col("is_event").cast("int")),
        ).alias("good_lines"),
        F.when(
            file_reject_reason.isNull(), F.sum(F.col("n") * is_line.cast("int"))
        ).alias("bad_lines"),
    )


def build_stream_catalog(archive: DataFrame) -> DataFrame:
    """List each subject's streams across all devices, flagging which are supported and reported by default."""
    files = select_data_files(archive, "phone").dropna(subset="stream")
    return files.groupBy(*STREAM_KEY).agg(
        F.count_distinct("device_id").alias("n_devices"),
        F.count("*").alias("n_files"),
        F.col("stream").isin(SUPPORTED_STREAMS).alias("supported"),
        F.col("stream").isin(DEFAULT_STREAMS).alias("in_default_run"),
    )
