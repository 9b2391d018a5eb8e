"""Readers for the CSV files exported from the watches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import NEW_YORK
from studydays.functions.numbers import parse_as
from studydays.functions.text import null_if_empty
from studydays.keys import SUBJECT
from studydays.operators.calendar import label_slots
from studydays.operators.frames import compute_once, union_sources
from studydays.operators.summaries import summarize
from studydays.settings import Settings
from studydays.sinks.reports import report_rows
from studydays.sources.manifest import select_data_files, with_path_columns
from studydays.sources.pieces import chunks_to_blocks
from studydays.sources.rejects import (
    SummaryResult,
    filter_valid_rows,
    filter_by_sources,
    rejected,
)
from studydays.sources.text_files import parse_csv_by_position, read_text_blocks
from studydays.workspace import save_table, unsorted_writes

# Export format: the report category, the number of header lines, and the fields after the timestamp.
CATEGORY = "GENEActiv"
PREAMBLE_LINES = 100
SENSOR_FIELDS = {
    "x": "double",
    "y": "double",
    "z": "double",
    "lux": "double",
    "button": "int",
    "temperature": "double",
}

# <id>_<hand> <position>_<serial>_<time>.csv, where hand and position are either both present or both omitted.
_EXPORT_NAME_PATTERN = (
    r"\A\w+_(?:(\w+) (\w+))?_(\w+)_(\d{4}-\d\d-\d\d \d\d-\d\d-\d\d)\.csv(?:\.gz)?\z"
)


def is_export() -> Column:
    return F.col("file_name").rlike(_EXPORT_NAME_PATTERN)


def select_export_files(archive: DataFrame, site_tz: str = NEW_YORK) -> DataFrame:
    """Select actigraphy files and parse metadata from their names. Invalid names get the ``reason`` ``bad_name``."""
    file_name = F.col("file_name")
    hand, position, serial_no, timestamp_str = (
        null_if_empty(F.regexp_extract(file_name, _EXPORT_NAME_PATTERN, group))
        for group in range(1, 5)
    )
    return select_data_files(archive, "actigraphy").withColumns(
        {
            "hand": hand,
            "position": position,
            "serial_no": serial_no,
            "downloaded_at": clock.local_to_utc(
                clock.parse_filename_timestamp(timestamp_str, "-"), site_tz
            ),
            "compressed": file_name.endswith(".gz"),
            "reason": F.when(~is_export(), "bad_name"),
        }
    )


def scan_exports(files: DataFrame, site_tz: str = NEW_YORK) -> DataFrame:
    """Read samples from the validly named files of ``select_export_files``. Bad files and lines get a ``reason``."""
    return _parse_samples(
        read_text_blocks(
            filter_valid_rows(files),
            ["path", "zone", *SUBJECT],
            skip_lines=PREAMBLE_LINES,
        ),
        site_tz,
    )


def load_export_chunks(
    chunks: DataFrame, path: str, site_tz: str = NEW_YORK
) -> DataFrame:
    """Parse exports of any size from a table of file chunks, write them to a new table and read it back.

    A single write commits three partitions: ``table=samples``, with typed samples and their ``line_no``;
    ``table=bad_lines``, with the ``line_no`` and text of each ``line`` without a valid timestamp; and
    ``table=bad_files``, with the ``reason`` ``bad_name`` or ``unreadable``. Lines are written as they are parsed,
    so tasks do not buffer them.
    """
    files = select_export_files(chunks, site_tz)
    lines = _parse_samples(
        with_path_columns(chunks_to_blocks(filter_valid_rows(files), PREAMBLE_LINES)),
        site_tz,
    )
    is_valid = F.col("reason").isNull()
    line = F.col("line")
    output_df = union_sources([lines, rejected(files).distinct()]).select(
        *("path", "line_no", *SUBJECT, "ts"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in SENSOR_FIELDS),
        "reason",
        F.when(~is_valid, line).alias("line"),
        F.when(is_valid, "samples")
        .when(line.isNull(), "bad_files")
        .otherwise("bad_lines")
        .alias("table"),
    )
    with unsorted_writes(chunks.sparkSession, n_partitions=3):
        return save_table(output_df, path, by=["table"])


def _parse_samples(blocks: DataFrame, site_tz: str) -> DataFrame:
    lines = parse_csv_by_position(blocks, ["ts", *SENSOR_FIELDS])
    filtered = lines.where(F.col("line").isNotNull() | ~F.col("readable"))
    timestamped = compute_once(
        filtered, "ts", clock.local_to_utc(clock.parse_wrist_time(F.col("ts")), site_tz)
    )
    reason = F.when(~F.col("readable"), "unreadable").when(
        F.col("ts").isNull(), "bad_time"
    )
    typed_cols = {
        name: parse_as(F.col(name), data_type)
        for name, data_type in SENSOR_FIELDS.items()
    }
    return timestamped.withColumns({**typed_cols, "reason": reason})


def actigraphy_findings(contents: DataFrame, settings: Settings) -> SummaryResult:
    """Count samples per time slot across all of a subject's files and watches."""
    group_cols = [*settings.owner, *settings.slot]
    counts = summarize(
        filter_by_sources(contents, "actigraphy"),
        group_cols,
        {"data_points": F.sum("n")},
    )
    return SummaryResult(
        report_rows(label_slots(counts), "actigraphy", F.lit(CATEGORY), ["data_points"])
    )
