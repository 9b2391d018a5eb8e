"""Archive jobs that read a directory of tables, write CSV reports and return their contents."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.consent.register import read_consents
from studydays.consent.sheets import is_sheet
from studydays.functions.text import camel_case
from studydays.keys import STREAM_KEY, SUBJECT
from studydays.operators.binning import FREQUENCIES, BinSpec
from studydays.operators.summaries import DAY_COLUMNS, SECOND_COLUMNS
from studydays.phone.streams import RADIO_STREAMS
from studydays.plans.accounting import audit_sources
from studydays.plans.missingness import report_missingness
from studydays.plans.reporting import (
    ReportRun,
    report_archive,
    report_one_subject,
    report_subjects,
)
from studydays.plans.sync import ArchiveSync
from studydays.settings import Settings
from studydays.sinks.reports import cell, densify_rows, series_columns, stored_cells
from studydays.sources.archive import Archive
from studydays.sources.manifest import ArchiveSelection, select_data_files
from studydays.sources.tables import read_table, read_archive_tree
from studydays.workspace import materialize, new_folder_path

FIRST_MONTH_IN_UTC = Settings(
    ArchiveSelection(data_types=["phone"], streams=["accelerometer", "survey_answers"]),
    day_from=5,
    day_to=32,
    output_tz="UTC",
)
FIRST_SYNC_AT = datetime.datetime(2024, 11, 1, tzinfo=datetime.timezone.utc)

_REPORT_ROW_COLUMNS = [*SUBJECT, "category", *DAY_COLUMNS]
_IMAGING_COLUMN_TYPES = {
    "XNAT_sessionID": "string",
    "seriesDesc": "string",
    "seriesType": "string",
    "seriesNum": "int",
    "tr": "double",
    "te": "double",
    "sliceThickness": "double",
    "flipAngle": "double",
    "frameNum": "int",
    "seriesDurationSec": "double",
    "software": "string",
    "weight": "double",
    "age": "int",
    "manufacturer": "string",
    "manufacturerModel": "string",
    "device": "string",
    "fieldStrength": "double",
}


def summarize_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reports to each zone's ``processed`` folders and return the list of files written."""
    archive = read_table(spark, data_dir, "archive_files")
    return written_reports(
        report_archive(
            archive,
            output_dir or new_folder_path(spark, "reports"),
            Settings(per_zone=True),
        )
    )


def summarize_archive_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``summarize_archive``, but also include very large files stored in chunks and empty folders."""
    tree = read_archive_tree(spark, data_dir)
    return written_reports(
        report_archive(
            tree,
            output_dir or new_folder_path(spark, "reports"),
            Settings(per_zone=True),
        )
    )


def explain_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report count for each data folder and phone stream in the tree, or the reason it has no reports."""
    return audit_sources(read_archive_tree(spark, data_dir))


def written_reports(run: ReportRun) -> DataFrame:
    """List the files of a per-zone run, with data type and category formatted as in the file names."""
    return _listed(run.files, "day_from", "day_to", "n_rows", "empty_days")


def sync_archive_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: datetime.datetime = FIRST_SYNC_AT,
) -> DataFrame:
    """Sync the files modified before ``first_run_at``, then reprocess only the sources that have changed since."""
    archive = read_table(spark, data_dir, "archive_files")
    sync = ArchiveSync(spark, output_dir or new_folder_path(spark, "reports"))
    sync.run(archive.where(is_sheet() | (F.col("modified_at") < first_run_at)))
    return _listed(
        sync.run(archive).reports, "n_rows", "empty_days", "action", "old_file_name"
    )


def archive_missingness_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: ArchiveSelection = ArchiveSelection(),
    frequencies: Sequence[str] = FREQUENCIES,
) -> DataFrame:
    """Report the percentage of empty bins at each frequency, for every series of every selected data type."""
    archive = read_table(spark, data_dir, "archive_files")
    output_dir = output_dir or new_folder_path(spark, "reports")
    return report_missingness(
        archive, output_dir, Settings(selection), BinSpec(frequencies)
    ).rows


def summarize_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accelerometer and survey answer reports for days 5 to 32, in UTC, to one shared folder."""
    archive = read_table(spark, data_dir, "archive_files")
    run = report_archive(
        archive, output_dir or new_folder_path(spark, "reports"), FIRST_MONTH_IN_UTC
    )
    category = camel_case(F.col("category")).alias("category")
    count = F.get("cells", 0).cast("bigint").alias("n")
    return _with_file_names(run).select(
        *SUBJECT, category, *DAY_COLUMNS, count, "file_name"
    )


def summarize_subject(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write phone reports for the subject with the most phone files, without checking consent."""
    archive = Archive.of(read_table(spark, data_dir, "archive_files"))
    upload_counts = (
        select_data_files(archive.listing, "phone")
        .dropna(subset="stream")
        .groupBy(*SUBJECT)
        .count()
    )
    output_dir = output_dir or new_folder_path(spark, "reports")
    if top_subject := upload_counts.orderBy(F.desc("count"), *SUBJECT).first():
        run = report_one_subject(
            archive, output_dir, top_subject.study, top_subject.subject, "phone"
        )
    else:
        # With no phone files, running over all subjects produces the empty result.
        run = report_archive(
            archive, output_dir, Settings(ArchiveSelection(data_types=["phone"]))
        )
    category = camel_case(F.col("category")).alias("category")
    return run.files.select(
        *SUBJECT, category, "file_name", "first_day", "last_day", "n_rows", "empty_days"
    )


def phone_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reports for all default phone streams and return one row per non-zero, non-blank measure.

    A day with no such measure keeps one row, with a null measure.
    """
    rows = _report_data_type(
        spark, data_dir, "phone", output_dir
    ).rows.withColumnRenamed("category", "stream")
    cells = stored_cells().cast("array<struct<measure: string, value: double>>")
    key_columns = [*SUBJECT, "stream", *DAY_COLUMNS]
    return rows.select(
        *key_columns, F.inline_outer(F.filter(cells, lambda entry: entry["value"] != 0))
    )


def phone_identifier_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each identifier record with all fields found in its subject's files, returning one row per field."""
    rows = densify_rows(
        _report_data_type(
            spark, data_dir, "phone", output_dir, all_fields_of=["identifiers"]
        ).rows
    )
    fields = F.inline_outer(
        F.arrays_zip(F.col("columns").alias("field"), F.col("cells").alias("value"))
    )
    return rows.select(*SUBJECT, F.col("file").alias("path"), *SECOND_COLUMNS, fields)


def phone_radio_field_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily distinct counts for every column in the Bluetooth and Wi-Fi files, returning one row per field."""
    run = _report_data_type(
        spark, data_dir, "phone", output_dir, all_fields_of=RADIO_STREAMS
    )
    rows = densify_rows(run.rows).withColumnRenamed("category", "stream")
    counts = F.arrays_zip(
        "labels.label", "columns", F.col("cells").cast("array<bigint>")
    )
    labelled_streams = (
        run.rows.where(F.size("label_cells") > 0)
        .select(*SUBJECT, F.col("category").alias("stream"))
        .distinct()
    )
    rows_with_fields = rows.join(labelled_streams, STREAM_KEY, "left_semi")
    return rows_with_fields.select(
        *STREAM_KEY, *DAY_COLUMNS, F.inline_outer(counts).alias("field", "measure", "n")
    )


def actigraphy_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily wrist sample counts from the raw watch exports."""
    run = _report_data_type(spark, data_dir, "actigraphy", output_dir)
    return _with_file_names(run).select(
        *_REPORT_ROW_COLUMNS, cell("data_points", "bigint"), "file_name"
    )


def mri_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three imaging reports from raw DICOM files and return their rows."""
    cells = [cell(name, data_type) for name, data_type in _IMAGING_COLUMN_TYPES.items()]
    rows = _report_data_type(spark, data_dir, "mri", output_dir).rows
    return rows.select(*SUBJECT, "category", "day", "weekday", "timeofday", *cells)


def behav_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report behavioural file counts and session IDs per task and day."""
    rows = _report_data_type(spark, data_dir, "mri_behav", output_dir).rows
    return rows.select(*_REPORT_ROW_COLUMNS, _session_id(), cell("nSeries", "bigint"))


def eye_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily counts of eye-tracking videos and recordings, returning one row per task that has files."""
    rows = _report_data_type(spark, data_dir, "mri_eye", output_dir).rows
    cells = stored_cells().try_cast("array<struct<task: string, n_files: bigint>>")
    tasks = F.filter(
        cells, lambda entry: (entry["task"] != "session_id") & (entry["n_files"] > 0)
    )
    return rows.select(*_REPORT_ROW_COLUMNS, _session_id(), F.inline_outer(tasks))


def physio_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report physiology recording counts and session IDs per day."""
    rows = _report_data_type(spark, data_dir, "physio", output_dir).rows
    return rows.select(*_REPORT_ROW_COLUMNS, _session_id(), cell("nFiles", "bigint"))


def interview_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report counts of locked interview recordings per media type and day."""
    return _report_data_type(
        spark, data_dir, "onsite_interview", output_dir
    ).rows.select(*_REPORT_ROW_COLUMNS, cell("nFiles", "bigint"))


def watch_swap_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily means of the sampling frequency and hand set at watch swaps."""
    rows = _report_data_type(spark, data_dir, "surveys", output_dir).rows
    return rows.select(
        *_REPORT_ROW_COLUMNS, cell("frequency", "double"), cell("hand", "double")
    )


def _report_data_type(
    spark: SparkSession,
    data_dir: str,
    data_type: str,
    output_dir: str | None,
    all_fields_of: Sequence[str] = (),
) -> ReportRun:
    """Write reports of one data type for the subjects in the consent register, combining all zones."""
    archive = read_table(spark, data_dir, "archive_files")
    consents = materialize(read_consents(spark, data_dir), "consents")
    settings = Settings(
        ArchiveSelection(data_types=[data_type], streams=all_fields_of),
        all_fields=bool(all_fields_of),
    )
    return report_subjects(
        archive, consents, output_dir or new_folder_path(spark, "reports"), settings
    )


def _listed(files: DataFrame, *extra_columns: str) -> DataFrame:
    name_columns = [
        camel_case(F.col(name)).alias(name) for name in ("datatype", "category")
    ]
    return files.select("zone", *SUBJECT, *name_columns, "file_name", *extra_columns)


def _with_file_names(run: ReportRun) -> DataFrame:
    series_key = series_columns(run.rows)
    return run.rows.join(run.files.select(*series_key, "file_name"), series_key)


def _session_id() -> Column:
    """Return the session ID from the first cell of a session report. An empty string is a valid ID."""
    return F.get("cells", 0).alias("session_id")
