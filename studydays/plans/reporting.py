"""The archive job: read consent sheets and raw files, and write one CSV report per series."""

import datetime
import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.consent.gate import eligibility
from studydays.consent.sheets import scan_sheets
from studydays.imaging.reports import imaging_findings
from studydays.keys import SUBJECT
from studydays.operators.calendar import append_empty_days, in_day_range, with_study_day
from studydays.operators.frames import single_row, union_sources
from studydays.phone.reports import phone_findings
from studydays.phone.streams import SUPPORTED_STREAMS
from studydays.plans.reading import contents_table, read_contents
from studydays.sessions.reports import (
    behav_findings,
    eye_findings,
    interview_findings,
    physio_findings,
)
from studydays.settings import Settings
from studydays.sinks.reports import (
    ROW_SCHEMA,
    ReportFolder,
    get_renamed_files,
    report_lines,
    series_columns,
)
from studydays.sources.archive import Archive
from studydays.sources.manifest import is_data_file
from studydays.sources.rejects import REJECTS, filter_by_sources, rejected
from studydays.workspace import (
    DeferredTable,
    materialize,
    run_concurrently,
    save_table,
    unique_name,
)
from studydays.wrist.exports import actigraphy_findings
from studydays.wrist.forms import watch_swap_findings

# Map each data type's folder name to the function that summarises it. Some types are summarised from
# file contents, the others from file names alone.
CONTENT_BASED_TYPES = {
    "phone": phone_findings,
    "actigraphy": actigraphy_findings,
    "mri": imaging_findings,
    "surveys": watch_swap_findings,
}
FILENAME_BASED_TYPES = {
    "mri_behav": behav_findings,
    "mri_eye": eye_findings,
    "physio": physio_findings,
    "onsite_interview": interview_findings,
}
DATA_TYPES = CONTENT_BASED_TYPES | FILENAME_BASED_TYPES

REJECTS_FOLDER = ".rejects"
DEFAULT_START_DATE = "1970-01-01"


class ReportRun(NamedTuple):
    """The result of a reporting run.

    Attributes:
        files: One row per report written, with its series, file name, day range and row counts.
        rows: The report rows in those files, including empty days.
        rejects: The rejected files and lines, with reasons.
    """

    files: DataFrame
    rows: DataFrame
    rejects: DataFrame


class Cohort(NamedTuple):
    """The eligibility ``status`` of each selected subject, and the ``rejects`` from the consent sheets."""

    statuses: DataFrame
    rejects: DataFrame

    @property
    def consents(self) -> DataFrame:
        """The ``consent_date`` of each eligible subject."""
        return self.statuses.where(F.col("status") == "eligible").select(
            *SUBJECT, "consent_date"
        )


class Summaries(NamedTuple):
    """Materialized report ``rows`` (excluding empty days), their count, the CSV ``lines``, and the ``rejects``."""

    rows: DataFrame
    n_rows: int
    lines: DataFrame
    rejects: list[DataFrame]


def report_archive(
    archive: Archive | DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
    rejects_dir: str | None = None,
) -> ReportRun:
    """Write reports for every selected subject who is eligible according to the archive's consent sheets.

    The job is idempotent: rerunning it, even after an interruption, produces the same files.
    """
    archive = Archive.of(archive, settings.selection)
    cohort = check_consents(archive, settings)
    return report_subjects(
        archive, cohort.consents, output_dir, settings, rejects_dir, cohort.rejects
    )


def check_consents(archive: Archive, settings: Settings) -> Cohort:
    """Determine subject eligibility, reading only the consent sheets of the selected studies."""
    _validate_selection(settings)
    cohort_archive = archive.where(
        replace(settings.selection, data_types=(), streams=()).admits()
    )
    sheets = scan_sheets(cohort_archive, settings.consent_zone)
    return Cohort(
        materialize(
            eligibility(cohort_archive.listing, sheets, settings.consent_zone),
            "consents",
        ),
        rejected(sheets),
    )


def report_one_subject(
    archive: Archive | DataFrame,
    output_dir: str,
    study: str,
    subject: str,
    data_type: str,
    start_date: str = DEFAULT_START_DATE,
    settings: Settings = Settings(),
    rejects_dir: str | None = None,
) -> ReportRun:
    """Write reports for one subject and data type, with ``start_date`` as day 1 and no consent check.

    Raises before writing anything if the date is malformed or the subject has no files of that type.
    """
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", start_date):
        raise ValueError(f"The start date must be YYYY-MM-DD, not {start_date!r}")
    first_date = datetime.date.fromisoformat(start_date)
    selection = replace(
        settings.selection, studies=[study], subjects=[subject], data_types=[data_type]
    )
    archive = Archive.of(archive, selection)
    if archive.where(selection.admits() & is_data_file()).listing.isEmpty():
        raise FileNotFoundError(
            f"No {data_type} files for subject {subject} of study {study}"
        )
    consents = single_row(
        archive.entries.sparkSession,
        study=study,
        subject=subject,
        consent_date=first_date,
    )
    return report_subjects(
        archive,
        consents,
        output_dir,
        replace(settings, selection=selection),
        rejects_dir,
    )


def report_subjects(
    archive: Archive | DataFrame,
    consents: DataFrame,
    output_dir: str | ReportFolder,
    settings: Settings = Settings(),
    rejects_dir: str | None = None,
    upstream_rejects: DataFrame | None = None,
) -> ReportRun:
    """Write reports from the selected files of the subjects in ``consents``, counting days from ``consent_date``.

    Rejected files and lines are saved as described in ``save_rejects``.
    """
    spark = consents.sparkSession
    folder = (
        ReportFolder(spark, output_dir) if isinstance(output_dir, str) else output_dir
    )
    rows, n_rows, lines, rejects = summarize_subjects(
        Archive.of(archive, settings.selection), consents, settings
    )
    write_rejects = partial(
        save_rejects, output_dir=folder.path, rejects_dir=rejects_dir
    )

    def save_rejects_and_fill_days() -> tuple[DataFrame, DataFrame]:
        saved_rejects = write_rejects(
            rejects if upstream_rejects is None else [upstream_rejects, *rejects]
        )
        filled_rows = append_empty_days(rows, series_columns(rows))
        return (
            filled_rows.where(in_day_range(settings.day_from, settings.day_to)),
            saved_rejects,
        )

    write_files = partial(folder.write_lines, lines, settings.naming, n_rows)
    written_files, (written_rows, saved_rejects) = run_concurrently(
        spark, write_files, save_rejects_and_fill_days
    )
    if folder.n_renamed:
        saved_rejects = saved_rejects.unionByName(
            write_rejects([rejected(get_renamed_files(written_files))])
        )
    return ReportRun(written_files, written_rows, saved_rejects)


def summarize_subjects(
    archive: Archive, consents: DataFrame, settings: Settings
) -> Summaries:
    """Summarise the selected data types concurrently. Reads only the required files, but scans ``consents`` repeatedly."""
    _validate_selection(settings)
    spark = consents.sparkSession
    files = filter_archive(archive, consents, settings)
    rejects = []
    content_based_types, filename_based_types = (
        [name for name in get_selected_data_types(settings) if name in registry]
        for registry in (CONTENT_BASED_TYPES, FILENAME_BASED_TYPES)
    )
    table = DeferredTable(
        spark,
        "report-rows",
        ", ".join([*(f"{name} string" for name in settings.owner), ROW_SCHEMA]),
    )

    def build_plan(data_type: str, source: DataFrame) -> DataFrame:
        result = DATA_TYPES[data_type](source, settings)
        if result.rejects is not None:
            rejects.append(result.rejects)
        return with_study_day(result.rows, consents).drop("local_date", "consent_date")

    def append_summary(data_type: str, source: DataFrame) -> None:
        table.add(build_plan(data_type, source))

    def summarize_contents() -> None:
        # Build the widest plan (phone) while the files are read. The others materialize intermediate tables, so must wait.
        contents = contents_table(spark, settings)
        planning_tasks = [
            partial(build_plan, name, contents.rows)
            for name in content_based_types
            if name == "phone"
        ]
        _, *plans = run_concurrently(
            spark,
            partial(read_contents, files, content_based_types, settings, contents),
            *planning_tasks,
        )
        rejects.append(rejected(filter_by_sources(contents.rows, REJECTS)))
        summary_tasks = [
            partial(append_summary, name, contents.rows)
            for name in content_based_types
            if name != "phone"
        ]
        run_concurrently(
            spark, *(partial(table.add, rows) for rows in plans), *summary_tasks
        )

    def summarize_filenames_and_build_lines() -> DataFrame:
        for name in filename_based_types:
            append_summary(name, files.where(F.col("data_type") == name).listing)
        return report_lines(table.rows, settings.naming)

    lines, *_ = run_concurrently(
        spark,
        summarize_filenames_and_build_lines,
        *([summarize_contents] if content_based_types else []),
    )
    return Summaries(table.rows, table.finish(), lines, rejects)


def get_selected_data_types(settings: Settings) -> list[str]:
    return list(dict.fromkeys(settings.selection.data_types or DATA_TYPES))


def filter_archive(
    archive: Archive, consents: DataFrame, settings: Settings
) -> Archive:
    """Filter the archive to the selected entries of the subjects in ``consents``."""
    return archive.where(settings.selection.admits()).among(consents.select(*SUBJECT))


def save_rejects(
    rejects: Sequence[DataFrame], output_dir: str, rejects_dir: str | None
) -> DataFrame:
    """Save a run's rejects as ``rejects-<time>`` under ``rejects_dir``, which defaults to ``<output_dir>/.rejects``.

    No table is written if there are no rejects.
    """
    all_rejects = union_sources(rejects)
    if all(df.isEmpty() for df in rejects):
        return all_rejects
    return save_table(
        all_rejects,
        f"{rejects_dir or f'{output_dir}/{REJECTS_FOLDER}'}/{unique_name('rejects')}",
    )


def _validate_selection(settings: Settings) -> None:
    selection = settings.selection
    unknown = (set(selection.data_types) - set(DATA_TYPES)) | (
        set(selection.streams) - set(SUPPORTED_STREAMS)
    )
    if unknown:
        raise ValueError(f"Unknown data types or phone streams: {sorted(unknown)}")
