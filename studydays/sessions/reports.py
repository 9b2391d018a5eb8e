"""Build report rows from session filenames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.keys import SUBJECT
from studydays.operators.calendar import label_slots
from studydays.operators.summaries import Measures, row_count, summarize
from studydays.sessions import names
from studydays.settings import Settings
from studydays.sinks.reports import labelled_report_rows, report_rows
from studydays.sources.rejects import SummaryResult, filter_valid_rows, rejected
from studydays.workspace import materialize

_RETAINED_COLUMNS = {
    "path",
    "zone",
    *SUBJECT,
    "category",
    "task",
    "session",
    "ts",
    "reason",
}


def behav_findings(archive: DataFrame, settings: Settings) -> SummaryResult:
    measures = {
        "session_id": _concat_sessions(F.collect_set("session")),
        **row_count("nSeries"),
    }
    return _counted(
        names.behav_files(archive, settings.site_tz), "mri_behav", measures, settings
    )


def physio_findings(archive: DataFrame, settings: Settings) -> SummaryResult:
    measures = {
        "session_id": _concat_sessions(F.collect_set("session")),
        **row_count("nFiles"),
    }
    return _counted(
        names.physio_files(archive, settings.site_tz), "physio", measures, settings
    )


def interview_findings(archive: DataFrame, settings: Settings) -> SummaryResult:
    return _counted(
        names.interview_files(archive, settings.site_tz),
        "onsite_interview",
        row_count("nFiles"),
        settings,
    )


def eye_findings(archive: DataFrame, settings: Settings) -> SummaryResult:
    """Report each day's session IDs, followed by a file count for each task."""
    files = _stored(names.eye_files(archive, settings.site_tz))
    group_key = [*settings.owner, "category", *settings.slot]
    task_measures = {"sessions": F.collect_set("session"), **row_count("n")}
    daily_measures = {
        "session_id": _concat_sessions(
            F.array_distinct(F.flatten(F.collect_set("sessions")))
        ),
        "counts": F.map_from_entries(F.collect_list(F.struct("task", "n"))),
    }
    summary = summarize(
        summarize(
            settings.localize(filter_valid_rows(files)),
            [*group_key, "task"],
            task_measures,
        ),
        group_key,
        daily_measures,
    )
    rows = labelled_report_rows(
        label_slots(summary), "mri_eye", always=F.array(), before=["session_id"]
    )
    return SummaryResult(rows, rejected(files))


def _counted(
    files: DataFrame, datatype: str, measures: Measures, settings: Settings
) -> SummaryResult:
    files = _stored(files)
    summary = summarize(
        settings.localize(filter_valid_rows(files)),
        [*settings.owner, "category", *settings.slot],
        measures,
    )
    return SummaryResult(
        report_rows(label_slots(summary), datatype, F.col("category"), list(measures)),
        rejected(files),
    )


def _stored(files: DataFrame) -> DataFrame:
    """Materialize the session files, a small subset of all paths, so the full listing is scanned only once."""
    return materialize(
        files.select(*(name for name in files.columns if name in _RETAINED_COLUMNS)),
        "session-files",
    )


def _concat_sessions(sessions: Column) -> Column:
    return F.array_join(F.sort_array(sessions), ";")
