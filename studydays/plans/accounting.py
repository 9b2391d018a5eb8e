"""Audit every data folder and phone stream in an archive, counting its reports or explaining why it has none."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.keys import SUBJECT
from studydays.operators.frames import union_sources
from studydays.operators.summaries import summarize
from studydays.phone.reports import get_selected_streams
from studydays.phone.streams import SUPPORTED_STREAMS
from studydays.plans.reporting import DATA_TYPES, check_consents, summarize_subjects
from studydays.settings import Settings
from studydays.sources.archive import Archive
from studydays.sources.manifest import (
    PATH_COLUMNS,
    is_data_file,
    is_visible_folder,
    path_segment,
)

_DATA_FOLDER_KEY = ["zone", *SUBJECT, "data_type"]


def audit_sources(
    archive: Archive | DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``n_files``, ``n_reports`` and an ``outcome`` for each selected source, including empty ones.

    A source is a data type folder in one zone. A phone folder with streams is instead split into one source per stream,
    across all devices. The archive must include folder entries, as a tree or folder listing does. Eligible subjects'
    files are summarized as in a per-zone run, but no reports are written. The outcome is the first that applies:

    - ``no_sheet``, ``no_consent``, ``no_folder``: the subject is not eligible, so none of their files were read;
    - ``no_raw``: the data type folder has no ``raw`` subfolder;
    - ``unknown_type``, ``skipped_stream``, ``unknown_stream``: the data is unsupported or was not selected;
    - ``no_files``, or ``no_usable_data`` if all files and lines were rejected;
    - ``reported``.
    """
    settings = replace(settings, per_zone=True)
    archive = Archive.of(archive, settings.selection)
    cohort = check_consents(archive, settings)
    listing = archive.where(settings.selection.admits()).listing
    series = summarize_subjects(
        archive, cohort.consents, settings
    ).rows.withColumnRenamed("datatype", "data_type")
    reports = series.select(*_DATA_FOLDER_KEY, "category").distinct()
    audit_inputs = [
        _list_sources(listing),
        listing.where(is_data_file()).selectExpr(*PATH_COLUMNS, "1 AS n_files"),
        reports.selectExpr(
            *_DATA_FOLDER_KEY,
            "if(data_type = 'phone', category, NULL) AS stream",
            "1 AS n_reports"
        ),
    ]
    aggregates = {
        "has_raw": F.max("has_raw"),
        "n_files": F.count("n_files"),
        "n_reports": F.count("n_reports"),
    }
    # If a phone folder has streams, files outside those streams are not attributed to any source.
    sources = summarize(union_sources(audit_inputs), PATH_COLUMNS, aggregates).dropna(
        subset="has_raw"
    )

    stream = F.col("stream")
    outcome = (
        F.when(F.col("status") != "eligible", F.col("status"))
        .when(~F.col("has_raw"), "no_raw")
        .when(~F.col("data_type").isin(*DATA_TYPES), "unknown_type")
        .when(~stream.isin(SUPPORTED_STREAMS), "unknown_stream")
        .when(~stream.isin(get_selected_streams(settings)), "skipped_stream")
        .when(F.col("n_files") == 0, "no_files")
        .when(F.col("n_reports") == 0, "no_usable_data")
        .otherwise("reported")
    )
    return sources.join(cohort.statuses, SUBJECT).select(
        *PATH_COLUMNS, "n_files", "n_reports", outcome.alias("outcome")
    )


def _list_sources(listing: DataFrame) -> DataFrame:
    """Return the ``PATH_COLUMNS`` and ``has_raw`` flag for each source."""
    is_raw = (path_segment("stage") == "raw") & (
        is_visible_folder("stage") | is_visible_folder("stream")
    )
    folders = listing.where(is_visible_folder("data_type") | is_raw)
    aggregates = {"has_raw": F.count_if(is_raw) > 0, "streams": F.collect_set("stream")}
    folder_summary = summarize(folders, _DATA_FOLDER_KEY, aggregates)
    return folder_summary.select(
        *_DATA_FOLDER_KEY, F.explode_outer("streams").alias("stream"), "has_raw"
    )
