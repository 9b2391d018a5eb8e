"""Compute the percentage of empty time bins for every series in an archive from its raw files."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions.clock import SECONDS_PER_DAY
from studydays.imaging.dicom import parse_stored_headers
from studydays.imaging.series import aggregate_series
from studydays.keys import SUBJECT
from studydays.operators.binning import BinSpec, missingness
from studydays.operators.frames import union_sources
from studydays.phone.streams import SUPPORTED_STREAMS
from studydays.plans.reading import contents_table, read_contents
from studydays.plans.reporting import (
    CONTENT_BASED_TYPES,
    ReportRun,
    check_consents,
    get_selected_data_types,
    save_rejects,
    filter_archive,
)
from studydays.sessions import names
from studydays.settings import Settings
from studydays.sinks.reports import get_renamed_files, write_missingness
from studydays.sources.archive import Archive
from studydays.sources.rejects import (
    REJECTS,
    filter_valid_rows,
    filter_by_sources,
    rejected,
)
from studydays.workspace import materialize
from studydays.wrist import exports, forms

REPORT_TYPE_COLUMNS = ["data_type", "category"]

_SESSION_FILES = {
    "mri_behav": names.behav_files,
    "mri_eye": names.eye_files,
    "physio": names.physio_files,
    "onsite_interview": names.interview_files,
}


def report_missingness(
    archive: Archive | DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
    bins: BinSpec = BinSpec(),
    rejects_dir: str | None = None,
) -> ReportRun:
    """Write a one-row report, with one column per frequency, for each series of the selected, eligible subjects.

    Uses the same events as the daily reports, across all zones and devices, plus those in the hour repeated when
    DST ends. The result's ``rows`` contain the percentages and ``n_events`` for each series.
    """
    settings = replace(
        settings,
        per_second=True,
        keep_repeated_hour=True,
        per_zone=False,
        all_fields=False,
    )
    archive = Archive.of(archive, settings.selection)
    cohort = check_consents(archive, settings)
    files = filter_archive(archive, cohort.consents, settings)
    data_types = get_selected_data_types(settings)
    events, rejects = [], [cohort.rejects]

    if content_based_types := [
        name for name in data_types if name in CONTENT_BASED_TYPES
    ]:
        contents = read_contents(
            files,
            content_based_types,
            settings,
            contents_table(cohort.statuses.sparkSession, settings),
        )
        epoch_seconds = (
            F.unix_date("local_date").cast("long") * SECONDS_PER_DAY
            + F.col("second_of_day")
            - F.col("offset_sec")
        )
        event_counts = contents.withColumn("ts", F.timestamp_seconds(epoch_seconds))
        headers = parse_stored_headers(contents)
        form_records = forms.scan_stored_forms(contents, settings.site_tz)
        mri_series = aggregate_series(
            filter_valid_rows(headers), [], input_tz=settings.input_tz
        )
        events += [
            _to_events(
                filter_by_sources(event_counts, *SUPPORTED_STREAMS),
                "phone",
                F.col("source"),
            ),
            _to_events(
                filter_by_sources(event_counts, "actigraphy"),
                "actigraphy",
                F.lit(exports.CATEGORY),
            ),
            _to_events(mri_series, "mri", F.lit("seriesInfo")),
            _to_events(
                filter_valid_rows(form_records), "surveys", F.lit(forms.CATEGORY)
            ),
        ]
        rejects += map(
            rejected, (filter_by_sources(contents, REJECTS), headers, form_records)
        )
    for name in (name for name in data_types if name in _SESSION_FILES):
        sessions = _SESSION_FILES[name](
            files.where(F.col("data_type") == name).listing, settings.site_tz
        )
        events.append(_to_events(filter_valid_rows(sessions), name, F.col("category")))
        rejects.append(rejected(sessions))

    missingness_df = materialize(
        missingness(
            union_sources(events),
            [*SUBJECT, *REPORT_TYPE_COLUMNS],
            bins,
            totals=["n_events"],
        ),
        "missingness",
    )
    written_files = write_missingness(
        missingness_df, bins.frequencies, output_dir, settings.tag, REPORT_TYPE_COLUMNS
    )
    return ReportRun(
        written_files,
        missingness_df,
        save_rejects(
            [*rejects, rejected(get_renamed_files(written_files))],
            output_dir,
            rejects_dir,
        ),
    )


def _to_events(df: DataFrame, data_type: str, category: Column) -> DataFrame:
    count = F.col("n") if "n" in df.columns else F.lit(1)
    return df.select(*SUBJECT, F.lit(data_type), category, "ts", count).toDF(
        *SUBJECT, *REPORT_TYPE_COLUMNS, "ts", "n_events"
    )
