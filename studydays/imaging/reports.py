"""Build the rows of the three imaging reports from raw DICOM files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.imaging.dicom import parse_stored_headers
from studydays.imaging.series import (
    DEMOGRAPHIC_COLUMNS,
    SCAN_SETTING_COLUMNS,
    aggregate_series,
)
from studydays.operators.frames import union_sources
from studydays.settings import Settings
from studydays.sinks.reports import report_rows
from studydays.sources.rejects import SummaryResult, filter_valid_rows, rejected
from studydays.workspace import materialize

# Measure columns of the series and BOLD reports, in output order.
SERIES_INFO_COLUMNS = [
    "XNAT_sessionID",
    "seriesDesc",
    "seriesType",
    "seriesNum",
    *SCAN_SETTING_COLUMNS,
    "frameNum",
    "seriesDurationSec",
]
BOLD_PARAM_COLUMNS = [
    "XNAT_sessionID",
    "seriesNum",
    "seriesType",
    "seriesDesc",
    "frameNum",
    "seriesDurationSec",
]


def imaging_findings(contents: DataFrame, settings: Settings) -> SummaryResult:
    """Build report rows for all series, for BOLD series only, and for distinct scanner and demographic details."""
    headers = parse_stored_headers(contents)
    attributes = [
        "seriesDesc",
        "seriesType",
        *SCAN_SETTING_COLUMNS,
        *DEMOGRAPHIC_COLUMNS,
    ]
    aggregated = aggregate_series(
        filter_valid_rows(headers),
        attributes,
        settings.owner,
        settings.input_tz,
        settings.output_tz,
    )
    series = materialize(aggregated, "image-series")
    reports = [
        report_rows(series, "mri", F.lit("seriesInfo"), SERIES_INFO_COLUMNS),
        report_rows(
            series.where(F.col("seriesType") == "bold"),
            "mri",
            F.lit("boldParams"),
            BOLD_PARAM_COLUMNS,
        ),
        report_rows(
            series, "mri", F.lit("deviceinfoDemographics"), DEMOGRAPHIC_COLUMNS
        ).distinct(),
    ]
    return SummaryResult(union_sources(reports), rejected(headers))
