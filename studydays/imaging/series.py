"""Aggregate image headers to one row per series in the study protocol."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import NEW_YORK, UTC
from studydays.functions.numbers import finite_or_null, round_half_even
from studydays.keys import SUBJECT
from studydays.operators.calendar import label_slots, localize, with_study_day
from studydays.operators.frames import compute_once
from studydays.operators.summaries import Measures, summarize

SERIES_KEY = [*SUBJECT, "session_dir", "seriesNum"]
CALENDAR_COLUMNS = ["day", "weekday", "timeofday"]

SCAN_SETTING_COLUMNS = ["tr", "te", "sliceThickness", "flipAngle"]
DEMOGRAPHIC_COLUMNS = [
    "XNAT_sessionID",
    "software",
    "weight",
    "age",
    "manufacturer",
    "manufacturerModel",
    "device",
    "fieldStrength",
]

# Imaging reports encode Sunday as 0, whereas all other reports use 7.
_SUNDAY = 0
_ROUNDED_COLUMNS = ("sliceThickness", "weight")


def series_type() -> Column:
    """Derive the protocol scan type from the series description. Returns null for single-band calibration images."""
    description = F.col("series_description")
    return (
        F.when(description.endswith("SBRef"), None)
        .when(description.startswith("SMS"), "bold")
        .when(description.startswith("ASL"), "asl")
        .when(description.startswith("T1") & description.endswith("RMS"), "t1")
    )


def _bold_task() -> Column:
    task = F.substring_index("series_description", "_", -1)
    return F.when(
        series_type() == "bold", F.when(task.startswith("REST"), "REST").otherwise(task)
    )


def _field_of_view() -> Column:
    width, height = (
        F.floor(finite_or_null(F.get("pixel_spacing", axis) * F.col("image_rows")))
        for axis in (0, 1)
    )
    return F.concat(width, F.lit(" * "), height)


def _series_attribute_columns() -> dict[str, Column]:
    """Map report column names to expressions that derive series attributes from a file's tags."""
    return {
        "XNAT_sessionID": F.coalesce("accession_number", "patient_id", "patient_name"),
        "seriesDesc": F.col("series_description"),
        "seriesType": series_type(),
        "boldType": _bold_task(),
        "tr": finite_or_null("repetition_time"),
        "te": finite_or_null("echo_time"),
        "sliceThickness": finite_or_null("slice_thickness"),
        "flipAngle": finite_or_null("flip_angle"),
        "fov": _field_of_view(),
        "software": F.col("software_versions"),
        "weight": finite_or_null("patient_weight"),
        "age": F.regexp_replace("patient_age", r"\D", "").try_cast("int"),
        "manufacturer": F.col("manufacturer"),
        "manufacturerModel": F.col("manufacturer_model_name"),
        "device": F.col("device_serial_number"),
        "fieldStrength": finite_or_null("magnetic_field_strength"),
    }


def aggregate_series(
    headers: DataFrame,
    attributes: Sequence[str],
    owner_key: Sequence[str] = SUBJECT,
    input_tz: str = UTC,
    output_tz: str = NEW_YORK,
    extra: Measures | None = None,
) -> DataFrame:
    """Return one row per protocol series, with its local date, ``frameNum`` and ``seriesDurationSec``.

    Files without a series number or a valid timestamp are ignored. The timestamp and requested ``attributes`` come
    from the file whose path sorts first. This is a single aggregation, so it also supports streaming DataFrames.
    """
    protocol_headers = headers.where(
        F.col("series_number").isNotNull() & series_type().isNotNull()
    )
    instant = clock.local_to_utc(
        clock.parse_scanner_time(F.col("study_date"), F.col("study_time")), input_tz
    )
    valid_headers = compute_once(protocol_headers, "ts", instant).dropna(subset="ts")
    attribute_columns = _series_attribute_columns()
    attribute_struct = F.struct(
        "ts",
        *(
            attribute_columns[name].alias(name)
            for name in dict.fromkeys(["tr", *attributes])
        )
    )
    series = summarize(
        valid_headers,
        [*owner_key, "session_dir", F.col("series_number").alias("seriesNum")],
        {
            "first": F.min_by(attribute_struct, "path"),
            "frameNum": F.max("instance_number"),
            **(extra or {}),
        },
    )
    rounded_columns = {
        name: round_half_even(F.col(name))
        for name in _ROUNDED_COLUMNS
        if name in attributes
    }
    duration = F.col("tr") * F.col("frameNum") / 1000
    series_with_duration = series.select("*", "first.*").withColumns(
        {**rounded_columns, "seriesDurationSec": duration}
    )
    return label_slots(
        localize(series_with_duration, output_tz, keep_repeated_hour=True).drop(
            "first", "offset_sec"
        ),
        _SUNDAY,
    )


def get_consented_series(
    headers: DataFrame, consents: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    return with_study_day(aggregate_series(headers, attributes), consents)
