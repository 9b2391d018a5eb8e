"""Parse metadata from session filenames.

Each reader returns the files of its data type with a ``category`` and a timestamp ``ts``, which is midnight in
the site's time zone on the parsed date. A file whose date cannot be parsed has a rejection ``reason`` instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import NEW_YORK
from studydays.operators.frames import compute_once
from studydays.sources.manifest import select_data_files

_LOCKED_RECORDING_PATTERN = r"(?s)\A.+\.([^.]+)\.lock\z"


def behav_files(archive: DataFrame, site_tz: str = NEW_YORK) -> DataFrame:
    """Parse filenames of the form ``<id>_<yymmdd>_<session>_<run>_<task>.mat``, using the task as the category."""
    files = _tokenize_filenames(select_data_files(archive, "mri_behav"), "mat")
    return _with_filename_date(files, F.size("tokens") == 5, site_tz).withColumn(
        "category", _token(5)
    )


def eye_files(archive: DataFrame, site_tz: str = NEW_YORK) -> DataFrame:
    """Parse eye-tracking filenames and add a ``task`` column.

    Videos are named ``<id>_<yymmdd>_<session>.mov``. Recordings append ``_<run>_<task>_<any>`` to that stem.
    """
    tracking_files = select_data_files(archive, "mri_eye").where(
        F.get("folders", 0) == "eyeTracking"
    )
    is_video = (F.size("tokens") == 3) & F.col("file_name").endswith(".mov")
    files = _with_filename_date(
        _tokenize_filenames(tracking_files, "mov", "edf"),
        is_video | (F.size("tokens") == 6),
        site_tz,
    )
    return files.withColumns(
        {
            "category": F.when(is_video, "mov").otherwise("edf"),
            "task": F.when(is_video, "movEYE").otherwise(
                F.concat(F.lit("edf"), _token(5))
            ),
        }
    )


def physio_files(archive: DataFrame, site_tz: str = NEW_YORK) -> DataFrame:
    """Parse filenames of the form ``<id>_<yymmdd>_<session>.acq``, allowing extra tokens after the session."""
    files = _tokenize_filenames(select_data_files(archive, "physio"), "acq")
    return _with_filename_date(files, F.size("tokens") >= 3, site_tz).withColumn(
        "category", F.lit("acq")
    )


def interview_files(archive: DataFrame, site_tz: str = NEW_YORK) -> DataFrame:
    """Parse ``<session folder>/<name>.<ext>.lock`` paths. The extension gives the category and the folder the date.

    Sites name folders ``<subject>_<yymmdd>``, ``<yymmdd>_MS<n>`` or ``<any>_<Mar052024>_clinical_session``.
    """
    is_recording = (F.size("folders") == 1) & F.col("file_name").rlike(
        _LOCKED_RECORDING_PATTERN
    )
    folder = F.get("folders", 0)
    files = compute_once(
        select_data_files(archive, "onsite_interview").where(is_recording),
        "tokens",
        F.split(folder, "_"),
    )
    has_subject_prefix = _token(1) == F.col("subject")
    has_ms_suffix = _token(-1).startswith("MS")
    is_clinical = folder.endswith("_clinical_session")
    is_session = (
        (F.size("tokens") > 1)
        & (folder != F.col("subject"))
        & (has_subject_prefix | has_ms_suffix | is_clinical)
    )
    short_date = clock.parse_short_date(
        F.when(has_subject_prefix, _token(2)).otherwise(_token(1))
    )
    date = F.when(has_subject_prefix | has_ms_suffix, short_date).otherwise(
        clock.parse_month_name_date(_token(2))
    )
    category = F.lower(F.regexp_extract("file_name", _LOCKED_RECORDING_PATTERN, 1))
    return _with_validated_date(files, is_session, date, site_tz).withColumn(
        "category", category
    )


def _tokenize_filenames(files: DataFrame, *extensions: str) -> DataFrame:
    extension_pattern = rf"\.(?:{'|'.join(extensions)})\z"
    matching_files = files.where(F.col("file_name").rlike(extension_pattern))
    return compute_once(
        matching_files,
        "tokens",
        F.split(F.regexp_replace("file_name", extension_pattern, ""), "_"),
    )


def _token(position: int) -> Column:
    return F.try_element_at("tokens", F.lit(position))


def _with_filename_date(
    files: DataFrame, is_valid_name: Column, site_tz: str
) -> DataFrame:
    return _with_validated_date(
        files, is_valid_name, clock.parse_short_date(_token(2)), site_tz
    ).withColumn("session", _token(3))


def _with_validated_date(
    files: DataFrame, is_valid_name: Column, date: Column, site_tz: str
) -> DataFrame:
    timestamped = compute_once(
        files, "ts", F.when(is_valid_name, clock.local_to_utc(date, site_tz))
    )
    return timestamped.withColumn(
        "reason",
        F.when(~is_valid_name, "bad_name").when(F.col("ts").isNull(), "bad_date"),
    )
