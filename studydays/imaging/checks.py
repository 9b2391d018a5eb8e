"""Imaging data quality checks: missing files, protocol deviations and incomplete visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.imaging.series import SERIES_KEY, SCAN_SETTING_COLUMNS
from studydays.keys import SUBJECT
from studydays.operators.calendar import with_study_day
from studydays.operators.frames import join_lookup
from studydays.operators.summaries import label_counts, summarize
from studydays.workspace import materialize

_VISIT_COUNTS = {
    "mri": "mri_series",
    "mri_behav": "behav_files",
    "mri_eye": "eye_files",
    "physio": "physio_files",
}


def check_series_completeness(headers: DataFrame) -> DataFrame:
    """Count the missing, duplicate and unnumbered images in each series.

    The first missing instance number is either 1 or an existing number plus 1. Each file also emits those two
    candidates, which avoids sorting a series or comparing it with the full range of expected numbers.
    """
    series_key = [*SUBJECT, "session_dir", "series_number"]
    instance_number = F.when(
        F.col("instance_number") >= 1, F.col("instance_number").cast("long")
    )
    exploded_numbers = F.posexplode(
        F.array(instance_number, instance_number + 1, F.lit(1))
    ).alias("role", "number")
    candidates = headers.dropna(subset="series_number").select(
        *series_key, exploded_numbers
    )
    instance_counts = candidates.groupBy(*series_key, "number").agg(
        F.count_if(F.col("role") == 0).alias("files")
    )

    number = F.col("number")
    file_count = F.col("files")
    observed_number = F.when(file_count > 0, number)
    last_instance = F.max(observed_number)
    first_missing = F.min(F.when(file_count == 0, number))
    unnumbered_count = F.sum(F.when(number.isNull(), file_count).otherwise(0))
    missing_count = F.coalesce(last_instance, F.lit(0)) - F.count(observed_number)
    duplicate_count = F.sum(file_count) - unnumbered_count - F.count(observed_number)
    return summarize(
        instance_counts,
        series_key,
        {
            "n_files": F.sum(file_count),
            "n_unnumbered": unnumbered_count,
            "last_instance": last_instance.cast("int"),
            "n_missing": missing_count,
            "first_missing": F.when(first_missing < last_instance, first_missing).cast(
                "int"
            ),
            "n_repeated": duplicate_count,
            "complete": unnumbered_count + missing_count + duplicate_count == 0,
        },
    )


def find_protocol_deviations(series: DataFrame) -> DataFrame:
    """Find scan settings that differ from the mode for their study and description (the lowest value on ties)."""
    series_settings = materialize(
        series.select(*SERIES_KEY, "seriesDesc", *SCAN_SETTING_COLUMNS),
        "series-settings",
    )
    unpivoted = series_settings.unpivot(
        [*SERIES_KEY, "seriesDesc"], SCAN_SETTING_COLUMNS, "setting", "actual_value"
    )
    protocol_key = ["study", "seriesDesc", "setting"]
    actual = F.col("actual_value")
    value_counts = (
        unpivoted.where(actual.isNotNull()).groupBy(*protocol_key, actual).count()
    )
    modes = value_counts.groupBy(*protocol_key).agg(
        F.min_by(actual, F.struct(-F.col("count"), actual)).alias("usual_value"),
        F.max("count").alias("usual_series"),
    )
    deviations = join_lookup(unpivoted, modes, protocol_key).where(
        ~actual.eqNullSafe(F.col("usual_value"))
    )
    return deviations.select(
        *SERIES_KEY, "setting", "seriesDesc", actual, "usual_value", "usual_series"
    )


def reconcile_visits(
    series: DataFrame, session_files: DataFrame, consents: DataFrame
) -> DataFrame:
    """Count image series and localized task, eye and physiology files per scan day, flagging complete visits."""
    scans = series.select(
        *SUBJECT, "local_date", "timeofday", F.lit("mri").alias("data_type")
    )
    visit_records = scans.unionByName(
        session_files.select(*SUBJECT, "local_date", "data_type"),
        allowMissingColumns=True,
    )
    measures = {
        "timeofday": F.min("timeofday"),
        **label_counts(F.col("data_type"), _VISIT_COUNTS),
    }
    daily_counts = with_study_day(
        summarize(visit_records, [*SUBJECT, "local_date"], measures), consents
    )
    return daily_counts.select(
        *SUBJECT,
        "day",
        *measures,
        (F.least(*_VISIT_COUNTS.values()) > 0).alias("complete")
    )
