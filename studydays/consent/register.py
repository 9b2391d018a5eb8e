"""Maintain the register of consent dates and propagate changes to downstream tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.consent.sheets import sheet_dates, with_sheet_status
from studydays.functions.clock import parse_date
from studydays.keys import SUBJECT
from studydays.operators.calendar import fill_missing_days
from studydays.sinks.stored_table import VersionedTable
from studydays.sources.tables import read_table
from studydays.workspace import materialize

UPSERT_ACTIONS = ["inserted", "updated"]


def get_listed_subjects(consent_rows: DataFrame) -> DataFrame:
    """Return each subject listed on a sheet, with ``consent_date`` parsed from their first line (null if invalid)."""
    subject_rows = consent_rows.where(F.col("subject") != "")
    return subject_rows.groupBy(*SUBJECT).agg(
        F.min_by(parse_date(F.col("consent")), "line_no").alias("consent_date")
    )


def get_consent_dates(consent_rows: DataFrame) -> DataFrame:
    return get_listed_subjects(consent_rows).where(F.col("consent_date").isNotNull())


def read_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_consent_dates(read_table(spark, data_dir, "consent_rows"))


def detect_consent_changes(register: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compare the register with the current sheets and return each subject's ``action`` and ``day_shift``.

    Studies without a valid sheet keep their existing dates, so a broken upload cannot withdraw a whole cohort.
    """
    old_date = F.col("old_date")
    new_date = F.col("consent_date")
    joined = register.withColumnRenamed("consent_date", "old_date").join(
        sheet_dates(sheets), SUBJECT, "full"
    )
    action = (
        F.when(~F.col("has_sheet"), "kept")
        .when(old_date.isNull(), "inserted")
        .when(new_date.isNull(), "removed")
        .when(old_date != new_date, "updated")
        .otherwise("unchanged")
    )
    merged_date = F.when(F.col("has_sheet"), new_date).otherwise(old_date)
    return with_sheet_status(joined, sheets).select(
        *SUBJECT,
        action.alias("action"),
        old_date,
        merged_date.alias("consent_date"),
        F.datediff(old_date, merged_date).alias("day_shift")
    )


def merge_sheets(
    register: VersionedTable, change_log: VersionedTable, sheets: DataFrame
) -> DataFrame:
    """Merge the sheets into the register and return the latest change log entry.

    ``change_log`` is a write-ahead log: the first merge, and any later merge with changes, is logged under the next
    load id before being applied. Any interrupted merge is replayed first.
    """
    _apply_change_log(register, change_log)
    changes = detect_consent_changes(register.read(), sheets)
    logged_load_ids = change_log.loads()
    if (
        not logged_load_ids
        or not changes.where(F.col("action").isin(*UPSERT_ACTIONS, "removed")).isEmpty()
    ):
        change_log.write(changes, register.loads()[-1] + 1)
        _apply_change_log(register, change_log)
    return change_log.read_load(change_log.loads()[-1])


def _apply_change_log(register: VersionedTable, change_log: VersionedTable) -> None:
    for load_id in sorted(set(change_log.loads()) - set(register.loads())):
        changes = change_log.read_load(load_id)
        upserts = changes.where(F.col("action").isin(UPSERT_ACTIONS)).select(
            *SUBJECT, "consent_date"
        )
        register.write(
            upserts, load_id, delete=changes.where(F.col("action") == "removed")
        )


def rebase_series(
    table: VersionedTable,
    series_key: Sequence[str],
    changes: DataFrame,
    build_series: Callable[[DataFrame], DataFrame],
    load_id: int,
) -> None:
    """Apply consent changes to a table of gap-filled daily series keyed by subject.

    A date correction only renumbers existing rows, because days before consent are also stored. Only new subjects
    need raw data; ``build_series`` must compute their series from their consents. Rows for withdrawn subjects are
    purged.
    """
    updated, inserted, removed = (
        changes.where(F.col("action") == action)
        for action in ("updated", "inserted", "removed")
    )
    observed_days = table.read(only=updated).where(F.col("weekday").isNotNull())
    with_shift = observed_days.join(updated.select(*SUBJECT, "day_shift"), SUBJECT)
    renumbered = fill_missing_days(
        with_shift.withColumn("day", F.col("day") + F.col("day_shift")).drop(
            "day_shift"
        ),
        series_key,
    )
    table.write_and_erase(
        materialize(renumbered.unionByName(build_series(inserted)), "rebased"),
        load_id,
        removed,
    )
