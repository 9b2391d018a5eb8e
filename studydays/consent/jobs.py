"""Consent jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.consent.audit import find_unconsented_data
from studydays.consent.gate import early_filter, eligibility
from studydays.consent.register import (
    UPSERT_ACTIONS,
    merge_sheets,
    read_consents,
    rebase_series,
)
from studydays.consent.sheets import scan_sheets, sheet_dates
from studydays.keys import STREAM_KEY, SUBJECT
from studydays.phone.summaries import motion_daily
from studydays.sinks.stored_table import VersionedTable
from studydays.sources.archive import Archive
from studydays.sources.rejects import rejected
from studydays.sources.tables import (
    DEVICE_TABLES,
    count_by_time_bucket,
    union_hourly_counts,
    read_table,
)
from studydays.workspace import new_folder_path, save_table


def consent_sheet_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid consent dates from the archive's sheets, writing invalid sheets and lines to ``rejects``."""
    output_dir = output_dir or new_folder_path(spark, "consent-scan")
    sheets = scan_sheets(read_table(spark, data_dir, "archive_files"))
    save_table(rejected(sheets), f"{output_dir}/rejects")
    return sheet_dates(sheets)


def consent_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing eligibility of each subject in the archive, with the reason for any exclusion."""
    archive = Archive.of(read_table(spark, data_dir, "archive_files"))
    return eligibility(archive.listing, scan_sheets(archive))


def merge_consent_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the stored register from ``consent_rows``, merge the current sheets and return the changes.

    Rerunning with the same ``output_dir`` merges the latest sheets. If nothing has changed, the most recent change
    log entry is returned.
    """
    output_dir = output_dir or new_folder_path(spark, "consent-register")
    register = VersionedTable(spark, f"{output_dir}/register", SUBJECT)
    register.write(read_consents(spark, data_dir), load=0)
    sheets = scan_sheets(read_table(spark, data_dir, "archive_files"))
    return merge_sheets(
        register, VersionedTable(spark, f"{output_dir}/changes"), sheets
    )


def rebase_after_consent_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily motion counts using the old consent dates, then rewrite only subjects whose consent changed.

    Rerunning with the same ``output_dir`` replays all logged merges not yet applied to the stored table.
    """
    output_dir = output_dir or new_folder_path(spark, "rebase")
    motion = read_table(spark, data_dir, "phone_motion")

    def build_series(consents: DataFrame) -> DataFrame:
        return motion_daily(
            count_by_time_bucket(motion.transform(early_filter(consents)), STREAM_KEY),
            consents,
        )

    daily_table = VersionedTable(
        spark, f"{output_dir}/motion_daily", SUBJECT, cluster_by=SUBJECT
    )
    if not daily_table.loads():
        daily_table.write(build_series(read_consents(spark, data_dir)), load=0)
    changes = merge_consent_sheets(spark, data_dir, output_dir)
    change_log = VersionedTable(spark, f"{output_dir}/changes")
    for load_id in sorted(set(change_log.loads()) - set(daily_table.loads())):
        rebase_series(
            daily_table,
            STREAM_KEY,
            change_log.read_load(load_id),
            build_series,
            load_id,
        )
    rewrite_flags = changes.select(
        *SUBJECT, F.col("action").isin(UPSERT_ACTIONS).alias("rewritten")
    )
    return daily_table.read().join(rewrite_flags, SUBJECT)


def unconsented_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all device tables for rows that lack consent or predate it."""
    hourly_counts = union_hourly_counts(
        spark, data_dir, DEVICE_TABLES, by=[*SUBJECT, "upload_id"]
    )
    return find_unconsented_data(
        hourly_counts, read_table(spark, data_dir, "consent_rows")
    )
