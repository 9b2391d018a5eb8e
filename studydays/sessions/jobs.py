"""Session jobs that read from a directory of tables. Their reports are written by ``plans.archive_jobs``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.functions.clock import NEW_YORK, local_date
from studydays.keys import SUBJECT
from studydays.operators.frames import union_sources
from studydays.sessions.names import (
    behav_files,
    eye_files,
    interview_files,
    physio_files,
)
from studydays.sources.tables import read_table


def session_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata parsed from each session filename, or the ``reason`` the site should rename the file."""
    archive = read_table(spark, data_dir, "archive_files")
    files = union_sources(
        reader(archive)
        for reader in (behav_files, eye_files, physio_files, interview_files)
    )
    fields = [
        F.when(F.col("reason").isNull(), F.col(name)).alias(name)
        for name in ("category", "session")
    ]
    session_date = local_date(F.col("ts"), NEW_YORK).alias("session_date")
    return files.select("path", *SUBJECT, "data_type", *fields, session_date, "reason")
