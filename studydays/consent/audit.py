"""Audit for data held without valid consent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.consent.register import get_listed_subjects
from studydays.keys import SUBJECT
from studydays.operators.calendar import localize
from studydays.operators.frames import join_lookup


def find_unconsented_data(
    hourly_counts: DataFrame, consent_rows: DataFrame
) -> DataFrame:
    """Summarise rows that lack valid consent or predate it, by subject, ``source`` and ``reason``.

    ``hourly_counts`` must be broken down by ``upload_id``.
    """
    localized = localize(hourly_counts, keep_repeated_hour=True)
    listed_subjects = get_listed_subjects(consent_rows).withColumn(
        "is_listed", F.lit(True)
    )
    reason = (
        F.when(F.col("is_listed").isNull(), "not_listed")
        .when(F.col("consent_date").isNull(), "bad_date")
        .when(F.col("local_date") < F.col("consent_date"), "before_consent")
    )
    violations = (
        join_lookup(localized, listed_subjects, SUBJECT, "left")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    return violations.groupBy(*SUBJECT, "source", "reason").agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("upload_id").alias("n_uploads"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
    )
