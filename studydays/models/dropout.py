"""Predict from a subject's first two weeks whether their phone data will stop within six weeks."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studydays.keys import SUBJECT
from studydays.models.classifier import Classifier, feature_array, quality
from studydays.operators.frames import union_sources
from studydays.operators.summaries import per_study_day
from studydays.workspace import materialize, run_concurrently, save_table

EARLY_DAYS = 14
HORIZON_DAYS = 42
FOLDS = 5

_ACTIVITY_TYPES = ("samples", "logged", "surveys")
_REGULARIZATION = 0.05
_SUBJECTS_PER_BUCKET = 10_000


def build_subject_examples(
    motion: DataFrame, log: DataFrame, consents: DataFrame
) -> DataFrame:
    """Build the ``dropped_out`` label and early-period features for each subject with early motion data.

    ``motion`` and ``log`` are hourly counts per stream.
    """
    activity_type = F.when(F.col("stream") == "survey_timings", "surveys").otherwise(
        "logged"
    )
    hourly_counts = union_sources(
        [
            motion.withColumn("kind", F.lit("samples")),
            log.withColumn("kind", activity_type),
        ]
    )
    aggregations = {
        name: F.sum(F.when(F.col("kind") == name, F.col("n")).otherwise(0))
        for name in _ACTIVITY_TYPES
    }
    day = F.col("day")
    is_early = day.between(1, EARLY_DAYS)
    midpoint = EARLY_DAYS // 2
    period_filters = [day.between(1, midpoint), day.between(midpoint + 1, EARLY_DAYS)]

    last_early_day = F.max(F.when(is_early & (F.col("samples") > 0), day))
    features = [
        *(
            F.count_if(in_period & (F.col(name) > 0))
            for name in _ACTIVITY_TYPES
            for in_period in period_filters
        ),
        *(
            F.log1p(F.sum(F.when(is_early, F.col(name)).otherwise(0)))
            for name in _ACTIVITY_TYPES
        ),
        last_early_day,
    ]
    subjects = (
        per_study_day(hourly_counts, consents, SUBJECT, aggregations)
        .groupBy(*SUBJECT)
        .agg(
            (F.max(F.when(F.col("samples") > 0, day)) <= HORIZON_DAYS).alias(
                "dropped_out"
            ),
            last_early_day.alias("last_early_day"),
            feature_array(features),
        )
    )
    return subjects.dropna(subset="last_early_day").drop("last_early_day")


def assign_folds(subjects: DataFrame) -> DataFrame:
    """Deterministically assign subjects to folds of nearly equal size by hashing the subject key.

    Subjects are numbered within hash buckets of bounded size to avoid a single-partition sort.
    """
    subject_hash = F.xxhash64(*SUBJECT)
    bucket = F.pmod(subject_hash, F.lit(subjects.count() // _SUBJECTS_PER_BUCKET + 1))
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy(subject_hash, *SUBJECT)
    )
    return subjects.withColumn("fold", ((bucket + row_number) % FOLDS).cast("int"))


def cross_validate_dropout(
    motion: DataFrame,
    log: DataFrame,
    consents: DataFrame,
    consented_before: datetime.date,
    output_dir: str,
) -> DataFrame:
    """Return out-of-fold dropout predictions for each subject and save their ``quality`` metrics.

    Subjects who consented on or after ``consented_before`` are excluded, as they have not had time to drop out.
    """
    eligible_consents = consents.where(F.col("consent_date") < consented_before)
    subjects = materialize(
        build_subject_examples(motion, log, eligible_consents), "subject-examples"
    )
    examples = materialize(assign_folds(subjects), "folds")

    def score_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        classifier = Classifier.fit(
            examples.where(~is_held_out), "dropped_out", _REGULARIZATION
        )
        return classifier.score(examples.where(is_held_out), "p_dropout").withColumn(
            "share", F.lit(classifier.share)
        )

    scored = union_sources(
        run_concurrently(
            motion.sparkSession, *(partial(score_fold, fold) for fold in range(FOLDS))
        )
    )
    save_table(
        quality(scored, "dropped_out", "p_dropout", F.col("share")),
        f"{output_dir}/quality",
    )
    return scored.select(*SUBJECT, "dropped_out", "fold", "p_dropout")
