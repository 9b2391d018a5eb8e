"""Predict the probability that a subject's next day has no data, based on their past hourly counts."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydays.keys import SUBJECT
from studydays.models.classifier import Classifier, feature_array, quality
from studydays.operators.calendar import fill_missing_days
from studydays.operators.summaries import per_study_day
from studydays.workspace import materialize, save_table

HISTORY_DAYS = 7

_REGULARIZATION = 0.01


def build_day_examples(hourly_counts: DataFrame, consents: DataFrame) -> DataFrame:
    """Build the ``is_empty`` label and lagged features for each day with at least a week of history."""
    daily_counts = per_study_day(
        hourly_counts, consents, SUBJECT, {"n": F.sum("n")}
    ).where(F.col("day") >= 1)
    partition_cols = [*SUBJECT, "consent_date"]
    all_days = fill_missing_days(daily_counts, partition_cols).withColumns(
        {
            "is_empty": F.col("n").isNull(),
            "local_date": F.date_add("consent_date", F.col("day") - 1),
        }
    )
    subject_window = Window.partitionBy(*partition_cols).orderBy("day")
    history_window = subject_window.rowsBetween(Window.unboundedPreceding, -1)
    empty_flag = F.col("is_empty").cast("double")
    is_weekend = F.weekday("local_date") >= 5

    def past_empty_rate(condition: Column) -> Column:
        return F.avg(F.when(condition, empty_flag)).over(history_window)

    features = [
        *(
            F.avg(empty_flag).over(subject_window.rowsBetween(-lookback, -1))
            for lookback in (1, 2, 7, 28)
        ),
        F.avg(empty_flag).over(history_window),
        F.when(is_weekend, past_empty_rate(is_weekend)).otherwise(
            past_empty_rate(~is_weekend)
        ),
        is_weekend,
        F.log(
            F.col("day")
            - F.max(F.when(F.col("is_empty"), 0).otherwise(F.col("day"))).over(
                history_window
            )
        ),
        F.log1p(F.coalesce(F.lag("n").over(subject_window), F.lit(0))),
    ]
    examples = all_days.select(
        *SUBJECT, "day", "local_date", "is_empty", feature_array(features)
    )
    return examples.where(F.col("day") > HISTORY_DAYS)


def forecast_empty_days(
    hourly_counts: DataFrame,
    consents: DataFrame,
    cutoff: datetime.date,
    output_dir: str,
) -> DataFrame:
    """Train on the days before ``cutoff``, score the rest, and save the ``model`` and its ``quality`` metrics."""
    spark = hourly_counts.sparkSession
    examples = materialize(build_day_examples(hourly_counts, consents), "day-examples")
    is_training = F.col("local_date") < cutoff
    Classifier.fit(examples.where(is_training), "is_empty", _REGULARIZATION).save(
        spark, f"{output_dir}/model"
    )
    classifier = Classifier.load(spark, f"{output_dir}/model")
    scored = classifier.score(examples.where(~is_training), "p_empty").select(
        *SUBJECT, "day", "is_empty", "p_empty"
    )
    save_table(
        quality(scored, "is_empty", "p_empty", F.lit(classifier.share)),
        f"{output_dir}/quality",
    )
    return scored
