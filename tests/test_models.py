"""Test model accuracy on held-out data, absence of temporal leakage, and handling of insufficient training data."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from studydays.consent.register import read_consents
from studydays.keys import SUBJECT
from studydays.models import dropout, empty_days, habits, jobs
from studydays.models.classifier import Classifier
from studydays.operators.calendar import localize, with_study_day
from studydays.sources.tables import read_hourly_counts
from studydays.sql_specs import load_sql_spec
from studydays.workspace import ObservedMetrics, materialize
from tests.support import assert_same_rows, utc_datetime, run_sql, tuples, write_table


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_features_do_not_leak_future_data(spark, sample_dir):
    consents = read_consents(spark, sample_dir)
    motion, log = (
        read_hourly_counts(spark, sample_dir, name)
        for name in ("phone_motion", "phone_events")
    )

    def drop_third_week(events):
        return (
            with_study_day(localize(events), consents)
            .where(~F.col("day").between(15, 21))
            .select(*events.columns)
        )

    def collect_features(examples) -> dict:
        return {
            (study, subject): values
            for study, subject, values in tuples(examples.select(*SUBJECT, "features"))
        }

    altered = collect_features(
        empty_days.build_day_examples(drop_third_week(motion), consents).where(
            F.col("day") == 15
        )
    )
    original = collect_features(
        empty_days.build_day_examples(motion, consents).where(F.col("day") == 15)
    )
    assert altered and all(
        original[subject] == values for subject, values in altered.items()
    )
    altered_examples = dropout.build_subject_examples(
        drop_third_week(motion), drop_third_week(log), consents
    )
    assert collect_features(altered_examples) == collect_features(
        dropout.build_subject_examples(motion, log, consents)
    )


@pytest.mark.parametrize(
    "labels, probability", [([], 0.5), ([True, True], 1.0), ([False], 0.0)]
)
def test_classifier_predicts_base_rate_without_both_classes(
    spark, tmp_path, labels, probability
):
    schema = "features array<double>, label boolean"
    examples = spark.createDataFrame([([1.0], label) for label in labels], schema)
    Classifier.fit(examples, "label", 0.1).save(spark, str(tmp_path))
    scored = Classifier.load(spark, str(tmp_path)).score(
        spark.createDataFrame([([2.0], None)], schema), "p"
    )
    assert scored.first().p == probability


def test_clusters_are_compact_converged_and_deterministic(spark, cohort_dir, tmp_path):
    clustered = jobs.cluster_collection_hours(spark, cohort_dir, str(tmp_path))
    hours_sql = f"""
        SELECT DISTINCT study, subject, local_date, hour(local_ts) AS hour
        FROM phone_events JOIN ({load_sql_spec("phone_times")}) USING (utc_time)
    """
    counts = (
        run_sql(cohort_dir, hours_sql)
        .to_pandas()
        .groupby([*SUBJECT, "hour"])
        .size()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    assignments = clustered.toArrow().to_pandas().set_index(SUBJECT).sort_index()
    assert assignments.n_hours.equals(counts.sum(axis=1))

    profiles = counts.div(assignments.n_hours, axis=0)
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3] and np.allclose(
        distances.min(axis=1), assignments.distance
    )
    assert (
        assignments.distance.sum()
        <= ((profiles - profiles.mean()) ** 2).to_numpy().sum() / 2
    )
    assert pd.read_parquet(tmp_path / "clusters").n_subjects.sum() == len(assignments)

    shuffled = habits.build_hourly_profiles(
        read_hourly_counts(spark, cohort_dir, "phone_events")
    ).repartition(5)
    assert_same_rows(
        habits.cluster_profiles(shuffled, str(tmp_path / "again")), clustered
    )


@pytest.mark.parametrize(
    "peaks, clusters",
    [([], 0), ([1] * 9, 1), ([1, 1, 2], 2), ([1] * 500 + [2, 3, 4], 4)],
)
def test_cluster_count_does_not_exceed_distinct_profiles(
    spark, tmp_path, peaks, clusters
):
    rows = [
        ("A", str(index), 20, [float(hour == peak) for hour in range(24)])
        for index, peak in enumerate(peaks)
    ]
    profiles = spark.createDataFrame(
        rows, "study string, subject string, n_hours bigint, profile array<double>"
    )
    assignments = habits.cluster_profiles(profiles, str(tmp_path)).collect()
    assert len(assignments) == len(peaks) and {
        (row.cluster, row.distance) for row in assignments
    } == {(cluster_id, 0) for cluster_id in range(clusters)}


# Synthetic wear states: state -> (is worn, mean temperature, standard deviation of acceleration).
STATES = {
    "active": (True, 31, 0.15),
    "asleep": (True, 32, 0.006),
    "outdoors": (True, 26.5, 0.3),
    "on a desk": (False, 22, 0.004),
}


@pytest.mark.parametrize(
    "states", [list(STATES), ["active", "asleep"]], ids=["mixed", "always worn"]
)
def test_wear_detection_generalizes_to_unlabelled_states(spark, tmp_path, states):
    rng = random.Random(5)
    samples = []
    ground_truth = {}
    for minute in range(400):
        is_worn, mean_temperature, accel_stddev = STATES[rng.choice(states)]
        start = utc_datetime("2024-01-01 12:00") + datetime.timedelta(minutes=minute)
        ground_truth[start + datetime.timedelta(hours=5)] = is_worn
        row = {
            "study": "A",
            "subject": "s",
            "serial_no": "w",
            "temperature": rng.gauss(mean_temperature, 1.5),
        }
        samples += [
            {
                **row,
                "local_time": f"{start:%F %T}:{tenth}",
                **{axis: rng.gauss(0, accel_stddev) for axis in "xyz"},
            }
            for tenth in range(10)
        ]
    write_table(
        tmp_path,
        "consent_rows",
        [{"study": "A", "line_no": 2, "subject": "s", "consent": "2023-12-31"}],
    )
    predictions_df = jobs.wrist_wear_detection(
        spark, write_table(tmp_path, "wrist_samples", samples)
    )

    predictions = dict(tuples(predictions_df.select("minute_start", "worn")))
    assert (
        np.mean(
            [predictions[minute] == is_worn for minute, is_worn in ground_truth.items()]
        )
        >= 0.98
    )
    is_worn = sum(predictions.values())
    daily_df = jobs.wrist_wear_daily(spark, str(tmp_path))
    assert_same_rows(
        daily_df,
        [
            ("A", "s", 1, 0, 0, 0, True),
            ("A", "s", 2, 400, is_worn, 400 - is_worn, False),
        ],
    )


@pytest.mark.parametrize(
    "job, column",
    [
        (jobs.predict_empty_day, "p_empty"),
        (jobs.predict_dropout, "p_dropout"),
        (jobs.wrist_wear_detection, "p_worn"),
    ],
)
def test_edge_case_rows_produce_valid_probabilities(spark, awkward_dir, job, column):
    min_probability, max_probability = (
        job(spark, awkward_dir).select(F.min(column), F.max(column)).first()
    )
    assert 0 <= min_probability <= max_probability <= 1


def test_wear_detection_agrees_with_held_out_spot_checks(spark, cohort_dir):
    checks = spark.read.parquet(f"{cohort_dir}/wrist_wear_checks.parquet").where(
        F.col("state").isin("worn", "off")
    )
    minute = F.timestamp_seconds(60 * F.floor(F.unix_seconds("checked_at") / 60))
    predictions_df = jobs.wrist_wear_detection(spark, cohort_dir).dropna(subset="worn")
    joined_df = predictions_df.join(
        checks.withColumn("minute_start", minute), ["study", "subject", "minute_start"]
    )
    predicted_worn_rate = dict(
        tuples(joined_df.groupBy("state").agg(F.avg(F.col("worn").cast("int"))))
    )
    assert (
        predicted_worn_rate["worn"] > 0.85 and predicted_worn_rate["off"] < 0.3
    ), predicted_worn_rate


def test_newly_fitted_classifier_scores_in_session_with_observed_metrics(spark):
    df = spark.range(20).selectExpr(
        "array(double(id), double(id % 3)) AS features", "id > 8 AS label"
    )
    examples = materialize(df, "examples", totals=ObservedMetrics(n=F.count("*")))
    classifier = Classifier.fit(examples, "label", 0.1)
    for row in classifier.score(examples, "p").collect():
        assert row.p == pytest.approx(
            classifier.model.predictProbability(Vectors.dense(row.features))[1]
        )
