"""Groups of subjects whose phones log data at similar hours of the day."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.coverage.subjects import covered_hours_bitmask
from studydays.keys import SUBJECT
from studydays.operators.calendar import localize
from studydays.operators.summaries import summarize
from studydays.workspace import materialize, run_concurrently, save_table

CLUSTERS = 4
MIN_HOURS = 20

_HOURS = range(24)
_NUM_RESTARTS = 4
_PROFILES_PER_TASK = 50_000


def build_hourly_profiles(hours: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """For subjects with enough ``n_hours`` of data, the ``profile``: the share of them at each clock hour."""
    dates = summarize(
        localize(hours, keep_repeated_hour=True),
        [*SUBJECT, "local_date"],
        {"hours": covered_hours_bitmask()},
    )
    total = F.sum(F.bit_count("hours"))
    profile = F.array(
        *(F.sum(F.bit_get("hours", F.lit(hour))) / total for hour in _HOURS)
    )
    return summarize(dates, SUBJECT, {"n_hours": total, "profile": profile}).where(
        F.col("n_hours") >= min_hours
    )


def cluster_profiles(
    profiles: DataFrame, output_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Each subject's ``cluster`` and squared ``distance`` from its mean. Means and sizes are saved as ``clusters``."""
    profiles = materialize(profiles, "hour-profiles").withColumn(
        "features", array_to_vector("profile")
    )
    model = _fit_best_model(profiles, clusters)
    assigned = (
        profiles.withColumn("cluster", F.lit(0))
        if model is None
        else model.transform(profiles)
    )
    description = {
        "n_subjects": F.count("*"),
        "mean_profile": F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)),
    }
    means = save_table(
        summarize(assigned, ["cluster"], description), f"{output_dir}/clusters"
    )
    squares = F.zip_with("profile", "mean_profile", lambda own, mean: (own - mean) ** 2)
    distance = F.aggregate(
        squares, F.lit(0.0), lambda total, square: total + square
    ).alias("distance")
    return assigned.join(means, "cluster").select(
        *SUBJECT, "n_hours", "cluster", distance
    )


def _fit_best_model(profiles: DataFrame, clusters: int) -> KMeansModel | None:
    """The best of several k-means runs, or None if there are not even two distinct profiles.

    Seeding samples by position, so the distinct profiles are laid out in a way that depends on nothing but
    their values. That makes reruns agree, on any cluster and for any order of the input.
    """
    distinct = profiles.groupBy("profile").count()
    size = distinct.count()
    if size < 2:
        return None
    laid_out = distinct.repartition(
        size // _PROFILES_PER_TASK + 1, "profile"
    ).sortWithinPartitions("profile")
    training = laid_out.select(
        array_to_vector("profile").alias("features"), "count"
    ).persist()

    def fit(seed: int) -> KMeansModel:
        learner = KMeans(
            k=min(clusters, size), seed=seed, initSteps=clusters, maxIter=100, tol=1e-6
        )
        return learner.setWeightCol("count").setPredictionCol("cluster").fit(training)

    try:
        return max(
            run_concurrently(
                profiles.sparkSession,
                *(partial(fit, seed) for seed in range(_NUM_RESTARTS)),
            ),
            key=_score_model,
        )
    finally:
        training.unpersist()


def _score_model(model: KMeansModel) -> tuple[int, float]:
    """Most clusters in use, then lowest cost, without the float noise that would decide between equal runs."""
    return sum(size > 0 for size in model.summary.clusterSizes), -float(
        f"{model.summary.trainingCost:.9e}"
    )
