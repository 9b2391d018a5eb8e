"""Shared logistic regression classifier, with a fallback for empty or single-class training data."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays import storage
from studydays.operators.frames import single_row

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def feature_array(features: Iterable[Column]) -> Column:
    return F.array(*(feature.cast("double") for feature in features)).alias("features")


@dataclass(frozen=True)
class Classifier:
    """Predicts the probability of a binary label from the ``features`` array column.

    If the training data lacked either class, ``model`` is None and every row is scored with ``share``: the
    positive rate in the training data, or 0.5 if there were no examples.
    """

    share: float
    model: LogisticRegressionModel | None = None

    @classmethod
    def fit(
        cls, examples: DataFrame, label_col: str, regularization: float
    ) -> "Classifier":
        training = examples.select(
            array_to_vector("features").alias("vector"),
            F.col(label_col).cast("double").alias("label"),
        )
        positive_rate = training.select(F.avg("label")).first()[0]
        if positive_rate is None or positive_rate in (0, 1):
            return cls(0.5 if positive_rate is None else positive_rate)
        estimator = LogisticRegression(
            featuresCol="vector",
            regParam=regularization,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        return cls(positive_rate, estimator.fit(training))

    def score(self, examples: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``.

        Only the coefficients are sent to the executors, because a newly fitted model references its SparkSession,
        which is not always serializable.
        """
        if self.model is None:
            return examples.withColumn(output_col, F.lit(self.share))
        terms = (
            weight * F.col("features")[i]
            for i, weight in enumerate(self.model.coefficients.toArray().tolist())
        )
        return examples.withColumn(
            output_col, 1 / (1 + F.exp(-sum(terms, F.lit(self.model.intercept))))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        single_row(spark, share=self.share).write.parquet(f"{folder}/share")
        if self.model is not None:
            self.model.save(f"{folder}/regression")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        positive_rate = (
            spark.read.schema("share double").parquet(f"{folder}/share").first().share
        )
        is_trained = storage.exists(spark, f"{folder}/regression")
        return cls(
            positive_rate,
            (
                LogisticRegressionModel.load(f"{folder}/regression")
                if is_trained
                else None
            ),
        )


def quality(
    scored: DataFrame, label_col: str, probability_col: str, baseline: Column
) -> DataFrame:
    """Return one row of evaluation metrics, including ROC AUC and the Brier scores of the model and ``baseline``."""
    predictions = scored.withColumn("truth", F.col(label_col).cast("double"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol="truth"
    ).evaluate(predictions)
    label = F.col("truth")
    return predictions.agg(
        F.count("*").alias("examples"),
        F.avg(label).alias("positive_share"),
        F.when(F.min(label) < F.max(label), auc).alias("area_under_roc"),
        F.avg((label - F.col(probability_col)) ** 2).alias("squared_error"),
        F.avg((label - baseline) ** 2).alias("baseline_squared_error"),
    )
