"""Wear detection: classify the minutes recorded by a watch as worn or not worn.

The data is unlabeled, so the two states are fitted with a mixture model. A worn watch is near skin temperature
and is only sometimes still, as during sleep. An unworn watch is near room temperature and rarely moves. Both
temperatures, their variance, the probability of stillness during wear and the wear fraction are estimated from the data.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.functions.clock import SECONDS_PER_MINUTE, epoch_bin
from studydays.functions.numbers import finite_or_null
from studydays.keys import SUBJECT
from studydays.operators.calendar import fill_missing_days, localize, with_study_day
from studydays.operators.summaries import summarize
from studydays.workspace import materialize

# Upper bound on the acceleration standard deviation, in g, due to sensor noise alone (van Hees et al., PLoS ONE, 2013).
STILLNESS_THRESHOLD = 0.013

# Valid range for a working temperature sensor, in degrees Celsius.
PLAUSIBLE_TEMPERATURES = (-20, 60)

_P_STILL_WHEN_NOT_WORN = 0.995
_ITERATIONS = 200


@dataclass(frozen=True)
class WearModel:
    """Mixture model parameters. The defaults are both initial values and priors, each weighted as one observed minute."""

    worn_share: float = 0.8
    still_when_worn: float = 0.3
    skin_temperature: float = 31.0
    room_temperature: float = 22.0
    temperature_variance: float = 4.0

    def log_odds(self, temperature, has_temperature, is_still, is_moving):
        """Compute the log-odds of wear from NumPy arrays or Spark columns. All inputs except ``temperature`` are 0 or 1."""
        slope = (
            self.skin_temperature - self.room_temperature
        ) / self.temperature_variance
        return (
            math.log(self.worn_share / (1 - self.worn_share))
            + has_temperature
            * slope
            * (temperature - (self.skin_temperature + self.room_temperature) / 2)
            + is_still * math.log(self.still_when_worn / _P_STILL_WHEN_NOT_WORN)
            + is_moving
            * math.log((1 - self.still_when_worn) / (1 - _P_STILL_WHEN_NOT_WORN))
        )


def recorded_minutes(events: DataFrame, consents: DataFrame) -> DataFrame:
    """Aggregate consented subjects' samples per watch and minute, computing ``movement`` and mean ``temperature``."""
    max_axis_stddev = F.sqrt(
        F.greatest(*(F.var_samp(finite_or_null(axis)) for axis in "xyz"))
    )
    measures = {
        "n_samples": F.count("*"),
        "temperature": finite_or_null(F.avg(finite_or_null("temperature"))),
        "movement": finite_or_null(max_axis_stddev),
    }
    minute_start = F.timestamp_seconds(
        epoch_bin(F.col("ts"), SECONDS_PER_MINUTE) * SECONDS_PER_MINUTE
    ).alias("ts")
    minutes = with_study_day(
        localize(summarize(events, [*SUBJECT, "serial_no", minute_start], measures)),
        consents,
    )
    return minutes.select(
        *SUBJECT, "serial_no", "day", F.col("ts").alias("minute_start"), *measures
    )


def fit_wear_model(minutes: DataFrame) -> WearModel:
    """Fit the mixture model by expectation-maximisation.

    Spark first builds a histogram of minutes by stillness and temperature, rounded to 0.1 degrees. The fit only
    needs this histogram, which has at most 1,602 bins, so the data is scanned once regardless of the iteration count.
    """
    valid_minutes = minutes.where(
        F.col("temperature").between(*PLAUSIBLE_TEMPERATURES)
        & F.col("movement").isNotNull()
    )
    histogram = (
        valid_minutes.groupBy(
            F.round("temperature", 1), F.col("movement") < STILLNESS_THRESHOLD
        )
        .count()
        .collect()
    )
    temperature, is_still, count = (
        np.array(sorted(histogram), dtype=float).reshape(-1, 3).T
    )

    def smoothed_mean(values: np.ndarray, weights: np.ndarray, prior: float) -> float:
        return float((values @ weights + prior) / (weights.sum() + 1))

    model = prior = WearModel()
    for _ in range(_ITERATIONS):
        p_worn = (
            1 + np.tanh(model.log_odds(temperature, 1, is_still, 1 - is_still) / 2)
        ) / 2
        skin_temp = smoothed_mean(temperature, count * p_worn, prior.skin_temperature)
        room_temp = smoothed_mean(
            temperature, count * (1 - p_worn), prior.room_temperature
        )
        squared_residuals = (
            p_worn * (temperature - skin_temp) ** 2
            + (1 - p_worn) * (temperature - room_temp) ** 2
        )
        model = WearModel(
            worn_share=smoothed_mean(p_worn, count, prior.worn_share),
            still_when_worn=smoothed_mean(
                is_still, count * p_worn, prior.still_when_worn
            ),
            skin_temperature=skin_temp,
            room_temperature=room_temp,
            temperature_variance=smoothed_mean(
                squared_residuals, count, prior.temperature_variance
            ),
        )
    return model


def detect_wear(minutes: DataFrame) -> DataFrame:
    """Add ``p_worn`` and ``worn`` to the output of ``recorded_minutes``.

    If one sensor has no valid reading, the prediction uses only the other.
    """
    minutes = materialize(minutes, "wrist-minutes")
    temperature = F.col("temperature")
    is_still = F.col("movement") < STILLNESS_THRESHOLD
    conditions = [temperature.between(*PLAUSIBLE_TEMPERATURES), is_still, ~is_still]
    flags = [F.when(condition, 1).otherwise(0) for condition in conditions]
    log_odds = fit_wear_model(minutes).log_odds(
        F.coalesce(temperature, F.lit(0)), *flags
    )
    predictions = minutes.withColumn(
        "p_worn", F.when(F.greatest(*flags) == 1, 1 / (1 + F.exp(-log_odds)))
    )
    return predictions.withColumn("worn", F.col("p_worn") >= 0.5)


def summarize_wear_time(predictions: DataFrame) -> DataFrame:
    """Count recorded and worn minutes per study day, including empty days.

    A minute recorded by multiple watches is counted once.
    """
    minutes = summarize(
        predictions, [*SUBJECT, "day", "minute_start"], {"worn": F.bool_or("worn")}
    )
    counts = {
        "recorded_minutes": F.count("*"),
        "worn_minutes": F.count_if("worn"),
        "off_wrist_minutes": F.count_if(~F.col("worn")),
    }
    daily = fill_missing_days(
        summarize(minutes, [*SUBJECT, "day"], counts), SUBJECT
    ).fillna(0, list(counts))
    return daily.withColumn("is_missing", F.col("worn_minutes") == 0)
