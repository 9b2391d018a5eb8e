"""Summaries of wrist samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions.clock import is_ambiguous_local_time
from studydays.keys import DAILY, SUBJECT
from studydays.operators.calendar import (
    localize,
    with_study_day,
    with_study_calendar,
    time_slots,
)
from studydays.operators.summaries import DAY_COLUMNS, measure_stats, summarize


def daily_counts_by_timezone(
    minute_counts: DataFrame, consents: DataFrame, timezones: Sequence[str]
) -> DataFrame:
    """Roll up per-minute counts (``ts``, ``n``) to study days in each of the given time zones."""

    def build_day_struct(tz: str) -> Column:
        slots = time_slots(F.col("ts"), tz)
        day_struct = F.struct(
            F.lit(tz).alias("output_tz"), *(slots[name].alias(name) for name in DAILY)
        )
        return F.when(~is_ambiguous_local_time(F.col("ts"), tz), day_struct)

    localized = minute_counts.select(
        *SUBJECT, "n", F.inline(F.array(*map(build_day_struct, timezones)))
    ).dropna(subset="output_tz")
    daily = summarize(
        localized, [*SUBJECT, "output_tz", *DAILY], {"data_points": F.sum("n")}
    )
    return with_study_calendar(daily, consents).select(
        *SUBJECT, "output_tz", *DAY_COLUMNS, "data_points"
    )


def sensor_statistics(events: DataFrame, consents: DataFrame) -> DataFrame:
    """Compute daily light, temperature and acceleration magnitude statistics to help detect stuck or drifting sensors."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    sensor_cols = {
        "lux": F.col("lux"),
        "temperature": F.col("temperature"),
        "magnitude": F.sqrt(x * x + y * y + z * z),
    }
    daily = measure_stats(localize(events), [*SUBJECT, "local_date"], sensor_cols)
    return with_study_day(daily, consents).select(
        *("day" if name == "local_date" else name for name in daily.columns)
    )
