"""Study calendar operators: local dates, days since consent, and gap filling for missing days.

Local dates do not depend on consent. Jobs therefore ``localize`` and aggregate their events first,
then join consent dates to the small result, which avoids shuffling raw rows for the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import NEW_YORK
from studydays.keys import SUBJECT
from studydays.operators.frames import join_lookup


def localize(
    events: DataFrame, zone: str = NEW_YORK, keep_repeated_hour: bool = False
) -> DataFrame:
    """Add ``local_date``, ``offset_sec`` and ``second_of_day``, derived from the timestamp ``ts``.

    Events in both occurrences of the hour repeated when DST ends in ``zone`` are dropped unless ``keep_repeated_hour`` is set.
    """
    if not keep_repeated_hour:
        events = events.where(
            F.col("ts").isNull() | ~clock.is_ambiguous_local_time(F.col("ts"), zone)
        )
    return events.withColumns(time_slots(F.col("ts"), zone))


def time_slots(timestamp: Column, zone: str) -> dict[str, Column]:
    return {
        "local_date": clock.local_date(timestamp, zone),
        "offset_sec": clock.offset_seconds(timestamp, zone),
        "second_of_day": F.pmod(
            clock.local_epoch_seconds(timestamp, zone), F.lit(clock.SECONDS_PER_DAY)
        ).cast("int"),
    }


def truncate_to_seconds(events: DataFrame) -> DataFrame:
    """Truncate ``ts`` to whole seconds without deduplicating rows."""
    return events.withColumn("ts", F.timestamp_seconds(F.unix_seconds("ts")))


def label_slots(df: DataFrame, sunday_value: int = 7) -> DataFrame:
    """Add ``weekday`` (Monday is 1) and replace the slot columns with formatted ``timeofday`` and ``UTC_offset``."""
    weekday = F.weekday("local_date") + 1
    labels = {"weekday": F.when(weekday == 7, sunday_value).otherwise(weekday)}
    if "second_of_day" in df.columns:
        labels["timeofday"] = clock.format_time_of_day(F.col("second_of_day"))
    if "offset_sec" in df.columns:
        labels["UTC_offset"] = clock.format_offset(F.col("offset_sec"))
    return df.withColumns(labels).drop("second_of_day", "offset_sec")


def study_day(first_date: Column | str) -> Column:
    """Return the study day of ``local_date``, with ``first_date`` as day 1. Earlier dates give 0 or less."""
    return F.datediff("local_date", first_date) + 1


def with_study_day(df: DataFrame, consents: DataFrame) -> DataFrame:
    """Filter to consented subjects and add ``consent_date`` and the study ``day``."""
    consented = join_lookup(df, consents.select(*SUBJECT, "consent_date"), SUBJECT)
    return consented.withColumn("day", study_day("consent_date"))


def with_study_calendar(df: DataFrame, consents: DataFrame) -> DataFrame:
    """Filter to consented subjects and replace the slot columns with ``day`` and the slot labels."""
    return label_slots(with_study_day(df, consents)).drop("local_date", "consent_date")


def fill_missing_days(
    df: DataFrame, series_keys: Sequence[str], day: str = "day"
) -> DataFrame:
    """Add a row for each missing day, from day 1 to the last observed day of each series.

    Added rows are null except for ``series_keys`` and ``day``. Days before day 1 are kept but not gap-filled.
    This runs in a single pass and sorts each series in one task, which suits summaries whose size is bounded
    by the date range. For unaggregated rows, use ``append_empty_days``.
    """
    ranges = df.withColumn("_from", F.least(_day_after_previous(series_keys, day), day))
    exploded = ranges.withColumn("_day", F.explode(F.sequence("_from", day)))
    is_observed = F.col("_day") == F.col(day)
    masked_cols = {
        name: F.when(is_observed, F.col(name))
        for name in df.columns
        if name not in series_keys
    }
    return exploded.withColumns({**masked_cols, day: F.col("_day")}).drop(
        "_from", "_day"
    )


def find_missing_day_ranges(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the day ranges that ``fill_missing_days`` would add, as ``first_day`` and ``last_day`` per series."""
    days = df.select(*series_keys, "day").distinct()
    ranges = days.select(
        *series_keys,
        _day_after_previous(series_keys).alias("first_day"),
        (F.col("day") - 1).alias("last_day")
    )
    return ranges.where(F.col("first_day") <= F.col("last_day"))


def append_empty_days(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the same result as ``fill_missing_days``, scanning ``df`` twice instead of shuffling it."""
    missing_days = find_missing_day_ranges(df, series_keys).select(
        *series_keys, F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    return df.unionByName(missing_days, allowMissingColumns=True)


def _day_after_previous(series_keys: Sequence[str], day: str = "day") -> Column:
    previous_day = F.lag(day).over(Window.partitionBy(*series_keys).orderBy(day))
    return F.greatest(previous_day, F.lit(0)) + 1


def in_day_range(day_from: int | None, day_to: int | None) -> Column:
    """Return a filter for ``day`` within the given inclusive bounds. Apply it after gap filling, or trailing gaps are lost."""
    condition = F.lit(True)
    if day_from is not None:
        condition &= F.col("day") >= day_from
    if day_to is not None:
        condition &= F.col("day") <= day_to
    return condition
