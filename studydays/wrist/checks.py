"""Data quality checks for watch sampling rates and subject assignments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import NEW_YORK, UTC
from studydays.keys import SUBJECT
from studydays.operators.intervals import find_cross_owner_overlaps
from studydays.sources.tables import with_event_time


def compare_sampling_rates(
    samples: DataFrame, forms: DataFrame, site_tz: str = NEW_YORK
) -> DataFrame:
    """Compare each day's maximum observed sampling rate with the rate on the latest form as of that day.

    ``samples`` are raw rows. Their timestamps are used without time zone conversion, because a DST transition
    would otherwise map two distinct device seconds to the same second.
    """
    events = with_event_time(samples, site_tz=UTC)
    # The collected set is bounded: a second has at most a million distinct timestamps.
    per_second = events.groupBy(*SUBJECT, "serial_no", F.unix_seconds("ts")).agg(
        clock.local_date(F.min("ts"), UTC).alias("local_date"),
        F.size(F.collect_set("ts")).alias("hz"),
    )
    observed = per_second.groupBy(*SUBJECT, "local_date").agg(
        F.max("hz").alias("observed_hz")
    )
    forms_with_rate = forms.where(F.col("frequency") > 0).withColumn(
        "local_date", clock.local_date(F.col("ts"), site_tz)
    )
    declared = forms_with_rate.groupBy(*SUBJECT, "local_date").agg(
        F.max(F.struct("ts", "frequency", "local_date")).alias("form")
    )

    # Each side now has at most one row per subject and date, so a running maximum implements the as-of join.
    latest_form = F.max("form").over(Window.partitionBy(*SUBJECT).orderBy("local_date"))
    daily = observed.unionByName(declared, allowMissingColumns=True).withColumn(
        "form", latest_form
    )
    return daily.dropna(subset="observed_hz").select(
        *SUBJECT,
        "local_date",
        "observed_hz",
        F.col("form.frequency").alias("form_hz"),
        F.col("form.local_date").alias("form_date"),
        (F.col("observed_hz") == F.col("form.frequency")).alias("matches"),
    )


def find_serial_conflicts(events: DataFrame) -> DataFrame:
    """Find pairs of overlapping recordings from one watch on different subjects. Side ``a`` has the lower subject key."""
    recording_key = [*SUBJECT, "upload_id"]
    with_serial = events.where(F.col("serial_no") != "")
    intervals = with_serial.groupBy("serial_no", *recording_key).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end")
    )
    sides = {"a": F.least("earlier", "later"), "b": F.greatest("earlier", "later")}
    return find_cross_owner_overlaps(intervals, "serial_no", SUBJECT).select(
        "serial_no",
        *(
            interval[name].alias(f"{name.removesuffix('_id')}_{side}")
            for side, interval in sides.items()
            for name in recording_key
        ),
        F.col("later.start").alias("overlap_start"),
        F.least("earlier.end", "later.end").alias("overlap_end"),
    )
