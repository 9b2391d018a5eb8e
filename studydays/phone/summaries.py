"""Phone summaries that need more than a single standard aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_bin,
    micros_between,
)
from studydays.functions.text import lookup
from studydays.keys import DAILY, STREAM_KEY, SUBJECT
from studydays.operators.calendar import (
    append_empty_days,
    localize,
    with_study_calendar,
)
from studydays.operators.ordered import with_next_value
from studydays.operators.summaries import (
    DAY_COLUMNS,
    daily_series,
    distinct_per_second,
    row_count,
    summarize,
)
from studydays.phone.measures import RADIO_COUNT_COLUMNS, report_label, survey_label
from studydays.phone.streams import LABELLED_STREAMS, SURVEY_MARKERS
from studydays.workspace import materialize

_NUM_SALT_BUCKETS = 256


def motion_daily(hourly_counts: DataFrame, consents: DataFrame) -> DataFrame:
    """Roll up hourly sample counts by stream and study day, including empty days."""
    return daily_series(
        localize(hourly_counts), consents, STREAM_KEY, {"data_points": F.sum("n")}
    )


def radio_counts(scans: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum the per-second distinct counts of hashed MAC addresses, RSSI values and frequencies for each group.

    ``n_values`` is the number of distinct hashed MAC addresses in the whole group.
    """
    counts = distinct_per_second(
        scans, group_keys, many=["hashed_mac"], few=["rssi", "frequency"]
    )
    frequency_count = F.when(F.col("stream") == "wifi", F.col("frequency"))
    return counts.withColumn("frequency", frequency_count).withColumnsRenamed(
        RADIO_COUNT_COLUMNS
    )


def count_labels(events: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count rows per group and ``label`` as ``n``. Unlabelled rows are counted under a null label."""
    return summarize(
        events, [*group_keys, report_label().alias("label")], row_count("n")
    )


def label_map() -> Column:
    """Return an aggregate expression that collects ``count_labels`` rows into a label-to-count map."""
    return F.map_from_entries(
        F.collect_list(F.when(F.col("label").isNotNull(), F.struct("label", "n")))
    )


def daily_label_counts(events: DataFrame, consents: DataFrame) -> DataFrame:
    """Count labels per stream and study day, materialized for reuse. Each empty day gets one row with null ``n``."""
    counts = with_study_calendar(
        count_labels(localize(events), [*STREAM_KEY, *DAILY]), consents
    )
    return append_empty_days(materialize(counts, "label-counts"), STREAM_KEY)


def fill_missing_labels(counts: DataFrame) -> DataFrame:
    """Zero-fill ``daily_label_counts`` so that each observed day has a row for every label of its stream.

    A stream's labels are its standard labels plus any logged by any subject's phone.
    """
    day_keys = [*STREAM_KEY, *DAY_COLUMNS]
    observed = counts.where(F.col("n").isNotNull())
    candidate_labels = F.explode(
        F.array_append(lookup("stream", LABELLED_STREAMS), F.col("label"))
    )
    labels = (
        observed.select("stream", candidate_labels.alias("label")).dropna().distinct()
    )
    # There are only a few streams, so salt the join key to avoid skew and replicate the labels to every bucket.
    salted_days = (
        observed.select(*day_keys)
        .distinct()
        .withColumn("lane", F.pmod(F.hash(*day_keys), F.lit(_NUM_SALT_BUCKETS)))
    )
    replicated_labels = labels.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    zero_counts = (
        salted_days.join(replicated_labels, ["stream", "lane"])
        .drop("lane")
        .withColumn("n", F.lit(0))
    )
    filled = summarize(
        observed.dropna(subset="label").unionByName(zero_counts),
        [*day_keys, "label"],
        {"n": F.sum("n")},
    )
    return filled.unionByName(counts.where(F.col("n").isNull()))


def match_survey_responses(timings: DataFrame) -> DataFrame:
    """Match each survey prompt to its first submission before the next prompt, if any."""
    survey_keys = [*SUBJECT, "survey_id"]
    label = survey_label()
    survey_events = timings.where(
        (F.col("survey_id") != "") & label.isin(*SURVEY_MARKERS.values())
    )
    event_flags = survey_events.groupBy(*survey_keys, "ts").agg(
        F.bool_or(label == "notified").alias("is_prompt"),
        F.bool_or(label == "submitted").alias("is_submission"),
    )
    ts = F.col("ts")
    with_next_submission = with_next_value(
        event_flags,
        survey_keys,
        "ts",
        epoch_bin(ts, SECONDS_PER_HOUR),
        F.when(~F.col("is_prompt"), ts),
    )
    submitted_at = F.when(F.col("is_submission"), ts).otherwise(F.col("next"))
    return with_next_submission.where("is_prompt").select(
        *survey_keys,
        ts.alias("notified_at"),
        submitted_at.alias("submitted_at"),
        (micros_between(ts, submitted_at) / MICROS_PER_SECOND).alias("latency_sec"),
    )
