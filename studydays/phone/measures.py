"""Aggregate expressions for each phone stream, shared by daily and per-second summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studydays.functions.numbers import (
    finite_or_null,
    round_half_even,
    round_statistic,
    sample_variance,
)
from studydays.functions.text import lookup, null_if_empty
from studydays.operators.summaries import Measures, label_counts
from studydays.phone.streams import CALL_TYPES, POWER_LABELS, SURVEY_MARKERS

# Maps radio scan columns to their distinct-count column names. Only Wi-Fi has a frequency.
RADIO_COUNT_COLUMNS = {
    "hashed_mac": "num_of_unique_hashed_MAC",
    "rssi": "num_of_unique_RSSI",
    "frequency": "num_of_unique_frequency",
}

_TEXT_DIRECTIONS = ("received", "sent")
_TEXT_KINDS = ("SMS", "MMS")


def survey_label() -> Column:
    """Return the survey event label, falling back to the markers logged by older app versions."""
    return F.coalesce(null_if_empty("event"), lookup("question_id", SURVEY_MARKERS))


def report_label() -> Column:
    """Return the report column name for a row of a labelled stream. Unknown events keep their original text."""
    stream = F.col("stream")
    event = null_if_empty("event")
    power_label = F.coalesce(lookup("event", POWER_LABELS), event)
    return (
        F.when(stream == "survey_timings", survey_label())
        .when(stream == "power_state", power_label)
        .otherwise(event)
    )


def survey_counts() -> Measures:
    return _count_known_and_other(
        survey_label(), {label: label for label in SURVEY_MARKERS.values()}
    )


def power_counts() -> Measures:
    return _count_known_and_other(null_if_empty("event"), POWER_LABELS)


def _count_known_and_other(label: Column, column_by_label: dict[str, str]) -> Measures:
    return {
        **label_counts(label, column_by_label),
        "other_events": F.count_if(~label.isin(*column_by_label)),
    }


def call_counts() -> Measures:
    return label_counts(
        F.col("call_type"),
        {label: f"{call_type}_call_counts" for call_type, label in CALL_TYPES.items()},
    )


def call_statistics() -> Measures:
    """Return duration statistics and distinct phone number counts per call type, or 0 if there are no values."""

    def when_call_type(call_type: str, value: Column) -> Column:
        return F.when(F.col("call_type") == CALL_TYPES[call_type], value)

    agg_funcs = {
        "min": F.min,
        "max": F.max,
        "sum": F.try_sum,
        "mean": lambda value: round_half_even(F.avg(value)),
    }
    measures = {}
    for stat, agg_func in agg_funcs.items():
        for call_type in ("incoming", "outgoing"):
            duration = when_call_type(call_type, F.col("duration_in_seconds"))
            measures[f"{call_type}_call_duration_in_seconds_{stat}"] = _or_zero(
                agg_func(duration), duration
            )
    for call_type in ("incoming", "missed", "outgoing"):
        measures[f"{call_type}_call_unique_numbers"] = F.count_distinct(
            when_call_type(call_type, null_if_empty("hashed_phone_number"))
        )
    return measures


def text_measures() -> Measures:
    """Return message counts, distinct phone number counts and length statistics per direction.

    Messages without a numeric length are still counted.
    """
    label = F.col("sent_vs_received")
    length = F.col("message_length")

    def when_direction(direction: str, value: Column) -> Column:
        return F.when(
            label.isin([f"{direction} {kind}" for kind in _TEXT_KINDS]), value
        )

    column_by_label = {
        f"{direction} {kind}": f"{direction}_{kind.lower()}_counts"
        for kind in _TEXT_KINDS
        for direction in _TEXT_DIRECTIONS
    }
    measures = dict(label_counts(label, column_by_label))
    for direction in _TEXT_DIRECTIONS:
        measures[f"{direction}_total_counts"] = F.count(
            when_direction(direction, label)
        )
    for direction in _TEXT_DIRECTIONS:
        measures[f"{direction}_total_unique_numbers"] = F.count_distinct(
            when_direction(direction, null_if_empty("hashed_phone_number"))
        )
    numeric_length = F.when(
        length.rlike(r"\A\d++(?:\.\d++)?\z"), finite_or_null(length.try_cast("double"))
    )
    for stat, agg_func in {
        "min": F.min,
        "max": F.max,
        "sum": F.sum,
        "mean": F.avg,
    }.items():
        for direction in _TEXT_DIRECTIONS:
            lengths = when_direction(direction, numeric_length)
            measures[f"{direction}_total_message_length_{stat}"] = _or_zero(
                round_statistic(agg_func(lengths)), lengths
            )
    return measures


def _or_zero(aggregate: Column, values: Column) -> Column:
    return F.when(F.count(values) > 0, aggregate).otherwise(0)


def device_statistics() -> Measures:
    """Return the min, max and sample variance of battery level and memory usage in the iOS log."""
    measures = {}
    for name in ("battery", "memory"):
        value = finite_or_null(name)
        measures[f"{name}_min"] = round_half_even(F.min(value))
        measures[f"{name}_max"] = round_half_even(F.max(value))
        measures[f"{name}_variance"] = round_statistic(sample_variance(value))
    return measures
