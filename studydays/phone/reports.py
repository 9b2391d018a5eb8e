"""Transform raw phone uploads into report rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions.text import lookup, null_if_empty
from studydays.keys import DAILY
from studydays.operators.calendar import label_slots
from studydays.operators.frames import union_sources
from studydays.operators.summaries import (
    Measures,
    attach_daily_stats,
    distinct_per_second,
    summarize,
)
from studydays.phone import measures
from studydays.phone.streams import (
    COUNTED_STREAMS,
    DEFAULT_STREAMS,
    LABELLED_STREAMS,
    FILENAME_ONLY_STREAMS,
    RADIO_STREAMS,
)
from studydays.phone.summaries import label_map
from studydays.phone.uploads import EVENT_FIELDS, IDENTIFIER_FIELDS, TIME_HEADER
from studydays.settings import Settings
from studydays.sinks.reports import labelled_report_rows, report_rows
from studydays.sources.rejects import SummaryResult, filter_by_sources

# No report uses the motion sample axes, so they are never parsed.
_FIELDS = {
    name: field
    for name, field in (EVENT_FIELDS | IDENTIFIER_FIELDS).items()
    if name not in ("x", "y", "z")
}
_COUNT_COLUMN_BY_STREAM = COUNTED_STREAMS | FILENAME_ONLY_STREAMS
_EXCLUDED_HEADERS = ("", "timestamp", TIME_HEADER)


def get_selected_streams(settings: Settings) -> list[str]:
    return list(settings.selection.streams or DEFAULT_STREAMS)


def report_fields(settings: Settings) -> dict[str, tuple[str, str]]:
    """Return the fields to read by header, as a mapping from column name to (CSV header, data type)."""
    extra_fields = _build_column_aliases(
        "radio", settings.radio_headers
    ) | _build_column_aliases("identifier", settings.identifier_headers)
    return _FIELDS | {
        alias: (header, "string") for alias, header in extra_fields.items()
    }


def line_detail_columns(settings: Settings) -> list[Column]:
    """Return the columns the measures need besides the time slot. Lines with equal values are pre-aggregated."""
    needs_detail = F.col("stream").isin(*RADIO_STREAMS, "identifiers")
    columns = [*map(F.col, report_fields(settings))]
    columns.append(
        F.when(F.col("stream") == "identifiers", F.col("device_id")).alias("device_id")
    )
    if not settings.per_second:
        columns.append(
            F.when(needs_detail, F.col("second_of_day")).alias("second_of_day")
        )
    if settings.all_fields:
        columns.append(F.when(needs_detail, _field_value_pairs()).alias("named_values"))
    return columns


def phone_findings(contents: DataFrame, settings: Settings) -> SummaryResult:
    """Summarize each selected stream from the materialized ``contents``."""
    rows = union_sources(
        summarizer(
            filter_by_sources(contents, *streams).withColumnRenamed("source", "stream"),
            settings,
        )
        for streams, summarizer in (
            _SUMMARIZERS | (_ALL_FIELDS_SUMMARIZERS if settings.all_fields else {})
        ).items()
        if set(streams) & set(get_selected_streams(settings))
    )
    return SummaryResult(label_slots(rows))


def _field_value_pairs() -> Column:
    """Return a line's (``field``, ``value``) structs, one per CSV header. Duplicate headers use the first occurrence."""

    def build_entry(header: Column, index: Column) -> Column:
        is_included = ~header.isin(*_EXCLUDED_HEADERS) & (
            F.array_position("header", header) == index + 1
        )
        return F.when(
            is_included,
            F.struct(
                header.alias("field"),
                null_if_empty(F.get("fields", index)).alias("value"),
            ),
        )

    return F.array_compact(F.transform("header", build_entry))


def _explode_counted_lines(events: DataFrame) -> DataFrame:
    """Explode pre-aggregated rows back into one row per input line."""
    return events.withColumn(
        "n", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int")))
    )


def _summarize_counts(events: DataFrame, settings: Settings) -> DataFrame:
    rows = _summarize_measures(events, settings, {"n": F.sum("n")})
    return rows.withColumn(
        "columns", F.array(lookup("category", _COUNT_COLUMN_BY_STREAM))
    )


def _summarize_labels(events: DataFrame, settings: Settings) -> DataFrame:
    return labelled_report_rows(
        _build_label_maps(events, settings),
        "phone",
        lookup("category", LABELLED_STREAMS),
    )


def _summarize_ios_log(events: DataFrame, settings: Settings) -> DataFrame:
    statistics = measures.device_statistics()
    day_keys = [*settings.owner, *(["local_date"] if settings.per_second else DAILY)]
    summary = _build_label_maps(events, settings).join(
        summarize(_explode_counted_lines(events), day_keys, statistics), day_keys
    )
    return labelled_report_rows(
        summary, "phone", always=F.array(), after=list(statistics)
    )


def _summarize_radios(
    few: Sequence[str], events: DataFrame, settings: Settings
) -> DataFrame:
    extra_fields = _build_column_aliases("radio", settings.radio_headers)
    output_names = {
        column: measures.RADIO_COUNT_COLUMNS[column] for column in ("hashed_mac", *few)
    } | extra_fields
    counts = distinct_per_second(
        events, _row_key(settings), ["hashed_mac", *extra_fields], few
    )
    return report_rows(counts, "phone", F.col("stream"), list(output_names)).withColumn(
        "columns", F.lit(list(output_names.values()))
    )


def _summarize_all_radio_fields(
    known_columns: Sequence[str], events: DataFrame, settings: Settings
) -> DataFrame:
    """Count distinct values for each of the series' ``fields``, using the standard output names for ``known_columns``."""
    group_keys = _row_key(settings)
    values = events.select("*", F.inline_outer("named_values").alias("label", "value"))
    counts = distinct_per_second(
        values, [*group_keys, "label"], ["value"]
    ).withColumnRenamed("value", "n")
    summary = summarize(counts, group_keys, {"counts": label_map()}).withColumnRenamed(
        "stream", "category"
    )
    output_names = {
        EVENT_FIELDS[column][0]: measures.RADIO_COUNT_COLUMNS[column]
        for column in known_columns
    }
    return labelled_report_rows(summary, "phone", F.array(), titles=output_names)


def _summarize_calls(events: DataFrame, settings: Settings) -> DataFrame:
    events = _explode_counted_lines(events)
    counts = measures.call_counts()
    statistics = measures.call_statistics()
    if not settings.per_second:
        return _summarize_measures(events, settings, {**counts, **statistics})
    summary = attach_daily_stats(
        summarize(events, _row_key(settings), counts),
        events,
        settings.owner,
        statistics,
    )
    return report_rows(summary, "phone", F.col("stream"), [*counts, *statistics])


def _summarize_texts(events: DataFrame, settings: Settings) -> DataFrame:
    return _summarize_measures(
        _explode_counted_lines(events), settings, measures.text_measures()
    )


def _summarize_identifiers(events: DataFrame, settings: Settings) -> DataFrame:
    output_names = {name: name for name in ["device_id", *IDENTIFIER_FIELDS]}
    output_names |= _build_column_aliases("identifier", settings.identifier_headers)
    rows = report_rows(
        _explode_counted_lines(events), "phone", F.col("stream"), list(output_names)
    )
    return rows.withColumn("columns", F.lit(list(output_names.values())))


def _summarize_all_identifier_fields(
    events: DataFrame, settings: Settings
) -> DataFrame:
    records = _explode_counted_lines(events).withColumnRenamed("stream", "category")
    records = records.withColumn("counts", F.map_from_entries("named_values"))
    return labelled_report_rows(records, "phone", F.array(), absent=None)


# Maps each group of streams to its summarizer.
_SUMMARIZERS = {
    tuple(_COUNT_COLUMN_BY_STREAM): _summarize_counts,
    tuple(
        stream for stream in LABELLED_STREAMS if stream != "ios_log"
    ): _summarize_labels,
    ("ios_log",): _summarize_ios_log,
    ("bluetooth",): partial(_summarize_radios, ["rssi"]),
    ("wifi",): partial(_summarize_radios, ["frequency", "rssi"]),
    ("calls",): _summarize_calls,
    ("texts",): _summarize_texts,
    ("identifiers",): _summarize_identifiers,
}

# Overrides used when fields are inferred from the CSV headers.
_ALL_FIELDS_SUMMARIZERS = {
    ("bluetooth",): partial(_summarize_all_radio_fields, ["hashed_mac", "rssi"]),
    ("wifi",): partial(
        _summarize_all_radio_fields, ["hashed_mac", "frequency", "rssi"]
    ),
    ("identifiers",): _summarize_all_identifier_fields,
}


def _build_column_aliases(prefix: str, headers: Sequence[str]) -> dict[str, str]:
    """Map safe column aliases to user-specified headers, which may contain arbitrary text."""
    return {f"{prefix}_{index}": header for index, header in enumerate(headers)}


def _row_key(settings: Settings) -> list[str]:
    return [*settings.owner, "stream", *settings.slot]


def _summarize_measures(
    events: DataFrame, settings: Settings, aggregates: Measures
) -> DataFrame:
    return report_rows(
        summarize(events, _row_key(settings), aggregates),
        "phone",
        F.col("stream"),
        list(aggregates),
    )


def _build_label_maps(events: DataFrame, settings: Settings) -> DataFrame:
    group_keys = _row_key(settings)
    counts = summarize(
        events, [*group_keys, measures.report_label().alias("label")], {"n": F.sum("n")}
    )
    return summarize(counts, group_keys, {"counts": label_map()}).withColumnRenamed(
        "stream", "category"
    )
