"""Streaming aggregations that keep one small state entry per output row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from studydays.imaging.series import SERIES_KEY, aggregate_series
from studydays.keys import DAILY, STREAM_KEY
from studydays.operators.calendar import localize, with_study_day, with_study_calendar
from studydays.operators.summaries import DAY_COLUMNS, summarize
from studydays.sinks.stored_table import VersionedTable
from studydays.sources.tables import with_event_time
from studydays.streaming.merging import upsert_updates

DAILY_KEY = [*STREAM_KEY, "day", "UTC_offset"]


def upsert_daily_counts(
    samples: DataFrame, consents: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Count streaming raw samples per study day and upsert the counts into a table keyed by ``DAILY_KEY``."""
    measures = {"data_points": F.count("*"), "last_received_at": F.max("received_at")}
    counts = summarize(
        localize(with_event_time(samples)), [*STREAM_KEY, *DAILY], measures
    )
    columns = [*STREAM_KEY, *DAY_COLUMNS, *measures]
    return upsert_updates(
        counts,
        table,
        lambda batch_df: with_study_calendar(batch_df, consents).select(*columns),
    )


def upsert_imaging_series(
    headers: DataFrame, consents: DataFrame, table: VersionedTable
) -> DataStreamWriter:
    """Aggregate streaming image headers, in any arrival order, and upsert into a table keyed by ``SERIES_KEY``."""
    attributes = ["seriesDesc", "seriesType", "tr"]
    progress_measures = {
        "n_files": F.count("*"),
        "last_received_at": F.max("received_at"),
    }
    columns = [
        *SERIES_KEY,
        "day",
        *attributes,
        "frameNum",
        "seriesDurationSec",
        *progress_measures,
    ]
    series = aggregate_series(headers, attributes, extra=progress_measures)
    return upsert_updates(
        series,
        table,
        lambda batch_df: with_study_day(batch_df, consents).select(*columns),
    )
