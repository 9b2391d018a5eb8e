"""Exact, incrementally updated summaries of radio scans.

Distinct counts are not additive, so each summary has a companion table of the radios already counted for
each key, stored one per row rather than as a set. A batch increments the count only for new radios.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND, UTC
from studydays.functions.text import null_if_empty
from studydays.keys import DAILY, STREAM_KEY
from studydays.operators.calendar import label_slots, localize, with_study_day
from studydays.operators.frames import union_sources
from studydays.operators.summaries import DAY_COLUMNS, Measures, summarize
from studydays.sinks.stored_table import VersionedTable
from studydays.sources.tables import with_event_time
from studydays.streaming.merging import (
    merge_partial_aggregates,
    cached,
    insert_new,
    date_pruning_filter,
)

LATE_AFTER_HOURS = 48


class _RadioTables:
    """A summary table and its table of counted radios. ``date`` is the key column used to prune both."""

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str], date: str
    ) -> None:
        self.summary = VersionedTable(
            spark, f"{folder}/summary", key, cluster_by=[date]
        )
        self._counted = VersionedTable(
            spark, f"{folder}/counted_radios", cluster_by=[date]
        )
        self._date = date

    def merge(
        self, per_radio: DataFrame, merge_measures: Measures, batch_id: int
    ) -> None:
        """Merge partial aggregates per key and ``radio``. The summary is written last, marking the batch complete."""
        with cached(per_radio) as df:
            pruning_filter = date_pruning_filter(df, self._date)
            batch_radios = df.select(*self.summary.key, "radio").dropna(subset="radio")
            new_radios = insert_new(
                self._counted, batch_radios, batch_id, pruning_filter
            )
            partials = union_sources(
                [
                    df.withColumn("radios", F.lit(0)),
                    new_radios.withColumn("radios", F.lit(1)),
                ]
            )
            merge_partial_aggregates(
                self.summary,
                partials,
                {**merge_measures, "radios": F.sum("radios")},
                batch_id,
                pruning_filter,
            )


class DailyRadios:
    """Sighting count, distinct radio count and mean signal strength per study day for consented subjects."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = _RadioTables(
            spark, folder, [*STREAM_KEY, "local_date", *DAY_COLUMNS], "local_date"
        )

    def apply(self, scans: DataFrame, consents: DataFrame, batch_id: int) -> None:
        """Update the days affected by a batch of raw scans. Previously applied batches are skipped."""
        if self._tables.summary.has_load(batch_id):
            return
        additive_measures = {
            "sightings": F.count("*"),
            "rssi_sum": F.sum("rssi"),
            "rssi_count": F.count("rssi"),
        }
        group_cols = [*STREAM_KEY, *DAILY, null_if_empty("hashed_mac").alias("radio")]
        audit_cols = dict.fromkeys(["first_load", "last_load"], F.lit(batch_id))
        per_radio = summarize(
            localize(with_event_time(scans)),
            group_cols,
            {**additive_measures, **audit_cols},
        )
        merge_measures = {
            **{name: F.sum(name) for name in additive_measures},
            "first_load": F.min("first_load"),
            "last_load": F.max("last_load"),
        }
        self._tables.merge(
            label_slots(with_study_day(per_radio, consents)), merge_measures, batch_id
        )

    def read(self) -> DataFrame:
        rssi_mean = F.try_divide("rssi_sum", "rssi_count").alias("rssi_mean")
        daily = self._tables.summary.read()
        return daily.select(
            *STREAM_KEY,
            *DAY_COLUMNS,
            "sightings",
            "radios",
            rssi_mean,
            "first_load",
            "last_load",
        )


class HourlyRadioScans:
    """Scans per UTC hour of event time. Late rows are counted separately and stored in the ``late_rows`` table.

    Lateness is based on each row's arrival time rather than a watermark, so results do not depend on batching.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = LATE_AFTER_HOURS
    ) -> None:
        self._tables = _RadioTables(
            spark, folder, [*STREAM_KEY, "date", "hour_start"], "date"
        )
        self._late_after_hours = late_after_hours
        self.late_rows = VersionedTable(spark, f"{folder}/late_rows")

    def apply(self, scans: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw scans into the hourly summary. Compatible with ``foreachBatch``."""
        if self._tables.summary.has_load(batch_id):
            return
        events = with_event_time(scans)
        is_late = (
            clock.micros_between("ts", "received_at")
            > self._late_after_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        )
        self.late_rows.write(events.where(is_late), batch_id)
        group_cols = [
            *STREAM_KEY,
            clock.local_date(F.col("ts"), UTC).alias("date"),
            F.timestamp_seconds(
                clock.epoch_bin(F.col("ts"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
            ).alias("hour_start"),
            F.when(~is_late, null_if_empty("hashed_mac")).alias("radio"),
        ]
        measures = {
            "on_time_rows": F.count_if(~is_late),
            "late_rows": F.count_if(is_late),
            "rssi_max": F.max(F.when(~is_late, F.col("rssi"))),
        }
        merge_measures = {
            "on_time_rows": F.sum("on_time_rows"),
            "late_rows": F.sum("late_rows"),
            "rssi_max": F.max("rssi_max"),
        }
        self._tables.merge(
            summarize(events, group_cols, measures), merge_measures, batch_id
        )

    def read(self) -> DataFrame:
        hourly = self._tables.summary.read()
        return hourly.select(
            *STREAM_KEY, "hour_start", "on_time_rows", "late_rows", "radios", "rssi_max"
        )
