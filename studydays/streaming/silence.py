"""Alerts for subjects whose phones have stopped uploading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.functions.clock import SECONDS_PER_HOUR, MICROS_PER_SECOND
from studydays.keys import SUBJECT
from studydays.operators.intervals import join_events_to_intervals
from studydays.operators.ordered import find_gaps
from studydays.sinks.stored_table import VersionedTable
from studydays.streaming.merging import cached

SILENCE_THRESHOLD_HOURS = 72

_MIN_TIMESTAMP_MICROS = -(2**63)


class SilenceAlerts:
    """Opens an alert when an upload gap exceeds the threshold and closes it when uploads resume.

    The latest arrival time across all subjects (the high-water mark) is used as the current time, so a backfill
    raises the same alerts as the live stream. Besides the alerts, the only state is each subject's first and last
    upload time. An out-of-order upload shortens, splits or retracts the alert whose interval contains it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_hours: int = SILENCE_THRESHOLD_HOURS,
    ) -> None:
        self._alerts = VersionedTable(
            spark, f"{folder}/alerts", [*SUBJECT, "silent_since"]
        )
        self._last_uploads = VersionedTable(spark, f"{folder}/last_uploads", SUBJECT)
        self._silent_seconds = threshold_hours * SECONDS_PER_HOUR

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update alerts from a batch of rows with ``received_at``. Compatible with ``foreachBatch``."""
        if self._last_uploads.has_load(batch_id):
            return
        arrivals = (
            batch_df.select(*SUBJECT, F.col("received_at").alias("ts"))
            .dropna(subset="ts")
            .distinct()
        )
        previous_state = self._last_uploads.read()
        if previous_state is None:
            previous_state = (
                arrivals.select(*SUBJECT, "ts", "ts")
                .toDF(*SUBJECT, "first", "last")
                .limit(0)
            )
        joined = arrivals.join(previous_state, SUBJECT, "left")
        in_order = joined.where(
            F.col("last").isNull() | (F.col("ts") > F.col("last"))
        ).select(*SUBJECT, "ts")
        last_uploads = previous_state.select(*SUBJECT, F.col("last").alias("gap_start"))
        previous_high_water_mark = _latest_gap_start_micros(last_uploads)

        with cached(
            find_gaps(in_order.union(last_uploads), SUBJECT, self._silent_seconds)
        ) as gaps:
            # Write only changes: alerts that were due after the previous batch are already stored as open.
            already_open = last_uploads.where(
                self._deadline() < previous_high_water_mark
            ).withColumn("gap_end", F.lit(None))
            upserts, deletes = (
                gaps.where(self._deadline() < _latest_gap_start_micros(gaps)).subtract(
                    already_open
                ),
                None,
            )
            backdated = joined.where(F.unix_micros("ts") < previous_high_water_mark)
            if not backdated.isEmpty():
                corrected_gaps, superseded_keys = self._corrections(backdated)
                retracted_keys = already_open.join(
                    gaps, [*SUBJECT, "gap_start"], "left_anti"
                ).drop("gap_end")
                upserts, deletes = upserts.union(corrected_gaps), superseded_keys.union(
                    retracted_keys
                )
            self._alerts.write(self._as_alerts(upserts), batch_id, deletes)

        uploads = arrivals.union(
            previous_state.select(*SUBJECT, F.explode(F.array("first", "last")))
        )
        new_state = uploads.groupBy(*SUBJECT).agg(
            F.min("ts").alias("first"), F.max("ts").alias("last")
        )
        self._last_uploads.write(
            new_state.subtract(previous_state).hint("rebalance"), batch_id
        )

    def _corrections(self, backdated: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the recomputed gaps around backdated uploads and the keys of the closed alerts they supersede."""
        ts = F.col("ts")
        alert_key = [*SUBJECT, "silent_since"]
        # A subject's alerts never overlap and are longer than a range-join bin, so an upload has at most two candidates.
        existing_alerts = self._alerts.read()
        matched = join_events_to_intervals(
            backdated,
            existing_alerts,
            SUBJECT,
            "silent_since",
            "resumed_at",
            self._silent_seconds,
        )
        within_alerts = matched.select(
            *alert_key, F.explode(F.array("silent_since", ts, "resumed_at")).alias("ts")
        )
        before_first_upload = backdated.where(ts < F.col("first")).select(
            *SUBJECT, F.lit(None), F.explode(F.array(ts, "first"))
        )
        gaps = find_gaps(
            within_alerts.union(before_first_upload), alert_key, self._silent_seconds
        )
        return (
            gaps.dropna(subset="gap_end").drop("silent_since"),
            matched.select(*alert_key).distinct(),
        )

    def _deadline(self) -> Column:
        return F.unix_micros("gap_start") + self._silent_seconds * MICROS_PER_SECOND

    def _as_alerts(self, gaps: DataFrame) -> DataFrame:
        return gaps.select(
            *SUBJECT,
            F.col("gap_start").alias("silent_since"),
            F.timestamp_micros(self._deadline()).alias("alert_at"),
            F.col("gap_end").alias("resumed_at"),
            F.when(F.col("gap_end").isNull(), "open")
            .otherwise("closed")
            .alias("status"),
        ).hint("rebalance")

    def read(self) -> DataFrame:
        return self._alerts.read().select(
            *SUBJECT, "silent_since", "alert_at", "resumed_at", "status"
        )


def _latest_gap_start_micros(df: DataFrame) -> int:
    """Return the latest ``gap_start`` in epoch microseconds."""
    return df.select(
        F.coalesce(F.max(F.unix_micros("gap_start")), F.lit(_MIN_TIMESTAMP_MICROS))
    ).first()[0]
