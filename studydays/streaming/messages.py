"""Text message deduplication, regardless of how often or how late duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.functions.clock import UTC, local_date
from studydays.keys import SUBJECT
from studydays.sinks.stored_table import VersionedTable
from studydays.sources.tables import with_event_time
from studydays.streaming.merging import cached, insert_new, date_pruning_filter

MESSAGE_KEY = [
    *SUBJECT,
    "device_id",
    "ts",
    "hashed_phone_number",
    "sent_vs_received",
    "message_length",
]


class DistinctMessages:
    """A message table that deduplicates each batch against its stored rows.

    Duplicates can arrive at any time, so streaming deduplication would require unbounded state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = VersionedTable(spark, folder, cluster_by=["date"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the new messages in a batch of raw rows. Compatible with ``foreachBatch``."""
        if self._table.has_load(batch_id):
            return
        deduplicated = with_event_time(batch_df).select(*MESSAGE_KEY).distinct()
        with cached(
            deduplicated.withColumn("date", local_date(F.col("ts"), UTC))
        ) as messages:
            insert_new(
                self._table, messages, batch_id, date_pruning_filter(messages, "date")
            )

    def read(self) -> DataFrame:
        return self._table.read().select(*MESSAGE_KEY)
