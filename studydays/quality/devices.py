"""Device usage timelines and shared phone detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studydays.functions.text import null_if_empty
from studydays.keys import SUBJECT
from studydays.operators.components import component_roots
from studydays.operators.frames import join_lookup
from studydays.operators.summaries import summarize
from studydays.workspace import materialize


def build_device_timeline(events: DataFrame) -> DataFrame:
    """Number each subject's phones in order of first use and flag those whose usage overlaps an earlier phone's."""
    usage_aggs = {
        "first_seen": F.min("ts"),
        "last_seen": F.max("ts"),
        "n_rows": F.count("*"),
    }
    subject_window = Window.partitionBy(*SUBJECT).orderBy("first_seen", "device_id")
    previous_last_seen = F.max("last_seen").over(
        subject_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return summarize(events, [*SUBJECT, "device_id"], usage_aggs).select(
        *SUBJECT,
        "device_id",
        F.row_number().over(subject_window).alias("device_no"),
        *usage_aggs,
        previous_last_seen.alias("previous_last_seen"),
        F.coalesce(F.col("first_seen") <= previous_last_seen, F.lit(False)).alias(
            "is_overlapping"
        ),
    )


def group_subjects_by_shared_phone(df: DataFrame) -> DataFrame:
    """Group subjects into connected components by shared phones, labelling each with its minimum subject key.

    Each phone's users are linked only to the user with the minimum key, so a widely shared device ID adds one edge
    per user rather than one per pair.
    """
    pairs = df.select(*SUBJECT, null_if_empty("device_id").alias("device")).distinct()
    subject_devices = materialize(
        pairs.select(F.struct(*SUBJECT).alias("node"), "device"), "phone-uses"
    )
    min_node_by_device = (
        subject_devices.dropna(subset="device")
        .groupBy("device")
        .agg(F.min("node").alias("b"))
    )
    roots = component_roots(
        join_lookup(subject_devices, min_node_by_device, ["device"]).select(
            F.col("node").alias("a"), "b"
        )
    )

    components = subject_devices.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    size_aggs = {
        "n_subjects": F.count_distinct("node"),
        "n_devices": F.count_distinct("device"),
    }
    members = join_lookup(
        components.select("node", "root").distinct(),
        summarize(components, ["root"], size_aggs),
        ["root"],
    )
    return members.select(
        "node.*",
        *(F.col("root")[name].alias(f"group_{name}") for name in SUBJECT),
        *size_aggs,
    )
