"""Prune scans of an archive table so that only the content of selected files is read.

Joins and filters on path segments are not pushed down to the scan, so on their own they would read every byte, and
shuffle it too once the other side is too large to broadcast. Here the selection is evaluated on the stored paths and
aggregated per folder. That index provides filters that can be pushed down: the Parquet files containing selected rows,
and path ranges that skip row groups and pages of a sorted table. Results do not depend on the table's sort order.
"""

from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from studydays.operators.frames import join_null_safe, union_sources
from studydays.sources.contents import Batch, Workload, estimate_read_cost
from studydays.sources.manifest import (
    PATH_COLUMNS,
    source_folder,
    with_file_columns,
    with_path_columns,
)
from studydays.workspace import materialize

# A scan covers about 512 row groups of typical size, so this many ranges can skip every other one.
BYTES_PER_SCAN = 64 << 30
RANGES_PER_SCAN = 256

BROADCAST_BYTES = 32 << 20
SCANS_PER_BATCH = 32

# Planning a range costs more than reading this many bytes.
_BYTES_PER_RANGE = 64 << 10
_ROW_OVERHEAD_BYTES = 64


def source_file_metadata(table: DataFrame) -> Column:
    """Return each row's source file ``name`` and ``n_bytes`` as ``holder``, or a constant if the table is not file-based."""
    try:
        source_file = F.expr(
            "struct(_metadata.file_path AS name, _metadata.file_size AS n_bytes)"
        )
        table.select(table.metadataColumn("_metadata"), source_file)
    except AnalysisException:
        source_file = F.struct(
            F.lit("").alias("name"), F.lit(BYTES_PER_SCAN).cast("long").alias("n_bytes")
        )
    return source_file.alias("holder")


def estimate_scan_count() -> Column:
    """Return an aggregate over entries estimating how many lanes are needed for each lane's bytes and folders to fit one scan."""
    n_bytes = F.expr(
        "approx_count_distinct(get(holders, 0).name) * avg(get(holders, 0).n_bytes)"
    )
    key_bytes = (
        F.approx_count_distinct(F.xxhash64("holders", source_folder()))
        * 2
        * _ROW_OVERHEAD_BYTES
    )
    return F.ceil(
        F.greatest(n_bytes / BYTES_PER_SCAN, key_bytes / BROADCAST_BYTES, F.lit(1))
    )


def folder_index(
    entries: DataFrame, condition: Column, keys: Sequence[DataFrame], n_lanes: int
) -> DataFrame:
    """Build an index with one row per ``folder`` with selected files and per ``scan`` that will read some of them.

    Source files are hashed into buckets (lanes), each read by one scan unless it has too many folders to broadcast. A
    row has the ``first`` and ``last`` selected path, the source files (``holders``) and workload, the folder's excluded
    paths (``left_out``), and the ``gap`` of unselected files that precedes it in its lane.
    """
    rows = with_file_columns(entries).select(
        *("path", "left_out", *PATH_COLUMNS),
        source_folder().alias("folder"),
        (condition & ~F.col("left_out")).alias("is_chosen"),
        F.expr("greatest(size_bytes, 1) / size(holders) AS n_bytes"),
        (estimate_read_cost() / F.size("holders")).alias("work"),
        F.explode("holders").alias("holder"),
    )
    folders = rows.groupBy(
        F.expr(f"pmod(xxhash64(holder.name), {n_lanes}) AS lane"),
        "folder",
        *PATH_COLUMNS,
    ).agg(
        F.expr("min(path) FILTER (WHERE is_chosen) AS first"),
        F.expr("max(path) FILTER (WHERE is_chosen) AS last"),
        F.expr("collect_set(holder) FILTER (WHERE is_chosen) AS holders"),
        F.expr("sum(work) FILTER (WHERE is_chosen) AS total"),
        F.expr("max(work) FILTER (WHERE is_chosen) AS largest"),
        F.expr("collect_set(path) FILTER (WHERE left_out) AS left_out"),
        F.expr("sum(n_bytes) AS n_bytes"),
    )
    for key_df in keys:
        joined = join_null_safe(
            folders, key_df.withColumn("is_listed", F.lit(True)), key_df.columns, "left"
        )
        folders = joined.withColumn(
            "first", F.when(F.col("is_listed"), F.col("first"))
        ).drop("is_listed")

    lane_window = Window.partitionBy("lane").orderBy(F.coalesce("first", "folder"))
    with_skipped_bytes = folders.withColumn(
        "passed", F.expr("sum(if(first IS NULL, n_bytes, 0))").over(lane_window)
    )
    key_bytes = (
        F.octet_length(F.concat_ws("", "folder", "left_out")) + _ROW_OVERHEAD_BYTES
    )
    gap = F.struct(
        (F.col("passed") - F.lag("passed").over(lane_window)).alias("n_bytes"),
        F.max("last")
        .over(lane_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("after"),
        F.col("first").alias("before"),
    )
    scan_id = F.col("lane") + n_lanes * F.floor(
        F.sum(key_bytes).over(lane_window) / BROADCAST_BYTES
    )
    return (
        with_skipped_bytes.dropna(subset="first")
        .withColumns({"scan": scan_id, "key_bytes": key_bytes, "gap": gap})
        .drop(*PATH_COLUMNS)
    )


def build_pruned_batches(
    table: DataFrame, index: DataFrame, condition: Column, needs_semi_join: bool
) -> list[Batch]:
    """Return batches of the ``table`` rows that match ``condition``, using a ``folder_index`` to prune the scans.

    If ``needs_semi_join``, rows must also be in the index's folders and not excluded from them. That join broadcasts a
    batch's part of the index, which exceeds ``BROADCAST_BYTES`` by at most one row at any archive size. Otherwise the
    driver collects only the path ranges and the source file names, which Spark already lists to plan any scan.
    """
    index = materialize(index, "folder-index") if needs_semi_join else index
    source_path = source_file_metadata(table)["name"]
    columns = [
        name
        for name in ("path", "size_bytes", "modified_at", "piece_no", "content")
        if name in table.columns
    ]

    def read_scan(scan: Row) -> DataFrame:
        pushdown_filter = source_path.isin(
            sorted(file.name for file in scan.holders)
        ) & _path_range_filter(scan)
        return table.where(pushdown_filter).select(
            *columns, F.lit(scan.scan).alias("scan")
        )

    batches, planned_scans = [], _plan_scans(index)
    # Scans in the same lane share source files, and only the semi join prevents them from returning a row twice.
    needs_semi_join |= len({scan.lane for scan in planned_scans}) < len(planned_scans)
    for scans in _batch_scans(planned_scans):
        files = with_file_columns(
            with_path_columns(union_sources(map(read_scan, scans)))
        ).where(condition)
        if needs_semi_join:
            batch_index = index.where(F.col("scan").isin([scan.scan for scan in scans]))
            folders = batch_index.select(
                F.col("scan").alias("folder_scan"), "folder", "left_out"
            )
            is_indexed = F.expr(
                "scan = folder_scan AND NOT array_contains(left_out, path)"
            )
            files = files.join(
                F.broadcast(folders),
                (source_folder() == F.col("folder")) & is_indexed,
                "left_semi",
            )
        workload = Workload(
            sum(scan.total for scan in scans), max(scan.largest for scan in scans)
        )
        batches.append(Batch(files.drop("scan"), workload))
    return batches


def _plan_scans(index: DataFrame) -> list[Row]:
    gaps = "collect_list(gap) FILTER (WHERE gap.n_bytes > 0 AND gap.after < gap.before)"
    scans = index.groupBy("lane", "scan").agg(
        F.expr("min(first) AS first"),
        F.expr("max(last) AS last"),
        F.expr(f"slice(sort_array({gaps}, false), 1, {RANGES_PER_SCAN - 1}) AS gaps"),
        F.expr("array_distinct(flatten(collect_set(holders))) AS holders"),
        F.expr("sum(total) AS total"),
        F.expr("max(largest) AS largest"),
        F.expr("sum(key_bytes) AS key_bytes"),
    )
    return sorted(scans.collect(), key=lambda scan: scan.scan)


def _batch_scans(scans: Sequence[Row]) -> Iterator[list[Row]]:
    batch = []
    for scan in scans:
        if (
            len(batch) == SCANS_PER_BATCH
            or batch
            and sum(s.key_bytes for s in [*batch, scan]) > BROADCAST_BYTES
        ):
            yield batch
            batch = []
        batch.append(scan)
    if batch:
        yield batch


def _path_range_filter(scan: Row) -> Column:
    """Build a filter for paths between a scan's first and last path, excluding its largest gaps.

    The predicate is structured as a binary search tree, so only a few comparisons are evaluated per row.
    """
    path = F.col("path")
    max_gaps = sum(file.n_bytes for file in scan.holders) // _BYTES_PER_RANGE

    def exclude_gaps(gaps: Sequence[Row], in_range: Column) -> Column:
        if not gaps:
            return in_range
        middle = len(gaps) // 2
        below = exclude_gaps(gaps[:middle], path <= gaps[middle].after)
        return in_range & (
            below | exclude_gaps(gaps[middle + 1 :], path >= gaps[middle].before)
        )

    largest_gaps = [gap for gap in scan.gaps if gap.after >= scan.first][:max_gaps]
    return exclude_gaps(
        sorted(largest_gaps, key=lambda gap: gap.after),
        path.between(scan.first, scan.last),
    )
