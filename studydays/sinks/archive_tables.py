"""Store an archive as three tables laid out so that jobs scan only the data they need.

A directory tree must be listed on every run, and a table in ingestion order mixes files from every source in each
row group. This module sorts files by path into small row groups and pages, so ``sources.pruning`` can skip irrelevant
ones. Large files are split into chunks with a size column, so rows stay small and listing reads no file content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays import storage
from studydays.sources.archive import Archive
from studydays.sources.contents import (
    BYTES_PER_TASK,
    PIECE_BYTES,
    Batch,
    read_as_chunks,
    parse_each_file,
    estimate_read_cost,
)
from studydays.sources.manifest import is_folder
from studydays.sources.tables import read_archive_tree
from studydays.sources.tree import parent_folder
from studydays.workspace import task_count

_LISTING_COLUMNS = ["path", "size_bytes", "modified_at"]
_CHUNK_KEY = ["path", "piece_no"]

# Their product caps the expected number of paths collected to the driver to compute range boundaries.
_MAX_RANGES = 10_000
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class TableLayout:
    """Chunk, row group and page sizes for the archive tables.

    Attributes:
        largest_whole_bytes: Files larger than this are stored in the chunk table.
        piece_bytes: The chunk size. Files that are already chunked keep their chunk boundaries.
        row_group_bytes: The target row group size, roughly the most a reader holds in memory at once.
        files_per_page: The page row limit, which is the smallest run of adjacent files that a scan can skip.
    """

    largest_whole_bytes: int = 8 << 20
    piece_bytes: int = PIECE_BYTES
    row_group_bytes: int = 32 << 20
    files_per_page: int = 64

    def __post_init__(self) -> None:
        if (
            min(
                self.largest_whole_bytes,
                self.piece_bytes,
                self.row_group_bytes,
                self.files_per_page,
            )
            < 1
        ):
            raise ValueError("The sizes of a layout must be positive.")


def store_archive(
    archive: Archive | DataFrame, data_dir: str, layout: TableLayout = TableLayout()
) -> Archive:
    """Copy the selected files and folders into new tables under ``data_dir`` and open them as an archive tree.

    All content is shuffled once. No consent filtering is applied, so filter the archive first to copy less.
    Large files in the copy are visible only to jobs that read the tree. The folders table is written last, so an
    incomplete copy cannot be opened. Raises ``FileExistsError`` if any of the tables already exists.
    """
    archive = Archive.of(archive)
    spark = archive.entries.sparkSession
    files_path, chunks_path, folders_path = paths = [
        f"{data_dir}/archive_{name}.parquet"
        for name in ("files", "file_pieces", "folders")
    ]
    if any(storage.exists(spark, path) for path in paths):
        raise FileExistsError(f"{data_dir} holds tables of an archive already.")

    for batch in archive.fetch():
        whole_files, chunks = (
            _read_from_folder(batch, layout)
            if archive.table is None
            else _chunk_large_files(batch.files, layout)
        )
        _append(_range_partition_by_path(whole_files, batch), files_path, layout)
        _append(_partition_chunks(chunks, batch), chunks_path, layout)
    for batch in archive.fetch_pieces():
        _append(_partition_chunks(batch.files, batch), chunks_path, layout)

    folders = archive.listing.where(is_folder()).select(parent_folder().alias("path"))
    folders.write.parquet(folders_path)
    return read_archive_tree(spark, data_dir)


def _chunk_large_files(
    files: DataFrame, layout: TableLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the unsplit files and the chunks of the large files. Files with null content are never split."""
    is_large = (F.col("size_bytes") > layout.largest_whole_bytes) & F.col(
        "content"
    ).isNotNull()
    offsets = F.explode(
        F.sequence(F.lit(0), F.octet_length("content"), F.lit(layout.piece_bytes))
    )
    chunk_content = F.substring("content", F.col("piece_no") + 1, layout.piece_bytes)
    chunks = (
        files.where(is_large)
        .withColumn("piece_no", offsets)
        .withColumn("content", chunk_content)
    )
    return files.where(~is_large.eqNullSafe(True)), chunks


def _read_from_folder(batch: Batch, layout: TableLayout) -> tuple[DataFrame, DataFrame]:
    """Read files by ``uri`` and return the unsplit files and chunks, as ``_chunk_large_files`` does."""
    (files, workload), is_large = (
        batch,
        F.col("size_bytes") > layout.largest_whole_bytes,
    )
    whole_files = parse_each_file(
        files.where(~is_large),
        _LISTING_COLUMNS,
        _read_whole,
        "content binary",
        workload,
    )
    return whole_files, read_as_chunks(
        files.where(is_large), workload, layout.piece_bytes, keep=["modified_at"]
    )


def _read_whole(path: str, stream: BinaryIO) -> Iterator[dict]:
    yield {"content": stream.read()}


def _range_partition_by_path(files: DataFrame, batch: Batch) -> DataFrame:
    """Range-partition files by path into sorted partitions of roughly equal size in bytes.

    Spark's built-in range partitioning balances row counts regardless of file size, and its sampling would read all
    content a second time. This samples only paths and sizes, weighting each file by its size.
    """
    n_samples = _SAMPLES_PER_RANGE * min(_task_count(batch), _MAX_RANGES)
    hash_fraction = F.shiftrightunsigned(F.xxhash64("path"), 11) / float(1 << 53)
    sample = batch.files.where(
        hash_fraction * batch.workload.total < estimate_read_cost() * n_samples
    ).select("path")
    bounds = sorted(row.path for row in sample.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]
    with_range = files.select(
        *_LISTING_COLUMNS, "content", _range_index(bounds).alias("range")
    )
    return (
        with_range.repartitionById(len(bounds) + 1, F.col("range"))
        .drop("range")
        .sortWithinPartitions("path")
    )


def _range_index(bounds: list[str]) -> Column:
    """Count the sorted ``bounds`` that are less than ``path``, using binary search over a single literal."""
    bounds_array = F.split(
        F.lit("\0".join(bound.partition("\0")[0] for bound in bounds)), "\0"
    )
    strides = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length() + 1))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) < F.col("path"), index + stride
        ).otherwise(index)

    return F.least(F.aggregate(strides, F.lit(0), advance), F.lit(len(bounds)))


def _partition_chunks(chunks: DataFrame, batch: Batch) -> DataFrame:
    """Add chunk sizes, deduplicate, and repartition so that each file's chunks are spread across all tasks."""
    if "modified_at" not in chunks.columns:
        chunks = chunks.withColumn("modified_at", F.lit(None).cast("timestamp"))
    size = (
        F.coalesce(F.octet_length("content"), F.lit(0))
        .cast("bigint")
        .alias("size_bytes")
    )
    rows = chunks.select(
        "path", F.col("piece_no").cast("bigint"), size, "modified_at", "content"
    )
    return (
        rows.repartition(_task_count(batch), *_CHUNK_KEY)
        .dropDuplicates(_CHUNK_KEY)
        .sortWithinPartitions(*_CHUNK_KEY)
    )


def _task_count(batch: Batch) -> int:
    return task_count(batch.files.sparkSession, batch.workload.total, BYTES_PER_TASK)


def _append(df: DataFrame, path: str, layout: TableLayout) -> None:
    options = {
        "parquet.block.size": layout.row_group_bytes,
        "parquet.page.row.count.limit": layout.files_per_page,
        # Row sizes vary a millionfold, so check page and row group sizes after every row instead of estimating.
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
    df.write.options(**options).parquet(path, mode="append")
