"""List an archive stored on a file system, in parallel on the executors.

Spark's built-in file sources collect every path on the driver, and skip empty files and names that
start with an underscore, both of which must be included here.
"""

import os
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.operators.frames import single_row
from studydays.sources.manifest import ArchiveSelection, path_segment
from studydays.storage import connect, exists, qualify_path
from studydays.workspace import new_folder_path, save_table, task_count

_ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 500
# On a mounted disk, listing hundreds of folders is faster than starting a task.
_MOUNTED_FOLDERS_PER_TASK = 10_000
_PLACEHOLDER_ZONE = "LOOSE"


def list_archive(
    spark: SparkSession, root: str, selection: ArchiveSelection = ArchiveSelection()
) -> DataFrame:
    """List the archive under ``root``, with a ``uri`` per file. Folders are included, with paths ending in ``/``.

    Unselected folders and siblings of ``raw``, such as earlier output, are never traversed.
    """
    return _walk(
        spark,
        root,
        selection.admits() & F.coalesce(path_segment("stage") == "raw", F.lit(True)),
    )


def list_raw_folder(
    spark: SparkSession, folder: str, study: str, subject: str, data_type: str
) -> DataFrame:
    """List any ``folder`` as if it were an archive's ``raw`` folder for one subject and data type."""
    path_prefix = F.lit(f"{_PLACEHOLDER_ZONE}/{study}/{subject}/{data_type}/raw/")
    return _walk(spark, folder, F.lit(True)).withColumn(
        "path", F.concat(path_prefix, "path")
    )


def _walk(spark: SparkSession, root: str, folder_filter: Column) -> DataFrame:
    """List a tree breadth-first, distributing each level across tasks so that a large subtree is not a bottleneck."""
    if not exists(spark, qualify_path(spark, root)):
        raise FileNotFoundError(f"No such folder: {root}")
    is_visible_folder = F.col("path").endswith("/") & ~F.col("path").rlike(r"(\A|/)\.")
    listing_paths = []
    folders_df = single_row(spark, path="")
    while not folders_df.isEmpty():
        listing_paths.append(new_folder_path(spark, "listing"))
        folders_df = save_table(
            list_folders(folders_df, root), listing_paths[-1]
        ).where(is_visible_folder & folder_filter)
    return with_uri(spark.read.schema(folders_df.schema).parquet(*listing_paths), root)


def with_uri(files_df: DataFrame, root: str) -> DataFrame:
    return files_df.withColumn(
        "uri", F.concat(F.lit(f"{qualify_path(files_df.sparkSession, root)}/"), "path")
    )


def list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """List each folder's direct children. Each input ``path`` is relative to ``root`` and is empty or ends in ``/``."""
    spark = folders_df.sparkSession
    root = qualify_path(spark, root)
    folders_per_task = (
        _MOUNTED_FOLDERS_PER_TASK if root.startswith("file:") else _FOLDERS_PER_TASK
    )
    repartitioned_df = folders_df.select("path").repartition(
        task_count(spark, folders_df.count(), folders_per_task), "path"
    )
    return repartitioned_df.mapInArrow(
        partial(_list_entries, root),
        "path string, size_bytes bigint, modified_at timestamp",
    )


def _list_entries(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = connect(root)
    entries = []
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            for info in _iter_folder_entries(filesystem, f"{base_path}/{folder}"):
                name = info.base_name + (
                    "/" if info.type == fs.FileType.Directory else ""
                )
                entries.append(
                    {
                        "path": folder + name,
                        "size_bytes": info.size or 0,
                        "modified_at": info.mtime,
                    }
                )
                if len(entries) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                    entries = []
    if entries:
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, lazily on a mounted disk. For other stores, PyArrow only returns the full listing."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        folder
    ) as dir_entries:
        file_infos = (filesystem.get_file_info(entry.path) for entry in dir_entries)
        yield from (info for info in file_infos if info.type != fs.FileType.NotFound)
