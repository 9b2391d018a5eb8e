"""Reconstruct the archive's folder tree from the file, chunk and folder tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.operators.frames import union_sources
from studydays.storage import MAX_NAME_BYTES


def build_tree_entries(
    whole_files: DataFrame, chunked_files: DataFrame, folders: DataFrame
) -> DataFrame:
    """Return the whole and chunked files, flagged with ``in_pieces`` and ``left_out``, plus one row per folder.

    The tree matches the result of extracting all three tables to disk. Invalid paths are excluded and imply no
    folders; valid paths imply all their ancestors. When paths conflict, a folder takes precedence over a file, and a
    chunked file over a whole one. Folder paths get a trailing ``/``.
    """
    files = union_sources(
        [
            whole_files.withColumn("in_pieces", F.lit(False)),
            chunked_files.withColumn("in_pieces", F.lit(True)),
        ]
    )
    parents = files.where(is_valid_path()).select(parent_folder().alias("path"))
    # Many files share a parent, so deduplicate before expanding each folder into its ancestors.
    distinct_folders = parents.union(
        folders.where(is_valid_path()).select("path")
    ).distinct()
    all_folders = distinct_folders.select(
        F.explode(folder_with_ancestors()).alias("path")
    ).distinct()
    joined = files.join(
        all_folders.withColumn("is_folder", F.lit(True)), "path", "left"
    )
    joined = joined.join(
        chunked_files.select("path", F.lit(True).alias("has_pieces")), "path", "left"
    )
    is_shadowed = F.col("is_folder").isNotNull() | (
        F.col("has_pieces").isNotNull() & ~F.col("in_pieces")
    )
    file_entries = joined.withColumn("left_out", is_shadowed | ~is_valid_path()).drop(
        "is_folder", "has_pieces"
    )
    return union_sources(
        [
            file_entries,
            all_folders.selectExpr("concat(path, '/') AS path", "false AS left_out"),
        ]
    )


def is_valid_path() -> Column:
    """Check that ``path`` has no NUL, and no segment that is empty, ``.``, ``..`` or longer than ``MAX_NAME_BYTES``."""
    path = F.col("path")
    names_within_limit = F.forall(
        F.split(path, "/"), lambda name: F.octet_length(name) <= MAX_NAME_BYTES
    )
    padded = F.concat(F.lit("/"), path, F.lit("/"))
    is_malformed = (
        path.contains("\0")
        | padded.contains("//")
        | padded.contains("/./")
        | padded.contains("/../")
    )
    return ~is_malformed & (
        (F.octet_length(path) <= MAX_NAME_BYTES) | names_within_limit
    )


def depth() -> Column:
    """Return the number of segments in ``path``."""
    return F.expr("octet_length(path) - octet_length(replace(path, '/')) + 1")


def parent_folder() -> Column:
    """Return ``path`` without its last segment, or an empty string for a top-level entry."""
    return _path_prefix(depth() - 1)


def folder_with_ancestors() -> Column:
    """Return an array of the folder ``path`` and all its ancestors, excluding the root."""
    return F.when(
        F.col("path") != "", F.transform(F.sequence(F.lit(1), depth()), _path_prefix)
    )


def _path_prefix(count: Column) -> Column:
    return F.call_function("substring_index", F.col("path"), F.lit("/"), count)
