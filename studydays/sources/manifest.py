"""Derive table columns from the archive layout, ``<zone>/<study>/<subject>/<data_type>/raw/...``.

An archive is any DataFrame with a relative ``path``, ``size_bytes`` and ``modified_at`` per file, and
either the file's bytes as ``content`` or its location as ``uri``. Folders may be listed too, ending in ``/``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names that start with a dot are hidden, at every level.
VISIBLE_NAME_PATTERN = r"[^/.][^/]*+"
_DATA_FILE_PATTERN = (
    rf"\A(?:{VISIBLE_NAME_PATTERN}/){{4}}raw(?:/{VISIBLE_NAME_PATTERN})++\z"
)

# 1-based positions in a path. Phone data is under raw/<device_id>/<stream>/, images under raw/<session_dir>/.
_SEGMENT_POSITIONS = dict(
    zone=1,
    study=2,
    subject=3,
    data_type=4,
    stage=5,
    device_id=6,
    session_dir=6,
    stream=7,
)

# The path segments that identify a file's subject and kind of data. The stream is null except for phone files.
PATH_COLUMNS = ["zone", "study", "subject", "data_type", "stream"]


def path_segment(name: str) -> Column:
    """Extract the named folder segment from ``path``, or null if the path has no folder at that level."""
    prefix = f"substring_index(path, '/', {_SEGMENT_POSITIONS[name]})"
    return F.expr(
        f"CASE WHEN {prefix} != path THEN substring_index({prefix}, '/', -1) END"
    )


def get_path_segment(path: str, name: str) -> str:
    """Return the named segment of one path. This is the Python counterpart of ``path_segment``, for use in tasks."""
    return path.split("/")[_SEGMENT_POSITIONS[name] - 1]


def with_path_columns(archive: DataFrame) -> DataFrame:
    """Add the ``PATH_COLUMNS``, which are null where the path is too short."""
    segments = {name: path_segment(name) for name in PATH_COLUMNS}
    return archive.withColumns(
        segments
        | {"stream": F.when(segments["data_type"] == "phone", segments["stream"])}
    )


def with_file_columns(df: DataFrame) -> DataFrame:
    """Add a phone's ``device_id``, the ``folders`` below raw, and ``file_name``. Apply after ``with_path_columns``."""
    return df.withColumns(
        {
            "device_id": F.when(F.col("stream").isNotNull(), path_segment("device_id")),
            "folders": F.expr(
                "slice(split(path, '/'), 6, greatest(size(split(path, '/')) - 6, 0))"
            ),
            "file_name": F.expr("substring_index(path, '/', -1)"),
        }
    )


def source_folder() -> Column:
    """Truncate ``path`` to its stream folder, or its data type folder if ``stream`` is null. Shorter paths are unchanged."""
    return F.expr(
        f"substring_index(path, '/', if(stream IS NULL, {_SEGMENT_POSITIONS['data_type']}, {_SEGMENT_POSITIONS['stream']}))"
    )


def is_folder() -> Column:
    return F.col("path").endswith("/")


def is_visible_folder(level: str) -> Column:
    """Check whether ``path`` is a folder at exactly the given level, such as subject, with no hidden segments."""
    return F.col("path").rlike(
        rf"\A(?:{VISIBLE_NAME_PATTERN}/){{{_SEGMENT_POSITIONS[level]}}}\z"
    )


def is_data_file() -> Column:
    return F.col("path").rlike(_DATA_FILE_PATTERN)


def select_data_files(archive: DataFrame, data_type: str | None = None) -> DataFrame:
    """Select the raw data files, optionally of one type, and add their path segments as columns.

    ``folders`` lists the folders below ``raw``. ``device_id`` and ``stream`` are null except for phone files.
    """
    is_selected = (
        (path_segment("data_type") == data_type) & is_data_file()
        if data_type
        else is_data_file()
    )
    return with_file_columns(with_path_columns(archive.where(is_selected)))


def subject_folders(archive: DataFrame) -> DataFrame:
    """Return each distinct ``zone``, ``study`` and ``subject`` that has a folder, regardless of its contents."""
    subject_entries = archive.where(
        F.col("path").rlike(rf"\A(?:{VISIBLE_NAME_PATTERN}/){{3}}")
    )
    return subject_entries.select(
        *(path_segment(name).alias(name) for name in ("zone", "study", "subject"))
    ).distinct()


@dataclass(frozen=True)
class ArchiveSelection:
    """The subset of an archive to process. An empty list selects everything."""

    studies: Sequence[str] = ()
    subjects: Sequence[str] = ()
    data_types: Sequence[str] = ()
    streams: Sequence[str] = ()

    def admits(self) -> Column:
        """Check that no folder in ``path`` is excluded, so consent sheets of selected studies also match."""
        predicate = F.lit(True)
        for name, values in self._chosen().items():
            if values:
                folder = (
                    F.when(path_segment("data_type") == "phone", path_segment(name))
                    if name == "stream"
                    else path_segment(name)
                )
                predicate &= F.coalesce(folder.isin(list(values)), F.lit(True))
        return predicate

    def partitions_of(self, table: DataFrame) -> DataFrame:
        """Filter on any selection columns the table already has, to enable partition pruning."""
        dtypes = dict(table.dtypes)
        for name, values in self._chosen().items():
            if values and dtypes.get(name) == "string":
                table = table.where(
                    F.col(name).isNull() | F.col(name).isin(list(values))
                )
        return table

    def _chosen(self) -> dict[str, Sequence[str]]:
        return {
            "study": self.studies,
            "subject": self.subjects,
            "data_type": self.data_types,
            "stream": self.streams,
        }
