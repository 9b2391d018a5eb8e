"""File system access by URI, through Hadoop on the driver and through PyArrow inside tasks."""

import os
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that tasks resolve it on the same file system as Spark."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, source)
    if not filesystem.rename(hadoop_path, _get_hadoop_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def remove_file(spark: SparkSession, path: str) -> None:
    """Remove a file written by this run."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    filesystem.delete(hadoop_path, False)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively remove a folder created by this run."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    filesystem.delete(hadoop_path, True)


def connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system for a qualified URI, and the path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.path.expanduser(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
