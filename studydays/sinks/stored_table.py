"""A versioned Parquet table with exactly-once loads, for clusters without a transactional table format."""

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studydays import storage

# This many versions with the same load count are compacted into one, so a row is rewritten about log(loads) times.
FAN_IN = 8
ROWS_PER_FILE = 2_000_000

_VERSION_FOLDER_PATTERN = re.compile(r"/version=(\d+)/load=(-?\d+)$")

_log = logging.getLogger(__name__)


class _Version(NamedTuple):
    """A table version. A negative ``load`` marks a compaction that supersedes earlier versions from ``-load`` on."""

    number: int
    load: int
    folder: str

    @property
    def first_number(self) -> int:
        return -self.load if self.load < 0 else self.number


class VersionedTable:
    """A table that writes each load to ``version=<n>/load=<id>``, committed by Spark's ``_SUCCESS`` marker.

    Without a ``key``, loads are appended. With one, they are upserted, replacing all earlier rows with matching keys.
    Files are range-partitioned and sorted by ``cluster_by``, so filters on those columns can skip files.
    Only one writer at a time is supported. Folders left by interrupted writes are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self.path = path
        self.key = list(key)
        self._cluster_by = list(cluster_by)
        self._schema = None
        # A writer lists the folder once, then tracks versions in memory.
        self._known: list[_Version] | None = None
        self._last_number = 0
        self._own_folders: set[str] = set()

    def loads(self) -> list[int]:
        return sorted(version.load for version in self._versions() if version.load >= 0)

    def has_load(self, load: int) -> bool:
        return load in self.loads()

    def write(
        self, rows: DataFrame, load: int, delete: DataFrame | None = None
    ) -> None:
        """Apply a load unless it is already committed. Earlier rows for the keys in ``delete`` are soft-deleted."""
        if load < 0:
            raise ValueError("load ids must not be negative")
        if self.has_load(load):
            return
        changes_df = rows.withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones_df = delete.select(*self.key, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add_version(changes_df, load)
        while (
            len(latest_versions := self._live_versions()[-FAN_IN:]) == FAN_IN
            and len(set(map(self._load_count, latest_versions))) == 1
        ):
            self._add_version(
                self._newest(self._scan(latest_versions)).drop("version", "load"),
                -latest_versions[0].first_number,
            )

    def write_and_erase(
        self, rows: DataFrame, load: int, erase_keys_df: DataFrame
    ) -> None:
        """Like ``write``, but hard-delete the given keys from disk, e.g. for subjects who have withdrawn.

        Other rows in the affected files are rewritten into this load, and the files are deleted if this instance wrote
        them. Files from earlier runs are never deleted; they are obsolete, and ``erasable_files`` lists them.
        """
        if not self.has_load(load) and (live_versions := self._live_versions()):
            existing_df = self._scan(live_versions, with_file=True)
            replaced_keys_df = rows.select(*self.key).union(
                erase_keys_df.select(*self.key)
            )
            affected_files_df = (
                existing_df.join(erase_keys_df, self.key, "left_semi")
                .select("_file")
                .distinct()
            )
            retained_df = existing_df.join(
                affected_files_df, "_file", "left_semi"
            ).join(replaced_keys_df, self.key, "left_anti")
            rows = rows.unionByName(self.read(only=retained_df))
        self.write(rows, load, erase_keys_df)
        for file_path in self.erasable_files():
            if file_path.rpartition("/")[0] in self._own_folders:
                storage.remove_file(self._spark, file_path)
            else:
                _log.warning(
                    "%s, of an earlier run, still holds erased rows and can be deleted.",
                    file_path,
                )

    def erasable_files(self) -> list[str]:
        """List the files that still contain rows deleted by ``write_and_erase``."""
        history_df = self._scan(self._versions(), with_file=True)
        tombstones_df = (
            history_df.where("_deleted")
            .groupBy(*self.key)
            .agg(F.max("version").alias("_erased_in"))
        )
        erased_df = history_df.join(tombstones_df, self.key).where(
            ~F.col("_deleted") & (F.col("version") < F.col("_erased_in"))
        )
        folder_by_version = {
            version.number: version.folder for version in self._versions()
        }
        return [
            f"{folder_by_version[number]}/{name}"
            for number, name in erased_df.select("_file.*").distinct().toLocalIterator()
        ]

    def read(
        self, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame | None:
        """Return the current snapshot, or None before the first load.

        ``only`` restricts the result to the keys in another table. ``where`` is pushed down to the scan to skip
        files, so in a keyed table it must reference only key columns.
        """
        versions = self._live_versions()
        if not versions:
            return None
        df = (
            self._scan(versions) if where is None else self._scan(versions).where(where)
        )
        if self.key and only is not None:
            df = df.join(
                only.select(*self.key).distinct(), self.key, "left_semi"
            ).select(*df.columns)
        return _drop_tombstones_and_metadata(self._newest(df))

    def read_load(self, load: int) -> DataFrame:
        """Return the rows written by a single load."""
        return _drop_tombstones_and_metadata(
            self._scan(
                [version for version in self._versions() if version.load == load]
            )
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        latest_version = F.max("version").over(Window.partitionBy(*self.key))
        return (
            rows.withColumn("_newest", latest_version)
            .where(F.col("version") == F.col("_newest"))
            .drop("_newest")
        )

    def _add_version(self, changes_df: DataFrame, load: int) -> None:
        if self._known is None:
            self._known = self._listed("/_SUCCESS")
            self._last_number = max(
                (version.number for version in self._listed("")), default=0
            )
        self._last_number += 1
        folder = storage.qualify_path(
            self._spark, f"{self.path}/version={self._last_number}/load={load}"
        )
        if self._cluster_by:
            # Salt with a hash so that a skewed value, such as a high-volume date, can be split across tasks.
            repartitioned_df = changes_df.repartitionByRange(
                *self._cluster_by, F.xxhash64(*(self.key or changes_df.columns))
            )
            changes_df = repartitioned_df.sortWithinPartitions(*self._cluster_by)
        writer = changes_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
        self._known.append(_Version(self._last_number, load, folder))
        self._own_folders.add(folder)
        self._schema = changes_df.schema

    def _versions(self) -> list[_Version]:
        return self._listed("/_SUCCESS") if self._known is None else self._known

    def _listed(self, marker: str) -> list[_Version]:
        matched_paths = storage.glob(
            self._spark, f"{self.path}/version=*/load=*{marker}"
        )
        folders = [path.removesuffix(marker) for path in matched_paths]
        return sorted(
            _Version(*map(int, _VERSION_FOLDER_PATTERN.search(folder).groups()), folder)
            for folder in folders
        )

    def _live_versions(self) -> list[_Version]:
        live_versions: list[_Version] = []
        for version in reversed(self._versions()):
            if not live_versions or version.number < live_versions[-1].first_number:
                live_versions.append(version)
        return live_versions[::-1]

    def _load_count(self, version: _Version) -> int:
        return sum(
            v.load >= 0 and version.first_number <= v.number <= version.number
            for v in self._known
        )

    def _scan(self, versions: list[_Version], with_file: bool = False) -> DataFrame:
        reader = self._spark.read.option("basePath", self.path)
        df = (reader.schema(self._schema) if self._schema else reader).parquet(
            *(v.folder for v in versions)
        )
        return (
            df.withColumn("_file", F.struct("version", "_metadata.file_name"))
            if with_file
            else df
        )


def _drop_tombstones_and_metadata(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("_deleted")).drop("_deleted", "version", "load")
