"""Archive access that filters files by path before reading their content."""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.operators.frames import join_null_safe, union_sources
from studydays.sources import pruning
from studydays.sources.contents import Batch, Workload
from studydays.sources.manifest import (
    ArchiveSelection,
    is_folder,
    with_file_columns,
    with_path_columns,
)
from studydays.sources.pruning import source_file_metadata
from studydays.sources.tree import build_tree_entries
from studydays.workspace import ObservedMetrics, materialize

_LISTING_COLUMNS = ("path", "size_bytes", "modified_at")


@dataclass(frozen=True, eq=False)
class Archive:
    """An archive's materialized ``entries`` and, unless it is backed by a folder, its content tables.

    The paths in the tables are scanned once, when the archive is opened. ``where`` and ``among`` add filters,
    ``listing`` returns the matching entries, and ``fetch`` reads only the matching files.
    """

    entries: DataFrame
    table: DataFrame | None = None
    pieces: DataFrame | None = None
    n_lanes: int = 1
    condition: Column = field(default_factory=lambda: F.lit(True))
    keys: tuple[DataFrame, ...] = ()

    @classmethod
    def of(
        cls,
        source: "Archive | DataFrame",
        selection: ArchiveSelection = ArchiveSelection(),
    ) -> "Archive":
        """Open a table with a ``content`` column, or a folder listing with a ``uri`` column.

        If the table is partitioned by study or subject, partitions outside ``selection`` are pruned.
        """
        if isinstance(source, Archive):
            return source
        if "content" not in source.columns:
            return cls(with_path_columns(source).withColumn("left_out", F.lit(False)))
        content_df = replace(selection, data_types=(), streams=()).partitions_of(source)
        flags = dict.fromkeys(("in_pieces", "left_out"), F.lit(False))
        return cls._stored(_select_listing(content_df).withColumns(flags), content_df)

    @classmethod
    def tree(
        cls, files_df: DataFrame, chunks_df: DataFrame, folders_df: DataFrame
    ) -> "Archive":
        """Open tables of whole files, file chunks and folders as one tree; see ``tree.build_tree_entries``.

        Unless ``chunks_df`` has ``size_bytes``, every chunk is read to compute its size. ``modified_at`` is optional.
        """
        fallback_cols = {
            "size_bytes": F.octet_length("content"),
            "modified_at": F.lit(None).cast("timestamp"),
        }
        metadata_cols = [
            F.col(name) if name in chunks_df.columns else value.alias(name)
            for name, value in fallback_cols.items()
        ]
        grouped_chunks = chunks_df.select(
            "path", "piece_no", *metadata_cols, source_file_metadata(chunks_df)
        ).groupBy("path", "piece_no")
        deduplicated_df = grouped_chunks.agg(
            *(F.max(name).alias(name) for name in [*fallback_cols, "holder"])
        )
        file_stats_df = deduplicated_df.groupBy("path").agg(
            F.sum("size_bytes"), F.max("modified_at"), F.collect_set("holder")
        )
        chunked_files_df = materialize(
            file_stats_df.toDF(*_LISTING_COLUMNS, "holders"), "piece-sizes"
        )
        return cls._stored(
            build_tree_entries(_select_listing(files_df), chunked_files_df, folders_df),
            files_df,
            chunks_df,
        )

    @classmethod
    def _stored(
        cls,
        entries_df: DataFrame,
        content_df: DataFrame,
        chunks_df: DataFrame | None = None,
    ) -> "Archive":
        metrics = ObservedMetrics(n_lanes=pruning.estimate_scan_count())
        return cls(
            materialize(with_path_columns(entries_df), "manifest", totals=metrics),
            content_df,
            chunks_df,
            metrics["n_lanes"],
        )

    def where(self, condition: Column) -> "Archive":
        """Filter entries by a condition on ``path`` and its components, as named by ``manifest.select_data_files``."""
        return replace(self, condition=self.condition & condition)

    def among(self, keys_df: DataFrame) -> "Archive":
        """Filter to the subjects or sources in ``keys_df``, which has one or more of ``manifest.PATH_COLUMNS``."""
        return replace(self, keys=(*self.keys, keys_df))

    @property
    def listing(self) -> DataFrame:
        """The selected entries, without their content. Folder paths end in ``/``."""
        entries_df = with_file_columns(self.entries).where(
            self.condition & ~F.col("left_out")
        )
        for keys_df in self.keys:
            entries_df = join_null_safe(
                entries_df, keys_df, keys_df.columns, "left_semi"
            )
        return entries_df

    def fetch(self) -> list[Batch]:
        """Return the selected whole files with their ``content`` or ``uri``, in at least one batch.

        No other file is opened, and content is never shuffled. Each batch may broadcast a list of bounded size, so
        process only a few batches at a time.
        """
        if self.table is None:
            metrics = ObservedMetrics(**Workload.aggregates())
            files_df = materialize(
                self.listing.where(~is_folder()), "chosen-files", totals=metrics
            )
            return [Batch(files_df, Workload(metrics["total"], metrics["largest"]))]
        batches = self._fetch(self.table, ~F.col("in_pieces"), self.n_lanes)
        return batches or [
            Batch(
                with_file_columns(with_path_columns(self.table.limit(0))),
                Workload(0, 0),
            )
        ]

    def fetch_pieces(self) -> list[Batch]:
        """Return the chunks of any selected chunked files. ``n_lanes=1`` keeps each file's chunks in one batch."""
        return (
            []
            if self.pieces is None
            else self._fetch(self.pieces, F.col("in_pieces"), n_lanes=1)
        )

    def _fetch(
        self, content_df: DataFrame, is_in_table: Column, n_lanes: int
    ) -> list[Batch]:
        index = pruning.folder_index(
            self.entries.where(is_in_table), self.condition, self.keys, n_lanes
        )
        return pruning.build_pruned_batches(
            content_df,
            index,
            self.condition,
            bool(self.keys) or self.pieces is not None,
        )


def filter_files(content_df: DataFrame, condition: Column) -> DataFrame:
    """Read only the rows of an archive table whose path components match ``condition``."""
    return union_sources(
        batch.files for batch in Archive.of(content_df).where(condition).fetch()
    )


def _select_listing(content_df: DataFrame) -> DataFrame:
    listing_cols = [name for name in _LISTING_COLUMNS if name in content_df.columns]
    return content_df.select(
        *listing_cols, F.array(source_file_metadata(content_df)).alias("holders")
    )
