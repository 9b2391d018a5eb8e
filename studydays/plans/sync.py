"""Incrementally update an archive's reports by reprocessing only changed sources."""

import json
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.functions.text import null_if_empty
from studydays.keys import SUBJECT
from studydays.operators.frames import union_sources
from studydays.plans.reporting import ReportRun, check_consents, report_subjects
from studydays.settings import Settings
from studydays.sinks.files import set_aside
from studydays.sinks.reports import ReportFolder
from studydays.sinks.stored_table import VersionedTable
from studydays.sources.archive import Archive
from studydays.sources.manifest import PATH_COLUMNS, ArchiveSelection, is_data_file
from studydays.workspace import ObservedMetrics, materialize

STATE_FOLDER = ".sync"

# Reports are regenerated per source. The stream is an empty string except for phone data.
SOURCE_KEY = ["zone", *SUBJECT, "datatype", "stream"]

_REPORT_KEY = [*SOURCE_KEY, "category"]


class SyncResult(NamedTuple):
    """All current reports with their ``action`` and ``old_file_name``, and the run that processed the changes, if any."""

    reports: DataFrame
    redone: ReportRun | None


class ArchiveSync:
    """Maintains per-zone reports under ``output_dir``, with state tables that track the reports and their sources.

    A source has changed if a file was added, deleted or differs in size or modification time, if its subject's consent
    was added, removed or redated, or if it was last processed with different ``settings``. These inputs are reduced to
    one signature, with files aggregated map-side, so neither the state nor any shuffle in the comparison grows with a
    source's file count. Sources outside the selection are untouched, so studies can be synced to one folder in turn.

    Signatures of changed sources are invalidated before their reports are modified, and the new ones are committed
    last. After an interruption, those sources are therefore reprocessed even if the change has since been reverted,
    and their folders are scanned for orphaned reports that were written but never recorded.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings = Settings()
    ) -> None:
        self._folder = ReportFolder(spark, output_dir)
        self._settings = replace(settings, per_zone=True)
        self._seen = VersionedTable(
            spark, f"{output_dir}/{STATE_FOLDER}/sources", SOURCE_KEY
        )
        self._reports = VersionedTable(
            spark, f"{output_dir}/{STATE_FOLDER}/reports", SOURCE_KEY
        )

    def run(
        self, archive: Archive | DataFrame, rejects_dir: str | None = None
    ) -> SyncResult:
        """Regenerate the reports of changed sources, moving those with no remaining data or consent to ``.superseded``.

        Change detection uses paths, sizes and modification times. Only consent sheets and changed sources are read.
        """
        archive = Archive.of(archive, self._settings.selection)
        cohort = check_consents(archive, self._settings)
        current_signatures = compute_source_signatures(
            archive, cohort.consents, self._settings
        )
        previous_reports, run = self._reports.read(), None
        metrics = ObservedMetrics(
            n_sources=F.count("*"), any_unfinished=F.max("is_unfinished")
        )
        changes = materialize(
            self._changes(current_signatures, previous_reports),
            "changed-sources",
            totals=metrics,
        )
        changed_keys = changes.select(*SOURCE_KEY)

        if previous_reports is None or metrics["n_sources"]:
            self._seen.write(
                _invalidate_signatures(changed_keys), _next_load_id(self._seen)
            )
            changed_archive = archive.among(
                changed_keys.withColumn("stream", null_if_empty("stream")).toDF(
                    *PATH_COLUMNS
                )
            )
            run = report_subjects(
                changed_archive,
                cohort.consents,
                self._folder,
                self._settings,
                rejects_dir,
                cohort.rejects,
            )
            stream = F.when(F.col("datatype") == "phone", F.col("category")).otherwise(
                ""
            )
            written_files = run.files.withColumn("stream", stream)
            existing_paths = (
                []
                if previous_reports is None
                else [
                    previous_reports.join(changed_keys, SOURCE_KEY, "left_semi").select(
                        "path"
                    )
                ]
            )
            if metrics["any_unfinished"]:
                existing_paths.append(
                    self._folder.find(
                        changes.where("is_unfinished"), self._settings.naming
                    )
                )
            if existing_paths:
                set_aside(
                    union_sources(existing_paths).join(
                        written_files, "path", "left_anti"
                    ),
                    self._folder.path,
                )
            self._reports.write(
                written_files, _next_load_id(self._reports), delete=changed_keys
            )
            self._seen.write(
                changes.select(*SOURCE_KEY, "signature").dropna(),
                _next_load_id(self._seen),
                delete=changed_keys,
            )
        return SyncResult(
            _with_actions(self._reports.read(), previous_reports, changed_keys), run
        )

    def _changes(
        self, current_signatures: DataFrame, reports: DataFrame | None
    ) -> DataFrame:
        """Return the selected sources that differ from the stored state, with their new ``signature`` (null if removed)."""
        stored_signatures = self._seen.read()
        if stored_signatures is None:
            stored_signatures = _invalidate_signatures(
                current_signatures.limit(0) if reports is None else reports
            )
        signatures_by_path = (
            stored_signatures.withColumn("stream", null_if_empty("stream"))
            .select(*SOURCE_KEY, "signature")
            .toDF(*PATH_COLUMNS, "seen")
        )
        selected_signatures = (
            self._settings.selection.partitions_of(signatures_by_path)
            .fillna({"stream": ""})
            .toDF(*SOURCE_KEY, "seen")
        )
        changes = current_signatures.join(
            selected_signatures, SOURCE_KEY, "full"
        ).where("NOT signature <=> seen")
        return changes.select(
            *SOURCE_KEY,
            "signature",
            F.col("seen").eqNullSafe("").alias("is_unfinished"),
        )


def compute_source_signatures(
    archive: Archive, consents: DataFrame, settings: Settings
) -> DataFrame:
    """Compute a ``signature`` of all report inputs for each selected source with consent.

    The files' 64-bit hashes are combined with XOR, so the result is independent of ordering and partitioning.
    """
    source_columns = {
        "datatype": F.col("data_type"),
        "stream": F.coalesce("stream", F.lit("")),
    }
    files = archive.where(
        settings.selection.admits() & is_data_file()
    ).listing.withColumns(source_columns)
    digest = F.bit_xor(
        F.xxhash64("path", F.col("size_bytes").cast("bigint"), "modified_at")
    )
    source_digests = (
        files.groupBy(*SOURCE_KEY)
        .agg(F.count("*").alias("n_files"), digest.alias("digest"))
        .join(consents, SUBJECT)
    )
    settings_json = json.dumps(
        asdict(replace(settings, selection=ArchiveSelection())), sort_keys=True
    )
    signature = F.concat_ws(
        " ",
        "consent_date",
        "n_files",
        F.hex("digest"),
        F.hex(F.xxhash64(F.lit(settings_json))),
    )
    return source_digests.select(*SOURCE_KEY, signature.alias("signature"))


def _invalidate_signatures(sources: DataFrame) -> DataFrame:
    """Return the distinct source keys with an empty sentinel signature that never matches a real one."""
    return sources.select(*SOURCE_KEY).distinct().withColumn("signature", F.lit(""))


def _next_load_id(table: VersionedTable) -> int:
    return max(table.loads(), default=-1) + 1


def _with_actions(
    reports: DataFrame, previous_reports: DataFrame | None, changed_keys: DataFrame
) -> DataFrame:
    previous_files = reports.limit(0) if previous_reports is None else previous_reports
    previous_files = previous_files.select(
        *_REPORT_KEY, F.col("file_name").alias("old_file_name")
    )
    joined = reports.join(previous_files, _REPORT_KEY, "left").join(
        changed_keys.withColumn("redone", F.lit(True)), SOURCE_KEY, "left"
    )
    action = (
        F.when(F.col("old_file_name").isNull(), "created")
        .when(F.col("redone"), "rewritten")
        .otherwise("kept")
    )
    return joined.withColumn("action", action).drop("redone")
