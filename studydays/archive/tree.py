"""Build a catalogue of the archive's directory tree, with totals per folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.consent.gate import eligibility
from studydays.consent.sheets import scan_sheets
from studydays.keys import SUBJECT
from studydays.operators.frames import union_sources
from studydays.operators.summaries import summarize
from studydays.settings import Settings
from studydays.sources.archive import Archive
from studydays.sources.manifest import is_folder, is_visible_folder
from studydays.sources.tree import depth, folder_with_ancestors, parent_folder


def build_tree_catalogue(
    archive: Archive, consent_zone: str = Settings.consent_zone
) -> DataFrame:
    """Return one row per file or folder with its ``kind``, ``depth`` and recursive ``n_files`` and ``size_bytes``.

    Subject folders in any zone also include the subject's consent ``status``. An empty folder in the consent zone
    is enough for a subject to count as enrolled.
    """
    listing = archive.listing
    trimmed_path = F.expr("left(path, length(path) - 1) AS path")
    files = listing.where(~is_folder()).selectExpr(
        "path", "1L AS n_files", "size_bytes"
    )
    statuses = eligibility(listing, scan_sheets(archive, consent_zone), consent_zone)
    subjects = (
        listing.where(is_visible_folder("subject"))
        .join(statuses, SUBJECT)
        .select(trimmed_path, "status")
    )
    folder_rows = union_sources(
        [
            listing.where(is_folder()).select(trimmed_path),
            _ancestor_contributions(files),
            subjects,
        ]
    )
    aggregations = {
        name: F.coalesce(F.sum(name), F.lit(0)) for name in ("n_files", "size_bytes")
    }
    folders = summarize(
        folder_rows, ["path"], {**aggregations, "status": F.max("status")}
    )
    entries = union_sources(
        [
            files.withColumn("kind", F.lit("file")),
            folders.withColumn("kind", F.lit("folder")),
        ]
    )
    return entries.select(
        "path", "kind", depth().alias("depth"), "n_files", "size_bytes", "status"
    )


def _ancestor_contributions(files: DataFrame) -> DataFrame:
    """Emit each folder's direct file count and size once for that folder and once for each ancestor.

    Files are pre-aggregated by parent folder, so the explode applies to one row per folder instead of one per file.
    """
    aggregations = {name: F.sum(name) for name in ("n_files", "size_bytes")}
    return summarize(files, [parent_folder().alias("path")], aggregations).withColumn(
        "path", F.explode(folder_with_ancestors())
    )
