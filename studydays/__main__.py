"""Command-line interface for the archive job: ``python -m studydays --help``."""

import argparse
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from studydays.archive.checksums import compare_archives
from studydays.operators.binning import FREQUENCIES, BinSpec
from studydays.phone.streams import SUPPORTED_STREAMS
from studydays.plans.accounting import audit_sources
from studydays.plans.missingness import report_missingness
from studydays.plans.reporting import (
    DATA_TYPES,
    DEFAULT_START_DATE,
    ReportRun,
    report_archive,
    report_one_subject,
)
from studydays.plans.sync import ArchiveSync
from studydays.session import build_session
from studydays.settings import Settings
from studydays.sinks.archive_tables import store_archive
from studydays.sources.archive import Archive
from studydays.sources.folders import list_archive, list_raw_folder
from studydays.sources.manifest import ArchiveSelection
from studydays.sources.tables import SCHEMAS
from studydays.workspace import save_table, temporary_tables, unique_name

RUN_REPORTS_FOLDER = ".accounts"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "studydays", description="Write a CSV report per subject and kind of data."
    )
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add("--archive", help="folder laid out as <zone>/<study>/<subject>/<data type>/raw")
    add(
        "--archive-table",
        help="Parquet table with the path, size_bytes and content of each file",
    )
    add(
        "--raw-dir",
        help="one folder of raw files, for one --study, --subject and --data-type",
    )

    add = parser.add_argument_group("the rest of an --archive-table").add_argument
    add(
        "--piece-table",
        help="Parquet table with the path, piece_no and content of the pieces of large files",
    )
    add(
        "--folder-table",
        help="Parquet table with the path of each folder that holds no file",
    )

    add = parser.add_argument_group(
        "selection (default: everything with consent)"
    ).add_argument
    add("--study", dest="studies", nargs="+", default=[], metavar="STUDY")
    add("--subject", dest="subjects", nargs="+", default=[], metavar="SUBJECT")
    add(
        "--data-type",
        dest="data_types",
        nargs="+",
        default=[],
        choices=list(DATA_TYPES),
        metavar="TYPE",
    )
    add(
        "--phone-stream",
        dest="streams",
        nargs="+",
        default=[],
        choices=SUPPORTED_STREAMS,
        metavar="STREAM",
    )
    add("--day-from", type=int, help="first study day to write")
    add("--day-to", type=int, help="last study day to write")
    add(
        "--consent-zone",
        default=Settings.consent_zone,
        help="zone with the consent sheets (%(default)s)",
    )
    add(
        "--start-date",
        help="day 1 as YYYY-MM-DD instead of consent, for one study, subject and data type",
    )

    add = parser.add_argument_group("time").add_argument
    add(
        "--input-tz",
        default=Settings.input_tz,
        help="zone of phone and scanner times (%(default)s)",
    )
    add(
        "--site-tz",
        default=Settings.site_tz,
        help="zone of watches, forms and session dates (%(default)s)",
    )
    add(
        "--output-tz",
        default=Settings.output_tz,
        help="zone of the study days (%(default)s)",
    )
    add(
        "--keep-repeated-hour",
        action="store_true",
        help="keep the events of the hour repeated in autumn",
    )

    add = parser.add_argument_group("output").add_argument
    add(
        "--output-dir",
        help="one folder for all reports (default: the archive's own processed folders)",
    )
    add(
        "--per-zone",
        action="store_true",
        help="lay the output folder out like the archive",
    )
    add(
        "--per-second",
        action="store_true",
        help="write a row per second instead of per day",
    )
    add(
        "--radio-headers",
        nargs="+",
        default=[],
        metavar="NAME",
        help="further scan columns to count values of",
    )
    add(
        "--identifier-headers",
        nargs="+",
        default=[],
        metavar="NAME",
        help="further identifier columns to list",
    )
    add(
        "--all-fields",
        action="store_true",
        help="report every column found in scan and identifier files",
    )
    add(
        "--tag",
        default=Settings.tag,
        help="word in the names of the reports (%(default)s)",
    )
    add(
        "--rejects-dir",
        help="folder for the files and lines set aside (default: .rejects among the reports)",
    )

    add = parser.add_mutually_exclusive_group().add_argument
    add(
        "--missingness",
        nargs="*",
        choices=FREQUENCIES,
        metavar="FREQUENCY",
        help="report the share of empty bins",
    )
    add(
        "--only-changes",
        action="store_true",
        help="redo only what has changed since the last such run, per zone",
    )
    add(
        "--explain",
        action="store_true",
        help="save how many reports each data folder would yield, or why none",
    )
    add(
        "--repack",
        action="store_true",
        help="copy the selected files, with or without consent, into sorted tables",
    )
    return parser


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if not options.archive and not options.output_dir:
        parser.error("--archive-table and --raw-dir need --output-dir")
    if (options.piece_table or options.folder_table) and not options.archive_table:
        parser.error("--piece-table and --folder-table need --archive-table")
    if options.repack and not options.output_dir:
        parser.error("--repack needs --output-dir")
    if options.raw_dir:
        options.start_date = options.start_date or DEFAULT_START_DATE
    if (
        options.start_date
        and not len(options.studies)
        == len(options.subjects)
        == len(options.data_types)
        == 1
    ):
        parser.error(
            "--start-date and --raw-dir need exactly one --study, --subject and --data-type"
        )
    if options.start_date and (
        options.only_changes or options.explain or options.missingness is not None
    ):
        parser.error(
            "--missingness, --only-changes and --explain follow the consent sheets, and take no start date"
        )
    options.per_zone = options.per_zone or not options.output_dir
    options.selection = _dataclass_from_options(ArchiveSelection, options)
    try:
        options.settings = _dataclass_from_options(Settings, options)
    except ValueError as error:
        parser.error(str(error))
    return options


def _dataclass_from_options(dataclass_type: type, options: argparse.Namespace):
    return dataclass_type(
        **{field.name: getattr(options, field.name) for field in fields(dataclass_type)}
    )


def open_archive(
    spark: SparkSession, options: argparse.Namespace
) -> Archive | DataFrame:
    def read_or_empty(path: str | None, table_name: str) -> DataFrame:
        return (
            spark.read.parquet(path)
            if path
            else spark.createDataFrame([], SCHEMAS[table_name])
        )

    if options.archive:
        return list_archive(spark, options.archive, options.selection)
    if options.raw_dir:
        return list_raw_folder(
            spark,
            options.raw_dir,
            *options.studies,
            *options.subjects,
            *options.data_types,
        )
    files = spark.read.parquet(options.archive_table)
    if not (options.piece_table or options.folder_table):
        return files
    chunks = read_or_empty(options.piece_table, "archive_file_pieces")
    folders = read_or_empty(options.folder_table, "archive_folders")
    return Archive.tree(files, chunks, folders)


def explain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save and return the audit report for all selected sources."""
    path = f"{options.output_dir or options.archive}/{RUN_REPORTS_FOLDER}/{unique_name('sources')}"
    return save_table(
        audit_sources(open_archive(spark, options), options.settings), path
    )


def repack(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the selected part of the archive to tables and return the verification result for each entry."""
    archive = Archive.of(open_archive(spark, options), options.selection).where(
        options.selection.admits()
    )
    return compare_archives(archive, store_archive(archive, options.output_dir))


def run(spark: SparkSession, options: argparse.Namespace) -> ReportRun | None:
    """Generate the reports and return the run result, or None if an incremental run finds no changes."""
    archive = open_archive(spark, options)
    scope = (*options.studies, *options.subjects, *options.data_types)
    output_dir = options.output_dir or options.archive
    settings = options.settings
    if options.start_date:
        return report_one_subject(
            archive,
            output_dir,
            *scope,
            options.start_date,
            settings,
            options.rejects_dir,
        )
    if options.missingness is not None:
        bin_spec = BinSpec(options.missingness or FREQUENCIES, settings.output_tz)
        return report_missingness(
            archive, output_dir, settings, bin_spec, options.rejects_dir
        )
    if options.only_changes:
        return (
            ArchiveSync(spark, output_dir, settings)
            .run(archive, options.rejects_dir)
            .redone
        )
    return report_archive(archive, output_dir, settings, options.rejects_dir)


def execute(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the requested command, print a summary and clean up temporary tables in the shared folder."""
    with temporary_tables(spark):
        if options.explain:
            explain(spark, options).groupBy("outcome").count().orderBy("outcome").show()
        elif options.repack:
            verdict_counts = dict(
                repack(spark, options).groupBy("verdict").count().collect()
            )
            n_verified = verdict_counts.pop("same", 0)
            if verdict_counts:
                raise ValueError(
                    f"The copy does not equal the archive: {verdict_counts}"
                )
            print(f"Copied and verified {n_verified} files and folders.")
        elif (result := run(spark, options)) is None:
            print("Nothing has changed.")
        else:
            print(
                f"Wrote {result.files.count()} reports; set aside {result.rejects.count()} files and lines."
            )


def main() -> None:
    options = parse_options()
    try:
        execute(build_session(), options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"studydays: {error}") from None


if __name__ == "__main__":
    main()
