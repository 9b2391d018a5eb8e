"""Test that any archive format can be stored as sorted tables that preserve content and enable data skipping."""

import random
import zlib
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from studydays import __main__ as command_line
from studydays.archive.checksums import compare_archives, compute_file_checksums
from studydays.plans.reporting import report_archive
from studydays.settings import Settings
from studydays.sinks.archive_tables import TableLayout, store_archive
from studydays.sources.archive import Archive
from studydays.sources.folders import list_archive
from studydays.sources.manifest import ArchiveSelection
from studydays.sources.tables import SCHEMAS, read_table, read_archive_tree
from tests import plain_reports, plain_tree
from tests.bulky import make_skewed_files
from tests.support import (
    make_archive_df,
    make_archive_rows,
    assert_same_rows,
    make_chunk_rows,
    write_table,
)
from tests.test_archive_reports import assert_reports_match, eligible_consents
from tests.test_pruning import exchanges_content

SMALL_CHUNK_LAYOUT = TableLayout(largest_whole_bytes=100, piece_bytes=50)


def random_files(*sizes: int) -> dict[str, bytes]:
    return {
        f"GENERAL/A/a/mri/raw/{size} +%é": random.Random(size).randbytes(size)
        for size in sizes
    }


def expected_checksums(files: dict[str, bytes | None]) -> list[tuple]:
    return [
        (path, len(data or b""), zlib.crc32(data or b""))
        for path, data in files.items()
        if path[-1] != "/"
    ]


def make_chunked_archive(spark, files: dict[str, bytes], chunk_size: int) -> Archive:
    rows = make_chunk_rows(files, chunk_size)
    empty_df = make_archive_df(spark, {})
    return Archive.tree(
        empty_df,
        spark.createDataFrame(rows + rows[::7], SCHEMAS["archive_file_pieces"]),
        empty_df,
    )


@pytest.mark.parametrize("size", [1, 1000])
def test_checksums_are_independent_of_chunk_size_and_do_not_shuffle_content(
    spark, configure, stored, size
):
    files = random_files(0, 1, 1000, 4001)
    assert_same_rows(
        compute_file_checksums(make_chunked_archive(spark, files, size)),
        expected_checksums(files),
    )
    assert not any(map(exchanges_content, stored.values()))


def test_compare_archives_detects_changed_missing_and_added_files(spark):
    source = {"same": b"abcd", "swapped": b"abcd", "padded": b"", "lost/file": None}
    target = {"same": b"abcd", "swapped": b"cdab", "padded": b"\0", "added/file": b""}
    diff_df = compare_archives(
        make_archive_df(spark, source), make_chunked_archive(spark, target, 2)
    ).select("path", "verdict")
    expected = {
        "same": "same",
        "swapped": "differs",
        "padded": "differs",
        "lost/file": "missing",
    }
    assert dict(diff_df.collect()) == expected | {"added/file": "surplus"}


def test_large_files_are_chunked_with_size_and_modification_time(spark, tmp_path):
    files = random_files(0, 100, 101, 150) | {"only a name": None}
    source_df = make_archive_df(spark, files).withColumn(
        "size_bytes", F.expr("if(content IS NULL, 999L, size_bytes)")
    )
    target = store_archive(source_df, str(tmp_path), SMALL_CHUNK_LAYOUT)
    metadata_cols = ["path", "size_bytes", "modified_at"]
    assert_same_rows(
        target.listing.dropna(subset="size_bytes").select(*metadata_cols),
        source_df.select(*metadata_cols),
    )
    assert sorted(row.size_bytes for row in target.pieces.collect()) == [
        0,
        1,
        50,
        50,
        50,
        50,
        50,
    ]
    assert files.items() <= plain_tree.load(str(tmp_path)).items()


def test_store_archive_preserves_empty_files_and_folders(spark, tmp_path, capsys):
    files = random_files(0, 100, 101, 150)
    root = tmp_path / "archive"
    for folder in ("GENERAL/A/a/mri/raw", "GENERAL/A/empty", "GENERAL/B/b"):
        (root / folder).mkdir(parents=True)
    for path, content in files.items():
        (root / path).write_bytes(content)
    (root / "GENERAL/broken link").symlink_to(root / "nowhere")
    store_archive(list_archive(spark, str(root)), f"{tmp_path}/all", SMALL_CHUNK_LAYOUT)
    folders = {
        f"{path.relative_to(root)}/": None for path in root.rglob("*") if path.is_dir()
    }
    assert plain_tree.load(f"{tmp_path}/all") == files | folders

    (root / "GENERAL/A/large").write_bytes(random.Random(0).randbytes(9 << 20))
    arguments = [
        "--archive",
        str(root),
        "--repack",
        "--study",
        "A",
        "--output-dir",
        f"{tmp_path}/one",
    ]
    command_line.execute(spark, command_line.parse_options(arguments))
    assert capsys.readouterr().out == "Copied and verified 11 files and folders.\n"


def test_empty_archive_produces_empty_tables(spark, tmp_path):
    assert store_archive(make_archive_df(spark, {}), str(tmp_path)).listing.isEmpty()


def test_repacking_enables_data_skipping(spark, tmp_path, share_read):
    files = make_skewed_files()
    settings = Settings(ArchiveSelection(data_types=["actigraphy"]), per_zone=True)
    shuffled = dict(random.Random(0).sample(sorted(files.items()), len(files)))
    unsorted_df = read_table(
        spark,
        write_table(tmp_path, "archive_files", make_archive_rows(shuffled)),
        "archive_files",
    )
    assert (
        share_read(lambda: report_archive(unsorted_df, f"{tmp_path}/before", settings))
        > 0.9
    )
    assert (
        share_read(
            lambda: store_archive(
                unsorted_df, f"{tmp_path}/sorted", TableLayout(files_per_page=1)
            )
        )
        < 1.1
    )
    assert (
        share_read(
            lambda: report_archive(
                read_archive_tree(spark, f"{tmp_path}/sorted"),
                f"{tmp_path}/out",
                settings,
            )
        )
        < 0.1
    )
    selected_files = {
        path: content for path, content in files.items() if "actigraphy" in path
    }
    assert_reports_match(
        tmp_path / "out",
        plain_reports.reports(selected_files, eligible_consents(files), per_zone=True),
    )

    part_files = tmp_path.glob("sorted/archive_files.parquet/*.parquet")
    path_ranges = sorted(
        pq.read_table(part_file)["path"].to_pylist() for part_file in part_files
    )
    assert len(path_ranges) > 1 and all(
        lower[-1] < upper[0] for lower, upper in pairwise(path_ranges)
    )
