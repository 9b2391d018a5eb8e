"""Test path-based file pruning: unselected files are not read, and file content is never shuffled."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from studydays.plans.reporting import report_archive
from studydays.plans.sync import ArchiveSync
from studydays.settings import Settings
from studydays.sources import pruning
from studydays.sources.archive import Archive
from studydays.sources.manifest import ArchiveSelection, path_segment
from studydays.sources.tables import read_table
from tests import plain_readers, plain_reports
from tests.bulky import SUBJECTS, UPLOAD_PATH_TEMPLATE, make_skewed_files
from tests.support import (
    make_archive_df,
    make_archive_rows,
    assert_same_rows,
    utc_datetime,
    tuples,
    write_table,
)
from tests.test_archive_reports import assert_reports_match, eligible_consents


def write_sorted_table(spark, folder, files: dict[str, bytes]):
    """Write the files as a single Parquet file, sorted by path with small row groups, and read it back."""
    folder.mkdir()
    rows = [
        row | {"modified_at": utc_datetime("2024-04-01")}
        for row in make_archive_rows(dict(sorted(files.items())))
    ]
    path = f"{write_table(folder, 'archive_files', rows)}/archive_files.parquet"
    pq.write_table(
        pq.read_table(path),
        path,
        row_group_size=2,
        compression="none",
        write_statistics=["path"],
    )
    return read_table(spark, str(folder), "archive_files")


def test_sync_reads_only_the_changed_source(spark, tmp_path, share_read):
    files = make_skewed_files()
    sync = ArchiveSync(spark, f"{tmp_path}/out")
    assert (
        share_read(
            lambda: sync.run(write_sorted_table(spark, tmp_path / "before", files))
        )
        > 0.9
    )
    files[UPLOAD_PATH_TEMPLATE.format("B/s3", "accelerometer", 9)] = (
        b"UTC time\n2024-03-09T17:00:00"
    )
    assert (
        share_read(
            lambda: sync.run(write_sorted_table(spark, tmp_path / "after", files))
        )
        < 0.1
    )
    assert_reports_match(
        tmp_path / "out",
        plain_reports.reports(files, eligible_consents(files), per_zone=True),
    )


@pytest.mark.parametrize(
    "selection, pattern, limit",
    [
        (
            ArchiveSelection(data_types=["phone"], streams=["accelerometer"]),
            "accelerometer",
            0.1,
        ),
        (ArchiveSelection(data_types=["actigraphy"]), "actigraphy", 0.1),
        (
            ArchiveSelection(
                studies=["B"], subjects=["s2", "s9"], data_types=["phone"]
            ),
            "B/s2/phone",
            0.1 + 1 / len(SUBJECTS),
        ),
    ],
    ids=["stream", "data type", "subject"],
)
def test_selection_reads_only_matching_files(
    spark, tmp_path, share_read, selection, pattern, limit
):
    files = make_skewed_files()
    settings = Settings(selection, per_zone=True)
    archive_df = write_sorted_table(spark, tmp_path / "a b%20+", files)
    assert (
        share_read(lambda: report_archive(archive_df, f"{tmp_path}/out", settings))
        < limit
    )
    selected = {path: content for path, content in files.items() if pattern in path}
    assert_reports_match(
        tmp_path / "out",
        plain_reports.reports(selected, eligible_consents(files), per_zone=True),
    )


def test_paths_are_scanned_once_and_no_exchange_includes_content(
    spark, awkward_dir, tmp_path, configure, stored
):
    report_archive(
        read_table(spark, awkward_dir, "archive_files"),
        str(tmp_path),
        Settings(per_zone=True),
    )
    scans = [
        scan
        for plan in stored.values()
        for scan in re.findall("FileScan .*archive_files.*", plan.toString())
    ]
    assert sorted("content:binary" in scan for scan in scans) == [False, True, True]
    assert not any(map(exchanges_content, stored.values()))
    files = plain_readers.load(awkward_dir)
    assert_reports_match(
        tmp_path, plain_reports.reports(files, eligible_consents(files), per_zone=True)
    )


def test_reports_are_unchanged_when_consents_exceed_broadcast_limit(
    spark, tmp_path, configure, stored, monkeypatch
):
    monkeypatch.setattr(pruning, "BROADCAST_BYTES", 2000)
    files = make_skewed_files()
    settings = Settings(
        ArchiveSelection(data_types=["phone", "actigraphy"]), per_zone=True
    )
    copies = {
        path.replace("GENERAL", "PROTECTED"): files[path]
        for path in files
        if "actigraphy" in path
    }
    archive_df = write_sorted_table(spark, tmp_path / "in", files | copies)
    report_archive(archive_df, f"{tmp_path}/out", settings)
    assert sum("/contents-" in path for path in stored) > 4 and not any(
        map(exchanges_content, stored.values())
    )
    assert_reports_match(
        tmp_path / "out",
        plain_reports.reports(files | copies, eligible_consents(files), per_zone=True),
    )
    both_zones = report_archive(
        archive_df,
        f"{tmp_path}/both",
        Settings(ArchiveSelection(data_types=["actigraphy"])),
    ).rows
    assert tuples(both_zones.dropna(subset="cells").select("cells")) == [(["2"],)] * 18

    archive_df.repartition("path").write.parquet(f"{tmp_path}/shuffled")
    assert exchanges_content(stored[f"{tmp_path}/shuffled"])


def exchanges_content(plan) -> bool:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return exchanges_content(plan.executedPlan())
    children = plan.children()
    is_content_exchange = "Exchange" in plan.nodeName() and "content" in list(
        plan.schema().fieldNames()
    )
    return is_content_exchange or any(
        exchanges_content(children.apply(index)) for index in range(children.size())
    )


@pytest.mark.parametrize("layout", ["sorted", "shuffled", "partitioned", "in memory"])
def test_each_selected_file_is_fetched_once_in_any_layout(
    spark, tmp_path, monkeypatch, layout
):
    limits = {
        "BYTES_PER_SCAN": 8000,
        "RANGES_PER_SCAN": 3,
        "BROADCAST_BYTES": 1500,
        "_BYTES_PER_RANGE": 1,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(pruning, name, limit)
    files = {path: path.encode() for path in make_skewed_files()}
    archive_df = make_archive_df(spark, files).withColumn(
        "study", path_segment("study")
    )
    if layout != "in memory":
        repartitioned = (
            archive_df.repartitionByRange(6, "path")
            if layout == "sorted"
            else archive_df.repartition(6)
        )
        repartitioned = (
            repartitioned
            if layout == "shuffled"
            else repartitioned.sortWithinPartitions("study", "path")
        )
        repartitioned.write.parquet(
            f"{tmp_path}/t", partitionBy="study" if layout == "partitioned" else None
        )
        archive_df = spark.read.parquet(f"{tmp_path}/t")
    keys = spark.createDataFrame(
        [name.split("/") for name in SUBJECTS[2:15] * 2], "study string, subject string"
    )
    batches = (
        Archive.of(archive_df)
        .where(~F.col("file_name").contains("-03-2"))
        .among(keys)
        .fetch()
    )
    expected = [
        row
        for row in files.items()
        if row[0][8:12] in SUBJECTS[2:15] and "-03-2" not in row[0]
    ]
    assert_same_rows(
        [
            row
            for batch in batches
            for row in tuples(batch.files.select("path", "content"))
        ],
        expected,
    )
    assert len(batches) > 1


def test_study_selection_prunes_partitions(spark, awkward_dir, tmp_path, stored):
    archive_df = read_table(spark, awkward_dir, "archive_files")
    archive_df.withColumn("study", path_segment("study")).write.parquet(
        f"{tmp_path}/a", partitionBy="study"
    )
    Archive.of(spark.read.parquet(f"{tmp_path}/a"), ArchiveSelection(studies=["A"]))
    (plan,) = (plan for path, plan in stored.items() if "/manifest-" in path)
    assert re.search(r"PartitionFilters: \[[^]]*study#\d+ = A", plan.toString())
