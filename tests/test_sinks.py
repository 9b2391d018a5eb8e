"""Test report files and versioned tables, with a focus on reruns and partial failures."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from studydays.functions.clock import format_time_of_day
from studydays.phone.jobs import phone_label_pivot_daily
from studydays.plans.export_jobs import (
    export_daily_csv,
    export_missingness,
    export_seconds_csv,
    refresh_reports,
)
from studydays.sinks import reports, stored_table
from studydays.sinks.files import write_files
from studydays.sinks.reports import (
    ReportNaming,
    labelled_report_rows,
    get_renamed_files,
    report_rows,
    write_reports,
)
from studydays.sinks.stored_table import VersionedTable
from studydays.workspace import materialize, shared_root
from tests.support import assert_same_rows, read_report, read_report_files, tuples

HEADER = b"reftime,day,timeofday,weekday,study,subject,datatype,category,UTC_offset,n\n"


@pytest.fixture
def rows(spark):
    def build(*records: tuple):
        summary = spark.createDataFrame(
            records, "subject string, day int, n double"
        ).withColumn("study", F.lit("A"))
        return report_rows(summary, "phone", F.lit("app_log"), ["n"])

    return build


def name(subject: str, day_range: str, period: str = "daily") -> str:
    return f"A-{subject}-phone_appLog_summary_{period}-day{day_range}.csv"


def test_missing_days_are_filled_before_day_range_filter(rows, tmp_path):
    write_reports(
        rows(("s", 3, 12_345_678.5), ("s", 9, 1.0), ("early", -2, 1.0)),
        str(tmp_path),
        ReportNaming(day_from=2, day_to=4),
    )
    lines = b",2,,,A,s,phone,appLog,,\n,3,,,A,s,phone,appLog,,12345678.5\n,4,,,A,s,phone,appLog,,\n"
    assert read_report_files(tmp_path) == {
        name("s", "2to4"): HEADER + lines,
        name("early", "2to4"): HEADER,
    }


def test_rerun_replaces_only_its_own_series_and_archives_superseded_files(
    rows, tmp_path
):
    write_reports(rows(("s", -1, 1.0), ("s1", 1, 1.0)), str(tmp_path))
    write_reports(rows(("s", 1, 1.0)), str(tmp_path), ReportNaming(period="seconds"))
    (tmp_path / "notes.csv").write_text("not a report")
    before = read_report_files(tmp_path)

    for _ in range(2):
        write_reports(rows(("s", 1, 2.0)), str(tmp_path))
        unchanged = {
            path: content
            for path, content in before.items()
            if path != name("s", "-1to-1")
        }
        assert read_report_files(tmp_path) == unchanged | {
            name("s", "1to1"): HEADER + b",1,,,A,s,phone,appLog,,2.0\n"
        }
    assert [path.read_bytes() for path in tmp_path.glob(".superseded/*/*")] == [
        before[name("s", "-1to-1")]
    ]


def test_rerun_completes_interrupted_replacement(rows, tmp_path, monkeypatch):
    write_reports(rows(("s", 1, 1.0)), str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(reports, "set_aside", lambda files, root: None)
        write_reports(rows(("s", 2, 1.0)), str(tmp_path))
    assert set(read_report_files(tmp_path)) == {name("s", "1to1"), name("s", "1to2")}
    write_reports(rows(("s", 3, 1.0)), str(tmp_path))
    assert set(read_report_files(tmp_path)) == {name("s", "1to3")}


def test_file_names_are_sanitized_against_path_traversal_and_collisions(
    spark, tmp_path
):
    subjects = [
        ("..", "/../../up"),
        ("A", "é" * 300),
        ("A", "é" * 301),
        ("A-b", "c"),
        ("A", "b-c"),
    ]
    summary = spark.createDataFrame(
        subjects, "study string, subject string"
    ).withColumns({"day": F.lit(1), "n": F.lit(1)})
    written = write_reports(
        report_rows(summary, "phone", F.lit("gps"), ["n"]), str(tmp_path / "out")
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    subject_by_file = {
        path.name: tuple(read_report(path)[1][4:6])
        for path in (tmp_path / "out").glob("*.csv")
    }
    assert sorted(subject_by_file.values()) == sorted(subjects)
    assert {
        row.file_name: (row.study, row.subject) for row in written.collect()
    } == subject_by_file
    expected = [(*subject, "impossible_name") for subject in subjects[:3]] + [
        ("A-b", "c", "name_taken")
    ]
    assert_same_rows(
        get_renamed_files(written).select("study", "subject", "reason"), expected
    )


@pytest.mark.parametrize("name_bytes", [218, 255])
def test_file_names_up_to_max_length_are_preserved(rows, tmp_path, name_bytes):
    subject = "s" * (name_bytes - len(name("", "1to1")))
    assert get_renamed_files(
        write_reports(rows((subject, 1, 1.0)), str(tmp_path))
    ).isEmpty()
    assert list(read_report_files(tmp_path)) == [name(subject, "1to1")]


def test_labels_add_to_matching_measures_and_avoid_standard_column_names(
    spark, tmp_path
):
    row = "A", "s", "ios_log", 1, {"battery_min": 1, "day": 2, "day_2": 3}, 0.5
    schema = "study string, subject string, category string, day int, counts map<string, long>, battery_min double"
    summary = spark.createDataFrame([row], schema)
    write_reports(
        labelled_report_rows(summary, "phone", F.array(), after=["battery_min"]),
        str(tmp_path),
    )
    header, line = read_report(next(tmp_path.glob("*.csv")))
    assert list(zip(header, line))[9:] == [
        ("day_3", "2"),
        ("day_2", "3"),
        ("battery_min", "1.5"),
    ]


def test_labels_are_sparse_in_rows_and_dense_in_files(spark, tmp_path, configure):
    key_exprs = (
        "'A' AS study",
        "if(id < 300, 's', 't') AS subject",
        "'ios_log' AS category",
        "int(id % 300 + 1) AS day",
    )
    counts_expr = (
        "map(format_string('label%03d', 299 - id % 300), id, 'usual', 7) AS counts"
    )
    summary = spark.range(301).selectExpr(
        *key_exprs, counts_expr, "'x' AS first", "0.5D AS last"
    )
    report_df = labelled_report_rows(
        summary, "phone", F.lit(["never", "usual"]), ["first"], ["last"]
    )
    stored_df = materialize(report_df, "rows")
    assert tuples(
        stored_df.selectExpr(
            "size(columns)", "size(cells)", "size(label_cells)"
        ).distinct()
    ) == [(4, 4, 1)]
    write_reports(stored_df, str(tmp_path))
    wide, narrow = (
        [line[9:] for line in read_report(path)]
        for path in sorted(tmp_path.glob("*.csv"))
    )
    assert wide[0] == [
        "first",
        "never",
        "usual",
        *(f"label{index:03d}" for index in range(300)),
        "last",
    ]
    assert wide[1:] == [
        ["x", "0", "7", *"0" * (299 - day), str(day), *"0" * day, "0.5"]
        for day in range(300)
    ]
    assert narrow == [
        ["first", "never", "usual", "label299", "last"],
        ["x", "0", "7", "300", "0.5"],
    ]


def test_refresh_leaves_one_file_per_series_in_output_tree(spark, sample_dir, tmp_path):
    series = refresh_reports(spark, sample_dir, str(tmp_path)).dropDuplicates(
        ["study", "subject", "stream"]
    )
    assert_same_rows(
        series.select("file_name"),
        [(path.name,) for path in tmp_path.rglob("*") if path.is_file()],
    )


def test_seconds_report_is_sorted_for_high_volume_day(spark, tmp_path):
    second = F.col("id") * 7 % 2_500
    columns = {
        "study": F.lit("A"),
        "subject": F.lit("s"),
        "day": F.lit(2),
        "timeofday": format_time_of_day(second),
    }
    summary = spark.range(2_500).withColumns({**columns, "n": second})
    write_reports(
        report_rows(summary, "phone", F.lit("app_log"), ["n"]),
        str(tmp_path),
        ReportNaming(period="seconds"),
    )
    counts = [line[-1] for line in read_report(tmp_path / name("s", "1to2", "seconds"))]
    assert counts == ["n", "", *map(str, range(2_500))]


def test_failed_write_keeps_old_file_and_leaves_no_partial_output(spark, tmp_path):
    (tmp_path / "report.csv").write_text("old")
    row_id = F.col("id")

    def build_lines(fail_at: int):
        return spark.range(50_000, numPartitions=1).select(
            F.when(row_id == 0, "report.csv").alias("path"),
            F.when(row_id == 0, F.struct(F.lit(49_999).alias("n_rows"))).alias("about"),
            F.when(row_id == fail_at, F.raise_error("stopped"))
            .otherwise(row_id.cast("string"))
            .alias("line"),
            F.lit(1).alias("n_lines"),
        )

    with pytest.raises(Exception, match="stopped"):
        write_files(build_lines(fail_at=45_000), str(tmp_path))
    assert read_report_files(tmp_path) == {"report.csv": b"old"}
    write_files(build_lines(fail_at=-1), str(tmp_path))
    assert (tmp_path / "report.csv").read_text() == "".join(
        f"{line}\n" for line in range(50_000)
    )


def test_daily_export_returns_written_lines(spark, sample_dir, tmp_path):
    actual = export_daily_csv(spark, sample_dir, str(tmp_path)).select(
        "file_name", "line_no", "line"
    )
    files = read_report_files(tmp_path).items()
    assert_same_rows(
        actual,
        [
            (path, *line)
            for path, content in files
            for line in enumerate(content.decode().splitlines(), 1)
        ],
    )


def test_seconds_export_writes_sorted_rows_and_returns_them(
    spark, sample_dir, tmp_path
):
    actual = export_seconds_csv(spark, sample_dir, str(tmp_path)).select(
        "file_name", "day", "timeofday", "data_points"
    )
    written_rows = []
    for path in read_report_files(tmp_path):
        lines = [
            (path, int(line[1]), line[2] or None, int(line[9]) if line[9] else None)
            for line in read_report(tmp_path / path)[1:]
        ]
        assert lines == sorted(lines)
        written_rows += lines
    assert_same_rows(actual, written_rows)


def test_missingness_files_match_returned_rows(spark, sample_dir, tmp_path):
    exported_rows = tuples(export_missingness(spark, sample_dir, str(tmp_path)))
    assert len(read_report_files(tmp_path)) == len(exported_rows) > 0
    for study, subject, stream, *percentages in exported_rows:
        header, values = read_report(
            tmp_path / f"{study}-{subject}-{stream.title()}_summary.csv"
        )
        assert (
            header == "seconds minutes hours days weeks months quarters years".split()
        )
        assert values == [
            "" if value is None else f"{value:.3f}" for value in percentages
        ]


def test_wide_label_table_matches_long_format(spark, awkward_dir, tmp_path):
    long_df = phone_label_pivot_daily(spark, awkward_dir, str(tmp_path)).where(
        F.col("stream") == "proximity"
    )
    wide_df = spark.read.parquet(str(tmp_path / "proximity"))
    assert wide_df.columns[5:11] == [
        "NearUser",
        "NotNearUser",
        "Locked",
        "NA",
        "Screen turned on",
        "a.b",
    ]
    dotted_label_df = long_df.where(F.col("label").isNull() | (F.col("label") == "a.b"))
    assert_same_rows(
        wide_df.select(*wide_df.columns[:5], "`a.b`"),
        dotted_label_df.select(*wide_df.columns[:5], "n"),
    )


def test_versioned_table_upserts_deletes_and_skips_duplicate_loads_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FAN_IN", 3)

    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), ["key"])

    def make_batch(*records: tuple):
        return spark.createDataFrame(records, "key string, n int")

    assert open_table().read() is None
    open_table().write(make_batch(("a", 1), ("a", 2), ("b", 1), ("c", 1)), 5)
    with pytest.raises(Exception, match="stopped"):
        open_table().write(
            make_batch(("a", 9)).withColumn("n", F.raise_error("stopped").cast("int")),
            2,
        )
    assert not open_table().has_load(2)
    open_table().write(make_batch(("a", 3)), 2, delete=make_batch(("b", 0)))
    open_table().write(make_batch(("d", 4)), 3)
    open_table().write(make_batch(("a", 1), ("b", 1)), 5)
    open_table().write(make_batch(("c", 7)), 6)
    assert_same_rows(open_table().read(), [("a", 3), ("c", 7), ("d", 4)])
    assert (
        len({path.rpartition("/")[0] for path in open_table().read().inputFiles()}) == 2
    )


def test_compaction_clusters_late_arriving_rows_by_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "FAN_IN", 3)
    monkeypatch.setattr(stored_table, "ROWS_PER_FILE", 45)
    table = VersionedTable(spark, str(tmp_path), cluster_by=["day"])
    for load in range(9):
        table.write(
            spark.range(100 * load, 100 * (load + 1), numPartitions=1).selectExpr(
                "id", "id % 10 AS day"
            ),
            load,
        )
    day_stats = [
        pq.read_metadata(file).row_group(0).column(1).statistics
        for file in table.read().inputFiles()
    ]
    assert [
        (stats.min, stats.max) for stats in day_stats if stats.min <= 4 <= stats.max
    ] == [(4, 4), (4, 4)]
    assert table.read().count() == 900 and table.loads() == list(range(9))


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1), "one").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
