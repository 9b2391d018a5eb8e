"""The archive job's output files and returned rows match the reference implementation."""

import shutil
from collections import Counter
from pathlib import Path

import pytest

from studydays import __main__ as command_line
from studydays.plans import archive_jobs
from studydays.plans.reporting import report_archive, report_one_subject
from studydays.settings import Settings
from studydays.sources import pruning
from studydays.sources.folders import list_archive
from studydays.sources.manifest import ArchiveSelection
from studydays.sources.tables import read_table
from tests import awkward, plain_readers
from tests.plain_reports import to_camel_case, file_name, reports
from tests.support import (
    UTC,
    make_archive_df,
    assert_same_rows,
    read_report,
    registered_consents,
    read_report_files,
    tuples,
    write_table,
)

STANDARD_HEADER = (
    "reftime,day,timeofday,weekday,study,subject,datatype,category,UTC_offset".split(
        ","
    )
)


@pytest.fixture
def archive(data_dir):
    return plain_readers.load(data_dir)


@pytest.fixture(scope="module")
def archive_folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("archive") / "with space+%20"
    for path, content in awkward.archive().items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content or b"")
    return root


def eligible_consents(archive: dict) -> dict:
    return {
        row[:2]: row[3]
        for row in plain_readers.check_eligibility(archive)
        if row[2] == "eligible"
    }


def assert_reports_match(folder: Path, expected: dict, period: str = "daily") -> None:
    """Compare every cell of every report. Zero or blank measures may be omitted from ``expected``."""

    def normalize_measures(measures) -> list:
        text_measures, numeric_totals = [], Counter()
        for name, value in measures:
            if plain_readers.real(value) is not None:
                numeric_totals[name] += float(value)
            elif value:
                text_measures.append((name, value))
        return sorted(text_measures) + sorted(
            (name, round(value, 9)) for name, value in numeric_totals.items() if value
        )

    expected_paths = set()
    for series, rows in expected.items():
        path = Path(
            *series[:4],
            "processed",
            file_name(series, rows[0].day, rows[-1].day, period),
        )
        header, *lines = read_report(folder / path)
        series_fields = [
            series.study,
            series.subject,
            to_camel_case(series.datatype),
            to_camel_case(series.category),
        ]
        prefixes = [
            [
                "" if cell is None else str(cell)
                for cell in (None, *row[:3], *series_fields, row.offset)
            ]
            for row in rows
        ]
        assert header[:9] == STANDARD_HEADER and {len(line) for line in lines} == {
            len(header)
        }
        assert len(set(header)) == len(header)
        assert [line[:9] for line in lines] == prefixes
        actual = [
            (line[:9], normalize_measures(zip(header[9:], line[9:]))) for line in lines
        ]
        assert_same_rows(
            actual,
            [
                (prefix, normalize_measures(row.measures.items()))
                for prefix, row in zip(prefixes, rows)
            ],
        )
        expected_paths.add(str(path))
    assert {
        path for path in read_report_files(folder) if "/processed/" in path
    } == expected_paths


def test_summarize_archive_matches_reference(spark, data_dir, archive, tmp_path):
    expected = reports(archive, eligible_consents(archive), per_zone=True)
    expected_listing = [
        (
            *series[:3],
            to_camel_case(series.datatype),
            to_camel_case(series.category),
            file_name(series, rows[0].day, rows[-1].day),
        )
        + (
            rows[0].day,
            rows[-1].day,
            len(rows),
            sum(row.weekday is None for row in rows),
        )
        for series, rows in expected.items()
    ]
    assert_same_rows(
        archive_jobs.summarize_archive(spark, data_dir, str(tmp_path)), expected_listing
    )
    assert len({series.datatype for series in expected}) == 8
    assert_reports_match(tmp_path, expected)


def test_summarize_selection_matches_reference_in_utc(
    spark, data_dir, archive, tmp_path
):
    all_reports = reports(archive, eligible_consents(archive), zone=UTC)
    selected_reports = {
        series: rows
        for series, rows in all_reports.items()
        if series.category in ("accelerometer", "survey_answers")
    }
    expected = [
        (
            series.study,
            series.subject,
            to_camel_case(series.category),
            row.day,
            row.weekday,
            row.offset,
        )
        + (sum(row.measures.values()) or None, file_name(series, 5, 32))
        for series, rows in selected_reports.items()
        for row in rows
        if 5 <= row.day <= 32
    ]
    assert_same_rows(
        archive_jobs.summarize_selection(spark, data_dir, str(tmp_path)), expected
    )
    line_counts = {
        file_name(series, 5, 32): 1 + sum(5 <= row.day <= 32 for row in rows)
        for series, rows in selected_reports.items()
    }
    assert {
        name: content.count(b"\n")
        for name, content in read_report_files(tmp_path).items()
    } == line_counts


def test_summarizes_subject_with_most_phone_files(spark, data_dir, archive):
    file_counts = Counter(
        (file.study, file.subject) for file in plain_readers.read_phone_files(archive)
    )
    subject_key = min(file_counts, key=lambda key: (-file_counts[key], key))
    expected = []
    for series, rows in reports(
        archive, {subject_key: plain_readers.parse_timestamp("1970-01-01", "").date()}
    ).items():
        days = [row.day for row in rows if row.weekday]
        if series.datatype == "phone":
            name = file_name(series, rows[0].day, days[-1])
            expected.append(
                (
                    *subject_key,
                    to_camel_case(series.category),
                    name,
                    days[0],
                    days[-1],
                    len(rows),
                    len(rows) - len(days),
                )
            )
    assert_same_rows(archive_jobs.summarize_subject(spark, data_dir), expected)


def expected_report_rows(data_dir: str, archive: dict, datatype: str):
    for series, rows in reports(archive, registered_consents(data_dir)).items():
        for row in rows if series.datatype == datatype else []:
            prefix = (
                series.study,
                series.subject,
                series.category,
                row.day,
                row.weekday,
            )
            yield prefix, row, file_name(series, rows[0].day, rows[-1].day)


def test_phone_reports(spark, data_dir, archive):
    expected = [
        (*prefix, row.offset, *measure)
        for prefix, row, _ in expected_report_rows(data_dir, archive, "phone")
        for measure in [
            (name, float(value)) for name, value in row.measures.items() if value
        ]
        or [(None, None)]
    ]
    assert_same_rows(archive_jobs.phone_reports(spark, data_dir), expected)


def test_actigraphy_reports(spark, data_dir, archive):
    rows = expected_report_rows(data_dir, archive, "actigraphy")
    expected = [
        (*prefix, row.offset, row.measures.get("data_points"), name)
        for prefix, row, name in rows
    ]
    assert_same_rows(archive_jobs.actigraphy_reports(spark, data_dir), expected)


def test_watch_swap_reports(spark, data_dir, archive):
    rows = expected_report_rows(data_dir, archive, "surveys")
    expected = [
        (*prefix, row.offset, *map(row.measures.get, ["frequency", "hand"]))
        for prefix, row, _ in rows
    ]
    assert_same_rows(archive_jobs.watch_swap_reports(spark, data_dir), expected)


def test_imaging_reports(spark, data_dir, archive):
    actual_df = archive_jobs.mri_reports(spark, data_dir)
    expected = [
        (
            *prefix,
            row.timeofday,
            *(
                None if value == "" else value
                for value in map(row.measures.get, actual_df.columns[6:])
            ),
        )
        for prefix, row, _ in expected_report_rows(data_dir, archive, "mri")
    ]
    assert_same_rows(actual_df, expected)


def test_cli_writes_per_second_reports_to_archive_folder(
    spark, archive_folder, tmp_path
):
    root = shutil.copytree(archive_folder, tmp_path / archive_folder.name)
    result = command_line.run(
        spark, command_line.parse_options(["--archive", str(root), "--per-second"])
    )
    files = awkward.archive()
    assert_reports_match(
        root,
        reports(files, eligible_consents(files), per_zone=True, per_second=True),
        "seconds",
    )
    rejects = result.rejects.collect()
    assert {row.reason for row in rejects} >= {
        "unreadable",
        "bad_time",
        "bad_name",
        "bad_date",
        "bad_json",
        "cut_off",
    }
    assert {row.subject for row in rejects if "/raw/" in row.path} == {"007", 'x,"y"'}


def test_cli_reports_on_raw_dir_and_supports_reruns(spark, archive_folder, tmp_path):
    path_args = [
        "--raw-dir",
        f"{archive_folder}/GENERAL/C/unlisted/actigraphy/raw",
        "--output-dir",
        f"{tmp_path}/out",
    ]
    report_args = "--study X --subject y --data-type actigraphy --start-date 2024-03-08 --rejects-dir".split()
    for _ in range(2):
        command_line.run(
            spark,
            command_line.parse_options(
                [*path_args, *report_args, f"{tmp_path}/rejects"]
            ),
        )
    (name,) = read_report_files(tmp_path / "out")
    assert name == "X-y-actigraphy_GENEActiv_summary_daily-day1to3.csv"
    assert [line[-1] for line in read_report(tmp_path / "out" / name)] == [
        "data_points",
        "2",
        "",
        "2",
    ]
    assert len(list((tmp_path / "rejects").iterdir())) == 2


def test_listing_prunes_unselected_folders(spark, archive_folder):
    selection = ArchiveSelection(
        studies=["A"], subjects=["007"], data_types=["phone"], streams=["gyro"]
    )
    paths = [
        path
        for (path,) in tuples(
            list_archive(spark, str(archive_folder), selection).select("path")
        )
    ]
    assert {path.split("/", 1)[1] for path in paths if not path.endswith("/")} == {
        "A/A_metadata.csv",
        "A/007/phone/raw/phone1/gyro/2024-03-09 15_00_00.csv",
    }


def test_non_default_streams_are_reported_when_selected(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(pruning, "BROADCAST_BYTES", 300)
    selection = ArchiveSelection(
        subjects=["007", "unlisted"],
        data_types=["phone"],
        streams=["reachability", "identifiers", "bluetooth"],
    )
    settings = Settings(
        selection, day_from=4, day_to=5, input_tz="Europe/Paris", tag="check"
    )
    report_archive(
        read_table(spark, awkward_dir, "archive_files"), str(tmp_path), settings
    )
    actual = {
        name: [",".join(line[1:4] + line[8:]) for line in read_report(tmp_path / name)]
        for name in read_report_files(tmp_path)
    }
    assert actual == {
        "A-007-phone_reachability_check_daily-day4to5.csv": [
            "day,timeofday,weekday,UTC_offset,cellular,unreachable,wifi,WiFi",
            "4,,5,-0500,0,0,4,2",
            "5,,,,,,,",
        ],
        "A-007-phone_bluetooth_check_daily-day4to5.csv": [
            "day,timeofday,weekday,UTC_offset,num_of_unique_hashed_MAC,num_of_unique_RSSI",
            "4,,5,-0500,2,2",
            "5,,,,,",
        ],
        "A-007-phone_identifiers_check_daily-day4to5.csv": [
            "day,timeofday,weekday,UTC_offset,device_id,device_os,os_version,model,app_version",
            *["4,22:59:59,5,-0500,phone1,,,,"] * 2,
            *["4,22:59:59,5,-0500,phone1,NA,12.10,Fone 9,2,"] * 4,
            "5,,,,,,,,",
        ],
    }


def test_extra_columns_are_counted_or_listed_when_configured(spark, tmp_path):
    content = (
        b"UTC time,hashed MAC,ch.no\n2024-03-08T12:00:00,a,1\n2024-03-08T12:00:00,a,6\n"
    )
    streams = ["wifi", "identifiers"]
    archive_df = make_archive_df(
        spark,
        {
            f"Z/A/s/phone/raw/p/{stream}/2024-03-08 12_00_00.csv": content
            for stream in streams
        },
    )
    settings = Settings(
        ArchiveSelection(streams=streams),
        radio_headers=["ch.no"],
        identifier_headers=["ch.no"],
    )
    report_one_subject(
        archive_df, str(tmp_path), "A", "s", "phone", "2024-03-08", settings
    )
    last_columns = [
        [line[-1] for line in read_report(tmp_path / name)]
        for name in sorted(read_report_files(tmp_path))
    ]
    assert last_columns == [["ch.no", "1", "6"], ["ch.no", "2"]]


@pytest.mark.parametrize(
    "subject, start_date, error",
    [
        ("007", "2024-02-30", ValueError),
        ("007", "20240301", ValueError),
        ("nobody", "2024-03-01", FileNotFoundError),
    ],
)
def test_report_one_subject_rejects_invalid_arguments_without_writing(
    spark, awkward_dir, tmp_path, subject, start_date, error
):
    with pytest.raises(error):
        report_one_subject(
            read_table(spark, awkward_dir, "archive_files"),
            str(tmp_path),
            "A",
            subject,
            "physio",
            start_date,
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "arguments",
    [
        "--archive-table files",
        "--raw-dir inbox --output-dir out",
        "--archive root --start-date 2024-03-01 --study A",
        "--archive root --output-tz Mars/Base",
        "--archive root --day-from 5 --day-to 4",
        "--archive root --data-type saliva",
    ],
)
def test_cli_rejects_invalid_options(arguments):
    with pytest.raises(SystemExit):
        command_line.parse_options(arguments.split())
