"""Test reports and source audits over the file, chunk and folder tables against a plain Python reference."""

from collections import Counter

import pytest

from studydays import __main__ as command_line
from studydays.plans import archive_jobs
from studydays.plans.accounting import audit_sources
from studydays.sources.folders import list_archive
from tests import plain_readers, plain_reports, plain_tree
from tests.support import (
    make_archive_rows,
    assert_same_rows,
    make_chunk_rows,
    read_report_files,
    write_table,
)
from tests.test_archive_reports import assert_reports_match, eligible_consents

DATA_TYPES = (
    "phone actigraphy surveys mri mri_behav mri_eye physio onsite_interview".split()
)


def expected_file_accounting(tree: dict) -> list[tuple]:
    paths = [tuple(path.split("/")[:-1]) for path in tree if path.endswith("/")]
    folders = {
        parts for parts in paths if not any(part.startswith(".") for part in parts)
    }
    statuses = {row[:2]: row[2] for row in plain_readers.check_eligibility(tree)}
    series = plain_reports.reports(tree, eligible_consents(tree), per_zone=True)
    report_counts = Counter(
        (*key[:4], key.category if key.datatype == "phone" else None) for key in series
    )
    file_counts = Counter(
        (
            file.zone,
            file.study,
            file.subject,
            data_type,
            file.folders[1] if data_type == "phone" and file.folders[1:] else None,
        )
        for data_type in {parts[3] for parts in folders if parts[3:]}
        for file in plain_readers.iter_data_files(tree, data_type)
    )
    rows = []
    for folder in (parts for parts in folders if len(parts) == 4):
        streams = {
            parts[6]
            for parts in folders
            if len(parts) == 7 and parts[:5] == (*folder[:3], "phone", "raw")
        }
        for stream in streams if streams and folder[3] == "phone" else [None]:
            source = (*folder, stream)
            status = statuses[folder[1:3]]
            outcomes = {
                status: status != "eligible",
                "no_raw": (*folder, "raw") not in folders,
                "unknown_type": folder[3] not in DATA_TYPES,
                "skipped_stream": stream in ("identifiers", "reachability"),
                "unknown_stream": stream
                not in (None, *plain_readers.ROW_STREAMS, *plain_readers.NAME_STREAMS),
                "no_files": not file_counts[source],
                "no_usable_data": not report_counts[source],
            }
            outcome = next(
                (name for name, applies in outcomes.items() if applies), "reported"
            )
            rows.append((*source, file_counts[source], report_counts[source], outcome))
    return rows


def test_tree_reports_include_chunked_files_and_empty_folders(
    spark, data_dir, tmp_path
):
    tree = plain_tree.load(data_dir)
    flat_archive = plain_readers.load(data_dir)
    expected = plain_reports.reports(tree, eligible_consents(tree), per_zone=True)
    assert archive_jobs.summarize_archive_tree(
        spark, data_dir, str(tmp_path)
    ).count() == len(expected)
    assert_reports_match(tmp_path, expected)
    assert eligible_consents(tree).keys() > eligible_consents(flat_archive).keys()


def test_audit_covers_every_source(spark, data_dir):
    assert_same_rows(
        archive_jobs.explain_missing_reports(spark, data_dir),
        expected_file_accounting(plain_tree.load(data_dir)),
    )


def test_filesystem_audit_matches_reference_for_every_outcome(
    spark, awkward_dir, tmp_path
):
    tree = plain_tree.load(awkward_dir)
    for path in sorted(tree):
        if path.endswith("/"):
            (tmp_path / path).mkdir()
        else:
            (tmp_path / path).write_bytes(tree[path] or b"")
    expected = expected_file_accounting(tree)
    assert_same_rows(audit_sources(list_archive(spark, str(tmp_path))), expected)
    assert len({row[-1] for row in expected}) == 10


@pytest.fixture
def small_tree(tmp_path):
    files = {
        "GENERAL/A/A_metadata.csv": b"Subject ID,Consent\nold,2024-01-01",
        "PROTECTED/A/s/physio/raw/x_240310_V1.acq": None,
        "top": b"1",
        "clash": b"22",
        "clash/inside": b"333",
        **dict.fromkeys(
            [
                "top//x",
                "top/./x",
                "top/..",
                "top/x\0",
                f"top/{'é' * 128}",
                "/top/x",
                "top/",
                "",
            ],
            b"4444",
        ),
    }
    write_table(tmp_path, "archive_files", make_archive_rows(files))
    sheet = {"GENERAL/A/A_metadata.csv": b"Subject ID,Consent\ns,2024-03-10"}
    write_table(tmp_path, "archive_file_pieces", make_chunk_rows(sheet, 4) * 2)
    return write_table(
        tmp_path,
        "archive_folders",
        [{"path": f"GENERAL/A/{name}"} for name in ("s", "old", ".s")],
    )


def test_cli_explain_audits_archive_tables_without_writing_reports(
    spark, small_tree, tmp_path
):
    tables = {
        "archive": "archive_files",
        "piece": "archive_file_pieces",
        "folder": "archive_folders",
    }
    table_args = [
        f"--{option}-table={small_tree}/{name}.parquet"
        for option, name in tables.items()
    ]
    options = command_line.parse_options(
        [*table_args, "--output-dir", f"{tmp_path}/out", "--explain"]
    )
    expected = [("PROTECTED", "A", "s", "physio", None, 1, 1, "reported")]
    assert_same_rows(command_line.explain(spark, options), expected)
    (audit_path,) = tmp_path.glob("out/.accounts/*")
    assert_same_rows(spark.read.parquet(str(audit_path)), expected)
    assert not read_report_files(tmp_path / "out")
