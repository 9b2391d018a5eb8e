"""Test raw file scans against plain Python reference readers."""

import gzip
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from studydays.consent import jobs as consent
from studydays.phone import jobs as phone
from studydays.sessions.jobs import session_file_catalog
from studydays.sources import text_files
from studydays.wrist.forms import REQUIRED_KEYS, scan_forms
from tests import plain_readers
from tests.plain_readers import NEW_YORK, integer, parse_timestamp, real
from tests.support import (
    make_archive_df,
    assert_same_rows,
    registered_consents,
    tuples,
    write_table,
)


@pytest.fixture
def archive(data_dir):
    return plain_readers.load(data_dir)


def merged_dates(data_dir: str, archive: dict) -> list[tuple]:
    old_dates = registered_consents(data_dir)
    sheets = plain_readers.read_consent_sheets(archive)
    rows = []
    for study, subject in {
        *old_dates,
        *((study, subject) for study in sheets for subject in sheets[study]),
    }:
        old = old_dates.get((study, subject))
        new = sheets[study].get(subject) if study in sheets else old
        cases = {
            "kept": study not in sheets,
            "inserted": not old,
            "removed": not new,
            "updated": old != new,
        }
        action = next((name for name, applies in cases.items() if applies), "unchanged")
        rows.append(
            (
                study,
                subject,
                action,
                old,
                new,
                (old - new).days if old and new else None,
            )
        )
    return rows


def test_consent_sheet_scan_matches_reference(spark, data_dir, archive):
    sheets = plain_readers.read_consent_sheets(archive)
    expected = [
        (study, subject, date)
        for study in sheets
        for subject, date in sheets[study].items()
    ]
    assert_same_rows(consent.consent_sheet_scan(spark, data_dir), expected)


def test_consent_eligibility_matches_reference(spark, data_dir, archive):
    assert_same_rows(
        consent.consent_gate(spark, data_dir), plain_readers.check_eligibility(archive)
    )


def test_merge_consent_sheets_matches_reference(spark, data_dir, archive):
    assert_same_rows(
        consent.merge_consent_sheets(spark, data_dir), merged_dates(data_dir, archive)
    )


def test_phone_csv_scan_matches_reference(spark, data_dir, archive):
    def cast_fields(row: dict) -> list:
        return [
            *(real(row.get(name)) for name in "xyz"),
            *map(row.get, ["event", "question id"]),
            *(real(row.get(name)) for name in ["battery", "memory"]),
            row.get("hashed MAC"),
            *(integer(row.get(name)) for name in ["RSSI", "frequency"]),
            *map(row.get, ["hashed phone number", "call type"]),
            integer(row.get("duration in seconds"), bits=63),
            *map(row.get, ["sent vs received", "message length"]),
        ]

    expected = [
        (
            file.path,
            file.study,
            file.subject,
            file.device_id,
            file.stream,
            time,
            *cast_fields(row),
        )
        for file in plain_readers.read_phone_files(archive)
        if file.lines
        for time, row in file.events
    ]
    assert_same_rows(phone.phone_csv_scan(spark, data_dir), expected)


def test_phone_validation_and_quarantine(spark, data_dir, archive, tmp_path):
    expected = [
        (
            file.path,
            file.stream,
            file.status,
            *(
                [None] * 2
                if file.lines is None
                else [len(file.events), file.lines - len(file.events)]
            ),
        )
        for file in plain_readers.read_phone_files(archive)
    ]
    assert_same_rows(
        phone.phone_file_validation(spark, data_dir, str(tmp_path)), expected
    )
    files = pq.read_table(tmp_path / "files")
    lines = pq.read_table(tmp_path / "lines")
    assert_same_rows(
        files.select(["path", "reason"]),
        [(row[0], row[2]) for row in expected if row[2] != "ok"],
    )
    assert_same_rows(
        lines.group_by("path").aggregate([("line", "count")]),
        [(row[0], row[4]) for row in expected if row[4]],
    )


def test_phone_identifiers_match_reference(spark, data_dir, archive):
    consents = registered_consents(data_dir)
    expected = []
    days_by_subject = defaultdict(set)
    for file in plain_readers.read_phone_files(archive):
        subject = (file.study, file.subject)
        for time, row in (
            file.events if file.stream == "identifiers" and subject in consents else []
        ):
            local = time.astimezone(NEW_YORK)
            if plain_readers.is_unambiguous_time(local):
                days_by_subject[subject].add(
                    day := (local.date() - consents[subject]).days + 1
                )
                fields = map(
                    row.get, ["device_os", "os_version", "model", "app_version"]
                )
                expected.append(
                    (
                        *subject,
                        day,
                        local.isoweekday(),
                        f"{local:%T}",
                        f"{local:%z}",
                        file.device_id,
                        *fields,
                    )
                )
    expected += [
        (*subject, day, *[None] * 8)
        for subject, days in days_by_subject.items()
        for day in set(range(1, max(days))) - days
    ]
    assert_same_rows(phone.phone_identifiers(spark, data_dir), expected)


def test_scan_forms_handles_many_row_labels(spark):
    column = dict.fromkeys(range(100_000), "")
    form = {
        **dict.fromkeys(REQUIRED_KEYS, column),
        "date_watch": dict.fromkeys(column, "2024-03-08"),
    }
    records = scan_forms(
        make_archive_df(
            spark, {"Z/A/s/surveys/raw/all.json": json.dumps(form).encode()}
        )
    )
    assert tuples(records.groupBy("reason").count()) == [(None, 100_000)]


def test_session_file_catalog_matches_reference(spark, data_dir, archive):
    expected = [
        (
            file.path,
            file.study,
            file.subject,
            data_type,
            category,
            session,
            time.date(),
            None,
        )
        for file, data_type, category, time, _, session in plain_readers.read_session_files(
            archive
        )
    ]
    rows = tuples(session_file_catalog(spark, data_dir))
    assert_same_rows([row for row in rows if row[-1] is None], expected)
    assert {row[4:] for row in rows if row[-1]} == {
        (None, None, None, reason) for reason in ("bad_name", "bad_date")
    }


@pytest.mark.parametrize(
    "job, reasons",
    [
        (
            consent.consent_sheet_scan,
            {
                "A_metadata": "bad_date",
                "B_é_metadata": "missing_columns",
                "D_metadata": "unreadable",
            },
        ),
    ],
)
def test_invalid_input_is_written_to_rejects_with_reason(
    spark, awkward_dir, tmp_path, job, reasons
):
    job(spark, awkward_dir, str(tmp_path))
    rejects = pq.read_table(tmp_path / "rejects").to_pylist()
    assert {
        (row["path"].split("/")[-1].split(".")[0], row["reason"]) for row in rejects
    } >= set(reasons.items())


def test_large_file_is_parsed_in_parallel_with_line_numbers_when_another_file_has_null_size(
    spark, monkeypatch
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 50)
    monkeypatch.setattr(text_files, "LARGE_FILE_BYTES", 100)
    text = (
        "\r\nid,name\r\n" + "".join(f"{line},é{line}\r\n" for line in range(3, 500))
    ).encode()
    files = make_archive_df(
        spark,
        {
            "plain.csv": text,
            "packed.csv.gz": gzip.compress(text),
            "small.csv": b"name,id\nx,2",
            "other.csv": b"a\n" * 99,
        },
    )
    files = files.withColumn(
        "size_bytes", F.when(F.col("path") != "small.csv", F.col("size_bytes"))
    )
    lines = text_files.read_csv_with_header(
        files, ["path"], {"id": "id", "name": "name"}, required=["id"]
    )
    expected = [
        (path, line, str(line), f"é{line}")
        for path in ("plain.csv", "packed.csv.gz")
        for line in range(3, 500)
    ]
    assert_same_rows(
        lines.dropna(subset="line").select("path", "line_no", "id", "name"),
        [*expected, ("small.csv", 2, "2", "x")],
    )
    assert tuples(lines.where(~F.col("usable")).select("path", "line")) == [
        ("other.csv", None)
    ]
    partition_ids = {
        pid
        for path, pid in tuples(lines.select("path", F.spark_partition_id()))
        if path == "plain.csv"
    }
    assert len(partition_ids) > 4
