"""Test that incremental jobs produce the same tables regardless of input batching or failure point."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from studydays.consent.jobs import merge_consent_sheets, rebase_after_consent_change
from studydays.consent.register import read_consents
from studydays.keys import SUBJECT
from studydays.sinks.stored_table import VersionedTable
from studydays.sources.tables import SCHEMAS, read_table
from studydays.streaming.radios import DailyRadios, HourlyRadioScans
from studydays.streaming.silence import SilenceAlerts
from tests.support import make_archive_rows, assert_same_rows, utc_datetime, write_table


def inject_write_failure(monkeypatch, table: str, failure_point: str, run_job) -> None:
    """Call ``run_job`` and force it to fail just before or just after it writes load 1 to ``table``."""
    original_write = VersionedTable.write

    def failing_write(self, rows, load, delete=None):
        should_fail = load == 1 and self.path.endswith(table)
        if not should_fail or failure_point == "after":
            original_write(self, rows, load, delete)
        if should_fail:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(VersionedTable, "write", failing_write)
        run_job()


def make_scans_df(spark, *entries: tuple[str, str, str]):
    defaults = {"study": "A", "subject": "007", "stream": "wifi", "rssi": -40}
    rows = [
        {
            **defaults,
            "utc_time": time,
            "received_at": utc_datetime(received_at),
            "hashed_mac": mac,
        }
        for time, received_at, mac in entries
    ]
    return spark.createDataFrame(rows, SCHEMAS["phone_scans"])


def test_incremental_load_writes_only_affected_days(spark, awkward_dir, tmp_path):
    daily = DailyRadios(spark, str(tmp_path))
    consents = read_consents(spark, awkward_dir)
    daily.apply(
        make_scans_df(
            spark,
            ("2024-03-08T12:00:00", "2024-03-09", "a"),
            ("2024-03-09T12:00:00", "2024-03-10", "a"),
        ),
        consents,
        1,
    )
    daily.apply(
        make_scans_df(
            spark,
            ("2024-03-08T13:00:00", "2024-04-01", "a"),
            ("2024-03-08T13:00:00", "2024-04-01", "b"),
        ),
        consents,
        2,
    )
    assert_same_rows(
        daily.read().select("day", "sightings", "radios", "last_load"),
        [(1, 3, 2, 2), (2, 1, 1, 1)],
    )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/summary").read_load(2).select("day"), [(1,)]
    )


def test_late_arriving_scans_are_routed_to_late_rows_table(spark, tmp_path):
    hourly = HourlyRadioScans(spark, str(tmp_path))
    event_time = "2024-03-08T12:00:00"
    hourly.apply(
        make_scans_df(
            spark,
            (event_time, "2024-03-10 12:00", "just in time"),
            (event_time, "2024-03-10 12:00:00.000001", "late"),
        ),
        0,
    )
    assert_same_rows(hourly.late_rows.read().select("hashed_mac"), [("late",)])


def test_alert_opens_when_other_subjects_advance_time_and_closes_when_subject_uploads(
    spark, tmp_path
):
    alerts = SilenceAlerts(spark, str(tmp_path))
    uploads = [
        ("quiet", "2024-03-01"),
        ("busy", "2024-03-04"),
        ("busy", "2024-03-04 00:00:01"),
        ("quiet", "2024-03-05"),
    ]
    statuses = []
    for load_id, (subject, received_at) in enumerate(uploads):
        alerts.apply(
            spark.createDataFrame(
                [("A", subject, utc_datetime(received_at))],
                "study string, subject string, received_at timestamp",
            ),
            load_id,
        )
        statuses.append([(row.subject, row.status) for row in alerts.read().collect()])
    assert statuses == [[], [], [("quiet", "open")], [("quiet", "closed")]]


@pytest.fixture
def with_sheet(tmp_path):
    """Seed three subjects with one sample each (s1 and s2 consented) and return a consent sheet writer."""
    subjects = [{"study": "A", "subject": name} for name in ("s1", "s2", "s3")]
    write_table(
        tmp_path,
        "consent_rows",
        [row | {"line_no": 1, "consent": "2024-03-08"} for row in subjects[:2]],
    )
    sample = {"stream": "gyro", "utc_time": "2024-03-08T17:00:00"}
    write_table(tmp_path, "phone_motion", [row | sample for row in subjects])

    def write_sheet(lines: str) -> str:
        sheet = {"GENERAL/A/A_metadata.csv": f"Subject ID,Consent\n{lines}".encode()}
        return write_table(tmp_path, "archive_files", make_archive_rows(sheet))

    return write_sheet


def test_rerun_applies_current_consent_sheets_idempotently(spark, with_sheet, tmp_path):
    def rebase(lines: str):
        return rebase_after_consent_change(
            spark, with_sheet(lines), f"{tmp_path}/out"
        ).select("subject", "day")

    assert_same_rows(rebase("s1,2024-03-08\ns2,2024-03-08"), [("s1", 1), ("s2", 1)])
    file_listings = []
    for _ in range(2):
        assert_same_rows(
            rebase("s1,2024-03-07\ns3,2024-03-08"), [("s1", 1), ("s1", 2), ("s3", 1)]
        )
        file_listings.append(set((tmp_path / "out").rglob("*")))
    assert file_listings[0] == file_listings[1]
    changes = merge_consent_sheets(spark, str(tmp_path), f"{tmp_path}/out").select(
        "subject", "action"
    )
    assert_same_rows(
        changes, [("s1", "updated"), ("s2", "removed"), ("s3", "inserted")]
    )
    (stale_file,) = VersionedTable(
        spark, f"{tmp_path}/out/motion_daily", SUBJECT
    ).erasable_files()
    assert "s2" in {row.subject for row in spark.read.parquet(stale_file).collect()}


def test_withdrawn_subject_is_purged_from_disk(spark, with_sheet, tmp_path):
    rebase_after_consent_change(spark, with_sheet("s1,2024-03-08"), f"{tmp_path}/out")
    stored_df = spark.read.parquet(f"{tmp_path}/out/motion_daily").dropna(
        subset="stream"
    )
    assert_same_rows(stored_df.select("subject", "day", "data_points"), [("s1", 1, 1)])


@pytest.mark.parametrize("table", ["register", "motion_daily"])
def test_consent_change_recovers_from_partial_failure(
    spark, with_sheet, tmp_path, monkeypatch, table
):
    rebase = partial(
        rebase_after_consent_change,
        spark,
        with_sheet("s1,2024-03-07"),
        f"{tmp_path}/out",
    )
    inject_write_failure(monkeypatch, table, "before", rebase)
    with_sheet("s1,2024-03-06")
    assert_same_rows(
        rebase().select("subject", "day", "data_points"),
        [("s1", 1, None), ("s1", 2, None), ("s1", 3, 1)],
    )
