"""Hand-computed boundary cases at and just beyond each job's thresholds."""

import datetime

import pytest

from studydays.consent import jobs as consent
from studydays.coverage import jobs as coverage
from studydays.phone import jobs as phone
from studydays.quality import jobs as quality
from studydays.sources.tables import SCHEMAS
from tests.support import assert_same_rows, utc_datetime, write_table

MICROSECOND = 1e-6


def noon_on_study_day(day: int, offset_seconds: float = 0) -> datetime.datetime:
    """Return noon in New York (EST) on a study day, plus an offset, for a consent date of 1 January 2024."""
    return utc_datetime("2024-01-01 17:00") + datetime.timedelta(
        days=day - 1, seconds=offset_seconds
    )


def make_event(
    time: datetime.datetime, stream: str = "accelerometer", subject: str = "s", **fields
) -> dict:
    return {
        "subject": subject,
        "stream": stream,
        "utc_time": f"{time:%FT%T.%f}",
        **fields,
    }


def make_image_header(series: int, **tags) -> dict:
    defaults = {
        "study_date": "20240102",
        "study_time": "120000",
        "series_description": "SMS_REST",
        "instance_number": 1,
    }
    return {
        "path": f"{series}.dcm",
        "subject": "s",
        "session_dir": "visit",
        "series_number": series,
        **defaults,
        **tags,
    }


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on rows for study A and selects columns. Omitted tables default to empty,
    except for the consent rows."""

    def run_job(job, columns: str, consented_subjects: str = "s", **tables: list[dict]):
        consent_rows = [
            {"line_no": 2, "subject": subject, "consent": "2024-01-01"}
            for subject in consented_subjects
        ]
        for name in SCHEMAS:
            rows = tables.get(name, consent_rows if name == "consent_rows" else [])
            write_table(tmp_path, name, [{"study": "A", **row} for row in rows])
        return job(spark, str(tmp_path)).select(*columns.split())

    return run_job


def test_longest_gap_ties_are_broken_by_earliest_start(result):
    rows = [make_event(noon_on_study_day(day)) for day in (-3, 3, 5, 8)]
    gaps = result(
        coverage.data_gaps,
        "first_day last_day n_days is_leading is_longest",
        phone_motion=rows,
    )
    assert_same_rows(
        gaps, [(1, 2, 2, True, True), (4, 4, 1, False, False), (6, 7, 2, False, False)]
    )


def test_coverage_drop_is_flagged_from_day_14_when_below_half_of_previous_week(result):
    hours_by_day = {2: 4, 8: 1, 14: 1, 15: 1}
    rows = [
        make_event(noon_on_study_day(day, 3600 * hour))
        for day, count in hours_by_day.items()
        for hour in range(count)
    ]
    days = result(
        coverage.rolling_coverage,
        "day hours_7d days_7d previous_hours_7d dropped",
        phone_motion=rows * 2,
    )
    assert_same_rows(
        days.where("day >= 13"),
        [(13, 1, 1, None, False), (14, 2, 2, 4, False), (15, 2, 2, 5, True)],
    )


def test_retention_weeks_end_on_days_7_and_14(result):
    tables = {
        "phone_motion": [make_event(noon_on_study_day(day)) for day in (1, 7, 15)],
        "phone_events": [
            make_event(noon_on_study_day(14), "app_log", "t"),
            make_event(noon_on_study_day(0), "app_log", "u"),
        ],
    }
    weeks = result(
        coverage.study_retention,
        "study_week active retained retention subject_days",
        "stuv",
        **tables,
    )
    assert_same_rows(weeks, [(1, 1, 2, 0.5, 2), (2, 1, 2, 0.5, 1), (3, 1, 1, 0.25, 1)])


def test_outage_requires_five_expected_subjects_and_at_most_20_percent_reporting(
    result,
):
    subjects_by_day = {1: "abcde", 2: "a", 3: "ab", 5: "abcde", 7: "abcd"}
    rows = [
        make_event(noon_on_study_day(day), subject=subject)
        for day, subjects in subjects_by_day.items()
        for subject in subjects
    ]
    outages = result(
        coverage.study_outage_days, "local_date expected reporting", phone_motion=rows
    )
    assert_same_rows(
        outages,
        [(noon_on_study_day(2).date(), 5, 1), (noon_on_study_day(4).date(), 5, 0)],
    )


def test_stream_is_silent_only_after_more_than_168_hours(result):
    tables = {
        "phone_motion": [
            make_event(noon_on_study_day(1), "gyro"),
            make_event(noon_on_study_day(4)),
            make_event(noon_on_study_day(8)),
        ],
        "phone_scans": [make_event(noon_on_study_day(1, -MICROSECOND), "wifi")],
    }
    silent_streams = result(
        coverage.silent_streams, "stream silent_hours active_dates_since", **tables
    )
    assert_same_rows(silent_streams, [("wifi", 168, 2)])


def test_24_hour_gap_threshold_is_exclusive_and_12_hour_battery_lookback_is_inclusive(
    result,
):
    samples = [
        noon_on_study_day(1),
        noon_on_study_day(2),
        noon_on_study_day(3, MICROSECOND),
        noon_on_study_day(5),
        noon_on_study_day(7),
    ]
    readings = [
        (noon_on_study_day(2, -43_200), 0.1),
        (noon_on_study_day(2, -43_200), 0.9),
        (noon_on_study_day(3, -43_200), 0.05),
    ]
    readings += [
        (noon_on_study_day(5, -1), 0.101),
        (noon_on_study_day(5), -1.0),
        (noon_on_study_day(5, MICROSECOND), 0.0),
    ]
    tables = {
        "phone_motion": [make_event(time) for time in samples],
        "phone_events": [
            make_event(time, "ios_log", battery=level) for time, level in readings
        ],
    }
    gaps = result(coverage.battery_before_gaps, "gap_start battery cause", **tables)
    assert_same_rows(
        gaps,
        list(zip(samples[1:], [0.1, None, 0.101], ["low_battery", "unknown", "other"])),
    )


def test_submission_matches_prompt_with_same_timestamp(result):
    timings = [
        (0, "notified"),
        (60, "notified"),
        (60, "submitted"),
        (90, "notified"),
        (7290.5, "submitted"),
    ]
    rows = [
        make_event(
            noon_on_study_day(1, seconds), "survey_timings", survey_id="q", event=label
        )
        for seconds, label in timings
    ]
    prompts = result(
        phone.survey_completion, "notified_at latency_sec", phone_events=rows
    )
    assert_same_rows(
        prompts,
        [
            (noon_on_study_day(1), None),
            (noon_on_study_day(1, 60), 0.0),
            (noon_on_study_day(1, 90), 7200.5),
        ],
    )


def test_device_timeline_breaks_ties_by_id_and_treats_shared_endpoints_as_overlap(
    result,
):
    times_by_device = {
        "b": [noon_on_study_day(1), noon_on_study_day(2)],
        "a": [noon_on_study_day(1), noon_on_study_day(5)],
        "c": [noon_on_study_day(5)],
        "d": [noon_on_study_day(5, MICROSECOND)],
    }
    rows = [
        make_event(time, device_id=device)
        for device, times in times_by_device.items()
        for time in times
    ]
    timeline = result(
        quality.device_timeline,
        "device_id device_no previous_last_seen is_overlapping",
        phone_motion=rows,
    )
    later_devices = [
        ("b", 2, noon_on_study_day(5), True),
        ("c", 3, noon_on_study_day(5), True),
        ("d", 4, noon_on_study_day(5), False),
    ]
    assert_same_rows(timeline, [("a", 1, None, False), *later_devices])


def test_clock_change_audit_at_dst_boundaries(result):
    times = [
        f"2024-11-03 {time}"
        for time in ("04:59:59", "05:00:00", "06:59:59", "07:00:00")
    ]
    rows = [
        make_event(utc_datetime(time))
        for time in [*times, "2024-03-10 04:59:59", "2024-03-10 05:00:00"]
    ]
    columns = "day_hours UTC_offset data_points repeated_hour_points"
    days = result(quality.clock_change_audit, columns, phone_motion=rows)
    assert_same_rows(
        days, [(25, "-0400", 2, 1), (25, "-0500", 2, 1), (23, "-0500", 1, 0)]
    )


def test_missing_values_are_deduplicated_and_only_cross_upload_duplicates_count_as_resent(
    result,
):
    values = [(1, None), (1, float("nan")), (2, float("inf")), (1, 0.5), (1, 0.5)]
    rows = [
        make_event(noon_on_study_day(1), upload_id=upload, x=x) for upload, x in values
    ]
    audit = result(
        quality.repeated_sample_audit,
        "n_rows n_samples n_resent inflation",
        phone_motion=rows,
    )
    assert_same_rows(audit, [(5, 2, 1, 2.5)])


def test_consent_starts_at_local_midnight_and_later_row_does_not_override_invalid_date(
    result,
):
    lines = [("s", 2, "2024-01-01"), ("t", 3, "2024-1-1"), ("t", 4, "2024-01-01")]
    times = [
        ("s", noon_on_study_day(1, -43_201)),
        ("s", noon_on_study_day(1, -43_200)),
        ("t", noon_on_study_day(1)),
        ("u", noon_on_study_day(1)),
    ]
    tables = {
        "consent_rows": [
            dict(zip(("subject", "line_no", "consent"), line)) for line in lines
        ],
        "phone_calls": [
            make_event(time, "calls", subject, upload_id=1) for subject, time in times
        ],
    }
    audit = result(consent.unconsented_data_audit, "subject reason n_rows", **tables)
    assert_same_rows(
        audit,
        [("s", "before_consent", 1), ("t", "bad_date", 1), ("u", "not_listed", 1)],
    )
