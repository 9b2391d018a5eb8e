"""Reference reports computed one series at a time in plain Python, used to validate the archive job."""

import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from typing import NamedTuple

from studydays.phone.streams import POWER_LABELS, SURVEY_MARKERS
from tests import plain_readers
from tests.plain_readers import (
    NEW_YORK,
    integer,
    parse_timestamp,
    is_unambiguous_time,
    real,
)


class Series(NamedTuple):
    zone: str | None
    study: str
    subject: str
    datatype: str
    category: str


class Row(NamedTuple):
    day: int
    timeofday: str | None = None
    weekday: int | None = None
    offset: str | None = None
    measures: dict = {}


def to_camel_case(text: str) -> str:
    pascal_case = text.title().replace("_", "")
    return pascal_case[:1].lower() + pascal_case[1:] if "_" in text else text


def file_name(
    series: Series, first_day: int, last_day: int, period: str = "daily"
) -> str:
    report_type = f"{to_camel_case(series.datatype)}_{to_camel_case(series.category)}"
    return f"{series.study}-{series.subject}-{report_type}_summary_{period}-day{first_day}to{last_day}.csv"


def reports(
    archive: dict, consents: dict, per_zone=False, per_second=False, zone=NEW_YORK
) -> dict[Series, list[Row]]:
    """Return the sorted, gap-filled rows for each series in a default run."""
    rows_by_series = defaultdict(list)
    items_by_bucket = defaultdict(list)

    def build_series_and_row(file, datatype, category, time) -> tuple[Series, Row]:
        local_time = time.astimezone(zone)
        day = (local_time.date() - consents[file.study, file.subject]).days + 1
        series = Series(
            file.zone if per_zone else None,
            file.study,
            file.subject,
            datatype,
            category,
        )
        return series, Row(
            day,
            f"{local_time:%H:%M:%S}",
            local_time.isoweekday(),
            f"{local_time:%z}",
            None,
        )

    for file, datatype, category, time, item in _events(archive):
        if (file.study, file.subject) in consents and is_unambiguous_time(
            time.astimezone(zone)
        ):
            series, row = build_series_and_row(file, datatype, category, time)
            items_by_bucket[
                series, row if per_second else row._replace(timeofday=None)
            ].append(item)

    items_by_day = defaultdict(list)
    for (series, row), items in items_by_bucket.items():
        items_by_day[series, row.day] += items
    for (series, row), items in items_by_bucket.items():
        measures = _measures(
            series, items, items_by_day[series, row.day] if per_second else items
        )
        rows_by_series[series].append(row._replace(measures=measures))

    for file, time, category, measures in _imaging_rows(archive, per_zone):
        if (file.study, file.subject) in consents:
            series, row = build_series_and_row(file, "mri", category, time)
            row = row._replace(weekday=row.weekday % 7, offset=None, measures=measures)
            if (
                category != "deviceinfoDemographics"
                or row not in rows_by_series[series]
            ):
                rows_by_series[series].append(row)

    for rows in rows_by_series.values():
        days = {row.day for row in rows}
        rows += [Row(day) for day in range(1, max(days)) if day not in days]
        rows.sort(key=lambda row: (row.day, row.timeofday or "", row.offset or ""))
    return dict(rows_by_series)


def event_times(archive: dict):
    """Yield (file, data type, category, time) for each event counted in the reports, including imaging series."""
    yield from (event[:4] for event in _events(archive))
    for file, time, category, _ in _imaging_rows(archive, per_zone=False):
        if category == "seriesInfo":
            yield file, "mri", category, time


def _events(archive: dict):
    for file in plain_readers.read_phone_files(archive):
        for time, fields in (
            file.events if file.stream not in ("identifiers", "reachability") else []
        ):
            yield file, "phone", file.stream, time, {
                **fields,
                "second": time.replace(microsecond=0),
            }
    for file, time, _ in plain_readers.wrist_samples(archive):
        yield file, "actigraphy", "GENEActiv", time, ("data_points", None)
    for file, time, values in plain_readers.read_watch_records(archive):
        yield file, "surveys", "watchSwap", time, values
    for (
        file,
        datatype,
        category,
        time,
        measure,
        session,
    ) in plain_readers.read_session_files(archive):
        yield file, datatype, category, time, (measure, session)


def _to_fractions(values) -> list[Fraction]:
    return [Fraction(str(value)) for value in values if value is not None]


def _round_to_three_places(value: Fraction | float | None) -> float | None:
    return None if value is None else float(round(Fraction(str(value)), 3))


def _measures(series: Series, items: list, day_items: list) -> dict:
    if series.datatype == "phone":
        return _phone_measures(series.category, items, day_items)
    if series.datatype == "surveys":
        return dict(zip(["frequency", "hand"], map(statistics.fmean, zip(*items))))
    sessions = sorted({session for _, session in items} - {None})
    return ({"session_id": ";".join(sessions)} if sessions else {}) | Counter(
        measure for measure, _ in items
    )


def _phone_measures(stream: str, rows: list[dict], day_rows: list[dict]) -> dict:
    events = [row["event"] for row in rows if "event" in row]
    aggregates = {"min": min, "max": max, "sum": sum, "mean": statistics.mean}

    def count_distinct_numbers(group: list[dict]) -> int:
        return len({row.get("hashed phone number") for row in group} - {None})

    def compute_stats(prefix: str, values: list[Fraction]) -> dict:
        return {
            f"{prefix}_{name}": _round_to_three_places(aggregate(values or [0]))
            for name, aggregate in aggregates.items()
        }

    measures = Counter()
    match stream:
        case "bluetooth" | "wifi":
            parsers = {"hashed MAC": str, "RSSI": integer} | (
                {"frequency": integer} if stream == "wifi" else {}
            )
            for name, parse in parsers.items():
                measures[f"num_of_unique_{name.replace(' ', '_')}"] = len(
                    {(row["second"], parse(row.get(name))) for row in rows}
                )
        case "calls":
            for call_type in ("incoming", "outgoing", "missed"):
                label = f"{call_type.title()} Call"
                calls = [row for row in day_rows if row.get("call type") == label]
                measures[f"{call_type}_call_counts"] = sum(
                    row.get("call type") == label for row in rows
                )
                measures[f"{call_type}_call_unique_numbers"] = count_distinct_numbers(
                    calls
                )
                durations = _to_fractions(
                    integer(row.get("duration in seconds"), 63) for row in calls
                )
                measures.update(
                    {}
                    if call_type == "missed"
                    else compute_stats(
                        f"{call_type}_call_duration_in_seconds", durations
                    )
                )
        case "texts":
            for direction in ("received", "sent"):
                sms, mms = (
                    [
                        row
                        for row in rows
                        if row.get("sent vs received") == f"{direction} {message_type}"
                    ]
                    for message_type in ("SMS", "MMS")
                )
                lengths = [row.get("message length", "") for row in sms + mms]
                measures.update(
                    {
                        f"{direction}_sms_counts": len(sms),
                        f"{direction}_mms_counts": len(mms),
                    }
                )
                measures.update(
                    {
                        f"{direction}_total_counts": len(sms + mms),
                        f"{direction}_total_unique_numbers": count_distinct_numbers(
                            sms + mms
                        ),
                    }
                )
                measures.update(
                    compute_stats(
                        f"{direction}_total_message_length",
                        _to_fractions(
                            filter(re.compile(r"\d+(\.\d+)?").fullmatch, lengths)
                        ),
                    )
                )
        case "power_state":
            measures.update(POWER_LABELS.get(event, event) for event in events)
        case "survey_timings":
            measures.update(
                filter(
                    None,
                    (
                        row.get("event") or SURVEY_MARKERS.get(row.get("question id"))
                        for row in rows
                    ),
                )
            )
        case "proximity":
            measures.update(events)
        case "ios_log":
            measures.update(events)
            for name in ("battery", "memory"):
                values = _to_fractions(real(row.get(name)) for row in day_rows)
                for suffix, aggregate, min_count in [
                    ("min", min, 1),
                    ("max", max, 1),
                    ("variance", statistics.variance, 2),
                ]:
                    measures.update(
                        {f"{name}_{suffix}": _round_to_three_places(aggregate(values))}
                        if len(values) >= min_count
                        else {}
                    )
        case _:
            measure_names = {
                "app_log": "events",
                "gps": "hours",
                "devicemotion": "hours",
                "audio_recordings": "recordings",
            }
            measures[
                (measure_names | {"survey_answers": "surveys"}).get(
                    stream, "data_points"
                )
            ] = len(rows)
    return dict(measures)


def _imaging_rows(archive: dict, per_zone: bool):
    images_by_series = defaultdict(list)
    for file, tags in plain_readers.read_image_headers(archive):
        description = tags["series_description"] or ""
        series_types = [
            series_type
            for series_type, pattern in [
                ("bold", "SMS.*"),
                ("asl", "ASL.*"),
                ("t1", "T1.*RMS"),
            ]
            if re.fullmatch(pattern, description)
        ]
        timestamp_text = re.sub(
            r"^(....)(..)(..) (..)(..)",
            r"\1-\2-\3 \4:\5:",
            f"{tags['study_date']} {tags['study_time']}",
        )
        time = parse_timestamp(timestamp_text, r" \d\d:\d\d:\d\d(\.\d{1,6})?")
        if (
            series_types
            and time
            and tags["series_number"] is not None
            and not description.endswith("SBRef")
        ):
            key = (
                per_zone and file.zone,
                file.study,
                file.subject,
                file.folders[0],
                tags["series_number"],
            )
            images_by_series[key].append((file, tags, time, series_types[0]))

    for images in images_by_series.values():
        file, tags, time, series_type = min(images, key=lambda image: image[0].path)
        num_frames = max(
            {image[1]["instance_number"] for image in images} - {None}, default=None
        )
        ids = [
            tags[name]
            for name in ("accession_number", "patient_id", "patient_name")
            if tags[name] is not None
        ]
        session = {"XNAT_sessionID": ids[0] if ids else None}
        repetition_time = tags["repetition_time"]
        series_info = session | {
            "seriesDesc": tags["series_description"],
            "seriesType": series_type,
            "seriesNum": tags["series_number"],
            "frameNum": num_frames,
            "seriesDurationSec": (
                None
                if None in (num_frames, repetition_time)
                else repetition_time * num_frames / 1000
            ),
        }
        scan_params = {
            "tr": repetition_time,
            "te": tags["echo_time"],
            "sliceThickness": _round_to_three_places(tags["slice_thickness"]),
            "flipAngle": tags["flip_angle"],
        }
        device_and_demographics = {
            "software": tags["software_versions"],
            "weight": _round_to_three_places(tags["patient_weight"]),
            "age": integer(re.sub("[^0-9]", "", tags["patient_age"] or "")),
            "manufacturer": tags["manufacturer"],
            "manufacturerModel": tags["manufacturer_model_name"],
            "device": tags["device_serial_number"],
            "fieldStrength": tags["magnetic_field_strength"],
        }
        yield file, time, "seriesInfo", series_info | scan_params
        yield file, time, "deviceinfoDemographics", session | device_and_demographics
        if series_type == "bold":
            yield file, time, "boldParams", series_info
