"""Reference readers that parse the archive one file at a time in plain Python, used to validate the Spark scans."""

import csv
import datetime
import gzip
import json
import math
import re
import struct
import zlib
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.dicom_files import (
    ELEMENTS,
    EXPLICIT_VR_SYNTAX,
    IMPLICIT_VR_SYNTAX,
    UNDEFINED_LENGTH,
)
from tests.support import UTC

NEW_YORK = ZoneInfo("America/New_York")

ROW_STREAMS = (
    "accelerometer gyro magnetometer app_log ios_log power_state proximity reachability survey_timings "
    "bluetooth wifi calls texts identifiers"
).split()
NAME_STREAMS = {
    "gps": (".csv", ".csv.lock"),
    "devicemotion": (".csv", ".csv.lock"),
    "audio_recordings": (".wav", ".mp4", ".wav.lock", ".mp4.lock"),
    "survey_answers": (".csv",),
}


def load(data_dir: str) -> dict[str, bytes | None]:
    return {
        row["path"]: row["content"]
        for row in pq.read_table(f"{data_dir}/archive_files.parquet").to_pylist()
    }


def iter_data_files(archive: dict, data_type: str):
    for path, content in archive.items():
        parts = path.split("/")
        if (
            len(parts) >= 6
            and parts[3:5] == [data_type, "raw"]
            and all(part[:1] not in ("", ".") for part in parts)
        ):
            path_fields = dict(zip(["zone", "study", "subject"], parts))
            yield SimpleNamespace(
                path=path,
                content=content,
                folders=parts[5:-1],
                name=parts[-1],
                **path_fields,
            )


def decode_lines(filename: str, content: bytes | None) -> list[str] | None:
    if not content:
        return None
    try:
        content = gzip.decompress(content) if filename.endswith(".gz") else content
    except (OSError, EOFError, zlib.error):
        return None
    return [
        line.removesuffix("\r")
        for line in content.decode("utf-8-sig", "replace").split("\n")
    ]


def parse_csv_fields(lines: list[str]) -> list[list[str]]:
    return [
        next(csv.reader([line.replace("\r", "?")], skipinitialspace=True))
        for line in lines
        if line
    ]


def parse_csv_table(lines: list[str]) -> tuple[list[str], list[dict]]:
    header, *rows = parse_csv_fields(lines) or [[]]
    return header, [
        {name: value for name, value in zip(header, row) if value} for row in rows
    ]


def parse_timestamp(text, time_pattern: str, tz=UTC) -> datetime.datetime | None:
    """Parse ``text`` into a UTC datetime, or None if invalid. ``time_pattern`` matches the part after the date."""
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d" + time_pattern, text, re.ASCII
    ):
        return None
    components = re.findall(r"\d+", text)
    components[6:] = [fraction.ljust(6, "0") for fraction in components[6:]]
    try:
        return datetime.datetime(*map(int, components), tzinfo=tz).astimezone(UTC)
    except ValueError:
        return None


def is_unambiguous_time(local_time: datetime.datetime) -> bool:
    return (
        local_time.replace(fold=0).utcoffset() == local_time.replace(fold=1).utcoffset()
    )


def real(text: str | None) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def integer(text: str | int | None, bits: int = 31) -> int | None:
    try:
        return int(text) if -(2**bits) <= int(text) < 2**bits else None
    except (TypeError, ValueError):
        return None


def read_consent_sheets(archive: dict) -> dict[str, dict[str, datetime.date]]:
    """Return consent dates by subject for each study with a valid consent sheet."""
    consents = {}
    for path, content in archive.items():
        if match := re.fullmatch(r"GENERAL/([^./][^/]*)/\1_metadata\.csv", path):
            header, rows = parse_csv_table(decode_lines(path, content) or [])
            if "Subject ID" in header and "Consent" in header:
                first_by_subject = {
                    row.get("Subject ID"): parse_timestamp(row.get("Consent"), "")
                    for row in reversed(rows)
                }
                consents[match[1]] = {
                    subject: consent.date()
                    for subject, consent in first_by_subject.items()
                    if subject and consent
                }
    return consents


def check_eligibility(archive: dict) -> list[tuple]:
    consents = read_consent_sheets(archive)
    folders = {
        match.groups()
        for path in archive
        if (match := re.match(r"([^./][^/]*)/" * 3, path))
    }
    subject_keys = {folder[1:] for folder in folders} | {
        (study, subject) for study in consents for subject in consents[study]
    }
    rows = []
    for study, subject in subject_keys:
        consent_date = consents.get(study, {}).get(subject)
        zones = [
            zone for zone, *subject_key in folders if subject_key == [study, subject]
        ]
        checks = {
            "no_sheet": study in consents,
            "no_consent": consent_date,
            "no_folder": "GENERAL" in zones,
        }
        status = next(
            (name for name, passed in checks.items() if not passed), "eligible"
        )
        rows.append((study, subject, status, consent_date, len(zones)))
    return rows


def read_phone_files(archive: dict):
    """Yield each phone file with its ``status``, row count (``lines``) and ``events`` as (time, fields) pairs."""
    for file in iter_data_files(archive, "phone"):
        if len(file.folders) >= 2:
            file.device_id, file.stream = file.folders[:2]
            file.events, file.lines = [], None
            file.status = _read_phone_file(file)
            yield file


def _read_phone_file(file) -> str:
    timestamp_text = file.name[:19]
    extension = file.name[19:]
    row_extensions = (
        (".csv",) if file.stream == "survey_timings" else (".csv", ".csv.gz")
    )
    if file.stream not in (*ROW_STREAMS, *NAME_STREAMS):
        return "unknown_stream"
    if re.sub("[0-9]", "9", file.name[:20]) != "9999-99-99 99_99_99.":
        return "bad_name"
    if extension not in NAME_STREAMS.get(file.stream, row_extensions):
        return "bad_extension"
    if file.stream in NAME_STREAMS:
        file.events = (
            [(time, {})]
            if (time := parse_timestamp(timestamp_text, r" \d\d_\d\d_\d\d"))
            else []
        )
        return "ok" if file.events else "bad_date"
    if (lines := decode_lines(file.name, file.content)) is None:
        return "unreadable"
    header, rows = parse_csv_table(lines)
    if "UTC time" not in header:
        return "no_time_column"
    file.lines = len(rows)
    file.events = [
        (time, row)
        for row in rows
        if (
            time := parse_timestamp(row.get("UTC time"), r"T\d\d:\d\d:\d\d(\.\d{1,6})?")
        )
    ]
    return "ok"


def is_export(filename: str) -> bool:
    return bool(
        re.fullmatch(
            r"(\w+_\w+ \w+|\w+_)_\w+_\d{4}-\d\d-\d\d \d\d-\d\d-\d\d\.csv(\.gz)?",
            filename,
            re.ASCII,
        )
    )


def parse_wrist_sample(line: str) -> tuple[datetime.datetime, list] | None:
    timestamp_text, *values = parse_csv_fields([line])[0]
    time = parse_timestamp(timestamp_text, r" \d\d:\d\d:\d\d:\d{1,6}", NEW_YORK)
    parsers = [real, real, real, real, integer, real]
    return time and (
        time,
        [parse(value) for parse, value in zip(parsers, values + [None] * 6)],
    )


def wrist_samples(archive: dict):
    for file in iter_data_files(archive, "actigraphy"):
        for line in (
            (decode_lines(file.name, file.content) or [])[100:]
            if is_export(file.name)
            else []
        ):
            if line and (sample := parse_wrist_sample(line)):
                yield file, *sample


def read_watch_records(archive: dict):
    required_fields = {
        "date_watch",
        "time_watch_new",
        "watch_sampling_new",
        "watch_sampling_old",
        "hand_watch_new",
    }

    def parse_setting(value) -> int | None:
        if value is None or value == "":
            return 0
        return (
            integer(value)
            if type(value) is int or (isinstance(value, str) and value.isdigit())
            else None
        )

    for file in iter_data_files(archive, "surveys"):
        try:
            records = (
                json.loads(file.content or b"") if file.name.endswith(".json") else []
            )
        except ValueError:
            continue
        if isinstance(records, dict):
            row_labels = {label for column in records.values() for label in column}
            records = [
                {
                    key: column[label]
                    for key, column in records.items()
                    if label in column
                }
                for label in row_labels
            ]
        for record in (
            records
            if required_fields <= {key for record in records for key in record}
            else []
        ):
            time = parse_timestamp(
                f"{record.get('date_watch')} {record.get('time_watch_new') or '00:00'}",
                r" \d\d:\d\d",
                NEW_YORK,
            )
            values = [
                parse_setting(record.get("watch_sampling_new")),
                parse_setting(record.get("hand_watch_new")),
            ]
            if time and None not in values:
                yield file, time, values


def read_image_headers(archive: dict):
    for file in iter_data_files(archive, "mri"):
        data = file.content or b""
        if file.folders and file.name.endswith(".dcm") and data[128:132] == b"DICM":
            try:
                raw_values = _parse_data_set(data)
            except (struct.error, KeyError):
                continue
            yield file, {
                name: (
                    _parse_tag_value(name, vr, raw_values[tag])
                    if tag in raw_values
                    else None
                )
                for name, (tag, vr) in ELEMENTS.items()
            }


def _parse_data_set(data: bytes) -> dict[int, bytes]:
    values, offset = {}, 132
    while offset < len(data) and data[offset : offset + 4] != b"\xe0\x7f\x10\x00":
        is_meta = data[offset : offset + 2] == b"\x02\x00"
        explicit_vr = (
            is_meta
            or {EXPLICIT_VR_SYNTAX: True, IMPLICIT_VR_SYNTAX: False}[
                values[0x00020010].rstrip(b"\0").decode()
            ]
        )
        tag, values[tag], offset = _parse_element(data, offset, explicit_vr)
    return values


def _parse_element(
    data: bytes, offset: int, explicit_vr: bool
) -> tuple[int, bytes, int]:
    group, element, vr = struct.unpack_from("<HH2s", data, offset)
    header_format = "<8xI" if vr in (b"OB", b"OW", b"SQ", b"UN", b"UT") else "<6xH"
    if not explicit_vr or group == 0xFFFE:
        header_format = "<4xI"
    (length,), offset = struct.unpack_from(
        header_format, data, offset
    ), offset + struct.calcsize(header_format)
    if length != UNDEFINED_LENGTH:
        return (
            group << 16 | element,
            struct.unpack_from(f"{length}s", data, offset)[0],
            offset + length,
        )
    nested_tag = None
    delimiter_tag = 0xFFFEE00D if group == 0xFFFE else 0xFFFEE0DD
    while nested_tag != delimiter_tag:
        nested_tag, _, offset = _parse_element(
            data, offset, explicit_vr and vr != b"UN"
        )
    return group << 16 | element, b"", offset


def _parse_tag_value(name: str, vr: str, raw: bytes):
    if vr == "US":
        return struct.unpack("<H", raw)[0] if raw else None
    text = raw.decode().rstrip(" \0")
    if name == "pixel_spacing":
        return [real(item) for item in text.split("\\")] if text else None
    return {"IS": integer, "DS": real}.get(vr, str)(text)


def read_session_files(archive: dict):
    """Yield (file, data type, category, time, measure, session) for each file counted in the reports."""

    def parse_local_midnight(text: str, pattern: str, date_format: str):
        try:
            return re.fullmatch(pattern, text) and datetime.datetime.strptime(
                text, date_format
            ).replace(tzinfo=NEW_YORK)
        except ValueError:
            return None

    for data_type in ("mri_behav", "mri_eye", "physio"):
        for file in iter_data_files(archive, data_type):
            tokens = file.name[:-4].split("_")
            extension = file.name[-4:]
            match data_type, extension, len(tokens), file.folders[:1]:
                case "mri_behav", ".mat", 5, _:
                    category, measure = tokens[4], "nSeries"
                case "mri_eye", ".mov", 3, ["eyeTracking"]:
                    category, measure = "mov", "movEYE"
                case "mri_eye", ".mov" | ".edf", 6, ["eyeTracking"]:
                    category, measure = "edf", "edf" + tokens[4]
                case "physio", ".acq", num_tokens, _ if num_tokens >= 3:
                    category, measure = "acq", "nFiles"
                case _:
                    continue
            if time := parse_local_midnight(tokens[1], r"\d{6}", "%y%m%d"):
                yield file, data_type, category, time, measure, tokens[2]

    for file in iter_data_files(archive, "onsite_interview"):
        name_parts = file.name.split(".")
        tokens = "".join(file.folders).split("_")
        if (
            len(file.folders) != 1
            or len(name_parts) < 3
            or name_parts[-1] != "lock"
            or len(tokens) < 2
        ):
            continue
        if tokens[0] == file.subject or tokens[-1].startswith("MS"):
            time = parse_local_midnight(
                tokens[tokens[0] == file.subject], r"\d{6}", "%y%m%d"
            )
        else:
            date_text = f"{tokens[1][:-4]} {tokens[1][-4:]}"
            time = tokens[-2:] == ["clinical", "session"] and parse_local_midnight(
                date_text, r"[A-Za-z]{3}\d\d? \d{4}", "%b%d %Y"
            )
        if time:
            yield file, "onsite_interview", name_parts[-2].lower(), time, "nFiles", None
