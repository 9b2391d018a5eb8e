"""Edge-case input tables. All data, including corrupted files and patient details, is synthetic."""

import datetime
import gzip
import json
import random

from tests.dicom_files import (
    IMPLICIT_VR_SYNTAX,
    make_dicom,
    encode_element,
    encode_undefined_length_sequence,
)
from tests.support import make_archive_rows, utc_datetime, make_chunk_rows, write_table

NAN, INF = float("nan"), float("inf")

CONSENT_LINES = [
    ("A", "007", "2024-03-08"),
    ("A", "007", "2024-04-01"),
    ("A", "s1", "2024-02-28"),
    ("A", 'x,"y"', "2024-03-01"),
    ("A", "late", "2025-06-01"),
    ("A", "blank", ""),
    ("A", "blank", "2024-03-01"),
    ("A", "padded", "2024-03-01\n"),
    ("A", "no_data", "2024-03-01"),
    ("A", "", "2024-03-01"),
    ("A", None, "2024-03-01"),
    ("B_é", "007", "2024-10-30"),
    ("B_é", "../up", "2024-03-09"),
    ("B_é", "leap", "2023-02-29"),
]
SUBJECTS = [
    *dict.fromkeys(
        (study, subject)
        for study, subject, _ in CONSENT_LINES
        if subject not in (None, "no_data")
    ),
    ("A", "S1"),
    ("C", "unlisted"),
]

# DST transitions, local midnights, a leap day, and quarter and year boundaries.
_BOUNDARY_TIMES = [
    "2024-02-29 05:00",
    "2024-03-09 05:00",
    "2024-03-10 02:00",
    "2024-03-10 07:00",
    "2024-04-01 04:00",
    "2024-11-03 01:00",
    "2024-11-03 05:00",
    "2024-11-03 07:00",
    "2025-01-01 05:00",
]
# Offsets from a boundary time, at and near the burst, gap, late-arrival and inactivity thresholds.
_TIME_STEPS_SECONDS = [
    0,
    0,
    0.1,
    1,
    5,
    5.000001,
    10,
    3600,
    12 * 3600,
    86_400,
    86_400.000001,
    48 * 3600,
    72 * 3600,
    168 * 3600,
]
_BAD_TIMES = [
    None,
    "",
    "NA",
    "2024-03-09T10:",
    "2023-02-29T10:00:00.0",
    "2024-03-09T24:00:00.0",
    "2024-03-09T23:59:60.0",
    "2024-03-09T10:00:00.",
    "2024-03-09T10:00:00.1234567",
    "2024-03-09T10:00:00.1\n",
    " 2024-03-09T10:00:00.1",
    "2024-03-09T10:00:00.1Z",
    "2024-3-9T10:00:00.1",
    "0000-01-01T10:00:00.1",
    "2024-03-09T10:00:00.١",
]


def write_tables(output_dir, seed: int = 7) -> str:
    rng = random.Random(seed)

    def random_timestamp() -> datetime.datetime:
        offset = datetime.timedelta(
            seconds=rng.choice(_TIME_STEPS_SECONDS) * rng.choice([-1, 1])
        )
        return utc_datetime(rng.choice(_BOUNDARY_TIMES)) + offset

    def random_time_string() -> str | None:
        if rng.random() < 0.1:
            return rng.choice(_BAD_TIMES)
        time_str = f"{random_timestamp():%Y-%m-%dT%H:%M:%S.%f}"
        return rng.choice([time_str, time_str[:20] + time_str[20:].rstrip("0")]).rstrip(
            "."
        )

    def make_rows(count: int, **choices: list) -> list[dict]:
        rows = []
        for _ in range(count):
            study, subject = rng.choice([*SUBJECTS, *[("A", "007")] * 5])
            time_str = random_time_string()
            row = {
                "study": study,
                "subject": subject,
                "upload_id": rng.randrange(4),
                "received_at": random_timestamp(),
            }
            row["device_id"] = rng.choice(["", f"{subject}-1", f"{study}{subject}-2"])
            row.update(
                utc_time=time_str,
                local_time=time_str and time_str.replace("T", " ").replace(".", ":"),
            )
            row.update({name: rng.choice(values) for name, values in choices.items()})
            rows += [
                row,
                *rng.choice(
                    [
                        [],
                        [],
                        [row],
                        [{**row, "upload_id": 9, "received_at": random_timestamp()}],
                    ]
                ),
            ]
        return rows

    axis_values = [0.0, -0.0, 0.5, 0.5, -1.25, None, NAN, INF]
    hashed_ids = ["p1", "p2", "P1", "", None]
    tables = {
        "consent_rows": [
            {"study": study, "line_no": line_no, "subject": subject, "consent": consent}
            for line_no, (study, subject, consent) in reversed(
                list(enumerate(CONSENT_LINES))
            )
        ],
        "phone_motion": make_rows(
            900,
            stream=["accelerometer", "accelerometer", "gyro", "new_3d sensor"],
            accuracy=["high", "", None],
            x=axis_values,
            y=axis_values,
            z=axis_values,
        ),
        "phone_events": make_rows(
            1500,
            stream=[
                "app_log",
                "ios_log",
                "ios_log",
                "power_state",
                "proximity",
                "reachability",
                "survey_timings",
            ],
            event=[
                None,
                "",
                "",
                "NA",
                "Locked",
                "locked",
                "Screen turned on",
                "NearUser",
                "a.b",
                "day",
                "notified",
                "submitted",
            ],
            battery=[0.1, 0.1005, 0.6225, 1.0, -1.0, None, NAN],
            memory=[1e7, 3e7, 5.0, None, -INF],
            survey_id=["daily", "daily", "", None],
            question_id=[
                "Survey first rendered and displayed to user",
                "User hit submit",
                "q1",
                None,
            ],
        )
        + make_rows(
            6,
            stream=["app_log"],
            utc_time=["1970-01-01T00:00:01.5", "1969-12-31T23:59:59.5"],
        ),
        "phone_scans": make_rows(
            500,
            stream=["bluetooth", "wifi"],
            hashed_mac=hashed_ids,
            rssi=[-40, -41, 0, None],
            frequency=[2412, 5180, None],
        ),
        "phone_calls": make_rows(
            300,
            stream=["calls"],
            hashed_phone_number=hashed_ids,
            call_type=[
                "Incoming Call",
                "Outgoing Call",
                "Missed Call",
                "incoming call",
                None,
            ],
            duration_in_seconds=[0, 1, 30, -5, 2**40, None],
        ),
        "phone_texts": make_rows(
            300,
            stream=["texts"],
            hashed_phone_number=hashed_ids,
            sent_vs_received=[
                "sent SMS",
                "sent MMS",
                "received SMS",
                "received MMS",
                "sent",
                "",
                None,
            ],
            message_length=[
                "10",
                "007",
                "2.5",
                "0.0625",
                "-3",
                "1e2",
                "4.",
                " 4",
                "MMS",
                "",
                None,
            ],
        ),
        "wrist_samples": make_rows(
            500,
            serial_no=["w1", "w1", "w2", ""],
            upload_id=list(range(40)),
            x=axis_values,
            y=[0.5],
            z=axis_values,
            lux=[0.1, 0.1, NAN],
            temperature=[21.0, 31.5, None],
        ),
        "mri_headers": [
            {**row, "path": f"{rng.choice('aBé')}/{index}.dcm"}
            for index, row in enumerate(
                make_rows(
                    500,
                    session_dir=["v1", "v2"],
                    study_date=[
                        "20240310",
                        "20240310",
                        "20241103",
                        "20241103",
                        "20240230",
                        None,
                    ],
                    study_time=[
                        "053000",
                        "063000.5",
                        "150000.000000",
                        "1500",
                        "240000",
                    ],
                    accession_number=[None, None, "", "acc"],
                    patient_id=[None, "id"],
                    patient_name=[None, "name"],
                    patient_age=["034Y", "228M", "Y", "99999999999Y", None],
                    series_description=[
                        "SMS_REST1",
                        "SMS_a_",
                        "SMS",
                        "SMS_x_SBRef",
                        "ASL",
                        "T1 RMS",
                        "T1",
                        "sms",
                        None,
                    ],
                    software_versions=["", None],
                    series_number=[1, 2, 3, None],
                    instance_number=[1, 2, 3, 5, 0, -1, 2**31 - 1, None],
                    image_rows=[104, None],
                    repetition_time=[800.0, 2000.0, NAN],
                    slice_thickness=[2.4000000953674, 2.4, 0.0625, INF],
                    flip_angle=[52.0, 52.0, None],
                    patient_weight=[70.12345, NAN],
                    pixel_spacing=[
                        [2.0, 2.4],
                        [2.0],
                        [],
                        [None, 1.0],
                        [NAN, 1.0],
                        None,
                    ],
                )
            )
        ],
        "events": [
            {
                **row,
                "event_id": 1,
                "ts": rng.choice([random_timestamp(), random_timestamp(), None]),
            }
            for row in make_rows(
                200,
                user_id=[1, 2, None],
                event_type=["view", "View", "error", None],
                value=axis_values,
                props=hashed_ids,
            )
        ],
        "archive_files": make_archive_rows(archive()),
        "archive_file_pieces": make_chunk_rows(chunked_files(), 37)[::-1],
        "archive_folders": [{"path": path} for path in folders()],
    }
    # In 1850, midnight in New York was 04:56:02 UTC.
    tables["phone_motion"] += make_rows(
        6, stream=["gyro"], utc_time=["1850-06-01T04:55:00", "1850-06-01T04:58:00"]
    )
    tables["wrist_samples"] += make_rows(
        4, serial_no=["w3"], local_time=["1850-06-01 00:00:01:0"]
    )
    for name, table in tables.items():
        write_table(output_dir, name, table)
    return str(output_dir)


def archive() -> dict[str, bytes | None]:
    files = {
        "GENERAL/A/A_metadata.csv": (
            '\ufeff\r\nNotes, "Consent",Subject ID\r\n"a, ""b""",2024-03-05, 007\r\n,2024-01-01,007\r\n\r\n'
            ',2024-02-28,s1\r\n,,late\r\n,2024-03-01,late\r\n,2024-03-02,blank\r\n,2024-03-03,"x,""y"""\r\n'
            ",2024-03-04,elsewhere\r\n,2024-03-04,s1 \r\n,2024-03-04,\r\nshort"
        ).encode(),
        "GENERAL/B_é/B_é_metadata.csv": b"Subject ID,Enrolled\n007,2024-01-01\n",
        "GENERAL/C/C_metadata.csv": b"Subject ID,Consent",
        "GENERAL/D/D_metadata.csv": b"",
        "GENERAL/.E/.E_metadata.csv": b"Subject ID,Consent\n1,2024-01-01\n",
        "PROTECTED/A/A_metadata.csv": b"Subject ID,Consent\nstale,2024-01-01\n",
        "GENERAL/A/blank/.hidden": b"",
        "GENERAL/A/s1/saliva/raw/_tube 1+2%20.txt": b"",
        "GENERAL/A/s1/physio/RAW/s1_240310_V1.acq": None,
        "GENERAL/A/s1/phone/raw/loose/2024-03-09 15_00_00.csv": b"x",
    }
    for subject_dir in [
        "GENERAL/A/007",
        "PROTECTED/A/007",
        'GENERAL/A/x,"y"',
        "PROTECTED/A/elsewhere",
        "GENERAL/B_é/007",
        "GENERAL/C/unlisted",
    ]:
        subject_files = (
            _phone_files()
            | _wrist_files()
            | _image_files()
            | _session_files(subject_dir.rpartition("/")[2])
        )
        files.update(
            {
                f"{subject_dir}/{path}": content
                for path, content in subject_files.items()
            }
        )
    return files


def chunked_files() -> dict[str, bytes]:
    """Return the files to store in chunks: one more subject's data, overrides of unchunked files, and invalid paths."""
    subject_files = _phone_files() | _wrist_files() | _image_files()
    export_path = next(path for path in subject_files if path.startswith("actigraphy"))
    return {
        **{
            f"PROTECTED/A/s1/{path}": content
            for path, content in subject_files.items()
            if content is not None
        },
        **dict.fromkeys(
            [f"GENERAL/C/unlisted/{export_path}", f"GENERAL/A/007/{export_path}"],
            subject_files[export_path][:-120],
        ),
        "GENERAL/A/007/phone/raw/phone1/gyro/2024-03-09 15_00_00.csv": b"UTC time\n2024-03-20T12:00:00",
        "GENERAL/D/D_metadata.csv": b"Subject ID,Consent\nd,2024-03-01",
        "GENERAL/A/../never": b"x",
        "PROTECTED/A/s1": b"a file where a folder is",
    }


def folders() -> list[str]:
    return [
        "GENERAL/A/elsewhere",
        "PROTECTED/A/s1 /physio",
        "GENERAL/A/007",
        "GENERAL/A/007/phone/raw/phone1/accelerometer/2024-03-09 15_00_00.csv",
        "GENERAL/A/007/physio/raw/x_240310_V1.acq/deeper",
        "PROTECTED/A/s1/phone/raw/phone1/accelerometer/2024-03-09 15_00_00.csv",
        "GENERAL/A/blank/phone/raw/p/gyro",
        "GENERAL/A/blank/phone/raw/.p/wifi",
        "GENERAL/A/blank/phone/processed/p/texts",
        "GENERAL/A/blank/mri/processed",
        "GENERAL/A/blank/.snapshots/raw",
        "GENERAL/D/d/phone/raw/p/.gyro",
        "GENERAL/A/blank//raw",
        f"GENERAL/A/blank/physio/{'é' * 128}",
        f"GENERAL/A/blank/surveys/{'e' * 255}",
    ]


def _phone_files() -> dict[str, bytes | None]:
    def make_csv(header: str, *rows: str) -> bytes:
        times = [
            "2024-03-09T04:59:59.1",
            "2024-03-09T04:59:59.9",
            "2024-03-10T06:59:59",
            "2024-03-10T07:00:00",
        ]
        lines = [
            f"1,{time},{row}"
            for index, row in enumerate(rows)
            for time in times[index % 3 :]
        ]
        return "\n".join(
            [f"timestamp,UTC time,{header}", *lines, f"1,2024-11-03T05:30:00,{rows[0]}"]
        ).encode()

    motion_csv = make_csv(
        "x,y,z", "0.5,-1e-2,.5", "NaN,1d,0x1p3", "1e999, 2,3,surplus", '"4",,'
    )
    motion_parts = [motion_csv[:40], motion_csv[40:]]
    timestamp = "2024-03-09 15_00_00"
    files = {
        f"accelerometer/{timestamp}.csv": motion_csv,
        f"accelerometer/a+b %20/{timestamp}.csv.gz": b"".join(
            gzip.compress(part, mtime=0) for part in motion_parts
        ),
        "accelerometer/2024-13-40 15_00_00.csv": (
            "\ufeff\r\n\r\nz, UTC time\r\n1,2024-04-20T12:00:00\r\n\r\nz, UTC time\r\n \r\n2\r\n".encode()
        ),
        "accelerometer/2024-03-09 16_00_00.csv.gz": gzip.compress(motion_csv, mtime=0)[
            :-5
        ],
        "accelerometer/2024-03-09 17_00_00.csv.gz": motion_csv,
        "accelerometer/2024-03-09 18_00_00.csv.gz": gzip.compress(b"", mtime=0),
        "accelerometer/2024-03-09 19_00_00.csv": b"",
        "accelerometer/2024-03-09 20_00_00.csv": None,
        "accelerometer/2024-03-09 21_00_00.csv": bytes(range(256)),
        "accelerometer/2024-03-09 22_00_00.csv": b"timestamp,UTC time\n",
        f"accelerometer/{timestamp}.CSV": motion_csv,
        f"accelerometer/{timestamp} (1).csv": motion_csv,
        f"accelerometer/.trash/{timestamp}.csv": motion_csv,
        f"gyro/{timestamp}.csv": b"UTC time\n2024-01-01T12:00:00\n",
        f"app_log/{timestamp}.csv": make_csv(
            "event",
            '"' + 'long, ""quoted"" ' * 5000 + '"',
            'say "hi"',
            '"open',
            "NA",
            '""',
        ),
        f"ios_log/{timestamp}.csv": make_csv(
            "event,battery,memory",
            "launch,0.2,1",
            "Launch,0.6225,3e4",
            ",NaN,",
            "battery_min,0.9,5",
        ),
        f"power_state/{timestamp}.csv": make_csv(
            "event", "Locked", "locked", '"Saver, on"', "", "Screen turned on"
        ),
        f"proximity/{timestamp}.csv": make_csv("event", ""),
        f"reachability/{timestamp}.csv": make_csv("event", "wifi", "WiFi"),
        f"survey_timings/{timestamp}.csv": make_csv(
            "question id", "User hit submit", "q1"
        ),
        f"survey_timings/new/{timestamp}.csv": make_csv(
            "question id,event", "User hit submit,expired", ",submitted"
        ),
        f"survey_timings/{timestamp}.csv.gz": gzip.compress(
            make_csv("event", "notified"), mtime=0
        ),
        f"bluetooth/{timestamp}.csv": make_csv(
            "hashed MAC,RSSI", "a,-40", "b,-40.5", ",99999999999"
        ),
        f"wifi/{timestamp}.csv": make_csv(
            "hashed MAC,frequency,RSSI", "a,2412,-40", "a,,+3"
        ),
        f"calls/{timestamp}.csv": make_csv(
            "hashed phone number,call type,duration in seconds",
            "a,Incoming Call,10",
            ",Incoming Call,x",
            "b,Missed Call,0",
        ),
        f"texts/{timestamp}.csv": make_csv(
            "hashed phone number,sent vs received,message length",
            "a,sent SMS,10",
            "b,sent MMS,MMS",
            "a,draft,3",
        ),
        f"identifiers/{timestamp}.csv": make_csv(
            "model,os_version,device_os", '"Fone 9,2",12.10,NA', ",,"
        ),
        f"gps/{timestamp}.csv": b"",
        f"gps/{timestamp}.csv.lock": None,
        f"gps/{timestamp}.csv.gz": None,
        "gps/2024-11-03 06_00_00.csv": None,
        "gps/2024-02-30 06_00_00.csv": None,
        f"devicemotion/{timestamp}.csv": None,
        f"audio_recordings/_survey/{timestamp}.mp4.lock": None,
        "survey_answers/2024-03-06 01_00_00.csv": None,
        f"Gps/{timestamp}.csv": None,
    }
    return {f"phone/raw/phone1/{path}": content for path, content in files.items()} | {
        f"phone/raw/phone2/accelerometer/{timestamp}.csv": motion_csv
    }


def _wrist_files() -> dict[str, bytes | None]:
    preamble = [
        "Device,watch",
        "",
        "2024-03-08 09:00:00:000,1,1,1,1,1,1",
        *["Setting,1"] * 97,
    ]
    samples = [
        "2024-03-08 10:00:00:05,0.01,-0.98,0.12,35,0,29.5",
        "2024-03-10 02:30:00:000, 1,NaN,,x,0.5,30,surplus",
        "",
        "2024-11-03 01:30:00:1,1",
        "2024-03-08 10:00:00,1,1,1,1,1,1",
        "page lost",
    ]
    export = "\r\n".join([*preamble, *samples]).encode()
    timestamp = "2024-03-12 09-00-00"

    def make_record(date, time, rate, hand) -> dict:
        return {
            "date_watch": date,
            "time_watch_new": time,
            "watch_sampling_new": rate,
            "hand_watch_new": hand,
        }

    records = [
        {**make_record("2024-03-08", "14:30", "030", 1), "watch_sampling_old": None},
        make_record("2024-03-08", "", "", "2"),
        {
            "date_watch": "2024-03-10",
            "time_watch_new": "02:30",
            "watch_sampling_new": 2,
        },
        make_record("2024-03-10", "03:30", 1, -1),
        make_record("2024-11-03", "01:30", 1, None),
        *(
            make_record("2024-03-09", "10:00", rate, 1)
            for rate in ["-5", 30.0, "30 Hz", True, 2**31, [], {}, " 3"]
        ),
        *(
            make_record(date, time, 1, 1)
            for date, time in [
                ("", ""),
                (20240309, ""),
                ("2024-03-09", "9:00"),
                ("2024-03-09", "24:00"),
            ]
        ),
    ]
    columns = {
        key: {str(index): row[key] for index, row in enumerate(records) if key in row}
        for key in records[0]
    }
    return {
        f"actigraphy/raw/id_a_left wrist_x_012345_{timestamp}.csv": export,
        "actigraphy/raw/old/id___0_1_2024-11-03 01-30-00.csv.gz": gzip.compress(
            export, mtime=0
        ),
        "actigraphy/raw/id__2_2024-13-12 09-00-00.csv.gz": gzip.compress(
            export, mtime=0
        )[:-1],
        f"actigraphy/raw/id__3_{timestamp}.csv": b"too short\n",
        f"actigraphy/raw/idé__4_{timestamp}.csv": export,
        f"actigraphy/raw/id_5_{timestamp}.csv": export,
        "surveys/raw/records.json": json.dumps(records, indent=2).encode("utf-8-sig"),
        "surveys/raw/columns.json": json.dumps(columns).encode(),
        "surveys/raw/lacks_a_key.json": json.dumps(records[1:]).encode(),
        "surveys/raw/cut_off.json": json.dumps(records).encode()[:-1],
        "surveys/raw/trailing_text.json": json.dumps(records).encode() + b"]",
        "surveys/raw/two_documents.json": json.dumps(records).encode() + b", [1",
        "surveys/raw/single_quotes.json": json.dumps(records)
        .replace('"', "'")
        .encode(),
        "surveys/raw/records.txt": json.dumps(records).encode(),
        "surveys/raw/none.json": b"[]",
        "surveys/raw/null.json": None,
    }


def _image_files() -> dict[str, bytes | None]:
    visit_tags = {
        "study_date": "20240310",
        "study_time": "150000.5",
        "patient_name": "Zoë^A, B",
        "patient_age": "034Y",
    }
    series_tags = {
        **visit_tags,
        "series_description": "SMS_REST1",
        "series_number": "5",
        "repetition_time": "800",
    }
    private_sequence = encode_undefined_length_sequence(
        0x00411001, "UN", encode_element(0x00200013, None, b"77")
    )
    valid_dicom = make_dicom(
        **series_tags,
        instance_number="3",
        image_rows=104,
        pixel_spacing="2.0\\2.4",
        echo_time=" 3.05e1",
        extra=private_sequence,
    )
    files = {
        "v1/scan5/1.dcm": valid_dicom,
        "v1/scan5/2.dcm": make_dicom(
            IMPLICIT_VR_SYNTAX,
            **series_tags,
            instance_number="4",
            echo_time="n/a",
            pixel_spacing="",
        ),
        "v1/3.dcm": make_dicom(
            **visit_tags,
            series_description="T1_RMS",
            series_number="6",
            instance_number="",
            accession_number="",
        ),
        "v1/4.dcm": make_dicom(
            **visit_tags, series_description="localizer", series_number="1"
        ),
        "v2/1.dcm": make_dicom(
            study_date="20241103",
            study_time="053000",
            series_description="ASL",
            series_number="2",
        ),
        "v2/cut_in_pixels.dcm": valid_dicom[:-4],
        "v2/cut_in_sequence.dcm": valid_dicom[:-36],
        "v2/cut_in_value.dcm": valid_dicom[:171],
        "v2/big_endian.dcm": make_dicom("1.2.840.10008.1.2.2", **series_tags),
        "v2/text.dcm": b"transfer failed",
        "v2/null.dcm": None,
        "v2/upper.DCM": valid_dicom,
        "loose.dcm": valid_dicom,
    }
    return {f"mri/raw/{path}": content for path, content in files.items()}


def _session_files(subject: str) -> dict[str, None]:
    names_by_folder = {
        "mri_behav/raw": [
            "x_240310_V2_run1_GO.v2.mat",
            "again/x_240310_V1_run1_GO.v2.mat",
            "x_690101_V1_run1_OLD.mat",
            "x_241103__run1_.mat",
            "x_240230_V1_run1_GO.mat",
            "x_240310_V1_GO.mat",
            "x_240310_V1_run1_GO.MAT",
        ],
        "mri_eye/raw": [
            "eyeTracking/x_240310_V1.mov",
            "eyeTracking/x_240310_V1.edf",
            "eyeTracking/deep/x_240310_V2_run1_REST_eye.edf",
            "eyeTracking/x_240310_V1_run1_rest_eye.mov",
            "eyeTracking/x_240312_V3_run1_REST_eye.edf",
            "eyeTracking/x_241310_V3.mov",
            "calibration/x_240310_V1.mov",
        ],
        "physio/raw": [
            "x_240310_V1.acq",
            "x_240310_V2_b.acq",
            "x_240310_V2_c.acq",
            "x_240310.acq",
            "x_24031_V1.acq",
        ],
        "onsite_interview/raw": [
            *(
                f"{subject}_240310/{name}"
                for name in [
                    "a.MP4.lock",
                    "b.c.mp4.lock",
                    "c.mp4",
                    "d.lock",
                    "sub/e.mp4.lock",
                ]
            ),
            f"{subject}_late_MS1/a.wav.lock",
            f"{subject}/a.wav.lock",
            "240311_room_MS2/a.time_codes.lock",
            "visit_MAR52024_clinical_session/a.wav.lock",
            "visit_mar122024_clinical_session/a.wav.lock",
            "visit_Feb302024_clinical_session/a.wav.lock",
            "visit_Xyz122024_clinical_session/a.wav.lock",
            "some_folder/a.wav.lock",
            "loose.wav.lock",
        ],
    }
    return {
        f"{folder}/{name}": None
        for folder, names in names_by_folder.items()
        for name in names
    }
