"""A synthetic archive large enough to measure how much of it a job scans."""

import random

UPLOAD_PATH_TEMPLATE = "GENERAL/{}/phone/raw/p/{}/2024-03-{:02d} 17_00_00.csv"
SUBJECTS = [f"{study}/s{number}" for study in "AB" for number in range(10)]


def make_skewed_files() -> dict[str, bytes]:
    """Generate files for two studies, with gyro uploads making up nearly all bytes. Subject s9 has no consent."""
    rng = random.Random(0)
    consent_csv = "Subject ID,Consent" + "".join(
        f"\ns{number},2024-03-01" for number in range(9)
    )
    files = {
        f"GENERAL/{study}/{study}_metadata.csv": consent_csv.encode() for study in "AB"
    }
    for subject in SUBJECTS:
        for stream, day in [
            ("accelerometer", 8),
            *(("gyro", day) for day in range(1, 31)),
        ]:
            payload = rng.randbytes(15_000).hex()
            files[UPLOAD_PATH_TEMPLATE.format(subject, stream, day)] = (
                f"UTC time,x\n2024-03-{day:02d}T17:00:00,{payload}".encode()
            )
        files[f"GENERAL/{subject}/actigraphy/raw/a__1_2024-03-12 09-00-00.csv"] = (
            b"\n" * 100 + b"2024-03-08 10:00:00:0"
        )
    return files
