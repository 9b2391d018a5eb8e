"""Stream names, file extensions and event labels for phone app uploads."""

# Streams summarized by line count, mapped to the count column name.
COUNTED_STREAMS = {
    "accelerometer": "data_points",
    "gyro": "data_points",
    "magnetometer": "data_points",
    "app_log": "events",
}

# Streams summarized by file count, mapped to the count column name. Their files are never opened.
FILENAME_ONLY_STREAMS = {
    "gps": "hours",
    "devicemotion": "hours",
    "audio_recordings": "recordings",
    "survey_answers": "surveys",
}

# Maps Android and iOS power events to output column names.
POWER_LABELS = {
    "Device Idle (Doze) state change signal received; device in idle state.": "idle",
    "Device Idle (Doze) state change signal received; device not in idle state.": "not_idle",
    "Device shut down signal received": "shutdown",
    "Power connected": "power_connected",
    "Power disconnected": "power_disconnected",
    "Screen turned off": "screen_off",
    "Screen turned on": "screen_on",
    "Charging": "charging",
    "Full": "full",
    "Locked": "locked",
    "Unlocked": "unlocked",
    "Unplugged": "unplugged",
}

# Older app versions write these markers to the question id field instead of logging a survey event.
SURVEY_MARKERS = {
    "Survey first rendered and displayed to user": "notified",
    "User hit submit": "submitted",
}

# Streams summarized by count per label, mapped to the labels that always get a column.
LABELLED_STREAMS = {
    "power_state": list(POWER_LABELS.values()),
    "survey_timings": list(SURVEY_MARKERS.values()),
    "proximity": ["NearUser", "NotNearUser"],
    "reachability": ["cellular", "unreachable", "wifi"],
    "ios_log": [],
}

CALL_TYPES = {
    "incoming": "Incoming Call",
    "outgoing": "Outgoing Call",
    "missed": "Missed Call",
}

RADIO_STREAMS = ["bluetooth", "wifi"]

ROW_STREAMS = [
    *COUNTED_STREAMS,
    *LABELLED_STREAMS,
    *RADIO_STREAMS,
    "calls",
    "texts",
    "identifiers",
]

# Accepted file extensions per stream. A .lock file is encrypted.
EXTENSIONS = {
    **{stream: [".csv", ".csv.gz"] for stream in ROW_STREAMS},
    "survey_timings": [".csv"],
    "gps": [".csv", ".csv.lock"],
    "devicemotion": [".csv", ".csv.lock"],
    "audio_recordings": [".wav", ".mp4", ".wav.lock", ".mp4.lock"],
    "survey_answers": [".csv"],
}

SUPPORTED_STREAMS = list(EXTENSIONS)

# The identifiers and reachability streams are reported only when explicitly selected.
DEFAULT_STREAMS = [
    stream
    for stream in SUPPORTED_STREAMS
    if stream not in ("identifiers", "reachability")
]
