"""Key columns that identify subjects, series and time slots throughout the library."""

# Subject IDs are not unique across studies, so subjects always use a composite key.
SUBJECT = ["study", "subject"]
STREAM_KEY = [*SUBJECT, "stream"]

# Time slot keys, added by ``operators.calendar.localize``. The UTC offset is part of the daily
# key, so a day with a DST transition can have two rows.
DAILY = ["local_date", "offset_sec"]
PER_SECOND_KEY = [*DAILY, "second_of_day"]
