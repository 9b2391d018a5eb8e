"""Strict parsing of dates and times, and time-zone arithmetic.

Nothing here depends on the session's time zone. The parsers return the wall-clock time as if it
were UTC, or null unless the text matches the expected format exactly and is a valid date or time.
Use ``local_to_utc`` to interpret the result in its source time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
NEW_YORK = "America/New_York"

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Patterns for the part after the hour in phone and wrist device timestamps.
PHONE_TIME_SUFFIX_PATTERN = r":[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
WRIST_TIME_SUFFIX_PATTERN = r":[0-5]\d:[0-5]\d:\d{1,6}"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# A zone suffix triples the cost of a cast and is unnecessary in a UTC session. No other zone has a zero offset on
# both of these dates. Spark evaluates this once, during query planning.
_SESSION_IS_UTC = " AND ".join(
    f"timestamp('{day}') = timestamp('{day}T0:0:0Z')"
    for day in ("1800-01-01", "2024-07-01")
)


def matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column) -> Column:
    """Parse a date such as ``2024-03-08``."""
    return F.when(matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def parse_phone_time(text: Column) -> Column:
    """Parse a timestamp such as ``2024-03-08T10:00:00``, with up to six optional fractional digits."""
    return _parse_timestamp(
        text, rf"{_DATE_PATTERN}T\d\d{PHONE_TIME_SUFFIX_PATTERN}", text
    )


def parse_wrist_time(text: Column) -> Column:
    """Parse a timestamp such as ``2024-03-08 10:00:00:050``, treating the last colon as a decimal point."""
    return _parse_timestamp(
        text,
        rf"{_DATE_PATTERN} \d\d{WRIST_TIME_SUFFIX_PATTERN}",
        F.overlay(text, F.lit("."), 20),
    )


def parse_form_time(date: Column, time: Column) -> Column:
    """Parse a timestamp from a date such as ``2024-03-08`` and a time such as ``14:30``."""
    text = F.concat(date, F.lit(" "), time, F.lit(":00"))
    return _parse_timestamp(text, rf"{_DATE_PATTERN} \d\d:\d\d:00", text)


def parse_filename_timestamp(text: Column, separator: str) -> Column:
    """Parse a file name timestamp such as ``2024-03-08 10_00_00``, with ``separator`` in place of the colons."""
    pattern = rf"({_DATE_PATTERN} \d\d){separator}(\d\d){separator}(\d\d)"
    return _parse_timestamp(text, pattern, F.regexp_replace(text, pattern, "$1:$2:$3"))


def parse_scanner_time(date: Column, time: Column) -> Column:
    """Parse a date and time such as ``20240308`` and ``100000``, with up to six optional fractional digits."""
    text = F.concat(date, F.lit(" "), time)
    pattern = r"((?!0000)\d{4})(\d\d)(\d\d) (\d\d)(\d\d)(\d\d(?:\.\d{1,6})?)"
    return _parse_timestamp(
        text, pattern, F.regexp_replace(text, pattern, "$1-$2-$3 $4:$5:$6")
    )


def parse_short_date(text: Column) -> Column:
    """Parse a date such as ``240308`` as a midnight timestamp. Years 69 to 99 map to the 1900s."""
    century = F.when(text >= "69", "19").otherwise("20")
    pattern = r"(\d\d)(\d\d)(\d\d)"
    return _parse_timestamp(
        text,
        pattern,
        F.concat(century, F.regexp_replace(text, pattern, "$1-$2-$3 00:00:00")),
    )


def parse_month_name_date(text: Column) -> Column:
    """Parse a date such as ``Mar082024`` or ``MAR82024`` as a midnight timestamp."""
    month = F.array_position(F.lit(_MONTHS), F.lower(F.substring(text, 1, 3)))
    pattern = r"[A-Za-z]{3}(\d\d?)((?!0000)\d{4})"
    day, year = (F.regexp_extract(text, pattern, group) for group in (1, 2))
    return _parse_timestamp(
        text, pattern, F.format_string("%s-%s-%s 00:00:00", year, month, day)
    )


def _parse_timestamp(text: Column, pattern: str, iso_text: Column) -> Column:
    utc_text = F.when(F.expr(_SESSION_IS_UTC), iso_text).otherwise(
        F.concat(iso_text, F.lit("Z"))
    )
    return F.when(matches_pattern(text, pattern), utc_text.try_cast("timestamp"))


def local_to_utc(local_time: Column, zone: str) -> Column:
    """Convert local time in ``zone`` to UTC. Ambiguous times use the earlier instant; nonexistent times shift forward."""
    return local_time if zone == UTC else F.to_utc_timestamp(local_time, zone)


def local_epoch_seconds(instant: Column, zone: str) -> Column:
    """Return the whole seconds from 1970-01-01 00:00 to the instant's local time in ``zone``."""
    return F.unix_seconds(
        instant if zone == UTC else F.from_utc_timestamp(instant, zone)
    )


def offset_seconds(instant: Column, zone: str) -> Column:
    return (local_epoch_seconds(instant, zone) - F.unix_seconds(instant)).cast("int")


def local_date(instant: Column, zone: str) -> Column:
    return F.date_from_unix_date(
        F.floor(local_epoch_seconds(instant, zone) / SECONDS_PER_DAY).cast("int")
    )


def start_of_day(date: Column, zone: str) -> Column:
    """Return the instant at which ``date`` begins in ``zone``."""
    return local_to_utc(
        F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY), zone
    )


def epoch_bin(instant: Column, bin_seconds: int) -> Column:
    """Return the index of the ``bin_seconds``-wide bin containing the instant, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bin_seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def is_ambiguous_local_time(instant: Column, zone: str) -> Column:
    """Check whether the instant's local time occurs twice because clocks go back. True for both occurrences.

    If clocks go back by ``shift`` within a day of the instant, its local time is ambiguous exactly
    when the transition lies within ``shift`` of it. This also holds for half-hour transitions.
    """
    if zone == UTC:
        return F.lit(False)

    def offset_decrease_within(seconds: Column | int) -> Column:
        epoch_seconds = F.unix_seconds(instant)
        before = F.timestamp_seconds(epoch_seconds - seconds)
        after = F.timestamp_seconds(epoch_seconds + seconds)
        return (
            local_epoch_seconds(before, zone)
            - local_epoch_seconds(after, zone)
            + 2 * seconds
        )

    shift = offset_decrease_within(SECONDS_PER_DAY)
    return (shift > 0) & (offset_decrease_within(shift) > 0)


def format_offset(seconds: Column) -> Column:
    """Format a UTC offset in seconds as signed ``HHMM``, such as ``-0500``."""
    abs_seconds = F.abs(seconds)
    sign = F.when(seconds < 0, "-").otherwise("+")
    return F.concat(
        sign,
        _pad_two_digits(abs_seconds / SECONDS_PER_HOUR),
        _pad_two_digits(abs_seconds % SECONDS_PER_HOUR / SECONDS_PER_MINUTE),
    )


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:MM:SS``."""
    hours = _pad_two_digits(seconds / SECONDS_PER_HOUR)
    minutes = _pad_two_digits(seconds % SECONDS_PER_HOUR / SECONDS_PER_MINUTE)
    return F.concat(
        hours,
        F.lit(":"),
        minutes,
        F.lit(":"),
        _pad_two_digits(seconds % SECONDS_PER_MINUTE),
    )


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(F.floor(number).cast("string"), 2, "0")
