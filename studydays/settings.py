"""Configuration for a reporting run."""

from collections.abc import Sequence
from dataclasses import dataclass
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame

from studydays.functions.clock import NEW_YORK, UTC
from studydays.keys import DAILY, PER_SECOND_KEY, SUBJECT
from studydays.operators.calendar import localize
from studydays.sinks.reports import ReportNaming
from studydays.sources.manifest import ArchiveSelection


@dataclass(frozen=True)
class Settings:
    """Input selection and output options for a reporting run.

    Attributes:
        selection: The studies, subjects, data types and phone streams to include.
        day_from: The first study day to write. Defaults to the first day of each series.
        day_to: The last study day to write. Defaults to the last day of each series.
        input_tz: The time zone of phone and scanner timestamps.
        site_tz: The time zone of watches, forms, and dates in session filenames.
        output_tz: The time zone that defines study day boundaries.
        per_zone: Report each archive zone separately in ``processed`` folders instead of in one shared folder.
        per_second: Write one row per second that has data instead of one per day.
        keep_repeated_hour: Keep events in the hour that repeats when DST ends in the output time zone.
        radio_headers: Additional Bluetooth and Wi-Fi file columns to compute distinct counts for.
        identifier_headers: Additional identifier file columns to list.
        all_fields: Report every column found in the headers of radio and identifier files.
        consent_zone: The archive zone that contains consent sheets and the folders of enrolled subjects.
        tag: A label included in this run's report filenames.
    """

    selection: ArchiveSelection = ArchiveSelection()
    day_from: int | None = None
    day_to: int | None = None
    input_tz: str = UTC
    site_tz: str = NEW_YORK
    output_tz: str = NEW_YORK
    per_zone: bool = False
    per_second: bool = False
    keep_repeated_hour: bool = False
    radio_headers: Sequence[str] = ()
    identifier_headers: Sequence[str] = ()
    all_fields: bool = False
    consent_zone: str = "GENERAL"
    tag: str = ReportNaming.tag

    def __post_init__(self) -> None:
        for zone in (self.input_tz, self.site_tz, self.output_tz):
            try:
                ZoneInfo(zone)
            except ZoneInfoNotFoundError:
                raise ValueError(f"Unknown time zone: {zone}") from None
        if None not in (self.day_from, self.day_to) and self.day_from > self.day_to:
            raise ValueError("day_from must not be after day_to")

    @property
    def owner(self) -> list[str]:
        """The key columns that identify a report's subject, including the archive zone if ``per_zone`` is set."""
        return ["zone", *SUBJECT] if self.per_zone else SUBJECT

    @property
    def slot(self) -> list[str]:
        """The time bucket columns used to group events into report rows."""
        return PER_SECOND_KEY if self.per_second else DAILY

    @property
    def naming(self) -> ReportNaming:
        return ReportNaming(
            "seconds" if self.per_second else "daily",
            self.tag,
            self.day_from,
            self.day_to,
        )

    def localize(self, events: DataFrame) -> DataFrame:
        return localize(events, self.output_tz, self.keep_repeated_hour)
