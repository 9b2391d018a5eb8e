"""Time binning at eight frequencies: counts, dense resampling and the percentage of empty bins.

Second, minute and hour bins use elapsed time, so a DST transition day has 23 or 25 hourly bins.
Coarser bins start at local midnight: weeks on Saturday, quarters aligned to January. Bins have
consecutive indices, so spans and gaps can be computed arithmetically without generating a time grid.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE, NEW_YORK
from studydays.functions.numbers import finite_or_null, round_half_even
from studydays.operators.frames import union_sources
from studydays.operators.ordered import with_next_value
from studydays.operators.summaries import alias_measures, summarize

FREQUENCIES = (
    "seconds",
    "minutes",
    "hours",
    "days",
    "weeks",
    "months",
    "quarters",
    "years",
)

_SECONDS_PER_BIN = {
    "seconds": 1,
    "minutes": SECONDS_PER_MINUTE,
    "hours": SECONDS_PER_HOUR,
}
_DAYS_PER_BIN = {"days": 1, "weeks": 7}
_MONTHS_PER_BIN = {"months": 1, "quarters": 3, "years": 12}
_FIRST_SATURDAY = 2  # 1970-01-03, in days since 1970-01-01
_BINS_PER_CHUNK = 4_096


@dataclass(frozen=True)
class BinSpec:
    """Time binning configuration.

    With ``anchor="previous"``, the first day of a week, month, quarter or year is assigned to the previous
    period, for studies whose periods end on that day.
    """

    frequencies: Sequence[str] = FREQUENCIES
    zone: str = NEW_YORK
    anchor: str = "calendar"

    def __post_init__(self) -> None:
        requested = set(self.frequencies)
        if (
            not requested
            or not requested <= set(FREQUENCIES)
            or len(requested) < len(self.frequencies)
        ):
            raise ValueError(
                f"frequencies must be distinct values out of {FREQUENCIES}"
            )
        if self.anchor not in ("calendar", "previous"):
            raise ValueError("anchor must be 'calendar' or 'previous'")

    def number(self, frequency: str, epoch_seconds: Column, date: Column) -> Column:
        """Return the bin index of a timestamp, given its Unix epoch seconds and local date."""
        if frequency in _SECONDS_PER_BIN:
            return F.floor(
                (epoch_seconds + self._phase(frequency)) / _SECONDS_PER_BIN[frequency]
            )
        if self.anchor == "previous" and frequency != "days":
            date = F.date_sub(date, 1)
        if frequency in _DAYS_PER_BIN:
            return F.floor(
                (F.unix_date(date) - _FIRST_SATURDAY) / _DAYS_PER_BIN[frequency]
            )
        return F.floor(
            (F.year(date) * 12 + F.month(date) - 1) / _MONTHS_PER_BIN[frequency]
        )

    def start(self, frequency: Column, bin_index: Column) -> Column:
        """Return the start timestamp of the bin at ``bin_index``."""
        return F.coalesce(
            *(
                F.when(frequency == name, self._start(name, bin_index))
                for name in self.frequencies
            )
        )

    def _start(self, frequency: str, bin_index: Column) -> Column:
        if frequency in _SECONDS_PER_BIN:
            return F.timestamp_seconds(
                bin_index * _SECONDS_PER_BIN[frequency] - self._phase(frequency)
            )
        if frequency in _DAYS_PER_BIN:
            date = F.date_from_unix_date(
                (bin_index * _DAYS_PER_BIN[frequency] + _FIRST_SATURDAY).cast("int")
            )
        else:
            month = bin_index * _MONTHS_PER_BIN[frequency]
            date = F.make_date(
                F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)
            )
        return clock.start_of_day(date, self.zone)

    def _phase(self, frequency: str) -> Column:
        """Return the shift that aligns hourly bins to local time in zones with a fractional UTC offset, such as India."""
        offset = clock.offset_seconds(
            F.lit("2020-01-01T00:00:00Z").cast("timestamp"), self.zone
        )
        return F.pmod(offset, F.lit(_SECONDS_PER_BIN[frequency]))


def bin_counts(
    events: DataFrame,
    series_keys: Sequence[str],
    columns: Sequence[str] = (),
    bins: BinSpec = BinSpec(),
) -> DataFrame:
    """Count the rows in each non-empty bin as ``n_rows``, and the values of ``columns`` as ``n_<column>``.

    Rows in the repeated hour at the end of DST are excluded from one-second bins only.
    """
    dtypes = dict(events.dtypes)
    counts = {"n_rows": F.count("*")}
    for name in columns:
        counts[f"n_{name}"] = F.count(
            finite_or_null(name) if dtypes[name] in ("float", "double") else name
        )
    bin_start = bins.start(F.col("frequency"), F.col("bin")).alias("bin_start")
    return _count_occupied_bins(events, series_keys, counts, bins).select(
        *series_keys, "frequency", bin_start, *counts
    )


def resample(
    events: DataFrame, series_keys: Sequence[str], bins: BinSpec = BinSpec()
) -> DataFrame:
    """Count rows in every bin from a series' first non-empty bin to its last, filling empty bins with 0.

    Each non-empty bin generates the empty bins that follow it. These ranges are chunked and repartitioned before
    being exploded, so the dense result is never shuffled and a long gap does not cause task skew.
    """
    bin_index = F.col("bin")
    occupied = _count_occupied_bins(events, series_keys, {"n_rows": F.count("*")}, bins)
    ranges = with_next_value(
        occupied,
        [*series_keys, "frequency"],
        "bin",
        F.floor(bin_index / _BINS_PER_CHUNK),
        bin_index,
    )
    range_end = F.coalesce(F.col("next") - 1, bin_index)
    chunks = ranges.withColumn(
        "piece",
        F.explode(
            F.sequence(bin_index, range_end, F.lit(_BINS_PER_CHUNK).cast("long"))
        ),
    )
    # Set the partition count explicitly, or AQE would coalesce these partitions before the explode expands them.
    repartitioned = chunks.repartition(
        int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *series_keys,
        "piece",
    )
    chunk_end = F.least(F.col("piece") + (_BINS_PER_CHUNK - 1), range_end)
    dense = repartitioned.withColumn(
        "position", F.explode(F.sequence("piece", chunk_end))
    )
    return dense.select(
        *series_keys,
        "frequency",
        bins.start(F.col("frequency"), F.col("position")).alias("bin_start"),
        F.when(F.col("position") == bin_index, F.col("n_rows"))
        .otherwise(0)
        .alias("n_rows"),
    )


def _count_occupied_bins(
    events: DataFrame,
    series_keys: Sequence[str],
    counts: dict[str, Column],
    bins: BinSpec,
) -> DataFrame:
    """Aggregate once at the finest elapsed-time frequency needed, then roll up the counts to each frequency.

    One-second bins make up most of the result and are final after the first shuffle, so they skip the rollup.
    """
    finest = next(
        (name for name in _SECONDS_PER_BIN if name in bins.frequencies), "hours"
    )
    base_bin = bins.number(finest, F.unix_seconds("ts"), F.lit(None))
    base_counts = _with_second_and_date(
        summarize(events, [*series_keys, base_bin], {"ts": F.min("ts"), **counts}), bins
    )

    def assign_bins(df: DataFrame, frequencies: Sequence[str]) -> DataFrame:
        bin_structs = (
            F.struct(
                F.lit(name).alias("frequency"), _bin_index(name, bins).alias("bin")
            )
            for name in frequencies
        )
        return df.select(*series_keys, F.inline(F.array(*bin_structs)), *counts).where(
            F.col("bin").isNotNull()
        )

    results = [assign_bins(base_counts, ["seconds"])] if finest == "seconds" else []
    if coarser_frequencies := [name for name in bins.frequencies if name != "seconds"]:
        # Co-locate each date's rows so partial aggregation reduces them before the final shuffle.
        by_date = assign_bins(
            base_counts.repartition(*series_keys, "date"), coarser_frequencies
        )
        results.append(
            summarize(
                by_date,
                [*series_keys, "frequency", "bin"],
                {name: F.sum(name) for name in counts},
            )
        )
    return union_sources(results)


def _with_second_and_date(df: DataFrame, bins: BinSpec) -> DataFrame:
    return df.withColumns(
        {
            "second": F.unix_seconds("ts"),
            "date": clock.local_date(F.col("ts"), bins.zone),
        }
    )


def _bin_index(frequency: str, bins: BinSpec) -> Column:
    index = bins.number(frequency, F.col("second"), F.col("date"))
    return (
        F.when(~clock.is_ambiguous_local_time(F.col("ts"), bins.zone), index)
        if frequency == "seconds"
        else index
    )


def missingness(
    events: DataFrame,
    series_keys: Sequence[str],
    bins: BinSpec = BinSpec(),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Compute the percentage of empty bins between a series' first and last non-empty bins, one column per frequency.

    Each minute's non-empty seconds are encoded as a bitmask, so the result is exact while shuffling only one row
    per minute. The sets collected for hourly and coarser bins are bounded by the series' date range.
    The columns in ``totals`` are summed in the same pass.
    """
    sums = {name: F.sum(name) for name in totals}
    minutes = events.groupBy(
        *series_keys, clock.epoch_bin(F.col("ts"), SECONDS_PER_MINUTE)
    ).agg(
        F.min("ts").alias("ts"),
        F.max(F.unix_seconds("ts")).alias("last_second"),
        F.bit_count(
            F.bit_or(F.expr("shiftleft(1L, int(pmod(unix_seconds(ts), 60)))"))
        ).alias("n_seconds"),
        *alias_measures(sums),
    )

    def percent_empty(frequency: str) -> Column:
        first_bin = last_bin = F.col(frequency)
        if frequency == "seconds":
            last_bin = F.when(first_bin.isNotNull(), F.col("last_second"))
            num_occupied = F.sum(F.when(first_bin.isNotNull(), F.col("n_seconds")))
        else:
            num_occupied = (
                F.count("*")
                if frequency == "minutes"
                else F.size(F.collect_set(first_bin))
            )
        num_bins = F.max(last_bin) - F.min(first_bin) + 1
        return round_half_even(100 * (num_bins - num_occupied) / num_bins)

    binned = _with_second_and_date(minutes, bins).withColumns(
        {name: _bin_index(name, bins) for name in bins.frequencies}
    )
    return summarize(
        binned,
        series_keys,
        sums | {name: percent_empty(name) for name in bins.frequencies},
    )
