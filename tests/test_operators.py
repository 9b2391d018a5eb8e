"""Test the generic operators against hand-computed cases and brute-force implementations."""

import datetime
import itertools
import random
import statistics

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studydays.keys import SUBJECT
from studydays.operators.binning import BinSpec, bin_counts, missingness, resample
from studydays.operators.calendar import append_empty_days, fill_missing_days, localize
from studydays.operators.components import component_roots
from studydays.operators.intervals import (
    join_events_to_intervals,
    find_cross_owner_overlaps,
)
from studydays.operators.ordered import find_bursts, with_next_value
from studydays.operators.pivot import pivot_labels
from studydays.operators.summaries import (
    daily_rollup,
    daily_series,
    row_count,
    seconds_series,
    summarize_stream,
)
from studydays.quality.jobs import daily_volume_outliers
from studydays.quality.outliers import clipping_passes
from tests.support import assert_same_rows, utc_datetime, tuples

START = utc_datetime("2024-03-08")


def after(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


@pytest.fixture
def events(spark):
    def build(*times):
        rows = [
            ("A", "s", utc_datetime(time) if isinstance(time, str) else time)
            for time in times
        ]
        return spark.createDataFrame(rows, "study string, subject string, ts timestamp")

    return build


@pytest.fixture
def consents(spark):
    return spark.createDataFrame(
        [("A", "s", START.date())], "study string, subject string, consent_date date"
    )


def test_daily_series_across_spring_dst_transition(events, consents):
    samples = localize(
        events(
            "2024-03-07 15:00",
            "2024-03-09 04:59:59.1",
            "2024-03-09 04:59:59.9",
            "2024-03-10 06:59:59",
            "2024-03-10 07:00",
        )
    )
    days = [
        (0, 4, "-0500", 1),
        (1, 5, "-0500", 2),
        (2, None, None, None),
        (3, 7, "-0500", 1),
        (3, 7, "-0400", 1),
    ]
    expected = [("A", "s", *day) for day in days]
    assert_same_rows(daily_series(samples, consents, SUBJECT, row_count("n")), expected)
    assert_same_rows(
        daily_rollup(
            seconds_series(samples, consents, SUBJECT, row_count("n")), SUBJECT
        ),
        expected,
    )


def test_repeated_dst_hour_is_dropped_unless_requested(events, consents):
    samples = events("2024-11-03 05:30", "2024-11-03 06:30")
    assert localize(samples).count() == 0
    seconds_df = seconds_series(
        localize(samples, keep_repeated_hour=True), consents, SUBJECT, row_count("n")
    )
    assert_same_rows(
        seconds_df,
        [("A", "s", 241, 7, "01:30:00", offset, 1) for offset in ("-0400", "-0500")],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("abcdef"), st.integers(-3, 9), st.just(1)),
        min_size=4,
        max_size=25,
    )
)
def test_both_gap_filling_methods_add_exactly_the_missing_days(spark, rows):
    missing = {
        (key, day) for key, last_day, _ in rows for day in range(1, last_day)
    } - {row[:2] for row in rows}
    expected = [*rows, *((*gap, None) for gap in missing)]
    df = spark.createDataFrame(rows, "key string, day int, n int")
    assert_same_rows(
        fill_missing_days(fill_missing_days(df, ["key"]), ["key"]), expected
    )
    assert_same_rows(append_empty_days(df, ["key"]), expected)


def test_summarize_stream_accepts_timestamp_ntz(spark):
    df = spark.sql("SELECT 1 AS id, TIMESTAMP_NTZ '2024-10-06 02:15:00' AS logged")
    daily_df = summarize_stream(
        df,
        ["id"],
        "logged",
        row_count("n"),
        datetime.date(2024, 10, 5),
        input_tz="Asia/Tokyo",
    )
    assert tuples(daily_df) == [(1, 1, 6, "-0400", 1)]


def test_missingness_is_percentage_of_empty_bins_in_dense_series(events):
    samples = events(
        "2024-03-08 15:05:00",
        "2024-03-08 15:05:59.9",
        "2024-03-08 15:50",
        "2024-03-08 18:00",
    )
    bin_stats = (
        resample(samples, SUBJECT)
        .groupBy("frequency")
        .agg(F.count("*"), F.count_if(F.col("n_rows") == 0), F.sum("n_rows"))
    )
    counts = {frequency: tuple(stats) for frequency, *stats in tuples(bin_stats)}
    assert [counts[name] for name in ("seconds", "minutes", "hours", "years")] == [
        (10_501, 10_497, 4),
        (176, 173, 4),
        (4, 2, 4),
        (1, 0, 4),
    ]
    percentages = missingness(samples, SUBJECT).drop(*SUBJECT).first().asDict()
    assert percentages == {
        frequency: round(100 * empty / total, 3)
        for frequency, (total, empty, _) in counts.items()
    }


def test_missingness_preserves_frequency_order_and_excludes_seconds_in_repeated_dst_hour(
    events,
):
    df = missingness(
        events("2024-11-03 05:30", "2024-11-03 06:30"),
        SUBJECT,
        BinSpec(("hours", "seconds")),
    )
    assert df.columns[2:] == ["hours", "seconds"] and tuples(df) == [
        ("A", "s", 0.0, None)
    ]


def test_hour_bins_align_to_local_time_with_half_hour_utc_offset(events):
    counts = bin_counts(
        events("2024-03-08 18:29", "2024-03-08 18:31"),
        SUBJECT,
        bins=BinSpec(("hours", "days"), "Asia/Kolkata"),
    )
    starts = [
        ("hours", "2024-03-08 17:30"),
        ("hours", "2024-03-08 18:30"),
        ("days", "2024-03-07 18:30"),
        ("days", "2024-03-08 18:30"),
    ]
    assert_same_rows(
        counts,
        [("A", "s", frequency, utc_datetime(start), 1) for frequency, start in starts],
    )


@pytest.mark.parametrize(
    "options",
    [{"frequencies": ["fortnights"]}, {"frequencies": []}, {"anchor": "next"}],
)
def test_bin_spec_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        BinSpec(**options)


def test_pivot_orders_columns_and_resolves_name_collisions(spark):
    rows = [
        (1, "b.c", 2),
        (1, "Near", 1),
        (1, "near", 4),
        (1, "zz", 5),
        (2, "day", 3),
        (3, None, 9),
        (4, None, None),
    ]
    wide_df = pivot_labels(
        spark.createDataFrame(rows, "day int, label string, n bigint"),
        ["day"],
        ["near", "far"],
    )
    assert wide_df.columns == ["day", "near", "far", "Near_2", "b.c", "day_2", "zz"]
    assert_same_rows(
        wide_df,
        [(1, 4, 0, 1, 2, 0, 5), (2, 0, 0, 0, 0, 3, 0), (3, *[0] * 6), (4, *[None] * 6)],
    )


def test_pivot_keeps_every_label_or_raises_above_max_columns(spark):
    counts = spark.range(600).selectExpr(
        "1 AS day", "format_string('label%03d', id) AS label", "id AS n"
    )
    assert pivot_labels(counts, ["day"]).first().asDict() == {"day": 1} | {
        f"label{n:03d}": n for n in range(600)
    }
    with pytest.raises(ValueError, match="599 labels"):
        pivot_labels(counts, ["day"], max_columns=599)


def test_with_next_value_crosses_bucket_boundaries(spark):
    positions = sorted(random.Random(1).sample(range(400), 120))
    df = spark.createDataFrame(
        [(key, position) for key in "ab" for position in positions],
        "key string, at int",
    )
    actual = with_next_value(df, ["key"], "at", F.floor(F.col("at") / 8), F.col("at"))
    assert_same_rows(
        actual,
        [
            (key, *pair)
            for key in "ab"
            for pair in itertools.pairwise([*positions, None])
        ],
    )


def test_bursts_cross_hour_boundaries(events):
    rng = random.Random(2)
    continuous_seconds = range(0, 3 * 3600, 5)
    boundary_seconds = [
        hour * 3600 + rng.randrange(-24, 24) / 2
        for hour in range(4, 200)
        for _ in range(4)
    ]
    seconds = sorted([*continuous_seconds, *boundary_seconds])
    bursts = [[seconds[0]]]
    for previous, second in itertools.pairwise(seconds):
        if second - previous > 5:
            bursts.append([])
        bursts[-1].append(second)
    expected = [
        ("A", "s", after(burst[0]), after(burst[-1]), len(set(burst)), len(burst))
        for burst in bursts
    ]
    assert_same_rows(find_bursts(events(*map(after, seconds)), SUBJECT, 5), expected)


INTERVAL_SCHEMA = (
    "resource string, owner string, id int, start timestamp, end timestamp"
)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice("xy"),
            rng.choice("aaabc"),
            index,
            after(start),
            after(start + rng.choice([0, 600, 1200, 20_000])),
        )
        for index, start in enumerate(rng.choices(range(0, 60_000, 600), k=200))
    ]
    pairs = itertools.combinations(rows, 2)
    expected = [
        (a[2], b[2])
        for a, b in pairs
        if a[0] == b[0] and a[1] != b[1] and max(a[3], b[3]) <= min(a[4], b[4])
    ]
    actual = find_cross_owner_overlaps(
        spark.createDataFrame(rows, INTERVAL_SCHEMA), "resource", ["owner"]
    )
    assert_same_rows(
        actual.select(
            F.least("earlier.id", "later.id"), F.greatest("earlier.id", "later.id")
        ),
        expected,
    )


def test_duplicate_intervals_with_same_owner_are_not_paired(spark):
    owner = F.when(F.col("id") == 0, "other").otherwise("copied")
    intervals = spark.range(100_001).withColumns(
        {
            "resource": F.lit("x"),
            "owner": owner,
            "start": F.lit(START),
            "end": F.lit(START),
        }
    )
    assert (
        find_cross_owner_overlaps(intervals, "resource", ["owner"]).count() == 100_000
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (-3, -2),
        (-2, -1),
        (-1, -3),
        (-9, -9),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 2000)),
        (-2, -3),
        (-1, -3),
    ]
    assert_same_rows(
        component_roots(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_large_outlier_does_not_mask_smaller_outlier():
    counts = [10] * 15 + [11] * 15 + [100, 100_000]
    for scale in (1, 10**12):
        passes = clipping_passes(
            pa.array([[], [scale * count for count in counts], [5], counts[:-1]])
        )
        assert passes.to_pylist() == [
            [],
            [None] * 30 + [2, 1],
            [None],
            [None] * 30 + [1],
        ]


def test_count_at_exactly_three_standard_deviations_is_not_an_outlier():
    counts = [1, 7, *[4] * 17]
    assert statistics.stdev(counts) == 1 and clipping_passes(
        pa.array([counts])
    ).to_pylist() == [[None] * 19]


@pytest.mark.parametrize("span_seconds", [1, 7, 1000])
def test_interval_join_matches_brute_force(spark, span_seconds):
    rng = random.Random(span_seconds)
    event_rows = [(rng.choice("ab"), rng.randrange(-60, 60)) for _ in range(200)]
    bounds = [
        (rng.choice("ab"), rng.randrange(-60, 60), rng.randrange(-60, 60))
        for _ in range(60)
    ]
    events = spark.createDataFrame(event_rows, "key string, at long").withColumn(
        "ts", F.timestamp_seconds("at")
    )
    intervals = spark.createDataFrame(
        [*bounds, ("a", 0, None)], "key string, low long, high long"
    )
    intervals = intervals.withColumns(
        {"since": F.timestamp_seconds("low"), "until": F.timestamp_seconds("high")}
    )
    actual = join_events_to_intervals(
        events, intervals, ["key"], "since", "until", span_seconds
    )
    expected = [
        (*row, time)
        for key, time in event_rows
        for row in bounds
        if row[0] == key and row[1] < time < row[2]
    ]
    assert_same_rows(actual.select("key", "low", "high", "at"), expected)
