"""Test that sketch-based estimates stay within their stated error bounds."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from studydays.coverage import estimates, jobs
from studydays.sql_specs import load_sql_spec
from tests.support import assert_same_rows, run_sql, tuples


def test_distinct_radio_counts_are_exact_for_small_groups(spark, data_dir):
    exact_sql = f"""
        SELECT study, stream, coalesce(month, 'all'), count(*), count(DISTINCT hashed_mac)
        FROM phone_scans
        JOIN (SELECT *, strftime(local_date, '%Y-%m') AS month FROM ({load_sql_spec("phone_times")})) USING (utc_time)
        WHERE hashed_mac <> ''
        GROUP BY study, stream, ROLLUP (month)
    """
    assert_same_rows(
        jobs.approx_distinct_radios(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_occupied_bin_counts_are_exact_for_small_groups(spark, data_dir):
    exact_sql = f"""
        SELECT study, subject, frequency,
            max(bin) - min(bin) + 1 AS span, count(DISTINCT bin) AS n, 100 * (1 - n / span)
        FROM (
            SELECT *, unnest(['seconds', 'minutes']) AS frequency, floor(epoch(ts) / unnest([1, 60]))::BIGINT AS bin
            FROM ({load_sql_spec("device_rows")})
        )
        GROUP BY study, subject, frequency
    """
    assert_same_rows(
        jobs.approx_missingness(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_large_group_estimates_are_within_tolerance_and_invariant_to_duplicates_and_order(
    spark,
):
    columns = {name: F.lit("x") for name in ("study", "subject", "stream")}
    events = spark.range(300_000).withColumns(
        {
            **columns,
            "ts": F.timestamp_seconds(F.col("id") * 20),
            "hashed_mac": F.hex("id"),
        }
    )

    def compute_estimates(df) -> list[int]:
        radios = (
            estimates.estimate_distinct_radios(df)
            .where(F.col("period") == "all")
            .first()
            .radios
        )
        return [
            radios,
            *(
                row.occupied_bins
                for row in estimates.estimate_missingness(df)
                .orderBy("frequency")
                .collect()
            ),
        ]

    baseline = compute_estimates(events.coalesce(1))
    assert baseline == pytest.approx([300_000, 100_000, 300_000], rel=0.05)
    assert compute_estimates(events.union(events).repartition(7)) == baseline


def test_upload_delay_percentiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT study, stream, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
        FROM phone_motion JOIN ({load_sql_spec("phone_times")}) USING (utc_time) ORDER BY delay
    """
    delays_by_group = defaultdict(list)
    for study, stream, delay in tuples(run_sql(data_dir, exact_sql)):
        delays_by_group[study, stream].append(delay)
    rows = tuples(jobs.approx_upload_delay(spark, data_dir))
    assert {row[:2] for row in rows} == set(delays_by_group)
    for study, stream, count, *quantiles, maximum in rows:
        delays = delays_by_group[study, stream]
        assert (count, maximum) == (len(delays), delays[-1])
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            rank_lo = bisect.bisect_left(delays, value)
            rank_hi = bisect.bisect_right(delays, value)
            assert (
                rank_lo < rank_hi
                and rank_lo / count <= probability + 0.005
                and rank_hi / count >= probability - 0.005
            )
