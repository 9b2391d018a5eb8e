"""Test the physical plan properties that jobs depend on to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from studydays.consent import jobs as consent
from studydays.consent.register import get_consent_dates
from studydays.coverage import jobs as coverage
from studydays.operators.calendar import with_study_day
from studydays.phone import jobs as phone
from studydays.quality import jobs as quality


@pytest.fixture
def plan_of(spark, configure, sample_dir, capsys):
    def explain(job) -> str:
        job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_second_bins_need_only_the_shuffle_shared_by_all_frequencies(
    spark, sample_dir, configure, capsys
):
    bins = coverage.time_bins(spark, sample_dir)
    bins.collect()
    bins.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|Broadcast|Join", plan)
    assert plan.count("phone_motion.parquet") == plan.count("ReusedExchange") == 1
    seconds_plan = plan[: plan.index("phone_motion.parquet")]
    assert (
        seconds_plan.count("Exchange") == 1
        and "Aggregate" in seconds_plan.partition("Exchange")[2]
    )


def test_timestamps_are_parsed_once_and_columns_are_pruned(plan_of):
    plan = plan_of(phone.phone_power_state_daily)
    assert plan.count("RLIKE(utc_time") == 1
    assert "EqualTo(stream,power_state)" in plan
    assert (
        "struct<study:string,subject:string,stream:string,utc_time:string,event:string>"
        in plan
    )


def test_row_counts_validate_timestamps_once_and_parse_only_hours(plan_of):
    plan = plan_of(phone.phone_app_log_daily)
    first_stage = plan[: plan.index("phone_events.parquet")].rpartition("Exchange")[2]
    assert (
        first_stage.partition("FileScan")[0].count("RLIKE(") == 1
        and "timestamp" not in first_stage
    )
    assert "EqualTo(stream,app_log)" in plan
    assert "struct<study:string,subject:string,stream:string,utc_time:string>" in plan


def test_skew_join_is_used_when_consents_are_too_large_to_broadcast(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).withColumns(
        {"study": F.lit("A"), "subject": F.least("id", F.lit(999)).cast("string")}
    )
    consents = get_consent_dates(
        skewed_df.withColumns({"line_no": F.col("id"), "consent": F.lit("2024-01-01")})
    )
    joined_df = with_study_day(
        skewed_df.withColumn(
            "local_date", F.date_from_unix_date(F.col("id").cast("int"))
        ),
        consents,
    )
    assert len(joined_df.collect()) == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_file_counts_read_only_the_path_column(plan_of):
    assert "ReadSchema: struct<path:string>" in plan_of(phone.phone_file_counts_daily)


def test_lowest_coverage_subjects_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", plan_of(coverage.lowest_coverage_subjects)
    )


@pytest.mark.parametrize(
    "job",
    [phone.phone_radio_daily, phone.phone_radio_seconds],
    ids=lambda job: job.__name__,
)
def test_radio_scans_are_partially_aggregated_before_shuffle(plan_of, job):
    plan = plan_of(job)
    assert "Expand" not in plan
    assert (
        "partial_collect_set"
        in plan[: plan.index("phone_scans.parquet")].rpartition("Exchange")[2]
    )


@pytest.mark.parametrize(
    "job", [coverage.approx_upload_delay, phone.phone_label_pivot_daily]
)
def test_low_cardinality_keys_are_salted(plan_of, job):
    assert re.search(
        r"Exchange hashpartitioning\((study#\d+, )?stream#\d+, lane#", plan_of(job)
    )
