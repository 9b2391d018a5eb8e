"""Jobs that write CSV reports from the device tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studydays.consent.register import read_consents
from studydays.functions.text import camel_case
from studydays.keys import DAILY, STREAM_KEY, SUBJECT
from studydays.operators.binning import BinSpec, missingness
from studydays.operators.calendar import (
    append_empty_days,
    localize,
    with_study_calendar,
)
from studydays.operators.frames import single_row, union_sources
from studydays.operators.summaries import row_count, seconds_series, summarize
from studydays.sinks.reports import (
    LINE_ORDER,
    ReportNaming,
    ReportFolder,
    report_lines,
    report_rows,
    series_columns,
    write_missingness,
    write_reports,
)
from studydays.sources.folders import list_folders, with_uri
from studydays.sources.tables import (
    count_by_time_bucket,
    read_events,
    read_hourly_counts,
    read_table,
)
from studydays.sources.text_files import explode_lines, read_text_blocks
from studydays.workspace import materialize, new_folder_path

FIRST_RUN_AT = datetime.datetime(2024, 3, 15, tzinfo=datetime.timezone.utc)


def export_daily_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily reports for the motion streams and the app log, and return all their lines."""
    consents = read_consents(spark, data_dir)
    motion = _daily_rows(
        read_hourly_counts(spark, data_dir, "phone_motion"), consents, "data_points"
    )
    app_log = _daily_rows(
        read_hourly_counts(spark, data_dir, "phone_events", "app_log"),
        consents,
        "events",
    )
    rows = materialize(motion.unionByName(app_log), "report-rows")
    files = write_reports(rows, output_dir or new_folder_path(spark, "reports"))
    series_key = series_columns(rows)
    line_no = F.row_number().over(Window.partitionBy(*series_key).orderBy(*LINE_ORDER))
    lines = (
        report_lines(rows)
        .withColumn("line_no", line_no)
        .join(files.select(*series_key, "file_name"), series_key)
    )
    return lines.select(
        *SUBJECT,
        camel_case(F.col("category")).alias("category"),
        "file_name",
        "line_no",
        "line"
    )


def export_seconds_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a per-second report for each motion stream, and return the report rows."""
    events = localize(read_events(spark, data_dir, "phone_motion"))
    consents = read_consents(spark, data_dir)
    per_second_counts = materialize(
        seconds_series(events, consents, STREAM_KEY, row_count("data_points")),
        "motion-seconds",
    )
    rows = report_rows(per_second_counts, "phone", F.col("stream"), ["data_points"])
    files = write_reports(
        rows,
        output_dir or new_folder_path(spark, "reports"),
        ReportNaming(period="seconds"),
    )
    written_rows = append_empty_days(per_second_counts, STREAM_KEY).join(
        files.withColumnRenamed("category", "stream"), STREAM_KEY
    )
    return written_rows.select(
        *STREAM_KEY,
        "day",
        "timeofday",
        "weekday",
        "UTC_offset",
        "data_points",
        "file_name"
    )


def export_missingness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: BinSpec = BinSpec(),
) -> DataFrame:
    """Write and return, for each motion stream, the percentage of empty bins at each frequency."""
    missingness_df = materialize(
        missingness(read_events(spark, data_dir, "phone_motion"), STREAM_KEY, bins),
        "missingness",
    )
    write_missingness(
        missingness_df,
        bins.frequencies,
        output_dir or new_folder_path(spark, "reports"),
    )
    return missingness_df


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: datetime.datetime = FIRST_RUN_AT,
    stream: str = "accelerometer",
) -> DataFrame:
    """Write reports for the motion data received before ``first_run_at``, then refresh one stream.

    The second run removes any first-run reports that it supersedes. The result is read back from the output folder
    to show each file's totals and which run last wrote it.
    """
    output_dir = output_dir or new_folder_path(spark, "reports")
    motion = read_table(spark, data_dir, "phone_motion")
    consents = read_consents(spark, data_dir)
    folder = ReportFolder(spark, output_dir)
    written_files = []
    for run_number, predicate in enumerate(
        [F.col("received_at") < first_run_at, F.col("stream") == stream], start=1
    ):
        hourly_counts = count_by_time_bucket(motion.where(predicate), STREAM_KEY)
        rows = materialize(
            _daily_rows(hourly_counts, consents, "data_points"), "report-rows"
        )
        written_files.append(folder.write(rows).withColumn("run", F.lit(run_number)))
    writes_by_file = union_sources(written_files).groupBy(
        "path", *SUBJECT, F.col("category").alias("stream"), "file_name"
    )
    current_reports = _count_totals(spark, output_dir).join(
        writes_by_file.agg(F.max("run").alias("written_by")), "path", "left"
    )
    return current_reports.select(
        *STREAM_KEY, "file_name", "written_by", "n_rows", "data_points"
    )


def _daily_rows(
    hourly_counts: DataFrame, consents: DataFrame, measure: str
) -> DataFrame:
    daily_counts = summarize(
        localize(hourly_counts), [*STREAM_KEY, *DAILY], {measure: F.sum("n")}
    )
    return report_rows(
        with_study_calendar(daily_counts, consents), "phone", F.col("stream"), [measure]
    )


def _count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and sum the counts of each report in a folder. A row starts with its day and ends with its count."""
    listing = materialize(list_folders(single_row(spark, path=""), folder), "listing")
    reports = with_uri(listing.where(F.col("path").endswith(".csv")), folder)
    return (
        explode_lines(read_text_blocks(reports, ["path"], header=True))
        .groupBy("path")
        .agg(
            F.count_if(F.col("line").rlike(r"\A,-?\d+,")).alias("n_rows"),
            F.sum(
                F.regexp_extract("line", r",[+-]\d{4},(\d+)\z", 1).try_cast("bigint")
            ).alias("data_points"),
        )
    )
