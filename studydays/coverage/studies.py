"""Study-level coverage. Cumulative windows over a study run on one row per date or week, not on subject-level rows.

``hourly_counts`` arguments have the format returned by ``sources.tables.count_by_time_bucket``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studydays.coverage.subjects import DAYS_PER_WEEK
from studydays.keys import SUBJECT
from studydays.operators.calendar import fill_missing_days, localize
from studydays.operators.summaries import per_study_day, row_count, summarize


def compute_retention(hourly_counts: DataFrame, consents: DataFrame) -> DataFrame:
    """Count subjects per week since consent: ``enrolled``, ``active``, and ``retained`` (active that week or later)."""
    daily_counts = per_study_day(
        hourly_counts, consents, SUBJECT, {"n": F.sum("n")}
    ).where(F.col("day") >= 1)
    study_week = F.ceil(F.col("day") / DAYS_PER_WEEK).cast("int").alias("study_week")
    subject_weeks = (
        daily_counts.repartition(*SUBJECT).groupBy(*SUBJECT, study_week).count()
    )
    is_last_week = F.col("study_week") == F.max("study_week").over(
        Window.partitionBy(*SUBJECT)
    )
    measures = {
        "active": F.count("*"),
        "leaving": F.count_if("is_last"),
        "subject_days": F.sum("count"),
    }
    weekly_counts = summarize(
        subject_weeks.withColumn("is_last", is_last_week),
        ["study", "study_week"],
        measures,
    )

    filled_weeks = fill_missing_days(weekly_counts, ["study"], day="study_week").fillna(
        0, list(measures)
    )
    retained = F.sum("leaving").over(
        Window.partitionBy("study").orderBy(F.desc("study_week"))
    )
    enrolled_counts = summarize(consents, ["study"], row_count("enrolled"))
    retention_rate = (F.col("retained") / F.col("enrolled")).alias("retention")
    study_weeks = filled_weeks.withColumn("retained", retained).join(
        enrolled_counts, "study"
    )
    return study_weeks.select(
        "study",
        "study_week",
        "enrolled",
        "active",
        "retained",
        retention_rate,
        "subject_days",
    )


def find_least_covered_subjects(
    hourly_counts: DataFrame, consents: DataFrame, n_days: int = 30, limit: int = 10
) -> DataFrame:
    """Return each study's subjects with the fewest covered days in their first ``n_days``, even those with no data.

    Spark applies the limit on ``place`` in each task before the shuffle, avoiding a full sort of a large study.
    """
    daily_counts = per_study_day(
        hourly_counts, consents, SUBJECT, {"n": F.sum("n")}
    ).where(F.col("day").between(1, n_days))
    measures = {"covered_days": F.count("*").cast("int"), "n_rows": F.sum("n")}
    coverage = consents.join(
        summarize(daily_counts, SUBJECT, measures), SUBJECT, "left"
    ).fillna(0, list(measures))
    rank = F.row_number().over(
        Window.partitionBy("study").orderBy(*measures, "subject")
    )
    return coverage.select(*SUBJECT, rank.alias("place"), *measures).where(
        F.col("place") <= limit
    )


def detect_outages(
    hourly_counts: DataFrame, min_expected: int = 5, drop_factor: int = 5
) -> DataFrame:
    """Find dates on which at most ``1 / drop_factor`` of a study's expected subjects sent data.

    A subject is expected from their first to their last date with data. The expected count is derived from a running
    sum of arrivals minus departures, which avoids exploding each subject's date range.
    """
    subject_dates = (
        localize(hourly_counts, keep_repeated_hour=True)
        .select(*SUBJECT, "local_date")
        .distinct()
    )
    subject_window = Window.partitionBy(*SUBJECT).orderBy("local_date")
    flagged_dates = subject_dates.withColumns(
        {
            "arrives": F.lag("local_date").over(subject_window).isNull(),
            "departs": F.lead("local_date").over(subject_window).isNull(),
        }
    )
    measures = {
        "reporting": F.count("*"),
        "arrivals": F.count_if("arrives"),
        "departures": F.count_if("departs"),
    }
    study_window = Window.partitionBy("study").orderBy("local_date")
    running_totals = summarize(
        flagged_dates, ["study", "local_date"], measures
    ).withColumns(
        {
            "remaining": F.sum(F.col("arrivals") - F.col("departures")).over(
                study_window
            ),
            "dates_until_next": F.coalesce(
                F.datediff(F.lead("local_date").over(study_window), "local_date"),
                F.lit(1),
            ),
        }
    )
    filled_dates = running_totals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("dates_until_next") - 1))
    )
    has_rows = (F.col("step") == 0).cast("int")
    daily_counts = filled_dates.select(
        "study",
        F.date_add("local_date", "step").alias("local_date"),
        (F.col("remaining") + has_rows * F.col("departures")).alias("expected"),
        (has_rows * F.col("reporting")).alias("reporting"),
    )
    return daily_counts.where(
        (F.col("expected") >= min_expected)
        & (F.col("reporting") * drop_factor <= F.col("expected"))
    )
