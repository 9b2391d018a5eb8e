"""Write one sorted, gap-filled CSV report per series in a standard layout.

Summaries with different schemas are first converted to *report rows*, which store column names in ``columns`` and
values in ``cells`` as string arrays. This lets reports of all data types be unioned and written in a single shuffle.

The data may contain thousands of labels but only a few per row, so they are stored sparsely in ``label_cells``. The
distinct labels of each series are collected once, and rows are densified only when they are formatted as CSV lines.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studydays import storage
from studydays.functions.numbers import round_half_even
from studydays.functions.text import (
    camel_case,
    csv_line,
    make_names_unique,
    lookup,
    title_case,
)
from studydays.keys import PER_SECOND_KEY, SUBJECT
from studydays.operators.calendar import in_day_range
from studydays.operators.frames import join_lookup, union_sources
from studydays.sinks.files import (
    remove_written_files,
    sanitize_filename,
    set_aside,
    write_files,
)
from studydays.sources.folders import list_folders
from studydays.workspace import ObservedMetrics, task_count

# The columns that every report starts with. reftime is always empty.
STANDARD_COLUMNS = [
    "reftime",
    "day",
    "timeofday",
    "weekday",
    "study",
    "subject",
    "datatype",
    "category",
    "UTC_offset",
]

# The schema of report rows, excluding the columns that identify the subject.
ROW_SCHEMA = (
    "datatype string, category string, day int, weekday int, timeofday string, UTC_offset string, file string, "
    "columns array<string>, cells array<string>, "
    "label_cells array<struct<label: string, title: string, cell: string>>, labels_at int, absent string"
)

# The header has a null day, so it sorts first.
LINE_ORDER = ["day", "timeofday", "UTC_offset", "line"]

_ROWS_PER_TASK = 200_000
_FILES_PER_TASK = 2_000
_LINES_PER_BATCH = 1_000
_REPORT_METADATA_COLUMNS = [
    "day_from",
    "day_to",
    "first_day",
    "last_day",
    "n_rows",
    "empty_days",
]
_DIMENSION_COLUMNS = {
    "zone",
    "file",
    *SUBJECT,
    *PER_SECOND_KEY,
    "day",
    "weekday",
    "timeofday",
    "UTC_offset",
}
_DAY_RANGE_SUFFIX = r"-day-?\d+to-?\d+(~\d+)?\.csv\z"


@dataclass(frozen=True)
class ReportNaming:
    """The parts of a report's file name other than the series key. The day bounds also filter its rows."""

    period: str = "daily"
    tag: str = "summary"
    day_from: int | None = None
    day_to: int | None = None


def report_rows(
    summary_df: DataFrame, datatype: str, category: Column, measures: Sequence[str]
) -> DataFrame:
    """Convert a summary with a fixed list of measure columns to report rows."""
    return _to_report_rows(
        summary_df,
        datatype,
        category,
        F.lit(list(measures)),
        F.array(*_format_cells(summary_df, measures)),
    )


def labelled_report_rows(
    summary_df: DataFrame,
    datatype: str,
    always: Column,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    absent: int | None = 0,
    titles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert a summary with a ``category`` and a ``counts`` map to report rows with one column per label.

    The ``always`` labels come first, followed by the series' other labels in sorted order, so a report does not
    depend on the other subjects in the run. The ``before`` and ``after`` measures precede and follow the counts.
    A label with the same name as an ``after`` measure is added to it. ``titles`` renames some of the other labels.
    """
    counts = F.col("counts")
    matching_counts = {name: counts[name] for name in after}
    summary_df = summary_df.withColumns(
        {
            name: F.coalesce(round_half_even(F.col(name) + n), name, n)
            for name, n in matching_counts.items()
        }
    )
    required_cells = F.transform(
        always, lambda label: F.coalesce(counts[label], F.lit(absent)).cast("string")
    )
    columns = F.concat(F.lit(list(before)), always, F.lit(list(after)))
    cells = F.concat(
        F.array(*_format_cells(summary_df, before)),
        required_cells,
        F.array(*_format_cells(summary_df, after)),
    )

    def to_label_cell(entry: Column) -> Column:
        label = entry["key"]
        title = F.coalesce(lookup(label, titles), label) if titles else label
        return F.struct(
            label.alias("label"),
            title.alias("title"),
            entry["value"].cast("string").alias("cell"),
        )

    fixed_labels = F.concat(always, F.lit(list(after))).cast("array<string>")
    dynamic_counts = F.map_filter(
        counts, lambda label, _: ~F.array_contains(fixed_labels, label)
    )
    sparse_cols = (
        F.transform(F.map_entries(dynamic_counts), to_label_cell).alias("label_cells"),
        (len(before) + F.size(always)).alias("labels_at"),
        F.lit(absent).cast("string").alias("absent"),
    )
    return _to_report_rows(
        summary_df,
        datatype,
        F.col("category"),
        columns.cast("array<string>"),
        cells,
        *sparse_cols,
    )


def _to_report_rows(
    summary_df: DataFrame,
    datatype: str,
    category: Column,
    columns: Column,
    cells: Column,
    *extra_cols: Column,
) -> DataFrame:
    return summary_df.select(
        *(name for name in summary_df.columns if name in _DIMENSION_COLUMNS),
        F.lit(datatype).alias("datatype"),
        category.alias("category"),
        columns.alias("columns"),
        cells.alias("cells"),
        *extra_cols,
    )


def stored_cells() -> Column:
    """Return the ``title`` and ``cell`` of each measure stored in a labelled report row, in no particular order."""
    titles_sql = "concat(columns, coalesce(label_cells.title, array()))"
    cells_sql = "concat(cells, coalesce(label_cells.cell, array()))"
    return F.arrays_zip(
        F.expr(titles_sql).alias("title"), F.expr(cells_sql).alias("cell")
    )


def densify_rows(rows: DataFrame) -> DataFrame:
    """Expand each report row's ``columns`` and ``cells`` to include all ``labels`` of its series."""
    return (
        _with_labels(rows, _build_label_dictionary(rows))
        if "label_cells" in rows.columns
        else rows
    )


def _build_label_dictionary(rows: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``labels`` and their titles for each series that has any."""
    series_key = series_columns(rows)
    exploded_df = rows.select(*series_key, F.inline("label_cells"))
    return exploded_df.groupBy(*series_key).agg(
        F.expr("sort_array(collect_set(struct(label, title))) AS labels")
    )


def _with_labels(rows: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Densify labelled rows. Reports that cannot have labels, such as high-volume motion streams, bypass the join."""
    joined_df = join_lookup(
        rows.where("labels_at IS NOT NULL"), labels_df, series_columns(rows), "left"
    )
    series_labels_sql = "map_from_arrays(labels.label, labels.title)"
    row_labels_sql = "map_from_arrays(label_cells.label, label_cells.cell)"
    cells_sql = f"map_values(map_zip_with({series_labels_sql}, {row_labels_sql}, (label, title, cell) -> coalesce(cell, absent)))"
    dense_df = joined_df.withColumns(
        {
            "columns": _splice_label_values("columns", "labels.title"),
            "cells": _splice_label_values("cells", cells_sql),
        }
    )
    return union_sources([rows.where("labels_at IS NULL"), dense_df])


def _splice_label_values(array_col: str, label_values_sql: str) -> Column:
    parts_sql = f"slice({array_col}, 1, labels_at), {label_values_sql}, slice({array_col}, labels_at + 1, size({array_col}))"
    return F.expr(f"if(labels IS NULL, {array_col}, concat({parts_sql}))")


def _format_cells(summary_df: DataFrame, measures: Sequence[str]) -> list[Column]:
    dtypes = dict(summary_df.dtypes)
    return [
        (
            _format_plain_decimal(F.col(name))
            if dtypes[name] == "double"
            else F.col(name).cast("string")
        )
        for name in measures
    ]


def _format_plain_decimal(value: Column) -> Column:
    """Format a double, avoiding the scientific notation that Spark uses for ten million and above."""
    decimal_str = F.regexp_replace(
        value.try_cast("decimal(38,10)").cast("string"), r"(?<=\d)0+\z", ""
    )
    return F.coalesce(F.when(F.abs(value) >= 1e7, decimal_str), value.cast("string"))


def cell(name: str, data_type: str) -> Column:
    """Extract a named cell from a report row as a typed column, or null if it is empty or missing."""
    raw_value = F.get("cells", (F.array_position("columns", name) - 1).cast("int"))
    return F.when(raw_value != "", raw_value).cast(data_type).alias(name)


def series_columns(rows: DataFrame) -> list[str]:
    """Return the key columns that identify a report. Rows with a ``zone`` are reported per zone."""
    return [
        *(["zone"] if "zone" in rows.columns else []),
        *SUBJECT,
        "datatype",
        "category",
    ]


def report_lines(rows: DataFrame, naming: ReportNaming = ReportNaming()) -> DataFrame:
    """Build every CSV ``line`` of every report, unsorted. Use ``LINE_ORDER`` to sort within a series.

    Missing days are filled before the day bounds apply, and a series with no rows in range keeps its header.
    ``rows`` is read several times, so it should be materialized.
    """
    series_key = series_columns(rows)
    metadata_df = _build_report_metadata(rows, naming)
    if "label_cells" in rows.columns:
        labels_df = _build_label_dictionary(rows)
        rows = _with_labels(rows, labels_df)
        metadata_df = metadata_df.join(labels_df, series_key, "left").withColumn(
            "columns", _splice_label_values("columns", "labels.title")
        )
    formatted_cols = {
        name: F.col(name).cast("string") if name in rows.columns else F.lit("")
        for name in STANDARD_COLUMNS
    }
    formatted_cols.update(
        datatype=camel_case(F.col("datatype")), category=camel_case(F.col("category"))
    )
    report_type = F.concat_ws(
        "_",
        formatted_cols["datatype"],
        formatted_cols["category"],
        F.lit(naming.tag),
        F.lit(naming.period),
    )
    stem = F.concat_ws("-", *SUBJECT, report_type)
    data_lines_df = rows.where(in_day_range(naming.day_from, naming.day_to)).select(
        *series_key,
        stem.alias("stem"),
        "day",
        *(formatted_cols[name].alias(name) for name in ("timeofday", "UTC_offset")),
        csv_line(F.concat(F.array(*formatted_cols.values()), "cells")).alias("line"),
    )

    cols_after_day = [
        formatted_cols[name] if name in series_key else F.lit("")
        for name in STANDARD_COLUMNS[2:]
    ]
    empty_day_cells = F.concat(
        F.array(*cols_after_day), F.array_repeat(F.lit(""), F.size("columns"))
    )
    titles = make_names_unique(F.concat(F.lit(STANDARD_COLUMNS), "columns"))
    metadata_df = metadata_df.withColumns(
        {"stem": stem, "blanks": csv_line(empty_day_cells), "titles": titles}
    )
    folder_parts = (
        ["zone", *SUBJECT, "datatype", F.lit("processed")]
        if "zone" in series_key
        else []
    )
    suffix = F.concat(F.lit("-day"), "day_from", F.lit("to"), "day_to", F.lit(".csv"))
    is_header = F.col("day").isNull()
    header_line = csv_line(F.col("titles"))
    empty_day_line = F.concat_ws(",", formatted_cols["reftime"], "day", "blanks")
    header_and_gap_lines_df = metadata_df.withColumn(
        "day", F.explode(F.array_prepend("empty", F.lit(None).cast("int")))
    ).select(
        *series_key,
        "stem",
        "day",
        F.when(is_header, header_line).otherwise(empty_day_line).alias("line"),
        F.when(
            is_header,
            F.concat_ws("/", *folder_parts, sanitize_filename(F.col("stem"), suffix)),
        ).alias("path"),
        F.when(
            is_header,
            F.struct(
                *series_key,
                F.concat("stem", suffix).alias("wanted_name"),
                *_REPORT_METADATA_COLUMNS,
            ),
        ).alias("about"),
    )
    return header_and_gap_lines_df.unionByName(data_lines_df, allowMissingColumns=True)


def _build_report_metadata(rows: DataFrame, naming: ReportNaming) -> DataFrame:
    """Compute each series' ``columns``, ``empty`` days within the bounds, day range and row counts."""
    series_stats_df = rows.groupBy(*series_columns(rows)).agg(
        *(
            F.first(name).alias(name)
            for name in ("columns", "labels_at")
            if name in rows.columns
        ),
        F.collect_set("day").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_if(in_day_range(naming.day_from, naming.day_to)).alias("observed_rows"),
    )
    start = F.greatest(F.lit(1), F.lit(naming.day_from))
    end = F.least("last_day", F.lit(naming.day_to))
    missing_days = F.when(
        start <= end, F.array_except(F.sequence(start, end), "days")
    ).otherwise(F.array())
    return series_stats_df.withColumn("empty", missing_days).withColumns(
        {
            "day_from": F.coalesce(
                F.lit(naming.day_from), F.least("first_day", F.lit(1))
            ),
            "day_to": F.coalesce(F.lit(naming.day_to), "last_day"),
            "n_rows": F.col("observed_rows") + F.size("empty"),
            "empty_days": F.size("empty").cast("long"),
        }
    )


class ReportFolder:
    """The output folder of one run, which may write the same series more than once.

    A report is outdated if its replacement has a different day range in its file name. It is deleted if this run
    wrote it, and otherwise moved to ``.superseded``. Cleanup happens only after the replacement is written, so an
    interrupted run never leaves a series without a report. ``n_renamed`` counts the files renamed in the last write.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path
        self.n_renamed = 0
        self._existed = storage.exists(spark, path)
        self._written: list[DataFrame] = []

    def write(
        self, rows: DataFrame, naming: ReportNaming = ReportNaming()
    ) -> DataFrame:
        """Write one report per series, replacing any previous one, and return one row per file.

        ``rows`` should be materialized. Rows with a ``zone`` go to ``<zone>/<study>/<subject>/<datatype>/processed``,
        others directly into the folder. ``file_name`` is the name written; see ``get_renamed_files`` for when it
        differs from ``wanted_name``.
        """
        return self.write_lines(report_lines(rows, naming), naming, rows.count())

    def write_lines(
        self, lines_df: DataFrame, naming: ReportNaming, n_rows: int
    ) -> DataFrame:
        """Like ``write``, but take the output of ``report_lines`` and a known row count.

        Formatting is distributed across all tasks, as is sorting for per-second reports. The task that writes a file
        only orders its days and streams them out, so no report has to fit in memory.
        """
        series_key = series_columns(lines_df)
        # A hash as the leading sort key avoids most string comparisons between series.
        lines_df = lines_df.withColumns(
            {"hash": _name_hash(F.col("stem")), "n_lines": F.lit(1)}
        )
        sort_cols = LINE_ORDER
        if naming.period == "seconds":
            lines_df = _batch_lines(lines_df, ["hash", *series_key, "day"])
            sort_cols = ["day", "bundle"]
        n_tasks = task_count(self._spark, n_rows, _ROWS_PER_TASK)
        sorted_df = lines_df.repartition(n_tasks, "hash").sortWithinPartitions(
            "hash", *series_key, *sort_cols
        )
        metrics = ObservedMetrics(
            n_renamed=F.expr("sum(int(substring_index(path, '/', -1) != wanted_name))")
        )
        written_df, self.n_renamed = (
            write_files(sorted_df, self.path, metrics),
            metrics["n_renamed"],
        )
        if self._written:
            remove_written_files(
                _find_outdated_reports(
                    union_sources(self._written).select("path"), written_df
                ),
                self.path,
            )
        if self._existed:
            folders_df = written_df.select(
                F.regexp_replace("path", r"[^/]*\z", "").alias("path")
            ).distinct()
            set_aside(
                _find_outdated_reports(list_folders(folders_df, self.path), written_df),
                self.path,
            )
        self._written.append(written_df)
        return written_df

    def find(self, sources_df: DataFrame, naming: ReportNaming) -> DataFrame:
        """Return the ``path`` of every per-zone report for the given sources, matching on name only.

        Each source has a ``zone``, a subject, a ``datatype`` and a ``stream``. A blank stream matches any category.
        """
        path = F.col("path")
        report_dir = F.concat_ws("/", "zone", *SUBJECT, "datatype", F.lit("processed/"))
        existing_df = list_folders(
            sources_df.select(report_dir.alias("path")).distinct(), self.path
        )
        candidates_df = existing_df.where(path.rlike(_DAY_RANGE_SUFFIX)).join(
            sources_df, F.regexp_replace(path, r"[^/]*\z", "") == report_dir
        )
        prefix = F.concat(
            report_dir,
            F.concat_ws("-", *SUBJECT, camel_case(F.col("datatype"))),
            F.lit("_"),
        )
        parsed_category = F.substring_index(
            F.substr(path, F.length(prefix) + 1), "_", 1
        )
        category = F.when(F.col("stream") != "", camel_case(F.col("stream"))).otherwise(
            parsed_category
        )
        expected_stem = F.concat(
            prefix, category, F.lit(f"_{naming.tag}_{naming.period}")
        )
        return candidates_df.where(
            F.regexp_replace(path, _DAY_RANGE_SUFFIX, "") == expected_stem
        ).select("path")


def write_reports(
    rows: DataFrame, output_dir: str, naming: ReportNaming = ReportNaming()
) -> DataFrame:
    """Write reports as a standalone run; see ``ReportFolder.write``."""
    return ReportFolder(rows.sparkSession, output_dir).write(rows, naming)


def get_renamed_files(written_df: DataFrame) -> DataFrame:
    """Return the files that had to be renamed, with the requested name in ``line`` and the cause in ``reason``."""
    is_collision = F.col("file_name").rlike(r"~\d+\.csv\z") & (
        sanitize_filename(F.col("line"), F.lit("")) == F.col("line")
    )
    renamed_df = written_df.where(
        F.col("file_name") != F.col("wanted_name")
    ).withColumnRenamed("wanted_name", "line")
    return renamed_df.withColumn(
        "reason", F.when(is_collision, "name_taken").otherwise("impossible_name")
    )


def _name_hash(stem: Column) -> Column:
    """Hash a file stem so that series whose names may collide go to the same task, which can detect the collision."""
    return F.xxhash64(
        F.replace(F.replace(stem, F.lit("%2F"), F.lit("/")), F.lit("%00"), F.lit("\0"))
    )


def _batch_lines(lines_df: DataFrame, day: Sequence[str]) -> DataFrame:
    """Concatenate each day's sorted lines into batches of bounded size, one row per batch."""
    numbered_df = lines_df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*day).orderBy(*LINE_ORDER))
    )
    return numbered_df.groupBy(
        *day, F.ceil(F.col("position") / _LINES_PER_BATCH).alias("bundle")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "line")))["line"], "\n"
        ).alias("line"),
        F.count("*").alias("n_lines"),
        *(F.first(name).alias(name) for name in ("path", "about")),
    )


def _find_outdated_reports(existing_df: DataFrame, written_df: DataFrame) -> DataFrame:
    """Return the existing reports that belong to a newly written series but have a different day range."""
    prefix = F.regexp_replace("path", _DAY_RANGE_SUFFIX, "").alias("prefix")
    reports_df = existing_df.where(F.col("path").rlike(_DAY_RANGE_SUFFIX)).select(
        "path", prefix
    )
    return reports_df.join(written_df.select(prefix), "prefix", "left_semi").join(
        written_df, "path", "left_anti"
    )


def write_missingness(
    missingness_df: DataFrame,
    frequencies: Sequence[str],
    output_dir: str,
    tag: str = ReportNaming.tag,
    kind: Sequence[str] = ("stream",),
) -> DataFrame:
    """Write each row of ``binning.missingness`` to ``<study>-<subject>-<Kind>_<tag>.csv``."""
    series_key = [*SUBJECT, *kind]
    extension = F.lit(".csv")
    stem = F.concat_ws(
        "-", *SUBJECT, F.concat(title_case(F.concat_ws("_", *kind)), F.lit(f"_{tag}"))
    )
    values = F.array(
        *(F.col(name).cast("decimal(6,3)").cast("string") for name in frequencies)
    )
    header_and_row = F.posexplode(
        F.array(F.lit(",".join(frequencies)), csv_line(values))
    ).alias("row", "line")
    repartitioned_df = missingness_df.repartition(
        task_count(
            missingness_df.sparkSession, missingness_df.count(), _FILES_PER_TASK
        ),
        _name_hash(stem),
    )
    lines_df = repartitioned_df.select(
        *series_key, header_and_row, F.lit(1).alias("n_lines")
    ).sortWithinPartitions(*series_key, "row")
    file_metadata = F.struct(
        *series_key,
        F.concat(stem, extension).alias("wanted_name"),
        F.lit(1).alias("n_rows"),
    )
    header_cols = {"path": sanitize_filename(stem, extension), "about": file_metadata}
    output_df = lines_df.withColumns(
        {name: F.when(F.col("row") == 0, value) for name, value in header_cols.items()}
    )
    return write_files(output_df, output_dir)
