"""Extraction and validation of watch-swap forms from the JSON exports of all questionnaires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.functions.clock import NEW_YORK
from studydays.functions.text import null_if_empty
from studydays.keys import SUBJECT
from studydays.operators.calendar import label_slots
from studydays.operators.frames import join_lookup
from studydays.operators.summaries import summarize
from studydays.settings import Settings
from studydays.sinks.reports import report_rows
from studydays.sources.json_blocks import DOCUMENT_FIELD, json_reader
from studydays.sources.manifest import select_data_files, path_segment
from studydays.sources.rejects import (
    SummaryResult,
    filter_valid_rows,
    filter_by_sources,
    rejected,
)
from studydays.sources.text_files import read_blocks
from studydays.workspace import materialize

# The keys that identify a questionnaire as a watch-swap form, and its report category.
REQUIRED_KEYS = [
    "date_watch",
    "time_watch_new",
    "watch_sampling_new",
    "watch_sampling_old",
    "hand_watch_new",
]
CATEGORY = "watchSwap"

_FILE_COLUMNS = ["path", "zone", *SUBJECT]
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json() -> Column:
    return F.col("file_name").endswith(".json")


def scan_forms(archive: DataFrame, site_tz: str = NEW_YORK) -> DataFrame:
    """Return one row per form record, with its timestamp ``ts`` and its ``frequency`` and ``hand`` settings.

    A blank time defaults to midnight and a blank setting to 0. Invalid records get a ``reason``. A file that is
    malformed JSON or a different questionnaire yields a single row with a ``reason``. Each file is parsed as many
    small documents, so it can exceed a task's memory, but it is still accepted or rejected as a whole.
    """
    blocks = read_blocks(
        select_data_files(archive, "surveys").where(is_json()),
        _FILE_COLUMNS,
        json_reader(),
        DOCUMENT_FIELD,
    )
    return _validate_forms(
        blocks.selectExpr(
            *_FILE_COLUMNS, "document AS text", "first_line AS first_record"
        ),
        site_tz,
    )


def scan_stored_forms(contents: DataFrame, site_tz: str) -> DataFrame:
    """Parse forms like ``scan_forms``, from documents already read by the archive job."""
    documents = filter_by_sources(contents, "surveys").select(
        *SUBJECT, "first_record", "file", "document"
    )
    renamed = documents.withColumnsRenamed({"file": "path", "document": "text"})
    return _validate_forms(renamed.withColumn("zone", path_segment("zone")), site_tz)


def _validate_forms(documents: DataFrame, site_tz: str) -> DataFrame:
    records = materialize(
        _assemble_records(_flatten_documents(documents)), "form-records"
    )
    file_measures = {
        "is_json": F.min("parses"),
        "is_form": F.least(
            F.min("parses"), *(F.max(f"has_{key}") for key in REQUIRED_KEYS)
        ),
        "first": F.min(F.struct("record")),
    }
    flagged = join_lookup(
        records, summarize(records, ["path"], file_measures), ["path"]
    ).withColumns(
        {
            "ts": clock.local_to_utc(
                clock.parse_form_time(F.col("date"), F.col("time")), site_tz
            ),
            "is_first": F.col("record").eqNullSafe(F.col("first.record")),
        }
    )
    reason = (
        F.when(~F.col("is_json"), "bad_json")
        .when(~F.col("is_form"), "missing_keys")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("frequency").isNull() | F.col("hand").isNull(), "bad_value")
    )
    line = F.when(F.col("is_form"), F.concat(F.lit("record "), "record"))
    output_df = flagged.where(F.col("is_form") | F.col("is_first"))
    return output_df.select(
        *_FILE_COLUMNS,
        "ts",
        "frequency",
        "hand",
        reason.alias("reason"),
        line.alias("line"),
    )


def _assemble_records(key_values: DataFrame) -> DataFrame:
    """Pivot key-value rows into one row per record, flagging which required keys are present."""
    text = null_if_empty(F.col("value").try_cast("string"))
    value_type = F.schema_of_variant("value")
    is_integer = (value_type == "BIGINT") | (
        (value_type == "STRING") & text.rlike(r"\A\d+\z")
    )
    typed_df = key_values.withColumns(
        {"text": text, "integer": F.when(is_integer, text.try_cast("int"))}
    )

    def get_value(key: str, column: str) -> Column:
        return F.max(F.when(F.col("key") == key, F.col(column)))

    def get_setting(key: str) -> Column:
        return F.when(get_value(key, "text").isNull(), 0).otherwise(
            get_value(key, "integer")
        )

    fields = {
        "date": get_value("date_watch", "text"),
        "time": F.coalesce(get_value("time_watch_new", "text"), F.lit("00:00")),
        "frequency": get_setting("watch_sampling_new"),
        "hand": get_setting("hand_watch_new"),
        **{f"has_{key}": F.count_if(F.col("key") == key) > 0 for key in REQUIRED_KEYS},
        "parses": F.min("is_json"),
    }
    return summarize(typed_df, [*_FILE_COLUMNS, "record"], fields)


def _flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten record-oriented arrays and column-oriented objects into ``record``, ``key`` and ``value``.

    Documents are parsed one level at a time. If parsed as a single variant, each value would carry all of its file's keys.
    """
    # The parser stops after the first complete value, so append a sentinel element to detect trailing content.
    with_sentinel = F.from_json(
        F.concat(F.lit("["), "text", F.lit(",0]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    flagged = documents.withColumns(
        {
            "is_json": F.size(with_sentinel).eqNullSafe(2),
            "by_column": F.col("text").rlike(r"\A\s*\{"),
        }
    )
    column_entries = F.map_entries(F.from_json("text", "map<string,string>"))
    first_record = F.col("first_record")
    record_entries = F.transform(
        F.from_json("text", "array<string>"),
        lambda record, index: F.struct(
            (first_record + index).cast("string").alias("key"), record.alias("value")
        ),
    )
    is_columnar = F.col("by_column")
    file_cols = [*_FILE_COLUMNS, "is_json", "by_column"]
    outer_entries = F.when(
        F.col("is_json"), F.when(is_columnar, column_entries).otherwise(record_entries)
    )
    members = flagged.select(
        *file_cols, F.inline_outer(outer_entries).alias("outer_key", "member")
    )
    inner_map = F.from_json("member", "map<string,variant>")
    key_values = members.select(
        *file_cols, "outer_key", F.explode_outer(inner_map).alias("inner_key", "value")
    )
    outer_key = F.col("outer_key")
    inner_key = F.col("inner_key")
    record = F.when(is_columnar, inner_key).otherwise(outer_key)
    key = F.when(is_columnar & inner_key.isNotNull(), outer_key).otherwise(inner_key)
    return key_values.select(
        *file_cols, record.alias("record"), key.alias("key"), "value"
    )


def watch_swap_findings(contents: DataFrame, settings: Settings) -> SummaryResult:
    """Compute the mean ``frequency`` and ``hand`` of the valid records in each time slot."""
    records = scan_stored_forms(contents, settings.site_tz)
    means = {name: F.avg(name) for name in ("frequency", "hand")}
    summary = summarize(
        settings.localize(filter_valid_rows(records)),
        [*settings.owner, *settings.slot],
        means,
    )
    return SummaryResult(
        report_rows(label_slots(summary), "surveys", F.lit(CATEGORY), list(means)),
        rejected(records),
    )
