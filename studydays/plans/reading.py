"""Read the archive job's files, of all data types, in a single pass."""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.functions import clock
from studydays.imaging.dicom import is_image, read_header
from studydays.operators.frames import union_sources
from studydays.phone import uploads
from studydays.phone.reports import (
    get_selected_streams,
    line_detail_columns,
    report_fields,
)
from studydays.phone.streams import COUNTED_STREAMS, ROW_STREAMS, SUPPORTED_STREAMS
from studydays.phone.uploads import TIME_HEADER
from studydays.settings import Settings
from studydays.sources.archive import Archive
from studydays.sources.contents import Batch, Reader, read_as_chunks, exceeds_read_cost
from studydays.sources.json_blocks import DOCUMENT_FIELD, json_reader
from studydays.sources.manifest import (
    get_path_segment,
    is_data_file,
    with_file_columns,
    with_path_columns,
)
from studydays.sources.pieces import chunks_to_blocks
from studydays.sources.rejects import REJECTS, rejected, pre_aggregate
from studydays.sources.text_files import (
    parse_csv_by_header,
    block_reader,
    workload_per_core,
    read_blocks,
)
from studydays.workspace import DeferredTable, run_concurrently
from studydays.wrist import exports, forms

_MAX_CONCURRENT_BATCHES = 4


def contents_table(spark: SparkSession, settings: Settings) -> DeferredTable:
    """Create the staging table for the summaries. Its ``source`` is a phone stream, another data type, or ``rejects``.

    Valid lines are counted as ``n`` per file batch, owner, time slot and the fields their measures use. Each image is
    one row with its ``file`` and a JSON ``document``; each form is one or more. Only rejects keep their raw text.
    """
    columns = [
        *(f"{name} string" for name in settings.owner),
        "source string, local_date date, offset_sec int, second_of_day int, n bigint",
        "path string, line_no bigint, reason string, line string",
        "file string, document string, first_record bigint, device_id string",
        "named_values array<struct<field: string, value: string>>",
        *(
            f"{name} {sql_type}"
            for name, (_, sql_type) in report_fields(settings).items()
        ),
    ]
    return DeferredTable(spark, "contents", ", ".join(columns))


def read_contents(
    archive: Archive,
    data_types: Sequence[str],
    settings: Settings,
    target: DeferredTable,
) -> DataFrame:
    """Populate a ``contents_table``, reading each file for ``data_types`` once and counting its lines in the same task."""
    data_type = F.col("data_type")
    streams = [name for name in get_selected_streams(settings) if name in ROW_STREAMS]
    is_upload = (
        F.col("stream").isin(streams) & uploads.filename_reject_reason().isNull()
    )
    file_filters = {
        "phone": is_upload,
        "actigraphy": exports.is_export(),
        "mri": is_image(),
        "surveys": forms.is_json(),
    }
    is_selected = F.lit(False)
    for name in data_types:
        is_selected |= (data_type == name) & file_filters[name]
    selected = archive.where(is_data_file() & is_selected)
    is_export = data_type == "actigraphy"

    def load_files(batch: Batch) -> None:
        (files, workload), per_core_workload = batch, workload_per_core(
            target.rows.sparkSession, batch.workload
        )
        if "uri" in files.columns and workload.largest > per_core_workload:
            should_split = (
                is_export
                & ~F.col("path").endswith(".gz")
                & exceeds_read_cost(per_core_workload).eqNullSafe(True)
            )
            load_chunks(
                Batch(read_as_chunks(files.where(should_split), workload), workload)
            )
            files = files.where(~should_split)
        target.add(
            _counted(
                read_blocks(
                    files,
                    ["path"],
                    _build_dispatch_reader(),
                    DOCUMENT_FIELD,
                    workload=workload,
                ),
                settings,
            )
        )

    def load_chunks(batch: Batch) -> None:
        upload_columns = {
            "header": F.lit(TIME_HEADER),
            "document": F.lit(None).cast("string"),
        }
        target.add(
            _counted(
                chunks_to_blocks(batch.files, exports.PREAMBLE_LINES).withColumns(
                    upload_columns
                ),
                settings,
            )
        )

    def load_contents() -> None:
        tasks = [
            partial(load_files, batch)
            for batch in selected.fetch() + selected.where(~is_export).fetch_pieces()
        ]
        tasks += [
            partial(load_chunks, batch)
            for batch in selected.where(is_export).fetch_pieces()
        ]
        run_concurrently(
            target.rows.sparkSession, *tasks, at_once=_MAX_CONCURRENT_BATCHES
        )

    def load_metadata_only_rows() -> None:
        if {"phone", "actigraphy"} & set(data_types):
            target.add(
                _get_metadata_only_rows(
                    archive.where(data_type.isin(list(data_types))), settings
                )
            )

    run_concurrently(target.rows.sparkSession, load_contents, load_metadata_only_rows)
    target.finish()
    return target.rows


def _counted(blocks: DataFrame, settings: Settings) -> DataFrame:
    stream = F.col("stream")
    fields = report_fields(settings)
    has_document = F.col("document").isNotNull()
    enriched_blocks = with_file_columns(with_path_columns(blocks)).withColumn(
        "first_record", F.when(has_document, F.col("first_line"))
    )
    watch_ts = clock.local_to_utc(clock.parse_wrist_time(F.col("ts")), settings.site_tz)
    phone_ts = clock.local_to_utc(
        clock.parse_phone_time(F.col("ts")), settings.input_tz
    )
    event_ts = F.when(F.col("data_type") == "phone", phone_ts).otherwise(watch_ts)
    lines = uploads.validate_lines(
        parse_csv_by_header(
            enriched_blocks, uploads.get_header_mapping(fields), [TIME_HEADER]
        ),
        event_ts,
        fields,
    )

    file = F.when(has_document | (stream == "identifiers"), F.col("path")).alias("file")
    details = F.struct(file, "document", "first_record", *line_detail_columns(settings))
    relevant_lines = lines.where(
        has_document | F.col("ts").isNotNull() | F.col("reason").isNotNull()
    )
    return _aggregate_events(
        relevant_lines,
        settings,
        F.when(has_document | ~stream.isin(*COUNTED_STREAMS), details),
    )


def _get_metadata_only_rows(archive: Archive, settings: Settings) -> DataFrame:
    """Return the events and rejects that are derived from file names alone."""
    listing, stream = archive.listing, F.col("stream")
    files = uploads.phone_files(listing, settings.input_tz)
    phone_rows = uploads.get_metadata_only_files(
        files.where(
            stream.isin(get_selected_streams(settings))
            | ~stream.isin(SUPPORTED_STREAMS)
        )
    )
    rejected_exports = rejected(
        exports.select_export_files(listing, settings.site_tz)
    ).withColumn("data_type", F.lit("actigraphy"))
    return _aggregate_events(union_sources([phone_rows, rejected_exports]), settings)


def _aggregate_events(
    events: DataFrame, settings: Settings, detail: Column | None = None
) -> DataFrame:
    """Pre-aggregate events and sort each partition by source, so each summary's scan can skip other sources."""
    source = F.when(F.col("reason").isNotNull(), REJECTS).otherwise(
        F.coalesce("stream", "data_type")
    )
    localized_events = settings.localize(events).withColumn("source", source)
    return pre_aggregate(
        localized_events, [*settings.owner, "source", *settings.slot], detail
    ).sortWithinPartitions("source")


def _build_dispatch_reader() -> Reader:
    readers = {
        "phone": block_reader(header=True),
        "actigraphy": partial(
            _read_headerless, block_reader(skip_lines=exports.PREAMBLE_LINES)
        ),
        "mri": _read_dicom_header,
        "surveys": partial(_read_headerless, json_reader()),
    }
    return partial(_read_by_data_type, readers)


def _read_by_data_type(
    readers: Mapping[str, Reader], path: str, stream: BinaryIO
) -> Iterator[dict]:
    return readers[get_path_segment(path, "data_type")](path, stream)


def _read_headerless(reader: Reader, path: str, stream: BinaryIO) -> Iterator[dict]:
    """Add a timestamp-only header to exports and forms, which have none. An export's first column is its timestamp."""
    return (block | {"header": TIME_HEADER} for block in reader(path, stream))


def _read_dicom_header(path: str, stream: BinaryIO) -> Iterator[dict]:
    for tags in read_header(path, stream):
        yield {
            "readable": True,
            "is_first": True,
            "header": TIME_HEADER,
            "text": "",
            "document": json.dumps(tags),
        }
