"""Read lines and CSV fields from plain or gzipped text files.

Python only decompresses files and splits them into blocks of complete lines. Splitting lines and fields, and all
parsing, happens in the JVM.
"""

import codecs
import gzip
import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.functions.text import null_if_empty, split_csv
from studydays.operators.frames import compute_once
from studydays.sources import verdicts
from studydays.sources.contents import (
    BYTES_PER_TASK,
    Reader,
    Workload,
    exceeds_read_cost,
    is_chunked,
    parse_each_file,
)
from studydays.workspace import task_count

BLOCK_BYTES = 1 << 20
LARGE_FILE_BYTES = 16 << 20
MAX_BYTES_PER_CORE = 64 << 20

# A task buffers a gzip file's text if its estimated size is within this limit, keeping most of it compressed.
HELD_BYTES = 1 << 30
HELD_PLAIN_BYTES = 64 << 20

_BLOCK_SCHEMA = (
    "readable boolean, is_first boolean, header string, first_line bigint, text string"
)


def read_text_blocks(
    files: DataFrame, keep: Sequence[str], header: bool = False, skip_lines: int = 0
) -> DataFrame:
    """Split files into blocks of ``text`` that start at line ``first_line``, with at least one block per file.

    A file is not ``readable`` if it is empty, or ends in ``.gz`` and cannot be fully decompressed. If ``header``
    is set, its first non-blank line is stored in the ``header`` column of all its blocks.
    """
    return read_blocks(files, keep, block_reader(header, skip_lines))


def block_reader(header: bool = False, skip_lines: int = 0) -> Reader:
    return partial(_split_into_blocks, header, skip_lines, BLOCK_BYTES)


def read_blocks(
    files: DataFrame,
    keep: Sequence[str],
    reader: Reader,
    *extra_fields: str,
    workload: Workload | None = None,
) -> DataFrame:
    """Read each file into blocks using a ``block_reader``, or a reader that also yields ``extra_fields``.

    ``keep`` must include ``path``. Blocks are parsed by the task that read them, unless a file is chunked, exceeds
    the per-core workload, or is too large to buffer until its gzip stream is validated. Its blocks are then
    shuffled so that all cores parse them, which requires a second scan filtered to the large files.
    """
    spark = files.sparkSession
    schema = ", ".join([_BLOCK_SCHEMA, *extra_fields])

    def read_buffered(df: DataFrame) -> DataFrame:
        return parse_each_file(
            df,
            keep,
            partial(verdicts.held_back, reader, HELD_PLAIN_BYTES),
            schema,
            workload,
        )

    def read_and_repartition(df: DataFrame) -> DataFrame:
        blocks = parse_each_file(
            df,
            keep,
            partial(verdicts.provisional, reader),
            f"{schema}, block_no bigint",
            workload,
        )
        return verdicts.finalize_blocks(
            blocks, task_count(spark, workload.total, BYTES_PER_TASK)
        )

    if files.isStreaming:
        return read_buffered(files)
    workload = workload or Workload.of(files)
    if is_chunked(files):
        return read_and_repartition(files)
    per_core_limit = workload_per_core(spark, workload)
    if workload.largest <= min(per_core_limit, HELD_BYTES):
        return read_buffered(files)
    is_large = exceeds_read_cost(per_core_limit) | (
        F.col("path").endswith(".gz") & exceeds_read_cost(HELD_BYTES)
    )
    return read_buffered(files.where(~is_large.eqNullSafe(True))).unionByName(
        read_and_repartition(files.where(is_large))
    )


def workload_per_core(spark: SparkSession, workload: Workload) -> float:
    """Return the read cost above which a single file would become a straggler, capped regardless of total workload."""
    return max(
        LARGE_FILE_BYTES,
        min(workload.total / spark.sparkContext.defaultParallelism, MAX_BYTES_PER_CORE),
    )


def explode_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``line`` with its ``line_no``. Blank lines and files without lines yield null."""
    lines = blocks.select(
        "*", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    numbered = lines.withColumns(
        {
            "line_no": F.col("first_line") + F.col("position"),
            "line": null_if_empty("line"),
        }
    )
    return numbered.drop("text", "is_first", "first_line", "position")


def read_csv_with_header(
    files: DataFrame,
    keep: Sequence[str],
    columns: Mapping[str, str],
    required: Sequence[str],
    workload: Workload | None = None,
) -> DataFrame:
    """Read the lines of CSV files, resolving each file's fields by its own header.

    ``columns`` maps output columns to header names; values are strings, null if missing or blank. A file is
    ``usable`` if it has all the ``required`` headers. Any other file yields one row with a null line.
    """
    blocks = read_blocks(files, keep, block_reader(header=True), workload=workload)
    return parse_csv_by_header(blocks, columns, required).drop("fields")


def parse_csv_by_header(
    blocks: DataFrame, columns: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Parse blocks as in ``read_csv_with_header``. Each line also has its file's ``header`` and its ``fields`` as arrays."""
    blocks = compute_once(blocks, "header", split_csv(F.col("header")))
    has_required_headers = F.size(F.array_except(F.lit(list(required)), "header")) == 0
    resolved_blocks = blocks.where(
        has_required_headers | F.col("is_first")
    ).withColumns(
        {
            "usable": has_required_headers,
            "text": F.when(has_required_headers, F.col("text")).otherwise(""),
            "first_line": F.when(has_required_headers, F.col("first_line")),
            **{
                name: (F.array_position("header", header_name) - 1).cast("int")
                for name, header_name in columns.items()
            },
        }
    )
    lines = compute_once(
        explode_lines(resolved_blocks), "fields", split_csv(F.col("line"))
    )
    return lines.withColumns(
        {name: null_if_empty(F.get("fields", F.col(name))) for name in columns}
    )


def parse_csv_by_position(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse blocks of headerless CSV into lines, mapping the leading fields to the string ``columns``."""
    values = {
        name: null_if_empty(F.get("fields", index))
        for index, name in enumerate(columns)
    }
    return (
        compute_once(explode_lines(blocks), "fields", split_csv(F.col("line")))
        .withColumns(values)
        .drop("fields")
    )


def _split_into_blocks(
    has_header: bool, skip_lines: int, block_bytes: int, path: str, stream: BinaryIO
) -> Iterator[dict]:
    if not stream.peek(1):
        yield verdicts.UNREADABLE_BLOCK
        return
    if path.endswith(".gz"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    for _ in range(skip_lines):
        stream.readline()
    line_no, header = skip_lines + 1, ""
    while has_header and not header and (line := stream.readline()):
        line_no, header = line_no + 1, _decode(line, line_no)
    for index in itertools.count():
        block = stream.read(block_bytes) + stream.readline()
        yield {
            "readable": True,
            "is_first": index == 0,
            "header": header,
            "first_line": line_no,
            "text": _decode(block, line_no),
        }
        if len(block) < block_bytes:
            return
        line_no += block.count(b"\n")


def _decode(lines: bytes, first_line: int) -> str:
    if first_line == 1:
        lines = lines.removeprefix(codecs.BOM_UTF8)
    return (
        lines.removesuffix(b"\n")
        .removesuffix(b"\r")
        .replace(b"\r\n", b"\n")
        .decode(errors="replace")
    )
