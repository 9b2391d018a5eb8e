"""Read archive files on the executors from inline content, chunks or URIs."""

import io
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studydays.storage import connect
from studydays.workspace import task_count

Reader = Callable[[str, BinaryIO], Iterator[dict]]

BYTES_PER_TASK = 256 << 20
PIECE_BYTES = 1 << 20

_GZIP_RATIO = 8
_OPENING_COST_BYTES = 16 << 10
_HOST_AND_PATH = re.compile(r"([^:]+:(?://[^/]*)?)(/.*)", re.DOTALL)
_MAX_BATCH_BYTES = 8 << 20
_READ_AHEAD_BYTES = 64 << 10


class Workload(NamedTuple):
    """The total and largest per-file read cost of a set of files; see ``estimate_read_cost``."""

    total: float
    largest: float

    @staticmethod
    def aggregates() -> dict[str, Column]:
        read_cost = estimate_read_cost()
        return {"total": F.sum(read_cost), "largest": F.max(read_cost)}

    @classmethod
    def of(cls, files_df: DataFrame) -> "Workload":
        """Compute the workload when it is not already known. Triggers a Spark job."""
        return cls(
            *(cost or 0 for cost in files_df.select(*cls.aggregates().values()).first())
        )

    @classmethod
    def of_gzip(cls, size_bytes: float) -> "Workload":
        return cls(size_bytes * _GZIP_RATIO, size_bytes * _GZIP_RATIO)


class Batch(NamedTuple):
    """Files that are ready to be read, with their estimated workload."""

    files: DataFrame
    workload: Workload


def is_chunked(files_df: DataFrame) -> bool:
    return "piece_no" in files_df.columns


def parse_each_file(
    files_df: DataFrame,
    keep: Sequence[str],
    reader: Reader,
    schema: str,
    workload: Workload | None = None,
) -> DataFrame:
    """Run ``reader(path, stream)`` on every file and return its records with the ``keep`` columns.

    A file's chunks are shuffled to one task and streamed in order, so the reader cannot seek in them.
    A file that has no content, or was deleted after it was listed, is read as empty. Any other
    storage error fails the task, so that Spark retries instead of treating the file as corrupt.
    """
    source_col = "content" if "content" in files_df.columns else "uri"
    sort_cols = ["piece_no"] if is_chunked(files_df) else []
    input_df = files_df.select(*dict.fromkeys([*keep, "path", *sort_cols, source_col]))
    if sort_cols or source_col == "uri":
        total_cost = (workload or Workload.of(files_df)).total
        input_df = input_df.repartition(
            task_count(files_df.sparkSession, total_cost, BYTES_PER_TASK), "path"
        )
    record_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [*(input_df.schema[name] for name in keep), *record_schema]
    )
    if sort_cols:
        read_partition = partial(
            _read_chunks, list(keep), reader, to_arrow_schema(output_schema)
        )
        return input_df.sortWithinPartitions("path", *sort_cols).mapInArrow(
            read_partition, output_schema
        )
    return input_df.mapInArrow(
        partial(
            _read_batches,
            list(keep),
            source_col,
            reader,
            to_arrow_schema(record_schema),
        ),
        output_schema,
    )


def read_as_chunks(
    files_df: DataFrame,
    workload: Workload,
    piece_bytes: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read files by ``uri`` into a table of chunks with the ``keep`` columns, distributing byte ranges across tasks."""
    piece_bytes = piece_bytes or PIECE_BYTES
    offsets = F.expr(f"explode(sequence(0L, size_bytes, {piece_bytes})) AS piece_no")
    byte_ranges_df = files_df.select("path", *keep, offsets, "uri", "size_bytes")
    repartitioned_df = byte_ranges_df.repartition(
        task_count(files_df.sparkSession, workload.total, BYTES_PER_TASK),
        "path",
        "piece_no",
    )
    output_template_df = byte_ranges_df.drop("uri", "size_bytes").withColumn(
        "content", F.lit(None).cast("binary")
    )
    return repartitioned_df.mapInArrow(
        partial(_read_byte_ranges, piece_bytes), output_template_df.schema
    )


def estimate_read_cost() -> Column:
    """Estimate a file's uncompressed size in bytes, plus a fixed overhead for opening it. Never null."""
    compression_ratio = F.when(F.col("path").endswith(".gz"), _GZIP_RATIO).otherwise(1)
    return (
        F.coalesce(F.col("size_bytes").cast("double"), F.lit(0.0)) * compression_ratio
        + _OPENING_COST_BYTES
    )


def exceeds_read_cost(limit: float) -> Column:
    """Check whether ``estimate_read_cost`` exceeds ``limit``, with a size bound for pushdown. Null without a size."""
    min_size_bytes = int((limit - _OPENING_COST_BYTES) // _GZIP_RATIO)
    return (F.col("size_bytes") >= min_size_bytes) & (estimate_read_cost() > limit)


def _read_batches(
    keep: list[str],
    source: str,
    reader: Reader,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[dict]
    ) -> pa.RecordBatch:
        columns = (
            batch.select(keep).take(row_indices).columns
            + pa.RecordBatch.from_pylist(records, schema).columns
        )
        return pa.RecordBatch.from_arrays(columns, [*keep, *schema.names])

    cached_connect = cache(connect)
    for batch in batches:
        row_indices, records, buffered_size = [], [], 0
        for index, (path, value) in enumerate(
            zip(batch["path"].to_pylist(), batch[source].to_pylist())
        ):
            with (
                io.BufferedReader(io.BytesIO(value))
                if source == "content"
                else _open_file(value, cached_connect)
            ) as stream:
                for record in reader(path, stream):
                    row_indices.append(index)
                    records.append(record)
                    buffered_size += _record_length(record)
                    if buffered_size >= _MAX_BATCH_BYTES:
                        yield build_output_batch(batch, row_indices, records)
                        row_indices, records, buffered_size = [], [], 0
        if records:
            yield build_output_batch(batch, row_indices, records)


def _read_chunks(
    keep: list[str],
    reader: Reader,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records, buffered_size = [], 0
    for path, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
    ):
        unique_chunks = (
            next(duplicates) for _, duplicates in groupby(rows, itemgetter("piece_no"))
        )
        first_chunk = next(unique_chunks)
        stream = _ConcatenatedStream(
            chunk["content"]
            for chunk in chain([first_chunk], unique_chunks)
            if chunk["content"]
        )
        for record in reader(path, io.BufferedReader(stream, _READ_AHEAD_BYTES)):
            records.append({name: first_chunk[name] for name in keep} | record)
            buffered_size += _record_length(records[-1])
            if buffered_size >= _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_size = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, schema)


def _read_byte_ranges(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each byte range, capped at the file's listed size so that rereading a growing file gives the same chunks."""
    cached_connect = cache(connect)
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        uri, offset, file_size = (
            row[name][0].as_py() for name in ("uri", "piece_no", "size_bytes")
        )
        with _open_file(uri, cached_connect) as stream:
            stream.seek(offset)
            content = stream.read(min(piece_bytes, file_size - offset))
        yield row.drop_columns(["uri", "size_bytes"]).append_column(
            "content", pa.array([content])
        )


class _ConcatenatedStream(io.RawIOBase):
    """A stream over a sequence of non-empty chunks that holds one chunk in memory at a time."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = chunks
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(unread))
        buffer[:n_bytes], self._unread = unread[:n_bytes], unread[n_bytes:]
        return n_bytes


def _record_length(record: dict) -> int:
    return sum(
        len(value) for value in record.values() if isinstance(value, str | bytes)
    )


def _open_file(
    uri: str, cached_connect: Callable[[str], tuple[fs.FileSystem, str]]
) -> BinaryIO:
    host, path = _HOST_AND_PATH.fullmatch(uri).groups()
    filesystem, base_path = cached_connect(f"{host}/")
    try:
        return io.BufferedReader(
            filesystem.open_input_file(base_path.rstrip("/") + path), _READ_AHEAD_BYTES
        )
    except FileNotFoundError:
        return io.BufferedReader(io.BytesIO())
