"""Test that files too large for one task parse like small ones, using chunks, single-pass gzip or split JSON.

All truncated and corrupt inputs are synthetic.
"""

import gzip
import io
import json
import random
import re
import tracemalloc
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studydays.plans.archive_jobs import watch_swap_reports
from studydays.plans.reporting import report_one_subject
from studydays.sources import contents, json_blocks, pieces, text_files, verdicts
from studydays.sources.folders import list_raw_folder, with_uri
from studydays.sources.json_blocks import split_json
from studydays.sources.rejects import filter_valid_rows, rejected
from studydays.sources.tables import SCHEMAS, read_table
from studydays.sources.text_files import explode_lines, block_reader, read_text_blocks
from studydays.wrist.forms import scan_forms
from tests import plain_readers
from tests.support import (
    make_archive_df,
    assert_same_rows,
    make_chunk_rows,
    tuples,
    write_table,
)

NUMBERED_LINES = "".join(f"{line},é{line * line}\r\n" for line in range(400)).encode()
TEXTS = {
    "mixed": "\ufeffa\r\n\r\nb,€\N{GRINNING FACE}\n\n\nc\r\r\n \n\ufeffd\re\nlast".encode(),
    "ended": b"\n\n1\r\n22\r\n333\r\n",
    "one line": "é".encode() * 40,
    "not utf-8": b"a\n\xff\nb\xc3\n\xe2\x82\xac",
    "empty": b"",
    "whole.gz": gzip.compress(NUMBERED_LINES[:300])
    + gzip.compress(NUMBERED_LINES[300:500]),
    "cut off.gz": gzip.compress(NUMBERED_LINES[:500])[:-1],
    "wrong sum.gz": gzip.compress(NUMBERED_LINES[:500])[:-8] + bytes(8),
    "trailing text.gz": gzip.compress(NUMBERED_LINES[:500]) + b"more",
    "not packed.gz": b"a\nb\n",
    "empty.gz": b"",
}


def assert_lines_match_reference(
    blocks, files: dict[str, bytes], skip_lines: int
) -> None:
    reference = {
        path: plain_readers.decode_lines(path, content)
        for path, content in files.items()
    }
    expected = [(path, None, None) for path in reference if reference[path] is None]
    for path, lines in reference.items():
        expected += [
            (path, line_no, line)
            for line_no, line in enumerate(lines or [], 1)
            if line and line_no > skip_lines
        ]
    actual = explode_lines(blocks).where("line IS NOT NULL OR NOT readable")
    assert_same_rows(
        actual.selectExpr("path", "if(readable, line_no, NULL)", "line"), expected
    )


@pytest.mark.parametrize("skip_lines, copies", [(0, 2), (1, 1), (4, 1)])
def test_lines_are_independent_of_chunk_boundaries(
    spark, monkeypatch, configure, skip_lines, copies
):
    monkeypatch.setattr(pieces, "PIECES_PER_SPAN", 16)
    monkeypatch.setattr(pieces, "BYTES_PER_TASK", 100)
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 50)
    by_chunk_size = {
        size: {f"{size}/{name}": text for name, text in TEXTS.items()}
        for size in (1, 2, 3, 5, 8, 13, 1000)
    }
    rows = [
        row
        for size, files in by_chunk_size.items()
        for row in make_chunk_rows(files, size)
    ] * copies
    random.Random(0).shuffle(rows)
    blocks = pieces.chunks_to_blocks(
        spark.createDataFrame(rows, SCHEMAS["archive_file_pieces"]), skip_lines
    )
    assert_lines_match_reference(
        blocks,
        {
            path: text
            for files in by_chunk_size.values()
            for path, text in files.items()
        },
        skip_lines,
    )


def test_chunked_file_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 50)
    rows = make_chunk_rows(
        {"plain": NUMBERED_LINES * 10, "packed.gz": gzip.compress(NUMBERED_LINES * 10)},
        200,
    )
    lines = explode_lines(
        pieces.chunks_to_blocks(
            spark.createDataFrame(rows, SCHEMAS["archive_file_pieces"]).coalesce(1)
        )
    )
    partition_counts = tuples(
        lines.dropna()
        .withColumn("task", F.spark_partition_id())
        .groupBy("path", "task")
        .count()
    )
    assert (
        sum(row[2] for row in partition_counts) == 8000
        and max(row[2] for row in partition_counts) < 2400
    )


def test_large_export_on_disk_is_read_in_parallel_by_byte_range(
    spark, tmp_path, monkeypatch, stored
):
    monkeypatch.setattr(text_files, "LARGE_FILE_BYTES", 20_000)
    monkeypatch.setattr(contents, "PIECE_BYTES", 999)
    raw_dir = tmp_path / "raw"
    sample = b"2024-03-08 10:00:00:5,1\r\n"
    raw_dir.mkdir()
    (raw_dir / "a__1_2024-03-12 09-00-00.csv").write_bytes(
        sample * 1500 + b"page lost\r\n" + sample * 600
    )
    (raw_dir / "a__2_2024-03-12 09-00-00.csv").write_bytes(sample * 103)
    run = report_one_subject(
        list_raw_folder(spark, str(raw_dir), *"As", "actigraphy"),
        str(tmp_path),
        *"As",
        "actigraphy",
    )
    assert tuples(run.rows.select("cells").dropna()) == [(["2003"],)]
    assert tuples(run.rejects.select("line_no", "line")) == [(1501, "page lost")]
    assert [
        spark.read.parquet(path).count() for path in stored if "/piece-lines-" in path
    ] == [53]


def test_gigabyte_file_exceeds_per_task_limit_regardless_of_total_workload(spark):
    workload = contents.Workload(total=1 << 50, largest=1 << 30)
    assert (
        text_files.workload_per_core(spark, workload)
        < contents.BYTES_PER_TASK
        < workload.largest
    )


def test_file_deleted_after_listing_is_unreadable(spark, tmp_path):
    files = with_uri(
        spark.createDataFrame([("gone.csv", 5)], "path string, size_bytes long"),
        str(tmp_path),
    )
    assert tuples(read_text_blocks(files, ["path"]).select("readable")) == [(False,)]


@pytest.mark.parametrize(
    "limit", ["HELD_BYTES", "HELD_PLAIN_BYTES"], ids=["retracted", "held back"]
)
def test_corrupt_gzip_file_emits_no_lines(spark, monkeypatch, limit):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 50)
    monkeypatch.setattr(text_files, limit, 120)
    assert_lines_match_reference(
        read_text_blocks(make_archive_df(spark, TEXTS), ["path"]), TEXTS, 0
    )


class NonSeekableStream(io.RawIOBase):
    """A single-pass stream that lazily consumes an iterator of byte chunks."""

    def __init__(self, parts: Iterator[bytes]):
        self._parts, self._part = parts, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if bytes_read := self._part.readinto(buffer):
            return bytes_read
        self._part = io.BytesIO(next(self._parts, b""))
        return self._part.readinto(buffer)


def measure_peak_memory(func) -> tuple[object, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "reader",
    [
        partial(verdicts.held_back, block_reader(), 2 << 20),
        partial(verdicts.provisional, block_reader()),
    ],
)
def test_gzip_is_decompressed_in_one_pass_with_bounded_memory(reader):
    stream = io.BufferedReader(
        NonSeekableStream(iter([gzip.compress(NUMBERED_LINES * 200)] * 50))
    )
    n_lines, peak = measure_peak_memory(
        lambda: sum(block["text"].count("é") for block in reader("a.gz", stream))
    )
    assert n_lines == 400 * 200 * 50 and peak < len(NUMBERED_LINES) * 200 * 50 / 4


def test_gzip_chunks_are_streamed_without_concatenation():
    def generate_batches() -> Iterator[pa.RecordBatch]:
        for chunk_no in range(200):
            yield pa.record_batch(
                {"path": ["a.gz"], "piece_no": [chunk_no], "content": [gzip_member]}
            )

    gzip_member = gzip.compress(NUMBERED_LINES * 200, compresslevel=0)
    schema = pa.schema({"first_line": pa.int64()})
    blocks = contents._read_chunks([], block_reader(), schema, generate_batches())
    last_line, peak = measure_peak_memory(
        lambda: max(max(batch["first_line"].to_pylist()) for batch in blocks)
    )
    assert last_line > 400 * 200 * 198 and peak < 200 * len(gzip_member) / 8


@pytest.mark.parametrize(
    "start, member, end",
    [(b"[", b'{"a": "%d"},', b"0]"), (b'{"a": {', b'"%d": 1,', b'"":0}}')],
)
def test_json_arrays_and_objects_are_split_with_bounded_memory(start, member, end):
    chunk = b"".join(member % number for number in range(10_000))
    stream = io.BufferedReader(NonSeekableStream(iter([start, *[chunk] * 200, end])))
    sizes, peak = measure_peak_memory(
        lambda: [len(document) for _, document in split_json(stream, 1 << 15)]
    )
    assert sum(sizes) > 200 * len(chunk) > 10 * peak and max(sizes) < 1 << 16


JSON_SCALARS = st.none() | st.integers(-9, 9) | st.text('",\\[]{}: é', max_size=4)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text('a",\\{'), inner),
    max_leaves=25,
)
JSON_DOCUMENTS = st.lists(JSON_VALUES, max_size=6) | st.dictionaries(
    st.text('b",\\'), JSON_VALUES, max_size=4
)


def try_parse_json(document: bytes):
    try:
        return json.loads(document.decode(errors="replace"))
    except ValueError:
        return ValueError


@settings(max_examples=300, deadline=None)
@given(JSON_DOCUMENTS, st.integers(1, 30), st.data())
def test_split_json_round_trips_and_is_well_formed_iff_input_is(value, size, data):
    text = json.dumps(
        value, ensure_ascii=False, indent=data.draw(st.sampled_from([None, 1]))
    ).encode()
    merged = type(value)()
    for offset, document in split_json(io.BytesIO(text), size):
        if isinstance(value, list):
            assert offset == len(merged)
            merged += json.loads(document)
        else:
            for name, cells in json.loads(document).items():
                if name in merged:
                    cells = (
                        merged[name] + cells
                        if isinstance(cells, list)
                        else merged[name] | cells
                    )
                merged[name] = cells
    assert merged == value

    position = data.draw(st.integers(0, len(text)))
    token = data.draw(st.sampled_from(["", *'",\\[]{}:']))
    corrupted = (
        text[:position]
        + token.encode()
        + text[position + data.draw(st.integers(0, 2)) :]
    )
    documents = [
        try_parse_json(document)
        for _, document in split_json(io.BytesIO(corrupted), size)
    ]
    assert all(isinstance(doc, list | dict) for doc in documents) == isinstance(
        try_parse_json(corrupted), list | dict
    )


def test_form_validation_is_unaffected_by_json_splitting(
    spark, awkward_dir, monkeypatch
):
    def collect_results() -> list[list[tuple]]:
        records = scan_forms(read_table(spark, awkward_dir, "archive_files"))
        return [
            *map(
                tuples,
                (
                    filter_valid_rows(records),
                    rejected(records),
                    watch_swap_reports(spark, awkward_dir),
                ),
            )
        ]

    baseline = collect_results()
    monkeypatch.setattr(json_blocks, "DOCUMENT_BYTES", 40)
    for actual, expected in zip(collect_results(), baseline):
        assert_same_rows(actual, expected)
