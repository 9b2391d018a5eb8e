"""Decompress and validate a gzip file in a single pass, although its integrity is only known at the end of the file.

Its blocks are provisional until then. For a file of ordinary size, the reading task buffers them. Blocks of a large
file are emitted immediately, and if the file is corrupt, a retraction for each is sent to the task that would parse it.
"""

import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studydays.sources.contents import Reader

# Placeholder block for a file that cannot be read.
UNREADABLE_BLOCK = {"readable": False, "is_first": True, "header": "", "text": ""}

_GZIP_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


def held_back(
    reader: Reader, max_uncompressed_bytes: int, path: str, stream: BinaryIO
) -> Iterator[dict]:
    """Yield the reader's blocks, buffering a gzip file until validated. Text beyond the byte limit is buffered compressed."""
    if not path.endswith(".gz"):
        yield from reader(path, stream)
        return
    uncompressed_blocks = []
    compressed_blocks = []
    size = 0
    try:
        for block in reader(path, stream):
            size += len(block["text"])
            if size <= max_uncompressed_bytes:
                uncompressed_blocks.append(block)
            else:
                text = block["text"].encode()
                compressed_blocks.append(
                    (
                        block | {"text": None},
                        pa.compress(text, "zstd", asbytes=True),
                        len(text),
                    )
                )
    except _GZIP_ERRORS:
        yield UNREADABLE_BLOCK
        return
    yield from uncompressed_blocks
    for block, text, length in compressed_blocks:
        yield block | {
            "text": pa.decompress(text, length, "zstd", asbytes=True).decode()
        }


def provisional(reader: Reader, path: str, stream: BinaryIO) -> Iterator[dict]:
    """Yield the reader's blocks with a ``block_no``. On a gzip error, retract each by yielding an unreadable block."""
    count = 0
    try:
        for count, block in enumerate(reader(path, stream), 1):
            yield block | {"block_no": count}
    except _GZIP_ERRORS:
        yield from (
            UNREADABLE_BLOCK | {"block_no": block_no}
            for block_no in range(1, max(count, 1) + 1)
        )


def finalize_blocks(blocks: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition ``provisional`` blocks and drop the retracted ones. A corrupt file keeps one unreadable block."""
    block_key = ["path", "block_no"]
    repartitioned = blocks.repartition(n_tasks, *block_key)
    flagged = repartitioned.withColumn(
        "stands", F.min("readable").over(Window.partitionBy(*block_key))
    )
    return flagged.where("stands OR (NOT readable AND block_no = 1)").drop(
        "stands", "block_no"
    )
