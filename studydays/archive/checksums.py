"""Compute file checksums and use them to compare archives.

Uses CRC-32 (as in gzip and zip), which detects accidental corruption but not tampering. CRC-32 is linear: a file's
checksum is the XOR of its chunk checksums, each shifted by the number of bytes after that chunk. Chunks can therefore
be checksummed in parallel without shuffling their content, and the result is independent of how the file is split.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.operators.frames import union_sources
from studydays.operators.ordered import with_running_totals
from studydays.sources.archive import Archive
from studydays.sources.contents import PIECE_BYTES, read_as_chunks, is_chunked
from studydays.sources.manifest import is_folder
from studydays.sources.pieces import PIECES_PER_SPAN
from studydays.workspace import DeferredTable, run_concurrently

# Bit-reflected GF(2) polynomials (constant term in bit 31): the CRC-32 generator without its x^32 term, and x^8.
_CRC32_POLYNOMIAL = 0xEDB88320
_BYTE_SHIFT_FACTOR = 1 << 23


def compute_file_checksums(archive: Archive | DataFrame) -> DataFrame:
    """Return the ``path``, ``n_bytes`` and ``crc32`` of each selected file. Null content is treated as empty."""
    archive = Archive.of(archive)
    content = F.coalesce("content", F.lit(b""))
    measures = F.octet_length(content).cast("bigint").alias("n_bytes"), F.crc32(
        content
    ).alias("crc32")
    checksums = DeferredTable(
        archive.entries.sparkSession,
        "sums",
        "path string, piece_no long, n_bytes long, crc32 long",
    )
    for files, workload in archive.fetch() + archive.fetch_pieces():
        if archive.table is None:
            files = read_as_chunks(files, workload).withColumn(
                "piece_no", F.expr(f"piece_no div {PIECE_BYTES}")
            )
        checksums.add(
            files.select(
                "path",
                *([F.col("piece_no").cast("bigint")] if is_chunked(files) else []),
                *measures,
            )
        )
    checksums.finish()
    is_whole_file = F.col("piece_no").isNull()
    return (
        checksums.rows.where(is_whole_file)
        .drop("piece_no")
        .unionByName(_combine_chunk_checksums(checksums.rows.where(~is_whole_file)))
    )


def compare_archives(
    source: Archive | DataFrame, target: Archive | DataFrame
) -> DataFrame:
    """Return a ``verdict`` per file in either archive: ``same``, ``differs``, ``missing`` from target, or ``surplus``.

    ``n_bytes`` and ``crc32`` come from the source. Folders listed in the source are also checked, using paths that
    end in ``/``. The archives may use different storage formats, such as a folder and the tables built from it.
    """

    def build_manifest(archive: Archive) -> DataFrame:
        entries = union_sources(
            [
                compute_file_checksums(archive),
                archive.listing.where(is_folder()).select("path"),
            ]
        )
        return entries.select("path", F.struct("n_bytes", "crc32").alias("sums"))

    source, target = Archive.of(source), Archive.of(target)
    expected, actual = run_concurrently(
        source.entries.sparkSession,
        lambda: build_manifest(source),
        lambda: build_manifest(target),
    )
    joined = expected.toDF("path", "wanted").join(
        actual.toDF("path", "found"), "path", "full"
    )
    verdict = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("wanted").isNull(), "surplus")
        .when(F.col("wanted") == F.col("found"), "same")
        .otherwise("differs")
    )
    return joined.where(F.col("wanted").isNotNull() | ~is_folder()).select(
        "path", "wanted.*", verdict.alias("verdict")
    )


def _combine_chunk_checksums(chunks: DataFrame) -> DataFrame:
    """Combine chunk checksums into file checksums, ignoring duplicate chunks."""
    reverse_sort_keys = {
        "span": F.expr(f"~(piece_no div {PIECES_PER_SPAN})"),
        "place": F.expr("~piece_no"),
    }
    deduped = chunks.dropDuplicates(["path", "piece_no"]).withColumns(reverse_sort_keys)
    with_offsets = with_running_totals(
        deduped, ["path"], "span", ["place"], {"to_the_end": F.col("n_bytes")}
    )
    terms = with_offsets.selectExpr(
        "path", "n_bytes", "crc32", "to_the_end - n_bytes AS n_following"
    )
    shifted = terms.mapInArrow(
        _shift_checksums, "path string, n_bytes long, crc32 long"
    )
    return shifted.groupBy("path").agg(
        F.sum("n_bytes").alias("n_bytes"), F.bit_xor("crc32").alias("crc32")
    )


def _shift_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multiply each checksum by x^8 for every following byte, using exponentiation by squaring."""
    for batch in batches:
        checksums = batch["crc32"].to_numpy()
        exponents = batch["n_following"].to_numpy()
        power = _BYTE_SHIFT_FACTOR
        while exponents.any():
            checksums = np.where(
                exponents & 1, _gf2_multiply(power, checksums), checksums
            )
            power = _gf2_multiply(power, power)
            exponents = exponents >> 1
        yield pa.record_batch(
            {"path": batch["path"], "n_bytes": batch["n_bytes"], "crc32": checksums}
        )


def _gf2_multiply(factor: int, values: int | np.ndarray) -> int | np.ndarray:
    product = 0
    for bit in reversed(range(32)):
        product = product ^ (values * (factor >> bit & 1))
        values = (values >> 1) ^ ((values & 1) * _CRC32_POLYNOMIAL)
    return product
