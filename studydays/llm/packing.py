"""Pack token ids into fixed-length sequences using shortest-pack-first histogram packing.

The plan is computed from the histogram of chunk lengths, as in Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021), so its size depends on the sequence length and not on the corpus. Each chunk is then
assigned a placement by its rank among chunks of the same length.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studydays.llm import arrays
from studydays.llm.documents import select_document_texts
from studydays.llm.memory import map_with_memory_release
from studydays.llm.scratch import save
from studydays.llm.tokenizing import BLOCK_BYTES, Vocabulary

_ID_BYTES = 4


class Placement(NamedTuple):
    """An assignment of ``count`` equal-length chunks to consecutive sequences.

    Chunk ranks start at ``first_rank`` and sequence ids at ``first_sequence``. Each chunk contributes ``taken``
    token ids, starting at index ``skipped``, which are written at ``offset`` in the sequence.
    """

    length: int
    first_rank: int
    count: int
    skipped: int
    taken: int
    first_sequence: int
    offset: int


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 1024,
    eos_id: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split the ids into chunks of ``max_length`` plus a remainder.

    Each chunk has the key columns, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit integers).
    A null or empty text encodes to just ``eos_id``. To pack several copies of a document, add the copy index to
    ``key``. Invalid UTF-8 bytes are replaced with U+FFFD. Duplicate and null keys, extra columns and empty tables
    follow the package conventions.
    """
    texts = select_document_texts(docs, key=key).withColumn(
        "text", F.make_valid_utf8("text")
    )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, eos_bytes = None, eos_id.to_bytes(_ID_BYTES, "little")
        for block in arrays.rebatch_by_bytes(batches, "text", BLOCK_BYTES):
            encode = encode or vocabulary.encoder()
            encoded = [
                ids.astype("<u4").tobytes() + eos_bytes for ids in encode(block["text"])
            ]
            token_counts = np.fromiter(map(len, encoded), np.int64) // _ID_BYTES
            chunk_counts = -(-token_counts // max_length)
            doc_index, start = (
                arrays.segment_ids(chunk_counts),
                arrays.concat_ranges(0, chunk_counts) * max_length,
            )
            chunk_bytes = max_length * _ID_BYTES
            columns = {
                "start": start,
                "length": np.minimum(token_counts[doc_index] - start, max_length),
                "doc_tokens": token_counts[doc_index],
                "ids": [
                    ids[i : i + chunk_bytes]
                    for ids in encoded
                    for i in range(0, len(ids), chunk_bytes)
                ],
            }
            yield from pa.table(
                {name: block[name].take(doc_index) for name in key} | columns
            ).to_batches()

    fields = StructType.fromDDL("start long, length long, doc_tokens long, ids binary")
    return texts.mapInArrow(
        map_with_memory_release(encode_chunks),
        StructType([*texts.select(*key).schema, *fields]),
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 1024,
    eos_id: int = 0,
    key: Sequence[str] = ("doc_id",),
    cut_to_fit: bool = True,
) -> DataFrame:
    """Assign each chunk from ``chunk_documents`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    With ``cut_to_fit``, remainders that do not fit in any sequence are split further, which minimizes the number of
    sequences. Otherwise they start new sequences. Chunks of equal length are ranked by a hash of their key, so the
    result does not depend on how the input is ordered or partitioned.
    """
    spark = docs.sparkSession
    chunks = save(
        chunk_documents(docs, vocabulary, max_length, eos_id, key), "pieces", "zstd"
    )
    histogram = dict(map(tuple, chunks.groupBy("length").count().collect()))
    plan = np.array(plan_packs(histogram, max_length, cut_to_fit), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = spark.createDataFrame(pa.table(list(plan.T), Placement._fields))

    index = F.col("rank") - F.col("first_rank")
    joined = _rank_by_length(chunks, [*key, "start"], histogram).join(
        F.broadcast(placements), "length"
    )
    ids = F.substr(
        "ids",
        (_ID_BYTES * F.col("skipped") + 1).cast("int"),
        (_ID_BYTES * F.col("taken")).cast("int"),
    )
    return joined.where((index >= 0) & (index < F.col("count"))).select(
        *key,
        (F.col("start") + F.col("skipped")).alias("start"),
        F.col("taken").alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        (F.col("first_sequence") + index).alias("sequence_id"),
        "offset",
    )


def plan_packs(
    histogram: Mapping[int, int], max_length: int, cut_to_fit: bool = True
) -> list[Placement]:
    """Build a packing plan that assigns chunks, longest first, to the packs with the fewest tokens so far.

    Packs with the same layout form a pattern and are processed together as a range of sequence ids. The number of
    pending lengths plus open patterns exceeds the number of histogram entries by at most one, and every step
    shortens one of them, so the plan has at most about ``max_length`` squared entries for any corpus.
    """
    pending = [
        (-length, length, 0, count) for length, count in histogram.items() if count
    ]
    heapq.heapify(pending)
    min_packs = -(
        -sum(length * count for length, count in histogram.items()) // max_length
    )
    patterns: list[tuple[int, int, int]] = []
    plan, n_opened = [], 0
    while pending:
        neg_remaining, length, rank, count = heapq.heappop(pending)
        remaining = -neg_remaining
        fits = bool(patterns) and patterns[0][0] + remaining <= max_length
        if fits or (cut_to_fit and n_opened == min_packs):
            offset, first_sequence, n_packs = heapq.heappop(patterns)
        else:
            n_packs = -(-count // (max_length // remaining))
            offset = 0
            first_sequence = n_opened
            n_packs = min(n_packs, min_packs - n_opened) if cut_to_fit else n_packs
            n_opened += n_packs
        n_assigned = min(count, n_packs)
        n_tokens = min(remaining, max_length - offset)
        plan.append(
            Placement(
                length,
                rank,
                n_assigned,
                length - remaining,
                n_tokens,
                first_sequence,
                offset,
            )
        )
        if offset + n_tokens < max_length:
            heapq.heappush(patterns, (offset + n_tokens, first_sequence, n_assigned))
        if n_assigned < n_packs:
            heapq.heappush(
                patterns, (offset, first_sequence + n_assigned, n_packs - n_assigned)
            )
        if n_tokens < remaining:
            heapq.heappush(pending, (n_tokens - remaining, length, rank, n_assigned))
        if n_assigned < count:
            heapq.heappush(
                pending, (neg_remaining, length, rank + n_assigned, count - n_assigned)
            )
    return plan


def build_sequences(
    packed_chunks: DataFrame, max_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into ``ids`` per sequence, with ``n_tokens`` and ``piece_offsets`` for attention masks.

    Sequences are padded to ``max_length`` unless their length is already a power of two. ``packed_chunks`` is the
    output of ``pack_documents``, which has no null or duplicate chunks. Extra columns are ignored, and empty input
    returns no rows.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded = F.rpad(
        ids, _ID_BYTES * max_length, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _rank_by_length(
    chunks: DataFrame, key: Sequence[str], histogram: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting its n chunks into sqrt(n) buckets of about sqrt(n) rows."""
    salt_counts = ",".join(
        str(math.isqrt(histogram.get(length, 1)))
        for length in range(max(histogram, default=0) + 1)
    )
    salt = F.pmod(
        F.xxhash64(*key), F.expr(f"array({salt_counts})")[F.col("length").cast("int")]
    )
    salted = chunks.withColumn("lane", salt)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy(*key)) - 1
    )
    ranked = salted.withColumn("within", local_rank).join(offsets, ["length", "lane"])
    return ranked.withColumn("rank", F.col("before") + F.col("within"))
