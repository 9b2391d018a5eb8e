"""Exact substring deduplication: use a suffix array to remove every passage that occurs earlier in the corpus.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Sorting costs many bytes
per suffix, so two prefilters reduce its input. First, exact duplicates of an earlier document are removed in
full. Second, a window cannot be a duplicate if its *anchor* (its minimizer: the half-length substring with the
lowest hash) anchors no window elsewhere. Neither prefilter can miss a duplicate; all remaining suffixes are sorted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.llm import arrays, exchange, suffix_sort
from studydays.llm.documents import let, select_document_texts
from studydays.llm.scratch import Scratch, save
from studydays.operators.frames import join_lookup
from studydays.workspace import task_count

_SCAN_BYTES = 16 << 20
_CHUNK = 1 << 15
_REGION_WINDOWS = 1 << 16
_BLOCKS_PER_TASK = 4


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = 1 << 19
) -> DataFrame:
    """Remove from each UTF-8 text every byte covered by a window of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a lower ``doc_id``, or at a lower offset in the same document. Matches may
    overlap, never cross document boundaries, and are evaluated on the original input. Returns, per document,
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (``start`` and exclusive ``end``), the ``kept`` bytes,
    and their decoded ``text``, in which a truncated character becomes U+FFFD. Each task sorts about ``block_bytes``
    suffixes at a time.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate and null ids,
    extra columns and empty tables follow the package conventions.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = select_document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    with Scratch(docs.sparkSession) as scratch:
        digests = texts.select(
            "doc_id",
            F.length("text").alias("end"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
        digests = scratch.save(digests.where(F.col("end") >= min_bytes), "digests")
        canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
        duplicate_docs = join_lookup(digests, canonical_ids, ["digest"]).where(
            "doc_id != first"
        )
        duplicate_docs = scratch.save(
            duplicate_docs.select("doc_id", F.lit(0).alias("start"), "end"), "copies"
        )

        total_bytes = digests.agg(F.sum("end")).first()[0] or 0
        regions = _find_candidate_regions(
            texts.join(duplicate_docs, "doc_id", "left_anti"), min_bytes, total_bytes
        )
        blocks = _gather_blocks(
            scratch.save(regions, "regions"), texts, block_bytes, scratch
        )
        runs = suffix_sort.find_duplicate_windows(
            blocks, min_bytes, scratch
        ).unionByName(duplicate_docs)
        sorted_runs = F.sort_array(F.collect_list(F.struct("start", "end")))
        duplicate_spans = save(
            runs.groupBy("doc_id").agg(let(sorted_runs, _merge_runs).alias("spans")),
            "repeats",
        )

    df = texts.join(duplicate_spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    df = df.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _retained_text_bytes().alias("kept"),
    )
    n_removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    decoded_text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return df.select("doc_id", "n_bytes", n_removed, "spans", "kept", decoded_text)


def anchor_runs(
    data: np.ndarray, lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive windows that share an anchor into runs; return each run's anchor hash and length, in order."""
    anchor_size = (window_size + 1) // 2
    n_candidates = window_size - anchor_size + 1
    text_ends = np.cumsum(lengths)
    chunk_results = [(np.empty(0, np.uint64), np.empty(0, np.int32))]
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK):
        hashes = arrays.window_hashes(
            data[chunk_start : chunk_start + _CHUNK + window_size - 1], anchor_size
        )
        minimizers = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        starts, sizes = arrays.run_starts_and_lengths(arrays.run_start_mask(minimizers))
        anchor_offsets = minimizers[starts].astype(np.uint32).astype(np.int64)

        # Exclude windows that cross a document boundary.
        doc_idx = np.searchsorted(text_ends, chunk_start + anchor_offsets, "right")
        clipped_starts = np.maximum(
            chunk_start + starts, text_ends[doc_idx] - lengths[doc_idx]
        )
        sizes = (
            np.minimum(
                chunk_start + starts + sizes, text_ends[doc_idx] - window_size + 1
            )
            - clipped_starts
        )
        chunk_results.append(
            (
                arrays.mix64(hashes[anchor_offsets[sizes > 0]]),
                sizes[sizes > 0].astype(np.int32),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*chunk_results))


def _find_candidate_regions(
    texts: DataFrame, window_size: int, total_bytes: int
) -> DataFrame:
    """Return the ``start`` and ``length`` of each region of consecutive windows whose anchors occur more than once.

    ``kinship`` is a locality key: regions with the same value share an anchor and are likely near-duplicates.
    """
    n_partitions = exchange.choose_partition_count(
        texts.sparkSession, total_bytes * 4 / (window_size + 3)
    )

    def build_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[exchange.RequestBatch]:
        for block in arrays.rebatch_by_bytes(
            batches, "text", min(_SCAN_BYTES, window_size << 18)
        ):
            data, lengths = arrays.utf8_bytes(block["text"])
            hashes, sizes = anchor_runs(data, lengths, window_size)
            context = {
                "ids": block["doc_id"].to_numpy(),
                "windows": arrays.window_counts(lengths, window_size),
                "sizes": sizes,
            }
            yield exchange.build_count_requests(
                hashes, np.arange(len(hashes), dtype=np.int32), n_partitions, **context
            )

    def mark_duplicates(partition_id: int, requests: np.ndarray) -> np.ndarray:
        return (requests["key"].astype(np.int32) | 1) * (
            exchange.aggregate_count_requests(requests)[0] > 1
        )

    def build_regions(context: exchange.Arrays, responses: np.ndarray) -> pa.Table:
        run_idx, anchor_keys = exchange.responses_by_owner(context, responses)
        sort_order = np.argsort(run_idx)
        run_idx = run_idx[sort_order]
        anchor_keys = anchor_keys[sort_order]
        run_offsets = arrays.segment_offsets(context["sizes"])[run_idx]
        doc_idx = np.searchsorted(np.cumsum(context["windows"]), run_offsets, "right")
        starts = run_offsets - arrays.segment_offsets(context["windows"])[doc_idx]
        boundaries = np.flatnonzero(
            arrays.run_start_mask(
                doc_idx, run_idx - np.arange(len(run_idx)), starts // _REGION_WINDOWS
            )
        )
        lengths = (
            np.add.reduceat(context["sizes"][run_idx], boundaries, dtype=np.int64)
            + window_size
            - 1
        )
        columns = [
            context["ids"][doc_idx[boundaries]],
            starts[boundaries],
            lengths,
            np.minimum.reduceat(anchor_keys, boundaries),
        ]
        return pa.table(columns, ["doc_id", "start", "length", "kinship"])

    service = exchange.PartitionService(
        exchange.KEY_COUNT, np.dtype("<i4"), mark_duplicates
    )
    schema = "doc_id long, start long, length long, kinship int"
    return exchange.exchange_requests(
        texts.sortWithinPartitions("doc_id"),
        build_requests,
        service,
        build_regions,
        schema,
        n_partitions,
    )


def _gather_blocks(
    regions: DataFrame, texts: DataFrame, block_bytes: int, scratch: Scratch
) -> suffix_sort.RecursionLevel:
    """Pack region bytes into blocks, co-locating similar regions so identical windows are grouped before a shuffle."""
    total_bytes = regions.agg(F.sum("length")).first()[0] or 0
    doc_regions = regions.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length", "kinship")).alias("wanted")
    )

    def slice_regions(text: Column) -> Column:
        return F.transform(
            "wanted",
            lambda region: region.withField(
                "bytes", _substring(text, region["start"], region["length"])
            ),
        )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = arrays.rebatch_by_bytes(batches, "bytes", block_bytes, per_row=0)
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            symbols, lengths = arrays.utf8_bytes(block["bytes"])
            source_positions = {
                name: block[name].to_numpy() for name in ("doc_id", "start")
            }
            state = exchange.serialize_arrays(
                {"symbols": symbols, "lengths": lengths, **source_positions}
            )
            yield pa.record_batch({"block": [block_id], "state": [state]})

    slices = scratch.save(
        texts.join(doc_regions, "doc_id").select(
            "doc_id", F.inline(let(F.col("text"), slice_regions))
        ),
        "pieces",
    )
    sort_keys = ("kinship", "doc_id", "start")
    n_partitions = task_count(
        texts.sparkSession, total_bytes, _BLOCKS_PER_TASK * block_bytes
    )
    partitioned = slices.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = scratch.save(
        partitioned.mapInArrow(to_blocks, suffix_sort.BLOCK_SCHEMA), "blocks"
    )
    scratch.release(slices)
    return suffix_sort.RecursionLevel(blocks, 1, total_bytes)


def _merge_runs(runs: Column) -> Column:
    """Merge adjacent or overlapping runs. Assumes both starts and ends are in ascending order."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (F.get(runs, i - 1)["end"] < run["start"])
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i == F.size(runs) - 1)
        | (run["end"] < F.get(runs, i + 1)["start"]),
    )
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _retained_text_bytes() -> Column:
    def slice_between_spans(text: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
        ends = F.array_append(F.col("spans.start"), F.length(text).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: _substring(text, start, end - start).cast("string"),
        )

    return F.array_join(let(F.col("text"), slice_between_spans), "").cast("binary")


def _substring(text: Column, start: Column, length: Column) -> Column:
    return F.substr(text, (start + 1).cast("int"), length.cast("int"))
