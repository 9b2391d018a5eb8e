"""Exact and near-duplicate line removal across a corpus, using MinHash on character shingles."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.llm import arrays, exchange
from studydays.llm.documents import (
    validate_passthrough_columns,
    let,
    select_document_texts,
)
from studydays.llm.jaccard_join import as_ratio, set_components
from studydays.llm.linking import LinkStrategy, connect_buckets
from studydays.llm.memory import map_with_memory_release
from studydays.llm.scratch import Scratch, save
from studydays.llm.union_find import union_find
from studydays.operators.frames import join_lookup

_BLOCK_BYTES = 16 << 20
_CACHE_BYTES = 1 << 17
_BITMAP_WORDS = [f"bits_{word}" for word in range(16)]
# In a band request, ``count`` is the number of lines in the block with that band and ``check`` is the sum of their
# hashes. A count of 0 marks a whole-line request: ``key`` and ``check`` hold the line's digest, and ``doc_id`` is
# the first document in the block that contains it.
_REQUEST_DTYPE = np.dtype(
    [("key", "<u8"), ("check", "<i8"), ("doc_id", "<i8"), ("count", "<u4")]
)
_CANDIDATE_SCHEMA = "line_no: int, node: long, eccentricity: long, buckets: array<long>"
# The low bits of a bucket id store the logarithm of the bucket size.
_SIZE_BITS = 0x7F
_TAG_CHARS = 16


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH parameters.

    Lines with similarity s become candidates with probability 1 - (1 - s ** rows) ** bands (by default 99.8% at 0.8).
    """

    shingle_chars: int = 7
    bands: int = 16
    rows: int = 5

    def shingles(self, lines: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's distinct shingle hashes and the number of hashes per line."""
        return arrays.distinct_window_hashes(
            *_padded_code_points(lines, self.shingle_chars), self.shingle_chars
        )

    def tagged_shingles(self, tagged: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``shingles`` for lines prefixed with a hex tag. Lines with different tags share no shingles."""
        tags = [
            int(tag, 16)
            for tag in pc.utf8_slice_codeunits(tagged, 0, _TAG_CHARS).to_pylist()
        ]
        hashes, counts = self.shingles(
            pc.binary_replace_slice(tagged, 0, _TAG_CHARS, "")
        )
        return (
            arrays.mix64(hashes)
            ^ np.repeat(arrays.mix64(np.array(tags, np.uint64)), counts),
            counts,
        )

    def keys(self, lines: pa.ChunkedArray) -> np.ndarray:
        """Return one hash per band of each line's MinHash signature. Lines must be non-empty."""
        points, lengths = _padded_code_points(lines, self.shingle_chars)
        shingles = arrays.window_hashes(
            np.pad(points, (0, self.shingle_chars - 1)), self.shingle_chars, np.uint32
        )
        shingles ^= shingles >> np.uint32(15)
        # Replace windows that cross a line boundary with their line's first shingle.
        starts = arrays.segment_offsets(lengths)
        shingles[(starts + lengths)[:, None] - np.arange(1, self.shingle_chars)] = (
            shingles[starts, None]
        )
        factors = arrays.mix64(np.arange(self.bands * self.rows)) | np.uint64(1)
        signature = np.empty((len(factors), len(lengths)), np.uint32)
        permuted = np.empty_like(shingles)
        for minima, factor in zip(signature, factors.astype(np.uint32)):
            np.minimum.reduceat(
                np.multiply(shingles, factor, out=permuted), starts, out=minima
            )
        return arrays.mix64(
            (signature * factors[:, None])
            .reshape(self.bands, self.rows, -1)
            .sum(axis=1)
            .T
        )


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    banding: LshConfig = LshConfig(),
    keep: Sequence[str] = (),
    max_crowd: int = LinkStrategy.max_crowd,
) -> DataFrame:
    """Return each document's ``text`` without duplicate lines, the ``keep`` columns, ``n_lines`` and ``n_removed``.

    Text is split on ``\\n``. Two lines are linked if they are equal, or if they share a band and the exact Jaccard
    similarity of their shingles is at least ``threshold``. A line shorter than a shingle counts as one shingle.
    The first line of each connected component is retained, ordered by ``doc_id`` and then by position. Blank lines
    are always retained and are not counted. Null text is returned as an empty string. Duplicate and null ids,
    extra columns and empty tables follow the package conventions.

    Lines with a common substring can form a large bucket without being linked. Buckets with more than ``max_crowd``
    lines use a prefix join, which finds the same links as pairwise comparison. Names in ``keep`` that collide with
    output columns are rejected.
    """
    validate_passthrough_columns(keep, "doc_id", "text", "n_lines", "n_removed")
    texts = select_document_texts(docs, *keep)
    ratio = as_ratio(threshold)
    with Scratch(docs.sparkSession) as scratch:
        indexed = scratch.save(_index_lines(texts, banding), "indexed-lines")
        candidates = scratch.save(
            _with_sketch(_get_candidate_lines(indexed, texts), banding),
            "candidate-lines",
        )

        def link_large_buckets(members: DataFrame) -> DataFrame:
            member_ids = scratch.save(
                members.withColumn("doc_id", F.xxhash64("bucket", "node")),
                "crowd-places",
            )
            tagged = F.concat(F.lpad(F.hex("bucket"), _TAG_CHARS, "0"), "line").alias(
                "text"
            )
            lines = member_ids.join(candidates, "node").select("doc_id", tagged)
            components = set_components(lines, banding.tagged_shingles, 1, threshold)
            roots = member_ids.selectExpr("doc_id AS component_id", "node AS first")
            return (
                components.join(member_ids, "doc_id")
                .join(roots, "component_id")
                .select("node", "first")
            )

        strategy = LinkStrategy(
            find_roots=lambda edges: union_find(edges, scratch),
            confirm=lambda pairs: _verify_pairs(
                pairs, candidates, ratio, banding.shingle_chars
            ),
            eccentricity=lambda member: member["eccentricity"],
            sketches=candidates.select("node", "sketch.*"),
            may_match=lambda left, right: _may_match(left, right, ratio),
            join_crowds=link_large_buckets,
            max_crowd=max_crowd,
        )
        lines = indexed.select("doc_id", F.inline("candidates"))
        postings = lines.select(
            F.explode("buckets").alias("bucket"), "node", "eccentricity"
        )
        near_dups = _collect_near_duplicate_lines(
            lines, connect_buckets(postings, strategy, scratch)
        )
        removed = F.concat("repeats", F.coalesce("near_repeats", F.array())).alias(
            "removed"
        )
        removals = save(
            indexed.join(near_dups, "doc_id", "left").select(
                "doc_id", "n_lines", removed
            ),
            "removed-lines",
        )

    n_removed = F.size("removed").cast("long")
    text = F.when(
        n_removed > 0, let(F.split("text", "\n"), _join_retained_lines)
    ).otherwise(F.col("text"))
    joined = texts.join(removals, "doc_id")
    return joined.select(
        "doc_id", text.alias("text"), *keep, "n_lines", n_removed.alias("n_removed")
    )


def shingle_overlaps(
    left: pa.ChunkedArray, right: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact shingle intersection and union sizes for each pair of non-empty lines."""
    points, lengths = _padded_code_points(
        pa.chunked_array(left.chunks + right.chunks), width
    )
    alphabet = np.cumsum(np.bincount(points) > 0)
    digits = alphabet[points] - 1
    base = int(alphabet[-1])
    starts = arrays.window_starts(lengths, width)
    counts = arrays.window_counts(lengths, width)
    side, pair = np.divmod(np.arange(len(lengths)), len(left))

    # Encode each shingle as an integer prefixed by its pair index. Dense-rank the codes if they would overflow.
    codes, bound = np.repeat(pair, counts), len(left)
    for shift in range(width):
        if bound * base >= 1 << 62:
            codes, bound = np.unique(codes, return_inverse=True)[1], len(codes)
        codes = codes * base + digits[shift:][starts]
        bound = bound * base
    tagged = np.sort(2 * codes + np.repeat(side, counts))
    pair_starts = arrays.segment_offsets(counts.reshape(2, -1).sum(axis=0))
    total, union = (
        np.add.reduceat(arrays.run_start_mask(x), pair_starts, dtype=int)
        for x in (tagged, tagged >> 1)
    )
    return total - union, union


def _padded_code_points(
    lines: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    points, lengths = arrays.code_points(lines)
    return arrays.pad_short_segments(points + np.uint32(1), lengths, width)


def _index_lines(texts: DataFrame, banding: LshConfig) -> DataFrame:
    """Return each document's ``n_lines``, exact-duplicate line numbers (``repeats``) and ``candidates``.

    A candidate is the first occurrence of a line that shares bands with other lines. Bands containing the same
    lines collapse into one entry of ``buckets``. ``eccentricity`` is lowest for the line with the most frequent
    bands, which tends to be the original in a cluster of near-duplicates.
    """
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    line_count = texts.agg(F.sum(newline_count + 1)).first()[0] or 0
    n_partitions = exchange.choose_partition_count(
        texts.sparkSession, line_count * (banding.bands + 1)
    )

    def build_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[exchange.RequestBatch]:
        first_node = TaskContext.get().partitionId() << 36
        for block in arrays.rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
            request_batch = _build_line_requests(
                block, banding, n_partitions, first_node
            )
            first_node += len(request_batch.memo["nodes"])
            yield request_batch

    service = exchange.PartitionService(
        _REQUEST_DTYPE, np.dtype("<i8"), _handle_line_requests
    )
    schema = f"doc_id long, n_lines long, repeats array<int>, candidates array<struct<{_CANDIDATE_SCHEMA}>>"
    sorted_docs = texts.select("doc_id", "text").sortWithinPartitions("doc_id")
    return exchange.exchange_requests(
        sorted_docs,
        build_requests,
        service,
        _build_document_index,
        schema,
        n_partitions,
    )


def _build_line_requests(
    block: pa.Table, banding: LshConfig, n_partitions: int, first_node: int
) -> exchange.RequestBatch:
    split = pc.split_pattern(block["text"], "\n")
    lines = pa.table({"line": pc.list_flatten(split)})
    lines_per_doc = pc.list_value_length(split).to_numpy()
    sizes = (
        pc.binary_length(lines["line"]).to_numpy()
        * ~pc.ascii_is_space(lines["line"]).to_numpy()
    )
    line_bytes = lines["line"].cast(pa.large_binary()).to_pylist()
    digests = np.frombuffer(
        b"".join(hashlib.blake2b(line, digest_size=16).digest() for line in line_bytes),
        "S16",
    )
    is_first = np.zeros(len(sizes), bool)
    is_first[np.unique(digests, return_index=True)[1]] = True
    is_first &= sizes > 0
    rows = np.flatnonzero(is_first)
    doc_index = arrays.segment_ids(lines_per_doc)

    line_requests = np.zeros(len(rows), _REQUEST_DTYPE)
    line_requests["key"], line_requests["check"] = (
        digests[rows].view("<i8").reshape(-1, 2).T
    )
    line_requests["doc_id"] = block["doc_id"].to_numpy()[doc_index[rows]]
    batches = arrays.rebatch_by_bytes(
        lines.filter(is_first).to_batches(), "line", _CACHE_BYTES
    )
    keys = np.concatenate(
        [
            np.empty(0, np.uint64),
            *(banding.keys(batch["line"]).ravel() for batch in batches),
        ]
    )
    key_order = np.argsort(keys)
    digest_order = np.argsort(line_requests["key"])
    keys = keys[key_order]
    line_indices = (key_order // banding.bands).astype(np.int32)
    starts, counts = arrays.run_starts_and_lengths(arrays.run_start_mask(keys))
    band_requests = np.zeros(len(starts), _REQUEST_DTYPE)
    band_requests["key"], band_requests["count"] = keys[starts], counts
    band_requests["check"] = np.add.reduceat(
        line_requests["check"][line_indices], starts
    )

    insert_positions = np.searchsorted(
        band_requests["key"], line_requests["key"][digest_order]
    )
    requests = np.insert(band_requests, insert_positions, line_requests[digest_order])
    context = {
        "ids": block["doc_id"].to_numpy(),
        "per_doc": lines_per_doc,
        "sizes": sizes,
        "rows": rows,
        "nodes": first_node + np.arange(len(rows)),
        "holders": line_indices,
        "counts": band_requests["count"],
        "asked_at": (insert_positions + np.arange(len(rows)))[np.argsort(digest_order)],
    }
    return exchange.RequestBatch(
        requests, exchange.partition_for_hashes(requests["key"], n_partitions), context
    )


def _handle_line_requests(part: int, requests: np.ndarray) -> np.ndarray:
    """Return the bucket id for a band shared by distinct lines, 1 for a line seen in an earlier document, else 0."""
    order = np.argsort(requests["key"], kind="stable")
    is_run_start = arrays.run_start_mask(requests["key"][order])
    shared = order[
        ~(is_run_start & np.append(is_run_start[1:], True))
        | (requests["count"] > 1)[order]
    ]
    shared = shared[
        np.lexsort([requests[name][shared] for name in ("doc_id", "check", "key")])
    ]
    key, checksum, count = (
        requests[name][shared] for name in ("key", "check", "count")
    )
    (starts, sizes), is_first = arrays.run_starts_and_lengths(
        arrays.run_start_mask(key)
    ), arrays.run_start_mask(key, checksum)
    line_counts, hash_sums = (
        np.add.reduceat(x.astype(np.int64) * is_first, starts)
        for x in (count, checksum)
    )
    buckets = (
        hash_sums & ~_SIZE_BITS | np.ceil(2 * np.log2(line_counts + 1)).astype(np.int64)
    ) * (line_counts > 1)
    responses = np.zeros(len(requests), np.int64)
    responses[shared] = np.where(count > 0, np.repeat(buckets, sizes), ~is_first)
    return responses


def _build_document_index(context: exchange.Arrays, responses: np.ndarray) -> pa.Table:
    rows = context["rows"]
    is_original = responses[context["asked_at"]] == 0
    doc_index = arrays.segment_ids(context["per_doc"])
    line_no = arrays.concat_ranges(0, context["per_doc"]).astype(np.int32)
    is_duplicate = context["sizes"] > 0
    is_duplicate[rows[is_original]] = False

    def count_per_doc(lines: np.ndarray) -> np.ndarray:
        return np.bincount(doc_index[lines], minlength=len(context["ids"]))

    line_indices, buckets = exchange.responses_by_owner(
        context, np.delete(responses, context["asked_at"])
    )
    frequency_score = np.bincount(line_indices, buckets & _SIZE_BITS, len(rows)).astype(
        np.int64
    )
    order = np.lexsort((buckets, line_indices))
    postings = order[
        arrays.run_start_mask(buckets[order], line_indices[order])
        & is_original[line_indices[order]]
    ]
    selected, n_buckets = np.unique(line_indices[postings], return_counts=True)
    candidates = {
        "line_no": line_no[rows[selected]],
        "node": context["nodes"][selected],
        "eccentricity": context["sizes"][rows[selected]]
        - (frequency_score[selected] << 32),
        "buckets": arrays.list_array(buckets[postings], n_buckets),
    }
    columns = {
        "doc_id": context["ids"],
        "n_lines": count_per_doc(context["sizes"] > 0),
        "repeats": arrays.list_array(
            line_no[is_duplicate], count_per_doc(is_duplicate)
        ),
        "candidates": arrays.list_array(
            pa.record_batch(candidates).to_struct_array(), count_per_doc(rows[selected])
        ),
    }
    return pa.table(columns)


def _get_candidate_lines(indexed: DataFrame, texts: DataFrame) -> DataFrame:
    def select_lines(lines: Column) -> Column:
        return F.zip_with(
            "node", "line_no", lambda node, line_no: F.struct(node, lines[line_no])
        )

    candidates = indexed.select(
        "doc_id", "candidates.node", "candidates.line_no"
    ).where(F.size("node") > 0)
    return texts.join(candidates, "doc_id").select(
        F.inline(let(F.split("text", "\n"), select_lines)).alias("node", "line")
    )


def _with_sketch(lines: DataFrame, banding: LshConfig) -> DataFrame:
    """Add a ``sketch`` column with each line's shingle count and a parity bitmap (each shingle toggles one bit)."""
    bits = 64 * len(_BITMAP_WORDS)

    def add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_bytes(
            batches, "line", _CACHE_BYTES, per_row=256
        ):
            hashes, sizes = banding.shingles(block["line"])
            bit_indices = arrays.segment_ids(
                sizes
            ) * bits + exchange.partition_for_hashes(hashes, bits)
            bitmaps = np.packbits(
                np.bincount(bit_indices, minlength=len(sizes) * bits).astype(np.uint8)
                & 1
            ).view(np.int64)
            fields = pa.StructArray.from_arrays(
                [sizes, *bitmaps.reshape(len(sizes), -1).T], ["size", *_BITMAP_WORDS]
            )
            yield from block.append_column("sketch", fields).to_batches()

    fields = ", ".join(f"{name}: long" for name in ["size", *_BITMAP_WORDS])
    return lines.mapInArrow(
        map_with_memory_release(add_sketches),
        f"node long, line string, sketch struct<{fields}>",
    )


def _may_match(left: Column, right: Column, ratio: Fraction) -> Column:
    """Prefilter pairs by bitmap Hamming distance.

    The distance is a lower bound on the number of differing shingles, so there are no false negatives.
    """
    hamming_distance = sum(
        F.bit_count(left[word].bitwiseXOR(right[word])) for word in _BITMAP_WORDS
    )
    p, q = ratio.numerator, ratio.denominator
    return hamming_distance * (q + p) <= (left["size"] + right["size"]) * (q - p)


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, ratio: Fraction, width: int
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_bytes(batches, "line_a", _CACHE_BYTES // 4):
            intersection, union = shingle_overlaps(
                block["line_a"], block["line_b"], width
            )
            is_link = intersection * ratio.denominator >= union * ratio.numerator
            yield from block.select(["a", "b"]).filter(is_link).to_batches()

    for side in "ab":
        pairs = pairs.join(
            candidates.toDF(side, f"line_{side}", f"sketch_{side}"), side
        )
    filtered = pairs.where(_may_match(F.col("sketch_a"), F.col("sketch_b"), ratio))
    return filtered.select("a", "b", "line_a", "line_b").mapInArrow(
        map_with_memory_release(verify), "a long, b long"
    )


def _collect_near_duplicate_lines(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``near_repeats`` per document: the line numbers of all but the first line of each component."""
    position = F.struct("doc_id", "line_no")
    labelled = lines.join(roots, "node", "left").select(
        F.coalesce("root", "node").alias("root"), position.alias("place")
    )
    first_lines = labelled.groupBy("root").agg(F.min("place").alias("first"))
    duplicates = (
        join_lookup(labelled, first_lines, ["root"])
        .where(F.col("place") != F.col("first"))
        .select("place.*")
    )
    return duplicates.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("near_repeats")
    )


def _join_retained_lines(lines: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    return F.array_join(
        F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
    )
