"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Each shingle is a token, and tokens are ordered by ascending frequency. Two sets with enough overlap must share a
prefix token. A single frequent token would generate many candidate pairs, so high-frequency classes are indexed in
pairs or triples, and prefixes are extended to avoid false negatives (Wang et al., "Local Similarity Search for
Unstructured Text", 2016). Candidate pairs are then verified against their full token sets.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays.llm import arrays, exchange
from studydays.llm.documents import total_text_bytes, select_document_texts
from studydays.llm.linking import LinkStrategy, connect_buckets
from studydays.llm.memory import map_with_memory_release
from studydays.llm.scratch import Scratch, save
from studydays.llm.union_find import union_find
from studydays.operators.frames import join_lookup

Shingler = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]

CLASS_LIMITS = (16, 1024)

_BLOCK_TOKENS = 1_400_000
_CACHE_BYTES = 1 << 17
_BYTES_PER_WORD = 6
# A token id packs its frequency band, partition and rank in that partition, so tokens sort from rare to frequent.
_BAND_SHIFT, _PART_SHIFT = 56, 32


def similarity_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in its connected component.

    A document's set holds its distinct shingles of ``shingle_words`` words, with ASCII letters lowercased; a shorter
    text is one shingle. Shingles are identified by 64-bit hashes. Two documents are linked if the Jaccard similarity
    of their sets is at least ``threshold``. Tokens with a document frequency up to ``class_limits[0]`` are indexed
    individually, those up to the next limit in pairs, and so on. The limits affect performance but not the result.

    A null text or one without words has an empty set and matches nothing. Duplicate and null ids, extra columns
    and empty tables are handled according to the package conventions.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs a word.")
    shingler = partial(shingle_sets, width=shingle_words)
    return set_components(
        select_document_texts(docs), shingler, _BYTES_PER_WORD, threshold, class_limits
    )


def set_components(
    texts: DataFrame,
    shingler: Shingler,
    bytes_per_token: int,
    threshold: float,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Generalize ``similarity_components`` to any ``shingler`` returning distinct token hashes and per-text counts."""
    ratio = as_ratio(threshold)
    with Scratch(texts.sparkSession) as scratch:
        sets = scratch.save(
            _find_shared_tokens(texts, ratio, shingler, bytes_per_token), "sets"
        )
        digests = sets.where(F.col("digest").isNotNull()).select("doc_id", "digest")
        canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("node"))
        duplicates = scratch.save(
            join_lookup(digests, canonical_ids, ["digest"])
            .where("doc_id != node")
            .drop("digest"),
            "copies",
        )
        distinct_sets = sets.where(F.size("tokens") > 0).join(
            duplicates, "doc_id", "left_anti"
        )
        distinct_sets = scratch.save(
            distinct_sets.select("doc_id", "n_shingles", "tokens"), "distinct-sets"
        )

        postings = scratch.save(
            _index_prefixes(distinct_sets, ratio, class_limits), "postings"
        )
        strategy = LinkStrategy(
            find_roots=lambda edges: union_find(edges, scratch),
            may_link=lambda left, right: (left["size"] <= right["reach"])
            & (right["size"] <= left["reach"]),
            confirm=lambda pairs: _verify_pairs(pairs, distinct_sets, ratio),
            eccentricity=lambda member: member["size"] / member["reach"],
        )
        roots = connect_buckets(
            scratch.save(_prune_postings(postings), "postings"), strategy, scratch
        )

        nodes = sets.join(duplicates, "doc_id", "left").withColumn(
            "node", F.coalesce("node", "doc_id")
        )
        component = F.coalesce("root", "node").alias("component_id")
        return save(
            nodes.join(roots, "node", "left").select("doc_id", "n_shingles", component),
            "components",
        )


def as_ratio(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so boundary cases are compared with exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    return Fraction(threshold).limit_denominator(10_000)


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and the number of hashes per text."""
    data, lengths = arrays.utf8_bytes(texts)
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    is_word_start = in_word & arrays.run_start_mask(in_word)
    text_starts = arrays.segment_offsets(lengths)[lengths > 0]
    is_word_start[text_starts] = in_word[text_starts]
    word_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_word_start), np.cumsum(lengths)), prepend=0
    )

    word_bytes = data[in_word]
    word_bytes += (word_bytes - np.uint8(65) < 26) * np.uint8(32)
    word_starts, word_lengths = arrays.run_starts_and_lengths(is_word_start[in_word])
    factors = arrays.mix64(np.arange(word_lengths.max(initial=0))) | np.uint64(1)
    word_hashes = arrays.mix64(
        np.add.reduceat(
            factors[arrays.concat_ranges(0, word_lengths)] * (word_bytes + np.uint8(1)),
            word_starts,
        )
    )
    return arrays.distinct_window_hashes(
        *arrays.pad_short_segments(word_hashes, word_counts, width), width
    )


def prefix_signatures(
    tokens: np.ndarray,
    shared_counts: np.ndarray,
    sizes: np.ndarray,
    ratio: Fraction,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and reach of every prefix signature.

    ``tokens`` holds each set's sorted shared tokens, ``shared_counts`` their number per set, and ``sizes`` the full
    set sizes.

    A class of k-token combinations is split into groups, and tokens are combined only within a group. Two sets with
    no common signature share at most k - 1 tokens per group, so each additional token is a guaranteed mismatch.
    The prefix ends once the mismatches rule out a match. A signature's reach is the maximum size of a matching set,
    given the mismatches that precede the signature.

    The number of groups grows with the set size, which keeps the signature count linear. Both sets of a pair must
    use the same number, so a set is indexed at every power-of-two size level that a smaller matching set could have.
    """
    p, q = ratio.numerator, ratio.denominator
    min_overlap = -(-sizes * p // q)
    min_level, max_level = (
        np.log2(bound).astype(np.int64) for bound in (min_overlap, sizes)
    )
    view_to_set = arrays.segment_ids(max_level - min_level + 1)
    level = arrays.concat_ranges(min_level, max_level - min_level + 1)
    view = arrays.segment_ids(shared_counts[view_to_set])
    token = tokens[
        arrays.concat_ranges(
            arrays.segment_offsets(shared_counts)[view_to_set],
            shared_counts[view_to_set],
        )
    ]

    # Cap the group count so the number of tokens that are not guaranteed mismatches stays below the minimum overlap.
    slack_per_group = sum(range(len(class_limits) + 1))
    n_groups = ((-(-(p << level) // q) - 1) // (slack_per_group + 1))[view]
    token_class = np.searchsorted(
        _frequency_band(np.array(class_limits)), token >> _BAND_SHIFT
    ) * (n_groups > 0)
    token_hashes = arrays.mix64(token)
    group = (
        (token_hashes >> np.uint64(1)).view(np.int64)
        % np.maximum(n_groups, 1)
        * (token_class > 0)
    )
    group_key = (
        view.astype(np.int64) * (len(class_limits) + 1) + token_class
    ) << 32 | group
    group_order = np.argsort(group_key, kind="stable")
    rank_in_group = arrays.concat_ranges(
        0,
        arrays.run_starts_and_lengths(arrays.run_start_mask(group_key[group_order]))[1],
    )

    is_mismatch = np.empty(len(token), bool)
    is_mismatch[group_order] = rank_in_group >= token_class[group_order]
    mismatches = arrays.segment_offsets(is_mismatch)
    mismatches += (
        (sizes - shared_counts)[view_to_set]
        - mismatches[arrays.segment_offsets(shared_counts[view_to_set])]
    )[view]
    size = sizes[view_to_set][view]
    reach = (size - mismatches) * (p + q) // p - size
    in_prefix = reach >= np.maximum(min_overlap[view_to_set], 1 << level)[view]

    results = []
    for n_extra_tokens in range(len(class_limits) + 1):
        positions = np.flatnonzero(
            (in_prefix & (token_class == n_extra_tokens))[group_order]
        )
        last_index = group_order[positions]
        signature = token_hashes[last_index]
        for _ in range(n_extra_tokens):
            n_choices = rank_in_group[positions]
            positions = arrays.concat_ranges(positions - n_choices, n_choices)
            last_index = np.repeat(last_index, n_choices)
            signature = (
                np.repeat(signature, n_choices) + token_hashes[group_order[positions]]
            )
        results.append(
            (
                view_to_set[view[last_index]],
                signature.view(np.int64) ^ level[view[last_index]],
                reach[last_index],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*results))


def _frequency_band(frequency: np.ndarray) -> np.ndarray:
    """Bucket document frequencies by powers of sqrt(2). Band 0 means a single document."""
    return np.ceil(2 * np.log2(frequency)).astype(np.int64)


def _find_shared_tokens(
    texts: DataFrame, ratio: Fraction, shingler: Shingler, bytes_per_token: int
) -> DataFrame:
    """Compute shingle document frequencies and reduce each set to its size and the ``tokens`` shared with other sets.

    A set with too few shared tokens to match gets an empty token list. A set whose tokens are all shared may be an
    exact duplicate, so it gets a ``digest``.
    """
    n_partitions = exchange.choose_partition_count(
        texts.sparkSession, total_text_bytes(texts) / bytes_per_token
    )

    def build_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[exchange.RequestBatch]:
        for block in arrays.rebatch_by_bytes(
            batches, "text", _BLOCK_TOKENS * bytes_per_token
        ):
            chunks = arrays.rebatch_by_bytes(block.to_batches(), "text", _CACHE_BYTES)
            hashes, sizes = map(
                np.concatenate, zip(*(shingler(chunk["text"]) for chunk in chunks))
            )
            yield exchange.build_count_requests(
                hashes,
                arrays.segment_ids(sizes),
                n_partitions,
                ids=block["doc_id"].to_numpy(),
                sizes=sizes,
            )

    def assign_token_ids(partition_id: int, requests: np.ndarray) -> np.ndarray:
        frequency, rank = exchange.aggregate_count_requests(requests)
        tokens = np.zeros(len(rank), np.int64)
        is_shared = frequency > 1
        tokens[is_shared] = (
            _frequency_band(frequency[is_shared]) << _BAND_SHIFT
            | partition_id << _PART_SHIFT
            | rank[is_shared]
        )
        return tokens

    def build_token_sets(context: exchange.Arrays, responses: np.ndarray) -> pa.Table:
        (doc_index, tokens), sizes = (
            exchange.responses_by_owner(context, responses),
            context["sizes"],
        )
        shared_counts = np.bincount(doc_index, minlength=len(sizes))
        shared_counts *= shared_counts * ratio.denominator >= sizes * ratio.numerator
        can_match = shared_counts[doc_index] > 0
        tokens = tokens[can_match][np.argsort(doc_index[can_match], kind="stable")]
        digests = [None] * len(sizes)
        starts = arrays.segment_offsets(shared_counts)
        for index in np.flatnonzero(shared_counts):
            doc_tokens = tokens[starts[index] : starts[index] + shared_counts[index]]
            doc_tokens.sort()
            digests[index] = (
                hashlib.blake2b(doc_tokens, digest_size=16).digest()
                if len(doc_tokens) == sizes[index]
                else None
            )
        columns = [
            context["ids"],
            sizes,
            arrays.list_array(tokens, shared_counts),
            pa.array(digests, pa.binary()),
        ]
        return pa.table(columns, ["doc_id", "n_shingles", "tokens", "digest"])

    service = exchange.PartitionService(
        exchange.KEY_COUNT, np.dtype("<i8"), assign_token_ids
    )
    schema = "doc_id long, n_shingles long, tokens array<long>, digest binary"
    return exchange.exchange_requests(
        texts.sortWithinPartitions("doc_id"),
        build_requests,
        service,
        build_token_sets,
        schema,
        n_partitions,
    )


def _index_prefixes(
    sets: DataFrame, ratio: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["tokens"]).to_numpy().astype(np.int64)
            for start, count in zip(
                *arrays.run_starts_and_lengths(
                    arrays.run_start_mask(np.cumsum(lengths) // _CACHE_BYTES)
                )
            ):
                chunk = batch.slice(start, count)
                tokens = chunk["tokens"].flatten().to_numpy()
                sizes = chunk["n_shingles"].to_numpy()
                row, bucket, reach = prefix_signatures(
                    tokens, lengths[start:][:count], sizes, ratio, class_limits
                )
                columns = {
                    "bucket": bucket,
                    "node": chunk["doc_id"].take(row),
                    "size": sizes[row],
                    "reach": reach,
                }
                yield pa.record_batch(columns)

    return sets.mapInArrow(
        map_with_memory_release(build_postings),
        "bucket long, node long, size long, reach long",
    )


def _prune_postings(postings: DataFrame) -> DataFrame:
    """Drop postings in singleton buckets and those whose size or reach rules out every match in their bucket."""
    bounds = F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    bucket_stats = (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("members"), *bounds)
        .where("members > 1")
    )
    candidates = join_lookup(postings, bucket_stats, ["bucket"]).where(
        "reach >= smallest AND size <= farthest"
    )
    return candidates.select(*postings.columns)


def _verify_pairs(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(sets.toDF(side, f"size_{side}", f"tokens_{side}"), side)
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
    total_size = F.col("size_a") + F.col("size_b")
    return pairs.where(
        overlap * (ratio.numerator + ratio.denominator) >= total_size * ratio.numerator
    )
