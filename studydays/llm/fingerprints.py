"""SimHash fingerprints (Charikar, 2002) and near-duplicate search within a Hamming radius.

The search follows Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). The bits are split into
blocks, and each hash table uses a subset of the blocks as its key.

One table per subset would be too many at a large radius, so subsets are chosen as in Pagh, "Locality-sensitive
Hashing without False Negatives" (2016). A section of depth d has blocks and tables numbered from 1 to 2^d - 1, and a
table uses a block when the bitwise AND of their numbers has odd parity. Any d - 1 blocks are then excluded from some
table. The depths of all sections sum to ``radius + 1``, so fingerprints within the radius always share a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydays.llm.documents import let, select_document_texts, split_words
from studydays.llm.linking import LinkStrategy, connect_buckets, tiled_bucket_join
from studydays.llm.scratch import Scratch, save
from studydays.operators.components import component_roots
from studydays.operators.frames import join_lookup

FINGERPRINT_BITS = 128
# Scattered edits to one word in 35 give a Jaccard similarity of 0.75 on five-word shingles. They rotate the weight
# vector by 14 degrees, flipping 10 bits with a standard deviation of 3. The radius allows for two standard deviations.
HAMMING_RADIUS = 16

_FINGERPRINT_FIELDS = ("high", "low")
_MAX_TERM_WEIGHT = 16
# Each 64-bit sum packs the counters for two bits, 32 positions apart. A text's total weight never exceeds its length.
_TWO_LANES = (1 << 32) + 1
# Limits how many hash tables are on disk at once during clustering.
_TABLES_PER_PASS = 20
# By default, the depth increases until the expected random collisions per bucket are at most this. The 766 tables at
# the maximum depth meet that limit for up to 190 billion fingerprints with uniformly distributed bits.
_MAX_RANDOM_COLLISIONS = 256
_DEPTHS = (3, 4, 5, 6, 9)


def simhash(docs: DataFrame, key: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each document's key and 128-bit SimHash ``fingerprint``, a struct of the longs ``high`` and ``low``.

    For each bit, every distinct word adds or subtracts its weight depending on that bit of its hash. The weight is
    the word's capped length, a proxy for rarity, times 1 + floor(log2(term frequency)). No corpus statistics are
    used, so identical texts have identical fingerprints in any corpus. Ties give 0, as do null and empty texts.
    Duplicate and null keys, extra columns and empty inputs follow the package conventions.
    """
    terms = select_document_texts(docs, key=key).select(
        *key, F.inline_outer(let(F.sort_array(split_words("text")), _run_length_encode))
    )
    weight = (1 + F.floor(F.log2("count"))) * F.least(
        F.length("term"), F.lit(_MAX_TERM_WEIGHT)
    )
    hashes = (
        F.xxhash64("term", F.lit(seed)).alias(field)
        for seed, field in enumerate(_FINGERPRINT_FIELDS)
    )
    weighted_hashes = terms.select(
        *key, F.coalesce(weight, F.lit(0)).alias("weight"), *hashes
    )

    def sum_bit_weights(field: str) -> Column:
        bit_pairs = (
            F.shiftrightunsigned(field, bit).bitwiseAND(_TWO_LANES) for bit in range(32)
        )
        return F.array(
            *(F.sum(bit_pair * F.col("weight")) for bit_pair in bit_pairs)
        ).alias(field)

    def compute_majority_bits(packed_sums: Column, bit: Column) -> Column:
        majority = [
            (2 * lane > F.col("total")).cast("long")
            for lane in (packed_sums % (1 << 32), F.shiftright(packed_sums, 32))
        ]
        return F.call_function(
            "shiftleft", majority[0] + F.shiftleft(majority[1], 32), bit
        )

    def pack_bits(field: str) -> Column:
        return F.aggregate(
            F.transform(field, compute_majority_bits),
            F.lit(0).cast("long"),
            lambda acc, x: acc.bitwiseOR(x),
        ).alias(field)

    bit_weights = weighted_hashes.groupBy(*key).agg(
        F.sum("weight").alias("total"), *map(sum_bit_weights, _FINGERPRINT_FIELDS)
    )
    return bit_weights.select(
        *key, F.struct(*map(pack_bits, _FINGERPRINT_FIELDS)).alias("fingerprint")
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return sum(
        F.bit_count(left[field].bitwiseXOR(right[field]))
        for field in _FINGERPRINT_FIELDS
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    return F.format_string(
        "%016x%016x", *(fingerprint[field] for field in _FINGERPRINT_FIELDS)
    )


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, depth: int | None = None
) -> DataFrame:
    """Assign each ``simhash`` row a ``class_id``: the lowest ``doc_id`` in its connected component.

    Fingerprints within ``radius`` bits are connected. ``fingerprints`` is read more than once, so materialize it
    first. A higher ``depth`` means more hash tables and fewer random collisions, but never changes the result. By
    default it is chosen from the number of fingerprints.
    """
    link_strategy = LinkStrategy(
        find_roots=component_roots,
        may_link=lambda left, right: distance(left["fingerprint"], right["fingerprint"])
        <= radius,
    )
    with Scratch(fingerprints.sparkSession) as scratch:
        nodes = scratch.save(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
            "fingerprints",
        )
        masks = _key_masks(
            radius, _choose_depth(radius, nodes.count()) if depth is None else depth
        )
        roots = None
        for start in range(0, len(masks), _TABLES_PER_PASS):
            with Scratch(fingerprints.sparkSession) as pass_scratch:
                postings = _tables(nodes, masks[start : start + _TABLES_PER_PASS])
                shared_buckets = postings.groupBy("bucket").count().where("count > 1")
                candidates = pass_scratch.save(
                    join_lookup(postings, shared_buckets, ["bucket"], "left_semi"),
                    "postings",
                )
                new_roots = connect_buckets(candidates, link_strategy, pass_scratch)
                if roots is not None:
                    new_roots = component_roots(new_roots.union(roots).toDF("a", "b"))
                previous_roots, roots = roots, scratch.save(new_roots, "roots")
                scratch.release(previous_roots)
        components = nodes.join(roots, "node", "left")
        labelled = fingerprints.select("doc_id", "fingerprint").join(
            components, "fingerprint"
        )
        return save(
            labelled.select("doc_id", F.coalesce("root", "node").alias("class_id")),
            "near-classes",
        )


def search(
    queries: DataFrame,
    index: DataFrame,
    radius: int = HAMMING_RADIUS,
    depth: int | None = None,
) -> DataFrame:
    """Find each distinct ``fingerprint`` in ``index`` within ``radius`` bits of a ``query_id``, with its ``distance``.

    Both inputs come from ``simhash`` and are read more than once. Indexed documents with identical fingerprints are
    reported once, with their lowest ``doc_id`` and their count ``n_docs``. See ``cluster_fingerprints`` for ``depth``.
    All ties on distance are returned, extra columns are ignored, and the result is empty if either input is empty.
    """
    masks = _key_masks(
        radius, _choose_depth(radius, index.count()) if depth is None else depth
    )
    aggregations = F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs")
    postings = _tables(index.groupBy("fingerprint").agg(*aggregations), masks)
    probes = _tables(queries.select("fingerprint").distinct(), masks).toDF(
        "sought", "bucket"
    )
    bucket_sizes = postings.groupBy("bucket").agg(F.count("*").alias("crowd"))
    candidates = tiled_bucket_join(
        join_lookup(probes, bucket_sizes, ["bucket"]),
        join_lookup(postings, bucket_sizes, ["bucket"]),
        "doc_id",
    )
    matches = candidates.withColumn(
        "distance", distance(F.col("sought"), F.col("fingerprint"))
    ).where(f"distance <= {radius}")
    query_fingerprints = queries.select(
        F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("sought")
    )
    return query_fingerprints.join(
        matches.drop("bucket", "tile").distinct(), "sought"
    ).drop("sought")


def _choose_depth(radius: int, n_fingerprints: int) -> int:
    """Return the smallest depth whose keys are long enough for ``n_fingerprints``, falling back to the maximum."""
    for depth in _DEPTHS:
        masks = _key_masks(radius, depth)
        if sum(
            n_fingerprints / 2 ** mask.bit_count() for mask in masks
        ) <= _MAX_RANDOM_COLLISIONS * len(masks):
            break
    return depth


def _key_masks(radius: int, depth: int) -> list[int]:
    """Return the key bitmask for each hash table. No section is deeper than ``depth``."""
    if not 0 <= radius < FINGERPRINT_BITS or depth < 1:
        raise ValueError(
            f"A radius of {radius} and a depth of {depth} do not fit {FINGERPRINT_BITS} bits."
        )
    n_sections, masks = radius // depth + 1, []
    for section in range(n_sections):
        n_blocks = (1 << (radius + 1 + section) // n_sections) - 1
        bits = range(
            FINGERPRINT_BITS * section // n_sections,
            FINGERPRINT_BITS * (section + 1) // n_sections,
        )
        block_by_bit = {
            bit: _block_for_bit(position, n_blocks) for position, bit in enumerate(bits)
        }
        for table in range(1, n_blocks + 1):
            masks.append(
                sum(
                    1 << bit
                    for bit, block in block_by_bit.items()
                    if (block & table).bit_count() % 2
                )
            )
    return masks


def _block_for_bit(position: int, n_blocks: int) -> int:
    """Map a bit position within a section to a block. Any mapping gives exact results, but a poor one gives short keys.

    Up to 63 blocks are assigned round-robin. With more, most stay empty, and the block numbers are the columns of a
    linear code of length 64 and distance 28: the position's bits, a constant 1, and the product of its halves in GF(8).
    """
    if n_blocks < 64:
        return n_blocks - position % n_blocks
    (left, right), product = divmod(position % 64, 8), 0
    for bit in range(3):
        product ^= left * (right >> bit & 1)
        left = (left << 1) ^ (0b1011 if left & 0b100 else 0)
    return (product << 7 | 1 << 6 | position % 64) & n_blocks


def _tables(df: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Explode each row into one row per hash table, with the hash of the table's mask and key as ``bucket``."""

    def mask_to_struct(mask: int) -> Column:
        signed_halves = ((half ^ 1 << 63) - (1 << 63) for half in divmod(mask, 1 << 64))
        return F.struct(
            *(
                F.lit(bits).cast("long").alias(field)
                for field, bits in zip(_FINGERPRINT_FIELDS, signed_halves)
            )
        )

    exploded = df.withColumn("table", F.explode(F.array(*map(mask_to_struct, masks))))
    key_bits = (
        F.col("fingerprint")[field].bitwiseAND(F.col("table")[field])
        for field in _FINGERPRINT_FIELDS
    )
    return exploded.select(*df.columns, F.xxhash64("table", *key_bits).alias("bucket"))


def _run_length_encode(sorted_terms: Column) -> Column:
    """Return each distinct ``term`` in a sorted array with its ``count``, followed by a trailing entry of nulls."""

    def encode_runs(starts: Column) -> Column:
        def build_entry(start: Column, i: Column) -> Column:
            return F.struct(
                F.get(sorted_terms, start).alias("term"),
                (F.get(starts, i + 1) - start).alias("count"),
            )

        return F.transform(starts, build_entry)

    positions = F.sequence(F.lit(0), F.size(sorted_terms))
    return let(
        F.filter(
            positions,
            lambda i: ~F.get(sorted_terms, i).eqNullSafe(F.get(sorted_terms, i - 1)),
        ),
        encode_runs,
    )
