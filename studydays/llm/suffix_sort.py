"""Distributed fixed-depth suffix sort using the difference cover {1, 2} modulo 3 (DC3).

This is the algorithm of Kärkkäinen and Sanders (2003), with every sort and merge done as a sample sort across the
cluster (Kulla and Sanders, 2007):

1. Sort the symbol triples that start at the sampled positions, 1 and 2 modulo 3, and assign each its rank.
2. Encode each string with those ranks and recurse to a third of the depth. This ranks the sampled suffixes.
3. Merge all suffixes. A shift of at most two puts any pair at sampled positions, so comparing them takes only a few
   symbols and a rank.

A *window* is a suffix truncated to the sort depth. Strings are stored in *blocks*: rows with a ``block`` number and a
``state`` that holds the ``lengths`` of the strings and their ``symbols``. Symbols, ranks and sort records are all
fixed-width byte strings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studydays.llm import arrays, exchange
from studydays.llm.arrays import restore_order
from studydays.llm.exchange import Arrays
from studydays.llm.scratch import Scratch, thrifty
from studydays.workspace import task_count

BLOCK_SCHEMA = "block long, state binary"

# Base case of the recursion: windows up to this length are compared directly.
_MAX_DIRECT_DEPTH = 10
_RANK_BYTES = 4
_PARTITION_BYTES = 64 << 20
_INDEX_BYTES = 24
_SAMPLES_PER_PARTITION = 32
# For each pair of residues modulo 3, the shift that moves both to sampled positions.
_DIFFERENCE_COVER_SHIFTS = {(0, 1): 1, (0, 2): 2, (1, 2): 0}
_ORIGIN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4")])


class RecursionLevel(NamedTuple):
    """The blocks at one recursion level, with their symbol width and approximate symbol count."""

    blocks: DataFrame
    symbol_bytes: int
    size: int


def find_duplicate_windows(
    text: RecursionLevel, depth: int, scratch: Scratch
) -> DataFrame:
    """Return each run of duplicate windows as ``doc_id``, its first window's ``start`` and its last window's ``end``.

    Each block state in ``text`` must also hold the ``doc_id`` and ``start`` of its strings, in ascending order. Equal
    windows are adjacent once sorted, and all but the earliest occurrence are duplicates.
    """
    blocks, ordering = _build_window_ordering(text, depth, scratch)
    splitters, num_partitions = _choose_splitters(blocks, ordering, text.size)

    def build_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[exchange.RequestBatch]:
        for state in _iter_block_states(batches):
            records, partition_ids, context = _build_rank_request(
                ordering, state, splitters
            )
            string_ids, offsets = (
                column[context["asked"]] for column in ordering.places(state["lengths"])
            )
            origins = np.empty(len(records), _ORIGIN_DTYPE)
            origins["doc_id"], origins["start"] = (
                state["doc_id"][string_ids],
                state["start"][string_ids] + offsets,
            )
            context |= {"doc_id": state["doc_id"], "start": state["start"]}
            yield exchange.RequestBatch(
                _concat_byte_matrices(
                    _to_byte_matrix(records), _to_byte_matrix(origins)
                ),
                partition_ids,
                context,
            )

    def flag_duplicates(partition_id: int, requests: np.ndarray) -> np.ndarray:
        sort_indices, is_run_start = ordering.arrange(
            _concat_byte_matrices(_to_byte_matrix(requests)[:, : ordering.width])
        )
        origins = _concat_byte_matrices(_to_byte_matrix(requests)[:, ordering.width :])[
            sort_indices
        ].view(_ORIGIN_DTYPE)
        (run_starts, run_lengths), is_earliest = arrays.run_starts_and_lengths(
            is_run_start
        ), np.ones(len(sort_indices), bool)
        for name in _ORIGIN_DTYPE.names:
            values = np.where(
                is_earliest, origins[name], np.iinfo(_ORIGIN_DTYPE[name]).max
            )
            is_earliest &= values == np.repeat(
                np.minimum.reduceat(values, run_starts), run_lengths
            )
        return restore_order(~is_earliest, sort_indices)

    def build_spans(context: Arrays, responses: np.ndarray) -> pa.Table:
        is_duplicate = _expand_responses(context, responses) | (context["distance"] > 0)
        string_ids, offsets = ordering.places(context["lengths"])
        run_starts, run_lengths = arrays.run_starts_and_lengths(
            arrays.run_start_mask(is_duplicate, string_ids)
        )
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        start = context["start"][string_ids[run_starts]] + offsets[run_starts]
        return pa.table(
            {
                "doc_id": context["doc_id"][string_ids[run_starts]],
                "start": start,
                "end": start + run_lengths - 1 + depth,
            }
        )

    service = exchange.PartitionService(
        np.dtype(f"S{ordering.width + _ORIGIN_DTYPE.itemsize}"),
        np.dtype(bool),
        flag_duplicates,
    )
    return exchange.exchange_requests(
        blocks,
        build_requests,
        service,
        build_spans,
        "doc_id long, start long, end long",
        num_partitions,
    )


@dataclass(frozen=True)
class _WindowOrdering:
    """Orders all windows of ``depth`` symbols by comparing the symbols directly."""

    symbol_bytes: int
    depth: int

    @property
    def width(self) -> int:
        return self.symbol_bytes * self.depth

    def counts(self, lengths: np.ndarray) -> np.ndarray:
        """Return the lengths of the strings formed by replacing each record with its rank."""
        return arrays.window_counts(lengths, self.depth)

    def places(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's string index and its offset within that string."""
        return arrays.segment_ids(self.counts(lengths)), arrays.concat_ranges(
            0, self.counts(lengths)
        )

    def records(
        self, state: Arrays, string_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return _extract_windows(
            state["symbols"],
            arrays.segment_offsets(state["lengths"])[string_ids] + offsets,
            self.depth,
        )

    def arrange(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the records, and a mask marking the start of each run of equal records."""
        sort_indices = np.argsort(records, kind="stable")
        return sort_indices, arrays.run_start_mask(records[sort_indices])


@dataclass(frozen=True)
class _SampledTriples(_WindowOrdering):
    """Orders the triples at offsets 1, 4, 7, ... and 2, 5, 8, ..., so each string yields two strings of ranks."""

    depth: int = 3

    def counts(self, lengths: np.ndarray) -> np.ndarray:
        return (np.maximum(lengths[:, None] - (1, 2), 0) // 3).ravel()

    def places(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        reduced_ids, reduced_offsets = super().places(lengths)
        return reduced_ids >> 1, 1 + (reduced_ids & 1) + 3 * reduced_offsets


@dataclass(frozen=True)
class _DifferenceCoverOrdering(_WindowOrdering):
    """Orders long windows using the ``ranks`` of the sampled windows of ``3 * sample_depth`` symbols.

    A record holds its position modulo 3, its first two symbols, the ranks at the next positions that are 1
    and 2 modulo 3, and its symbols from ``3 * sample_depth`` onward.
    """

    rank_bytes: int

    @property
    def width(self) -> int:
        return (
            1
            + 2 * self.rank_bytes
            + self.symbol_bytes * (2 + self.depth - 3 * sample_depth(self.depth))
        )

    def records(
        self, state: Arrays, string_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        reduced_depth = sample_depth(self.depth)
        reduced_lengths = _SampledTriples(self.symbol_bytes).counts(state["lengths"])
        rank_offsets = arrays.segment_offsets(
            arrays.window_counts(reduced_lengths, reduced_depth)
        )
        positions = arrays.segment_offsets(state["lengths"])[string_ids] + offsets
        fields = (
            (offsets % 3).astype(np.uint8),
            _extract_windows(state["symbols"], positions, 2),
            state["ranks"][rank_offsets[0::2][string_ids] + (offsets + 1) // 3],
            state["ranks"][rank_offsets[1::2][string_ids] + offsets // 3],
            _extract_windows(
                state["symbols"],
                positions + 3 * reduced_depth,
                self.depth - 3 * reduced_depth,
            ),
        )
        return _concat_byte_matrices(*map(_to_byte_matrix, fields))

    def arrange(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort each residue class, merge the classes pairwise, and compare adjacent prefixes in each merge."""
        class_indices, keys = [], {}
        for residue in range(3):
            indices = np.flatnonzero(_to_byte_matrix(records)[:, 0] == residue)
            fields = _to_byte_matrix(records[indices])
            keys_by_shift = {
                shift: self._key(fields, residue, shift)
                for shift in range(3)
                if (residue + shift) % 3
            }
            sort_indices = np.argsort(keys_by_shift[min(keys_by_shift)], kind="stable")
            class_indices.append(indices[sort_indices])
            keys |= {
                (residue, shift): key[sort_indices]
                for shift, key in keys_by_shift.items()
            }

        class_positions = [-np.arange(len(indices)) for indices in class_indices]
        class_run_masks = [np.ones(len(indices), bool) for indices in class_indices]
        for pair, shift in _DIFFERENCE_COVER_SHIFTS.items():
            merge_order, is_run_start = super().arrange(
                np.concatenate([keys[residue, shift] for residue in pair])
            )
            split_at = [len(class_indices[pair[0]])]
            merge_results = np.split(
                restore_order(np.arange(len(merge_order)), merge_order), split_at
            ), np.split(restore_order(is_run_start, merge_order), split_at)
            for residue, positions, run_mask in zip(pair, *merge_results):
                class_positions[residue] += positions
                class_run_masks[residue] &= run_mask
        positions = np.concatenate(class_positions)
        return restore_order(np.concatenate(class_indices), positions), restore_order(
            np.concatenate(class_run_masks), positions
        )

    def _key(self, fields: np.ndarray, residue: int, shift: int) -> np.ndarray:
        """Build a window's full sort key: ``shift`` symbols, the rank of the sampled window there, and the tail."""
        prefix_bytes = shift * self.symbol_bytes
        ranks_start = 1 + 2 * self.symbol_bytes
        rank_offset = ranks_start + ((residue + shift) % 3 - 1) * self.rank_bytes
        tail = fields[:, ranks_start + 2 * self.rank_bytes + prefix_bytes :]
        return _concat_byte_matrices(
            fields[:, 1 : 1 + prefix_bytes],
            fields[:, rank_offset : rank_offset + self.rank_bytes],
            tail,
        )


def sample_depth(depth: int) -> int:
    """Return the number of triples that fit in a window after its first two symbols."""
    return (depth - 2) // 3


def _build_window_ordering(
    level: RecursionLevel, depth: int, scratch: Scratch
) -> tuple[DataFrame, _WindowOrdering]:
    """Return a level's blocks, joined with sample ranks if needed, and the ordering for its windows."""
    if depth <= _MAX_DIRECT_DEPTH:
        return level.blocks, _WindowOrdering(level.symbol_bytes, depth)
    reduced = _assign_ranks(
        level.blocks, _SampledTriples(level.symbol_bytes), level.size * 2 // 3, scratch
    )
    with Scratch(level.blocks.sparkSession) as nested_scratch:
        ranked = _assign_ranks(
            *_build_window_ordering(reduced, sample_depth(depth), nested_scratch),
            reduced.size,
            scratch,
        )
    scratch.release(reduced.blocks)
    blocks = level.blocks.join(
        ranked.blocks.withColumnRenamed("state", "ranked"), "block"
    )
    return blocks.sortWithinPartitions("block"), _DifferenceCoverOrdering(
        level.symbol_bytes, depth, ranked.symbol_bytes
    )


def _assign_ranks(
    blocks: DataFrame, ordering: _WindowOrdering, num_records: int, scratch: Scratch
) -> RecursionLevel:
    """Replace each record with an order-preserving rank: its range partition id followed by its rank within it."""

    def to_block(context: Arrays, symbols: np.ndarray) -> pa.Table:
        state = exchange.serialize_arrays(
            {"lengths": ordering.counts(context["lengths"]), "symbols": symbols}
        )
        return pa.table({"block": context["block"], "state": [state]})

    def use_records_as_ranks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for state in _iter_block_states(batches):
            yield from to_block(
                state, ordering.records(state, *ordering.places(state["lengths"]))
            ).to_batches()

    # Skip ranking for byte triples: they are shorter than any rank and sort in the same order.
    if ordering.width <= _RANK_BYTES:
        return RecursionLevel(
            scratch.save(
                blocks.mapInArrow(use_records_as_ranks, BLOCK_SCHEMA), "triples"
            ),
            ordering.width,
            num_records,
        )

    splitters, num_partitions = _choose_splitters(blocks, ordering, num_records)
    rank_bytes = _RANK_BYTES + (num_partitions.bit_length() + 7) // 8

    def build_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[exchange.RequestBatch]:
        return (
            _build_rank_request(ordering, state, splitters)
            for state in _iter_block_states(batches)
        )

    def rank_partition(partition_id: int, records: np.ndarray) -> np.ndarray:
        sort_indices, is_run_start = ordering.arrange(records)
        ranks = restore_order(
            np.cumsum(is_run_start) + (partition_id << 8 * _RANK_BYTES), sort_indices
        ).astype(">i8")
        return _concat_byte_matrices(_to_byte_matrix(ranks)[:, -rank_bytes:])

    def build_ranked_block(context: Arrays, ranks: np.ndarray) -> pa.Table:
        return to_block(context, _expand_responses(context, ranks))

    service = exchange.PartitionService(
        np.dtype(f"S{ordering.width}"), np.dtype(f"S{rank_bytes}"), rank_partition
    )
    return RecursionLevel(
        scratch.save(
            exchange.exchange_requests(
                blocks,
                build_requests,
                service,
                build_ranked_block,
                BLOCK_SCHEMA,
                num_partitions,
            ),
            "names",
        ),
        rank_bytes,
        num_records,
    )


def _choose_splitters(
    blocks: DataFrame, ordering: _WindowOrdering, num_records: int
) -> tuple[np.ndarray, int]:
    """Sample the records and return the splitters for balanced range partitions, along with the partition count."""
    num_partitions = task_count(
        blocks.sparkSession,
        num_records * (ordering.width + _INDEX_BYTES),
        _PARTITION_BYTES,
    )
    fraction = min(1.0, _SAMPLES_PER_PARTITION * num_partitions / max(num_records, 1))

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in _iter_block_states(batches):
            (string_ids, offsets), rng = ordering.places(
                state["lengths"]
            ), np.random.default_rng(state["block"])
            indices = (
                rng.random(rng.binomial(len(string_ids), fraction)) * len(string_ids)
            ).astype(np.int64)
            if len(indices):
                yield pa.record_batch(
                    {
                        "records": [
                            ordering.records(
                                state, string_ids[indices], offsets[indices]
                            ).tobytes()
                        ]
                    }
                )

    with thrifty(blocks.sparkSession):
        sampled_rows = blocks.mapInArrow(sample_records, "records binary").collect()
    sample = np.frombuffer(
        b"".join(row.records for row in sampled_rows), f"S{ordering.width}"
    )
    return (
        sample[ordering.arrange(sample)[0]][
            _SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION
        ][: num_partitions - 1],
        num_partitions,
    )


def _build_rank_request(
    ordering: _WindowOrdering, state: Arrays, splitters: np.ndarray
) -> exchange.RequestBatch:
    """Range-partition a block's records by the splitters and build a request for the first occurrence of each."""
    records = ordering.records(state, *ordering.places(state["lengths"]))
    num_records = len(records)
    sort_indices, is_run_start = ordering.arrange(np.concatenate([records, splitters]))
    run_starts, run_lengths = arrays.run_starts_and_lengths(is_run_start)
    first_indices = np.minimum.reduceat(sort_indices, run_starts)
    partition_ids = arrays.segment_offsets(sort_indices >= num_records)[run_starts]
    distance = restore_order(
        sort_indices - np.repeat(first_indices, run_lengths), sort_indices
    )[:num_records]
    request_indices = first_indices[first_indices < num_records]
    context = {
        "asked": request_indices.astype(np.int32),
        "distance": distance.astype(np.int32),
    }
    context |= {"block": state["block"], "lengths": state["lengths"]}
    return exchange.RequestBatch(
        records[request_indices], partition_ids[first_indices < num_records], context
    )


def _expand_responses(context: Arrays, responses: np.ndarray) -> np.ndarray:
    """Map every record in a block to the response for its first occurrence."""
    by_record = np.zeros(len(context["distance"]), responses.dtype)
    by_record[context["asked"]] = responses
    return by_record[np.arange(len(by_record)) - context["distance"]]


def _iter_block_states(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            state = exchange.deserialize_arrays(row["state"]) | {
                "block": np.array([row["block"]])
            }
            yield (
                state | {"ranks": exchange.deserialize_arrays(row["ranked"])["symbols"]}
                if "ranked" in row
                else state
            )


def _extract_windows(
    symbols: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the ``length`` symbols starting at each position as one byte string."""
    num_windows = max(len(symbols) - length + 1, 0)
    return np.ndarray(
        num_windows, f"S{length * symbols.itemsize}", symbols, strides=symbols.itemsize
    )[positions]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    """View fixed-width values as a byte matrix with one row per value."""
    return values.view(np.uint8).reshape(len(values), values.itemsize)


def _concat_byte_matrices(*matrices: np.ndarray) -> np.ndarray:
    """Concatenate byte matrices horizontally into one byte string per row."""
    matrix = np.hstack(matrices)
    return matrix.reshape(-1).view(f"S{matrix.shape[1]}")
