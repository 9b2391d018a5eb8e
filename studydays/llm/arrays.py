"""NumPy helpers for tasks that represent a batch of texts as one flat array plus a segment length per text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, i.e. the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum(dtype=np.int64)
    )


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and those that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def restore_order(values: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Invert the permutation ``values = original[indexes]``."""
    original = np.empty_like(values)
    original[indexes] = values
    return original


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively using the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + np.uint64(_HASH_MULTIPLIER)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def window_hashes(
    values: np.ndarray, width: int, uint_type: type = np.uint64
) -> np.ndarray:
    """Compute a polynomial hash of every ``width`` consecutive values by doubling. The high bits are the best mixed."""

    def multiplier_power(exponent: int) -> np.unsignedinteger:
        return uint_type(pow(_HASH_MULTIPLIER, exponent, np.iinfo(uint_type).max + 1))

    element_hashes = values.astype(uint_type) * multiplier_power(1)
    hashes, current_width = element_hashes, 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-current_width] * multiplier_power(current_width)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * multiplier_power(1) + element_hashes[current_width:]
            current_width += 1
    return hashes


def pad_short_segments(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad non-empty segments shorter than ``width`` so that each contains one window."""
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if not pad_lengths.any():
        return values, lengths
    return (
        np.insert(values, np.repeat(np.cumsum(lengths), pad_lengths), 0),
        lengths + pad_lengths,
    )


def window_counts(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.maximum(lengths - width + 1, 0)


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the start offset of every window of ``width`` elements that fits within one segment."""
    return concat_ranges(segment_offsets(lengths), window_counts(lengths, width))


def distinct_window_hashes(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window hashes deduplicated within each segment, and the distinct count per segment."""
    hashes = window_hashes(values, width)[window_starts(lengths, width)]
    counts = window_counts(lengths, width)
    for start, count in zip(segment_offsets(counts).tolist(), counts.tolist()):
        hashes[start : start + count].sort()
    hash_segment_ids = segment_ids(counts)
    distinct_mask = run_start_mask(hashes, hash_segment_ids)
    return hashes[distinct_mask], np.bincount(
        hash_segment_ids[distinct_mask], minlength=len(lengths)
    )


def utf8_bytes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and per-row byte lengths of a string or binary column without nulls."""
    column = texts.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def code_points(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and per-row code point counts of a string column without nulls."""
    strings = [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"), np.fromiter(
        map(len, strings), np.int64
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int, per_row: int = 32
) -> Iterator[pa.Table]:
    """Rebatch whole rows into tables with about ``target_bytes`` in ``column``, counting ``per_row`` overhead bytes per row."""
    buffered_batches = []
    remaining_bytes = target_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + per_row
        )
        start, consumed_bytes = 0, 0
        while start < len(cumulative_bytes):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(cumulative_bytes),
            )
            buffered_batches.append(batch.slice(start, stop - start))
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered_batches)
                buffered_batches = []
                remaining_bytes = target_bytes
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)
