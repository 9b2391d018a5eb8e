"""A request/response exchange over two shuffles, for records too small and numerous to be individual Spark rows.

Shingles, bands and suffixes outnumber documents a thousand to one. Each block of documents therefore deduplicates its
records into *requests* and sends one compressed message per partition (``part``) of the key space. Each partition
processes the requests from all blocks together, and the responses are routed back to the originating block. Even a
hot key that occurs in every document costs its partition only one request per block.

With very many partitions, messages would shrink to single records. Blocks then address a range (``span``) of
partitions at once, and relays merge the requests from many blocks and forward them as a new block.
"""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydays.llm import arrays
from studydays.llm.memory import group_with_memory_release, map_with_memory_release
from studydays.workspace import task_count

Arrays = dict[str, np.ndarray]

KEY_COUNT = np.dtype([("key", "<u8"), ("count", "<u4")])

# Maximum number of request messages sent by one block or relay.
FAN_OUT = 4096

_MESSAGE_SCHEMA = "span int, part int, block long, data binary, routes binary"
_REQUESTS_PER_PARTITION = 1 << 20


class RequestBatch(NamedTuple):
    """A block's requests (``questions``), sorted by partition (``parts``), and its response-handling state (``memo``)."""

    questions: np.ndarray
    parts: np.ndarray
    memo: Arrays


class PartitionService(NamedTuple):
    """Request and response dtypes, and a handler mapping a partition id and all its requests to one response each."""

    question: np.dtype
    answer: np.dtype
    respond: Callable[[int, np.ndarray], np.ndarray]


def exchange_requests(
    rows: DataFrame,
    build_requests: Callable[[Iterator[pa.RecordBatch]], Iterator[RequestBatch]],
    service: PartitionService,
    handle_responses: Callable[[Arrays, np.ndarray], pa.Table],
    schema: str,
    parts: int,
) -> DataFrame:
    """Run the exchange and apply ``handle_responses`` to each block's memo and its responses, in request order.

    A retried task must produce the same blocks, so ``rows`` must have a deterministic order within each partition.
    """
    span = -(-parts // FAN_OUT)
    n_tasks = task_count(rows.sparkSession, parts, 1)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, request_batch in enumerate(
            build_requests(batches), TaskContext.get().partitionId() << 32
        ):
            yield from _encode_requests(request_batch, block, span, parts).to_batches()

    def receive_responses(messages: pa.Table) -> pa.Table:
        return handle_responses(*_decode_responses(messages, service))

    response_messages = _serve_requests(
        rows.mapInArrow(map_with_memory_release(send_requests), _MESSAGE_SCHEMA),
        service,
        span,
        parts,
    )
    return (
        response_messages.repartition(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(group_with_memory_release(receive_responses), schema)
    )


def choose_partition_count(spark: SparkSession, n_requests: float) -> int:
    """Return a partition count high enough to use the whole cluster and fit each partition in worker memory."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(n_requests / _REQUESTS_PER_PARTITION) + 1,
    )


def partition_for_hashes(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Range-partition the 64-bit hash space evenly, so that sorted hashes are also sorted by partition."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(
        np.int32
    )


def build_count_requests(
    hashes: np.ndarray, holders: np.ndarray, parts: int, **memo: np.ndarray
) -> RequestBatch:
    """Build one request per distinct hash with its count in the block. Read responses with ``responses_by_owner``."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    starts, counts = arrays.run_starts_and_lengths(arrays.run_start_mask(sorted_hashes))
    requests = np.empty(len(starts), KEY_COUNT)
    requests["key"], requests["count"] = sorted_hashes[starts], counts
    memo |= {"holders": holders[order], "counts": requests["count"]}
    return RequestBatch(requests, partition_for_hashes(requests["key"], parts), memo)


def aggregate_count_requests(requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each request from ``build_count_requests``, return its hash's global count and dense rank in the partition."""
    order = np.argsort(requests["key"], kind="stable")
    is_run_start = arrays.run_start_mask(requests["key"][order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return np.bincount(ranks, requests["count"])[ranks], ranks


def responses_by_owner(
    memo: Arrays, responses: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the owner and response for each hash passed to ``build_count_requests`` whose response is nonzero."""
    expanded = np.repeat(responses, memo["counts"])
    nonzero_indices = np.flatnonzero(expanded)
    return memo["holders"][nonzero_indices], expanded[nonzero_indices]


def serialize_arrays(named_arrays: Arrays) -> bytes:
    """Serialize one-dimensional arrays for storage in a binary column."""
    return pickle.dumps(
        {
            name: (array.dtype, _compress_records(array))
            for name, array in named_arrays.items()
        }
    )


def deserialize_arrays(data: bytes) -> Arrays:
    return {
        name: _decompress_records([payload], dtype)[0]
        for name, (dtype, payload) in pickle.loads(data).items()
    }


def _serve_requests(
    asked: DataFrame, service: PartitionService, span: int, parts: int
) -> DataFrame:
    """Map request messages to response messages. Memos have negative partition ids and pass through unchanged."""
    n_tasks = task_count(asked.sparkSession, parts, 1)
    next_span = -(-span // FAN_OUT)

    def serve_partition(messages: pa.Table) -> pa.Table:
        part = messages["part"][0].as_py()
        if part < 0:
            return messages
        requests, sizes = _decompress_records(
            messages["data"].to_pylist(), service.question
        )
        responses = service.respond(part, requests).astype(service.answer, copy=False)
        return _encode_responses(
            responses, sizes, messages["block"].to_numpy(), span, part
        )

    def relay_requests(messages: pa.Table) -> pa.Table:
        part = messages["part"][0].as_py()
        salt = messages["lane"][0].as_py()
        messages = messages.sort_by("block")
        if part < 0:
            return messages.drop_columns("lane")
        requests, sizes = _decompress_records(
            messages["data"].to_pylist(), service.question
        )
        routes = _decompress_records(
            messages["routes"].to_pylist(), np.dtype(np.int32)
        )[0]
        order = np.argsort(routes, kind="stable")
        memo = {
            "part": np.array([part]),
            "blocks": messages["block"].to_numpy(),
            "sizes": sizes,
            "order": order,
        }
        return _encode_requests(
            RequestBatch(requests[order], routes[order], memo),
            part * span + salt,
            next_span,
            parts,
        )

    def relay_responses(messages: pa.Table) -> pa.Table:
        if messages["span"][0].as_py() != next_span:
            return messages
        memo, responses = _decode_responses(messages, service)
        return _encode_responses(
            arrays.restore_order(responses, memo["order"]),
            memo["sizes"],
            memo["blocks"],
            span,
            memo["part"][0],
        )

    if span == 1:
        return (
            asked.repartitionById(n_tasks, F.col("part"))
            .groupBy("part")
            .applyInArrow(group_with_memory_release(serve_partition), _MESSAGE_SCHEMA)
        )
    salted = asked.withColumn(
        "lane", F.pmod(F.xxhash64("block"), F.lit(span))
    ).repartition(n_tasks, "part", "lane")
    response_messages = _serve_requests(
        salted.groupBy("part", "lane").applyInArrow(relay_requests, _MESSAGE_SCHEMA),
        service,
        next_span,
        parts,
    )
    return (
        response_messages.repartition(n_tasks, "span", "block")
        .groupBy("span", "block")
        .applyInArrow(relay_responses, _MESSAGE_SCHEMA)
    )


def _encode_requests(
    request_batch: RequestBatch, block: int, span: int, parts: int
) -> pa.Table:
    routes = request_batch.parts.astype(np.int32)
    starts, sizes = arrays.run_starts_and_lengths(arrays.run_start_mask(routes // span))
    segments = [slice(start, start + size) for start, size in zip(starts, sizes)]
    destinations = [
        -1 - int(arrays.mix64(np.array([block]))[0]) % parts,
        *routes[starts] // span,
    ]
    data = [
        serialize_arrays(request_batch.memo),
        *(_compress_records(request_batch.questions[segment]) for segment in segments),
    ]
    return _build_message_table(
        span,
        destinations,
        block,
        data,
        [
            None,
            *(
                _compress_records(routes[segment]) if span > 1 else None
                for segment in segments
            ),
        ],
    )


def _encode_responses(
    responses: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, span: int, part: int
) -> pa.Table:
    data = [
        _compress_records(chunk) for chunk in np.split(responses, np.cumsum(sizes)[:-1])
    ]
    return _build_message_table(span, part, blocks, data, [None] * len(data))


def _decode_responses(
    messages: pa.Table, service: PartitionService
) -> tuple[Arrays, np.ndarray]:
    memo, *data = messages.sort_by("part")["data"].to_pylist()
    return deserialize_arrays(memo), _decompress_records(data, service.answer)[0]


def _build_message_table(
    span: int,
    part: int | list[int],
    block: int | np.ndarray,
    data: list[bytes],
    routes: list,
) -> pa.Table:
    header_specs = {
        "span": (span, np.int32),
        "part": (part, np.int32),
        "block": (block, np.int64),
    }
    header_columns = {
        name: np.full(len(data), *spec) for name, spec in header_specs.items()
    }
    return pa.table(
        header_columns | {"data": data, "routes": pa.array(routes, pa.binary())}
    )


def _compress_records(array: np.ndarray) -> bytes:
    """Byte-shuffle and compress records. Grouping bytes by position produces long runs for sorted or small values."""
    byte_planes = (
        np.ascontiguousarray(array)
        .view(np.uint8)
        .reshape(len(array), array.itemsize)
        .T.flatten()
    )
    return len(array).to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_records(
    payloads: list[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress payloads and return the concatenated records and the record count of each payload."""
    sizes = np.array(
        [int.from_bytes(payload[:4], "little") for payload in payloads], np.int64
    )
    records = np.empty((sizes.sum(), dtype.itemsize), np.uint8)
    for payload, start, size in zip(payloads, arrays.segment_offsets(sizes), sizes):
        byte_planes = pa.decompress(
            memoryview(payload)[4:], size * dtype.itemsize, "zstd"
        )
        records[start : start + size] = (
            np.frombuffer(byte_planes, np.uint8).reshape(dtype.itemsize, size).T
        )
    return records.reshape(-1).view(dtype), sizes
