"""Release Python worker memory to the operating system when a task finishes.

Spark reuses Python workers across tasks, and their allocators retain freed memory. Without an explicit release,
idle workers would hold hundreds of megabytes of executor memory during stages that need all of it for the JVM.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

MapTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
GroupTask = Callable[[pa.Table], pa.Table]


def map_with_memory_release(task: MapTask) -> MapTask:
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        _release_memory()

    return wrapper


def group_with_memory_release(task: GroupTask) -> GroupTask:
    def wrapper(table: pa.Table) -> pa.Table:
        result = task(table)
        _release_memory()
        return result

    return wrapper


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
