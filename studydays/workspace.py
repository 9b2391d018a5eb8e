"""Intermediate results, stored in the shared folder configured by ``spark.checkpoint.dir``."""

import math
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from studydays import storage

T = TypeVar("T")

_MAX_TASKS = 100_000
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


class ObservedMetrics:
    """Aggregate metrics collected during a write, avoiding a separate job to compute them."""

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = aggregates
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        return rows.observe(
            self._observation,
            *(expr.alias(name) for name, expr in self._aggregates.items()),
        )

    def __getitem__(self, name: str) -> float:
        """Return a metric once the write has finished, or 0 if it is null."""
        return self._observation.get[name] or 0


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="studydays-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, grouped by application to simplify cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/studydays-{app_id}/{unique_name(label)}"


def unique_name(label: str) -> str:
    return f"{label}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def save_table(
    rows: DataFrame,
    path: str,
    by: Sequence[str] = (),
    totals: ObservedMetrics | None = None,
) -> DataFrame:
    """Write a Parquet table partitioned on the ``by`` columns and read it back. The path must not exist."""
    (rows if totals is None else totals.watch(rows)).write.parquet(
        path, partitionBy=list(by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so a task keeps one file open for each of up to ``n_partitions``.

    Otherwise, Spark buffers and sorts all of a task's rows to write one table partition at a time.
    """
    previous_limit = spark.conf.get(_MAX_WRITERS_CONF)
    # Spark falls back to sorting as soon as the limit is reached, so it must exceed the number of files.
    spark.conf.set(_MAX_WRITERS_CONF, max(int(previous_limit), n_partitions + 1))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_limit)


def materialize(
    rows: DataFrame,
    label: str,
    by: Sequence[str] = (),
    totals: ObservedMetrics | None = None,
) -> DataFrame:
    """Write ``rows`` to an intermediate table so that multiple consumers can reuse the result.

    A written table survives executor loss and, unlike a checkpointed RDD, gives downstream
    plans column pruning and size statistics.
    """
    return save_table(rows, new_table_path(rows.sparkSession, label), by, totals)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this block on exit, even if an exception is raised.

    DataFrames returned by jobs read from these tables, so use or save them inside the block. Reports, other output,
    and tables created by enclosing blocks or unrelated threads are not deleted.
    """
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            storage.remove_folder(spark, folder)


def new_table_path(spark: SparkSession, label: str) -> str:
    """Return a unique intermediate table path, registered for cleanup if inside a ``temporary_tables`` block."""
    folder = new_folder_path(spark, label)
    if (folders := _temporary_folders.get()) is not None:
        folders.append(folder)
    return folder


class DeferredTable:
    """An intermediate table written in parts, whose ``rows`` DataFrame is available before any data is written.

    Wide query plans take seconds to build, so this lets planning overlap with writing their input. Do not run actions
    on ``rows`` before calling ``finish``. Columns missing from a part are read as null.
    """

    def __init__(self, spark: SparkSession, label: str, schema: str) -> None:
        self._spark = spark
        self._folder = new_table_path(spark, label)
        self._sizes = []
        storage.make_folder(spark, self._folder)
        self.rows = spark.read.schema(schema).parquet(
            self._folder, recursiveFileLookup=True
        )

    def add(self, df: DataFrame) -> None:
        metrics = ObservedMetrics(n_rows=F.count("*"))
        metrics.watch(df).write.parquet(f"{self._folder}/{uuid.uuid4().hex}")
        self._sizes.append(metrics)

    def finish(self) -> int:
        """Refresh the file listing so that plans built on ``rows`` include all parts, and return the row count."""
        view_name = f"planned_{uuid.uuid4().hex}"
        self.rows.createTempView(view_name)
        self._spark.catalog.refreshTable(view_name)
        self._spark.catalog.dropTempView(view_name)
        return sum(metrics["n_rows"] for metrics in self._sizes)


def task_count(spark: SparkSession, total_work: float, work_per_task: int) -> int:
    """Return a task count high enough to use the whole cluster and keep each task short.

    Spark sizes tasks by bytes, which underestimates small rows that are expensive to process, such as file names.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(total_work / work_per_task), _MAX_TASKS),
    )


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once or len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
