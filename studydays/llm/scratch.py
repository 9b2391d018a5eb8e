"""Intermediate tables on shared storage that survive executor loss and are deleted when no longer needed."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from studydays.workspace import new_folder_path

_LOW_FOOTPRINT_SPARK_CONF = {
    # Delete shuffle files when their query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size, since both the JVM and Python hold off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Small row groups and early size checks keep megabyte-sized rows from exhausting the writer's memory.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 2,
    "parquet.compression.codec.zstd.level": 1,
}


def save(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, clean up its shuffle files, and return a DataFrame that reads the written table."""
    return _write_and_reload(df, new_folder_path(df.sparkSession, label), compression)


def save_parts(
    spark: SparkSession, parts: Iterable[DataFrame], schema: str, label: str
) -> DataFrame:
    """Like ``save``, but write ``parts`` sequentially and read them back as one table. ``parts`` may be empty."""
    root, paths = new_folder_path(spark, label), []
    for part in parts:
        paths.append(f"{root}/{len(paths)}")
        _write_and_reload(part, paths[-1])
    return spark.read.schema(schema).parquet(*paths)


class Scratch:
    """Context manager that tracks an operator's temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*(table for table, _ in self._tables))

    def save(self, df: DataFrame, label: str) -> DataFrame:
        path = new_folder_path(self._spark, label)
        table = _write_and_reload(df, path)
        self._tables.append((table, path))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables previously returned by ``Scratch.save``."""
        released_ids = {id(table) for table in tables}
        for path in (path for table, path in self._tables if id(table) in released_ids):
            hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
        self._tables = [
            (table, path)
            for table, path in self._tables
            if id(table) not in released_ids
        ]


@contextmanager
def thrifty(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce disk and memory usage, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_SPARK_CONF}
    try:
        for key, value in _LOW_FOOTPRINT_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    with thrifty(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
