"""Write text files with exact filenames, which Spark's built-in writers do not support.

Each file is written to a hidden staging folder and moved into place once complete. Readers never see a partial
file, and writes are idempotent: a retried or duplicate task publishes the same bytes again.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from functools import cache, partial
from itertools import count, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from studydays.storage import MAX_NAME_BYTES, connect, qualify_path
from studydays.workspace import ObservedMetrics, materialize, unique_name

STAGING_FOLDER = ".drafts"
SUPERSEDED_FOLDER = ".superseded"


def sanitize_filename(stem: Column, suffix: Column) -> Column:
    """Build the filename ``stem + suffix``, escaping slashes and NULs in the stem and shortening overlong names."""
    escaped = F.replace(
        F.replace(stem, F.lit("/"), F.lit("%2F")), F.lit("\0"), F.lit("%00")
    )
    name = F.concat(escaped, suffix)
    shortened = F.concat(F.substring(escaped, 1, 40), F.lit("~"), F.sha1(stem), suffix)
    return F.when(F.octet_length(name) > MAX_NAME_BYTES, shortened).otherwise(name)


def write_files(
    lines: DataFrame, root: str, metrics: ObservedMetrics | None = None
) -> DataFrame:
    """Eagerly write each ``line`` and return one row per file written.

    A file's rows must be contiguous within one partition, and each row holds ``n_lines`` lines. On the first row,
    ``path`` is the file's path relative to ``root`` and the ``about`` struct holds its metadata, including ``n_rows``,
    the line count excluding the header. Both columns are null on the other rows. If two paths collide, the later
    file gets a ``~2`` suffix. The returned ``path`` and ``file_name`` are the ones actually written.
    """
    schema = StructType(
        [
            StructField("path", StringType()),
            *lines.schema["about"].dataType.toNullable(),
        ]
    )
    partition_func = partial(_write_partition, qualify_path(lines.sparkSession, root))
    files = lines.select("path", "about", "line", "n_lines").mapInArrow(
        partition_func, schema
    )
    written_files = materialize(files, "written-files", totals=metrics)
    return written_files.withColumn("file_name", F.substring_index("path", "/", -1))


def _write_partition(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = connect(root)
    ensure_dir = cache(filesystem.create_dir)
    staging_path = f"{base}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
    reserved_paths, remaining_lines = set(), 0
    with ExitStack() as stack:
        for batch in batches:
            texts, line_counts = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("line", "n_lines")
            )
            header_indices, paths = pc.indices_nonzero(batch["path"].is_valid()), []
            metadata = pa.RecordBatch.from_struct_array(
                batch["about"].take(header_indices)
            )
            files = zip(
                batch["path"].take(header_indices).to_pylist(),
                metadata["n_rows"].to_pylist(),
            )
            for start, end in pairwise(
                sorted({0, *header_indices.to_pylist(), len(batch)})
            ):
                if remaining_lines == 0:
                    path, n_rows = next(files)
                    paths.append(_reserve_unique_path(path, reserved_paths))
                    ensure_dir(posixpath.dirname(staging_path))
                    ensure_dir(posixpath.dirname(f"{base}/{path}"))
                    stream = stack.enter_context(
                        _open_staged_output(
                            filesystem, staging_path, f"{base}/{paths[-1]}"
                        )
                    )
                    remaining_lines = 1 + n_rows
                stream.write(("\n".join(texts[start:end]) + "\n").encode())
                remaining_lines -= line_counts[start:end].sum()
                if remaining_lines == 0:
                    stack.close()
            if paths:
                yield metadata.add_column(
                    0, "path", pa.array(paths, batch["path"].type)
                )
        # When a task fails in the JVM, the Python worker sees a normal end of input, so check for truncation.
        if remaining_lines:
            raise OSError("The lines of a file did not match its header's count")


def _reserve_unique_path(path: str, reserved_paths: set[str]) -> str:
    folder, name = posixpath.split(path)
    stem, extension = posixpath.splitext(name)
    for number in count(2):
        if path not in reserved_paths:
            reserved_paths.add(path)
            return path
        numbered_name = f"{stem}~{number}{extension}".encode()[-MAX_NAME_BYTES:]
        path = posixpath.join(folder, numbered_name.decode(errors="ignore"))


@contextmanager
def _open_staged_output(
    filesystem: fs.FileSystem, staging_path: str, final_path: str
) -> Iterator[pa.NativeFile]:
    try:
        with filesystem.open_output_stream(staging_path) as stream:
            yield stream
        filesystem.move(staging_path, final_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(staging_path)
        raise


def set_aside(files: DataFrame, root: str) -> None:
    """Move each ``path`` into a new folder under ``<root>/.superseded`` to retain it as a previous version."""
    target = f"{SUPERSEDED_FOLDER}/{unique_name('replaced')}"
    _for_each_path(
        files, partial(_move_partition, qualify_path(files.sparkSession, root), target)
    )


def remove_written_files(files: DataFrame, root: str) -> None:
    """Remove files that ``write_files`` returned earlier in this run."""
    _for_each_path(
        files, partial(_remove_partition, qualify_path(files.sparkSession, root))
    )


def _for_each_path(files: DataFrame, partition_func: Callable) -> None:
    repartitioned = files.select("path").repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path"
    )
    repartitioned.mapInArrow(partition_func, "path string").write.format("noop").mode(
        "append"
    ).save()


def _remove_partition(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = connect(root)
    for batch in batches:
        for path in batch["path"].to_pylist():
            # An earlier attempt of this task may have removed the file already.
            with suppress(FileNotFoundError):
                filesystem.delete_file(f"{base}/{path}")
        yield batch


def _move_partition(
    root: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = connect(root)
    for batch in batches:
        for path in batch["path"].to_pylist():
            # An earlier attempt of this task may have moved the file already.
            if filesystem.get_file_info(f"{base}/{path}").is_file:
                filesystem.create_dir(posixpath.dirname(f"{base}/{target}/{path}"))
                filesystem.move(f"{base}/{path}", f"{base}/{target}/{path}")
        yield batch
